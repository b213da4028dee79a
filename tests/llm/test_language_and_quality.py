from __future__ import annotations

import random

from segmint.llm import language
from segmint.llm.language import identify, learn
from segmint.llm.quality import count_text, judge_documents
from tests.llm.rows import documents, odd_texts

WORDS = {
    "de": "der die und ist nicht ein Haus Straße über Wasser gehen machen Freundschaft Zeitung".split(),
    "en": "the and is not a house street over water going making friendship newspaper with".split(),
    "fr": "le la et est pas une maison rue sur eau aller faire amitié journal avec".split(),
}


def _texts(n, seed):
    rng = random.Random(seed)
    langs = [rng.choice(sorted(WORDS)) for _ in range(n)]
    return [" ".join(rng.choices(WORDS[lang], k=rng.randint(8, 60))) for lang in langs], langs


def test_held_out_texts_are_identified(spark):
    texts, langs = _texts(120, 1)
    model = learn(documents(spark, texts, lang=langs))
    more, truth = _texts(60, 2)
    found = {r["doc_id"]: r for r in identify(documents(spark, more), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, lang in enumerate(truth)) >= 58
    assert all(0 <= r["score"] <= 1 for r in found.values())
    # Unseen words back off to their letters.
    assert model.predict("Wassermachen Zeitungshaus")[0] == "de"
    # Text without spaces is judged as a whole, not by its first letters.
    assert model.predict("streetwaterhousemakingnewspaperfriendship" + "WasserStraßeFreundschaftZeitungmachen" * 20)[0] == "de"


def test_a_rare_language_is_learned_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(language, "LEAST_TEXTS", 10)
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS["en"], k=40)) for _ in range(1500)] + [" ".join(rng.choices(WORDS["de"], k=20)) for _ in range(5)]
    model = learn(documents(spark, texts, lang=["en"] * 1500 + ["de"] * 5), sample_texts=10)
    assert model.languages == ["de", "en"]
    assert set(map(str.lower, WORDS["de"])) <= set(model.tables[0])
    assert model.predict("Wasser gehen machen")[0] == "de"


def test_texts_without_letters_are_undetermined(spark):
    texts, langs = _texts(30, 3)
    model = learn(documents(spark, [*texts, None, "x"], lang=[*langs, "en", None]))
    rows = {r["doc_id"]: r for r in identify(documents(spark, [*odd_texts(), "123 _ !", "½ ² Ⅳ"]), model).collect()}
    assert {i for i, r in rows.items() if r["lang_pred"] == "und"} == {0, 1, 2, 10, 11}
    empty = learn(documents(spark, []))
    assert empty.predict("some words") == ("und", 0.0)


def _plain_counts(text):
    words = text.split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    twice = sum(bool(line.split()) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), twice, len(repeated)


def test_counts_match_a_plain_count():
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", "é", "#", " ", " ", "\n"]) for _ in range(rng.randint(0, 120)))
        assert count_text(text.encode()) == _plain_counts(text)


def test_junk_is_rejected_and_prose_kept(spark):
    texts, langs = _texts(80, 4)
    prose, langs = zip(*[(t, lang) for t, lang in zip(texts, langs) if len(t.split()) >= 10])
    junk = ["### $$$ " * 3 + " ".join(f"{i}%&|" for i in range(100)), "few words", "again and again and so on " * 20]
    docs = documents(spark, [*prose, *junk], lang=[*langs, None, None, None])
    rows = {r["doc_id"]: r["_quality"] for r in judge_documents(docs).collect()}
    assert not any(rows[len(prose) + k]["kept"] for k in range(3))
    # With so few different words, some texts repeat themselves and fail for that.
    fresh = [i for i in range(len(prose)) if not rows[i]["base_failed"]]
    assert len(fresh) > 40 and all(rows[i]["kept"] for i in fresh)


def test_junk_is_rejected_beside_any_language(spark):
    rng = random.Random(11)

    def words(letters, n):
        return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)]

    # Made-up sentences: a few common words of the language and many rare ones.
    common = {"en": "the of and to in is that for".split(), "pl": "nie się na jest że do to jak".split()}
    prose = [(" ".join(w for rare in words("abcdefghijklmnoprstuwyz", 60) for w in (rng.choice(common[lang]), rare)), lang) for lang in common for _ in range(40)]
    # Made-up junk: no common word, and somewhat more digits than prose has.
    junk = [" ".join(words("abcdefghijklmnoprstuwyz" * 2 + "0123", 120)) for _ in range(10)]
    docs = documents(spark, [t for t, _ in prose] + junk, lang=[lang for _, lang in prose] + [None] * 10)
    rows = {r["doc_id"]: r["_quality"] for r in judge_documents(docs).collect()}
    assert all(rows[i]["kept"] for i in range(80))
    assert all(0.15 < rows[i]["chars_apart"] < 0.25 and not rows[i]["kept"] for i in range(80, 90))


def test_odd_rows_get_a_verdict(spark):
    rows = {r["doc_id"]: r["_quality"] for r in judge_documents(documents(spark, odd_texts())).collect()}
    assert len(rows) == 10 and rows[0]["n_words"] == 0 and not rows[0]["kept"]
    assert judge_documents(documents(spark, [])).count() == 0

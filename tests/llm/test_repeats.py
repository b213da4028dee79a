from __future__ import annotations

import random

import pytest

from segmint.llm import repeats
from tests.llm.rows import documents, odd_texts


def _plain(texts, ids, window=50):
    first: dict[bytes, int] = {}
    for i, text in zip(ids, texts):
        for p in range(len(text) - window + 1):
            gram = text[p : p + window]
            first[gram] = min(first.get(gram, i), i)
    out = []
    for i, text in zip(ids, texts):
        gone = [False] * len(text)
        for p in range(len(text) - window + 1):
            if first[text[p : p + window]] < i:
                gone[p : p + window] = [True] * window
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("slice_bytes", [700, 10**9])
def test_removes_what_a_plain_search_removes(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(repeats, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeats, "PARTITION_BYTES", 20_000)
    rng = random.Random(8)
    base = ["".join(rng.choice("abé ") for _ in range(300)) for _ in range(4)]
    texts = []
    for _ in range(60):
        parts = [b[(a := rng.randrange(300)) : a + rng.randint(10, 200)] + rng.choice("xyz") for b in rng.choices(base, k=rng.randint(0, 4))]
        texts.append("".join(parts) + "a" * rng.choice([0, 0, 49, 50, 400]))
    rows = sorted(repeats.remove_repeats(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    want = _plain([t.encode() for t in texts], range(len(texts)))
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows] == want


def test_text_that_repeats_itself_stays_near_its_own_size():
    import numpy as np

    data = np.frombuffer(b"-" * 3_000_000 + b"ab" * 500_000, np.uint8)
    runs = repeats._dealt_runs(np.array([1]), np.array([0]), data, np.array([len(data)]), repeats.WINDOW, 8)
    assert sum(len(content) for *_, content in runs) < 1.5 * len(data)


def test_odd_rows(spark):
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, odd_texts())).collect()}
    assert rows[0]["n_bytes"] == 0 and rows[7]["n_removed"] == 0
    assert (rows[8]["n_removed"], rows[8]["n_spans"], bytes(rows[8]["kept"])) == (rows[8]["n_bytes"], 1, b"")
    # Rows without an id neither cut nor are cut, and a shared id cuts nothing.
    text = "0123456789" * 6
    same = repeats.remove_repeats(documents(spark, [text] * 4, doc_id=[None, 3, 3, 5])).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in same) == [("3", 0), ("3", 0), ("5", 60), ("None", 0)]
    assert repeats.remove_repeats(documents(spark, [])).count() == 0

"""Language identification: known words first, then ever shorter character n-grams.

The model counts the words of labelled texts. A known word is scored by its
frequency in each language. An unseen word backs off: its n-grams of the
longest length are looked up; if none is known, those one character shorter,
and so on down to single characters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# The model is learned from about this many different labelled texts, dealt evenly to the languages and chosen
# by a hash of the text; each language gets this many at least, or all it has. All their words are used.
SAMPLE_TEXTS = 2_000
LEAST_TEXTS = 500
# A worker forgets the words it has met beyond this many.
MOST_KNOWN = 200_000
LONGEST_GRAM = 5

_LETTERS = regex.compile(r"\p{L}+")


@dataclass
class Model:
    """Log frequencies by language of words (length 0) and of n-grams by length: each entry's row in the values of its length."""

    languages: list[str]
    tables: dict[int, dict[str, int]]
    values: dict[int, np.ndarray]
    # Words met so far, as rows of their scores.
    rows: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def _word_scores(self, words: Iterable[str]) -> np.ndarray:
        """The log frequencies of words in each language, by the longest evidence there is."""
        if self.scores is None or len(self.rows) > MOST_KNOWN:
            self.rows.clear()
            self.scores = np.zeros((0, len(self.languages)))
        numbers, new = [], []
        for word in words:
            number = self.rows.get(word)
            if number is None:
                number = self.rows[word] = len(self.rows)
                known = self.tables[0].get(word)
                new.append(self._by_grams(word) if known is None else self.values[0][known])
            numbers.append(number)
        if new:
            first = len(self.rows) - len(new)
            if len(self.rows) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros((len(self.rows) + 4096, len(self.languages)))])
            self.scores[first : first + len(new)] = new
        return self.scores[numbers]

    def _by_grams(self, word: str) -> np.ndarray:
        marked = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            table = self.tables[n]
            # Counted first: a text without spaces is one long word.
            found = Counter(g for g in (marked[i : i + n] for i in range(len(marked) - n + 1)) if g in table)
            if found:
                times = np.fromiter(found.values(), np.float64, len(found))
                return times @ self.values[n][[table[g] for g in found]] / times.sum()
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share (0 to 1) of the mean evidence per word.

        Text without a letter is ``und`` with score 0. Ties go to the first
        language in code point order.
        """
        words = Counter(_LETTERS.findall(text.lower())) if text else None
        if not words or not self.languages:
            return UNKNOWN, 0.0
        times = np.fromiter(words.values(), np.float64, len(words))
        means = times @ self._word_scores(words) / times.sum()
        shares = np.exp(means - means.max())
        best = int(means.argmax())
        return self.languages[best], float(shares[best] / shares.sum())


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Fit a model to ``text`` and ``lang``; rows that lack either are left out.

    A text is used if its hash falls under the share that its language may have
    of ``sample_texts``, so a rare language is learned however large the others are. Copies of a text count once.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], {}, {})
    most = _most_texts(list(sizes.values()), sample_texts)
    limits = [F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(most / n, 1.0) * (1 << 40)))]
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    sample = usable.where(drawn < F.create_map(*limits)[F.col("lang")].cast("long")).select("lang", "text").distinct()
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = sample.select("lang", words.alias("entry")).groupBy("lang", "entry").count()
    marked, length = F.concat(F.lit(" "), "entry", F.lit(" ")), F.length("entry") + 2
    grams = F.flatten(F.array(*[
        F.when(length >= n, F.transform(F.sequence(F.lit(1), length - n + 1), lambda i, n=n: F.struct(F.lit(n).alias("n"), F.substring(marked, i, F.lit(n)).alias("entry"))))
        .otherwise(F.array())
        for n in range(1, LONGEST_GRAM + 1)
    ]))
    parts = counts.select("lang", "count", F.explode(grams).alias("g")).groupBy("lang", "g.n", "g.entry").agg(F.sum("count").alias("count"))
    found = counts.select("lang", F.lit(0).alias("n"), "entry", "count").unionByName(parts).toArrow()
    return _fitted(found)


def _fitted(counts: pa.Table) -> Model:
    """The model of counts by ``lang``, length ``n`` and ``entry``."""
    languages = sorted(set(counts["lang"].to_pylist()))
    tables, values = {}, {}
    for n in range(LONGEST_GRAM + 1):
        own = counts.filter(pc.equal(counts["n"], n))
        entries = own["entry"].combine_chunks().dictionary_encode()
        times = np.zeros((len(entries.dictionary), len(languages)))
        of = pc.index_in(own["lang"], pa.array(languages)).to_numpy()
        times[entries.indices.to_numpy(), of] = own["count"].to_numpy()
        tables[n] = {entry: i for i, entry in enumerate(entries.dictionary.to_pylist())}
        values[n] = np.log((times + 0.5) / (times.sum(axis=0) + 0.5 * len(times) + 1))
    return Model(languages, tables, values)


def _most_texts(sizes: list[int], total: int) -> float:
    """How many texts a language may give, so that all together give ``total``: what small ones lack goes to the others."""
    left = float(total)
    for i, size in enumerate(sorted(sizes)):
        even = left / (len(sizes) - i)
        if size > even:
            return max(even, LEAST_TEXTS)
        left -= size
    return max(sizes)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    A text that is null or has no letter is ``und``, as is every text if the
    model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")

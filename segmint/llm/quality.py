"""Quality rules: counts of words, symbols and repeats, and divergence from clean text of a language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.store import restored, set_apart
from segmint.llm.tokens import text_slices

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

# So many of each language's most frequent words are told apart; their shares tell running text from lists and junk.
COMMON_WORDS = 25

#: Character classes: lower case, upper case, digits, spaces, sentence marks, other ASCII, beyond ASCII.
N_CLASSES = 7
_CLASS = np.full(256, 5, dtype=np.uint8)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[list(b" \t\n\v\f\r")] = 3
_CLASS[list(b".,;:!?'\"-()")] = 4
_CLASS[0xC0:] = 6
_CLASS[0x80:0xC0] = N_CLASSES  # the later bytes of a character don't count

# A text is held against a histogram only if it has this many characters or words.
LEAST_CHARS = 200
LEAST_WORDS = 50
# Distances (0 to 1) from one language, the one that fits best. Beyond the first, characters alone tell that a text is
# no prose; beyond the other two together, unusual characters come with hardly any common word.
STRANGE_CHARS = 0.25
UNUSUAL_CHARS = 0.15
UNUSUAL_WORDS = 0.31

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_text(text: bytes) -> tuple[int, int, int, int, int]:
    """The counts of ``COUNTS`` for one UTF-8 text.

    Words are runs without ASCII white space. A repeated line equals an earlier
    one and has a word; repeated words lie in a window of five words that
    occurs at least twice in the text.
    """
    words = text.split()
    word_chars = len(b"".join(words).decode(errors="replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip():
            seen.add(line)
    return len(words), word_chars, symbols, repeated_lines, _repeated_words(words)


def _repeated_words(words: list[bytes]) -> int:
    if len(words) <= WINDOW_WORDS:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    windows = [joined[s : e - 1] for s, e in zip([0, *ends], ends[WINDOW_WORDS - 1 :])]
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    for i, window in enumerate(windows):
        if times[window] > 1:
            steps[i] += 1
            steps[i + WINDOW_WORDS] -= 1
    return int((np.cumsum(steps[:-1]) > 0).sum())


def common_words(docs: DataFrame) -> dict[bytes, int]:
    """The most frequent words of every ``lang``, numbered; capital ASCII letters count as small ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                for lang in pc.unique(part.column(0)):
                    texts = part.column(1).filter(pc.equal(part.column(0), lang))
                    counts = pc.value_counts(pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten())
                    word, n = counts.flatten()
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), word, n], ["lang", "word", "n"])

    counts = (
        docs.where("lang IS NOT NULL AND text != ''").select("lang", "text").mapInArrow(count, "lang string, word string, n long")
        .where("word != ''").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).select("word").distinct().collect()
    return {word: i for i, word in enumerate(sorted(row["word"].encode() for row in found))}


def histograms(text: bytes, common_words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Characters by class, and common words by word with all other words last."""
    classes = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=N_CLASSES + 1)[:N_CLASSES]
    words = text.lower().split()
    known = [common_words[w] for w in words if w in common_words]
    common = np.bincount(np.array(known, dtype=np.int64), minlength=len(common_words) + 1)
    common[-1] = len(words) - len(known)
    return classes, common


def language_references(docs: DataFrame, common: dict[bytes, int]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Histograms of all text of each ``lang``; rows without one don't count."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = np.concatenate(histograms(text.as_py(), common))
                totals[lang] = totals[lang] + row if lang in totals else row
        if totals:
            rows = [(lang, i, int(n)) for lang, total in totals.items() for i, n in enumerate(total) if n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "cell", "n"])

    cells = (
        docs.where("lang IS NOT NULL AND text != ''").select("lang", F.col("text").cast("binary"))
        .mapInArrow(add_up, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).collect()
    )
    totals: dict[str, np.ndarray] = {}
    for row in cells:
        totals.setdefault(row["lang"], np.zeros(N_CLASSES + len(common) + 1))[row["cell"]] = row["n"]
    return {lang: (t[:N_CLASSES], t[N_CLASSES:]) for lang, t in sorted(totals.items())}


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (0 to 1) of a histogram to each of ``references`` (rows)."""
    p = counts / counts.sum()
    q = references / references.sum(axis=1, keepdims=True)
    middle = (p + q) / 2

    def apart(x: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / middle), 0.0).sum(axis=1)

    return np.sqrt(np.maximum((apart(np.broadcast_to(p, q.shape)) + apart(q)) / 2, 0))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, repeated ones as often as they come; null and empty texts go."""
    return restored(judge_documents(set_apart(docs, "lang", "text")).where("_quality.kept"), docs, "lang", "text")


def judge_documents(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with its quality counts and verdict.

    Adds ``_quality``, a struct of the five counts, ``base_failed`` (fewer than
    ten words, or over a fifth of the words repeated), ``chars_apart`` and
    ``words_apart`` (the distances to the language that fits best, the same for
    both; null for texts too short to tell) and ``kept``. A null text has no words and is not kept. The
    references come from all rows with a ``lang``; without any, only the counts
    decide.
    """
    common = common_words(docs)
    references = language_references(docs, common)
    by_lang = [np.array([r[k] for r in references.values()]) for k in (0, 1)]
    added = T.StructType(
        [T.StructField(c, T.LongType()) for c in COUNTS]
        + [T.StructField("base_failed", T.BooleanType()), T.StructField("chars_apart", T.DoubleType()),
           T.StructField("words_apart", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    )

    @F.pandas_udf(added)
    def judge(texts):
        import pandas as pd

        rows = []
        for value in texts:
            text = (value or "").encode()
            counts = count_text(text)
            failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
            chars_apart = words_apart = None
            clean = not failed
            if references and not failed:
                by_class, by_word = histograms(text, common)
                long_enough = by_class.sum() >= LEAST_CHARS, counts[0] >= LEAST_WORDS
                chars, words = (
                    distances(h, refs) if enough else np.zeros(len(refs))
                    for h, refs, enough in zip((by_class, by_word), by_lang, long_enough)
                )
                fits = (chars <= STRANGE_CHARS) & ((chars <= UNUSUAL_CHARS) | (words <= UNUSUAL_WORDS))
                best = np.lexsort((chars + words, ~fits))[0]
                clean = bool(fits[best])
                chars_apart, words_apart = (float(x[best]) if enough else None for x, enough in zip((chars, words), long_enough))
            rows.append((*counts, failed, chars_apart, words_apart, clean))
        return pd.DataFrame(rows, columns=added.names)

    return docs.withColumn("_quality", judge("text"))

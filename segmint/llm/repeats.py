"""Exact repeats across documents, by a depth-limited radix sort of their suffixes.

Only the first ``window`` bytes of a suffix matter: suffixes that agree that
far are exactly the places where a string of that length occurs. The first
digit is the string's least gram (by hash), so equal strings meet in one
partition and neighbouring ones mostly travel together as one run of bytes.
Within a partition, passes over further digits drop every suffix that no longer
shares its place with another document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 50
GRAM = 12
# Bytes of text that are cut into runs at once, slices whose runs are packed together, and run bytes
# that a partition should get.
SLICE_BYTES = 4_000_000
PACKED_SLICES = 4
PARTITION_BYTES = 24_000_000
# Longest run, in windows, so that a long stretch of one byte stays in small pieces.
LONGEST_RUN = 200
# Slots to which windows are dealt before they are sorted.
SLOT_BITS = 22
# In place of a gram's offset: the whole run is known to repeat an earlier document.
COVERED = 255


def covered_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The stretches of each text that repeat text of an earlier document.

    Returns ``doc_id``, ``mark`` (a hash of the text), ``start`` and ``stop``, in
    bytes: each byte in them is covered by a string of ``window`` bytes that also
    starts in a document with a smaller ``doc_id``. Stretches may touch or overlap.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), mark(), F.col("text").cast("binary").alias("text")
    ).where(F.length("text") >= window)
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    digits = max(1, round(3.5 * total / PARTITION_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=8).compress
        slices = _joined(batches)
        while several := list(islice(slices, PACKED_SLICES)):
            dealt: dict[int, list[tuple[list[np.ndarray], bytes]]] = {}
            for ids, marks, data, ends in several:
                for digit, runs, content in _dealt_runs(ids, marks, data, ends, window, digits):
                    dealt.setdefault(digit, []).append((runs, content))
            for digit, parts in dealt.items():
                packed = [pack(_to_bytes([p[0] for p in parts])), pack(b"".join(p[1] for p in parts))]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (digit, *packed)], ["digit", "runs", "data"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        held: dict[int, list[tuple[np.ndarray, bytes]]] = {}
        for batch in batches:
            for digit, runs, data in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(digit, []).append((_from_bytes(unpack(runs)), data))
        for digit in list(held):
            parts = held.pop(digit)
            runs = np.concatenate([p[0] for p in parts], axis=1)
            data = np.frombuffer(b"".join(unpack(p[1]) for p in parts), np.uint8)
            found = repeated_runs(*runs, data, window)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["doc_id", "mark", "start", "stop"])

    dealt = texts.mapInArrow(deal, "digit long, runs binary, data binary")
    return dealt.repartition(digits, "digit").mapInArrow(sort, "doc_id long, mark long, start long, stop long")


def mark() -> F.Column:
    """Tells apart rows that share a ``doc_id``."""
    return F.hash("text").alias("mark")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in slices of about ``SLICE_BYTES``: ids, marks, all bytes, and where each text ends."""
    ids: list[int] = []
    marks: list[int] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for id_, mark_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            ids.append(id_)
            marks.append(mark_)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield np.array(ids), np.array(marks), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
                ids, marks, texts, size = [], [], [], 0
    if texts:
        yield np.array(ids), np.array(marks), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def _dealt_runs(
    ids: np.ndarray, marks: np.ndarray, data: np.ndarray, ends: np.ndarray, window: int, digits: int
) -> Iterator[tuple[int, list[np.ndarray], bytes]]:
    """Runs of windows with the same least gram, by the partition of that gram."""
    least, gram = _least_grams(data, window)
    doc_starts = np.append(0, ends[:-1])
    valid = np.ones(len(least), dtype=bool)
    for end in ends[:-1]:
        valid[max(0, end - window + 1) : end] = False
    # By the gram, not its place: text that repeats itself, such as a ruled line, stays in long runs.
    new = np.append(True, gram[1:] != gram[:-1]) | np.append(True, ~valid[:-1])
    first = np.flatnonzero(new & valid)
    # A run ends where the next begins, or where its document has no further window.
    doc = np.searchsorted(ends, first, side="right")
    last = np.minimum(np.append(first[1:], len(least)), ends[doc] - window + 1)
    pieces = -(-(last - first) // LONGEST_RUN)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first, last, doc = (np.repeat(x, pieces) for x in (first, last, doc))
    first = first + step * LONGEST_RUN
    last = np.minimum(last, first + LONGEST_RUN)
    gram = gram[first]

    # Of equal runs, the one in the smallest document stands for those in larger ones: it covers them.
    order, same = _equal_runs(data, first, last + window - 1, gram, ids[doc])
    first, last, doc, gram = first[order], last[order], doc[order], gram[order]
    covered = _covered(same, ids[doc])
    # Back in the order of the text, neighbours that are both covered become one.
    order = np.argsort(first)
    first, last, doc, gram, covered = (x[order] for x in (first, last, doc, gram, covered))
    more = np.append(False, covered[1:] & covered[:-1] & (first[1:] == last[:-1]) & (doc[1:] == doc[:-1]))[: len(first)]
    heads = np.flatnonzero(~more)
    last = last[np.append(heads[1:], len(first)) - 1] if len(heads) else last
    first, doc, gram, covered = (x[heads] for x in (first, doc, gram, covered))
    digit = (gram % np.uint64(digits)).astype(np.int64)
    digit[covered] = np.arange(covered.sum()) % digits

    raw = data.tobytes()
    offset = np.where(covered, COVERED, least[first] - first)
    by_digit = np.argsort(digit, kind="stable")
    cuts = np.flatnonzero(np.diff(digit[by_digit], prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        rows = by_digit[a:b]
        rows = rows[np.argsort(first[rows])]
        # A covered run travels without its bytes: nothing is left to compare.
        sizes = np.where(covered[rows], 0, last[rows] - first[rows] + window - 1)
        docs, number = np.unique(doc[rows], return_inverse=True)
        runs = [ids[docs], marks[docs], number, first[rows] - doc_starts[doc[rows]], last[rows] - first[rows], offset[rows]]
        yield int(digit[rows[0]]), runs, b"".join([raw[s : s + n] for s, n in zip(first[rows].tolist(), sizes.tolist()) if n])


# How runs are written: documents' ids and marks; each run's document, place, windows and offset of the least gram.
_TYPES = ("<i8", "<i4", "<i4", "<i8", "<i8", "u1")


def _to_bytes(parts: list[list[np.ndarray]]) -> bytes:
    """The runs of some slices, column by column, each with its first bytes first, which compresses better."""
    columns = [np.concatenate(c) for c in zip(*parts)]
    known = np.cumsum([0, *(len(p[0]) for p in parts[:-1])])
    columns[2] = columns[2] + np.repeat(known, [len(p[2]) for p in parts])
    out = [np.array([len(columns[0]), len(columns[2])], "<i8").tobytes()]
    for column, kind in zip(columns, _TYPES):
        values = np.ascontiguousarray(column, dtype=kind)
        out.append(values.view(np.uint8).reshape(len(values), -1).T.tobytes())
    return b"".join(out)


def _from_bytes(runs: bytes) -> np.ndarray:
    """Rows of document id, mark, place, windows and gram offset, one column for each run."""
    sizes = np.frombuffer(runs, "<i8", 2)
    columns, at = [], 16
    for k, kind in enumerate(_TYPES):
        n, width = int(sizes[int(k > 1)]), np.dtype(kind).itemsize
        flat = np.frombuffer(runs, np.uint8, n * width, at).reshape(width, n)
        columns.append(np.ascontiguousarray(flat.T).view(kind).ravel().astype(np.int64))
        at += n * width
    ids, marks, number, place, windows, offset = columns
    return np.stack([ids[number], marks[number], place, windows, offset])


def _gram_hashes(data: np.ndarray, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A mixed hash of the ``GRAM`` bytes from each of ``places`` (those past the end are zero)."""
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, 0, (1,))[places].copy()
    more = np.ndarray(len(data), f"<u{GRAM - 8}", padded, 8, (1,))[places].astype("<u8")
    words ^= more * np.uint64(0x9E3779B97F4A7C15)
    words *= np.uint64(0xBF58476D1CE4E5B9)
    words ^= words >> np.uint64(31)
    words *= np.uint64(0x94D049BB133111EB)
    return words ^ (words >> np.uint64(29))


def _least_grams(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the place of its gram with the least hash, the first of equals, and that hash."""
    hashes = _gram_hashes(data)
    span = window - GRAM + 1
    n = len(data) - window + 1
    # The upper bits order the grams, the lower ones name the first place within the window's stretch.
    places = np.arange(len(data), dtype=np.int64)
    best, at = hashes[: n + span - 1], places[: n + span - 1]
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        later = best[step:] < best[:-step]
        best, at = np.where(later, best[step:], best[:-step]), np.where(later, at[step:], at[:-step])
        reach += step
    return at, best


def _equal_runs(
    data: np.ndarray, first: np.ndarray, stop: np.ndarray, gram: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts runs with equal bytes together, smallest id first, and which equal the one before."""
    import xxhash

    raw = data.tobytes()
    digest = xxhash.xxh3_64_intdigest
    content = np.fromiter((digest(raw[a:b]) for a, b in zip(first.tolist(), stop.tolist())), np.uint64, len(first))
    order = np.lexsort((ids, gram, content))
    content, gram = content[order], gram[order]
    return order, np.append(False, (content[1:] == content[:-1]) & (gram[1:] == gram[:-1]))[: len(order)]


def repeated_runs(
    ids: np.ndarray, marks: np.ndarray, places: np.ndarray, windows: np.ndarray, offsets: np.ndarray, data: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes of one partition and return the stretches that repeat an earlier document."""
    done = offsets == COVERED
    out = [(ids[done], marks[done], places[done], places[done] + windows[done] + window - 1)]
    ids, marks, places, windows, offsets = (x[~done] for x in (ids, marks, places, windows, offsets))
    starts = np.cumsum(windows + window - 1) - (windows + window - 1)
    # First pass: runs whose gram occurs in one document alone hold nothing that repeats.
    grams = _gram_hashes(data, starts + offsets)
    order = np.lexsort((ids, grams))
    shared = np.zeros(len(ids), dtype=bool)
    shared[order] = _in_several(grams[order], ids[order])
    run = np.flatnonzero(shared)
    # Equal runs of other documents are settled at once; what is left differs somewhere.
    order, same = _equal_runs(data, starts[run], starts[run] + windows[run] + window - 1, grams[run], ids[run])
    run = run[order]
    covered = _covered(same, ids[run])
    whole, run = run[covered], run[~covered]
    run = run[np.argsort(ids[run], kind="stable")]
    out.append((ids[whole], marks[whole], places[whole], places[whole] + windows[whole] + window - 1))
    counts = windows[run]
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    run = np.repeat(run, counts)
    at = starts[run] + step
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    kept = _perhaps_shared(padded, at, np.unique(ids, return_inverse=True)[1].astype(np.int32)[run], window)
    run, at = run[kept], at[kept]
    group = np.zeros(len(at), dtype=np.int64)
    for depth in range(0, window, 8):
        if not len(at):
            break
        digit = np.ndarray(len(data), ">u8", padded, 0, (1,))[at + depth].astype(np.uint64)
        if window - depth < 8:
            digit >>= np.uint64(8 * (8 - (window - depth)))
        order = np.argsort(digit, kind="stable") if depth == 0 else np.lexsort((digit, group))
        digit, group, run, at = digit[order], group[order], run[order], at[order]
        group = np.cumsum(np.append(False, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])))
        several = _in_several(group, ids[run])
        group, run, at = group[several], run[several], at[several]
    if len(at):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(ids[run], first)
        earlier = ids[run] > np.repeat(least, np.diff(np.append(first, len(group))))
        at, run = at[earlier], run[earlier]
        order = np.argsort(at)
        at, run = at[order], run[order]
        begin = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + 1) | (run[1:] != run[:-1]))) if len(at) else at
        end = np.append(begin[1:], len(at)) - 1
        place = places[run[begin]] + at[begin] - starts[run[begin]]
        out.append((ids[run[begin]], marks[run[begin]], place, place + at[end] - at[begin] + window))
    return tuple(np.concatenate(x) for x in zip(*out))


def _perhaps_shared(padded: np.ndarray, at: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """The windows (at ``at``, by ascending ``doc``) that are worth sorting.

    Windows go to slots by a hash of all their bytes, so equal ones meet. A slot whose first and last document are the
    same has no window that another document shares. Each round deals the rest by other bits of the hash.
    """
    hashed = np.zeros(len(at), np.uint64)
    for depth in (*range(0, window - 8, 8), window - 8):
        hashed ^= np.ndarray(len(padded) - 7, "<u8", padded, 0, (1,))[at + depth]
        hashed *= np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
    left = np.arange(len(at))
    lowest, highest = np.empty(1 << SLOT_BITS, np.int32), np.empty(1 << SLOT_BITS, np.int32)
    for shift in (0, 20, 40):
        slot = (hashed[left] >> np.uint64(shift)) & np.uint64((1 << SLOT_BITS) - 1)
        highest[slot] = doc[left]
        lowest[slot[::-1]] = doc[left[::-1]]
        left = left[lowest[slot] != highest[slot]]
    return left


def _covered(same: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the ordered runs equal a run of a smaller document."""
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    return same & (ids > ids[head])


def _in_several(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries of a sorted grouping share their group with another document."""
    if not len(group):
        return np.zeros(0, dtype=bool)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(first, len(group)))
    return np.repeat(np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first), sizes)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the bytes that repeat an earlier one.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept``, the remaining bytes (binary, since a cut may fall
    inside a character). A null text counts as empty. Rows without a ``doc_id``
    are neither cut nor a reason to cut others; rows that share a ``doc_id``
    don't cut each other.
    """
    spans = (
        covered_spans(docs, window).repartition("doc_id", "mark")
        .groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    added = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data, kept, at, n = text.as_py(), [], 0, 0
                for span in sorted(found or [], key=lambda s: (s["start"], s["stop"])):
                    if span["start"] > at or not n:
                        kept.append(data[at : span["start"]])
                        n += 1
                    at = max(at, span["stop"])
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((id_, len(data), len(data) - len(left), n, left))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], added.names)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), mark())
    return texts.join(spans.hint("shuffle_hash"), ["doc_id", "mark"], "left").select("doc_id", "text", "spans").mapInArrow(cut, added)

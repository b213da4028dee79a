"""Best-fit packing of token sequences.

How a corpus is packed depends on its piece lengths alone, and there are only
as many lengths as a sequence has tokens. The plan is therefore made from the
histogram of lengths, in runs of equal sequences, and each piece then finds its
place through its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from segmint.llm.store import stored

# Pieces of one length are ranked in this many parts, and one more for so many pieces, so that a frequent length is no single task.
RANK_PARTS = 64
ROWS_IN_PART = 1_000_000


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go.

    ``counts`` maps a length (1 to ``capacity``) to its number of pieces.
    Returns ``(length, first_rank, end_rank, first_sequence, offset)``: the
    pieces of that length with these ranks go one each to consecutive sequences,
    all at ``offset``.

    Pieces over a third of the capacity fit at most twice in a sequence: from
    the longest down, each is matched with the longest that still fits beside
    it. The others, from the longest down, go to the sequences with the
    smallest gap that takes them; what fits nowhere opens new sequences.
    """
    left = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    open_gaps: list[int] = []
    sequences = 0

    def place(length: int, n: int, first: int, offset: int) -> None:
        plan.append((length, used[length], used[length] + n, first, offset))
        used[length] += n
        left[length] -= n

    def leave(gap: int, first: int, n: int) -> None:
        if gap:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and (left[large[at]] == 0 or (large[at] == length and left[length] == 1)):
            if left[large[at]] == 0:
                large.pop(at)
            at -= 1
        mate = large[at] if at >= 0 else 0
        n = left[length] if not mate else left[length] // 2 if mate == length else min(left[length], left[mate])
        place(length, n, sequences, 0)
        if mate:
            place(mate, n, sequences, length)
        leave(capacity - length - mate, sequences, n)
        sequences += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = open_gaps[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            taken = min(n, left[length])
            place(length, taken, first, capacity - gap)
            leave(gap - length, first, taken)
            if taken < n:
                leave(gap, first + taken, n - taken)
    return plan


def cut_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Cut token ids (``doc_id``, ``ids`` binary, 4 bytes each) into pieces of at most ``capacity`` tokens.

    Adds ``piece`` (from 0), ``start`` (ids of the document before it) and
    ``length``; only the last piece of a document may be shorter than ``capacity``.
    """
    n = F.ceil(F.length("ids") / F.lit(4 * capacity)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(i.alias("piece"), F.substring("ids", i * (4 * capacity) + 1, F.lit(4 * capacity)).alias("ids")),
    )
    return encoded.where(F.length("ids") > 0).select("doc_id", F.explode(pieces).alias("p")).select(
        "doc_id", "p.piece", (F.col("p.piece").cast("long") * capacity).alias("start"),
        (F.length("p.ids") / 4).cast("long").alias("length"), "p.ids",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    any other columns, which are kept. It is read several times, so pass a
    stored table. Sequences are filled from offset 0 without gaps and hold at
    most ``capacity`` tokens. Repeated rows are packed as often as they come.
    """
    # A full piece is a sequence by itself and needs no place among the others; these get negative numbers.
    full = pieces.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    pieces = pieces.where(F.col("length") < capacity)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS + pieces.count() // ROWS_IN_PART))
    dealt = pieces.withColumn("_part", part)
    counts = dealt.groupBy("length", "_part").agg(F.count("*").alias("n"))
    histogram = {int(r["length"]): int(r["n"]) for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    spark = pieces.sparkSession
    plan = spark.createDataFrame(
        packing_plan(histogram, capacity), "length long, first_rank long, end_rank long, first_sequence long, offset long"
    )
    before = F.coalesce(F.sum("n").over(W.partitionBy("length").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = counts.select("length", "_part", before.alias("_before"))
    within = F.row_number().over(W.partitionBy("length", "_part").orderBy(*[c for c in ("doc_id", "piece", *pieces.columns) if c != "length"]))
    ranked = dealt.withColumn("_rank", within - 1).join(parts, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan has a few rows for each length at most, however large the corpus.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank")),
    )
    return placed.select(
        *pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset"
    ).unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Encode whole texts and pack them into training sequences.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``sequence_id``
    and ``offset``. A null or empty text is its end id alone.
    """
    from segmint.llm.tokens import encode_documents

    pieces = stored(cut_pieces(encode_documents(docs, tokenizer_path, end_id), capacity), "pieces")
    return pack(pieces, capacity)

"""Hard negatives for contrastive training.

An anchor's positives are its best rows of its own label. A hard negative has
another label but scores nearly as well: between two shares of a positive's
score. The windows of an anchor's positives overlap, so they aren't searched
one by one. Their upper limits cut all scores into disjoint slots; the best
rows of each slot are kept while blocks of the table are compared, and the
slots from a positive's limit downwards together hold its window's first rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from segmint.llm.groups import whole_groups
from segmint.llm.store import stored

# About how many rows, and how many anchors, are compared in one piece.
ROWS_IN_BLOCK = 4_000
ANCHORS_IN_BLOCK = 8_000
# Anchors whose scores are held at once.
ANCHORS_AT_ONCE = 250

_LONG = np.iinfo(np.int64)
_ITSELF, _OTHER_LABEL, _SAME_LABEL = -1, 0, 1
# From one anchor's scores, how each row relates to it, and its limits: the slots and numbers of the rows to keep.
Choice = Callable[[np.ndarray, np.ndarray, list[int]], tuple[np.ndarray, np.ndarray]]


def mine_hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10,
    least_percent: int = 30, most_percent: int = 90, scale: float = 256.0,
) -> DataFrame:
    """The first ``negatives`` hard negatives for each anchor and positive.

    Both inputs have ``vec_id``, ``embedding`` (an array of numbers) and a whole
    number ``label``. Components count as ``floor(scale * x)``, and a score is
    the inner product with the anchor, so scores are exact whole numbers (those
    beyond the range of a long count as its nearest end). Higher scores come
    first, ties go to the smaller ``vec_id``. A negative's score is at least
    ``least_percent`` and at most ``most_percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``
    and both scores. Rows with a null id, label, vector or component, or a
    component that isn't finite, take no part; vectors of different lengths are
    never compared. Of rows with one id, the one with the least label and vector counts.
    """
    asked, rows = _usable(anchors), _usable(vectors)
    blocks = tuple(-(-max(table.count(), 1) // most) for table, most in ((rows, ROWS_IN_BLOCK), (asked, ANCHORS_IN_BLOCK)))

    def best_of_own_label(scores: np.ndarray, relation: np.ndarray, limits: list[int]) -> tuple[np.ndarray, np.ndarray]:
        own = np.flatnonzero(relation == _SAME_LABEL)
        own = own[np.argsort(-scores[own], kind="stable")[:positives]]
        return np.zeros(len(own), np.int64), own

    def best_of_each_slot(scores: np.ndarray, relation: np.ndarray, limits: list[int]) -> tuple[np.ndarray, np.ndarray]:
        lowest, *upper = limits
        fit = np.flatnonzero((relation == _OTHER_LABEL) & (scores >= lowest) & (scores <= upper[-1]))
        fit = fit[np.argsort(-scores[fit], kind="stable")]
        slots = np.searchsorted(upper, scores[fit])
        place = np.arange(len(fit)) - np.searchsorted(-slots, -slots)
        return slots[place < negatives], fit[place < negatives]

    no_limits = asked.withColumn("limits", F.array().cast("array<long>"))
    found = _compared(no_limits, rows, blocks, scale, best_of_own_label)
    pairs = stored(
        _first(found, positives).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
            _share(F.col("score"), least_percent, F.ceil).alias("lower"), _share(F.col("score"), most_percent, F.floor).alias("upper"),
        ),
        "positives",
    )
    limits = pairs.where("lower <= upper").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.concat(F.array(F.min("lower")), F.array_sort(F.collect_set("upper"))).alias("limits")
    )
    in_slots = _first(_compared(asked.join(limits, "vec_id"), rows, blocks, scale, best_of_each_slot), negatives)
    # At most one list of ``negatives`` for each positive.
    ranked = in_slots.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score").cast("decimal(20,0)")).alias("order"), "vec_id", "score"))).alias("ranked")
    )
    window = F.slice(F.filter("ranked", lambda r: r["score"].between(F.col("lower"), F.col("upper"))), 1, negatives)
    return (
        pairs.join(ranked, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "negative"))
        .select(
            "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
            "positive_score", F.col("negative.score").alias("negative_score"),
        )
    )


def _usable(vectors: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select(
        F.size("embedding").alias("length"), F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"
    )


def _share(score: Column, percent: int, rounded: Callable[[Column], Column]) -> Column:
    return rounded(score.cast("decimal(20,0)") * percent / 100).cast("long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot over all blocks."""
    order = W.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _compared(asked: DataFrame, rows: DataFrame, blocks: tuple[int, int], scale: float, choose: Choice) -> DataFrame:
    """What ``choose`` keeps of each anchor's scores, for every block of rows and block of anchors."""
    row_blocks, anchor_blocks = blocks

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    columns = ["vec_id", "label", "embedding", "limits"]
    held = rows.withColumn("limits", F.lit(None).cast("array<long>")).select(
        "length", own(row_blocks).alias("block"), each(anchor_blocks).alias("anchor_block"), F.lit(0).alias("asks"), *columns
    )
    asking = asked.select("length", each(row_blocks).alias("block"), own(anchor_blocks).alias("anchor_block"), F.lit(1).alias("asks"), *columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            for start, stop in zip(starts, [*starts[1:], table.num_rows]):
                yield from _in_block(table.slice(start, stop - start), choose, scale)

    return (
        held.unionByName(asking).repartition("length", "block", "anchor_block")
        .sortWithinPartitions("length", "block", "anchor_block", "asks", "vec_id", "label", "embedding")
        .mapInArrow(compare, "anchor_id long, slot long, vec_id long, score long")
    )


def _in_block(table: pa.Table, choose: Choice, scale: float) -> Iterator[pa.RecordBatch]:
    """The rows kept for each anchor of one block; rows come before anchors, both sorted by id."""
    ids = table.column("vec_id").to_numpy()
    asks = table.column("asks").to_numpy()
    table = table.filter(pa.array(np.append(True, (ids[1:] != ids[:-1]) | (asks[1:] != asks[:-1]))))
    first = int(np.searchsorted(table.column("asks").to_numpy(), 1))
    if first in (0, table.num_rows):
        return
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    values = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64)
    grid = np.floor(values.reshape(table.num_rows, -1) * scale)
    limits = table.column("limits").slice(first).to_pylist()
    for low in range(first, table.num_rows, ANCHORS_AT_ONCE):
        kept = []
        asked = slice(low, low + ANCHORS_AT_ONCE)
        for i, scores in enumerate(_products(grid[asked], grid[:first]), low):
            relation = np.where(ids[:first] == ids[i], _ITSELF, np.where(labels[:first] == labels[i], _SAME_LABEL, _OTHER_LABEL))
            slots, rows = choose(scores, relation, limits[i - first])
            kept.append((np.full(len(rows), ids[i]), slots, ids[rows], scores[rows]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*kept)], ["anchor_id", "slot", "vec_id", "score"])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    with np.errstate(over="ignore"):
        if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2.0**53:
            return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, _LONG.min, _LONG.max).astype(np.int64)

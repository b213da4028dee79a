"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table of hashes projects each vector on random directions, shifts it and
cuts the line into cells of equal width; the cells together name a bucket. A
query visits the buckets around its own in the order of their estimated chance
to hold a neighbour: the nearer it lies to the walls between, the sooner.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from segmint.llm.groups import whole_groups

# About how many stored vectors, and how many queries, of a bucket are compared in one piece; larger buckets are cut.
BLOCK = 4_000
# Queries whose cosines are held at once.
ASKED_AT_ONCE = 500


@dataclass(frozen=True)
class Hashing:
    """How vectors are hashed: more tables or probes find more, more directions compare less."""

    tables: int = 8
    directions: int = 8
    width: float = 2.0
    probes: int = 110
    seed: int = 7


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5, hashing: Hashing = Hashing()) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine.

    Both inputs have ``vec_id`` and ``embedding`` (an array of numbers).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the
    cosine in double precision. A query never finds its own ``vec_id``; ties go
    to the smaller one. Vectors that are null, empty or zero, hold a null, NaN
    or infinite component, or have a null id take no part; vectors of different
    lengths are never compared. Repeated rows count once.
    """
    indexed = _hashed(vectors, hashing, 1)
    probing = _hashed(queries, hashing, hashing.probes)
    # Both sides of a bucket are cut, and each block of queries meets each block of stored vectors.
    sizes = _blocks(indexed, "blocks").join(_blocks(probing, "asked_blocks"), ["slot", "bucket"])
    stored_rows = indexed.join(sizes, ["slot", "bucket"]).select(
        "slot", "bucket", _own_block("blocks").alias("block"), _each_block("asked_blocks").alias("asked_block"),
        F.lit(0).alias("asks"), "id", "vector",
    )
    asked_rows = probing.join(sizes, ["slot", "bucket"]).select(
        "slot", "bucket", _each_block("blocks").alias("block"), _own_block("asked_blocks").alias("asked_block"),
        F.lit(1).alias("asks"), "id", "vector",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 4):
            yield _nearest_in_groups(table, starts, k)

    found = (
        stored_rows.unionByName(asked_rows)
        .repartition("slot", "bucket", "block", "asked_block")
        .sortWithinPartitions("slot", "bucket", "block", "asked_block", "asks", "id")
        .mapInArrow(search, "query_id long, vec_id long, score double")
        .distinct()
    )
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _blocks(hashed: DataFrame, name: str) -> DataFrame:
    """Into how many blocks the rows of each bucket are cut."""
    return hashed.groupBy("slot", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias(name))


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(blocks))


def _each_block(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def _hashed(vectors: DataFrame, hashing: Hashing, probes: int) -> DataFrame:
    """Each usable vector once for each table and probed bucket; ``vector`` holds its doubles."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
            for id_, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                vector = np.array(values.as_py() or [], dtype=np.float64)
                if len(vector) and np.isfinite(vector).all() and vector.any():
                    by_length.setdefault(len(vector), []).append((id_, vector))
            for length, rows in by_length.items():
                for start in range(0, len(rows), 500):
                    ids = np.array([r[0] for r in rows[start : start + 500]])
                    matrix = np.stack([r[1] for r in rows[start : start + 500]])
                    yield _buckets(ids, matrix, length, hashing, probes)

    usable = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return usable.mapInArrow(compute, "slot long, bucket long, id long, vector binary")


def _buckets(ids: np.ndarray, matrix: np.ndarray, length: int, hashing: Hashing, probes: int) -> pa.RecordBatch:
    """Bucket rows of vectors of one length: the own bucket first, then its likeliest neighbours."""
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rng = np.random.default_rng([hashing.seed, length])
    steps = np.array(list(product((0, -1, 1), repeat=hashing.directions))) if probes > 1 else np.zeros((1, hashing.directions), int)
    mix = rng.integers(1, 2**62, hashing.directions) * 2 + 1
    slots, buckets = [], []
    for table in range(hashing.tables):
        place = unit @ rng.normal(size=(length, hashing.directions)) / hashing.width + rng.uniform(size=hashing.directions)
        cell = np.floor(place).astype(np.int64)
        below = place - cell
        # Squared distance to the walls that a step crosses.
        far = below**2 @ (steps == -1).T + (1 - below) ** 2 @ (steps == 1).T
        nearest = np.argsort(far, axis=1, kind="stable")[:, :probes]
        buckets.append((cell @ mix)[:, None] + (steps @ mix)[nearest])
        slots.append(np.full(buckets[-1].shape, length * hashing.tables + table))
    each = buckets[0].shape[1] * hashing.tables
    raw = matrix.astype("<f8")
    vectors = pa.array([row.tobytes() for row in raw], pa.binary()).take(pa.array(np.repeat(np.arange(len(ids)), each)))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate(slots, axis=1).ravel()), pa.array(np.concatenate(buckets, axis=1).ravel()),
            pa.array(np.repeat(ids, each)), vectors,
        ],
        ["slot", "bucket", "id", "vector"],
    )


def _nearest_in_groups(table: pa.Table, starts: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best pairs of each query over all groups of one table."""
    asks = table.column("asks").to_numpy()
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start, stop in zip(starts, [*starts[1:], table.num_rows]):
        first = start + int(np.searchsorted(asks[start:stop], 1))
        if start == first or first == stop:
            continue
        rows = np.stack([np.frombuffer(v.as_buffer(), "<f8") for v in vectors[start:stop]])
        lengths = np.sqrt(np.einsum("ij,ij->i", rows, rows))
        known = slice(0, first - start)
        for low in range(first - start, stop - start, ASKED_AT_ONCE):
            asked = slice(low, min(low + ASKED_AT_ONCE, stop - start))
            cosines = np.round((rows[asked] @ rows[known].T) / lengths[asked, None] / lengths[known], 12)
            cosines[ids[start:stop][asked, None] == ids[start:first]] = -np.inf
            # Rows are sorted by id, so a stable sort settles ties.
            best = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
            q, c = np.repeat(np.arange(len(best)), best.shape[1]), best.ravel()
            real = np.isfinite(cosines[q, c])
            q, c = q[real] + low, c[real]
            exact = np.einsum("ij,ij->i", rows[q], rows[c]) / (lengths[q] * lengths[c])
            pairs.append((ids[start + q], ids[start + c], exact))
    if not any(len(p[0]) for p in pairs):
        return pa.RecordBatch.from_pylist([], pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
    query, found, score = (np.concatenate(x) for x in zip(*pairs))
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (found[1:] != found[:-1]))
    query, found, score = query[new], found[new], score[new]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    keep = place < k
    return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (query, found, score)], ["query_id", "vec_id", "score"])

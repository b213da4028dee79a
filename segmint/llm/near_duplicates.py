"""Near-duplicate texts by 64-bit similarity fingerprints.

Texts whose fingerprints differ in few bits are linked, and linked texts form
groups. Pairs are found by the generalised pigeonhole principle: with the bits
dealt to ``m`` parts and thresholds that sum to ``max_distance - m + 1``, two
fingerprints within ``max_distance`` bits are within the threshold of at least
one part. Correlated bits share a part, and the thresholds are the cheapest by
the candidate counts expected from the bits' own statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.components import connected_components
from segmint.llm.groups import whole_groups
from segmint.llm.store import restored, set_apart, stored

BITS = 64
SEED = 42
# Most fingerprints that are compared with each other in one piece; larger groups are cut into blocks.
BLOCK = 20_000
# What one more key of a fingerprint costs, in comparisons of two fingerprints.
KEY_COST = 200.0


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text, unsigned.

    Words are runs without ASCII white space, A-Z in lower case. Each run of
    ``shingle_words`` words, repeats included, votes with the bits of its
    XXH64; a bit is set if more than half of them have it. A shorter text is
    one shingle, a text without words has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - shingle_words]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s : e - 1], SEED) for s, e in zip(starts, ends[shingle_words - 1 :])), "<u8", len(starts)
    )
    votes = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[k : k + 65_536].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it is in.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``: the
    smallest ``doc_id`` that can be reached over links between fingerprints
    that differ in at most ``max_distance`` bits; a document without a near
    duplicate is its own group. Null and empty texts have fingerprint zero and
    are linked like any other. Repeated rows come back as often as they came.
    Rows without a ``doc_id`` are grouped too, but never name a group unless
    nothing else is in it (then ``component_id`` is null).
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(hamming_links(distinct.select("fingerprint"), max_distance))
    labelled = stored(
        distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
        ),
        "groups",
    )
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest ``doc_id``.

    Rows that share ``doc_id`` and text count as one; a row without a
    ``doc_id`` is told apart by its text.
    """
    keyed = set_apart(docs, "doc_id", "text").withColumn("_key", F.coalesce("doc_id", F.xxhash64("text")))
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words, max_distance)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    kept = keyed.join(first.hint("shuffle_hash"), "_key", "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["_key", "_text"])
    return restored(kept, docs, "doc_id", "text")


def hamming_links(prints: DataFrame, max_distance: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct values in a long column ``fingerprint``. Not
    every close pair is listed, but any two are joined by a chain of links,
    each at most ``max_distance`` long: groups of many close fingerprints give
    about one link for each member instead of one for each pair.
    """
    n, together = _bit_counts(prints)
    masks = choose_masks(n, together, max_distance)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(m).alias("mask")) for i, m in enumerate(masks)]))
    probes = prints.select("fingerprint", keys.alias("k")).select(
        F.col("k.slot").alias("slot"), F.col("fingerprint").bitwiseAND(F.col("k.mask")).alias("key"), "fingerprint"
    )
    crowded = (
        probes.groupBy("slot", "key").count().where(F.col("count") > block)
        .select("slot", "key", F.ceil(F.col("count") / (block // 2)).cast("int").alias("blocks"))
    )
    # A crowded group is cut into blocks, and each pair of blocks is compared on its own.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
        )
    )
    dealt = probes.join(crowded, ["slot", "key"], "left").select("slot", "key", F.explode(pairs).alias("pair"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            a, b = close_links(starts, values, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        dealt.repartition("slot", "key", "pair").sortWithinPartitions("slot", "key", "pair")
        .mapInArrow(link, "a long, b long")
    )


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            n += len(values)
        cells = np.append(total.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    rows = prints.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in rows:
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def choose_masks(n: int, together: np.ndarray, max_distance: int) -> list[int]:
    """The bits that form each key: fingerprints within ``max_distance`` share a key.

    Tries every number of parts, finds the cheapest thresholds of each by
    dynamic programming and returns the masks (signed 64-bit) of the best.
    """
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    agree = np.clip(share**2 + (1 - share) ** 2, 0.5, 1.0)

    def candidates(part: list[int], threshold: int) -> float:
        """Expected pairs that differ in at most ``threshold`` bits of ``part``."""
        odds = np.array([1.0, *[0.0] * threshold])
        for bit in part:
            odds[1:] = odds[1:] * agree[bit] + odds[:-1] * (1 - agree[bit])
            odds[0] *= agree[bit]
        return float(n) * n / 2 * float(odds.sum())

    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for m in range(1, max_distance + 2):
        parts = _related_parts(related, m)
        # plans[s]: the cheapest thresholds so far that sum to s; a threshold of -1 leaves a part out.
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in parts:
            grown: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for total, (cost, chosen) in plans.items():
                for t in range(-1, max_distance + 1):
                    more = 0.0 if t < 0 else (n * KEY_COST + candidates(part, t)) * comb(len(part), t)
                    if total + t not in grown or cost + more < grown[total + t][0]:
                        grown[total + t] = (cost + more, [*chosen, (part, t)])
            plans = grown
        plan = plans[max_distance - m + 1]
        if best is None or plan[0] < best[0]:
            best = plan
    masks = []
    for part, threshold in best[1]:
        if threshold >= 0:
            for left_out in combinations(part, threshold):
                mask = sum(1 << bit for bit in part if bit not in left_out)
                masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _related_parts(related: np.ndarray, m: int) -> list[list[int]]:
    """Deal the bits to ``m`` parts of about equal size, each bit to those it varies with."""
    left = list(range(BITS))
    parts = []
    for k in range(m):
        part = [left.pop(0)]
        while len(part) < BITS // m + (k < BITS % m):
            nearest = max(left, key=lambda bit: related[bit, part].mean())
            left.remove(nearest)
            part.append(nearest)
        parts.append(part)
    return parts


def close_links(starts: np.ndarray, values: np.ndarray, max_distance: int, small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the values of each group that are within ``max_distance`` bits.

    ``starts`` holds the place of each group's first value. Groups of up to ``small`` values are compared pair
    by pair; in larger ones each value is expanded once, over those not yet reached.
    """
    sizes = np.diff(np.append(starts, len(values)))
    groups = np.repeat(np.arange(len(sizes)), sizes)
    large = np.repeat(sizes > small, sizes)
    a, b = [values[:0]], [values[:0]]
    g, v = groups[~large], values[~large]
    for step in range(1, small):
        near = (g[step:] == g[:-step]) & (np.bitwise_count(v[step:] ^ v[:-step]) <= max_distance)
        a.append(v[:-step][near])
        b.append(v[step:][near])
    for start, size in zip(starts[sizes > small], sizes[sizes > small]):
        rest = np.unique(values[start : start + size])
        frontier: list[np.uint64] = []
        while len(rest):
            if not frontier:
                frontier, rest = [rest[0]], rest[1:]
            value = frontier.pop()
            near = np.bitwise_count(rest ^ value) <= max_distance
            if near.any():
                reached = rest[near]
                rest = rest[~near]
                frontier.extend(reached)
                a.append(np.full(len(reached), value, dtype=np.uint64))
                b.append(reached)
    return np.concatenate(a), np.concatenate(b)

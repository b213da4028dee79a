"""Mixing the documents of several sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from segmint.llm.store import restored, set_apart, stored

WORD = r"[^\x20\x09-\x0D]+"


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 20,
) -> DataFrame:
    """How often each document appears in the mix, next to the document's own columns.

    A document's size is its number of words (a null text has none). Sources,
    in code point order with null last, take the ``weights`` in turn and share
    ``total_share`` times all words. No source gets more than ``most_repeats``
    times its own size; what it can't take goes to the others by weight. A
    source's rate is its target over its size: each document appears
    floor(rate) times, and once more with the rest as probability, decided by a
    hash of its ``doc_id`` and text so that reruns agree and repeated rows are
    treated alike.

    Adds ``_size``, ``_source_size``, ``_target`` and ``_copies``; the names
    start with an underscore so as not to meet the documents' own columns.
    """
    sized = docs.withColumn("_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("_size").alias("size")), weights, total_share, most_repeats
    ).select(F.col("source").alias("_of"), F.col("size").alias("_source_size"), F.col("target").alias("_target"))
    # Stored, so that Spark knows its size: as small as it is, it goes to the documents, not they to it.
    targets = stored(targets, "source-targets")
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(F.lit(0.0))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (
        sized.join(targets, sized.source.eqNullSafe(targets._of), "left").drop("_of")
        .withColumn("_copies", (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).cast("int"))
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, most_repeats: float
) -> DataFrame:
    """Each source's ``target`` from its ``size``.

    Sources at their limit are those with the smallest limit for their weight.
    Going through them in that order, the level (words for each unit of
    weight) that the rest could share is known at every step; the first (and highest) level
    that no remaining source exceeds is the one at which all words are dealt.
    """
    in_turn = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    limited = sizes.withColumn("weight", in_turn).withColumn("most", F.col("size") * F.lit(float(most_repeats)))
    order = W.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy(F.lit(1))
    level = (
        F.sum("size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        limited.withColumn("level", level)
        .withColumn("shared", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
        .select("source", "size", F.least("most", F.coalesce(F.col("shared") * F.col("weight"), "most")).alias("target"))
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents, each as often as ``with_copies`` says, with their own columns alone."""
    needed = ("doc_id", "text", "source")
    mixed = with_copies(set_apart(docs, *needed), **options).where("_copies > 0")
    return restored(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))), docs, *needed)

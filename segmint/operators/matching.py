"""Customer-to-group matching.

A customer's overlap with a group is the number of distinct trimmed tags
the two arrays share. Instead of joining every customer to every group,
each Arrow batch of customers becomes a 0/1 matrix of the tags they hold, and one
product with the catalog's matrix (tags by groups) gives all shared-tag counts of the batch.

The catalog is a small dimension and goes to every task. Nothing is shuffled, sorted or kept
besides a batch, however many customers there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.columns import empty_if_null, tag_set
from segmint.operators.scoring import CUSTOMER_KEYS, repeated_tags


def _numbered_groups(groups: DataFrame) -> DataFrame:
    """Catalog rows numbered in ``group_uuid`` order (binary, NULL last).

    The number tells catalog rows apart when a ``group_uuid`` repeats, and
    the lowest number among equally good rows is the lowest group id. The
    catalog is a small dimension, so numbering it in one ordered window is
    cheap.
    """
    order = Window.orderBy(F.col("group_uuid").asc_nulls_last(), F.col("tags").cast("string"))
    return groups.select("group_uuid", "tags").withColumn("group_row", F.row_number().over(order).cast("long"))


def group_tag_index(groups: DataFrame) -> DataFrame:
    """``(tag, group_row)``: one row per distinct trimmed tag of a numbered catalog row."""
    return _numbered_groups(groups).select("group_row", F.explode(tag_set("tags")).alias("tag"))


# Counts held at a time: customers of a batch times catalog rows.
_CELLS = 4_000_000


def _shared_tags(groups: DataFrame) -> tuple[list[str | None], Callable[[pa.ListArray], Iterator[np.ndarray]]]:
    """The distinct ``group_uuid`` in binary order (NULL last), and a function from customers' tags to their overlaps.

    It yields matrices with a row for each customer and a column for each ``group_uuid``, which
    counts the highest overlap among its catalog rows.
    """
    catalog = sorted(groups.select("group_uuid", tag_set("tags").alias("tags")).collect(), key=lambda g: (g["group_uuid"] is None, g["group_uuid"] or ""))
    ids = [g["group_uuid"] for g in catalog]
    first = [i for i, name in enumerate(ids) if i == 0 or name != ids[i - 1]]
    place = {tag: i for i, tag in enumerate(sorted({t for g in catalog for t in g["tags"] or []}))}
    has = np.zeros((len(place), len(catalog)), "float32")
    for i, g in enumerate(catalog):
        has[[place[t] for t in g["tags"] or []], i] = 1
    known = list(place)

    def overlaps(tags: pa.ListArray) -> Iterator[np.ndarray]:
        step = max(1, _CELLS // max(1, len(ids)))
        for start in range(0, len(tags), step):
            some = tags.slice(start, step)
            owner = np.repeat(np.arange(len(some)), pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False))
            found = pc.fill_null(pc.index_in(some.flatten(), value_set=pa.array(known, pa.string())), len(known)).to_numpy(zero_copy_only=False)
            held = np.zeros((len(some), len(known) + 1), "float32")
            held[owner, found] = 1
            yield np.maximum.reduceat(held[:, :-1] @ has, first, axis=1).astype("int64")

    return [ids[i] for i in first], overlaps


def score_overlaps(cust_tags: DataFrame, groups: DataFrame, highest_only: bool = False) -> DataFrame:
    """``(exec_date, cust_uuid, group_uuid, overlap)`` for every pair sharing a tag.

    Comparison is exact after trimming Unicode white space; ``''`` matches
    nothing. A ``group_uuid`` on several catalog rows keeps its highest
    overlap. With ``highest_only``, only the groups that share the most tags with a customer are returned.
    ``cust_tags`` has one row for each date and customer.
    """
    names, overlaps = _shared_tags(groups)

    @F.arrow_udf("array<struct<group_uuid: string, overlap: long>>")
    def shared(tags: pa.Array) -> pa.Array:
        parts = []
        for counts in overlaps(tags):
            wanted = (counts > 0) & (counts == counts.max(axis=1, keepdims=True)) if highest_only else counts > 0
            ends = np.concatenate([[0], np.cumsum(wanted.sum(axis=1))]).astype("int32")
            of_group = pa.array(names, pa.string()).take(pa.array(np.nonzero(wanted)[1]))
            parts.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([of_group, pa.array(counts[wanted])], ["group_uuid", "overlap"])))
        return pa.concat_arrays(parts)

    return (cust_tags if names else cust_tags.limit(0)).select(*CUSTOMER_KEYS, F.inline(shared(tag_set("tags"))))


def assign_groups(counted: DataFrame, groups: DataFrame) -> DataFrame:
    """The best group of every customer, next to the tags it was matched by.

    ``counted`` has one row for each date and customer with ``tag_counts``.
    Adds ``group_uuid`` and ``overlap``: most shared tags win, ties go to the
    lowest ``group_uuid`` (NULL last), and no shared tag gives ``''`` (never
    NULL). An empty catalog assigns nobody: no rows.
    """
    names, overlaps = _shared_tags(groups)

    @F.arrow_udf("struct<group_uuid: string, overlap: long>")
    def best(tags: pa.Array) -> pa.Array:
        parts = []
        for counts in overlaps(tags):
            most = counts.max(axis=1)
            # The first of equal counts is the lowest group; the last name stands for no group.
            chosen = np.where(most > 0, counts.argmax(axis=1), len(names))
            parts.append(pa.StructArray.from_arrays([pa.array([*names, ""], pa.string()).take(pa.array(chosen)), pa.array(most)], ["group_uuid", "overlap"]))
        return pa.concat_arrays(parts)

    matched = (counted if names else counted.limit(0)).withColumn("best", best(F.col("tag_counts.tag_name")))
    return matched.select(*CUSTOMER_KEYS, "tag_counts", "best.group_uuid", "best.overlap")


def best_group(cust_tags: DataFrame, groups: DataFrame) -> DataFrame:
    """``assign_groups`` for customers whose ``tags`` are an array of any names; they are trimmed, and repeats don't count."""
    counted = cust_tags.select(
        *CUSTOMER_KEYS, F.transform(tag_set("tags"), lambda t: F.struct(t.alias("tag_name"), F.lit(1).cast("long").alias("n"))).alias("tag_counts")
    )
    return assign_groups(counted, groups).drop("tag_counts")


def assignment_audit(assigned: DataFrame, groups: DataFrame, stamp: str) -> DataFrame:
    """Assignments with the customer's tags, the group's stored tags and the run stamp.

    A NULL customer id gets no tags. A real assignment joins every catalog row
    of its group (a repeated group id repeats the row); ``''`` joins nothing.
    Arrays are never NULL: missing ones are ``[]``.
    """
    g = groups.select(F.col("group_uuid").alias("g_uuid"), F.col("tags").alias("g_tags"))
    joined = assigned.join(g, (assigned["group_uuid"] == g["g_uuid"]) & (assigned["overlap"] > 0), "left")
    return joined.select(
        "exec_date",
        F.lit(stamp).alias("create_datetime"),
        "cust_uuid",
        empty_if_null(F.when(F.col("cust_uuid").isNotNull(), repeated_tags())).alias("cust_tags"),
        "group_uuid",
        empty_if_null("g_tags").alias("group_tags"),
    )


def tie_report(overlaps: DataFrame) -> DataFrame:
    """Customers whose positive best overlap is reached by two or more groups.

    Two aggregations on the customer key, no self-join: first per overlap
    level, then the top level per customer.
    """
    per_level = overlaps.groupBy(*CUSTOMER_KEYS, "overlap").agg(
        # A group without an id ties like any other.
        (F.count_distinct("group_uuid") + F.max(F.col("group_uuid").isNull().cast("bigint"))).alias("tied_groups"),
        F.min("group_uuid").alias("chosen"),
    )
    top = per_level.groupBy(*CUSTOMER_KEYS).agg(
        F.max(F.struct("overlap", "tied_groups", "chosen")).alias("top")
    )
    return top.select(
        *CUSTOMER_KEYS,
        F.col("top.overlap").alias("overlap"),
        F.col("top.tied_groups").alias("tied_groups"),
        F.col("top.chosen").alias("chosen"),
    ).filter((F.col("overlap") >= 1) & (F.col("tied_groups") >= 2))

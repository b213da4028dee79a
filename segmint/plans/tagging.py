"""Entry points for scoring, tagging and matching over a data folder.

Each function takes ``(spark, data_dir)`` plus optional parameters and
returns a lazy DataFrame over the folder's ``customer_feed``, ``tag_rules``
and ``group_catalog`` tables.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.columns import run_stamp
from segmint.operators import matching, scoring
from segmint.plans.defaults import REPORT_DATE, RUN_TIME
from segmint.sources.store import append_log, new_run_dir, read_snapshot
from segmint.sources.tables import read_feed, read_table
from pyspark.sql import types as T


def _feed(spark: SparkSession, data_dir: str, exec_date: str | None = None) -> DataFrame:
    feed = read_feed(spark, data_dir)
    if exec_date is not None:
        feed = feed.filter(F.col("feed_date") == F.lit(exec_date))
    return feed


def feed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed row: business date, customer id and the 67 tag scores."""
    return scoring.score_features(_feed(spark, data_dir))


def feed_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed row, tag and non-NULL score."""
    return scoring.unpivot_scores(feed_scores(spark, data_dir))


def passing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows that reach an enabled threshold of the same exact tag name."""
    return scoring.apply_thresholds(
        feed_scores_long(spark, data_dir), read_table(spark, data_dir, "tag_rules")
    )


def counts_for(spark: SparkSession, data_dir: str, exec_date: str | None = None) -> DataFrame:
    """The daily tag snapshot in its stored form, with a count for each tag, as a lazy plan."""
    return scoring.count_tags(_feed(spark, data_dir, exec_date), read_table(spark, data_dir, "tag_rules"))


def tags_for(spark: SparkSession, data_dir: str, exec_date: str | None = None) -> DataFrame:
    """The daily tag snapshot, for one date or all dates, as a lazy plan."""
    return scoring.customer_tags_from_feed(
        _feed(spark, data_dir, exec_date), read_table(spark, data_dir, "tag_rules")
    )


def stored_counts(spark: SparkSession, data_dir: str, exec_date: str | None = None) -> DataFrame:
    """``counts_for``, written one directory per date and read back."""
    out = new_run_dir(spark, "customer_tags")
    counted = counts_for(spark, data_dir, exec_date)
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("exec_date").parquet(out)
    return read_snapshot(spark, out, counted.drop("exec_date").schema)


def customer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tag snapshots of every feed date: each customer's tags in order, repeats kept."""
    return stored_counts(spark, data_dir).select("exec_date", "cust_uuid", scoring.repeated_tags().alias("tags"))


def customer_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tag snapshots as one row for each customer and tag, so that no row grows with the feed."""
    return scoring.one_row_per_tag(stored_counts(spark, data_dir)).withColumnRenamed("n", "occurrences")


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_catalog")


def customer_group_overlaps(
    spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE
) -> DataFrame:
    """Shared-tag counts of every (customer, group) pair of one date that share a tag."""
    return matching.score_overlaps(tags_for(spark, data_dir, exec_date), _groups(spark, data_dir))


def assignments_for(
    spark: SparkSession, data_dir: str, exec_date: str | None, groups: DataFrame | None = None
) -> DataFrame:
    """Best group per tagged customer, with ``tag_counts``; no rows at all when the catalog is empty."""
    groups = groups if groups is not None else _groups(spark, data_dir)
    return matching.assign_groups(counts_for(spark, data_dir, exec_date), groups)


def best_group_assignments(
    spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE
) -> DataFrame:
    """The best group of every tagged customer of one date, written as that date's assignments."""
    out = new_run_dir(spark, "assignments")
    assignments_for(spark, data_dir, exec_date).drop("exec_date", "tag_counts").write.mode("overwrite").parquet(
        f"{out}/exec_date={exec_date}"
    )
    schema = T.StructType(
        [
            T.StructField("cust_uuid", T.StringType()),
            T.StructField("group_uuid", T.StringType()),
            T.StructField("overlap", T.LongType()),
        ]
    )
    return read_snapshot(spark, out, schema, exec_date).select(
        "exec_date", "cust_uuid", "group_uuid", "overlap"
    )


def assignment_audit(
    spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE, run_time: datetime = RUN_TIME,
    log_dir: str | None = None,
) -> DataFrame:
    """Append one date's assignments, with customer tags, group tags and run stamp, to the log in ``log_dir``.

    Returns the rows of this run; a rerun appends again.
    """
    groups = _groups(spark, data_dir)
    audit = matching.assignment_audit(assignments_for(spark, data_dir, exec_date, groups), groups, run_stamp(run_time))
    path = f"{log_dir or new_run_dir(spark, 'assignment_log')}/run_id={uuid.uuid4().hex}"
    append_log(audit, path)
    return spark.read.schema(audit.schema).parquet(path)


def tie_report(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE) -> DataFrame:
    """Tagged customers of one date whose best overlap several groups reach."""
    return matching.tie_report(matching.score_overlaps(tags_for(spark, data_dir, exec_date), _groups(spark, data_dir), highest_only=True))


def preview_assignments(
    spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE, n: int = 10
) -> DataFrame:
    """The first ``n`` assignments of one date by customer id (NULL last): a top-k look."""
    return assignments_for(spark, data_dir, exec_date).drop("tag_counts").orderBy(
        F.col("cust_uuid").asc_nulls_last()
    ).limit(n)

"""Builders of small feed tables for tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from segmint.sources.feed import LANDED_COLUMNS, landed_feed_schema


def feed_frame(spark: SparkSession, rows: list[dict], feed_date: str = "20240101",
               source_file: str = "landing/feed_20240101.csv",
               landed_at: datetime = datetime(2024, 1, 1, 1, 0, tzinfo=timezone.utc)) -> DataFrame:
    """A landed feed with the given column values; unspecified columns are NULL."""
    full = []
    for r in rows:
        values = {"source_file": source_file, "feed_date": feed_date, "landed_at": landed_at}
        values.update(r)
        full.append(tuple(values.get(c) for c in LANDED_COLUMNS))
    return spark.createDataFrame(full, landed_feed_schema())


def rules_frame(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rules, "tag_name string, threshold bigint, enabled boolean")


def groups_frame(spark: SparkSession, groups: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [(g, t, None, None, None, None) for g, t in groups],
        "group_uuid string, tags array<string>, compliance string, prompt string, "
        "description string, marketing_copy string",
    )

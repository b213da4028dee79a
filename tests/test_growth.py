"""What grows with the feed stays thin: few batches for a backlog, no shuffles in matching, digests instead of rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from segmint.operators import matching, quality, scoring
from segmint.sources.feed import LANDED_COLUMNS, landed_feed_schema

RULES = "tag_name string, threshold long, enabled boolean"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feed(spark, rows: list[dict]):
    """Made-up feed rows; columns that aren't given are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in LANDED_COLUMNS) for row in rows], landed_feed_schema())


def test_matching_stays_in_the_customers_row(spark):
    counted = spark.createDataFrame(
        [("20240304", "a", [("T1", 1), ("T2", 3)]), ("20240304", None, [("T9", 1)])],
        "exec_date string, cust_uuid string, tag_counts array<struct<tag_name: string, n: long>>",
    )
    groups = spark.createDataFrame([("g2", ["T1", "T2"]), ("g1", [" T2 ", "T1"]), ("g1", ["T1"]), (None, ["T1", "T2"])], "group_uuid string, tags array<string>")
    assigned = matching.assign_groups(counted, groups)
    assert "Exchange" not in _plan(assigned)
    assert {(r["cust_uuid"], r["group_uuid"], r["overlap"]) for r in assigned.collect()} == {("a", "g1", 2), (None, "", 0)}
    tags = counted.select("exec_date", "cust_uuid", F.col("tag_counts.tag_name").alias("tags"))
    overlaps = matching.score_overlaps(tags, groups)
    assert "Exchange" not in _plan(overlaps)
    assert {(r["group_uuid"], r["overlap"]) for r in overlaps.collect()} == {("g1", 2), ("g2", 2), (None, 2)}


def test_repeated_ids_compare_digests(spark):
    rows = [{"IDENTIFIER_ID": "a", "I_VIP": vip, "source_file": file, "feed_date": "20240304"} for vip, file in ((None, "f"), ("", "f"), ("", "g"))]
    found = quality.feed_repeated_ids(_feed(spark, [*rows, {"IDENTIFIER_ID": "b", "source_file": "f", "feed_date": "20240304"}]))
    assert "Join" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("20240304", "a", 3, 2, 2)]


def test_scoring_stays_small_enough_to_be_compiled(spark, capsys):
    rows = [{"IDENTIFIER_ID": "a", "P_CUBECARD": flag, "MY_3C": 900, "feed_date": "20240304"} for flag in ("TRUE", "true", "yes", "", None)]
    feed = _feed(spark, rows)
    every_tag = spark.createDataFrame([(tag, 700, True) for tag in scoring.SCORE_NAMES], RULES)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan has no code yet
    try:
        scoring.tag_sums(feed, every_tag).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods

    limits = spark.createDataFrame([("P_CUBECARD", 1000, True), ("P_CUBECARD", 0, True), ("P_CUBECARD_NA", 1, True), ("MY_3C", 901, True)], RULES)
    [found] = scoring.tag_sums(feed, limits).collect()
    assert (found["P_CUBECARD"], found["P_CUBECARD_NA"], found["MY_3C"]) == (7, 3, 0)

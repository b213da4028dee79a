"""Landed CSV files: what survives, what is refused, and what a stream of them leaves behind. All rows are made up."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from segmint.operators import scoring
from segmint.sources.feed import FEED_COLUMNS, read_customer_csv
from tests.feed_rows import  rules_frame

RUN = datetime(2024, 1, 1, 16, 30, tzinfo=timezone.utc)
RULES = [("MY_NEWPARENT", 1000, True), ("MY_FOODIE", 500, True), ("P_XYZCouponLTD", 1000, True)]
GROUPS = [("g1", ["MY_NEWPARENT"]), ("g2", ["MY_FOODIE", "P_XYZCouponLTD"])]


def _line(**values) -> str:
    return ",".join(str(values.get(c, "")) for c in FEED_COLUMNS)


def _write(path: str, *lines: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([",".join(f"h{i}" for i in range(len(FEED_COLUMNS))), *lines]) + "\n")


def test_null_and_empty_score_differently(spark, scratch_dir):
    _write(f"{scratch_dir}/x.csv", _line(IDENTIFIER_ID="c1", P_XYZCOUPONLTD='""'), _line(IDENTIFIER_ID="c2"))
    tags = scoring.customer_tags_from_feed(
        read_customer_csv(spark, f"{scratch_dir}/x.csv").selectExpr("*", "'d' AS feed_date"), rules_frame(spark, RULES)
    )
    assert [(r["cust_uuid"], r["tags"]) for r in tags.collect()] == [("c1", ["P_XYZCouponLTD"])]

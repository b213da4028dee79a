"""Hand-worked segmentation case: six customers, four groups, five thresholds.

All customer ids, values and groups are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from segmint.functions.columns import parse_tag_list
from segmint.operators import matching, scoring
from tests.feed_rows import feed_frame, groups_frame, rules_frame

CUSTOMERS = [
    {"IDENTIFIER_ID": "c1", "MY_NEWPARENT": "true", "P_CUBECARD": "true", "I_VIP": "H", "MY_FOODIE": 800},
    {"IDENTIFIER_ID": "c2", "MY_NEWPARENT": "Y", "P_CUBECARD": "TRUE", "I_VIP": "X", "MY_FOODIE": 499},
    {"IDENTIFIER_ID": "c3", "MY_NEWPARENT": "false"},
    {"IDENTIFIER_ID": "c4", "MY_NEWPARENT": "TRUE", "P_CUBECARD": "true", "I_VIP": "V",
     "P_XYZCOUPONLTD": "A1", "MY_FOODIE": 500},
    {"IDENTIFIER_ID": "c5", "P_CUBECARD": "true", "I_VIP": "S", "MY_FOODIE": 0},
    {"IDENTIFIER_ID": "c6", "MY_NEWPARENT": "true", "P_CUBECARD": "true", "I_VIP": "h"},
]
RULES = [
    ("MY_NEWPARENT", 1000, True), ("P_CUBECARD", 1000, False), ("P_CUBECARD_NA", 1000, True),
    ("I_VIP", 1000, True), ("P_XYZCouponLTD", 1000, True), ("MY_FOODIE", 500, True),
]
UPLOADED_GROUPS = [
    ("g1", "['MY_NEWPARENT', 'MY_FOODIE']"),
    ("g2", "['I_VIP', 'P_XYZCouponLTD', 'MY_FOODIE']"),
    ("g3", "[]"),
    ("g4", None),
]


def _groups(spark):
    raw = spark.createDataFrame(UPLOADED_GROUPS, "group_uuid string, tags string")
    parsed = [(r["group_uuid"], r["t"]) for r in raw.select("group_uuid", parse_tag_list("tags").alias("t")).collect()]
    return groups_frame(spark, parsed)


def test_tags_assignments_and_audit(spark):
    feed = feed_frame(spark, CUSTOMERS)
    tags = scoring.customer_tags_from_feed(feed, rules_frame(spark, RULES))
    counted = scoring.count_tags(feed, rules_frame(spark, RULES))
    got_tags = {r["cust_uuid"]: r["tags"] for r in tags.collect()}
    assert got_tags == {
        "c1": ["I_VIP", "MY_FOODIE", "MY_NEWPARENT"],
        "c3": ["P_CUBECARD_NA"],
        "c4": ["I_VIP", "MY_FOODIE", "MY_NEWPARENT", "P_XYZCouponLTD"],
        "c5": ["I_VIP"],
        "c6": ["MY_NEWPARENT"],
    }
    groups = _groups(spark)
    best = matching.assign_groups(counted, groups)
    assert {r["cust_uuid"]: r["group_uuid"] for r in best.collect()} == {
        "c1": "g1", "c3": "", "c4": "g2", "c5": "g2", "c6": "g1"
    }
    audit = matching.assignment_audit(best, groups, "202401020030").collect()
    assert len(audit) == 5
    c3 = [r for r in audit if r["cust_uuid"] == "c3"][0]
    assert c3["group_tags"] == [] and c3["group_uuid"] == ""
    c4 = [r for r in audit if r["cust_uuid"] == "c4"][0]
    assert c4["group_tags"] == ["I_VIP", " P_XYZCouponLTD", " MY_FOODIE"]
    assert {r["create_datetime"] for r in audit} == {"202401020030"}


def test_repeated_rows_and_rules_repeat_tags(spark):
    rows = [{"IDENTIFIER_ID": "c1", "MY_NEWPARENT": "true"}] * 2 + [{"IDENTIFIER_ID": None, "MY_NEWPARENT": "true"}]
    rules = RULES + [("MY_NEWPARENT", 1000, True)]
    tags = scoring.customer_tags_from_feed(feed_frame(spark, rows), rules_frame(spark, rules))
    got = {r["cust_uuid"]: r["tags"] for r in tags.collect()}
    assert got["c1"] == ["MY_NEWPARENT"] * 4 + ["P_CUBECARD_NA"] * 2
    assert got[None] == ["MY_NEWPARENT", "MY_NEWPARENT", "P_CUBECARD_NA"]


def test_an_id_of_very_many_rows_keeps_a_bounded_row(spark):
    many = feed_frame(spark, [{"IDENTIFIER_ID": "0000", "MY_NEWPARENT": "true", "MY_FOODIE": 900}]).crossJoin(spark.range(200_000)).drop("id")
    row = scoring.count_tags(many, rules_frame(spark, RULES)).collect()
    assert [(e["tag_name"], e["n"]) for e in row[0]["tag_counts"]] == [
        ("MY_FOODIE", 200_000), ("MY_NEWPARENT", 200_000), ("P_CUBECARD_NA", 200_000)
    ]


def test_zero_threshold_passes_zero_scores_and_unknown_rules_fail(spark):
    rows = [{"IDENTIFIER_ID": "c1", "MY_CVS": 0, "MY_3C": 999}]
    rules = [("MY_CVS", 0, True), ("MY_3C ", 1, True), ("i_salaryacct", 0, True), ("MY_GAMING", None, True)]
    tags = scoring.customer_tags_from_feed(feed_frame(spark, rows), rules_frame(spark, rules)).collect()
    assert [(r["cust_uuid"], r["tags"]) for r in tags] == [("c1", ["MY_CVS"])]


def test_ties_go_to_lowest_group_and_repeated_group_keeps_best_row(spark):
    tags = spark.createDataFrame(
        [("20240101", "c1", ["A", "B"]), ("20240101", "c2", ["Z"])], "exec_date string, cust_uuid string, tags array<string>"
    )
    groups = groups_frame(spark, [("gb", ["A"]), ("ga", ["B "]), ("gc", ["A"]), ("gc", [" A", "B"]), (None, ["A", "B"])])
    best = {r["cust_uuid"]: (r["group_uuid"], r["overlap"]) for r in matching.best_group(tags, groups).collect()}
    assert best == {"c1": ("gc", 2), "c2": ("", 0)}
    overlaps = {(r["cust_uuid"], r["group_uuid"]): r["overlap"] for r in matching.score_overlaps(tags, groups).collect()}
    assert overlaps == {("c1", "gb"): 1, ("c1", "ga"): 1, ("c1", "gc"): 2, ("c1", None): 2}


def test_tie_report(spark):
    tags = spark.createDataFrame([("d", "c1", ["A", "B"])], "exec_date string, cust_uuid string, tags array<string>")
    groups = groups_frame(spark, [("g2", ["A"]), ("g1", ["B"]), ("g3", ["C"])])
    rows = matching.tie_report(matching.score_overlaps(tags, groups)).collect()
    assert [(r["overlap"], r["tied_groups"], r["chosen"]) for r in rows] == [(1, 2, "g1")]


def test_unpivot_keeps_mixed_case_coupon_tag_and_drops_null_scores(spark):
    feed = feed_frame(spark, [{"IDENTIFIER_ID": "c1", "P_XYZCOUPONLTD": "x"}])
    long_df = scoring.unpivot_scores(scoring.score_features(feed))
    names = {r["tag_name"] for r in long_df.collect()}
    assert "P_XYZCouponLTD" in names
    assert len(names) == 39
    assert long_df.filter(F.col("tag_name") == "MY_FOODIE").count() == 0

"""Golden cases for the shared column functions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from segmint.functions import columns as C


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_parse_bool_accepts_only_true_and_false(spark):
    rows = ["true", "TRUE", "True", "false", "FALSE", "Y", "1", "yes", "T", "", "fasle", " true", "false\t", None]
    df = spark.createDataFrame([(v,) for v in rows], "v string")
    got = [r["p"] for r in df.select(C.parse_bool("v").alias("p")).collect()]
    assert got == [True, True, True, False, False] + [None] * 9


def test_flag_scores_and_negated_flags(spark):
    df = spark.createDataFrame([("true",), ("N",), (None,)], "v string")
    got = df.select(C.flag_score("v").alias("f"), C.negated_flag_score("v").alias("n")).collect()
    assert [(r["f"], r["n"]) for r in got] == [(1000, 0), (0, 1000), (0, 1000)]


def test_presence_counts_empty_and_false_text(spark):
    df = spark.createDataFrame([("",), ("false",), (None,)], "v string")
    assert [r["p"] for r in df.select(C.presence_score("v").alias("p")).collect()] == [1000, 1000, 0]


def test_trim_unicode_removes_tabs_and_wide_spaces(spark):
    assert _one(spark, C.trim_unicode("v"), "　  MY_3C\t ") == "MY_3C"
    assert _one(spark, C.trim_unicode("v"), "A B") == "A B"


def test_parse_tag_list_keeps_spaces_and_quotes(spark):
    cases = {
        "['A', 'B']": ["A", " B"],
        "['A','B']": ["A", "B"],
        "[A, B]": ["A", " B"],
        '["A", "B"]': ['"A"', ' "B"'],
        "[]": [""],
        "": [""],
        "A,B,": ["A", "B", ""],
    }
    for text, expected in cases.items():
        assert _one(spark, C.parse_tag_list("v"), text) == expected, text
    assert _one(spark, C.parse_tag_list("v"), None) is None


def test_tag_set_trims_dedups_and_drops_empty(spark):
    got = _one(spark, C.tag_set("v"), [" A", "A", "", None, "B　"], "v array<string>")
    assert sorted(got) == ["A", "B"]
    assert _one(spark, C.tag_set("v"), None, "v array<string>") == []


def test_head_tags_first_ten_nulls_skipped(spark):
    tags = [f"T{i}" for i in range(12)]
    assert _one(spark, C.head_tags("v"), tags, "v array<string>") == ",".join(tags[:10])
    assert _one(spark, C.head_tags("v"), ["A", None, "B"], "v array<string>") == "A,B"
    assert _one(spark, C.head_tags("v"), None, "v array<string>") == ""


def test_run_stamp_crosses_midnight():
    assert C.run_stamp(datetime(2024, 1, 1, 16, 30, tzinfo=timezone.utc)) == "202401020030"
    assert C.run_stamp(datetime(2024, 3, 17, 16, 30, tzinfo=timezone.utc)) == "202403180030"


def test_local_date_and_minute_keys(spark):
    ts = datetime(2024, 1, 1, 16, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(C.local_date_key("t").alias("d"), C.local_minute_key("t").alias("m")).first()
    assert (row["d"], row["m"]) == ("20240102", "202401020030")


def test_render_tags_null_is_empty(spark):
    assert _one(spark, C.render_tags("v"), None, "v array<string>") == ""
    assert _one(spark, C.render_tags("v"), ["A", " B"], "v array<string>") == "A, B"
    assert _one(spark, F.col("v"), "x") == "x"


def test_tag_overlap_and_render_value(spark):
    df = spark.createDataFrame([([" A", "B", "B"], ["A\t", "C", ""])], "a array<string>, b array<string>")
    assert df.select(C.tag_overlap("a", "b").alias("o")).first()["o"] == 1
    assert df.select(C.render_value("a", df.schema["a"].dataType).alias("r")).first()["r"] == " A,B,B"
    n = spark.createDataFrame([(None, 5)], "a array<string>, n int")
    assert n.select(C.tag_overlap("a", "a").alias("o")).first()["o"] == 0
    assert n.select(C.render_value("n", n.schema["n"].dataType).alias("r")).first()["r"] == "5"

"""Round trips of the readers and the store in fresh folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmint.functions.columns import with_actor
from segmint.operators.catalog import CATALOG_SCHEMA, write_back
from segmint.sources.group_csv import read_group_csv
from segmint.sources.store import VersionedTable, read_snapshot, replace_dates
from pyspark.sql import types as T


def test_group_csv_parses_tags(spark, scratch_dir):
    path = f"{scratch_dir}/groups.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("group_uuid,tags,compliance,prompt,description,marketing_copy\n")
        fh.write("g1,\"['A', 'B']\",合規,題目,desc,\"copy, with comma\"\n")
        fh.write("g2,,,,,\n")
    rows = {r["group_uuid"]: r for r in read_group_csv(spark, path).collect()}
    assert rows["g1"]["tags"] == ["A", " B"] and rows["g1"]["marketing_copy"] == "copy, with comma"
    assert rows["g2"]["tags"] is None


def test_dated_snapshots_replace_only_their_date(spark, scratch_dir):
    schema = "exec_date string, v long"
    path = f"{scratch_dir}/snap"
    replace_dates(spark.createDataFrame([("20240101", 1), ("20240102", 2)], schema), path, ["20240101", "20240102"])
    replace_dates(spark.createDataFrame([], schema), path, ["20240101"])
    got = read_snapshot(spark, path, T.StructType([T.StructField("v", T.LongType())])).collect()
    assert [(r["exec_date"], r["v"]) for r in got] == [("20240102", 2)]
    assert dict(read_snapshot(spark, path, T.StructType([T.StructField("v", T.LongType())])).dtypes)["exec_date"] == "string"


def test_versioned_table_keeps_old_versions(spark, scratch_dir):
    t = VersionedTable(spark, f"{scratch_dir}/t", T.StructType([T.StructField("v", T.LongType())]))
    assert t.current_version() is None and t.read().count() == 0
    t.write(spark.createDataFrame([(1,)], "v long"))
    t.write(t.read().withColumn("v", F.col("v") + 1))
    assert t.current_version() == 1 and [r["v"] for r in t.read().collect()] == [2]


def test_write_back_and_actor(spark):
    target = spark.createDataFrame([("g1", None, None, None, None, "old"), ("g2", None, None, None, None, "keep")], CATALOG_SCHEMA)
    values = spark.createDataFrame([("g1", "new"), ("g9", "x")], "group_uuid string, marketing_copy string")
    got = {r["group_uuid"]: r["marketing_copy"] for r in write_back(target, values, "group_uuid", "marketing_copy").collect()}
    assert got == {"g1": "new", "g2": "keep"}
    assert with_actor(target, "ops@corp.example").first()["user_email"] == "ops@corp.example"
    assert with_actor(target).first()["user_email"]

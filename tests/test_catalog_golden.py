"""Hand-worked catalog refresh, ledger and history cases. All groups and values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segmint.operators import access, catalog
from segmint.operators.catalog import CATALOG_SCHEMA, DuplicateUploadKeyError
from segmint.plans import catalog_jobs

STORED = [
    ("g1", ["A", "B"], "c", "p1", "d", "m"),
    ("g2", ["A"], "c", "p", None, "m1"),
    ("g3", ["A"], "c", "p", "d", "m1"),
    ("g4", ["A", "B"], "c", "p", "d", "m"),
    ("g5", ["A"], "c", "p", "d", "m"),
]
UPLOADED = [
    ("g1", "['A','C']", "c", "p2", "d", "m"),
    ("g2", "['A']", "c", "p", "d", None),
    ("g3", "['A']", "c", "p", "d", "m2"),
    ("g4", "['A', 'B']", "c", "p", "d", "m"),
    ("g9", "['Z']", "c", "p", "d", "m"),
]
UPLOAD_SCHEMA = "group_uuid string, tags string, compliance string, prompt string, description string, marketing_copy string"


def _frames(spark):
    stored = spark.createDataFrame(STORED, CATALOG_SCHEMA)
    upload = catalog.parse_group_upload(spark.createDataFrame(UPLOADED, UPLOAD_SCHEMA))
    return stored, upload


def _by_key(df):
    return {r["group_uuid"]: r.asDict() for r in df.collect()}


def test_change_log_lists_every_difference(spark):
    stored, upload = _frames(spark)
    log = catalog.diff_cells(stored, upload, "someone@corp.example", "202401020030")
    got = sorted((r["group_uuid"], r["column_name"], r["previous_value"], r["new_value"]) for r in log.collect())
    assert got == [
        ("g1", "prompt", "p1", "p2"),
        ("g1", "tags", "A,B", "A,C"),
        ("g3", "marketing_copy", "m1", "m2"),
        ("g4", "tags", "A,B", "A, B"),
    ]
    summary = catalog.change_summary(log).first()
    assert (summary["changed_cells"], summary["changed_groups"]) == (4, 3)


def test_null_safe_changes_count_to_and_from_null(spark):
    stored, upload = _frames(spark)
    log = catalog.diff_cells(stored, upload, "someone@corp.example", "202401020030", null_safe=True)
    g2 = sorted((r["column_name"], r["previous_value"], r["new_value"]) for r in log.filter("group_uuid = 'g2'").collect())
    assert g2 == [("description", None, "d"), ("marketing_copy", "m1", None)]
    merged = _by_key(catalog.merge_changes(stored, upload, null_safe=True))
    assert (merged["g2"]["description"], merged["g2"]["marketing_copy"]) == ("d", None)
    assert merged["g5"]["marketing_copy"] == "m"


def test_first_or_last_creator_of_an_object(spark):
    rows = [("i1", 1, "b@corp.example"), ("i2", 1, "a@corp.example"), ("i3", 5, "d@corp.example"),
            ("i4", 5, "c@corp.example"), ("i5", 9, ""), ("i5", 9, "")]
    log = spark.createDataFrame([("bucket", "object", *r) for r in rows],
                                "bucket string, object_name string, insertId string, seconds long, principal string")
    log = log.withColumn("timestamp", F.timestamp_seconds("seconds"))
    for pick, who in (("first", "a@corp.example"), ("last", "c@corp.example")):
        row = access.attribute_objects(log, pick).first()
        assert (row["principal"], row["creates"]) == (who, 5)


def test_all_changed_and_first_changed_merges(spark):
    stored, upload = _frames(spark)
    full = _by_key(catalog.merge_changes(stored, upload, "all_changed"))
    assert set(full) == {"g1", "g2", "g3", "g4", "g5"}
    assert full["g1"]["tags"] == ["A", "C"] and full["g1"]["prompt"] == "p2"
    assert full["g2"]["description"] is None and full["g2"]["marketing_copy"] == "m1"
    assert full["g3"]["marketing_copy"] == "m2"
    assert full["g4"]["tags"] == ["A", " B"]
    assert full["g5"] == dict(zip(full["g5"].keys(), STORED[4]))
    first = _by_key(catalog.merge_changes(stored, upload, "first_changed"))
    assert first["g1"]["tags"] == ["A", "C"] and first["g1"]["prompt"] == "p1"
    assert first["g3"]["marketing_copy"] == "m2"


def test_diff_is_empty_after_all_changed_merge_and_first_changed_converges(spark):
    stored, upload = _frames(spark)
    merged = catalog.merge_changes(stored, upload, "all_changed")
    assert catalog.diff_cells(merged, upload, "x", "s").count() == 0
    state = stored
    for _ in range(len(catalog.VALUE_COLUMNS)):
        state = spark.createDataFrame(catalog.merge_changes(state, upload, "first_changed").collect(), CATALOG_SCHEMA)
    assert _by_key(state) == _by_key(merged)


def test_null_tags_upload_clears_tags(spark):
    stored = spark.createDataFrame([("g1", ["A"], "c", "p", "d", "m"), ("g2", None, "c", "p", "d", "m")], CATALOG_SCHEMA)
    upload = catalog.parse_group_upload(
        spark.createDataFrame([("g1", None, "c", "p", "d", "m"), ("g2", "['X']", "c", "p", "d", "m")], UPLOAD_SCHEMA)
    )
    got = _by_key(catalog.merge_changes(stored, upload))
    assert got["g1"]["tags"] == [] and got["g2"]["tags"] == ["X"]


def test_refresh_rejects_repeated_keys_before_writing(spark, scratch_dir):
    stored, _ = _frames(spark)
    store = catalog_jobs.seed_catalog(spark, scratch_dir, stored)
    dup = catalog.parse_group_upload(spark.createDataFrame(UPLOADED + [UPLOADED[0]], UPLOAD_SCHEMA))
    with pytest.raises(DuplicateUploadKeyError):
        catalog_jobs.refresh(store, dup, "x", "s")
    assert store.catalog.current_version() == 0


def test_refresh_writes_log_and_new_version(spark, scratch_dir):
    stored, upload = _frames(spark)
    store = catalog_jobs.seed_catalog(spark, scratch_dir, stored)
    new = catalog_jobs.refresh(store, upload, "someone@corp.example", "202401020030")
    assert store.catalog.current_version() == 1
    assert new.count() == 5
    assert store.change_log().count() == 4
    assert {r["executor"] for r in store.change_log().collect()} == {"someone@corp.example"}


def test_reconcile_sides(spark):
    stored, upload = _frames(spark)
    got = {(r["group_uuid"], r["side"]) for r in catalog.reconcile(stored, upload).collect()}
    assert got == {("g5", "catalog_only"), ("g9", "upload_only")}

"""Catalog refresh jobs: apply uploaded group files, log every changed cell,
replay the upload history.

A catalog store root holds ``catalog/version=<n>`` (one directory per
catalog version, never rewritten) and ``change_log`` (appended). The change
log rows of an upload are appended before the new version is written, both
computed from the same old version; an upload repeating a key is rejected
before anything is written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.columns import run_stamp
from segmint.operators import access, catalog, matching
from segmint.operators.catalog import CATALOG_COLUMNS, CATALOG_SCHEMA, CHANGE_LOG_SCHEMA, KEY, DuplicateUploadKeyError
from segmint.operators.generation import ModelFactory
from segmint.plans.copywriting import write_copy
from segmint.plans.defaults import GROUP_BUCKET, REPORT_DATE, RUN_TIME, UPLOAD_TIME
from segmint.plans.tagging import stored_counts
from segmint.sources.group_csv import read_group_csv
from segmint.sources.store import VersionedTable, new_run_dir, read_snapshot, replace_dates
from segmint.sources.tables import read_feed, read_table


@dataclass
class CatalogStore:
    spark: SparkSession
    root: str

    @property
    def catalog(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/catalog", CATALOG_SCHEMA)

    @property
    def change_log_path(self) -> str:
        return f"{self.root}/change_log"

    def append_changes(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.change_log_path)

    def change_log(self, schema: T.StructType = CHANGE_LOG_SCHEMA) -> DataFrame:
        """All logged changes; none if no upload was applied yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.change_log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)


def seed_catalog(spark: SparkSession, root: str, groups: DataFrame) -> CatalogStore:
    store = CatalogStore(spark, root)
    store.catalog.write(groups.select(*CATALOG_COLUMNS))
    return store


def upload_rows(uploads: DataFrame, upload_time: datetime) -> DataFrame:
    """Parsed rows of the upload identified by its time."""
    rows = uploads.filter(F.col("upload_time") == F.lit(upload_time))
    return catalog.parse_group_upload(rows).select(*CATALOG_COLUMNS)


def refresh(
    store: CatalogStore, upload: DataFrame, executor: str, stamp: str, mode: str = "all_changed",
    extra: dict | None = None,
) -> DataFrame:
    """Apply one parsed upload to the store's current catalog and return the new version.

    Raises :class:`DuplicateUploadKeyError` before writing when the upload
    repeats a key. The full change log is appended first, then the merged
    catalog is written as the next version.
    """
    if catalog.has_duplicate_keys(upload):
        raise DuplicateUploadKeyError("the upload repeats a group_uuid; nothing was written")
    current = store.catalog.read()
    changes = catalog.diff_cells(current, upload, executor, stamp)
    for name, value in (extra or {}).items():
        changes = changes.withColumn(name, F.lit(value))
    store.append_changes(changes)
    store.catalog.write(catalog.merge_changes(current, upload, mode))
    return store.catalog.read()


def _refresh_one(spark: SparkSession, data_dir: str, mode: str, upload_time: datetime, run_time: datetime):
    uploads = read_table(spark, data_dir, "group_uploads")
    log = read_table(spark, data_dir, "access_log")
    upload = upload_rows(uploads, upload_time)
    name_row = uploads.filter(F.col("upload_time") == F.lit(upload_time)).select("upload_name").first()
    executor = access.uploader_of(log, GROUP_BUCKET, name_row["upload_name"]) if name_row else access.UNKNOWN_USER
    if catalog.has_duplicate_keys(upload):
        raise DuplicateUploadKeyError("the upload repeats a group_uuid; nothing was written")
    store = seed_catalog(spark, new_run_dir(spark, "catalog"), read_table(spark, data_dir, "group_catalog"))
    new_version = refresh(store, upload, executor, run_stamp(run_time), mode)
    return store, new_version, upload, executor


def refresh_group_catalog(
    spark: SparkSession, data_dir: str, upload_time: datetime = UPLOAD_TIME, run_time: datetime = RUN_TIME
) -> DataFrame:
    """The catalog after applying one upload, every changed cell applied."""
    return _refresh_one(spark, data_dir, "all_changed", upload_time, run_time)[1]


def refresh_group_catalog_first_changed(
    spark: SparkSession, data_dir: str, upload_time: datetime = UPLOAD_TIME, run_time: datetime = RUN_TIME
) -> DataFrame:
    """The catalog after one parity-mode refresh: only each group's first changed column."""
    return _refresh_one(spark, data_dir, "first_changed", upload_time, run_time)[1]


def catalog_change_log(
    spark: SparkSession, data_dir: str, upload_time: datetime = UPLOAD_TIME, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Every cell one upload would change, appended to a change log and read back.

    Repeated upload rows give repeated log rows; unlike the refresh itself,
    listing the changes does not reject an upload that repeats a key.
    """
    uploads = read_table(spark, data_dir, "group_uploads")
    log = read_table(spark, data_dir, "access_log")
    name_row = uploads.filter(F.col("upload_time") == F.lit(upload_time)).select("upload_name").first()
    executor = access.uploader_of(log, GROUP_BUCKET, name_row["upload_name"]) if name_row else access.UNKNOWN_USER
    store = CatalogStore(spark, new_run_dir(spark, "catalog"))
    groups = read_table(spark, data_dir, "group_catalog").select(*CATALOG_COLUMNS)
    store.append_changes(catalog.diff_cells(groups, upload_rows(uploads, upload_time), executor, run_stamp(run_time)))
    return store.change_log()


def catalog_change_summary(
    spark: SparkSession, data_dir: str, upload_time: datetime = UPLOAD_TIME, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Changed cells and changed groups of one upload."""
    return catalog.change_summary(catalog_change_log(spark, data_dir, upload_time, run_time))


def parse_group_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded group rows with their tag list text parsed."""
    return catalog.parse_group_upload(read_table(spark, data_dir, "group_uploads"))


def upload_reconciliation(spark: SparkSession, data_dir: str, upload_time: datetime = UPLOAD_TIME) -> DataFrame:
    """Groups only in the upload or only in the catalog."""
    upload = upload_rows(read_table(spark, data_dir, "group_uploads"), upload_time)
    return catalog.reconcile(read_table(spark, data_dir, "group_catalog"), upload)


def upload_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads repeating a group key, which a refresh rejects."""
    return catalog.duplicate_keys(read_table(spark, data_dir, "group_uploads"))


def apply_null_edits(
    spark: SparkSession, data_dir: str, upload_time: datetime = UPLOAD_TIME, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Text cells that one upload clears or fills for the first time, which a refresh leaves alone.

    Refreshes the catalog, logs these edits and writes a further version with
    them applied; then the matched groups' texts are the upload's. An
    upload that repeats a key is rejected: nothing is written and no rows return.
    """
    columns = (KEY, "column_name", "previous_value", "new_value")
    try:
        store, refreshed, upload, executor = _refresh_one(spark, data_dir, "all_changed", upload_time, run_time)
    except DuplicateUploadKeyError:
        return spark.createDataFrame([], CHANGE_LOG_SCHEMA).select(*columns)
    changes = catalog.diff_cells(refreshed, upload, executor, run_stamp(run_time), null_safe=True)
    edits = changes.filter(F.col("previous_value").isNull() != F.col("new_value").isNull())
    path = f"{store.root}/null_edits"
    edits.write.mode("append").parquet(path)
    store.catalog.write(catalog.merge_changes(refreshed, upload, null_safe=True))
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path).select(*columns)


@dataclass(frozen=True)
class UploadedFile:
    """One uploaded group CSV: the object's name, when it was created, and where its text lies."""

    name: str
    time: datetime
    path: str


def run_catalog_cycle(
    store: CatalogStore, uploads: list[UploadedFile], log: DataFrame, copy_times: list[datetime], model_factory: ModelFactory
) -> DataFrame:
    """Apply uploads and write marketing copy on one shared catalog, in the order of their times.

    Each job works on the version that the last one left, whichever kind it was, so copy is written for the uploaded
    tags and stays until a later upload brings another. At one moment, uploads come before copy, in order of their names. An upload
    that repeats a group is passed over before anything is written. Changes are logged with who uploaded that version of the file.
    """
    spark = store.spark
    versions = spark.createDataFrame([(u.name, u.time) for u in uploads], "upload_name string, upload_time timestamp")
    uploaders = {(r["upload_name"], r["upload_time"].astimezone()): r["principal"]
                 for r in access.attribute_versions(versions, log, GROUP_BUCKET).collect()}
    jobs = [(u.time, 0, u.name, u) for u in uploads] + [(time, 1, "", None) for time in copy_times]
    for time, _, name, upload in sorted(jobs, key=lambda job: job[:3]):
        if upload is None:
            answers = f"{store.root}/answers/{run_stamp(time)}-{uuid.uuid4().hex}"
            write_copy(store.catalog, store.catalog.read(), answers, model_factory)
            continue
        try:
            refresh(store, read_group_csv(spark, upload.path), uploaders[name, time], run_stamp(time))
        except DuplicateUploadKeyError:
            continue
    return store.catalog.read()


def point_in_time_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed date's assignments with the catalog as it stood when the date's last file had landed.

    ``catalog_time`` is the time of the last upload that this catalog holds, NULL for the
    catalog before all uploads. Dates that share a catalog are matched together.
    """
    store = seed_catalog(spark, new_run_dir(spark, "point_in_time"), read_table(spark, data_dir, "group_catalog"))
    applied = replay_uploads(spark, store, read_table(spark, data_dir, "group_uploads"), read_table(spark, data_dir, "access_log"))
    complete = read_feed(spark, data_dir).groupBy("feed_date").agg(F.max("landed_at").alias("at")).collect()
    dates_by_version: dict[int, list[str]] = {}
    for row in complete:
        dates_by_version.setdefault(sum(time <= row["at"] for time in applied), []).append(row["feed_date"])
    counted = stored_counts(spark, data_dir)
    path = f"{store.root}/assignments"
    for version, dates in dates_by_version.items():
        assigned = matching.assign_groups(counted.filter(F.col("exec_date").isin(dates)), store.catalog.read(version)).drop("tag_counts")
        time = F.lit(applied[version - 1] if version else None).cast("timestamp")
        replace_dates(assigned.withColumn("catalog_time", time), path, dates)
    schema = T.StructType.fromDDL("cust_uuid string, group_uuid string, overlap long, catalog_time timestamp")
    return read_snapshot(spark, path, schema).select("exec_date", *schema.names)


HISTORY_LOG_SCHEMA = T.StructType(
    [T.StructField("upload_time", T.TimestampType())] + list(CHANGE_LOG_SCHEMA.fields)
)


def replay_uploads(spark: SparkSession, store: CatalogStore, uploads: DataFrame, log: DataFrame) -> list[datetime]:
    """Apply every upload in ascending time order, each to the state the last one left.

    Uploads repeating a key are rejected whole and change nothing. Each
    applied upload appends its change log (stamped with its own time) and
    writes a catalog version. The loop runs over upload versions, a short
    list; each step is a Spark job over the stored previous version. Returns the times of the uploads that
    were applied: the n-th of them made the n-th version after the first.
    """
    applied = []
    versions = (
        uploads.select("upload_name", "upload_time").distinct().orderBy("upload_time", "upload_name").collect()
    )
    executors = {
        (r["upload_name"], r["upload_time"]): None for r in versions
    }
    attribution = {
        r["object_name"]: r["principal"]
        for r in access.attribute_uploads(log)
        .filter(F.col("bucket") == F.lit(GROUP_BUCKET))
        .join(uploads.select(F.col("upload_name").alias("object_name")).distinct(), "object_name")
        .select("object_name", "principal").collect()
    }
    for key in executors:
        executors[key] = attribution.get(key[0], access.UNKNOWN_USER)
    for v in versions:
        rows = uploads.filter(
            (F.col("upload_name") == F.lit(v["upload_name"])) & (F.col("upload_time") == F.lit(v["upload_time"]))
        )
        parsed = catalog.parse_group_upload(rows).select(*CATALOG_COLUMNS)
        if catalog.has_duplicate_keys(parsed):
            continue
        stamp = run_stamp(v["upload_time"].astimezone())
        refresh(store, parsed, executors[(v["upload_name"], v["upload_time"])], stamp,
                extra={"upload_time": v["upload_time"]})
        applied.append(v["upload_time"])
    return applied


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after replaying every upload in time order."""
    store = seed_catalog(spark, new_run_dir(spark, "catalog_history"), read_table(spark, data_dir, "group_catalog"))
    replay_uploads(spark, store, read_table(spark, data_dir, "group_uploads"), read_table(spark, data_dir, "access_log"))
    return store.catalog.read()


def catalog_history_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell change of the replayed upload history, with each upload's time."""
    store = seed_catalog(spark, new_run_dir(spark, "catalog_history"), read_table(spark, data_dir, "group_catalog"))
    replay_uploads(spark, store, read_table(spark, data_dir, "group_uploads"), read_table(spark, data_dir, "access_log"))
    log_schema = T.StructType(list(CHANGE_LOG_SCHEMA.fields) + [T.StructField("upload_time", T.TimestampType())])
    return store.change_log(log_schema).select(*HISTORY_LOG_SCHEMA.names)


def first_changed_convergence(
    spark: SparkSession, data_dir: str, upload_time: datetime = UPLOAD_TIME, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Runs of parity-mode refreshes each group needs before the catalog stops changing.

    The upload is applied again and again, each run to the previous
    version, until a run changes nothing (at most one run per column, plus
    the final check).
    """
    uploads = read_table(spark, data_dir, "group_uploads")
    upload = upload_rows(uploads, upload_time)
    if catalog.has_duplicate_keys(upload):
        raise DuplicateUploadKeyError("the upload repeats a group_uuid")
    store = seed_catalog(spark, new_run_dir(spark, "catalog_runs"), read_table(spark, data_dir, "group_catalog"))
    stamp = run_stamp(run_time)
    counts_schema = T.StructType([T.StructField("group_uuid", T.StringType()), T.StructField("run", T.LongType())])
    runs_path = f"{store.root}/changed_groups"
    for run in range(1, len(catalog.VALUE_COLUMNS) + 2):
        current = store.catalog.read()
        changed = catalog.diff_cells(current, upload, "", stamp).select("group_uuid").distinct()
        if changed.isEmpty():
            break
        changed.withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(runs_path)
        store.catalog.write(catalog.merge_changes(current, upload, "first_changed"))
    try:
        runs = spark.read.schema(counts_schema).parquet(runs_path)
    except Exception:
        runs = spark.createDataFrame([], counts_schema)
    return runs.groupBy("group_uuid").agg(F.count(F.lit(1)).cast("bigint").alias("runs"))


def upload_assignment_impact(
    spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE, upload_time: datetime = UPLOAD_TIME
) -> DataFrame:
    """How one upload would move the date's customers between segments (nothing written)."""
    groups = read_table(spark, data_dir, "group_catalog")
    upload = upload_rows(read_table(spark, data_dir, "group_uploads"), upload_time)
    if catalog.has_duplicate_keys(upload):
        raise DuplicateUploadKeyError("the upload repeats a group_uuid")
    refreshed = catalog.merge_changes(groups, upload, "all_changed")
    counted = stored_counts(spark, data_dir, exec_date)
    old = matching.assign_groups(counted, groups).select(
        "exec_date", "cust_uuid", F.col("group_uuid").alias("old_group")
    )
    new = matching.assign_groups(counted, refreshed).select(
        F.col("exec_date").alias("n_date"), F.col("cust_uuid").alias("n_cust"), F.col("group_uuid").alias("new_group")
    )
    moved = old.join(
        new, (old["exec_date"] == new["n_date"]) & old["cust_uuid"].eqNullSafe(new["n_cust"]), "inner"
    ).filter(~F.col("old_group").eqNullSafe(F.col("new_group")))
    return moved.groupBy("exec_date", "old_group", "new_group").agg(F.count(F.lit(1)).alias("customers"))

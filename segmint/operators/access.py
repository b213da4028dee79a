"""The storage access log: flattening, de-duplication and object attribution.

Log entries may be delivered twice under the same ``insertId``. Counts are
taken as distinct ``insertId`` values per key, which Spark plans as a
two-step aggregation keyed first by ``(key, insertId)``: a hot object (the
group file holds a tenth of all entries) is spread over many tasks before
its final, pre-combined count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.columns import local_date_key

UNKNOWN_USER = "Unknown user"
CREATE_METHOD = "storage.objects.create"
READ_METHOD = "storage.objects.get"
DELETE_METHOD = "storage.objects.delete"


def object_name(resource_name: Column) -> Column:
    """The part of ``projects/_/buckets/<b>/objects/<o>`` after ``/objects/``; NULL when absent."""
    return F.when(
        F.instr(resource_name, "/objects/") > 0,
        F.regexp_extract(resource_name, r"(?s)/objects/(.*)$", 1),
    )


def flat_columns(log: DataFrame) -> DataFrame:
    """Typed top-level columns of each log entry (copies not removed)."""
    return log.select(
        "insertId", "timestamp", "receiveTimestamp", "logName",
        F.col("resource.type").alias("resource_type"),
        F.col("resource.labels.bucket_name").alias("bucket"),
        object_name(F.col("protoPayload.resourceName")).alias("object_name"),
        F.col("protoPayload.methodName").alias("method"),
        F.col("protoPayload.authenticationInfo.principalEmail").alias("principal"),
    )


FLAT_COLUMNS = ["insertId", "timestamp", "receiveTimestamp", "logName", "bucket", "object_name", "method", "principal"]


def flatten(log: DataFrame) -> DataFrame:
    """One typed row per distinct ``insertId`` (copies are equal rows)."""
    return flat_columns(log).dropDuplicates(["insertId"]).select(*FLAT_COLUMNS)


def is_create() -> Column:
    return (
        F.col("logName").endswith("data_access")
        & (F.col("resource_type") == F.lit("gcs_bucket"))
        & (F.col("method") == F.lit(CREATE_METHOD))
        & F.col("bucket").isNotNull()
        & F.col("object_name").isNotNull()
    )


def _valid_principal() -> Column:
    return F.col("principal").isNotNull() & (F.col("principal") != F.lit(""))


def creates(log: DataFrame) -> DataFrame:
    """Create entries with a bucket and an object name (copies not removed)."""
    return flat_columns(log).filter(is_create())


def attribute_objects(create_rows: DataFrame, pick: str = "first") -> DataFrame:
    """Per (bucket, object): the first or last creator with a principal, and distinct creates.

    Creates go by timestamp, and those of one moment by principal ascending;
    with no usable principal the creator is ``'Unknown user'``.
    """
    if pick not in ("first", "last"):
        raise ValueError(f"unknown pick {pick!r}")
    age = F.unix_micros("timestamp") if pick == "first" else -F.unix_micros("timestamp")
    agg = create_rows.groupBy("bucket", "object_name").agg(
        F.min(F.when(_valid_principal(), F.struct(age.alias("age"), "principal"))).alias("picked"),
        F.count_distinct("insertId").alias("creates"),
    )
    return agg.select(
        "bucket", "object_name",
        F.coalesce(F.col("picked.principal"), F.lit(UNKNOWN_USER)).alias("principal"),
        F.col("creates").cast("bigint").alias("creates"),
    )


def attribute_uploads(log: DataFrame, pick: str = "first") -> DataFrame:
    """Who created each stored object first (or last), from the access log."""
    return attribute_objects(creates(log), pick)


def uploader_of(log: DataFrame, bucket: str, name: str) -> str:
    """The creator of one object, ``'Unknown user'`` when unknown (a scalar lookup)."""
    c = creates(log).filter((F.col("bucket") == F.lit(bucket)) & (F.col("object_name") == F.lit(name)))
    row = attribute_objects(c).select("principal").first()
    return row["principal"] if row is not None else UNKNOWN_USER


def owner_changes(log: DataFrame) -> DataFrame:
    """Objects whose latest creator isn't their first, with how many principals created them.

    Creates without a principal don't count; of creates at one moment the lowest principal does.
    """
    age = F.unix_micros("timestamp")
    owners = creates(log).filter(_valid_principal()).groupBy("bucket", "object_name").agg(
        F.min(F.struct(age.alias("age"), "principal"))["principal"].alias("first_principal"),
        F.min(F.struct((-age).alias("age"), "principal"))["principal"].alias("last_principal"),
        F.count_distinct("principal").alias("principals"),
    )
    return owners.filter(F.col("first_principal") != F.col("last_principal"))


def attribute_versions(versions: DataFrame, log: DataFrame, bucket: str) -> DataFrame:
    """Uploader of each ``(upload_name, upload_time)``: the latest create at or before it.

    Each create belongs to one version, the first at or after it, and combines
    with the others of that version before any shuffle; a version without a create of its own
    takes the one before it. So a hot object costs no more than its log entries.
    """
    v = versions.select("upload_name", "upload_time").distinct()
    times = v.groupBy(F.col("upload_name").alias("object_name")).agg(F.collect_list("upload_time").alias("times"))
    c = creates(log).filter((F.col("bucket") == F.lit(bucket)) & _valid_principal()).join(times, "object_name")
    latest = c.groupBy(
        F.col("object_name").alias("upload_name"), F.array_min(F.filter("times", lambda t: t >= F.col("timestamp"))).alias("upload_time")
    ).agg(F.min(F.struct((-F.unix_micros("timestamp")).alias("age"), "principal")).alias("pick"))
    so_far = Window.partitionBy("upload_name").orderBy("upload_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.last("pick.principal", ignorenulls=True).over(so_far)
    return v.join(latest, ["upload_name", "upload_time"], "left").select(
        "upload_name", "upload_time", F.coalesce(found, F.lit(UNKNOWN_USER)).alias("principal")
    )


def principal_daily_activity(log: DataFrame) -> DataFrame:
    """Distinct entries per principal (``'Unknown user'`` when missing), local day and method."""
    flat = flat_columns(log)
    principal = F.when(_valid_principal(), F.col("principal")).otherwise(F.lit(UNKNOWN_USER))
    return flat.groupBy(
        principal.alias("principal"), local_date_key("timestamp").alias("day"), F.col("method").alias("method")
    ).agg(F.count_distinct("insertId").cast("bigint").alias("entries"))


def file_lineage(files: DataFrame, log: DataFrame, bucket: str) -> DataFrame:
    """Per landed file: creator, distinct reads and whether it was deleted.

    ``files`` holds ``source_file`` and ``rows``. Log entries are aggregated
    per object first, so the join sees one row per object.
    """
    flat = flat_columns(log).filter((F.col("bucket") == F.lit(bucket)) & F.col("object_name").isNotNull())
    per_object = flat.groupBy("object_name").agg(
        F.min(F.when(is_create() & _valid_principal(), F.struct("timestamp", "principal"))).alias("first"),
        F.max(is_create()).alias("any_create"),
        F.count_distinct(F.when(F.col("method") == F.lit(READ_METHOD), F.col("insertId"))).alias("reads"),
        F.max(F.col("method") == F.lit(DELETE_METHOD)).alias("deleted"),
    )
    joined = files.join(per_object, files["source_file"] == per_object["object_name"], "left")
    created_by = F.when(
        F.col("any_create"), F.coalesce(F.col("first.principal"), F.lit(UNKNOWN_USER))
    )
    return joined.select(
        "source_file", F.col("rows").cast("bigint").alias("rows"), created_by.alias("created_by"),
        F.coalesce("reads", F.lit(0)).cast("bigint").alias("reads"),
        F.coalesce("deleted", F.lit(False)).alias("deleted"),
    )

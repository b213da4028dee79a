"""Group catalog uploads: parsing, cell diffs and update-only merges.

An upload never inserts or deletes groups: rows join the catalog on the
exact ``group_uuid``, and a cell changes only when its old and new values
are both set and differ. Tags compare as comma-joined text, so order and
spacing count, and a NULL array counts as ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.columns import empty_if_null, parse_tag_list, render_tags

KEY = "group_uuid"
# Catalog columns in the order the merge tests them.
VALUE_COLUMNS = ["tags", "compliance", "prompt", "description", "marketing_copy"]
CATALOG_COLUMNS = [KEY] + VALUE_COLUMNS
UPLOAD_ID = ["upload_name", "upload_time"]

CATALOG_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField("tags", T.ArrayType(T.StringType()))]
    + [T.StructField(c, T.StringType()) for c in VALUE_COLUMNS[1:]]
)
CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ["create_datetime", "executor", KEY, "column_name", "previous_value", "new_value"]
    ]
)


class DuplicateUploadKeyError(ValueError):
    """Raised when an upload repeats a group key; nothing has been written."""


def parse_group_upload(uploads: DataFrame) -> DataFrame:
    """Uploaded rows with their tag list text parsed into an array; repeats kept."""
    return uploads.withColumn("tags", parse_tag_list("tags"))


def _as_text(c: str, side: str) -> Column:
    col = F.col(f"{side}_{c}")
    return render_tags(col) if c == "tags" else col


def _changed(c: str, null_safe: bool = False) -> Column:
    old, new = _as_text(c, "old"), _as_text(c, "new")
    if null_safe:
        return ~old.eqNullSafe(new)
    return old.isNotNull() & new.isNotNull() & (old != new)


def _join_upload(catalog: DataFrame, upload: DataFrame, how: str) -> DataFrame:
    old = catalog.select(*[F.col(c).alias(f"old_{c}") for c in CATALOG_COLUMNS])
    new = upload.select(*[F.col(c).alias(f"new_{c}") for c in CATALOG_COLUMNS])
    return old.join(new, old[f"old_{KEY}"] == new[f"new_{KEY}"], how)


def diff_cells(
    catalog: DataFrame, upload: DataFrame, executor: Column | str, stamp: Column | str, null_safe: bool = False
) -> DataFrame:
    """One row per cell an upload changes, with both values as text.

    ``upload`` holds parsed rows. All five columns are compared in one pass
    over a single join (the cells are stacked, not unioned query by query).
    With ``null_safe``, a change to or from NULL counts too.
    """
    joined = _join_upload(catalog, upload, "inner")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(c, "old").alias("previous_value"),
                _as_text(c, "new").alias("new_value"),
                _changed(c, null_safe).alias("changed"),
            )
            for c in VALUE_COLUMNS
        ]
    )
    stacked = joined.select(F.col(f"old_{KEY}").alias(KEY), F.inline(cells))
    executor = F.lit(executor) if isinstance(executor, str) else executor
    stamp = F.lit(stamp) if isinstance(stamp, str) else stamp
    return stacked.filter(F.col("changed")).select(
        stamp.alias("create_datetime"), executor.alias("executor"), KEY,
        "column_name", "previous_value", "new_value",
    )


def merge_changes(
    catalog: DataFrame, upload: DataFrame, mode: str = "all_changed", null_safe: bool = False
) -> DataFrame:
    """The catalog after applying an upload (update-only), one row per catalog row.

    ``all_changed`` applies every changed cell. ``first_changed`` applies only
    the first changed column per group, in column order, as a parity mode.
    With ``null_safe``, changes to and from NULL are applied too. The upload must not repeat a key (see :func:`duplicate_keys`).
    """
    if mode not in ("all_changed", "first_changed"):
        raise ValueError(f"unknown merge mode {mode!r}")
    joined = _join_upload(catalog, upload, "left")
    matched = F.col(f"new_{KEY}").isNotNull()
    out = [F.col(f"old_{KEY}").alias(KEY)]
    earlier_changed = F.lit(False)
    for c in VALUE_COLUMNS:
        changed = matched & F.coalesce(_changed(c, null_safe), F.lit(False))
        apply = changed if mode == "all_changed" else (changed & ~earlier_changed)
        new_value = empty_if_null(f"new_{c}") if c == "tags" else F.col(f"new_{c}")
        out.append(F.when(apply, new_value).otherwise(F.col(f"old_{c}")).alias(c))
        earlier_changed = earlier_changed | changed
    return joined.select(*out)


def duplicate_keys(uploads: DataFrame) -> DataFrame:
    """Per upload and key (NULL included) found on several rows: rows and distinct rows."""
    row = F.struct(*[F.col(c) for c in uploads.columns])
    return (
        uploads.groupBy(*UPLOAD_ID, KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def has_duplicate_keys(upload: DataFrame) -> bool:
    """Whether an upload repeats a group key (NULL keys included)."""
    return not upload.groupBy(KEY).count().filter(F.col("count") > 1).isEmpty()


def change_summary(diff: DataFrame) -> DataFrame:
    """Changed cells and changed groups of a diff."""
    return diff.agg(
        F.count(F.lit(1)).alias("changed_cells"), F.count_distinct(KEY).alias("changed_groups")
    )


def reconcile(catalog: DataFrame, upload: DataFrame) -> DataFrame:
    """Keys found only in the upload or only in the catalog, compared exactly."""
    u = upload.select(F.col(KEY).alias("u_key")).filter(F.col("u_key").isNotNull()).distinct()
    c = catalog.select(F.col(KEY).alias("c_key")).filter(F.col("c_key").isNotNull()).distinct()
    joined = u.join(c, u["u_key"] == c["c_key"], "full_outer").filter(
        F.col("u_key").isNull() | F.col("c_key").isNull()
    )
    return joined.select(
        F.coalesce("u_key", "c_key").alias(KEY),
        F.when(F.col("c_key").isNull(), F.lit("upload_only")).otherwise(F.lit("catalog_only")).alias("side"),
    )


def write_back(target: DataFrame, values: DataFrame, key: str, column: str) -> DataFrame:
    """Set ``column`` of ``target`` from ``values`` (``key``, ``column``) for the keys present.

    One left join with a match marker; rows without a value keep theirs.
    ``values`` must hold each key at most once.
    """
    v = values.select(F.col(key).alias("_wb_key"), F.col(column).alias("_wb_value"), F.lit(True).alias("_wb_hit"))
    joined = target.join(v, target[key] == v["_wb_key"], "left")
    out = [
        F.when(F.col("_wb_hit"), F.col("_wb_value")).otherwise(target[c]).alias(c) if c == column else target[c]
        for c in target.columns
    ]
    return joined.select(*out)

"""Where jobs keep what they write: snapshots, logs and table versions.

Parquet tables cannot be changed in place, and overwriting a path while
reading it destroys it. Every mutation therefore writes a new version
directory; dated results overwrite only their own ``exec_date=<date>``
directory; logs only ever append.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FALLBACK_SUBDIR = "segmint-work"


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's ``spark.checkpoint.dir``.

    When the session names none, the checkpoint directory set on the context is
    used. A local session without either gets a folder under its SQL warehouse;
    on a cluster, where executors don't share local folders, that is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{_FALLBACK_SUBDIR}")
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_version(df: DataFrame, table_dir: str, version: str | int) -> str:
    """Write ``df`` as a new version of a table and return its path.

    Versions are never overwritten in place, so a reader of the previous
    version is never disturbed.
    """
    path = f"{table_dir.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_dates(df: DataFrame, path: str, dates: list[str], date_col: str = "exec_date") -> None:
    """Replace the directories of ``dates`` under ``path`` with the rows of ``df``.

    One partitioned write lands all rows; afterwards the dates that got none are
    emptied, so that no stale rows of an earlier run stay. If the rows can't be
    computed, the earlier result is kept.
    """
    seen = Observation()
    counted = df.observe(seen, *[F.count(F.when(F.col(date_col) == F.lit(d), 1)).alias(f"date_{d}") for d in dates])
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )
    schema = T.StructType([f for f in df.schema.fields if f.name != date_col])
    empty = df.sparkSession.createDataFrame([], schema)
    for d in dates:
        if not seen.get[f"date_{d}"]:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{date_col}={d}")


def read_snapshot(
    spark: SparkSession, path: str, schema: T.StructType, exec_date: str | None = None,
    date_col: str = "exec_date",
) -> DataFrame:
    """Scan dated results with an explicit schema (the date stays a string).

    With ``exec_date`` only that date's directory is read (partition pruning).
    """
    full = T.StructType(list(schema.fields) + [T.StructField(date_col, T.StringType(), True)])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if exec_date is not None:
        df = df.filter(F.col(date_col) == F.lit(exec_date))
    return df


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to a log table; the first append creates it."""
    df.write.mode("append").parquet(path)


class VersionedTable:
    """A table kept as numbered versions ``<path>/version=<n>``; readers see the newest.

    Writers never touch an existing version, so the version being read stays
    intact while its successor is written (no in-place overwrite).
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _all(self) -> DataFrame | None:
        from pyspark.errors import AnalysisException

        full = T.StructType(list(self.schema.fields) + [T.StructField("version", T.LongType(), True)])
        try:
            return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        """The newest version number, from the table's own list of written versions.

        The list lives in ``_versions`` (ignored by Parquet readers), so an
        empty version still counts.
        """
        from pyspark.errors import AnalysisException
        schema = T.StructType([T.StructField("version", T.LongType(), True)])
        try:
            row = self.spark.read.schema(schema).parquet(f"{self.path}/_versions").agg(
                F.max("version").alias("v")
            ).first()
        except AnalysisException:
            return None
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, version: int | None = None) -> DataFrame:
        """One version, by default the newest; an empty frame when nothing was written yet."""
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self._all().filter(F.col("version") == F.lit(v)).select(*self.schema.names)

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        v = self.current_version()
        nxt = 0 if v is None else v + 1
        write_version(df.select(*self.schema.names), self.path, nxt)
        self.spark.createDataFrame([(nxt,)], "version bigint").coalesce(1).write.mode("append").parquet(
            f"{self.path}/_versions"
        )
        return nxt

"""The storage access log as a stream, in the order entries are received.

Copies of an entry share its ``insertId``. The ids seen so far are kept in
checkpointed state without a watermark: a copy is dropped and a new entry kept
however late either lands. Keyed results are kept as a log of updates: each
micro-batch writes the rows it changed under its own id (a replayed batch
replaces them), and readers take the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators import access


def log_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("insertId", T.StringType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("receiveTimestamp", T.TimestampType()),
            T.StructField("logName", T.StringType()),
            T.StructField(
                "resource",
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("labels", T.StructType([T.StructField("bucket_name", T.StringType())])),
                    ]
                ),
            ),
            T.StructField(
                "protoPayload",
                T.StructType(
                    [
                        T.StructField("methodName", T.StringType()),
                        T.StructField("resourceName", T.StringType()),
                        T.StructField(
                            "authenticationInfo",
                            T.StructType([T.StructField("principalEmail", T.StringType())]),
                        ),
                    ]
                ),
            ),
        ]
    )


FLAT_SCHEMA = T.StructType(
    [
        T.StructField("insertId", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("receiveTimestamp", T.TimestampType()),
        T.StructField("logName", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("principal", T.StringType()),
    ]
)
ATTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("principal", T.StringType()),
        T.StructField("creates", T.LongType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("entries", T.LongType()),
    ]
)


@dataclass
class AccessStreamStore:
    spark: SparkSession
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def dedup_path(self) -> str:
        return f"{self.root}/entries"

    @property
    def attribution_path(self) -> str:
        return f"{self.root}/attribution"

    @property
    def hourly_path(self) -> str:
        return f"{self.root}/hourly"


def received_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Access log entries as a stream of whole files, oldest first."""
    return spark.readStream.schema(log_schema()).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _unique_entries(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["insertId"])


def run_dedup_stream(spark: SparkSession, landing_dir: str, store: AccessStreamStore, files_per_batch: int = 1) -> None:
    """Emit each log entry once, flattened, into an append-only Parquet table."""
    stream = received_stream(spark, landing_dir, files_per_batch)
    flat = access.flat_columns(_unique_entries(stream)).select(*access.FLAT_COLUMNS)
    query = (
        flat.writeStream.format("parquet")
        .option("path", store.dedup_path)
        .option("checkpointLocation", f"{store.checkpoint}/dedup")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def deduplicated(store: AccessStreamStore) -> DataFrame:
    return store.spark.read.schema(FLAT_SCHEMA).parquet(store.dedup_path)


def _append_updates(path: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _newest(spark: SparkSession, path: str, schema: T.StructType, keys: int) -> DataFrame:
    """The last update of each key; the keys are the first ``keys`` columns."""
    updates = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
    newest = updates.groupBy(*schema.names[:keys]).agg(F.max_by(F.struct(*schema.names[keys:]), "batch_id").alias("row"))
    return newest.select(*schema.names[:keys], "row.*")


def run_attribution_stream(
    spark: SparkSession, landing_dir: str, store: AccessStreamStore, files_per_batch: int = 1
) -> None:
    """Keep the creator of every object current; a late, earlier create replaces it."""
    entries = access.flat_columns(_unique_entries(received_stream(spark, landing_dir, files_per_batch)))
    creates = entries.filter(access.is_create())
    valid = F.col("principal").isNotNull() & (F.col("principal") != F.lit(""))
    agg = creates.groupBy("bucket", "object_name").agg(
        F.min(F.when(valid, F.struct("timestamp", "principal"))).alias("first"),
        F.count(F.lit(1)).alias("creates"),
    )
    out = agg.select(
        "bucket", "object_name", F.col("first.timestamp").alias("first_ts"),
        F.coalesce(F.col("first.principal"), F.lit(access.UNKNOWN_USER)).alias("principal"),
        F.col("creates").cast("bigint").alias("creates"),
    )
    query = (
        out.writeStream.outputMode("update")
        .foreachBatch(_append_updates(store.attribution_path))
        .option("checkpointLocation", f"{store.checkpoint}/attribution")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def attribution(store: AccessStreamStore) -> DataFrame:
    return _newest(store.spark, store.attribution_path, ATTRIBUTION_SCHEMA, 2).drop("first_ts")


def run_hourly_stream(
    spark: SparkSession, landing_dir: str, store: AccessStreamStore, close_after_hours: int = 6,
    files_per_batch: int = 1,
) -> None:
    """Count entries per event-time hour and method, closing each hour ``close_after_hours`` after its end.

    An entry counts only when it was received at most ``close_after_hours``
    after its hour ended; that rule is applied to every row, in whatever order
    the files land.
    """
    entries = _unique_entries(received_stream(spark, landing_dir, files_per_batch))
    hours = entries.select(
        F.window("timestamp", "1 hour").alias("w"), F.col("protoPayload.methodName").alias("method"),
        "receiveTimestamp",
    )
    on_time = hours.filter(
        F.col("receiveTimestamp") <= F.col("w.end") + F.make_interval(hours=F.lit(close_after_hours))
    )
    counts = (
        on_time.groupBy("w", "method")
        .agg(F.count(F.lit(1)).alias("entries"))
        .select(F.col("w.start").alias("window_start"), "method", F.col("entries").cast("bigint").alias("entries"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_updates(store.hourly_path))
        .option("checkpointLocation", f"{store.checkpoint}/hourly")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly(store: AccessStreamStore) -> DataFrame:
    return _newest(store.spark, store.hourly_path, HOURLY_SCHEMA, 2)

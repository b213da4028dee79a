"""Streams give the batch results and never reprocess a file after a restart."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from segmint.operators import access
from segmint.sources.feed import LANDED_COLUMNS
from segmint.sources.tables import read_feed, read_table
from segmint.streaming import access_stream


def _land_feed(spark, data_dir, landing):
    feed = read_feed(spark, data_dir)
    for f in feed.select("source_file", "landed_at").distinct().orderBy("landed_at").collect():
        feed.filter(F.col("source_file") == f["source_file"]).select(*LANDED_COLUMNS).coalesce(1).write.mode(
            "append"
        ).parquet(landing)


def _rows(df, cols):
    def cell(v):
        return tuple(v) if isinstance(v, list) else v

    return Counter(tuple(cell(r[c]) for c in cols) for r in df.collect())


def _land_log(spark, data_dir, landing):
    log = read_table(spark, data_dir, "access_log")
    day = F.date_format("receiveTimestamp", "yyyyMMdd")
    for d in sorted(r["d"] for r in log.select(day.alias("d")).distinct().collect()):
        log.filter(day == d).coalesce(1).write.mode("append").parquet(landing)


def test_access_streams_match_batch(spark, sf0001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    _land_log(spark, sf0001, landing)
    store = access_stream.AccessStreamStore(spark, scratch_dir)
    for _ in range(2):
        access_stream.run_dedup_stream(spark, landing, store, files_per_batch=6)
        access_stream.run_attribution_stream(spark, landing, store, files_per_batch=6)
        access_stream.run_hourly_stream(spark, landing, store, files_per_batch=6)
    log = read_table(spark, sf0001, "access_log")
    assert _rows(access_stream.deduplicated(store), access.FLAT_COLUMNS) == _rows(access.flatten(log), access.FLAT_COLUMNS)
    cols = ["bucket", "object_name", "principal", "creates"]
    assert _rows(access_stream.attribution(store), cols) == _rows(access.attribute_uploads(log), cols)
    flat = access.flatten(log).withColumn("w", F.window("timestamp", "1 hour"))
    on_time = flat.filter(F.col("receiveTimestamp") <= F.col("w.end") + F.expr("INTERVAL 6 HOURS"))
    want = on_time.groupBy(F.col("w.start").alias("window_start"), "method").count()
    got = access_stream.hourly(store)
    assert _rows(got, ["window_start", "method", "entries"]) == _rows(want, ["window_start", "method", "count"])

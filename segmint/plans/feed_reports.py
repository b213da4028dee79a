"""Entry points for feed health reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmint.operators import quality
from segmint.plans.tagging import _feed
from segmint.sources.store import new_run_dir, write_version


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed date: rows, files, NULL and distinct ids, repeats, duplicates and late files."""
    return quality.feed_quality_report(_feed(spark, data_dir))


def feed_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring on more than one row of a feed date."""
    return quality.feed_repeated_ids(_feed(spark, data_dir))


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files that landed after their business date."""
    return quality.late_feed_files(_feed(spark, data_dir))


def feed_file_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files delivered again under another name."""
    return quality.feed_file_resends(_feed(spark, data_dir))


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("cust_uuid", T.StringType()),
        T.StructField("first_date", T.StringType()),
        T.StructField("last_date", T.StringType()),
        T.StructField("dates", T.ArrayType(T.StringType())),
        T.StructField(
            "latest",
            T.StructType(
                [
                    T.StructField("feed_date", T.StringType()),
                    T.StructField("landed_at", T.TimestampType()),
                    T.StructField("source_file", T.StringType()),
                ]
            ),
        ),
    ]
)


def customer_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile row per customer, upserted from the whole feed.

    The feed is merged into an empty profile table and written as a new
    version of it; merging date by date gives the same table.
    """
    empty = spark.createDataFrame([], PROFILE_SCHEMA)
    merged = quality.upsert_profiles(empty, _feed(spark, data_dir))
    path = write_version(merged, new_run_dir(spark, "customer_profiles"), 1)
    return quality.present_profiles(spark.read.schema(PROFILE_SCHEMA).parquet(path))


def feed_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids differing from another only by case or surrounding white space."""
    return quality.feed_id_variants(_feed(spark, data_dir))


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass-through score values outside 0 to 1000, per date and column."""
    return quality.score_outliers(_feed(spark, data_dir))


def feed_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULLs in every feed column per date."""
    return quality.feed_null_rates(_feed(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of every pass-through score per date in buckets of 100."""
    return quality.score_histogram(_feed(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per feed date."""
    return quality.approx_distinct_customers(_feed(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of every score per date."""
    return quality.approx_score_quantiles(_feed(spark, data_dir))


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids holding at least 1% of all feed rows."""
    return quality.hot_ids(_feed(spark, data_dir))

"""Health reports of the landed customer feed.

Per-column figures are computed as one wide aggregation per date (one
pass, no row explosion) and only the small result is turned into rows.
Per-id figures aggregate with a map-side combine, so a placeholder id that
holds a tenth of all rows is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.columns import date_key_to_date, local_date, canonical_id
from segmint.sources.feed import FEED_COLUMNS, LANDED_COLUMNS, SCORE_COLUMNS


def _long_from_wide(wide: DataFrame, keys: list[str], columns: list[str], metrics: dict[str, str]) -> DataFrame:
    """Turn ``<metric>__<column>`` aggregates into one row per key and column."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{m}__{c}").alias(m) for m in metrics],
            )
            for c in columns
        ]
    )
    out = wide.select(*keys, F.inline(entries))
    return out.select(*keys, "column_name", *[F.col(m).cast(t).alias(m) for m, t in metrics.items()])


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per feed date: rows, files, NULL ids, distinct ids, repeated-id rows,
    exact duplicate rows and late files."""
    date = F.col("feed_date").alias("exec_date")
    per_id = feed.groupBy(date, F.col("IDENTIFIER_ID").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    ids = per_id.groupBy("exec_date").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        F.count("id").alias("distinct_ids"),
        F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias(
            "repeated_id_rows"
        ),
    )
    files = (
        feed.select(date, "source_file", "landed_at")
        .distinct()
        .groupBy("exec_date")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(
                F.when(local_date("landed_at") > date_key_to_date("exec_date"), F.col("source_file"))
            ).alias("late_files"),
        )
    )
    dups = (
        feed.groupBy(date, row_digest(LANDED_COLUMNS).alias("row"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("exec_date")
        .agg(F.sum(F.col("n") - 1).alias("exact_duplicate_rows"))
    )
    out = ids.join(files, "exec_date", "left").join(dups, "exec_date", "left")
    return out.select(
        "exec_date",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["rows", "files", "null_ids", "distinct_ids", "repeated_id_rows",
                      "exact_duplicate_rows", "late_files"]
        ],
    )


def row_digest(columns: list[str]) -> Column:
    """The SHA-256 digest of a row's values: equal for equal rows only, NULL and ``''`` told apart.

    Whole rows are compared by it, so that 32 bytes are shuffled for each instead of a kilobyte.
    """
    return F.unhex(F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256))


def feed_repeated_ids(feed: DataFrame) -> DataFrame:
    """Ids found on more than one row of a date, with distinct rows and files."""
    keyed = feed.filter(F.col("IDENTIFIER_ID").isNotNull()).select(
        F.col("feed_date").alias("exec_date"), F.col("IDENTIFIER_ID").alias("cust_uuid"), "source_file", row_digest(FEED_COLUMNS).alias("row")
    )
    return keyed.groupBy("exec_date", "cust_uuid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("row").alias("distinct_rows"), F.count_distinct("source_file").alias("files")
    ).filter(F.col("rows") > 1)


def late_feed_files(feed: DataFrame) -> DataFrame:
    """Files whose local landing date is after their business date."""
    per_file = feed.groupBy("source_file", F.col("feed_date").alias("exec_date"), "landed_at").agg(
        F.count(F.lit(1)).alias("rows")
    )
    days = F.datediff(local_date("landed_at"), date_key_to_date("exec_date")).cast("bigint")
    return per_file.select(
        "source_file", "exec_date", "landed_at", days.alias("days_late"), "rows"
    ).filter(F.col("days_late") > 0)


def feed_file_resends(feed: DataFrame) -> DataFrame:
    """Pairs of files of one date whose sets of distinct feed rows are equal.

    Each file gets a signature (distinct row count and two sums of row
    hashes); only files with equal signatures are compared row by row, by
    joining the digests of their distinct rows.
    """
    rows = feed.select("feed_date", "source_file", "landed_at", row_digest(FEED_COLUMNS).alias("r")).distinct()
    rows = rows.withColumn("h", F.xxhash64("r"))
    sig = rows.groupBy("feed_date", "source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("h") % F.lit(1_000_000_007)).alias("s1"),
        F.sum(F.hash("r").cast("bigint")).alias("s2"),
    )
    a = sig.select(*[F.col(c).alias(f"a_{c}") for c in sig.columns])
    b = sig.select(*[F.col(c).alias(f"b_{c}") for c in sig.columns])
    cand = a.join(
        b,
        (F.col("a_feed_date") == F.col("b_feed_date"))
        & (F.col("a_n") == F.col("b_n")) & (F.col("a_s1") == F.col("b_s1"))
        & (F.col("a_s2") == F.col("b_s2"))
        & (F.col("a_source_file") < F.col("b_source_file")),
    ).select(
        F.col("a_feed_date").alias("feed_date"), F.col("a_source_file").alias("file_a"),
        F.col("b_source_file").alias("file_b"), F.col("a_n").alias("n"),
        F.col("a_landed_at").alias("landed_a"), F.col("b_landed_at").alias("landed_b"),
    )
    ra = rows.select("feed_date", F.col("source_file").alias("file_a"), "h", F.col("r").alias("ra"))
    rb = rows.select(F.col("feed_date").alias("fd_b"), F.col("source_file").alias("file_b"), F.col("h").alias("hb"), F.col("r").alias("rb"))
    left = cand.join(ra, ["feed_date", "file_a"])
    both = left.join(
        rb,
        (left["feed_date"] == rb["fd_b"]) & (left["file_b"] == rb["file_b"])
        & (left["h"] == rb["hb"]) & (left["ra"] == rb["rb"]),
    )
    shared = both.groupBy(left["feed_date"], left["file_a"], left["file_b"]).agg(
        F.count(F.lit(1)).alias("shared")
    )
    matched = cand.join(shared, ["feed_date", "file_a", "file_b"]).filter(F.col("shared") == F.col("n"))
    a_first = (F.col("landed_a") < F.col("landed_b")) | (
        (F.col("landed_a") == F.col("landed_b")) & (F.col("file_a") < F.col("file_b"))
    )
    return matched.select(
        F.col("feed_date").alias("exec_date"),
        F.when(a_first, F.col("file_a")).otherwise(F.col("file_b")).alias("original_file"),
        F.when(a_first, F.col("file_b")).otherwise(F.col("file_a")).alias("resent_file"),
        F.col("n").cast("bigint").alias("rows"),
    )


def profile_rows(feed: DataFrame) -> DataFrame:
    """Per-customer profile of some feed rows, in the mergeable stored form."""
    return (
        feed.filter(F.col("IDENTIFIER_ID").isNotNull())
        .groupBy(F.col("IDENTIFIER_ID").alias("cust_uuid"))
        .agg(
            F.min("feed_date").alias("first_date"),
            F.max("feed_date").alias("last_date"),
            F.array_sort(F.collect_set("feed_date")).alias("dates"),
            F.max(F.struct("feed_date", "landed_at", "source_file")).alias("latest"),
        )
    )


def upsert_profiles(profiles: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge feed rows into the stored profile table, one row per customer.

    Every field merges idempotently (min, max, set union, max of the latest
    file), so re-applying a date leaves the table unchanged and dates may be
    applied in any order.
    """
    merged = profiles.unionByName(profile_rows(feed)).groupBy("cust_uuid").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"),
        F.max("latest").alias("latest"),
    )
    return merged


def present_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "cust_uuid", "first_date", "last_date",
        F.size("dates").cast("bigint").alias("days_present"),
        F.col("latest.source_file").alias("last_file"),
    )


def feed_id_variants(feed: DataFrame) -> DataFrame:
    """Ids differing from another id only by case or surrounding white space."""
    ids = (
        feed.filter(F.col("IDENTIFIER_ID").isNotNull())
        .groupBy(F.col("IDENTIFIER_ID").alias("cust_uuid"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_id("cust_uuid"))
    )
    shared = ids.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") >= 2)
    return ids.join(shared, "canonical").select("canonical", "cust_uuid", "rows")


def score_outliers(feed: DataFrame) -> DataFrame:
    """Per date and score column: values below 0, above 1000, and the maximum."""
    aggs = []
    for c in SCORE_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count(F.when(v < 0, 1)).alias(f"below__{c}"),
            F.count(F.when(v > 1000, 1)).alias(f"above__{c}"),
            F.max(v).alias(f"max_value__{c}"),
        ]
    wide = feed.groupBy(F.col("feed_date").alias("exec_date")).agg(*aggs)
    long_df = _long_from_wide(
        wide, ["exec_date"], SCORE_COLUMNS, {"below": "bigint", "above": "bigint", "max_value": "bigint"}
    )
    return long_df.filter((F.col("below") > 0) | (F.col("above") > 0))


def feed_null_rates(feed: DataFrame) -> DataFrame:
    """Share of NULL values in every feed column per date."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls__{c}") for c in FEED_COLUMNS
    ]
    wide = feed.groupBy(F.col("feed_date").alias("exec_date")).agg(*aggs)
    long_df = _long_from_wide(wide, ["exec_date", "rows"], FEED_COLUMNS, {"nulls": "bigint"})
    return long_df.select(
        "exec_date", "column_name", F.col("rows").cast("bigint").alias("rows"), "nulls",
        (F.col("nulls") / F.col("rows")).cast("double").alias("null_share"),
    )


def score_bucket(v: Column) -> Column:
    """Bucket of 100 for 0-999, 10 for exactly 1000, -1 below 0, 11 above 1000, NULL for NULL."""
    return (
        F.when(v.isNull(), F.lit(None))
        .when(v < 0, F.lit(-1))
        .when(v < 1000, F.floor(v / F.lit(100)))
        .when(v == 1000, F.lit(10))
        .otherwise(F.lit(11))
        .cast("bigint")
    )


def score_histogram(feed: DataFrame) -> DataFrame:
    """Rows per date, score column and bucket of 100."""
    long_df = feed.select(F.col("feed_date").alias("exec_date"), *SCORE_COLUMNS).unpivot(
        ["exec_date"], SCORE_COLUMNS, "column_name", "value"
    )
    return long_df.groupBy("exec_date", "column_name", score_bucket(F.col("value")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_customers(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ids per date."""
    return feed.groupBy(F.col("feed_date").alias("exec_date")).agg(
        F.approx_count_distinct("IDENTIFIER_ID", rsd).cast("double").alias("approx_ids")
    )


def approx_score_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of every score per date.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    aggs = []
    for c in SCORE_COLUMNS:
        aggs += [
            F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy).alias(f"q__{c}"),
            F.count(c).alias(f"n__{c}"),
        ]
    wide = feed.groupBy(F.col("feed_date").alias("exec_date")).agg(*aggs)
    long_df = _long_from_wide(wide, ["exec_date"], SCORE_COLUMNS, {"q": "array<bigint>", "n": "bigint"})
    return long_df.filter(F.col("n") > 0).select(
        "exec_date", "column_name",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def hot_ids(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of all feed rows (NULL ids count in the total).

    Shares are exact: per-id counts combine map-side before the shuffle, and
    the total row count is a single scalar.
    """
    total = feed.count()
    per_id = feed.filter(F.col("IDENTIFIER_ID").isNotNull()).groupBy(
        F.col("IDENTIFIER_ID").alias("cust_uuid")
    ).agg(F.count(F.lit(1)).alias("n"))
    shares = per_id.select(
        "cust_uuid", (F.col("n") / F.lit(max(total, 1))).cast("double").alias("est_share")
    )
    return shares.filter(F.col("n") >= F.lit(min_share * total))

"""Reports that help to decide which marketing groups to keep, add or rethink, for one date's customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import grouping, matching
from segmint.plans.defaults import REPORT_DATE
from segmint.plans.tagging import stored_counts, tags_for
from segmint.sources.store import new_run_dir
from segmint.sources.tables import read_table


def group_shortlist(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE) -> DataFrame:
    """The fewest groups, picked greedily, that give every matched customer one of their best groups."""
    named = read_table(spark, data_dir, "group_catalog").filter(F.col("group_uuid").isNotNull())
    overlaps = matching.score_overlaps(tags_for(spark, data_dir, exec_date), named, highest_only=True)
    path = new_run_dir(spark, "best_groups")
    grouping.best_groups(overlaps).write.parquet(path)
    steps = grouping.shortlist(spark.read.schema("best array<string>, customers long").parquet(path))
    picked = spark.createDataFrame(steps, "group_uuid string, step long, gained long, served long")
    return picked.select(F.lit(exec_date).alias("exec_date"), "step", "group_uuid", "gained", "served")


def group_candidates(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE, least_percent: int = 10) -> DataFrame:
    """The largest tag combinations that many customers share and no catalog group covers."""
    common = grouping.common_tag_sets(stored_counts(spark, data_dir, exec_date), least_percent)
    return grouping.not_covered(common, read_table(spark, data_dir, "group_catalog")).select(
        F.lit(exec_date).alias("exec_date"), F.array_join("tags", ",").alias("tags"),
        F.size("tags").cast("long").alias("tag_count"), "customers", "share",
    )


def customer_clusters(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE, clusters: int = 8) -> DataFrame:
    """Clusters of customers by their tags alone, next to the group each was assigned."""
    groups = read_table(spark, data_dir, "group_catalog")
    counted = stored_counts(spark, data_dir, exec_date)
    # The group comes along with the customer's tags, so nothing is joined back.
    grouped = counted.withColumn("group_uuid", F.lit(None).cast("string")) if groups.isEmpty() else matching.assign_groups(counted, groups)
    return grouping.cluster_customers(grouped, clusters).select(
        "exec_date", "cust_uuid", F.col("cluster").cast("long").alias("cluster"), "distance", "group_uuid"
    )

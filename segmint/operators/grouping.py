"""Which groups are worth having: a short list of the present ones, new ones, and clusters that ignore them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.operators.matching import group_tag_index
from segmint.operators.scoring import CUSTOMER_KEYS, SCORE_NAMES


def best_groups(overlaps: DataFrame) -> DataFrame:
    """Customers counted by the set of groups that share the most tags with them: ``best`` and ``customers``.

    ``overlaps`` comes from ``score_overlaps``. A customer's list is no longer than the catalog.
    """
    top = overlaps.groupBy(*CUSTOMER_KEYS, "overlap").agg(F.array_sort(F.collect_set("group_uuid")).alias("best"))
    return (
        top.groupBy(*CUSTOMER_KEYS).agg(F.max_by("best", "overlap").alias("best"))
        .groupBy("best").agg(F.count("*").alias("customers"))
    )


def shortlist(best: DataFrame) -> list[tuple[str, int, int, int]]:
    """Groups picked one by one, each the best of most customers that none before it serves.

    ``best`` comes from ``best_groups`` and should be stored: each pick is a pass over it.
    Returns group, step (from 1), customers gained and customers served so far.
    """
    picked: list[str] = []
    steps, served = [], 0
    while True:
        left = best.filter(~F.arrays_overlap("best", F.array(*map(F.lit, picked)))) if picked else best
        next_one = left.select(F.explode("best").alias("group"), "customers").groupBy("group").agg(F.sum("customers").alias("gained")).orderBy(
            F.desc("gained"), "group"
        ).first()
        if next_one is None:
            return steps
        picked.append(next_one["group"])
        served += next_one["gained"]
        steps.append((next_one["group"], len(picked), next_one["gained"], served))


def common_tag_sets(counted: DataFrame, least_percent: int) -> DataFrame:
    """The largest sets of two or more tags that at least ``least_percent`` of the customers hold together.

    Returns ``tags`` (sorted), ``customers`` and ``share``. A common set is part of a larger one if it is
    what one of the common sets with one tag more leaves without one of its tags.
    """
    total = counted.count()
    held = counted.select(F.col("tag_counts.tag_name").alias("items"))
    # A little lower, then exactly: the limit is inclusive, and a share of 0.1 isn't exact.
    found = FPGrowth(itemsCol="items", minSupport=max(least_percent / 100 - 1e-9, 1e-12), minConfidence=1.0).fit(held).freqItemsets
    common = found.filter(F.col("freq") * 100 >= F.lit(total) * least_percent).select(F.array_sort("items").alias("tags"), F.col("freq").alias("customers"))
    smaller = common.select(F.explode(F.transform("tags", lambda t: F.array_remove("tags", t))).alias("tags")).distinct()
    return common.filter(F.size("tags") >= 2).join(smaller, "tags", "left_anti").withColumn("share", F.col("customers") / F.lit(total))


def not_covered(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``candidates`` whose ``tags`` don't all occur in one catalog group."""
    shared = candidates.select("tags", F.explode("tags").alias("tag")).join(group_tag_index(groups), "tag").groupBy("tags", "group_row").count()
    return candidates.join(shared.filter(F.col("count") == F.size("tags")).select("tags").distinct(), "tags", "left_anti")


def cluster_customers(counted: DataFrame, clusters: int, starts: int = 5) -> DataFrame:
    """Clusters of customers by the set of tags they hold: adds ``cluster`` and ``distance`` to its centre.

    Customers with one set of tags are one weighted point, so they stay together. The best of several
    random starts is taken. ``counted`` is read more than once and should be stored.
    """
    def position() -> Column:
        held = F.col("tag_counts.tag_name")
        return array_to_vector(F.array(*[F.array_contains(held, t).cast("double") for t in SCORE_NAMES]))

    points = counted.groupBy(F.col("tag_counts.tag_name").alias("tags")).agg(F.count("*").cast("double").alias("weight"), F.first("tag_counts").alias("tag_counts"))
    points = points.select("tags", "weight", position().alias("features")).persist()
    try:
        if points.isEmpty():
            return counted.select("*", F.lit(0).cast("long").alias("cluster"), F.lit(0.0).alias("distance"))
        models = [KMeans(k=clusters, weightCol="weight", maxIter=60, tol=1e-9, seed=seed).fit(points) for seed in range(starts)]
    finally:
        points.unpersist()
    model = min(models, key=lambda m: m.summary.trainingCost)
    placed = model.transform(counted.withColumn("features", position())).drop("features").withColumnRenamed("prediction", "cluster")
    # The centre is the mean of those who ended up in the cluster: for each tag, the share that holds it.
    members = placed.groupBy("cluster").agg(F.array(*[
        F.avg(F.array_contains(F.col("tag_counts.tag_name"), t).cast("double")) for t in SCORE_NAMES
    ]).alias("centre"))
    names = F.array(*map(F.lit, SCORE_NAMES))
    off = F.zip_with(names, "centre", lambda t, c: F.pow(F.array_contains(F.col("tag_counts.tag_name"), t).cast("double") - c, 2.0))
    return placed.join(members, "cluster").withColumn("distance", F.sqrt(F.aggregate(off, F.lit(0.0), lambda a, x: a + x))).drop("centre")

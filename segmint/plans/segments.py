"""Entry points for segment and tag reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.columns import local_date_key
from segmint.operators import analytics, matching, scoring
from segmint.plans.defaults import REPORT_DATE
from segmint.plans.tagging import _feed, _groups, assignments_for, counts_for, tags_for
from segmint.sources.store import new_run_dir
from segmint.sources.tables import read_table


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.date_steps(_feed(spark, data_dir).select(F.col("feed_date").alias("exec_date")))


def _tag_counts(spark: SparkSession, data_dir: str, exec_date: str | None = None) -> DataFrame:
    return scoring.one_row_per_tag(counts_for(spark, data_dir, exec_date))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean overlap of every segment on every feed date."""
    return analytics.segment_sizes(assignments_for(spark, data_dir, None))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between segments from each feed date to the next."""
    return analytics.segment_transitions(assignments_for(spark, data_dir, None), _steps(spark, data_dir))


def tag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding each tag, and its occurrences, per feed date."""
    return analytics.tag_prevalence(_tag_counts(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE) -> DataFrame:
    """Customers holding each pair of tags together on one date."""
    return analytics.tag_pairs(tags_for(spark, data_dir, exec_date))


def untagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed customers per date that pass no tag and so vanish downstream."""
    return analytics.untagged_customers(_feed(spark, data_dir), tags_for(spark, data_dir))


def customer_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each customer gained or lost between consecutive feed dates."""
    return analytics.customer_tag_changes(tags_for(spark, data_dir), _steps(spark, data_dir))


def optout_conflicts(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE) -> DataFrame:
    """Assigned customers of one date carrying an opt-out or blacklist tag."""
    return analytics.optout_conflicts(assignments_for(spark, data_dir, exec_date))


def group_reach(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE) -> DataFrame:
    """Per group: customers sharing any tag with it, customers it wins, and the ratio."""
    groups = _groups(spark, data_dir)
    cust = tags_for(spark, data_dir, exec_date)
    overlaps = matching.score_overlaps(cust, groups)
    return analytics.group_reach(groups, overlaps, matching.best_group(cust, groups), exec_date)


def group_dead_tags(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE) -> DataFrame:
    """Catalog tags that are empty, unknown, or unused by the date's customers."""
    held = _tag_counts(spark, data_dir, exec_date).select("tag_name").distinct()
    return analytics.group_dead_tags(
        _groups(spark, data_dir), read_table(spark, data_dir, "tag_rules"), held, exec_date
    )


def threshold_what_if(spark: SparkSession, data_dir: str, step: int = 100) -> DataFrame:
    """Customers holding each tag now and with pass-through thresholds lowered by ``step``."""
    rules = read_table(spark, data_dir, "tag_rules")
    lowered = rules.withColumn(
        "threshold",
        F.when(F.col("tag_name").isin(scoring.PASSTHROUGH_TAGS), F.col("threshold") - F.lit(step))
        .otherwise(F.col("threshold")),
    )
    return analytics.tag_holders(scoring.score_features(_feed(spark, data_dir)), {"current": rules, "proposed": lowered})


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segments over time as periods, with the current one marked."""
    dates = _feed(spark, data_dir).select(F.col("feed_date").alias("exec_date"))
    return analytics.segment_history(assignments_for(spark, data_dir, None), dates)


def segment_profile(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE) -> DataFrame:
    """Which tags the members of each segment hold more often than customers overall, on one date."""
    return analytics.segment_profile(assignments_for(spark, data_dir, exec_date))


def campaign_contact_list(spark: SparkSession, data_dir: str, exec_date: str = REPORT_DATE) -> DataFrame:
    """Whom to contact with which copy on one date.

    Opt-outs are read from the feed's own flags, so that no tag rule can put an
    opted-out customer on the list.
    """
    scores = scoring.score_features(_feed(spark, data_dir, exec_date))
    opted_out = scores.filter(F.greatest(*analytics.OPT_OUT_TAGS) > 0).select("cust_uuid").distinct()
    return analytics.contact_list(assignments_for(spark, data_dir, exec_date), opted_out, _groups(spark, data_dir))


def late_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late files change the segments of their dates, to decide which dates need another run.

    The feed is read once: rows are counted apart by whether they were late, and the counts
    are then added up to the tags of each date without and with its late rows.
    """
    late = local_date_key("landed_at") > F.col("feed_date")
    apart = _feed(spark, data_dir).withColumn("feed_date", F.concat("feed_date", F.when(late, F.lit("+")).otherwise(F.lit(""))))
    path = f"{new_run_dir(spark, 'late_files')}/tag_sums"
    scoring.tag_sums(apart, read_table(spark, data_dir, "tag_rules")).write.parquet(path)
    sums = spark.read.parquet(path).withColumn("late", F.endswith("exec_date", F.lit("+"))).withColumn("exec_date", F.rtrim("exec_date", F.lit("+")))
    of_late_dates = sums.join(sums.filter("late").select("exec_date").distinct(), "exec_date", "left_semi")

    def assigned(some: DataFrame) -> DataFrame:
        return matching.assign_groups(scoring.tag_counts(scoring.add_tag_sums(some)), _groups(spark, data_dir))

    return analytics.assignment_moves(assigned(of_late_dates.filter("NOT late")), assigned(of_late_dates))


def flag_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of every flag column, their row counts and how they parse."""
    return analytics.flag_value_profile(_feed(spark, data_dir), scoring.FLAG_COLUMNS)


def tag_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold rules that repeat, cannot fire or name no score."""
    return analytics.tag_rule_check(read_table(spark, data_dir, "tag_rules"))


def catalog_tag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padding, unknown names, repeats and NULLs in each catalog group's tags."""
    return analytics.catalog_tag_check(_groups(spark, data_dir))

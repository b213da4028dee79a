"""Reports over tag snapshots and segment assignments.

All of them aggregate per date, tag or group after a map-side combine;
date-to-date comparisons bring each customer's rows of consecutive dates
together in one shuffle, with the small list of dates broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.columns import trim_unicode
from segmint.operators.scoring import CUSTOMER_KEYS, SCORE_NAMES, thresholds, usable_rules


def date_steps(dates: DataFrame, date_col: str = "exec_date") -> DataFrame:
    """``(from_date, to_date)`` for each pair of consecutive distinct dates.

    The input holds one row per date (a few hundred at most per year), so a
    single ordered window over it is cheap.
    """
    d = dates.select(F.col(date_col).alias("from_date")).distinct()
    return d.select(
        "from_date", F.lead("from_date").over(Window.orderBy("from_date")).alias("to_date")
    ).filter(F.col("to_date").isNotNull())


def _date_links(steps: DataFrame) -> DataFrame:
    """``(exec_date, prev_date, next_date)`` for every date taking part in a step."""
    nxt = steps.select(F.col("from_date").alias("exec_date"), F.col("to_date").alias("next_date"))
    prv = steps.select(F.col("to_date").alias("exec_date"), F.col("from_date").alias("prev_date"))
    return nxt.join(prv, "exec_date", "full_outer").select("exec_date", "prev_date", "next_date")


def _pair_with_next(rows: DataFrame, steps: DataFrame, value_cols: list[str]) -> DataFrame:
    """Each customer's values on consecutive dates side by side, in one shuffle.

    One broadcast join attaches each date's previous and next date; every
    row is then emitted twice, as the ``from`` side of the step starting on
    its date and as the ``to`` side of the step ending on it, and the rows
    are grouped by customer and step: the input is read once and never
    joined to itself. Returns ``from_date, to_date, cust_uuid``,
    ``from_<c>``/``to_<c>`` per value column (NULL for a missing side) and
    ``has_from``/``has_to`` markers.
    """
    links = _date_links(steps)
    src = rows.filter(F.col("cust_uuid").isNotNull()).join(links, "exec_date", "inner")
    roles = F.array(
        F.struct(F.col("exec_date").alias("from_date"), F.col("next_date").alias("to_date"), F.lit(True).alias("is_from")),
        F.struct(F.col("prev_date").alias("from_date"), F.col("exec_date").alias("to_date"), F.lit(False).alias("is_from")),
    )
    sides = src.select("cust_uuid", *value_cols, F.inline(roles)).filter(
        F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
    )
    aggs = []
    for c in value_cols:
        aggs.append(F.first(F.when(F.col("is_from"), F.col(c)), ignorenulls=True).alias(f"from_{c}"))
        aggs.append(F.first(F.when(~F.col("is_from"), F.col(c)), ignorenulls=True).alias(f"to_{c}"))
    aggs.append(F.max(F.col("is_from").cast("int")).alias("has_from"))
    aggs.append(F.max((~F.col("is_from")).cast("int")).alias("has_to"))
    return sides.groupBy("from_date", "to_date", "cust_uuid").agg(*aggs)


def segment_sizes(assignments: DataFrame) -> DataFrame:
    """Customers and mean overlap per date and group (``''`` included)."""
    return assignments.groupBy("exec_date", "group_uuid").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("overlap").cast("double").alias("avg_overlap")
    )


def segment_transitions(assignments: DataFrame, steps: DataFrame) -> DataFrame:
    """Customers moving from one group to another between consecutive dates."""
    pairs = _pair_with_next(assignments, steps, ["group_uuid"])
    pairs = pairs.select(
        "from_date", "to_date",
        F.when(F.col("has_from") == 1, F.col("from_group_uuid")).alias("from_group_uuid"),
        F.when(F.col("has_to") == 1, F.col("to_group_uuid")).alias("to_group_uuid"),
    )
    return pairs.groupBy(
        "from_date", "to_date",
        F.col("from_group_uuid").alias("from_group"), F.col("to_group_uuid").alias("to_group"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def tag_prevalence(counts: DataFrame) -> DataFrame:
    """Per date and tag: customers holding it and its occurrences, from per-tag counts."""
    return counts.groupBy("exec_date", "tag_name").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").cast("bigint").alias("occurrences")
    )


def tag_pairs(cust_tags: DataFrame) -> DataFrame:
    """Customers holding each unordered pair of distinct tags, ``tag_a < tag_b``.

    Pairs are generated inside each row from its sorted distinct tags, at
    most one per pair of tag names, then counted with a map-side combine.
    """
    s = F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())))
    pairs = F.flatten(
        F.transform(
            s,
            lambda a, i: F.transform(
                F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    exploded = cust_tags.select("exec_date", F.explode(pairs).alias("p"))
    return exploded.groupBy("exec_date", F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def untagged_customers(feed: DataFrame, cust_tags: DataFrame) -> DataFrame:
    """Per feed date: distinct ids (NULL as one), tagged customers and the difference."""
    ids = feed.groupBy(F.col("feed_date").alias("exec_date")).agg(
        (
            F.count_distinct("IDENTIFIER_ID")
            + F.max(F.col("IDENTIFIER_ID").isNull().cast("int"))
        ).cast("bigint").alias("feed_customers")
    )
    tagged = cust_tags.groupBy("exec_date").agg(F.count(F.lit(1)).alias("tagged"))
    out = ids.join(tagged, "exec_date", "left").select(
        "exec_date", "feed_customers", F.coalesce("tagged", F.lit(0)).cast("bigint").alias("tagged")
    )
    return out.withColumn("untagged", F.col("feed_customers") - F.col("tagged"))


def customer_tag_changes(cust_tags: DataFrame, steps: DataFrame) -> DataFrame:
    """Tags gained and lost by each customer between consecutive feed dates."""
    sets = cust_tags.select(*CUSTOMER_KEYS, F.array_distinct("tags").alias("tagset"))
    pairs = _pair_with_next(sets, steps, ["tagset"])
    empty = F.array().cast("array<string>")
    before = F.coalesce("from_tagset", empty)
    after = F.coalesce("to_tagset", empty)
    added = F.array_sort(F.array_except(after, before))
    removed = F.array_sort(F.array_except(before, after))
    return (
        pairs.select(
            "cust_uuid", "from_date", "to_date", added.alias("added"), removed.alias("removed")
        )
        .filter((F.size("added") > 0) | (F.size("removed") > 0))
    )


OPT_OUT_TAGS = ["I_DONTMKT", "I_MKTBLACKLIST"]


def optout_conflicts(assigned: DataFrame) -> DataFrame:
    """Assigned customers (group not ``''``) carrying an opt-out or blacklist tag."""
    flags = F.array_intersect(F.col("tag_counts.tag_name"), F.array(*[F.lit(t) for t in OPT_OUT_TAGS]))
    return assigned.filter(~F.col("group_uuid").eqNullSafe(F.lit(""))).select(
        "exec_date", "cust_uuid", "group_uuid", F.array_sort(flags).alias("flags")
    ).filter(F.size("flags") > 0)


def tag_holders(scores: DataFrame, rule_sets: dict[str, DataFrame]) -> DataFrame:
    """Customers holding each tag per date, one column for each named set of rules.

    A customer holds a tag if its highest score reaches the lowest threshold,
    so one aggregation serves every set. Tags held under none have no row.
    """
    lowest = {name: {t: limits[0][0] for t, limits in thresholds(rules).items()} for name, rules in rule_sets.items()}
    tags = sorted({t for limits in lowest.values() for t in limits})
    highest = scores.groupBy(*CUSTOMER_KEYS).agg(*[F.max(t).alias(t) for t in tags] or [F.lit(0)])
    holders = highest.groupBy("exec_date").agg(
        F.array(*[
            F.struct(
                F.lit(t).alias("tag_name"),
                *[F.count(F.when(F.col(t) >= limits[t], 1)).alias(name) if t in limits else F.lit(0).cast("long").alias(name)
                  for name, limits in lowest.items()],
            )
            for t in tags
        ] or [F.struct(F.lit("").alias("tag_name"), *[F.lit(0).cast("long").alias(name) for name in lowest])]).alias("held")
    )
    rows = holders.select("exec_date", F.inline("held"))
    return rows.filter(F.greatest(*lowest, F.lit(0)) > 0)


def group_reach(groups: DataFrame, overlaps: DataFrame, assignments: DataFrame, exec_date: str) -> DataFrame:
    """Per catalog group: customers sharing a tag, customers won and their ratio."""
    ids = groups.select("group_uuid").distinct()
    reach = overlaps.groupBy(F.col("group_uuid").alias("r_uuid")).agg(F.count(F.lit(1)).alias("reach"))
    won = assignments.groupBy(F.col("group_uuid").alias("a_uuid")).agg(F.count(F.lit(1)).alias("assigned"))
    out = ids.join(reach, ids["group_uuid"].eqNullSafe(reach["r_uuid"]), "left").join(
        won, ids["group_uuid"].eqNullSafe(won["a_uuid"]), "left"
    )
    r = F.coalesce("reach", F.lit(0)).cast("bigint")
    a = F.coalesce("assigned", F.lit(0)).cast("bigint")
    return out.select(
        F.lit(exec_date).alias("exec_date"), "group_uuid", r.alias("reach"), a.alias("assigned"),
        F.when(r > 0, a.cast("double") / r.cast("double")).alias("share"),
    )


def group_dead_tags(groups: DataFrame, tag_rules: DataFrame, held_tags: DataFrame, exec_date: str) -> DataFrame:
    """Catalog tags that are empty, name no usable rule, or no customer held on the date.

    ``held_tags`` holds one column ``tag_name``: the distinct tags of the
    date's snapshot, bounded by the number of rule names.
    """
    elems = groups.select(
        "group_uuid", F.explode(F.filter("tags", lambda t: t.isNotNull())).alias("raw")
    ).select("group_uuid", trim_unicode("raw").alias("tag")).distinct()
    known = usable_rules(tag_rules).select(F.col("tag_name").alias("k_tag")).distinct()
    held = held_tags.select(F.col("tag_name").alias("h_tag")).distinct()
    joined = elems.join(known, elems["tag"] == known["k_tag"], "left").join(
        held, elems["tag"] == held["h_tag"], "left"
    )
    reason = (
        F.when(F.col("tag") == F.lit(""), F.lit("empty"))
        .when(F.col("k_tag").isNull(), F.lit("unknown"))
        .when(F.col("h_tag").isNull(), F.lit("unused"))
    )
    return joined.select(
        F.lit(exec_date).alias("exec_date"), "group_uuid", "tag", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def flag_value_profile(feed: DataFrame, flag_columns: list[str]) -> DataFrame:
    """Rows per flag column and exact raw value, with how the value parses."""
    long_df = feed.select(*flag_columns).unpivot([], flag_columns, "column_name", "raw_value")
    counted = long_df.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    low = F.lower("raw_value")
    parsed = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return counted.select("column_name", "raw_value", "rows", parsed.alias("parsed"))


def tag_rule_check(tag_rules: DataFrame) -> DataFrame:
    """Per rule name: rows, usable rows and whether it names a known score."""
    usable = (F.col("enabled") == F.lit(True)) & F.col("threshold").isNotNull()
    return tag_rules.groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("rule_rows"),
        F.sum(F.when(usable, 1).otherwise(0)).cast("bigint").alias("usable_rows"),
    ).select(
        "tag_name", "rule_rows", "usable_rows",
        F.coalesce(F.col("tag_name").isin(SCORE_NAMES), F.lit(False)).alias("known"),
    )


def catalog_tag_check(groups: DataFrame) -> DataFrame:
    """Per catalog row: padding, unknown names, repeats and NULLs in its tag array."""
    tags = F.col("tags")
    trimmed = F.transform(tags, lambda t: trim_unicode(t))
    names = F.array(*[F.lit(n) for n in SCORE_NAMES])
    elements = F.coalesce(F.size(tags), F.lit(0)).cast("bigint")
    padded = F.size(F.filter(F.arrays_zip(tags.alias("o"), trimmed.alias("t")), lambda z: z["o"] != z["t"]))
    unknown = F.size(
        F.filter(trimmed, lambda t: t.isNull() | ~F.array_contains(names, t))
    )
    repeated = elements - F.coalesce(F.size(F.array_distinct(trimmed)), F.lit(0))
    return groups.select(
        "group_uuid",
        tags.isNull().alias("tags_null"),
        elements.alias("elements"),
        F.coalesce(padded, F.lit(0)).cast("bigint").alias("padded"),
        F.coalesce(unknown, F.lit(0)).cast("bigint").alias("unknown"),
        repeated.cast("bigint").alias("repeated"),
    )


def segment_history(assigned: DataFrame, feed_dates: DataFrame) -> DataFrame:
    """Each customer's segments as periods: unbroken runs of successive feed dates in one group.

    ``feed_dates`` has one column ``exec_date``; its distinct values are numbered (a few hundred
    a year). Within a customer and group, the number of a date less its rank stays the
    same as long as no feed date is skipped, so it names the run.
    """
    every = Window.orderBy("exec_date")
    numbered = feed_dates.distinct().select(
        "exec_date", F.row_number().over(every).alias("number"), F.lead("exec_date").over(every).isNull().alias("is_last")
    )
    rank = F.row_number().over(Window.partitionBy("cust_uuid", "group_uuid").orderBy("exec_date"))
    runs = assigned.filter(F.col("cust_uuid").isNotNull()).join(numbered, "exec_date").withColumn("run", F.col("number") - rank)
    return runs.groupBy("cust_uuid", "group_uuid", "run").agg(
        F.min("exec_date").alias("from_date"), F.max("exec_date").alias("to_date"), F.count("*").alias("dates"), F.max("is_last").alias("is_current")
    ).drop("run")


def segment_profile(assigned: DataFrame) -> DataFrame:
    """How much more often the members of each segment hold a tag than customers overall.

    Customers are counted once for each tag they hold and once for themselves (a NULL tag);
    the totals come from these counts, which have at most one row for each date, segment and tag.
    """
    counts = assigned.select(
        "exec_date", "group_uuid", F.explode(F.concat(F.col("tag_counts.tag_name"), F.array(F.lit(None).cast("string")))).alias("tag_name")
    ).groupBy("exec_date", "group_uuid", "tag_name").agg(F.count("*").alias("holders"))

    own = F.when(F.col("tag_name").isNull(), F.col("holders"))
    share = F.col("holders") / F.max(own).over(Window.partitionBy("exec_date", "group_uuid"))
    overall = F.sum("holders").over(Window.partitionBy("exec_date", "tag_name")) / F.sum(own).over(Window.partitionBy("exec_date"))
    return (
        counts.select("*", share.alias("share"), overall.alias("overall_share")).withColumn("lift", F.col("share") / F.col("overall_share"))
        .filter(F.col("tag_name").isNotNull())
    )


def contact_list(assigned: DataFrame, opted_out: DataFrame, groups: DataFrame) -> DataFrame:
    """Assigned customers with their group's marketing copy, without those in ``opted_out`` (``cust_uuid``).

    Groups whose copy is NULL or white space have nobody to contact; of a repeated
    group the lowest text counts. A NULL customer id can't be contacted.
    """
    copy = groups.filter(F.length(trim_unicode("marketing_copy")) > 0).filter("group_uuid != ''").groupBy("group_uuid").agg(
        F.min("marketing_copy").alias("marketing_copy")
    )
    return assigned.filter(F.col("cust_uuid").isNotNull()).join(opted_out, "cust_uuid", "left_anti").join(copy, "group_uuid").select(
        "exec_date", "cust_uuid", "group_uuid", "marketing_copy"
    )


def assignment_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose group differs between two sets of assignments, by the groups they moved between.

    ``was_tagged`` is false for those without an assignment before. A NULL id is one customer.
    """
    sides = before.select("exec_date", "cust_uuid", F.col("group_uuid").alias("old"), F.lit(None).cast("string").alias("new"), F.lit(True).alias("is_old")).unionByName(
        after.select("exec_date", "cust_uuid", F.lit(None).cast("string").alias("old"), F.col("group_uuid").alias("new"), F.lit(False).alias("is_old"))
    )
    both = sides.groupBy("exec_date", "cust_uuid").agg(
        F.max("is_old").alias("was_tagged"), F.max("old").alias("on_time_group"), F.max("new").alias("final_group")
    )
    return both.filter(~F.col("was_tagged") | ~F.col("on_time_group").eqNullSafe(F.col("final_group"))).groupBy(
        "exec_date", "was_tagged", "on_time_group", "final_group"
    ).agg(F.count("*").alias("customers"))

"""From raw feed rows to tag scores, passing tags and the daily tag snapshot.

Scoring rules are data: ``(tag, kind, source column, argument)``. Flags
become 0 or 1000 so that a single inclusive threshold test serves flags and
numeric scores alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.columns import (
    equals_score,
    flag_score,
    in_set_score,
    negated_flag_score,
    presence_score,
)


@dataclass(frozen=True)
class ScoreRule:
    tag: str
    kind: str  # flag | negated_flag | equals | in_set | presence | passthrough
    column: str
    argument: object = None

    def expression(self) -> Column:
        c = F.col(self.column)
        if self.kind == "flag":
            return flag_score(c)
        if self.kind == "negated_flag":
            return negated_flag_score(c)
        if self.kind == "equals":
            return equals_score(c, str(self.argument))
        if self.kind == "in_set":
            return in_set_score(c, list(self.argument))
        if self.kind == "presence":
            return presence_score(c)
        if self.kind == "passthrough":
            return c.cast("bigint")
        raise ValueError(f"unknown score kind {self.kind!r}")


def _flags(*names: str) -> list[ScoreRule]:
    return [ScoreRule(n, "flag", n) for n in names]


def _passthrough(*names: str) -> list[ScoreRule]:
    return [ScoreRule(n, "passthrough", n) for n in names]


# The 67 tag scores of the customer feed, in the order of the score table:
# 36 flag-derived scores (two of them negated, suffixed _NA), the age band,
# the VIP tier, the coupon presence, then the 28 scores passed through.
FEED_SCORE_RULES: list[ScoreRule] = (
    _flags(
        "MY_NEWPARENT", "MY_ELDERLY", "MY_LANDLORD", "MY_SOCIALITE", "MY_ENTREPRENEUR",
        "MY_HWHITECOLLAR", "MY_WUSHIH", "MY_PUBLICSERVANT", "MY_FINANCEELITE", "MY_TECHELITE",
        "MY_VIPHEIR", "MY_VIPRELATIVE", "MY_LOWSPENDING", "I_DONTMKT", "I_MKTBLACKLIST",
        "I_NOINSTALLMENT", "I_SALARYACCT", "I_CCPREAPPROVE", "I_FA", "P_CASHADVANCE",
        "P_INSTALLMENT", "P_REVOLVINGCREDIT", "P_CUBECARD",
    )
    + [ScoreRule("P_CUBECARD_NA", "negated_flag", "P_CUBECARD")]
    + _flags("P_WORLDCARD")
    + [ScoreRule("P_WORLDCARD_NA", "negated_flag", "P_WORLDCARD")]
    + _flags(
        "P_STOCKTRX", "P_POTENTIALBORROWER", "P_LINELINKED", "CALL_CCTRXLIST", "CALL_CCLOST",
        "CALL_CCTRXDISPUTE", "CALL_CCBILL", "CALL_CCLIMIT", "CALL_CCLIMITRAISE",
        "CALL_NOLEVEL4RECORD",
    )
    + [
        ScoreRule("I_YOUTH", "equals", "I_YOUTH", "UNDER25"),
        ScoreRule("I_VIP", "in_set", "I_VIP", ("H", "V", "S")),
        ScoreRule("P_XYZCouponLTD", "presence", "P_XYZCOUPONLTD"),
    ]
    + _passthrough(
        "MY_ECSHOPPER", "MY_GAMING", "MY_3C", "MY_FOODIE", "MY_CVS", "MY_HYPERMARKET",
        "MY_SHOPPINGMALL", "MY_BUDGETITEM", "MY_TRAVELER", "MY_PRICESENSITIVE", "MY_MILEAGE",
        "MY_HIGHSPENDING", "MY_POTENTIAL_FUND", "MY_POTENTIAL_WHOLELIFEINSURANCE",
        "MY_POTENTIAL_INVESTINSURANCE", "MY_POTENTIAL_GENERALINSURANCE", "MY_POTENTIAL_IFX",
        "MY_POTENTIAL_IFXFD", "MY_POTENTIAL_INSTALLMENT", "MY_POTENTIAL_MOBILEPAYMENT",
        "MY_TWDSTEADYINCOME", "MY_LARGEINCOMECURRENTMONTH", "MY_TWDINCOMEINCREASE",
        "MY_TWDINCOMEDECREASE", "MY_FUNDINVESTINCREASE", "MY_FUNDINVESTDECREASE",
        "MY_HIGHDIVIDEND", "MY_HIGHFREQTRADING",
    )
)

SCORE_NAMES: list[str] = [r.tag for r in FEED_SCORE_RULES]
FLAG_COLUMNS: list[str] = [r.column for r in FEED_SCORE_RULES if r.kind == "flag"]
PASSTHROUGH_TAGS: list[str] = [r.tag for r in FEED_SCORE_RULES if r.kind == "passthrough"]

# Keys that identify one customer on one business date.
CUSTOMER_KEYS = ["exec_date", "cust_uuid"]


def score_features(
    df: DataFrame,
    rules: list[ScoreRule] = FEED_SCORE_RULES,
    id_col: str = "IDENTIFIER_ID",
    date_col: str | None = "feed_date",
) -> DataFrame:
    """One row per feed row: ``exec_date``, ``cust_uuid`` and one bigint per rule.

    Unused feed columns are dropped; pass-through scores keep their NULLs.
    """
    cols = []
    if date_col is not None:
        cols.append(F.col(date_col).alias("exec_date"))
    cols.append(F.col(id_col).alias("cust_uuid"))
    cols += [r.expression().alias(r.tag) for r in rules]
    return df.select(*cols)


def unpivot_scores(scores: DataFrame, tag_cols: list[str] | None = None) -> DataFrame:
    """``(exec_date, cust_uuid, tag_name, value)`` for every non-NULL score cell."""
    tag_cols = tag_cols or [c for c in scores.columns if c not in CUSTOMER_KEYS]
    ids = [c for c in CUSTOMER_KEYS if c in scores.columns]
    long_df = scores.unpivot(ids, tag_cols, "tag_name", "value")
    return long_df.filter(F.col("value").isNotNull())


def usable_rules(tag_rules: DataFrame) -> DataFrame:
    """Rules that can pass: enabled is true and the threshold is set."""
    return tag_rules.filter(
        (F.col("enabled") == F.lit(True)) & F.col("threshold").isNotNull()
    ).select("tag_name", "threshold")


def apply_thresholds(long_scores: DataFrame, tag_rules: DataFrame) -> DataFrame:
    """Keep score rows that reach an enabled rule of the same exact tag name.

    The threshold is inclusive; a tag with k passing rule rows yields k rows.
    The rule table is a small dimension: broadcast behind a row-count check.
    """
    rules = usable_rules(tag_rules)
    return long_scores.join(rules, "tag_name", "inner").filter(
        F.col("value") >= F.col("threshold")
    ).select(*[c for c in long_scores.columns], "threshold")


def thresholds(tag_rules: DataFrame) -> dict[str, list[tuple[int, int]]]:
    """For each tag with a usable rule: its distinct thresholds, and how many rules set each.

    Rules are configuration: what is fetched has one row for each tag and distinct threshold.
    """
    found: dict[str, list[tuple[int, int]]] = {}
    usable = usable_rules(tag_rules).filter(F.col("tag_name").isin(SCORE_NAMES))
    for row in usable.groupBy("tag_name", "threshold").count().sort("tag_name", "threshold").collect():
        found.setdefault(row["tag_name"], []).append((row["threshold"], row["count"]))
    return found


def tag_sums(feed: DataFrame, tag_rules: DataFrame) -> DataFrame:
    """How often each customer passes each tag on each date: one bigint column for every tag.

    A single aggregation that combines before its shuffle, so a hot customer id
    (such as a placeholder id holding a tenth of all rows) arrives as one row from
    each task, and no feed row is taken apart into a row for each tag.
    """
    limits = thresholds(tag_rules)

    def passes(rule: ScoreRule) -> Column:
        of_tag = limits.get(rule.tag, [])
        if rule.kind in ("flag", "negated_flag"):
            # Only two scores are possible, so what each of them passes is known beforehand.
            on, off = (sum(n for limit, n in of_tag if score >= limit) for score in (1000, 0))
            true, other = (on, off) if rule.kind == "flag" else (off, on)
            return F.when(F.lower(rule.column) == "true", F.lit(true)).otherwise(F.lit(other))
        times = [F.when(rule.expression() >= limit, F.lit(n)).otherwise(F.lit(0)) for limit, n in of_tag]
        return sum(times[1:], times[0]) if times else F.lit(0)

    keys = F.col("feed_date").alias("exec_date"), F.col("IDENTIFIER_ID").alias("cust_uuid")
    return feed.groupBy(*keys).agg(*[F.sum(passes(rule)).alias(rule.tag) for rule in FEED_SCORE_RULES])


def add_tag_sums(sums: DataFrame) -> DataFrame:
    """Add up ``tag_sums`` of several parts of the feed."""
    return sums.groupBy(*CUSTOMER_KEYS).agg(*[F.sum(t).alias(t) for t in SCORE_NAMES])


def tag_counts(sums: DataFrame) -> DataFrame:
    """The stored form of the daily tag snapshot: ``tag_counts``, one ``(tag_name, n)`` for each tag held.

    Its length is bounded by the number of tags, however many rows a customer
    has. Entries are sorted by name; customers that pass no tag have no row.
    """
    held = F.filter(
        F.array(*[F.struct(F.lit(t).alias("tag_name"), F.col(t).alias("n")) for t in sorted(SCORE_NAMES)]), lambda e: e["n"] > 0
    )
    return sums.select(*CUSTOMER_KEYS, held.alias("tag_counts")).filter(F.size("tag_counts") > 0)


def count_tags(feed: DataFrame, tag_rules: DataFrame) -> DataFrame:
    """Feed rows to ``(exec_date, cust_uuid, tag_counts)``."""
    return tag_counts(tag_sums(feed, tag_rules))


def one_row_per_tag(counted: DataFrame) -> DataFrame:
    """``(exec_date, cust_uuid, tag_name, n)`` from ``tag_counts``."""
    return counted.select(*CUSTOMER_KEYS, F.inline("tag_counts"))


def repeated_tags(counts: Column | str = "tag_counts") -> Column:
    """Tag names in order, each as often as it was passed."""
    return F.flatten(F.transform(counts, lambda e: F.array_repeat(e["tag_name"], e["n"].cast("int"))))


def customer_tags_from_feed(feed: DataFrame, tag_rules: DataFrame) -> DataFrame:
    """Feed rows to ``(exec_date, cust_uuid, tags)``: a sorted tag array for each customer and date, repeats kept."""
    return count_tags(feed, tag_rules).select(*CUSTOMER_KEYS, repeated_tags().alias("tags"))

"""The daily customer feed: its fixed 74-column layout and readers.

The feed binds columns by position, never by inference: the first column is
the customer id, then flags, scores and codes in file order. Landed copies
carry three more columns that record where and when a file arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmint.sources.csv_files import read_csv

# Column names of the feed in file order, with their storage types.
# 74 columns: the id, 45 text columns and 28 integer scores.
FEED_LAYOUT: list[tuple[str, str]] = [
    ("IDENTIFIER_ID", "string"),
    ("MY_NEWPARENT", "string"),
    ("MY_ELDERLY", "string"),
    ("MY_LANDLORD", "string"),
    ("MY_SOCIALITE", "string"),
    ("MY_ENTREPRENEUR", "string"),
    ("MY_HWHITECOLLAR", "string"),
    ("MY_WUSHIH", "string"),
    ("MY_PUBLICSERVANT", "string"),
    ("MY_FINANCEELITE", "string"),
    ("MY_TECHELITE", "string"),
    ("MY_VIPHEIR", "string"),
    ("MY_VIPRELATIVE", "string"),
    ("MY_LOWSPENDING", "string"),
    ("MY_WEALTHLEVEL", "string"),
    ("MY_ECSHOPPER", "bigint"),
    ("MY_GAMING", "bigint"),
    ("MY_3C", "bigint"),
    ("MY_FOODIE", "bigint"),
    ("MY_CVS", "bigint"),
    ("MY_HYPERMARKET", "bigint"),
    ("MY_SHOPPINGMALL", "bigint"),
    ("MY_BUDGETITEM", "bigint"),
    ("MY_TRAVELER", "bigint"),
    ("MY_PRICESENSITIVE", "bigint"),
    ("MY_MILEAGE", "bigint"),
    ("MY_HIGHSPENDING", "bigint"),
    ("MY_POTENTIAL_FUND", "bigint"),
    ("MY_POTENTIAL_WHOLELIFEINSURANCE", "bigint"),
    ("MY_POTENTIAL_INVESTINSURANCE", "bigint"),
    ("MY_POTENTIAL_GENERALINSURANCE", "bigint"),
    ("MY_POTENTIAL_IFX", "bigint"),
    ("MY_POTENTIAL_IFXFD", "bigint"),
    ("MY_POTENTIAL_INSTALLMENT", "bigint"),
    ("MY_POTENTIAL_MOBILEPAYMENT", "bigint"),
    ("MY_TWDSTEADYINCOME", "bigint"),
    ("MY_LARGEINCOMECURRENTMONTH", "bigint"),
    ("MY_TWDINCOMEINCREASE", "bigint"),
    ("MY_TWDINCOMEDECREASE", "bigint"),
    ("MY_FUNDINVESTINCREASE", "bigint"),
    ("MY_FUNDINVESTDECREASE", "bigint"),
    ("MY_HIGHDIVIDEND", "bigint"),
    ("MY_HIGHFREQTRADING", "bigint"),
    ("I_DONTMKT", "string"),
    ("I_MKTBLACKLIST", "string"),
    ("I_NOINSTALLMENT", "string"),
    ("I_SALARYACCT", "string"),
    ("I_CCPREAPPROVE", "string"),
    ("I_YOUTH", "string"),
    ("I_VIP", "string"),
    ("I_FA", "string"),
    ("I_BDMONTH", "string"),
    ("P_LIFEINSURANCE", "string"),
    ("P_CASHADVANCE", "string"),
    ("P_INSTALLMENT", "string"),
    ("P_REVOLVINGCREDIT", "string"),
    ("P_CUBECARD", "string"),
    ("P_WORLDCARD", "string"),
    ("P_STOCKACCT", "string"),
    ("P_STOCKTRX", "string"),
    ("P_ACCOUNT", "string"),
    ("P_LOAN", "string"),
    ("P_POTENTIALBORROWER", "string"),
    ("P_XYZCOUPONLTD", "string"),
    ("P_MISSIONWALL", "string"),
    ("P_LINELINKED", "string"),
    ("PRODUCT_CCSPENDINGLAST30D", "string"),
    ("CALL_CCTRXLIST", "string"),
    ("CALL_CCLOST", "string"),
    ("CALL_CCTRXDISPUTE", "string"),
    ("CALL_CCBILL", "string"),
    ("CALL_CCLIMIT", "string"),
    ("CALL_CCLIMITRAISE", "string"),
    ("CALL_NOLEVEL4RECORD", "string"),
]

FEED_COLUMNS: list[str] = [name for name, _ in FEED_LAYOUT]
SCORE_COLUMNS: list[str] = [name for name, kind in FEED_LAYOUT if kind == "bigint"]

# Columns a landed copy adds after the feed's own layout.
LANDING_LAYOUT: list[tuple[str, str]] = [
    ("source_file", "string"),
    ("feed_date", "string"),
    ("landed_at", "timestamp"),
]
LANDED_COLUMNS: list[str] = FEED_COLUMNS + [name for name, _ in LANDING_LAYOUT]

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "timestamp": T.TimestampType()}


def feed_schema() -> T.StructType:
    """The 74-column feed schema, every column nullable."""
    return T.StructType([T.StructField(n, _TYPES[k], True) for n, k in FEED_LAYOUT])


def landed_feed_schema() -> T.StructType:
    """The feed schema plus ``source_file``, ``feed_date`` and ``landed_at``."""
    return T.StructType(
        [T.StructField(n, _TYPES[k], True) for n, k in FEED_LAYOUT + LANDING_LAYOUT]
    )


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Feed rows of CSV files, by position with the fixed layout (see ``csv_files``).

    A line without exactly 74 fields, or with a score that isn't a whole number, fails the job that reads it.
    """
    return read_csv(spark, path, feed_schema())


def read_landed_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed feed rows (feed columns plus landing columns) stored as Parquet."""
    return spark.read.schema(landed_feed_schema()).parquet(path)

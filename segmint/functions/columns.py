"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business dates and run stamps are local time of the bank: UTC+8.
LOCAL_OFFSET_HOURS = 8
LOCAL_TZ = timezone(timedelta(hours=LOCAL_OFFSET_HOURS))

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Leading or trailing Unicode white space (tabs, no-break, ideographic and
# other spaces); plain ``trim`` only removes ASCII spaces.
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bool(c: Column | str) -> Column:
    """Text to boolean: only ``true``/``false`` in any case, anything else NULL.

    Deliberately stricter than ``try_cast``, which also accepts ``t``, ``y``,
    ``1`` and padded text.
    """
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def flag_score(c: Column | str) -> Column:
    """1000 when the flag text parses as true, else 0 (NULL and junk included).

    One comparison is enough, as false and junk score the same. With dozens of flags in a
    row, a longer expression makes a method that the JVM no longer compiles.
    """
    return F.when(F.lower(_col(c)) == "true", F.lit(1000)).otherwise(F.lit(0)).cast("bigint")


def negated_flag_score(c: Column | str) -> Column:
    """0 when the flag text parses as true, else 1000 (NULL and junk give 1000)."""
    return F.when(F.lower(_col(c)) == "true", F.lit(0)).otherwise(F.lit(1000)).cast("bigint")


def equals_score(c: Column | str, value: str) -> Column:
    """1000 on an exact, case-sensitive match, else 0."""
    return F.when(_col(c) == F.lit(value), F.lit(1000)).otherwise(F.lit(0)).cast("bigint")


def in_set_score(c: Column | str, values: list[str]) -> Column:
    """1000 on case-sensitive membership, else 0."""
    return F.when(_col(c).isin(list(values)), F.lit(1000)).otherwise(F.lit(0)).cast("bigint")


def presence_score(c: Column | str) -> Column:
    """1000 for any non-NULL value (even ``'false'`` or ``''``), else 0."""
    return F.when(_col(c).isNotNull(), F.lit(1000)).otherwise(F.lit(0)).cast("bigint")


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space from a string."""
    return F.regexp_replace(_col(c), _UNICODE_EDGE_SPACE, "")


def canonical_id(c: Column | str) -> Column:
    """What the spellings of one customer id have in common: no white space around it, in capitals."""
    return F.upper(trim_unicode(c))


def trim_tags(arr: Column | str) -> Column:
    """Trim every element of a tag array; NULL array stays NULL."""
    return F.transform(_col(arr), lambda t: trim_unicode(t))


def tag_set(arr: Column | str) -> Column:
    """Distinct trimmed, non-empty, non-NULL tags; NULL array gives ``[]``.

    This is the form used for matching customers to groups.
    """
    trimmed = F.filter(trim_tags(arr), lambda t: t.isNotNull() & (t != F.lit("")))
    return F.coalesce(F.array_distinct(trimmed), F.array().cast("array<string>"))


def tag_overlap(a: Column | str, b: Column | str) -> Column:
    """Distinct trimmed tags two arrays share; NULL or empty arrays share none."""
    return F.size(F.array_intersect(tag_set(a), tag_set(b))).cast("bigint")


def parse_tag_list(c: Column | str) -> Column:
    """Parse uploaded list text: drop every ``[``, ``]`` and ``'``, split on commas.

    Nothing is trimmed and double quotes stay, so ``"['A', 'B']"`` gives
    ``['A', ' B']`` and ``'[]'`` gives ``['']``. NULL text gives NULL.
    """
    return F.split(F.translate(_col(c), "[]'", ""), ",", -1)


def empty_if_null(arr: Column | str) -> Column:
    """A NULL array becomes ``[]``."""
    return F.coalesce(_col(arr), F.array().cast("array<string>"))


def render_tags(arr: Column | str) -> Column:
    """Comma-join an array with nothing added; NULL arrays render as ``''``."""
    return F.coalesce(F.array_join(_col(arr), ","), F.lit(""))


def render_value(c: Column | str, dtype) -> Column:
    """A cell as text for change logs: arrays comma-joined (NULL as ``''``), scalars cast."""
    from pyspark.sql.types import ArrayType

    return render_tags(c) if isinstance(dtype, ArrayType) else _col(c).cast("string")


def head_tags(arr: Column | str, n: int = 10) -> Column:
    """Comma-join the first ``n`` elements in stored order, NULLs skipped, NULL gives ``''``."""
    return F.coalesce(F.array_join(F.slice(_col(arr), 1, n), ","), F.lit(""))


def run_stamp(run_time: datetime) -> str:
    """Format a run time as the local ``yyyyMMddHHmm`` key of the audit logs."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(LOCAL_TZ).strftime("%Y%m%d%H%M")


def local_date(ts: Column | str) -> Column:
    """Local (UTC+8) calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts)) + F.lit(LOCAL_OFFSET_HOURS * _MICROS_PER_HOUR)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def local_date_key(ts: Column | str) -> Column:
    """Local (UTC+8) date of a timestamp as a ``yyyyMMdd`` string."""
    return F.date_format(local_date(ts), "yyyyMMdd")


def local_minute_key(ts: Column | str) -> Column:
    """Local (UTC+8) minute of a timestamp as a ``yyyyMMddHHmm`` string."""
    micros = F.unix_micros(_col(ts)) + F.lit(LOCAL_OFFSET_HOURS * _MICROS_PER_HOUR)
    day_micros = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    hours = F.floor(day_micros / F.lit(_MICROS_PER_HOUR)).cast("int")
    minutes = F.floor(F.pmod(day_micros, F.lit(_MICROS_PER_HOUR)) / F.lit(60_000_000)).cast("int")
    return F.concat(
        local_date_key(ts), F.lpad(hours.cast("string"), 2, "0"), F.lpad(minutes.cast("string"), 2, "0")
    )


def date_key_to_date(key: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL when it does not parse."""
    return F.to_date(_col(key), "yyyyMMdd")


def with_actor(df, actor: str | None = None, col: str = "user_email"):
    """Add the acting user: ``actor`` when given, else the session user."""
    value = F.lit(actor) if actor is not None else F.session_user()
    return df.withColumn(col, value)

"""Date and month helpers.

Stored timestamps hold UTC instants. Months shown to a user are local to a
time zone ``tz``; stored dates (deadlines, invoice dates) are never shifted.
All helpers return Spark ``Column`` expressions, so a parameter such as
``as_of`` becomes a literal that Catalyst folds into the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2026, 6, 20, 12, 0, 0)
DEFAULT_TZ = "UTC"
MICROS_PER_DAY = 86_400_000_000.0


def as_timestamp(value) -> Column:
    """A UTC instant (``datetime``, ISO string or ``Column``) as a TIMESTAMP_NTZ column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value).cast("timestamp_ntz")


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def to_local(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Shift a UTC timestamp to wall-clock time in ``tz``."""
    if tz == "UTC":
        return ts
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def to_utc(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Shift a wall-clock timestamp in ``tz`` back to UTC."""
    if tz == "UTC":
        return ts
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), ts)


def month_key(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """'YYYY-MM' of a UTC timestamp, seen in ``tz``."""
    return F.date_format(to_local(ts, tz), "yyyy-MM")


def date_month_key(d: Column) -> Column:
    """'YYYY-MM' of a calendar date, with no time-zone shift."""
    return F.date_format(d, "yyyy-MM")


def today(as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> Column:
    """The calendar date of ``as_of`` in ``tz``."""
    return F.to_date(to_local(as_timestamp(as_of), tz))


def month_start(as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> Column:
    """00:00 on the first day of ``as_of``'s month in ``tz``, as a UTC instant."""
    local = to_local(as_timestamp(as_of), tz)
    first = F.to_timestamp_ntz(F.trunc(F.to_date(local), "month"))
    return to_utc(first, tz)


def month_spine(spark: SparkSession, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, n: int = 12) -> DataFrame:
    """The last ``n`` months up to ``as_of``'s month in ``tz``: one row per month,
    column ``month`` ('YYYY-MM') and ``month_index`` (0 = oldest)."""
    first = F.trunc(today(as_of, tz), "month")
    return spark.range(n).select(
        F.col("id").alias("month_index"),
        F.date_format(F.add_months(first, F.col("id").cast("int") - (n - 1)), "yyyy-MM").alias("month"),
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end`` (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)

"""Date keys, lags and the calendar, as built-in Spark expressions.

Everything here stays inside whole-stage code generation: no Python runs
per row.  Day arithmetic goes through ``unix_date`` / ``unix_micros`` so that
results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(col: Column | str) -> Column:
    """A date's month as the integer yyyyMM; NULL stays NULL."""
    d = _c(col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def lag_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (dates); negative when ``end`` is earlier."""
    return F.datediff(_c(end), _c(start)).cast("int")


def lag_days_or_zero(start: Column | str, end: Column | str) -> Column:
    """``lag_days``, with 0 when either date is missing (the fact's convention)."""
    return F.coalesce(lag_days(start, end), F.lit(0))


def iso_weekday(col: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_c(col)) + 1).cast("int")


def is_weekend(col: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return iso_weekday(col).isin(6, 7)


def days_since_day_start(day: Column | str, ts: Column | str) -> Column:
    """Whole days from 00:00 UTC of ``day`` to instant ``ts``, rounded down."""
    micros = F.unix_micros(_c(ts)) - F.unix_date(_c(day)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def recorded_after(day: Column | str, ts: Column | str, days: int = 1) -> Column:
    """True when instant ``ts`` is more than ``days`` whole days (of 24 hours) after
    00:00 UTC of ``day``."""
    start = F.unix_date(_c(day)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.unix_micros(_c(ts)) - start > F.lit(days * MICROS_PER_DAY)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_c(day)).cast("long") * F.lit(MICROS_PER_DAY))


def calendar_columns(day: Column | str) -> list[Column]:
    """The six calendar columns for a date column."""
    d = _c(day)
    return [
        date_key(d).alias("id"),
        d.alias("date"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter_of_year"),
        F.year(d).cast("int").alias("year"),
        is_weekend(d).alias("is_weekend"),
    ]


def calendar(spark: SparkSession, start: dt.date | str | Column, end: dt.date | str | Column) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The day sequence is generated on an executor from the two bounds; it is
    at most a few thousand rows per decade, so one task is enough.
    """
    def lit(v):
        if isinstance(v, Column):
            return v
        return F.lit(v if isinstance(v, dt.date) else dt.date.fromisoformat(v))

    days = spark.range(1).select(
        F.explode(F.sequence(lit(start), lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    return days.select(*calendar_columns("day"))


def year_bounds(day: dt.date | str) -> tuple[dt.date, dt.date]:
    """First and last day of ``day``'s calendar year."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    return dt.date(d.year, 1, 1), dt.date(d.year, 12, 31)

"""Age, cutoff and duration helpers for date and ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    lit,
    make_dt_interval,
    month,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in completed years at ``as_of``, truncated toward zero for future births.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """
    return ((_to_yyyymmdd(as_of) - _to_yyyymmdd(birth_date)) / 10_000).cast("int")


def _to_yyyymmdd(date: Column) -> Column:
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def subtract_years(date: Column, years: Column | int) -> Column:
    """Subtract calendar years from a date. 29 February becomes the 28th in non-leap years."""
    return add_months(date, years * -12)


def days(num_days: int) -> Column:
    """Return an interval of exactly ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def micros_between(start: Column, stop: Column) -> Column:
    """Return the exact number of microseconds between two ``timestamp_ntz`` values.

    Avoids ``timestampdiff``, which uses the session time zone and loses an hour at a DST change.
    """
    return ((stop - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def micros_to_days(micros: Column) -> Column:
    """Convert microseconds to fractional days of 86,400 seconds."""
    return micros / MICROS_PER_DAY


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from a ``timestamp_ntz`` value."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("bigint").cast("interval second")

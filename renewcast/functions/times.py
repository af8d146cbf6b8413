"""Arithmetic on timestamps without a time zone. A day is always 24 hours.

``datediff`` counts calendar days, while ``timestamp_diff`` truncates towards zero and depends on
the session time zone. These expressions round down and are independent of the time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewcast.functions.numbers import ColumnOrName, to_column, floor_div

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_AVERAGE_MONTH = 2_629_746_000_000


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def add_days(timestamp: ColumnOrName, days: int | Column) -> Column:
    return to_column(timestamp) + F.make_dt_interval(F.lit(days).cast("int"))


def micros_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    elapsed = to_column(later) - to_column(earlier)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def minutes_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the signed, fractional minutes from ``earlier`` to ``later``."""
    return micros_between(earlier, later) / MICROS_PER_MINUTE


def floor_days(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the days from ``earlier`` to ``later``, rounded down: minus one hour gives -1."""
    return floor_div(micros_between(earlier, later), MICROS_PER_DAY)


def days_apart(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the absolute difference between two timestamps in whole days."""
    return floor_div(F.abs(micros_between(one, other)), MICROS_PER_DAY)


def floor_months(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the elapsed average-length months, rounded down: 91 days gives 2, 92 days gives 3."""
    return floor_div(micros_between(earlier, later), MICROS_PER_AVERAGE_MONTH)


def time_bucket(timestamp: ColumnOrName, minutes: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``minutes`` containing ``timestamp``."""
    return floor_div(
        micros_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp),
        minutes * MICROS_PER_MINUTE,
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return monthly dates from ``start`` through ``end``, or null if ``end`` is earlier."""
    start, end = to_column(start), to_column(end)
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def format_unpadded_date(timestamp: ColumnOrName) -> Column:
    """Format as year-month-day without zero padding, such as ``2024-3-5``."""
    return F.concat_ws(
        "-", F.year(timestamp), F.month(timestamp), F.dayofmonth(timestamp)
    )

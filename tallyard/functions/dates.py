"""Date and wall-clock timestamp arithmetic, independent of the session time zone."""

import calendar
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    month,
    next_day,
    timestamp_seconds,
    trunc,
    unix_micros,
    year,
)

from tallyard.functions import ColumnOrName, column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Spark weekday names, indexed by the calendar module's weekday numbers.
_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")


def day_of(moment: ColumnOrName) -> Column:
    return column(moment).cast("date")


def week_of(moment: ColumnOrName, first_weekday: int = calendar.SUNDAY) -> Column:
    """Truncate a date or timestamp to the first day of its week."""
    return date_sub(next_day(day_of(moment), _WEEKDAYS[first_weekday]), 7)


def month_of(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(moment), "month")


def weeks_between(start_week: ColumnOrName, end_week: ColumnOrName) -> Column:
    """Count the whole weeks between two week start dates."""
    return (datediff(end_week, start_week) / 7).cast("int")


def months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def epoch_seconds(moment: ColumnOrName) -> Column:
    return elapsed_seconds(start_of_day(date(1970, 1, 1)), moment)


def second_boundaries_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``: 0.9 s to 1.1 s gives 1."""
    return (floor(epoch_seconds(end)) - floor(epoch_seconds(start))).cast("bigint")


def utc_ntz_to_timestamp(moment: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp, as watermarks require."""
    return timestamp_seconds(epoch_seconds(moment))


def timestamp_to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return start_of_day(date(1970, 1, 1)) + expr(
        "interval 1 microsecond"
    ) * unix_micros(timestamp)


def today() -> date:
    """Return the current date in UTC, the time zone of all source tables."""
    return datetime.now(UTC).date()


def week_start(day: date, first_weekday: int = calendar.SUNDAY) -> date:
    return day - timedelta(days=(day.weekday() - first_weekday) % 7)


def inclusive_date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]

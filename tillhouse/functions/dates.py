"""Date helpers. Sale timestamps are timezone-naive, so the session time zone has no effect."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from operator import ge, le

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    month,
    trunc,
    unix_date,
    year,
)

# Default watermark before any data has been loaded.
INITIAL_WATERMARK = date(1900, 1, 1)

# Lookback for trailing windows. Both bounds are inclusive, so a window spans 91 dates.
TRAILING_DAYS = 90

# The dates on either side of the ten-day Gregorian cutover gap in Java's legacy calendar. Spark
# uses that calendar for Parquet filter pushdown, which would shift a bound that falls in the gap.
BEFORE_REFORM = date(1582, 10, 4)
AFTER_REFORM = date(1582, 10, 15)


def utc_now() -> datetime:
    """Return the current UTC time, used to timestamp a run's output."""
    return datetime.now(UTC)


def days_before(day: date, days: int) -> date:
    """Subtract `days` from `day`, clamping the result to `date.min`."""
    return day - min(timedelta(days), day - date.min)


def date_literal(day: date | None) -> Column:
    """Build a date literal, cast from a string so Java's legacy calendar can't shift old dates."""
    return lit(day.isoformat() if day else None).cast("date")


def day_of(column: Column | str) -> Column:
    """Cast a date or timestamp column to a date."""
    return (col(column) if isinstance(column, str) else column).cast("date")


def month_of(column: Column | str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(day_of(column), "month")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def watermark_or_default(column: Column | str) -> Column:
    """Aggregate to the maximum date, defaulting to `INITIAL_WATERMARK`."""
    return coalesce(F.max(column), date_literal(INITIAL_WATERMARK))


def date_in_range(
    column: str, first: date | None = None, last: date | None = None
) -> Column:
    """Build a predicate for dates from `first` to `last`. Both bounds are inclusive and optional.

    The bounds are literals, so they can be pushed down to the Parquet or JDBC scan.
    """
    predicate = col(column).isNotNull()
    date_col = day_of(column)
    for bound, compare, pushdown_bound in (
        (first, ge, BEFORE_REFORM),
        (last, le, AFTER_REFORM),
    ):
        if bound is not None and BEFORE_REFORM < bound < AFTER_REFORM:
            predicate &= compare(date_col, date_literal(pushdown_bound)) & compare(
                unix_date(date_col), _unix_date(bound)
            )
        elif bound is not None:
            predicate &= compare(date_col, date_literal(bound))
    return predicate


def date_in_list(column: str, dates: Collection[date]) -> Column:
    """Build a predicate matching any of `dates`, with a min/max range filter for pushdown."""
    if not dates:
        return lit(False)
    epoch_days_sql = ", ".join(str(_unix_date(day)) for day in dates)
    in_predicate = expr(f"unix_date(date(`{column}`)) IN ({epoch_days_sql})")
    return date_in_range(column, min(dates), max(dates)) & in_predicate


def _unix_date(day: date) -> int:
    return (day - date(1970, 1, 1)).days

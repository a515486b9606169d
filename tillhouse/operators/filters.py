"""Filters with bounds derived from the data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from tillhouse.functions.dates import TRAILING_DAYS, day_of


def distinct_days(df: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates for use in filters. Low cardinality keeps the set small."""
    return {day for (day,) in df.select(day_of(column)).distinct().collect()}


def filter_trailing_days(
    df: DataFrame, column: str, days: int = TRAILING_DAYS
) -> DataFrame:
    """Keep rows dated at most `days` before the latest date in `column`.

    The bound is a scalar subquery cast to the column's type. This keeps the plan lazy, so it can
    back a view, and still allows predicate pushdown to the Parquet scan once the bound is known.
    """
    start = date_sub(day_of(F.max(column)), days).cast(df.schema[column].dataType)
    return df.where(col(column) >= df.agg(start).scalar())


def filter_by_key_range(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is between the minimum and maximum key of `other`, inclusive.

    Ids mostly increase over time, so a lookup of recent ids can skip most of a large table.
    """
    min_key = other.agg(F.min(key)).scalar()
    max_key = other.agg(F.max(key)).scalar()
    return df.where(col(key).between(min_key, max_key))

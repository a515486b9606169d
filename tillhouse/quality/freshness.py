"""Table freshness checks. `today` is always passed in, never read from the cluster clock."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from tillhouse.functions.dates import (
    TRAILING_DAYS,
    date_in_range,
    day_of,
    watermark_or_default,
)


def daily_load_status(df: DataFrame, date_column: str, today: date) -> DataFrame:
    """Return one row with today's and future row counts, and the lag excluding future rows."""
    day = day_of(date_column)
    last_date = F.max(when(day <= today, day))
    return df.agg(
        count_if(day == today).alias("rows_today"),
        (count_if(day == today) > 0).cast("bigint").alias("existe_hoy"),
        count_if(day > today).alias("future_rows"),
        last_date.alias("last_date"),
        datediff(lit(today), last_date).alias("days_behind"),
    )


def recent_activity(
    raw_sales: DataFrame, today: date, lookback_days: int = TRAILING_DAYS
) -> DataFrame:
    """Return one row counting sales on or after `today - lookback_days`. Zero means stale data."""
    start_date = today - timedelta(lookback_days)
    recent_sales = raw_sales.where(date_in_range("fecha_venta", start_date))
    return recent_sales.agg(
        lit(start_date).alias("since"), count("*").alias("dentro_90d")
    )


def control_watermark(control: DataFrame, process: str) -> Column:
    """Return the process's stored watermark as a scalar subquery."""
    process_row = control.where(col("proceso") == process)
    return process_row.agg(watermark_or_default("last_loaded_date")).scalar()


def derived_watermark(target: DataFrame, date_column: str) -> Column:
    """Return the target's latest date as a scalar subquery."""
    return target.agg(watermark_or_default(day_of(date_column))).scalar()


def backlog(source: DataFrame, date_column: str, watermark: Column) -> DataFrame:
    """Return one row with the watermark and the number of source rows and days after it."""
    day = day_of(date_column)
    pending = source.where(day > watermark).agg(
        count("*").alias("pending_rows"), count_distinct(day).alias("pending_days")
    )
    return pending.select(watermark.alias("watermark"), "*")

"""Analysis of late-arriving sales and the overlap window of the incremental refresh.

Sales are aggregated by day first, so the size of later steps is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from tillhouse.functions.dates import (
    INITIAL_WATERMARK,
    date_literal,
    date_in_range,
    day_of,
)
from tillhouse.functions.money import money_sum, checked_decimal_cast, sale_amount
from tillhouse.models.daily import OVERLAP_DAYS, daily_totals
from tillhouse.sources.scratch import stage
from tillhouse.tables import DAY_TOTAL, TOTAL


def lateness_profile(new_sales: DataFrame) -> DataFrame:
    """Aggregate sales by arrival delay in days, with the cumulative share of sales."""
    delays = (
        new_sales.dropna(subset="fecha_venta")
        .groupBy(
            datediff(day_of("recibido_en"), day_of("fecha_venta")).alias("days_late")
        )
        .agg(
            count("*").alias("cantidad_ventas"),
            money_sum(sale_amount()).alias("total_monto"),
        )
    )
    sale_count = F.sum("cantidad_ventas")
    cumulative_share = sale_count.over(Window.orderBy("days_late")) / sale_count.over(
        Window.partitionBy()
    )
    return delays.withColumn("share_within", cumulative_share)


def daily_drift(
    history: DataFrame, new_sales: DataFrame, overlap_days: int = OVERLAP_DAYS
) -> DataFrame:
    """Find days where an incremental refresh misses new sales that a full refresh would include."""
    is_historical = col("delivery").isNull()
    amount = col("total_monto")
    sale_count = col("cantidad_ventas")
    comparison = (
        _aggregate_by_delivery_and_day(history, new_sales)
        .groupBy("fecha")
        .agg(
            F.sum(when(is_historical, amount)).alias("stored_monto"),
            F.sum(amount).alias("true_monto"),
            F.sum(when(is_historical, sale_count)).alias("stored_ventas"),
            F.sum(sale_count).alias("true_ventas"),
            F.sum(when(~is_historical, sale_count)).alias("missed_ventas"),
        )
    )
    stored_day = when(col("stored_ventas").isNotNull(), col("fecha"))
    watermark = coalesce(
        F.max(stored_day).over(Window.partitionBy()), date_literal(INITIAL_WATERMARK)
    )
    drifted_days = comparison.withColumn(
        "overlap_start", date_sub(watermark, overlap_days)
    ).where((col("fecha") < col("overlap_start")) & (col("missed_ventas") > 0))
    amounts = {
        name: checked_decimal_cast(col(name), DAY_TOTAL)
        for name in ("stored_monto", "true_monto")
    }
    return drifted_days.withColumns(amounts).drop("overlap_start")


def overlap_tradeoff(
    history: DataFrame, new_sales: DataFrame, max_overlap_days: int = 90
) -> DataFrame:
    """Return the rows read and sales missed for each overlap up to `max_overlap_days`.

    Assumes one refresh per delivery, with the latest date seen before that delivery as its
    watermark. The watermark never moves back, so later refreshes cannot recover a missed sale.
    """
    delivery_totals = stage(_aggregate_by_delivery_and_day(history, new_sales))
    refreshes = _refresh_watermarks(delivery_totals)
    overlaps = explode(sequence(lit(0), lit(max_overlap_days))).alias("overlap_days")
    sale_count = col("cantidad_ventas")
    days_behind = datediff("watermark", "fecha")

    # Count each sale at the smallest overlap that includes it, then take cumulative sums.
    new_reads = delivery_totals.join(
        refreshes, col("delivery") == col("refresh")
    ).select(
        greatest(days_behind, lit(0)).alias("overlap_days"),
        sale_count.alias("read"),
        sale_count,
        "total_monto",
    )
    rereads = (
        refreshes.select("refresh", "watermark", overlaps)
        .withColumn("fecha", date_sub("watermark", "overlap_days"))
        .join(delivery_totals, "fecha")
        .where(col("delivery").isNull() | (col("delivery") < col("refresh")))
        .select("overlap_days", sale_count.alias("read"))
    )
    increments = (
        refreshes.select(overlaps)
        .unionByName(new_reads, allowMissingColumns=True)
        .unionByName(rereads, allowMissingColumns=True)
        .groupBy("overlap_days")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("read", "cantidad_ventas", "total_monto")
            )
        )
    )
    read_window = Window.orderBy("overlap_days")
    missed_window = Window.orderBy(desc("overlap_days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tradeoff = increments.select(
        "overlap_days",
        F.sum("read").over(read_window).alias("rows_read"),
        F.sum(sale_count).over(missed_window).alias("missed_ventas"),
        F.sum("total_monto").over(missed_window).cast(TOTAL).alias("missed_monto"),
    )
    return tradeoff.where(col("overlap_days") <= max_overlap_days).fillna(0)


def _aggregate_by_delivery_and_day(
    history: DataFrame, new_sales: DataFrame
) -> DataFrame:
    """Aggregate dated sales by day and `delivery`, which is null for historical sales."""
    sales = history.unionByName(new_sales, allowMissingColumns=True)
    dated_sales = sales.where(date_in_range("fecha_venta"))
    return daily_totals(
        dated_sales.withColumn("delivery", day_of("recibido_en")), "delivery"
    )


def _refresh_watermarks(delivery_totals: DataFrame) -> DataFrame:
    """Return each `refresh` date with its starting `watermark`."""
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = coalesce(
        F.max("latest").over(preceding_window), date_literal(INITIAL_WATERMARK)
    )
    deliveries = delivery_totals.groupBy("delivery").agg(F.max("fecha").alias("latest"))
    refreshes = deliveries.select(
        col("delivery").alias("refresh"), watermark.alias("watermark")
    )
    return refreshes.dropna(subset="refresh")

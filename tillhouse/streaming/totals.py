"""Streaming queries that maintain aggregates incrementally.

The target tables serve as the aggregation state. Sales can arrive arbitrarily late, so Spark's
state store could never evict anything and would only duplicate those tables.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import (
    TRAILING_DAYS,
    date_literal,
    date_in_range,
    day_of,
    days_before,
    utc_now,
)
from tillhouse.functions.money import money_sum
from tillhouse.models.daily import OVERLAP_DAYS, daily_totals
from tillhouse.models.marts import build_top_customers
from tillhouse.operators.joins import Lookup
from tillhouse.plans.buyer_refresh import add_to_daily_buyers
from tillhouse.plans.monthly_refresh import add_to_monthly_sales, update_monthly_metrics
from tillhouse.plans.revisions import (
    read_current_rows,
    resolve_latest_revisions,
    write_revision,
    overwrite_table,
)
from tillhouse.sources.load_source import Source, read_source
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.open_delivery import DeliveryState
from tillhouse.streaming.sink import apply_batches
from tillhouse.tables import (
    DAILY_TOTALS,
    DELETED,
    TOP_CUSTOMERS,
    WINDOW_SALES,
    WINDOW_TOTALS,
)


def keep_daily_totals(
    arrivals: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    overlap_days: int = OVERLAP_DAYS,
) -> StreamingQuery:
    """Maintain daily totals, dropping sales more than `overlap_days` behind the watermark."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        daily_df = _with_watermarks(txn, batch_df)
        is_late = datediff("watermark", "fecha") > overlap_days
        totals_df = (
            daily_df.where(col("watermark").isNull() | ~is_late)
            .groupBy("fecha")
            .agg(
                money_sum("total_monto").alias("total_monto"),
                F.sum("cantidad_ventas").alias("cantidad_ventas"),
                F.max("last_loaded_at").alias("last_loaded_at"),
                F.max(struct("delivery", "watermark")).alias("last_added"),
            )
        )
        latest = F.max("last_added")
        write_result = txn.replace(
            DAILY_TOTALS, totals_df, day=latest.delivery, watermark=latest.watermark
        )
        if write_result.day:
            DeliveryState(write_result.day, write_result.watermark).record(
                txn, DAILY_TOTALS
            )

    return apply_batches(arrivals, warehouse, "daily_totals", process_batch, interval)


def _with_watermarks(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    """Union stored totals with the batch's totals per `delivery` and day, and add `watermark`.

    The watermark is the latest sale date in previous deliveries. Stored rows have a null `delivery`
    and `watermark`, and sort first.
    """
    dated_df = batch_df.where(date_in_range("fecha_venta")).withColumn(
        "delivery", day_of("recibido_en")
    )
    batch_totals_df = daily_totals(dated_df, "delivery").withColumn(
        "last_loaded_at", lit(utc_now())
    )
    daily_df = batch_totals_df.unionByName(
        txn.read(DAILY_TOTALS), allowMissingColumns=True
    )

    state = DeliveryState.of(txn, DAILY_TOTALS)
    delivery = col("delivery")
    preceding_window = Window.orderBy(unix_date(delivery)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    watermark = when(
        delivery == date_literal(state.day), date_literal(state.watermark)
    ).when(delivery.isNotNull(), F.max("fecha").over(preceding_window))
    return daily_df.withColumn("watermark", watermark)


def keep_monthly_sales(
    raw_sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly sales per customer, including all late-arriving sales."""
    return apply_batches(
        raw_sales, warehouse, "monthly_sales", add_to_monthly_sales, interval
    )


def keep_monthly_metrics(
    raw_sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Like `keep_monthly_sales`, with running totals. A late sale also updates later months."""
    return apply_batches(
        raw_sales, warehouse, "monthly_metrics", update_monthly_metrics, interval
    )


def keep_daily_buyers(
    raw_sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily buyer sketches and sale counts, including all late-arriving sales."""
    return apply_batches(
        raw_sales, warehouse, "daily_buyers", add_to_daily_buyers, interval
    )


def keep_top_customers(
    raw_sales: DataFrame,
    raw_customers: Source,
    warehouse: Warehouse,
    interval: str | None = None,
    days: int = TRAILING_DAYS,
) -> StreamingQuery:
    """Refresh the top-customers mart from stored per-customer totals after every batch.

    Each batch adds its sales to the totals and subtracts expired days, using stored sums per
    customer and day. The trailing window only advances, so expired partitions are then dropped.
    """
    window_start_key = f"window start of {TOP_CUSTOMERS.name}"

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        (latest_date,) = batch_df.agg(day_of(F.max("fecha_venta"))).first()
        if latest_date is None:
            return
        old_start = date.fromisoformat(
            txn.mark(window_start_key) or date.min.isoformat()
        )
        new_start = max(days_before(latest_date, days), old_start)
        txn.set_mark(window_start_key, new_start.isoformat())

        expired_df = txn.read(WINDOW_SALES, old_start, new_start).where(
            ~date_in_range("fecha", new_start)
        )
        daily_df = daily_totals(
            batch_df.where(date_in_range("fecha_venta", new_start)), "cliente_id"
        )
        daily_df = daily_df.withColumnRenamed("total_monto", "monto")
        expired_partitions = [
            p for p in txn.periods(WINDOW_SALES) if p < txn.period_of(new_start)
        ]
        write_result = txn.replace_periods(WINDOW_SALES, daily_df, expired_partitions)
        _update_window_totals(
            txn, txn.read_folders(WINDOW_SALES, write_result.folders), expired_df
        )
        totals_df = read_current_rows(txn, WINDOW_TOTALS)
        txn.replace(
            TOP_CUSTOMERS,
            build_top_customers(totals_df, read_source(txn, raw_customers)),
        )

    return apply_batches(raw_sales, warehouse, "top_customers", process_batch, interval)


def _update_window_totals(
    txn: Transaction, added_df: DataFrame, expired_df: DataFrame
) -> None:
    """Update affected customers' totals, marking those with no rows in the window as deleted."""

    def sum_by_customer(df: DataFrame) -> DataFrame:
        agg_exprs = money_sum("monto").alias("monto"), F.sum("summands").alias(
            "summands"
        )
        return df.groupBy("cliente_id").agg(*agg_exprs)

    deltas_df = added_df.selectExpr("cliente_id", "monto", "1 AS summands").union(
        expired_df.selectExpr("cliente_id", "-monto", "-1")
    )
    if not txn.folders(WINDOW_TOTALS):
        overwrite_table(txn, WINDOW_TOTALS, sum_by_customer(deltas_df))
        return
    delta_lookup = Lookup(sum_by_customer(deltas_df), ["cliente_id"])
    current_df = resolve_latest_revisions(
        txn, WINDOW_TOTALS, delta_lookup.attach(txn.read(WINDOW_TOTALS), "left_semi")
    )
    totals_df = sum_by_customer(current_df.unionByName(delta_lookup.rows))
    write_revision(
        txn, WINDOW_TOTALS, totals_df.withColumn(DELETED, col("summands") == 0)
    )

"""Nightly job: ingest all feeds and publish three mutually consistent layers.

Raw tables, daily totals, monthly metrics and the mart are committed in one transaction. A failed
run leaves them all unchanged, and readers never see the layers out of sync.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.errors import CheckFailed
from tillhouse.functions.dates import (
    TRAILING_DAYS,
    date_in_range,
    days_before,
    watermark_or_default,
    month_of,
    utc_now,
)
from tillhouse.models.daily import daily_totals
from tillhouse.models.marts import WINDOW_TOTAL, build_top_customers
from tillhouse.models.staging import cleaned_sales
from tillhouse.operators.reports import with_labels
from tillhouse.plans import daily_refresh, monthly_refresh
from tillhouse.plans.merges import (
    prepare_incoming_batch,
    append_with_new_keys,
    insert_missing,
    upsert,
)
from tillhouse.plans.revisions import read_current_rows
from tillhouse.plans.runs import claim_batch
from tillhouse.plans.setup import ensure_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import UNDATED, Transaction, Snapshot, Warehouse
from tillhouse.tables import (
    CUSTOMERS_WITHOUT_ID,
    DAILY_TOTALS,
    MONTHLY_METRICS,
    RAW_CUSTOMERS,
    RAW_SALES,
    SALES_WITHOUT_ID,
    TOP_CUSTOMERS,
)


def initialize_tables(
    warehouse: Warehouse, seed_customers_df: DataFrame, seed_sales_df: DataFrame
) -> None:
    """Create the raw tables and their downstream layers if they do not exist."""
    seeds = {RAW_CUSTOMERS: seed_customers_df, RAW_SALES: seed_sales_df}
    ensure_tables(warehouse, seeds.keys(), seeds)
    with warehouse.change() as txn:
        if not txn.has(TOP_CUSTOMERS):
            update_layers(txn)


def run_nightly_job(
    warehouse: Warehouse,
    incoming_customers_df: DataFrame,
    incoming_sales_df: DataFrame,
    unkeyed_sales_df: DataFrame,
    night_no: int,
) -> bool:
    """Insert customers, upsert sales, append unkeyed sales with new ids, and update the layers.

    `night_no` must increase between runs. Rerunning a committed night is a no-op and returns False.
    """
    with warehouse.change() as txn:
        if not claim_batch(txn, "nightly job", night_no):
            return False

        def ingest_customers() -> None:
            batch = prepare_incoming_batch(
                txn, incoming_customers_df, RAW_CUSTOMERS, CUSTOMERS_WITHOUT_ID
            )
            insert_missing(txn, batch)

        def ingest_sales() -> None:
            batch = prepare_incoming_batch(
                txn, incoming_sales_df, RAW_SALES, SALES_WITHOUT_ID, latest=True
            )
            upsert(txn, batch)
            append_with_new_keys(txn, unkeyed_sales_df)

        run_concurrently(txn.spark, ingest_customers, ingest_sales)
        update_layers(txn)
    return True


def update_layers(txn: Transaction) -> None:
    """Propagate raw table changes to the downstream layers and validate their consistency."""
    run_concurrently(
        txn.spark,
        lambda: daily_refresh.sync_daily_totals(txn, utc_now()),
        lambda: monthly_refresh.sync_monthly_metrics(txn),
    )
    run_concurrently(
        txn.spark,
        lambda: txn.replace(TOP_CUSTOMERS, _build_mart(txn)),
        lambda: _validate_layer_consistency(txn),
    )


def read_layers(snapshot: Snapshot) -> DataFrame:
    """Return the union of all three layers. The mart's `period` is the last day of its window."""
    totals_df = snapshot.read(DAILY_TOTALS)
    max_date = totals_df.agg(F.max("fecha")).scalar()
    null_bigint = lit(None).cast("bigint")
    daily_df = with_labels(
        totals_df.select(null_bigint, "fecha", "total_monto", null_bigint),
        layer="daily",
    )
    metrics_df = read_current_rows(snapshot, MONTHLY_METRICS)
    monthly_df = with_labels(
        metrics_df.select("cliente_id", "mes", "total_ingresos", null_bigint),
        layer="monthly",
    )
    mart_df = snapshot.read(TOP_CUSTOMERS).select(
        "cliente_id", max_date, WINDOW_TOTAL, "ranking_top"
    )
    layers_df = daily_df.union(monthly_df).union(with_labels(mart_df, layer="mart"))
    return layers_df.toDF("layer", "cliente_id", "period", "total", "ranking_top")


def _build_mart(txn: Transaction) -> DataFrame:
    """Build the mart from raw sales for the window's first month and aggregates for the rest."""
    (watermark,) = txn.read(DAILY_TOTALS).agg(watermark_or_default("fecha")).first()
    window_start = days_before(watermark, TRAILING_DAYS)
    next_month = _next_month(window_start)
    first_month_df = cleaned_sales(
        txn.read(RAW_SALES, window_start, days_before(next_month, 1))
    )
    metrics_df = read_current_rows(txn, MONTHLY_METRICS).where(
        date_in_range("mes", next_month)
    )
    later_months_df = metrics_df.select("cliente_id", "total_ingresos")
    window_df = first_month_df.select("cliente_id", "monto").union(later_months_df)
    return build_top_customers(window_df, txn.read(RAW_CUSTOMERS))


def _next_month(day: date) -> date:
    return (day.replace(day=1) + timedelta(31)).replace(day=1)


def _validate_layer_consistency(txn: Transaction) -> None:
    """Reconcile each month against its daily totals, and the null month against undated sales."""
    undated_df = daily_totals(txn.read_periods(RAW_SALES, [UNDATED]))
    daily_df = txn.read(DAILY_TOTALS).select(undated_df.columns).union(undated_df)
    negated_daily_df = daily_df.select(
        month_of("fecha"), -col("total_monto"), -col("cantidad_ventas")
    )
    metrics_df = read_current_rows(txn, MONTHLY_METRICS)
    monthly_df = metrics_df.select("mes", "total_ingresos", "cantidad_ventas")
    is_mismatch = (F.sum("total_ingresos") != 0) | (F.sum("cantidad_ventas") != 0)
    comparison_df = (
        monthly_df.union(negated_daily_df)
        .groupBy("mes")
        .agg(is_mismatch.alias("differs"))
    )
    if mismatches := comparison_df.where("differs").orderBy("mes").collect():
        mismatched_months = ", ".join(str(row.mes) for row in mismatches)
        raise CheckFailed(
            f"monthly revenue and daily totals disagree in {mismatched_months}"
        )

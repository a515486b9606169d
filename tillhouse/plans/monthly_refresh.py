"""Incrementally refresh the monthly models without re-aggregating historical sales.

Revenue and sale count are additive, so every change to the sales is applied as a delta: positive
for an inserted sale, negative for a replaced or deleted one. Only changed customer-months are
written, so read these tables with `revisions.read_current_rows`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tillhouse.functions.dates import month_of
from tillhouse.functions.money import money_sum, sale_amount
from tillhouse.models.monthly import with_average_sale, with_running_total
from tillhouse.operators.joins import Lookup
from tillhouse.plans.changes import read_changed_rows
from tillhouse.plans.revisions import (
    resolve_latest_revisions,
    write_revision,
    overwrite_table,
)
from tillhouse.plans.runs import claim_batch
from tillhouse.sources.scratch import stage_with_metrics
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import (
    DELETED,
    MONTHLY_METRICS,
    MONTHLY_SALES,
    RAW_SALES,
    TableSpec,
)

# Checkpoint key for the raw sales folders as of the last metrics sync.
SYNC_MARK = f"sales in step with {MONTHLY_METRICS.name}"


def add_to_monthly_sales(change: Transaction, raw_sales: DataFrame) -> None:
    """Add sales to the monthly per-customer aggregates."""
    _apply_deltas(change, MONTHLY_SALES, _sales_to_deltas(raw_sales))


def add_to_monthly_metrics(
    warehouse: Warehouse, raw_sales: DataFrame, batch_no: int
) -> bool:
    """Apply a sales batch, including late rows, to the metrics. Return False if already applied."""
    with warehouse.change() as txn:
        is_new = claim_batch(txn, MONTHLY_METRICS.name, batch_no)
        if is_new:
            update_monthly_metrics(txn, raw_sales)
    return is_new


def update_monthly_metrics(change: Transaction, raw_sales: DataFrame) -> None:
    """Add sales to the monthly metrics and update the running totals."""
    _apply_deltas(change, MONTHLY_METRICS, _sales_to_deltas(raw_sales))
    change.set_mark(SYNC_MARK, None)


def refresh_changed(warehouse: Warehouse, rebuild: bool = False) -> int:
    """Run `sync_monthly_metrics` in its own transaction."""
    with warehouse.change() as txn:
        return sync_monthly_metrics(txn, rebuild)


def sync_monthly_metrics(change: Transaction, rebuild: bool = False) -> int:
    """Sync the monthly metrics with the raw sales and return the number of rows written.

    Only files added or replaced since the last sync are read, regardless of which job changed the
    sales, so those files must still exist. The metrics are fully rebuilt on the first run, after
    sales were added to them directly, or when `rebuild` is set.
    """
    synced_folders = None if rebuild else change.mark(SYNC_MARK)
    if synced_folders is None:
        change.keep_folders(MONTHLY_METRICS, [])
    removed_df, added_df = read_changed_rows(change, RAW_SALES, synced_folders or [])
    change.set_mark(SYNC_MARK, change.folders(RAW_SALES))
    return _apply_deltas(
        change,
        MONTHLY_METRICS,
        _sales_to_deltas(added_df).union(_sales_to_deltas(removed_df, -1)),
    )


def _apply_deltas(change: Transaction, table: TableSpec, deltas_df: DataFrame) -> int:
    """Apply deltas to either monthly table and return the number of rows written.

    Reuses the affected customers' existing aggregates instead of rereading their historical sales.
    """
    has_running_total = table is MONTHLY_METRICS
    finalize = with_running_total if has_running_total else lambda df: df
    # Sales that were rewritten unchanged net to zero.
    net_deltas_df = _aggregate_deltas(deltas_df).where(
        "total_ingresos != 0 OR cantidad_ventas != 0"
    )
    if not change.folders(table):
        return overwrite_table(
            change, table, finalize(with_average_sale(net_deltas_df))
        )

    staged_df, metrics = stage_with_metrics(
        net_deltas_df, periods=collect_set(change.period("mes"))
    )
    if not metrics["periods"]:
        return 0
    existing_df = (
        change.read(table)
        if has_running_total
        else change.read_periods(table, metrics["periods"])
    )
    customers = Lookup(staged_df.select("cliente_id").distinct(), ["cliente_id"])
    current_df = resolve_latest_revisions(
        change, table, customers.attach(existing_df, "left_semi")
    ).select(staged_df.columns)
    combined_df = staged_df.withColumn("added", col("total_ingresos")).unionByName(
        current_df, True
    )
    monthly_df = finalize(
        with_average_sale(_aggregate_deltas(combined_df, F.sum("added").alias("added")))
    )

    is_changed = col("added").isNotNull()
    if has_running_total:
        is_changed |= (
            F.sum("added").over(Window.partitionBy("cliente_id").orderBy("mes")) != 0
        )
    flagged_df = monthly_df.withColumns(
        {"differs": is_changed, DELETED: col("cantidad_ventas") == 0}
    )
    return write_revision(change, table, flagged_df.where("differs"))


def _sales_to_deltas(raw_sales: DataFrame, sign: int = 1) -> DataFrame:
    """Convert each sale to a customer-month delta, negated when `sign` is -1."""
    return raw_sales.select(
        "cliente_id",
        month_of("fecha_venta").alias("mes"),
        (sale_amount() if sign > 0 else -sale_amount()).alias("total_ingresos"),
        lit(sign).alias("cantidad_ventas"),
    )


def _aggregate_deltas(deltas_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return deltas_df.groupBy("cliente_id", "mes").agg(
        money_sum("total_ingresos").alias("total_ingresos"),
        F.sum("cantidad_ventas").alias("cantidad_ventas"),
        *extra_aggs,
    )

"""Refresh the daily sales totals and their watermark.

The totals and watermark are committed in one transaction, so they stay consistent for readers and
after a failure. The totals have one row per calendar day and are always rewritten in full; an
incremental refresh only avoids scanning historical sales.
"""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from tillhouse.functions.dates import (
    INITIAL_WATERMARK,
    date_in_list,
    days_before,
    utc_now,
)
from tillhouse.functions.money import money_sum
from tillhouse.models.daily import OVERLAP_DAYS, daily_totals
from tillhouse.operators.diff import find_differing_days
from tillhouse.operators.filters import distinct_days
from tillhouse.operators.merge import IS_INCOMING, upsert_by_union
from tillhouse.plans.changes import find_changed_days
from tillhouse.plans.merges import prepare_incoming_batch, append_with_new_keys, upsert
from tillhouse.plans.runs import LoadReport, RunTracker, claim_batch
from tillhouse.plans.setup import ensure_tables
from tillhouse.plans.watermarks import (
    read_control_row,
    update_watermark,
    set_watermark,
    get_stored_watermark,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.load_source import Source, read_source
from tillhouse.sources.warehouse import UNDATED, Transaction, Snapshot, Warehouse
from tillhouse.tables import (
    CONTROL,
    DAILY_TOTALS,
    RAW_SALES,
    SALES_WITHOUT_ID,
    UNDATED_SALES,
)

log = logging.getLogger(__name__)

PROCESS = DAILY_TOTALS.name
SALE_TIME_COLUMN = RAW_SALES.date_column

# Marker recording the sales and totals folders when the two tables were last fully in sync.
SYNC_MARK = f"sales in step with {DAILY_TOTALS.name}"


def write_days(
    txn: Transaction, totals: DataFrame, now: datetime, kept: DataFrame | None
) -> Row:
    """Overwrite the table with `totals`, timestamped with `now` and upserted into `kept` if given.

    Returns metrics for the incoming totals: the number of `days` and `sales`, and the `last_day`.
    """
    is_incoming = col(IS_INCOMING)
    output = totals.withColumns({"last_loaded_at": lit(now), IS_INCOMING: lit(True)})
    if kept is not None:
        output = upsert_by_union(kept, output, DAILY_TOTALS.key)
    return txn.replace(
        DAILY_TOTALS,
        output,
        days=count_if(is_incoming),
        sales=coalesce(F.sum(when(is_incoming, col("cantidad_ventas"))), lit(0)),
        last_day=F.max(when(is_incoming, col("fecha"))),
    )


def recompute_days(
    txn: Transaction,
    source: Source,
    now: datetime,
    first: date,
    last: date | None = None,
) -> Row:
    """Recompute and upsert the totals for days with sales from `first` to `last`."""
    totals = daily_totals(read_source(txn, source, SALE_TIME_COLUMN, first, last))
    return write_days(txn, totals, now, kept=txn.read(DAILY_TOTALS))


def recompute_listed_days(
    txn: Transaction, days: Collection[date], now: datetime
) -> Row:
    """Recompute the totals for `days` from stored sales, deleting days that have no sales."""
    sales = txn.read_periods(RAW_SALES, map(txn.period_of, days))
    totals = daily_totals(sales.where(date_in_list(SALE_TIME_COLUMN, days)))
    unchanged_totals = txn.read(DAILY_TOTALS).where(~date_in_list("fecha", days))
    return write_days(txn, totals, now, kept=unchanged_totals)


def refresh_full(
    warehouse: Warehouse,
    source: Source = RAW_SALES,
    now: datetime | None = None,
    set_aside_undated: bool = True,
) -> LoadReport:
    """Rebuild all totals and set the watermark to the latest day, creating the control row.

    The date is the table's key, so undated sales are either quarantined or fail the refresh.
    """
    run = RunTracker(DAILY_TOTALS, "full")
    now = now or run.started_at
    with warehouse.change() as txn:
        sales = read_source(txn, source)
        should_quarantine = col(SALE_TIME_COLUMN).isNull() & lit(set_aside_undated)
        candidates = (
            txn.read_periods(RAW_SALES, [UNDATED]) if source is RAW_SALES else sales
        )
        undated = candidates.where(should_quarantine).to(UNDATED_SALES.schema)
        metrics, _ = run_concurrently(
            txn.spark,
            lambda: write_days(
                txn, daily_totals(sales.where(~should_quarantine)), now, kept=None
            ),
            lambda: txn.replace(UNDATED_SALES, undated),
        )
        set_watermark(txn, PROCESS, metrics.last_day, now)
        if source is RAW_SALES:
            _mark_synced(txn)
    return run.finish(None, metrics.sales, metrics.days)


def refresh_incremental(
    warehouse: Warehouse,
    source: Source = RAW_SALES,
    now: datetime | None = None,
    overlap_days: int = OVERLAP_DAYS,
) -> LoadReport:
    """Recompute whole days starting `overlap_days` before the watermark, then update it.

    Late-arriving sales outside the overlap window require a backfill or full refresh. This never
    deletes days or creates the control row; without a control row, every run reads all sales.
    """
    run = RunTracker(DAILY_TOTALS, "incremental")
    now = now or run.started_at
    with warehouse.change() as txn:
        watermark = get_stored_watermark(txn, PROCESS) or INITIAL_WATERMARK
        metrics = recompute_days(txn, source, now, days_before(watermark, overlap_days))
        update_watermark(txn, PROCESS, metrics.last_day, now)
    return run.finish(watermark, metrics.sales, metrics.days)


def refresh(
    warehouse: Warehouse,
    source: Source = RAW_SALES,
    mode: str = "incremental",
    now: datetime | None = None,
    overlap_days: int = OVERLAP_DAYS,
) -> LoadReport:
    """Run a full refresh if `mode` is 'full' (case-insensitive), otherwise an incremental one."""
    if mode.lower() == "full":
        return refresh_full(warehouse, source, now)
    if mode.lower() != "incremental":
        log.warning("Unknown mode %r; refreshing incrementally", mode)
    return refresh_incremental(warehouse, source, now, overlap_days)


def backfill(
    warehouse: Warehouse,
    source: Source,
    first: date,
    last: date,
    now: datetime | None = None,
) -> LoadReport:
    """Recompute the days with sales from `first` to `last`, without updating the watermark."""
    run = RunTracker(DAILY_TOTALS, "backfill")
    with warehouse.change() as txn:
        metrics = recompute_days(txn, source, now or run.started_at, first, last)
    return run.finish(None, metrics.sales, metrics.days)


def apply_corrections(
    warehouse: Warehouse, incoming: DataFrame, now: datetime | None = None
) -> list[date]:
    """Upsert incoming sales by ID and recompute their old and new dates, regardless of age.

    Days with no remaining sales are deleted. Sales and totals are committed atomically. Returns
    the affected days.
    """
    with warehouse.change() as txn:
        batch = prepare_incoming_batch(
            txn, incoming, RAW_SALES, SALES_WITHOUT_ID, latest=True
        )
        old_days, new_days = run_concurrently(
            txn.spark,
            lambda: upsert(txn, batch),
            lambda: distinct_days(batch.rows, SALE_TIME_COLUMN),
        )
        affected_days = (old_days | new_days) - {None}
        recompute_listed_days(txn, affected_days, now or utc_now())
    return sorted(affected_days)


def refresh_changed(warehouse: Warehouse, now: datetime | None = None) -> LoadReport:
    """Recompute days whose stored sales changed since the last `refresh_changed` or full refresh.

    This picks up inserts, updates and deletes from any job, however late they arrive. Changes are
    detected by comparing only the files added or replaced since then, so those must still exist.
    The watermark is not updated.
    """
    run = RunTracker(DAILY_TOTALS, "changed")
    with warehouse.change() as txn:
        metrics = sync_daily_totals(txn, now or run.started_at)
    return run.finish(None, metrics.sales, metrics.days)


def sync_daily_totals(txn: Transaction, now: datetime) -> Row:
    """Recompute stale days, as `refresh_changed` does, within an existing transaction."""
    metrics = recompute_listed_days(txn, _find_stale_days(txn), now)
    _mark_synced(txn)
    return metrics


def _mark_synced(txn: Transaction) -> None:
    folders = {"sales": txn.folders(RAW_SALES), "totals": txn.folders(DAILY_TOTALS)}
    txn.set_mark(SYNC_MARK, folders)


def _find_stale_days(txn: Transaction) -> set[date]:
    """Return the days whose sales or totals have changed since the last sync.

    Totals are checked because another refresh may have counted a sale that was inserted and later
    deleted, which would not appear in the sales diff.
    """
    last_sync = txn.mark(SYNC_MARK) or {"sales": [], "totals": []}
    totals = txn.read_folders(DAILY_TOTALS, last_sync["totals"]), txn.read(DAILY_TOTALS)
    return {
        *find_changed_days(txn, RAW_SALES, last_sync["sales"]),
        *find_differing_days(*totals, "fecha"),
    }


def run_daily_job(
    warehouse: Warehouse, history: DataFrame, new_sales: DataFrame, batch_no: int
) -> None:
    """Initialize tables and totals if needed, append new sales with generated IDs, and refresh.

    `batch_no` must increase with each day's `new_sales`. Ingestion is idempotent per `batch_no`:
    the sales are stored exactly once, regardless of failures and reruns.
    """
    ensure_tables(warehouse, [RAW_SALES, DAILY_TOTALS, CONTROL], {RAW_SALES: history})
    if read_control_row(warehouse.snapshot(), PROCESS).isEmpty():
        refresh_full(warehouse)
    with warehouse.change() as txn:
        if claim_batch(txn, "daily job", batch_no):
            append_with_new_keys(txn, new_sales)
    refresh_incremental(warehouse)


def totals_with_watermark(snapshot: Snapshot) -> DataFrame:
    """Return the stored totals with the current watermark as a column."""
    watermark = read_control_row(snapshot, PROCESS).scalar()
    return snapshot.read(DAILY_TOTALS).withColumn("watermark", watermark)


def latest_days(snapshot: Snapshot, today: date, n: int = 20) -> DataFrame:
    """Return the latest `n` days with the watermark and a flag for whether `today` is stored."""
    totals = totals_with_watermark(snapshot).drop("last_loaded_at")
    has_today = (
        snapshot.read(DAILY_TOTALS).where(col("fecha") == today).exists().cast("bigint")
    )
    return totals.withColumn("existe_hoy", has_today).orderBy(desc("fecha")).limit(n)


def summarize_stored_totals(snapshot: Snapshot) -> DataFrame:
    """Return one row with the day count, sales count, total amount, latest day and watermark."""
    control = read_control_row(snapshot, PROCESS)
    combined = snapshot.read(DAILY_TOTALS).unionByName(
        control, allowMissingColumns=True
    )
    return combined.agg(
        count("fecha").alias("target_rows"),
        coalesce(F.sum("cantidad_ventas"), lit(0)).alias("sales_counted"),
        money_sum("total_monto").alias("total_monto"),
        F.max("fecha").alias("last_day"),
        F.max("last_loaded_date").alias("watermark"),
    )

"""Daily refresh jobs that read a directory of input tables and write to a scratch warehouse."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import CheckFailed, ConstraintViolationError
from tillhouse.functions.dates import date_in_range
from tillhouse.operators.reports import with_labels, union_all
from tillhouse.plans import daily_refresh, drills
from tillhouse.plans.daily_refresh import (
    refresh_full,
    refresh_incremental,
    summarize_stored_totals,
)
from tillhouse.plans.merges import append_with_new_keys
from tillhouse.plans.runs import retry_on_conflict
from tillhouse.plans.setup import copy_inputs
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import (
    AS_OF,
    split_by_arrival_date,
    read_input,
    read_inputs,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CONTROL, DAILY_TOTALS, NEW_SALES, INCOMING_SALES, RAW_SALES

log = logging.getLogger(__name__)

# Fixed load timestamps keep results comparable across runs.
FIRST_LOAD = datetime(2025, 9, 14, 18, tzinfo=UTC)
NEXT_LOAD = datetime(2025, 9, 19, 1, tzinfo=UTC)


def load_daily_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily totals from all sales and return them with the stored watermark.

    Undated sales are quarantined. The watermark is set to the latest day, and the control rows of
    other loads are unchanged.
    """
    warehouse = copy_inputs(spark, data_dir, CONTROL)
    refresh_full(warehouse, read_input(spark, data_dir, RAW_SALES), FIRST_LOAD)
    return daily_refresh.totals_with_watermark(warehouse.snapshot())


def load_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, then an incremental one with new sales; return totals and watermark.

    The incremental refresh recomputes all days from the day before the watermark onward, as shown
    by `last_loaded_at`. Late-arriving sales dated before that window are not counted.
    """
    history, new_sales = read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    warehouse = Warehouse.scratch(spark)
    refresh_full(warehouse, history, FIRST_LOAD)
    refresh_incremental(warehouse, _union_sales(history, new_sales), NEXT_LOAD)
    return daily_refresh.totals_with_watermark(warehouse.snapshot())


def daily_backfill_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 8, 1),
    last: date = date(2025, 9, 10),
) -> DataFrame:
    """Backfill a date range to include late-arriving sales and return all daily totals.

    This repairs the drift reported by `daily_drift_audit` while reading only that range. Days from
    `first` to `last` get a new load timestamp, and the watermark is unchanged.
    """
    history, new_sales = read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    warehouse = Warehouse.scratch(spark)
    refresh_full(warehouse, history, FIRST_LOAD)
    daily_refresh.backfill(
        warehouse, _union_sales(history, new_sales), first, last, NEXT_LOAD
    )
    return warehouse.read(DAILY_TOTALS)


def daily_refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected sales, refresh the affected days and return all daily totals.

    The latest message per ID replaces the stored sale. Both the old and new dates of a sale are
    recomputed, so the totals match a full refresh. Sales are partitioned by day, so no other day
    is rewritten.
    """
    warehouse = copy_inputs(spark, data_dir, RAW_SALES, grain="day")
    refresh_full(warehouse, now=FIRST_LOAD)
    incoming = read_input(spark, data_dir, INCOMING_SALES)
    daily_refresh.apply_corrections(warehouse, incoming, NEXT_LOAD)
    return warehouse.read(DAILY_TOTALS)


def daily_refresh_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sales, detect and refresh the changed days, and return all daily totals.

    Unlike the watermark-based refresh, this includes every late-arriving sale. Only days with new
    sales get a new load timestamp.
    """
    warehouse = copy_inputs(spark, data_dir, RAW_SALES)
    refresh_full(warehouse, now=FIRST_LOAD)
    with warehouse.change() as txn:
        append_with_new_keys(txn, read_input(spark, data_dir, NEW_SALES))
    daily_refresh.refresh_changed(warehouse, NEXT_LOAD)
    return warehouse.read(DAILY_TOTALS)


def daily_job_end_to_end(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Run the daily job and return the latest 20 days with the watermark and `existe_hoy` flag.

    The job creates the tables, runs a full refresh, appends the new sales with generated IDs and
    refreshes incrementally. `existe_hoy` is 1 if the totals include `today`.
    """
    warehouse = Warehouse.scratch(spark)
    history, new_sales = read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    daily_refresh.run_daily_job(
        warehouse, history, new_sales, batch_no=today.toordinal()
    )
    return daily_refresh.latest_days(warehouse.snapshot(), today)


def daily_refresh_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both refresh modes before and after new sales arrive; return the state after each run.

    The calls use the default mode, 'FULL', 'incremental' and 'full'. The first sets no watermark,
    because only a full refresh creates the control row. The last two differ by the late-arriving
    sales outside the overlap window.
    """
    history, new_sales = read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    all_sales = _union_sales(history, new_sales)
    calls = [
        (history,),
        (history, "FULL"),
        (all_sales, "incremental"),
        (all_sales, "full"),
    ]
    warehouse = Warehouse.scratch(spark)
    results = []
    for call_no, args in enumerate(calls, start=1):
        report = daily_refresh.refresh(warehouse, *args)
        state = summarize_stored_totals(warehouse.snapshot())
        results.append(with_labels(state, call_no=call_no, mode_run=report.rule))
    return union_all(results).drop("total_monto", "last_day")


def daily_refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a failing refresh between two successful ones and return the outcome of each.

    The second run disables the quarantine, so undated sales violate the key constraint on the
    totals. It rolls back to the state left by the first run, and the third needs no cleanup.
    """
    history, new_sales = read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    all_sales = _union_sales(history, new_sales)
    warehouse = Warehouse.scratch(spark)
    runs = [
        lambda: refresh_full(warehouse, history),
        lambda: refresh_full(warehouse, all_sales, set_aside_undated=False),
        lambda: refresh_incremental(warehouse, all_sales),
    ]
    results = []
    for run_no, run in enumerate(runs, start=1):
        try:
            run()
            committed = True
        except ConstraintViolationError as exc:
            log.warning("Refresh refused: %s", exc)
            committed = False
        state = summarize_stored_totals(warehouse.snapshot())
        results.append(with_labels(state, run_no=run_no, committed=committed))
    return union_all(results).drop("last_day")


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh after each delivery, crashing and restarting the first two runs; return the totals.

    The first run crashes while writing its totals, the second just before updating the watermark.
    Each restart uses only persisted state, and the result matches an uninterrupted run.
    """
    history, new_sales = read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    warehouse = Warehouse.scratch(spark)
    refresh_full(warehouse, history)
    crash_scenarios = [
        drills.stop_after_writing(warehouse, DAILY_TOTALS, latest_day_only=True),
        drills.stop_after_writing(warehouse, DAILY_TOTALS),
    ]
    for day, _ in split_by_arrival_date(new_sales):
        source = _union_sales(
            history, new_sales.where(date_in_range("recibido_en", last=day))
        )
        if crash_scenarios:
            with crash_scenarios.pop(0) as failing_warehouse:
                refresh_incremental(failing_warehouse, source)
        refresh_incremental(Warehouse(spark, warehouse.root), source)
    return warehouse.read(DAILY_TOTALS).drop("last_loaded_at")


def daily_refresh_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both refresh modes and a reader concurrently; return the totals and watermark.

    The jobs share only the warehouse directory. The refresh that commits second hits a conflict
    and retries. The reader fails the run if it sees a watermark inconsistent with the totals.
    """
    history, new_sales = read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    warehouse = copy_inputs(spark, data_dir, CONTROL)
    refresh_full(warehouse, history)
    running_modes = {"full", "incremental"}

    def refresh(mode: str) -> None:
        job_warehouse = Warehouse(spark, warehouse.root)
        sales = _union_sales(history, new_sales)
        try:
            retry_on_conflict(lambda: daily_refresh.refresh(job_warehouse, sales, mode))
        finally:
            running_modes.remove(mode)

    def check_consistency() -> None:
        while running_modes:
            state = summarize_stored_totals(
                Warehouse(spark, warehouse.root).snapshot()
            ).first()
            if state.last_day != state.watermark:
                raise CheckFailed(
                    f"totals end on {state.last_day}, not on {state.watermark}"
                )

    run_concurrently(
        spark,
        check_consistency,
        lambda: refresh("full"),
        lambda: refresh("incremental"),
    )
    return daily_refresh.totals_with_watermark(warehouse.snapshot()).drop(
        "last_loaded_at"
    )


def _union_sales(history: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Union historical and new sales into one source. New sales have no ID yet."""
    return history.unionByName(new_sales.drop("recibido_en"), allowMissingColumns=True)

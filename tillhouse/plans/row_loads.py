"""Full and incremental strategies for loading sales rows from a source into a target.

Each load runs in one transaction. A rejected or failed load leaves the target and its watermark
unchanged and is safe to retry.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime

from tillhouse.functions.dates import (
    INITIAL_WATERMARK,
    date_literal,
    date_in_range,
    day_of,
    days_before,
)
from tillhouse.operators.filters import distinct_days
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.merge import Batch
from tillhouse.plans.merges import append_new, insert_missing, upsert
from tillhouse.plans.runs import LoadReport, RunTracker
from tillhouse.plans.watermarks import (
    update_watermark,
    get_stored_watermark,
    get_target_watermark,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.load_source import Source, read_source
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import FUTURE_DATED_ROWS, LOADED_ROWS, TableSpec

# Maximum number of days of sales per commit in a catch-up load.
CATCH_UP_CHUNK_DAYS = 180


def load_full(
    warehouse: Warehouse, source: Source, target: TableSpec = LOADED_ROWS
) -> LoadReport:
    """Overwrite the target with the full source."""
    run = RunTracker(target, "full")
    with warehouse.change() as txn:
        source_df = read_source(txn, source, single_pass=True)
        txn.keep_folders(target, [])
        rows_written = append_new(txn, target, source_df)
    return run.finish(None, rows_written, rows_written)


def append_strict(
    warehouse: Warehouse, source: Source, target: TableSpec = LOADED_ROWS
) -> LoadReport:
    """Append the rows dated after the target's latest date.

    Late-arriving rows for an already loaded day are never picked up. If an existing key is resent
    with a newer date, the whole load is rejected.
    """
    run = RunTracker(target, "strict")
    with warehouse.change() as txn:
        watermark = get_target_watermark(txn, target)
        source_df = read_source(
            txn, source, target.date_column, watermark, single_pass=True
        )
        after_watermark = day_of(target.date_column) > date_literal(watermark)
        rows_inserted = append_new(txn, target, source_df.where(after_watermark))
    return run.finish(watermark, rows_inserted, rows_inserted)


def append_overlap(
    warehouse: Warehouse,
    source: Source,
    target: TableSpec = LOADED_ROWS,
    overlap_days: int = 0,
) -> LoadReport:
    """Append rows with new keys dated on or after the watermark minus `overlap_days`.

    Unlike the strict strategy, this picks up late-arriving sales for the watermark day. Keys are
    checked against the whole target because a sale can be resent with a different date.
    """
    run = RunTracker(target, "overlap")
    with warehouse.change() as txn:
        watermark = get_target_watermark(txn, target)
        batch = _read_pending_batch(
            txn, source, target, days_before(watermark, overlap_days)
        )
        rows_inserted = insert_missing(txn, batch)
    return run.finish(watermark, batch.size, rows_inserted)


def append_missing(
    warehouse: Warehouse, source: Source, target: TableSpec = LOADED_ROWS
) -> LoadReport:
    """Append rows of any date whose key is missing from the target. Scans the full source."""
    run = RunTracker(target, "missing")
    with warehouse.change() as txn:
        batch = _read_pending_batch(txn, source, target)
        rows_inserted = insert_missing(txn, batch)
    return run.finish(None, batch.size, rows_inserted)


def upsert_recent(
    warehouse: Warehouse,
    source: Source,
    target: TableSpec = LOADED_ROWS,
    overlap_days: int = 0,
) -> LoadReport:
    """Like `append_overlap`, but also update rows whose key already exists.

    Unchanged rows are filtered out first, so a rerun rewrites nothing.
    """
    run = RunTracker(target, "upsert")
    with warehouse.change() as txn:
        watermark = get_target_watermark(txn, target)
        start_date = days_before(watermark, overlap_days)
        pending_batch = _read_pending_batch(txn, source, target, start_date).checked()
        existing_df = txn.read(target, start_date)
        changed_df = join_null_safe(
            pending_batch.rows, existing_df, target.columns, "left_anti"
        )
        upsert_batch = Batch.staged(changed_df.hint("rebalance"), target)
        upsert(txn, upsert_batch)
    return run.finish(watermark, pending_batch.size, upsert_batch.size)


def append_controlled(
    warehouse: Warehouse,
    source: Source,
    target: TableSpec = LOADED_ROWS,
    now: datetime | None = None,
) -> LoadReport:
    """Like `append_overlap`, but track the watermark in the target's control table row.

    The watermark advances to the latest date read. Without a control row, every run is a full scan.
    """
    run = RunTracker(target, "controlled")
    with warehouse.change() as txn:
        watermark = get_stored_watermark(txn, target.name) or INITIAL_WATERMARK
        batch = _read_pending_batch(txn, source, target, watermark)
        rows_inserted = insert_missing(txn, batch)
        update_watermark(txn, target.name, batch.last_date, now or run.started_at)
    return run.finish(watermark, batch.size, rows_inserted)


def append_until_today(
    warehouse: Warehouse,
    source: Source,
    target: TableSpec = LOADED_ROWS,
    today: date | None = None,
    quarantine: TableSpec = FUTURE_DATED_ROWS,
) -> LoadReport:
    """Like `append_overlap`, but quarantine future-dated rows.

    One mistyped year would otherwise push the watermark past all real sales. A quarantined row is
    loaded from the source once its date is reached, and stays in the quarantine table for auditing.
    """
    run = RunTracker(target, "until-today")
    today = today or date.today()
    with warehouse.change() as txn:
        watermark = get_target_watermark(txn, target, until=today)
        batch = _read_pending_batch(txn, source, target, watermark).checked()
        new_df = batch.missing_from(txn.read(target))
        on_or_before_today = date_in_range(target.date_column, last=today)
        to_quarantine_df = new_df.where(~on_or_before_today).join(
            txn.read(quarantine), list(target.key), "left_anti"
        )
        write_result, _ = run_concurrently(
            txn.spark,
            lambda: txn.append(target, new_df.where(on_or_before_today)),
            lambda: txn.append(quarantine, to_quarantine_df),
        )
    return run.finish(watermark, batch.size, write_result.rows)


@dataclass(frozen=True)
class CatchUpChunk:
    """One committed chunk of a catch-up load."""

    watermark: date
    first_date: date
    last_date: date
    inserted: int


def catch_up(
    warehouse: Warehouse,
    source: Source,
    target: TableSpec = LOADED_ROWS,
    days: int = CATCH_UP_CHUNK_DAYS,
) -> Iterator[CatchUpChunk]:
    """Backfill with the strict strategy in chunks of `days` days, skipping empty date ranges.

    Each chunk is committed before it is yielded, so the caller can stop at any point and a later
    call resumes from there.
    """
    snapshot = warehouse.snapshot()
    watermark = get_target_watermark(snapshot, target)
    backlog_df = read_source(
        snapshot, source, target.date_column, watermark, single_pass=True
    )
    source_dates = distinct_days(backlog_df, target.date_column)
    while pending_dates := [day for day in source_dates if day > watermark]:
        start_date = min(pending_dates)
        end_date = max(day for day in pending_dates if (day - start_date).days < days)
        run = RunTracker(target, "catch-up")
        with warehouse.change() as txn:
            chunk_df = read_source(
                txn, source, target.date_column, start_date, end_date, single_pass=True
            )
            rows_inserted = append_new(txn, target, chunk_df)
        run.finish(watermark, rows_inserted, rows_inserted)
        yield CatchUpChunk(watermark, start_date, end_date, rows_inserted)
        watermark = end_date


LOAD_STRATEGIES: dict[str, Callable[[Warehouse, Source, TableSpec], LoadReport]] = {
    "full": load_full,
    "strict": append_strict,
    "overlap": append_overlap,
    "missing": append_missing,
    "upsert": upsert_recent,
    "controlled": append_controlled,
    "until-today": append_until_today,
}


def load_rows(
    warehouse: Warehouse,
    source: Source,
    strategy: str = "strict",
    target: TableSpec = LOADED_ROWS,
) -> LoadReport:
    """Run the named strategy from `LOAD_STRATEGIES`. The name is case-insensitive."""
    if strategy.lower() not in LOAD_STRATEGIES:
        raise ValueError(
            f"Unknown rule {strategy!r}; choose one of {', '.join(LOAD_STRATEGIES)}"
        )
    return LOAD_STRATEGIES[strategy.lower()](warehouse, source, target)


def _read_pending_batch(
    txn: Transaction, source: Source, target: TableSpec, start_date: date | None = None
) -> Batch:
    return Batch.of(read_source(txn, source, target.date_column, start_date), target)

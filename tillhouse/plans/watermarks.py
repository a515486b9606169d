"""Load watermarks, either stored in the control table or derived from the target."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.dates import INITIAL_WATERMARK, date_in_range, day_of, utc_now
from tillhouse.sources.inputs import create_literal_df
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse
from tillhouse.tables import CONTROL, TableSpec


def read_control_row(snapshot: Snapshot, process: str) -> DataFrame:
    """Return `last_loaded_date` for an exact match on the process name (at most one row)."""
    return (
        snapshot.read(CONTROL)
        .where(col("proceso") == process)
        .select("last_loaded_date")
    )


def get_stored_watermark(snapshot: Snapshot, process: str) -> date | None:
    """Return the process's watermark, or None if its control row is missing or its date is null."""
    rows = read_control_row(snapshot, process).collect()
    return rows[0].last_loaded_date if rows else None


def set_watermark(
    change: Transaction, process: str, watermark: date | None, now: datetime
) -> None:
    """Upsert the process's control row."""
    other_rows = change.read(CONTROL).where(col("proceso") != process)
    process_row = create_literal_df(
        change.spark, [(process, watermark, now)], CONTROL.schema
    )
    change.replace(CONTROL, other_rows.unionByName(process_row))


def reset_watermark(warehouse: Warehouse, process: str, watermark: date) -> None:
    """Set the watermark for the next incremental run, creating the control row if needed."""
    with warehouse.change() as change:
        set_watermark(change, process, watermark, utc_now())


def update_watermark(
    change: Transaction, process: str, watermark: date | None, now: datetime
) -> None:
    """Update the process's control row. No-op if the row is missing or `watermark` is None."""
    if watermark is None or not change.folders(CONTROL):
        return
    matches_process = col("proceso") == process
    updates = {"last_loaded_date": watermark, "updated_at": now}
    columns = {
        name: when(matches_process, lit(value)).otherwise(col(name))
        for name, value in updates.items()
    }
    change.replace(CONTROL, change.read(CONTROL).withColumns(columns))


def get_target_watermark(
    snapshot: Snapshot, target: TableSpec, until: date | None = None
) -> date:
    """Return a partitioned target's latest date on or before `until`, or `INITIAL_WATERMARK`.

    Only the latest qualifying partition is read. Files from an uncommitted load are not part of the
    table, so they cannot advance the watermark past rows that are still missing.
    """
    max_period = snapshot.period_of(until or date.max)
    for period in reversed(
        [period for period in snapshot.periods(target) if period <= max_period]
    ):
        partition_rows = snapshot.read_periods(target, [period])
        eligible_rows = partition_rows.where(
            date_in_range(target.date_column, last=until)
        )
        if latest_date := eligible_rows.agg(day_of(F.max(target.date_column))).first()[
            0
        ]:
            return latest_date
    return INITIAL_WATERMARK

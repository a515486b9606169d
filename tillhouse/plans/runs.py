"""Shared load utilities: load reports, the run log and retries."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import date, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    desc,
    format_string,
    lit,
    row_number,
)

from tillhouse.errors import ConcurrentModificationError
from tillhouse.functions.dates import utc_now
from tillhouse.sources.inputs import create_literal_df
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import RUN_LOG, TableSpec

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a completed load, including its starting watermark."""

    target: str
    rule: str
    started_at: datetime
    seconds: float
    watermark: date | None
    rows_read: int
    rows_written: int


class RunTracker:
    """Times a load and logs its outcome."""

    def __init__(self, target: TableSpec, strategy: str):
        self._target = target.name
        self._rule = strategy
        self.started_at = utc_now()

    def finish(
        self, watermark: date | None, rows_read: int, rows_written: int
    ) -> LoadReport:
        """Log the load's metrics and return its report. Call this after the load commits."""
        seconds = (utc_now() - self.started_at).total_seconds()
        metrics = (seconds, watermark, rows_read, rows_written)
        message = "%s, %s load: %.1f s, watermark %s, %d rows read, %d written"
        log.info(message, self._target, self._rule, *metrics)
        return LoadReport(self._target, self._rule, self.started_at, *metrics)


def record_run(warehouse: Warehouse, report: LoadReport) -> None:
    """Append a load report to the warehouse's run log."""
    entry_df = create_literal_df(warehouse.spark, [astuple(report)], RUN_LOG.schema)

    def append_entry() -> None:
        with warehouse.change() as txn:
            txn.append(RUN_LOG, entry_df)

    retry_on_conflict(append_entry)


def run_history(run_log_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return a table's logged runs, numbered from 1 by start time."""
    run_no = row_number().over(Window.partitionBy("proceso").orderBy("started_at"))
    return run_log_df.where(col("proceso") == table.name).select(
        run_no.alias("run_no"),
        "rule",
        "watermark",
        "rows_read",
        "rows_written",
        "seconds",
    )


def format_run_log(run_log_df: DataFrame) -> DataFrame:
    """Format the run log as text lines, newest first, with timestamps in the session time zone."""
    line = concat_ws(
        " | ",
        date_format("started_at", "yyyy-MM-dd HH:mm:ss"),
        "proceso",
        "rule",
        concat(lit("watermark "), date_format("watermark", "yyyy-MM-dd")),
        format_string(
            "%d read, %d written, %.1f s", "rows_read", "rows_written", "seconds"
        ),
    )
    return run_log_df.orderBy(desc("started_at")).select(line.alias("line"))


def claim_batch(txn: Transaction, job_name: str, batch_no: int) -> bool:
    """Checkpoint `batch_no` as the job's latest batch, or return False if it was already applied.

    The checkpoint is committed together with the batch's rows, so each batch is applied exactly
    once even when retried. Batches must arrive in increasing `batch_no` order.
    """
    checkpoint_key = f"last batch of {job_name}"
    last_batch_no = txn.mark(checkpoint_key)
    if last_batch_no is not None and batch_no <= last_batch_no:
        return False
    txn.set_mark(checkpoint_key, batch_no)
    return True


def retry_on_conflict(job: Callable[[], Result], attempts: int = 5) -> Result:
    """Run a job, retrying against the latest snapshot after a concurrent write conflict."""
    for _ in range(attempts - 1):
        try:
            return job()
        except ConcurrentModificationError as exc:
            log.warning("Starting over, because another job changed %s", exc)
    return job()

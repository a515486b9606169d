"""Recovery drills: simulate a crash or a concurrent writer right after a job writes a table.

Faults are injected through the warehouse passed to the job, so the job's code runs unchanged.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import Any

from pyspark.sql import DataFrame, Row

from tillhouse.operators.filters import filter_trailing_days
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import TableSpec


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


def inject_fault_after_write(
    warehouse: Warehouse,
    watched: TableSpec,
    trigger_fault: Callable[[], None],
    latest_day_only: bool = False,
) -> Warehouse:
    """Return a view of the warehouse that calls `trigger_fault` after every write to `watched`.

    With `latest_day_only`, only the latest day is written. This is the worst-case partial write: a
    watermark derived from its files would skip all the missing rows.
    """

    class FaultInjectingTransaction(Transaction):
        def write(self, table: TableSpec, rows: DataFrame, *args: Any) -> Row:
            if table == watched and latest_day_only:
                rows = filter_trailing_days(rows, table.date_column, days=0)
            metrics = super().write(table, rows, *args)
            if table == watched:
                trigger_fault()
            return metrics

    class FaultInjectingWarehouse(Warehouse):
        def begin(self) -> Transaction:
            return FaultInjectingTransaction(self.snapshot())

    return FaultInjectingWarehouse(warehouse.spark, warehouse.root)


@contextmanager
def stop_after_writing(
    warehouse: Warehouse, watched: TableSpec, latest_day_only: bool = False
) -> Iterator[Warehouse]:
    """Yield a warehouse that simulates a crash after a write to `watched`, exiting the block."""

    def crash() -> None:
        raise SimulatedCrash

    with suppress(SimulatedCrash):
        yield inject_fault_after_write(warehouse, watched, crash, latest_day_only)

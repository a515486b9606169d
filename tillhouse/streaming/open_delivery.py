"""State for applying the same late-data watermark to all micro-batches of a delivery."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date

from tillhouse.sources.warehouse import Transaction
from tillhouse.tables import TableSpec


@dataclass(frozen=True)
class DeliveryState:
    """The date of the latest delivery applied to a table, and the watermark before it began.

    Without this state, a delivery's first micro-batch would advance the watermark and make its
    remaining rows appear late.
    """

    day: date | None = None
    watermark: date | None = None

    @classmethod
    def of(cls, txn: Transaction, table: TableSpec) -> DeliveryState:
        """Load the table's last saved state. Both dates are None if no state was saved."""
        return cls(
            *(
                value and date.fromisoformat(value)
                for value in txn.mark(_mark_name(table)) or []
            )
        )

    def record(self, txn: Transaction, table: TableSpec) -> None:
        """Save this state so that it commits atomically with the transaction's data."""
        txn.set_mark(
            _mark_name(table), [day and day.isoformat() for day in astuple(self)]
        )


def _mark_name(table: TableSpec) -> str:
    return f"open delivery of {table.name}"

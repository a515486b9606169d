"""Ingest deliveries from the row feed, which may contain nulls and duplicate IDs."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.nulls import any_null
from tillhouse.models.staging import MESSAGE_ORDER_COLUMNS, filter_complete_messages
from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.operators.merge import Batch, first_per_key
from tillhouse.plans.row_loads import append_strict
from tillhouse.plans.runs import LoadReport, record_run
from tillhouse.plans.setup import ensure_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import split_by_arrival_date
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import (
    LOADED_ROWS,
    REJECTED_MESSAGES,
    ROW_FEED,
    SEEN_MESSAGES,
    SOURCE_ROWS,
    TableSpec,
)


@dataclass(frozen=True)
class DeliveryResult:
    """Validation counts for a delivery and whether it was committed."""

    offered: int
    null_rows: int
    repeated_ids: int
    known_ids: int
    committed: bool


def append_atomically(
    warehouse: Warehouse, delivery: DataFrame, target: TableSpec = LOADED_ROWS
) -> DeliveryResult:
    """Append all rows of a delivery, or none if any has a null or a duplicate or existing ID."""
    with warehouse.change() as txn:
        batch = Batch.of(delivery, target)
        (_, existing_count), duplicate_count = run_concurrently(
            txn.spark,
            lambda: batch.key_clashes(txn.read(target)),
            lambda: (
                find_duplicate_keys(delivery, target.key).count()
                if batch.surplus_rows
                else 0
            ),
        )
        is_valid = not (batch.null_rows or duplicate_count or existing_count)
        if is_valid:
            txn.append(target, delivery)
    return DeliveryResult(
        batch.size, batch.null_rows, duplicate_count, existing_count, is_valid
    )


def quarantine_incomplete(txn: Transaction, messages: DataFrame) -> None:
    """Quarantine messages with nulls, collapsing exact duplicates into one row with a count."""
    incomplete = messages.where(any_null(ROW_FEED.columns)).withColumn("copies", lit(1))
    txn.append(REJECTED_MESSAGES, _rejected_messages(incomplete))


def ingest_delivery(warehouse: Warehouse, day: date, delivery: DataFrame) -> None:
    """Append the day's first complete message for each new ID and quarantine the rest.

    Message IDs are recorded in the same transaction, and previously processed messages are
    skipped. A delivery can therefore be replayed safely, even if messages have been added to it.
    """
    with warehouse.change() as txn:
        seen_ids = txn.read(SEEN_MESSAGES, day, day).select("envio_id")
        unseen = delivery.join(seen_ids, "envio_id", "left_anti")
        deduplicated = first_per_key(
            filter_complete_messages(unseen), SOURCE_ROWS.key, MESSAGE_ORDER_COLUMNS
        )
        accepted = Batch.staged(deduplicated, SOURCE_ROWS).missing_from(
            txn.read(SOURCE_ROWS)
        )
        incoming = unseen.withColumn("copies", lit(1))
        signed_counts = incoming.unionByName(accepted.withColumn("copies", lit(-1)))
        run_concurrently(
            txn.spark,
            lambda: txn.append(SOURCE_ROWS, accepted),
            lambda: txn.append(REJECTED_MESSAGES, _rejected_messages(signed_counts)),
            lambda: txn.append(
                SEEN_MESSAGES, unseen.select(*SEEN_MESSAGES.columns).distinct()
            ),
        )


def run_append_job(
    warehouse: Warehouse, feed: DataFrame
) -> Iterator[tuple[date | None, LoadReport]]:
    """Run an initial load, then ingest and load each delivery, logging and yielding every run."""

    def load_and_record() -> LoadReport:
        report = append_strict(warehouse, SOURCE_ROWS, LOADED_ROWS)
        record_run(warehouse, report)
        return report

    ensure_tables(warehouse, [SOURCE_ROWS, LOADED_ROWS])
    yield None, load_and_record()
    for day, delivery in split_by_arrival_date(feed):
        ingest_delivery(warehouse, day, delivery)
        yield day, load_and_record()


def _rejected_messages(message_counts: DataFrame) -> DataFrame:
    reason = when(any_null(ROW_FEED.columns), "null_value").otherwise("repeated_id")
    net_counts = message_counts.groupBy(*ROW_FEED.columns).agg(
        F.sum("copies").alias("copies")
    )
    return net_counts.where(col("copies") > 0).withColumn("reason", reason)

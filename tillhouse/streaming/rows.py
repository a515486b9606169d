"""Streaming queries that load row-level sales data."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import date_in_range
from tillhouse.models.staging import MESSAGE_ORDER_COLUMNS, filter_complete_messages
from tillhouse.operators.merge import Batch, first_per_key, last_per_key
from tillhouse.plans.feeds import quarantine_incomplete
from tillhouse.plans.merges import append_with_new_keys, insert_missing, upsert
from tillhouse.plans.validation import route_sales
from tillhouse.plans.watermarks import get_target_watermark
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import split_by_arrival_date
from tillhouse.sources.load_source import Source
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.open_delivery import DeliveryState
from tillhouse.streaming.sink import BatchHandler, apply_batches
from tillhouse.tables import APPLIED_MESSAGES, LOADED_ROWS


def append_rows(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append new rows, deduplicated by id, dropping those dated before the target's latest date.

    The watermark is read from the target once per delivery, not derived from Spark's event time, so
    the result is the same whether a batch holds one delivery, part of one, or a backlog of several.
    """

    def process_batch(txn: Transaction, complete_df: DataFrame) -> None:
        state = DeliveryState.of(txn, LOADED_ROWS)
        for arrival_date, delivery_df in split_by_arrival_date(complete_df):
            if arrival_date != state.day:
                state = DeliveryState(
                    arrival_date, get_target_watermark(txn, LOADED_ROWS)
                )
                state.record(txn, LOADED_ROWS)
            on_time_df = delivery_df.where(date_in_range("fecha", state.watermark))
            deduplicated_df = first_per_key(
                on_time_df, LOADED_ROWS.key, MESSAGE_ORDER_COLUMNS
            )
            insert_missing(txn, Batch.staged(deduplicated_df, LOADED_ROWS))

    return apply_batches(
        messages, warehouse, "append_rows", _with_quarantine(process_batch), interval
    )


def upsert_rows(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each sale, handling out-of-order messages.

    A state table tracks the last applied message per sale, so stale ones never overwrite it.
    """

    def process_batch(txn: Transaction, complete_df: DataFrame) -> None:
        latest = Batch.staged(
            last_per_key(complete_df, LOADED_ROWS.key, MESSAGE_ORDER_COLUMNS),
            LOADED_ROWS,
        )
        updates = (
            _drop_stale_messages(latest, txn)
            if txn.folders(APPLIED_MESSAGES)
            else latest
        )
        run_concurrently(
            txn.spark,
            lambda: upsert(txn, updates),
            lambda: upsert(txn, replace(updates, table=APPLIED_MESSAGES)),
        )

    return apply_batches(
        messages, warehouse, "upsert_rows", _with_quarantine(process_batch), interval
    )


def number_sales(
    arrivals: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Assign sequential surrogate keys to new sales and append them to the raw sales table.

    These sales have no natural key to deduplicate on, so the job relies on the streaming checkpoint
    to avoid writing duplicates after a restart.
    """
    return apply_batches(
        arrivals, warehouse, "number_sales", append_with_new_keys, interval
    )


def validate_sales(
    arrivals: DataFrame,
    raw_customers: Source,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage sales that have a date and a known customer, and quarantine the rest with a reason.

    The customer source is reread for every batch.
    """
    process_batch = partial(route_sales, raw_customers=raw_customers)
    return apply_batches(arrivals, warehouse, "validate_sales", process_batch, interval)


def _drop_stale_messages(messages: Batch, txn: Transaction) -> Batch:
    """Drop messages that are not newer than the last one applied to the same sale."""
    ordering_key = struct(*MESSAGE_ORDER_COLUMNS)
    applied_df = messages.matched_in(txn.read(APPLIED_MESSAGES))
    applied_df = applied_df.select(
        col("id").alias("sale"), ordering_key.alias("applied")
    )
    is_stale = (col("id") == col("sale")) & (ordering_key <= col("applied"))
    return Batch.staged(
        messages.rows.join(applied_df, is_stale, "left_anti"), messages.table
    )


def _with_quarantine(handler: BatchHandler) -> BatchHandler:
    """Wrap a batch handler so it receives only complete messages and the rest are quarantined."""

    def process_with_quarantine(txn: Transaction, batch_df: DataFrame) -> None:
        run_concurrently(
            txn.spark,
            lambda: handler(txn, filter_complete_messages(batch_df)),
            lambda: quarantine_incomplete(txn, batch_df),
        )

    return process_with_quarantine

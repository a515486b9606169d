"""Hourly monitoring of the row feed, to detect producer outages and bad data early.

Each message sets one bit in a bitmask keyed by arrival hour and message id block. Each batch
appends its masks, which are merged on read with a bitwise OR. This deduplicates messages and counts
them correctly even when they are late or out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, hour, lit, timestamp_add, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import day_of
from tillhouse.functions.nulls import any_null
from tillhouse.operators.bitsets import bit_mask, block_start
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse
from tillhouse.streaming.sink import apply_batches
from tillhouse.tables import HOURLY_MESSAGE_COUNTS, ROW_FEED, LOCAL_TIMESTAMP

MASK_COLUMNS = ("messages", "incomplete", "late")


def keep_feed_traffic(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each batch's hourly bitmasks. Use `hourly_traffic` to read them as counts."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(HOURLY_MESSAGE_COUNTS, _build_hourly_masks(batch_df))

    return apply_batches(messages, warehouse, "feed_traffic", process_batch, interval)


def hourly_traffic(snapshot: Snapshot) -> DataFrame:
    """Return hourly counts of distinct, incomplete and late messages."""
    count_exprs = (bit_count(bit_or(name)).alias(name) for name in MASK_COLUMNS)
    block_counts_df = (
        snapshot.read(HOURLY_MESSAGE_COUNTS).groupBy("hora", "block").agg(*count_exprs)
    )
    return block_counts_df.groupBy("hora").agg(
        *(F.sum(name).alias(name) for name in MASK_COLUMNS)
    )


def _build_hourly_masks(messages: DataFrame) -> DataFrame:
    message_id = col("envio_id")
    arrival_date = day_of("recibido_en")
    # Avoid `date_trunc`, which converts through the session time zone.
    arrival_hour = timestamp_add(
        "HOUR", hour("recibido_en"), arrival_date.cast(LOCAL_TIMESTAMP)
    )

    def build_mask(condition: Column) -> Column:
        return bit_or(when(condition, bit_mask(message_id)).otherwise(0))

    return messages.groupBy(
        arrival_hour.alias("hora"), block_start(message_id).alias("block")
    ).agg(
        build_mask(lit(True)).alias("messages"),
        build_mask(any_null(ROW_FEED.columns)).alias("incomplete"),
        build_mask(col("fecha") < arrival_date).alias("late"),
    )

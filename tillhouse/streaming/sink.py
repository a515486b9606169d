"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.runs import claim_batch, retry_on_conflict
from tillhouse.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], None]


def apply_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that processes each micro-batch in one warehouse transaction.

    It triggers every `interval` (e.g. '5 minutes'), or uses `availableNow` if none is given. Spark
    may replay the last batch on restart, so batch ids are committed with the data and committed
    batches are skipped. The checkpoint is stored in the warehouse alongside those ids.
    A batch is retried if another job modifies one of its tables concurrently.
    """

    def process_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as txn:
            _require_same_checkpoint(txn, job_name, batch_df)
            if claim_batch(txn, job_name, batch_id):
                handler(txn, batch_df)
            else:
                # Stateful operators save their state only if the batch is computed.
                batch_df.write.format("noop").mode("overwrite").save()

    def process_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        retry_on_conflict(lambda: process_once(batch_df, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_with_retries)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{job_name}")
        .trigger(**trigger)
        .start()
    )


def _require_same_checkpoint(
    txn: Transaction, job_name: str, batch_df: DataFrame
) -> None:
    """Raise if the checkpoint changed: batch ids restart at 0, so new batches would be skipped."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    checkpoint_key = f"checkpoint of {job_name}"
    if txn.mark(checkpoint_key) not in (None, query_id):
        raise RuntimeError(
            f"The tables of {job_name} were built with another checkpoint"
        )
    txn.set_mark(checkpoint_key, query_id)

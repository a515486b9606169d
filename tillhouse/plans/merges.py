"""Keyed writes: append with a unique key constraint, insert-only merge, upsert, key generation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_add

from tillhouse.errors import raise_on_violations
from tillhouse.operators.merge import Batch, first_per_key, last_per_key
from tillhouse.operators.ordered import OrderedRows, global_row_number
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse
from tillhouse.tables import RAW_SALES, TableSpec

# Sort order for assigning keys to sales without an id. It covers every column, so only identical
# rows tie and the result is deterministic regardless of input order.
KEY_ASSIGNMENT_ORDER = (
    "recibido_en",
    "fecha_venta",
    "cliente_id",
    "producto",
    "cantidad",
    "precio_unitario",
)


def append_new(
    change: Transaction,
    table: TableSpec,
    rows: DataFrame,
    pre_partitioned: bool = False,
) -> int:
    """Append rows, rejecting the whole batch on a null, a duplicate key or an existing key.

    Keys are validated against the written files before the commit, so the source is read only
    once and the validated data is exactly what gets committed.
    """
    existing_df = change.read(table)
    metrics = Batch.figures(table)
    write_result = change.append(table, rows, arranged=pre_partitioned, **metrics)
    if write_result.rows:
        appended_df = change.read_folders(table, write_result.folders)
        batch = Batch(
            appended_df, table, **{name: write_result[name] for name in metrics}
        )
        duplicate_count, existing_count = batch.key_clashes(existing_df)
        raise_on_violations(
            table.name,
            {"repeated keys": duplicate_count, "keys already stored": existing_count},
        )
    return write_result.rows


def insert_missing(change: Transaction, batch: Batch) -> int:
    """Insert rows whose key does not exist in any partition, and return the inserted row count."""
    if batch.checked().size == 0:
        return 0
    return change.append(batch.table, batch.missing_from(change.read(batch.table))).rows


def upsert(change: Transaction, batch: Batch) -> set[date | None]:
    """Upsert a batch into a partitioned table by key. Keys are never deleted.

    Only partitions that currently contain a matched row are rewritten, even if the update moves
    that row to another partition. Returns the original dates of the updated rows.
    """
    if batch.checked().size == 0:
        return set()
    table = batch.table
    matched_dates = batch.stored_days(change.read(table))
    partitions = {change.period_of(day) for day in matched_dates}
    unmatched_df = batch.unmatched_in(change.read_periods(table, partitions))
    incoming_df = batch.rows.select(*table.columns)
    change.replace_periods(table, unmatched_df.unionByName(incoming_df), partitions)
    return matched_dates


def prepare_incoming_batch(
    change: Transaction,
    incoming_df: DataFrame,
    table: TableSpec,
    quarantine: TableSpec,
    latest: bool = False,
) -> Batch:
    """Quarantine rows with a null id and deduplicate the rest to each id's first or `latest` row."""
    null_id_df = incoming_df.where(col("id").isNull()).distinct()
    to_quarantine_df = null_id_df.join(change.read(quarantine), "envio_id", "left_anti")
    deduplicate = last_per_key if latest else first_per_key
    deduplicated_df = deduplicate(
        incoming_df.where(col("id").isNotNull()), ["id"], ["envio_id"]
    )
    batch, _ = run_concurrently(
        change.spark,
        lambda: Batch.staged(deduplicated_df.select(*table.columns), table),
        lambda: change.append(quarantine, to_quarantine_df),
    )
    return batch


def merge_incoming(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    table: TableSpec,
    quarantine: TableSpec,
) -> int:
    """Insert the first record for each new id, leaving existing ids unchanged."""
    with warehouse.change() as txn:
        return insert_missing(
            txn, prepare_incoming_batch(txn, incoming_df, table, quarantine)
        )


def append_with_new_keys(
    change: Transaction,
    rows: DataFrame,
    table: TableSpec = RAW_SALES,
    order: Sequence[str] = KEY_ASSIGNMENT_ORDER,
) -> int:
    """Append rows with sequential keys starting after the current maximum. Gaps are not filled.

    The sorted partitions are already balanced and are written without repartitioning, so each file
    covers a narrow key range, which enables data skipping in later lookups.
    """
    ordered_rows, max_key = run_concurrently(
        change.spark,
        lambda: OrderedRows.of(rows, order),
        lambda: _get_max_key(change, table),
    )
    numbered_df = ordered_rows.with_columns(_number=global_row_number()).rows
    keyed_df = numbered_df.withColumn(*table.key, try_add(lit(max_key), "_number"))
    return change.append(table, keyed_df, arranged=True).rows


def _get_max_key(snapshot: Snapshot, table: TableSpec) -> int:
    """Return the maximum key, or 0, using the latest partition's maximum for data skipping."""
    (key,) = table.key
    lower_bound = snapshot.read_newest(table).agg(F.max(key)).scalar()
    return (
        snapshot.read(table).where(col(key) >= lower_bound).agg(F.max(key)).first()[0]
        or 0
    )

"""Ingest till text exports into the raw sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tillhouse.exchange.till_lines import parse_lines
from tillhouse.operators.joins import Lookup
from tillhouse.operators.merge import Batch
from tillhouse.session import run_concurrently
from tillhouse.sources.files import SharedFileSystem
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.sink import apply_batches
from tillhouse.tables import RAW_SALES, REJECTED_LINES

BYTE_ORDER_MARK = "\ufeff"


def ingest_files(warehouse: Warehouse, input_dir: str) -> None:
    """Incrementally load new UTF-8 text files from `input_dir` and its subdirectories.

    Spark's file stream source tracks processed files, so later runs do not reopen them.
    """
    stream_df = warehouse.spark.readStream.schema("linea string").text(
        input_dir, recursiveFileLookup=True
    )
    lines_df = stream_df.select(
        col("_metadata.file_path").alias("archivo"),
        col("_metadata.file_block_start").alias("split"),
        "linea",
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        parsed_df = stage(
            parse_lines(batch_df.withColumn("place", monotonically_increasing_id()))
        )
        load_lines(
            txn, _reject_bom_lines(parsed_df, SharedFileSystem(txn.spark, input_dir))
        )

    apply_batches(lines_df, warehouse, "ingest_files", process_batch).awaitTermination()


def _reject_bom_lines(parsed_df: DataFrame, fs: SharedFileSystem) -> DataFrame:
    """Reject a file's first line if it starts with a BOM (U+FEFF), as for any other line.

    Spark's reader strips the BOM from the start of a file, so the raw bytes are checked instead.
    """
    first_lines = (
        parsed_df.groupBy("archivo")
        .agg(min_by("place", struct("split", "place")))
        .collect()
    )
    bom_bytes = BYTE_ORDER_MARK.encode()
    has_bom = col("place").isin(
        [row_id for path, row_id in first_lines if fs.starts_with(path, bom_bytes)]
    )
    bom_lines_df = parsed_df.where(has_bom).drop(*RAW_SALES.columns, "reason")
    reparsed_df = parse_lines(
        bom_lines_df.withColumn("linea", concat(lit(BYTE_ORDER_MARK), "linea"))
    )
    return parsed_df.where(~has_bom).unionByName(reparsed_df)


def load_lines(txn: Transaction, parsed_df: DataFrame) -> None:
    """Append valid parsed lines to the raw sales table and quarantine the rest.

    Lines are deduplicated on their typed values, and sales already in the table are skipped. If
    lines sharing an id conflict with each other or with the existing sale, all are rejected.
    """
    valid_df = parsed_df.where(col("reason").isNull())
    sale_struct = struct(*RAW_SALES.value_columns)
    deduplicated_df = valid_df.groupBy("id").agg(
        F.min(sale_struct).alias("sale"),
        (F.min(sale_struct) == F.max(sale_struct)).alias("agreed"),
    )
    batch = Batch.staged(deduplicated_df.select("id", "sale.*", "agreed"), RAW_SALES)
    existing_df = txn.read(RAW_SALES)

    def append_new_sales() -> None:
        txn.append(RAW_SALES, batch.missing_from(existing_df).where("agreed"))

    def quarantine_rejected_lines() -> None:
        matched_df = batch.matched_in(existing_df).select(
            "id", sale_struct.alias("stored_sale")
        )
        joined_df = batch.rows.join(matched_df, "id", "left")
        conflicting_ids_df = joined_df.where(
            ~col("agreed") | (col("stored_sale") != sale_struct)
        ).select("id")
        conflicts_df = Lookup(conflicting_ids_df, ["id"]).attach(valid_df, "left_semi")
        rejected_df = parsed_df.dropna(subset="reason").unionByName(conflicts_df)
        txn.append(REJECTED_LINES, rejected_df.fillna("conflicting_id", "reason"))

    run_concurrently(txn.spark, append_new_sales, quarantine_rejected_lines)

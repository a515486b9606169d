"""Document table schema and helpers shared by all operators.

A document table has an integer `doc_id` and a string `text`. Other columns are ignored unless an
operator references them, so they may have any name. Null text is treated as empty, and invalid
UTF-8 bytes are replaced with U+FFFD. Ids may be null or duplicated, so a document is identified by
both its id and its text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def valid_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_hash() -> Column:
    """Hash `text` to distinguish documents that share an id."""
    return xxhash64("text").alias("text_hash")


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, any `extra_columns` and `text`, in that order."""
    return documents.select(doc_id(), *extra_columns, valid_text())


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose `DOCUMENT_KEY` is in `excluded_keys`, preserving all columns."""
    keys_df = excluded_keys.select(struct(*DOCUMENT_KEY).alias("key"))
    join_key = struct(documents["doc_id"].cast("bigint"), xxhash64(documents["text"]))
    return documents.join(keys_df, join_key == keys_df["key"], "left_anti")


def select_unique_documents(
    documents: DataFrame, included_keys: DataFrame
) -> DataFrame:
    """Return one full row per document whose `DOCUMENT_KEY` is in `included_keys`."""
    # Non-null keys let the deduplication and the join share a single shuffle of the texts.
    id_columns = coalesce(doc_id(), lit(0)).alias("id"), isnull("doc_id").alias(
        "nameless"
    )
    keys_df = included_keys.select(*id_columns, "text_hash")
    rows_df = documents.select(*id_columns, text_hash(), struct("*").alias("row"))
    return (
        rows_df.dropDuplicates(keys_df.columns)
        .join(keys_df, keys_df.columns, "left_semi")
        .select("row.*")
    )

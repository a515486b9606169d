"""Helpers for running the operators' Python functions on executors and staging their output."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import lengths_to_offsets, run_start_mask
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import SharedFileSystem
from tillhouse.sources.scratch import scratch_path, stage

# Bytes of text processed at once. A task's arrays can use up to about 60 times this much memory.
CHUNK_BYTES = 2 << 20
# Per-row overhead counted toward the chunk size, in addition to the text.
ROW_BYTES = 64
# Approximate number of rows per salt bucket of a hot key.
ROWS_PER_SLICE = 256

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[pa.Array | np.ndarray | list]
PartitionFunc = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def map_partitions(df: DataFrame, func: PartitionFunc, schema: str) -> DataFrame:
    """Stream each partition through `func`, which yields batches as columns in `schema` order."""
    _ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(_wrap_with_schema(func, schema), schema)


def map_groups(df: DataFrame, key: str, func: PartitionFunc, schema: str) -> DataFrame:
    """Stream each key's rows through `func` in batches, without materializing the whole group."""
    _ship_package(df.sparkSession.sparkContext)
    return df.groupBy(key).applyInArrow(_wrap_with_schema(func, schema), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows with a `text` column to any number of output rows.

    Texts are never split, so a chunk exceeds `chunk_bytes` by at most one text.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(func, split_batch(batch, chunk_bytes))

    return map_partitions(df, process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the `text` column with the columns that `func` derives from it."""
    passthrough = df.drop("text").schema

    def process_chunk(chunk: pa.RecordBatch) -> Columns:
        return [*chunk.select(passthrough.names).columns, *func(chunk["text"])]

    return map_chunks(
        df, process_chunk, f"{passthrough.toNullable().toDDL()}, {schema}", chunk_bytes
    )


def split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about `chunk_bytes`, based on text size."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
    )[:-1]
    starts = np.flatnonzero(run_start_mask(byte_offsets // chunk_bytes)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage a DataFrame in shared storage and have Spark delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key: str, size: str, spread: str
) -> DataFrame:
    """Inner join `df` to `groups`, which has one row per key with its row count in column `size`.

    The largest groups, at most one per shuffle partition, are salted by hashing column `spread`.
    Only these hot keys are broadcast, and no other group can be larger than an average partition.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    largest = (
        groups.where(col(size) > ROWS_PER_SLICE)
        .orderBy(desc(size), key)
        .limit(num_partitions)
    )
    target_buckets = least(ceil(col(size) / ROWS_PER_SLICE), lit(4 * num_partitions))
    hot_keys = broadcast(largest.select(key, target_buckets.alias("_portions")))
    num_buckets = coalesce("_portions", lit(1))
    salt = pmod(xxhash64(spread), num_buckets)
    salted_df = df.join(hot_keys, key, "left").withColumn("_portions", salt)
    replicated_groups = groups.join(hot_keys, key, "left").withColumn(
        "_portions", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_groups, [key, "_portions"]).drop("_portions")


def _wrap_with_schema(func: PartitionFunc, schema: str) -> Callable:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return wrapper


@cache
def _ship_package(context: SparkContext) -> None:
    """Make this package importable on current and future executors that don't have it installed."""
    package = Path(__file__).parent
    if not package.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.parent.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package.parents[1])), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{scratch_path(spark, 'code')}.zip"
    context.addPyFile(SharedFileSystem(spark, path).create(path, archive.getvalue()))

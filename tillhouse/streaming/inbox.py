"""Streaming file sources that read batches of Parquet files from an inbox directory."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    least,
    lit,
    pmod,
    unix_date,
    width_bucket,
    xxhash64,
)

from tillhouse.functions.dates import day_of
from tillhouse.session import get_observed_metrics
from tillhouse.sources.files import SharedFileSystem
from tillhouse.sources.scratch import scratch_path
from tillhouse.tables import TableSpec


def read_inbox(spark: SparkSession, inbox_dir: str, table: TableSpec) -> DataFrame:
    """Stream the files under `inbox_dir`. Write them elsewhere and move them in when complete."""
    return spark.readStream.schema(table.schema).parquet(
        inbox_dir, recursiveFileLookup=True
    )


def replay_deliveries(df: DataFrame, table: TableSpec) -> Iterator[DataFrame]:
    """Replay a stored feed with one batch per arrival date."""
    return replay(df, table, unix_date(day_of("recibido_en")))


def replay_by_key(
    df: DataFrame, table: TableSpec, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay a stored table in ascending key ranges, which approximates insertion order."""
    key = col(*table.key).cast("double")
    min_key, max_key = map(lit, df.agg(F.min(key), F.max(key)).first())
    bucket = width_bucket(key, min_key, max_key, num_batches)
    return replay(df, table, least(bucket, lit(num_batches)))


def replay_shuffled(
    df: DataFrame, table: TableSpec, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay a stored table in batches assigned by row hash, out of time and key order."""
    return replay(df, table, pmod(xxhash64(*table.columns), lit(num_batches)))


def replay(df: DataFrame, table: TableSpec, batch_id: Column) -> Iterator[DataFrame]:
    """Move all rows into a new inbox one batch at a time, yielding its stream after each batch."""
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    observation = Observation()
    (
        df.select(*table.columns, batch_id.alias("batch"))
        .observe(observation, collect_set("batch").alias("batches"))
        .write.partitionBy("batch")
        .parquet(f"{replay_dir}/waiting")
    )
    fs = SharedFileSystem(spark, replay_dir)
    fs.make_folder(f"{replay_dir}/inbox")
    for batch in sorted(get_observed_metrics(observation)["batches"]):
        if not fs.rename(
            f"{replay_dir}/waiting/batch={batch}", f"{replay_dir}/inbox/{batch}"
        ):
            raise OSError(f"Could not move batch {batch} into {replay_dir}/inbox")
        yield read_inbox(spark, f"{replay_dir}/inbox", table)

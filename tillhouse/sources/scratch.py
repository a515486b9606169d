"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.errors import ConfigurationError
from tillhouse.session import get_observed_metrics

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def local_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory, created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return local_folder().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and return a DataFrame that reads the result.

    This truncates the lineage and gives all later steps the same rows, even after executor loss.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return stage(observed_df), get_observed_metrics(observation)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in Spark's catalog to avoid view name collisions."""
    name = f"scratch_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_path(spark, 'database')}'")
    return name

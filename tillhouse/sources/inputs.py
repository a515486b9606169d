"""Input table readers, and a DataFrame builder for the small reports that jobs return."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.dates import date_in_range
from tillhouse.operators.filters import distinct_days
from tillhouse.tables import TableSpec

# Default as-of date for the built-in queries.
AS_OF = date(2025, 9, 18)


def read_input(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or a directory, with the declared schema."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_with_file_schema(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    """Read an input table with its inferred schema, whose types may be wider than declared."""
    return spark.read.parquet(f"{data_dir}/{table.name}.parquet")


def read_inputs(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, data_dir, table) for table in tables]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid Python workers on executors."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def split_by_arrival_date(
    df: DataFrame, date_column: str = "recibido_en"
) -> Iterator[tuple[date, DataFrame]]:
    """Split a feed into one delivery per arrival date, oldest first.

    Only the dates are collected to the driver; each delivery is a lazy filter on the feed.
    """
    for day in sorted(distinct_days(df, date_column)):
        yield day, df.where(date_in_range(date_column, day, day))

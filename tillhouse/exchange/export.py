"""Export monthly revenue as sorted text files.

The destination directory holds versioned exports. The last one by name supersedes earlier ones:

    <destination>/export-0000000007/part-*.txt

An export is published only once it is complete. Earlier versions are retained because readers may
still be using them; the directory's owner is responsible for deleting them.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    monotonically_increasing_id,
    struct,
)

from tillhouse.errors import ConcurrentModificationError
from tillhouse.operators.ordered import SEQUENCE, SLICE, OrderedRows, global_row_number
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import SharedFileSystem
from tillhouse.sources.scratch import stage

SORT_COLUMNS = ("cliente_id", "mes")

# Spark pads part numbers to five digits, so any more files would not sort correctly by name.
MAX_FILES = 100_000


def export_monthly_revenue(revenue_df: DataFrame, destination: str) -> str:
    """Write lines such as `7;2025-03-01;-0.50` by customer and month, and return their folder.

    Each task writes one range of the order, so the files read in name order are sorted too.
    """
    fields = [col(name).cast("string") for name in (*SORT_COLUMNS, "total_ingresos")]
    line = array_join(array(*fields), ";", null_replacement="")
    staging_path = f"{destination}/_draft-{uuid4().hex}"
    _sort_for_export(revenue_df).select(line).write.option("maxRecordsPerFile", 0).text(
        staging_path
    )

    previous_path = get_latest_export_path(revenue_df.sparkSession, destination)
    version = int(previous_path.rpartition("-")[2]) + 1 if previous_path else 1
    export_path = f"{destination}/export-{version:010d}"
    fs = SharedFileSystem(revenue_df.sparkSession, staging_path)
    if fs.exists(export_path) or not fs.rename(staging_path, export_path):
        raise ConcurrentModificationError(destination)
    return export_path


def get_latest_export_path(spark: SparkSession, destination: str) -> str | None:
    """Return the path of the latest export, or None if there is none."""
    return SharedFileSystem(spark, destination).last_match(
        f"{destination}/export-[0-9]*"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files and number the lines globally from 1, in file name order."""
    file_split = struct("_metadata.file_name", "_metadata.file_block_start")
    lines_df = spark.read.text(path).select(
        col("value").alias("line"),
        file_split.alias(SLICE),
        monotonically_increasing_id().alias(SEQUENCE),
    )
    return (
        OrderedRows(stage(lines_df))
        .with_columns(line_no=global_row_number())
        .rows.select("line_no", "line")
    )


def _sort_for_export(revenue_df: DataFrame) -> DataFrame:
    if shuffle_partitions(revenue_df.sparkSession) <= MAX_FILES:
        return revenue_df.orderBy(*SORT_COLUMNS)
    return revenue_df.repartitionByRange(MAX_FILES, *SORT_COLUMNS).sortWithinPartitions(
        *SORT_COLUMNS
    )

"""Import and export jobs that run on a directory of input tables.

The two database jobs use an embedded database, so they require a local Spark session.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.exchange import export, ingest, till_lines
from tillhouse.models.monthly import monthly_revenue
from tillhouse.models.staging import cleaned_sales
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.sources.scratch import scratch_path, stage
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import LOADED_ROWS, RAW_SALES, SALE_LINES, SOURCE_ROWS


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and invalid values per file and column in the till exports.

    This shows which tills produce malformed fields before any data is loaded. Lines without exactly
    six fields can't be validated and are counted as `skipped`.
    """
    return till_lines.count_column_violations(read_input(spark, data_dir, SALE_LINES))


def ingest_sale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived till lines to text files, ingest them, and return the loaded sales.

    A line is loaded if all its fields are valid and no line with the same id has conflicting values.
    The rest are quarantined with a rejection reason.
    """
    landing_dir = scratch_path(spark, "till-files")
    read_input(spark, data_dir, SALE_LINES).select("linea").dropna().write.text(
        landing_dir
    )
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_files(warehouse, landing_dir)
    return warehouse.read(RAW_SALES)


def export_monthly_sorted(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export monthly revenue per customer and return the exported lines with line numbers.

    Lines have the format `customer;month;revenue`, with nulls as empty fields. Concatenated in name
    order, the files are sorted by customer and month. They are published as the latest export in
    `destination`, which defaults to a scratch directory.
    """
    revenue_df = monthly_revenue(cleaned_sales(read_input(spark, data_dir, RAW_SALES)))
    destination = destination or scratch_path(spark, "exports")
    export.export_monthly_revenue(revenue_df, destination)
    return export.read_numbered_lines(
        spark, export.get_latest_export_path(spark, destination)
    )

"""Reconcile a target table that has drifted from its source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from tillhouse.functions.dates import date_in_list, day_of
from tillhouse.operators.diff import find_differing_days
from tillhouse.plans.merges import append_new
from tillhouse.sources.load_source import Source, read_source
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import LOADED_ROWS, TableSpec


def repair_days(
    warehouse: Warehouse, source: Source, target: TableSpec = LOADED_ROWS
) -> DataFrame:
    """Overwrite the days where the target differs from the source and return per-day row counts.

    Picks up late-arriving rows, updates and deletes of any age. Unaffected partitions are not
    rewritten. A null or a duplicate key in the source's dated rows aborts the repair.
    """
    date_column = target.date_column
    with warehouse.change() as txn:
        source_df = read_source(txn, source).select(*target.columns)
        mismatched_dates = find_differing_days(source_df, txn.read(target), date_column)
        needs_repair = date_in_list(date_column, mismatched_dates)
        partitions = {txn.period_of(day) for day in mismatched_dates}
        existing_df = txn.read_periods(target, partitions)
        if mismatched_dates:
            repaired_df = existing_df.where(~needs_repair).unionByName(
                source_df.where(needs_repair)
            )
            txn.drop_periods(target, partitions)
            append_new(txn, target, repaired_df)
    return _count_row_changes(
        existing_df.where(needs_repair), source_df.where(needs_repair), date_column
    )


def _count_row_changes(
    before_df: DataFrame, after_df: DataFrame, date_column: str
) -> DataFrame:
    """Return before, removed, added and after row counts per day, comparing on all columns."""
    combined_df = before_df.withColumn("_old", lit(True)).unionByName(
        after_df.withColumn("_old", lit(False))
    )
    flagged_df = combined_df.groupBy(*before_df.columns).agg(
        bool_or("_old").alias("_before"), bool_or(~col("_old")).alias("_after")
    )
    return flagged_df.groupBy(day_of(date_column).alias("fecha")).agg(
        count_if("_before").alias("rows_before"),
        count_if(~col("_after")).alias("rows_removed"),
        count_if(~col("_before")).alias("rows_added"),
        count_if("_after").alias("rows_after"),
    )

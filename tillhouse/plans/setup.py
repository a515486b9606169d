"""Idempotent table setup. Safe to run before every job, as existing tables are never modified."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import raise_on_violations
from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Transaction, Grain, Warehouse
from tillhouse.tables import (
    CONTROL,
    DAILY_TOTALS,
    LOADED_ROWS,
    RAW_CUSTOMERS,
    RAW_SALES,
    SOURCE_ROWS,
    TableSpec,
)

CORE_TABLES = (
    RAW_CUSTOMERS,
    RAW_SALES,
    SOURCE_ROWS,
    LOADED_ROWS,
    CONTROL,
    DAILY_TOTALS,
)


def ensure_tables(
    warehouse: Warehouse,
    tables: Iterable[TableSpec] = CORE_TABLES,
    seeds: Mapping[TableSpec, DataFrame] | None = None,
    check_keys: bool = False,
) -> list[TableSpec]:
    """Create the missing tables and return them.

    Tables are seeded only on creation. Existing tables are left unchanged, even if empty. Set
    `check_keys` unless the seeds come from tables that enforce the same key constraints.
    """
    seeds = seeds or {}

    def seed_table(txn: Transaction, table: TableSpec) -> None:
        txn.replace(table, seeds[table])
        if check_keys:
            duplicate_count = find_duplicate_keys(txn.read(table), table.key).count()
            raise_on_violations(table.name, {"repeated keys": duplicate_count})

    with warehouse.change() as txn:
        missing_tables = [table for table in tables if not txn.has(table)]
        for table in missing_tables:
            txn.keep_folders(table, [])
        tables_to_seed = [table for table in missing_tables if table in seeds]
        run_concurrently(
            txn.spark, *(partial(seed_table, txn, table) for table in tables_to_seed)
        )
    return missing_tables


def copy_inputs(
    spark: SparkSession, data_dir: str, *tables: TableSpec, grain: Grain = "month"
) -> Warehouse:
    """Create a scratch warehouse with copies of the given input tables that jobs can modify."""
    warehouse = Warehouse.scratch(spark, grain)
    seeds = {table: read_input(spark, data_dir, table) for table in tables}
    ensure_tables(warehouse, tables, seeds)
    return warehouse

"""Model build job: load the raw tables and publish each model layer as a view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.money import money_sum
from tillhouse.models.views import MART_VIEW, VIEWS
from tillhouse.operators.reports import with_labels, union_all
from tillhouse.plans.merges import merge_incoming
from tillhouse.plans.setup import ensure_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMERS_WITHOUT_ID,
    RAW_CUSTOMERS,
    RAW_SALES,
    SALES_WITHOUT_ID,
    TOTAL,
)

AMOUNT_COLUMNS = ("monto", "total_ingresos", "total_ult_90_dias")


def publish_views(warehouse: Warehouse, database: str = "default") -> None:
    """Register `VIEWS` as persistent views in a Spark catalog database.

    The views are not materialized and reflect later commits by any job using the same catalog.
    """
    sales, customers = warehouse.expose(database, RAW_SALES, RAW_CUSTOMERS)
    for name, query in VIEWS.items():
        definition = query.format(sales=sales, customers=customers)
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")


def merge_customers_and_sales(
    warehouse: Warehouse, customers_df: DataFrame, sales_df: DataFrame
) -> None:
    """Insert incoming customers and sales whose ids are not yet in the raw tables."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_incoming(
            warehouse, customers_df, RAW_CUSTOMERS, CUSTOMERS_WITHOUT_ID
        ),
        lambda: merge_incoming(warehouse, sales_df, RAW_SALES, SALES_WITHOUT_ID),
    )


def build_models(
    warehouse: Warehouse,
    seed_customers_df: DataFrame,
    seed_sales_df: DataFrame,
    incoming_customers_df: DataFrame,
    incoming_sales_df: DataFrame,
    database: str = "default",
) -> DataFrame:
    """Create missing raw tables, insert new ids, publish the views and return the mart."""
    seeds = {RAW_CUSTOMERS: seed_customers_df, RAW_SALES: seed_sales_df}
    ensure_tables(warehouse, seeds.keys(), seeds)
    merge_customers_and_sales(warehouse, incoming_customers_df, incoming_sales_df)
    publish_views(warehouse, database)
    return warehouse.spark.table(f"{database}.{MART_VIEW}")


def view_totals(spark: SparkSession, database: str = "default") -> DataFrame:
    """Return each published view's row count and total amount (null if it has no amount column)."""
    summary_dfs = []
    for name in VIEWS:
        view_df = spark.table(f"{database}.{name}")
        sum_exprs = (
            money_sum(column) for column in view_df.columns if column in AMOUNT_COLUMNS
        )
        total = next(sum_exprs, lit(None).cast(TOTAL)).alias("total_monto")
        summary_dfs.append(
            with_labels(
                view_df.agg(count("*").alias("row_count"), total), view_name=name
            )
        )
    return union_all(summary_dfs)

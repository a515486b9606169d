"""Streaming jobs that run against a replay of the input tables.

Each job is stopped after every batch and restarted from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import money_sum, sale_amount
from tillhouse.plans.changes import written_rows
from tillhouse.plans.revisions import read_current_rows
from tillhouse.plans.setup import copy_inputs
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import rows, totals, traffic
from tillhouse.streaming.inbox import replay_by_key, replay_deliveries, replay_shuffled
from tillhouse.tables import (
    DAILY_TOTALS,
    LOADED_ROWS,
    MONTHLY_SALES,
    NEW_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    REJECTED_SALES,
    ROW_FEED,
    STAGED_SALES,
    TOP_CUSTOMERS,
)


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's deliveries into an empty target table and return it.

    This is the streaming equivalent of the overlap load. Rows dated before the target's latest date
    are dropped, the rest are deduplicated by id, and messages containing nulls are quarantined.
    """
    warehouse = Warehouse.scratch(spark)
    for stream_df in replay_deliveries(read_input(spark, data_dir, ROW_FEED), ROW_FEED):
        rows.append_rows(stream_df, warehouse).awaitTermination()
    return warehouse.read(LOADED_ROWS)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an out-of-order feed into the target and return the latest version of each sale.

    The message with the latest arrival time wins, regardless of processing order or sale date.
    The target is partitioned by day, so a batch rewrites only the partitions containing its ids.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS, grain="day")
    for stream_df in replay_shuffled(read_input(spark, data_dir, ROW_FEED), ROW_FEED):
        rows.upsert_rows(stream_df, warehouse).awaitTermination()
    return warehouse.read(LOADED_ROWS)


def stream_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new sales into the raw sales table and return them with their surrogate keys.

    The keys match a single batch run of `assign_sale_keys`, and restarts never create duplicates.
    """
    warehouse = copy_inputs(spark, data_dir, RAW_SALES)
    initial_snapshot = warehouse.snapshot()
    for stream_df in replay_deliveries(
        read_input(spark, data_dir, NEW_SALES), NEW_SALES
    ):
        rows.number_sales(stream_df, warehouse).awaitTermination()
    return written_rows(initial_snapshot, warehouse.snapshot(), RAW_SALES)


def stream_validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming sales to staging or quarantine and return totals per delivery and outcome.

    The outcome is 'staged', or the first of 'no_date', 'no_customer' and 'unknown_customer' that
    applies. Totals come from the two output tables, which together contain each sale exactly once.
    """
    new_sales_df, customers_df = read_inputs(spark, data_dir, NEW_SALES, RAW_CUSTOMERS)
    warehouse = Warehouse.scratch(spark)
    for stream_df in replay_shuffled(new_sales_df, NEW_SALES):
        rows.validate_sales(stream_df, customers_df, warehouse).awaitTermination()
    snapshot = warehouse.snapshot()
    staged_df = snapshot.read(STAGED_SALES).withColumn("outcome", lit("staged"))
    rejected_df = snapshot.read(REJECTED_SALES).withColumn("monto", sale_amount())
    return (
        staged_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(day_of("recibido_en").alias("delivery"), "outcome")
        .agg(
            count("*").alias("cantidad_ventas"), money_sum("monto").alias("total_monto")
        )
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries of new sales into daily totals, with one day of allowed lateness.

    This is the streaming equivalent of the incremental refresh. Lateness is measured from the
    latest sale date in previous deliveries.
    """
    warehouse = Warehouse.scratch(spark)
    for stream_df in replay_deliveries(
        read_input(spark, data_dir, NEW_SALES), NEW_SALES
    ):
        totals.keep_daily_totals(stream_df, warehouse).awaitTermination()
    return warehouse.read(DAILY_TOTALS).drop("last_loaded_at")


def stream_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales into revenue, sale count and average sale per customer and month.

    Late sales are never dropped. Each batch writes only the customer-month rows that it changes.
    """
    warehouse = Warehouse.scratch(spark)
    for stream_df in replay_by_key(read_input(spark, data_dir, RAW_SALES), RAW_SALES):
        totals.keep_monthly_sales(stream_df, warehouse).awaitTermination()
    return read_current_rows(warehouse.snapshot(), MONTHLY_SALES)


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales into the top-customers mart; return it as last published.

    The mart is published after every batch. Its window moves with the latest sale seen, and in the
    end it equals `top_customers`.
    """
    sales_df, customers_df = read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    warehouse = Warehouse.scratch(spark)
    for stream_df in replay_by_key(sales_df, RAW_SALES):
        totals.keep_top_customers(stream_df, customers_df, warehouse).awaitTermination()
    return warehouse.read(TOP_CUSTOMERS).orderBy("ranking_top", "cliente_id")


def stream_feed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into hourly counts of distinct, incomplete and late messages.

    A missing hour means that no messages arrived. A message is late if its sale date precedes its
    arrival date. Every message is counted, regardless of file processing order.
    """
    warehouse = Warehouse.scratch(spark)
    for stream_df in replay_shuffled(read_input(spark, data_dir, ROW_FEED), ROW_FEED):
        traffic.keep_feed_traffic(stream_df, warehouse).awaitTermination()
    return traffic.hourly_traffic(warehouse.snapshot())

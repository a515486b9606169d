"""Setup and merge jobs that run on scratch copies of the tables in an input directory."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.exchange.till_lines import parse_sales_permissive
from tillhouse.functions.money import money_sum
from tillhouse.models.views import VIEWS
from tillhouse.operators.merge import first_per_key
from tillhouse.operators.reports import with_labels, union_all
from tillhouse.plans import (
    merges,
    model_build,
    monthly_refresh,
    nightly,
    setup,
    validation,
)
from tillhouse.plans.changes import classify_changes, with_inserted_flag, written_rows
from tillhouse.plans.revisions import read_current_rows
from tillhouse.plans.text_lengths import insert_with_length_checks
from tillhouse.session import new_session
from tillhouse.sources.inputs import create_literal_df, read_input, read_inputs
from tillhouse.sources.scratch import create_scratch_database
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMERS_WITHOUT_ID,
    LOADED_ROWS,
    MONTHLY_METRICS,
    NEW_SALES,
    INCOMING_CUSTOMERS,
    INCOMING_SALES,
    OVERLONG_CUSTOMERS,
    OVERLONG_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    SALE_LINES,
    SALES_WITHOUT_ID,
    STAGED_SALES,
)


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on a warehouse containing only `LOADED_ROWS` and report each run's results.

    Returns one row per run and table. The first run creates five tables and seeds the two raw ones.
    The second is a no-op: setup is idempotent, so it can run before every job.
    """
    warehouse = setup.copy_inputs(spark, data_dir, LOADED_ROWS)
    seeds = {
        table: read_input(spark, data_dir, table)
        for table in (RAW_CUSTOMERS, RAW_SALES)
    }
    report = []
    for run_no in (1, 2):
        created_tables = setup.ensure_tables(warehouse, seeds=seeds)
        snapshot = warehouse.snapshot()
        for table in setup.CORE_TABLES:
            row_count = snapshot.read(table).agg(count("*").alias("row_count"))
            labels = {
                "run_no": run_no,
                "table_name": table.name,
                "created": table in created_tables,
            }
            report.append(with_labels(row_count, **labels))
    return union_all(report)


def build_sales_models(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the raw tables, merge incoming records, publish the views and return the mart.

    The views are `stg_ventas`, `stg_clientes`, `int_ingresos_mensuales_v1` and `_v2`, and
    `mart_top_clientes`, which is returned. They are created in `database` (a scratch database by
    default) and also registered as temporary views in this session.
    """
    database = database or create_scratch_database(spark)
    tables = (RAW_CUSTOMERS, RAW_SALES, INCOMING_CUSTOMERS, INCOMING_SALES)
    inputs = read_inputs(spark, data_dir, *tables)
    mart = model_build.build_models(Warehouse.scratch(spark), *inputs, database)
    for name in VIEWS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {database}.{name}"
        )
    return mart


def lasting_model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views once and read their totals from new sessions before and after a merge.

    The publisher, the readers and the merge job use separate sessions that share only the catalog
    and the warehouse directory. The second reader still sees the merged rows.
    """
    database = create_scratch_database(spark)
    publish_session = new_session(spark)
    merge_session = new_session(spark)
    warehouse = setup.copy_inputs(spark, data_dir, RAW_CUSTOMERS, RAW_SALES)
    model_build.publish_views(Warehouse(publish_session, warehouse.root), database)

    def collect_view_totals(read_no: int) -> list[tuple]:
        totals = model_build.view_totals(new_session(spark), database)
        return [(read_no, *row) for row in totals.collect()]

    before = collect_view_totals(1)
    incoming = read_inputs(merge_session, data_dir, INCOMING_CUSTOMERS, INCOMING_SALES)
    model_build.merge_customers_and_sales(
        Warehouse(merge_session, warehouse.root), *incoming
    )
    schema = (
        "read_no int, view_name string, row_count bigint, total_monto decimal(38,2)"
    )
    return create_literal_df(spark, before + collect_view_totals(2), schema)


def warehouse_job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job and return the stored daily totals, monthly revenue and mart.

    New customers, corrections and new sales are loaded into the raw tables and propagated
    incrementally to the three layers. The layers are published together, and only if consistent.
    """
    warehouse = Warehouse.scratch(spark, grain="day")
    nightly.initialize_tables(
        warehouse, *read_inputs(spark, data_dir, RAW_CUSTOMERS, RAW_SALES)
    )
    feeds = read_inputs(spark, data_dir, INCOMING_CUSTOMERS, INCOMING_SALES, NEW_SALES)
    nightly.run_nightly_job(warehouse, *feeds, night_no=1)
    return nightly.read_layers(warehouse.snapshot())


def enforce_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert three feeds into the raw tables with length checks and report every attempt.

    New ids are deduplicated to their first message or lowest-numbered till line. A length violation
    rejects the entire feed, which is then retried with the invalid rows quarantined.
    """
    warehouse = setup.copy_inputs(spark, data_dir, RAW_CUSTOMERS, RAW_SALES)
    customers, sales = read_inputs(spark, data_dir, INCOMING_CUSTOMERS, INCOMING_SALES)
    lines = read_input(spark, data_dir, SALE_LINES)
    feeds = {
        INCOMING_CUSTOMERS.name: (
            customers,
            "envio_id",
            RAW_CUSTOMERS,
            OVERLONG_CUSTOMERS,
        ),
        INCOMING_SALES.name: (sales, "envio_id", RAW_SALES, OVERLONG_SALES),
        SALE_LINES.name: (
            parse_sales_permissive(lines),
            "linea",
            RAW_SALES,
            OVERLONG_SALES,
        ),
    }
    report = []
    for feed_name, (df, order_column, table, quarantine) in feeds.items():
        deduplicated = first_per_key(df.dropna(subset="id"), ["id"], [order_column])
        attempts = insert_with_length_checks(warehouse, deduplicated, table, quarantine)
        for attempt_no, attempt in enumerate(attempts, start=1):
            report.append(
                (
                    feed_name,
                    attempt_no,
                    *astuple(attempt),
                    warehouse.read(table).count(),
                )
            )
    return create_literal_df(
        spark,
        report,
        "feed string, attempt int, offered bigint, too_long bigint, committed boolean,"
        " target_rows bigint",
    )


def merge_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming customers with new ids and return the table with inserted rows flagged.

    The first message for each new id is inserted. Existing customers are never updated, and records
    without an id are quarantined.
    """
    warehouse = setup.copy_inputs(spark, data_dir, RAW_CUSTOMERS)
    before = warehouse.snapshot()
    incoming = read_input(spark, data_dir, INCOMING_CUSTOMERS)
    merges.merge_incoming(warehouse, incoming, RAW_CUSTOMERS, CUSTOMERS_WITHOUT_ID)
    return with_inserted_flag(before, warehouse.snapshot(), RAW_CUSTOMERS)


def merge_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming sales with new ids and return the table with inserted rows flagged.

    Follows the same rules as `merge_new_customers`. Late and undated sales are inserted too, and
    existing ids are matched regardless of date.
    """
    warehouse = setup.copy_inputs(spark, data_dir, RAW_SALES)
    before = warehouse.snapshot()
    incoming = read_input(spark, data_dir, INCOMING_SALES)
    merges.merge_incoming(warehouse, incoming, RAW_SALES, SALES_WITHOUT_ID)
    return with_inserted_flag(before, warehouse.snapshot(), RAW_SALES)


def assign_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sales with sequential ids and return the written rows.

    Ids continue from the current maximum, in arrival order. Identical rows count as separate sales.
    """
    warehouse = setup.copy_inputs(spark, data_dir, RAW_SALES)
    before = warehouse.snapshot()
    with warehouse.change() as change:
        merges.append_with_new_keys(change, read_input(spark, data_dir, NEW_SALES))
    return written_rows(before, warehouse.snapshot(), RAW_SALES)


def monthly_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly metrics, apply new sales incrementally and report how each row changed.

    The result equals `monthly_revenue_metrics` over historical and new sales, without rereading the
    history. `change` is 'inserted', 'updated' or 'kept'. A late-arriving sale also updates the
    running totals of the customer's later months.
    """
    history, new_sales = read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    warehouse = Warehouse.scratch(spark)
    monthly_refresh.add_to_monthly_metrics(warehouse, history, batch_no=0)
    before = read_current_rows(warehouse.snapshot(), MONTHLY_METRICS)
    monthly_refresh.add_to_monthly_metrics(warehouse, new_sales, batch_no=1)
    after = read_current_rows(warehouse.snapshot(), MONTHLY_METRICS)
    return classify_changes(after, before, MONTHLY_METRICS.key).withColumnRenamed(
        "action", "change"
    )


def monthly_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected sales, then refresh and return the monthly metrics.

    A correction can move a sale from one customer-month to another. Only the delta is applied, and
    months with no remaining sales are deleted. The result equals `monthly_revenue_metrics` over the
    corrected sales.
    """
    warehouse = setup.copy_inputs(spark, data_dir, RAW_SALES, grain="day")
    monthly_refresh.refresh_changed(warehouse)
    incoming = read_input(spark, data_dir, INCOMING_SALES)
    with warehouse.change() as change:
        batch = merges.prepare_incoming_batch(
            change, incoming, RAW_SALES, SALES_WITHOUT_ID, latest=True
        )
        merges.upsert(change, batch)
    monthly_refresh.refresh_changed(warehouse)
    return read_current_rows(warehouse.snapshot(), MONTHLY_METRICS)


def release_quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage quarantined sales of late-arriving customers and aggregate them by customer.

    New sales are validated first, which quarantines those with unknown customers. They are released
    once their customers are merged. `held_since` is the customer's earliest released arrival time.
    """
    new_sales, incoming_customers = read_inputs(
        spark, data_dir, NEW_SALES, INCOMING_CUSTOMERS
    )
    warehouse = setup.copy_inputs(spark, data_dir, RAW_CUSTOMERS)
    with warehouse.change() as change:
        validation.route_sales(change, new_sales)
    merges.merge_incoming(
        warehouse, incoming_customers, RAW_CUSTOMERS, CUSTOMERS_WITHOUT_ID
    )
    before = warehouse.snapshot()
    validation.reprocess_quarantined_sales(warehouse)
    released = written_rows(before, warehouse.snapshot(), STAGED_SALES)
    return released.groupBy("cliente_id").agg(
        count("*").alias("cantidad_ventas"),
        money_sum("monto").alias("total_monto"),
        F.min("recibido_en").alias("held_since"),
    )

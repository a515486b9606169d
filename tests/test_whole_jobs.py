"""Tests for multi-table jobs: views, the daily and nightly jobs, length checks and the run log."""

from dataclasses import replace
from importlib.resources import files

import pytest

from tests.shop import CUSTOMERS, SALES
from tests.support import (
    assert_rows,
    day,
    make_df,
    collect_rows,
    parse_timestamp,
    run_sql,
    make_sale,
    overwrite_table,
)
from tillhouse.errors import CheckFailed, ConstraintViolationError
from tillhouse.models import queries as models
from tillhouse.plans import drills, nightly
from tillhouse.plans.daily_refresh import run_daily_job
from tillhouse.plans.model_build import publish_views, view_totals
from tillhouse.plans.row_queries import load_metrics
from tillhouse.plans.setup import copy_inputs
from tillhouse.plans.text_lengths import InsertAttempt, insert_with_length_checks
from tillhouse.sources.scratch import create_scratch_database
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DAILY_TOTALS,
    MONTHLY_METRICS,
    NEW_SALES,
    INCOMING_CUSTOMERS,
    INCOMING_SALES,
    OVERLONG_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    SALES_WITHOUT_ID,
    TOP_CUSTOMERS,
)

ARRIVAL_TIME = parse_timestamp("2024-02-21 10:00")


@pytest.mark.parametrize("inputs", ["odd_inputs", "empty_inputs"])
def test_each_view_matches_its_model(request, spark, inputs):
    data_dir = request.getfixturevalue(inputs)
    database = create_scratch_database(spark)
    publish_views(copy_inputs(spark, data_dir, RAW_CUSTOMERS, RAW_SALES), database)
    for view_name, model in {
        "stg_ventas": models.stg_sales,
        "stg_clientes": models.stg_customers,
        "int_ingresos_mensuales_v1": models.monthly_revenue,
        "int_ingresos_mensuales_v2": models.monthly_revenue_metrics,
        "mart_top_clientes": models.top_customers,
    }.items():
        view_df = spark.table(f"{database}.{view_name}")
        expected_df = model(spark, data_dir)
        assert view_df.dtypes == expected_df.dtypes
        assert_rows(view_df, collect_rows(expected_df))


def test_views_reflect_writes_across_sessions(spark, warehouse):
    overwrite_table(warehouse, RAW_CUSTOMERS, CUSTOMERS[:1])
    overwrite_table(warehouse, RAW_SALES, SALES[:1])
    publish_views(Warehouse(spark.newSession(), warehouse.root))
    assert [row[1] for row in collect_rows(view_totals(spark))] == [1] * 5

    writer_warehouse = Warehouse(spark.newSession(), warehouse.root)
    overwrite_table(writer_warehouse, RAW_CUSTOMERS, CUSTOMERS)
    overwrite_table(writer_warehouse, RAW_SALES, SALES)
    for reader_session in (spark, spark.newSession()):
        actual = [row[1:] for row in collect_rows(view_totals(reader_session))]
        assert actual == [(3, 310), (2, None), (2, 310), (2, 310), (2, 310)]
    assert (
        spark.newSession().sql("SELECT nombre FROM mart_top_clientes").first()[0]
        == "Juan P."
    )


def test_daily_job_rerun_after_failure_does_not_duplicate_sales(spark, warehouse):
    history_df = make_df(spark, RAW_SALES, SALES)
    run_daily_job(warehouse, history_df, make_df(spark, NEW_SALES, []), batch_no=1)
    incoming_df = make_df(
        spark, NEW_SALES, [(ARRIVAL_TIME, *make_sale(None, "2024-02-21")[1:])] * 2
    )
    with drills.stop_after_writing(warehouse, DAILY_TOTALS) as failing_warehouse:
        run_daily_job(failing_warehouse, history_df, incoming_df, batch_no=2)
    assert (
        warehouse.read(RAW_SALES).count(),
        warehouse.read(DAILY_TOTALS).count(),
    ) == (5, 3)
    run_daily_job(warehouse, history_df, incoming_df, batch_no=2)
    assert (
        warehouse.read(RAW_SALES).count(),
        warehouse.read(DAILY_TOTALS).count(),
    ) == (5, 4)


@pytest.fixture
def feeds(spark, warehouse):
    """Seed the warehouse and return the nightly job's input feeds.

    They contain a new customer, an update that moves a sale to January, a sale without an ID
    and two identical new sales.
    """
    history_dfs = make_df(spark, RAW_CUSTOMERS, CUSTOMERS), make_df(
        spark, RAW_SALES, SALES
    )
    nightly.initialize_tables(warehouse, *history_dfs)
    new_sale = (ARRIVAL_TIME, *make_sale(None, "2024-05-01", "30.00", customer=3)[1:])
    incoming_sales = [
        (1, *make_sale(1001, "2024-01-31", "7.00")),
        (2, *make_sale(None, None)),
    ]
    return (
        make_df(spark, INCOMING_CUSTOMERS, [(1, 3, "eva", None, None)]),
        make_df(spark, INCOMING_SALES, incoming_sales),
        make_df(spark, NEW_SALES, [new_sale] * 2),
    )


def test_nightly_job_is_atomic_and_idempotent(warehouse, feeds):
    version = warehouse.snapshot().version
    with drills.stop_after_writing(warehouse, TOP_CUSTOMERS) as failing_warehouse:
        nightly.run_nightly_job(failing_warehouse, *feeds, night_no=1)
    assert warehouse.snapshot().version == version

    assert [
        nightly.run_nightly_job(warehouse, *feeds, night_no=1) for _ in range(2)
    ] == [True, False]
    assert (
        warehouse.read(RAW_SALES).count(),
        warehouse.read(SALES_WITHOUT_ID).count(),
    ) == (5, 1)
    daily_totals = {
        "2024-01-31": 7,
        "2024-02-15": 60,
        "2024-02-20": 200,
        "2024-05-01": 60,
    }
    monthly_totals = [
        (1, "2024-01", 7),
        (1, "2024-02", 60),
        (2, "2024-02", 200),
        (3, "2024-05", 60),
    ]
    expected = [
        ("daily", None, day(sale_date), total, None)
        for sale_date, total in daily_totals.items()
    ]
    expected += [
        ("monthly", customer_id, day(f"{month}-01"), total, None)
        for customer_id, month, total in monthly_totals
    ]
    expected += [
        ("mart", customer_id, day("2024-05-01"), 60, 2) for customer_id in (1, 3)
    ]
    expected += [("mart", 2, day("2024-05-01"), 200, 1)]
    assert_rows(nightly.read_layers(warehouse.snapshot()), expected)


def test_nightly_job_does_not_commit_inconsistent_layers(warehouse, feeds):
    with warehouse.change() as txn:
        txn.replace(MONTHLY_METRICS, txn.read(MONTHLY_METRICS).where("cliente_id = 1"))
    version = warehouse.snapshot().version
    with pytest.raises(CheckFailed, match="2024-02-01"):
        nightly.run_nightly_job(warehouse, *feeds, night_no=1)
    assert warehouse.snapshot().version == version


def test_length_constraint_is_enforced_only_when_enabled(warehouse):
    valid_sale = make_sale(1, None, product="😀" * 100)
    overlong_sale = make_sale(2, None, product="x" * 100 + " ")
    with pytest.raises(ConstraintViolationError, match=r"producto too long \(1\)"):
        overwrite_table(
            warehouse,
            replace(RAW_SALES, enforce_lengths=True),
            [valid_sale, overlong_sale],
        )
    assert warehouse.snapshot().version == 0
    overwrite_table(warehouse, RAW_SALES, [valid_sale, overlong_sale])
    assert_rows(warehouse.read(RAW_SALES), [valid_sale, overlong_sale])


def test_overlong_rows_are_quarantined_once_without_truncation(spark, warehouse):
    valid_sale = make_sale(1, None, product=None)
    overlong_sale = make_sale(2, None, product="x" * 101)
    incoming_df = make_df(spark, RAW_SALES, [valid_sale, overlong_sale])
    for expected_inserts in (1, 0):
        attempts = list(
            insert_with_length_checks(warehouse, incoming_df, RAW_SALES, OVERLONG_SALES)
        )
        assert attempts == [
            InsertAttempt(expected_inserts + 1, 1, committed=False),
            InsertAttempt(expected_inserts, 0, committed=True),
        ]
        assert_rows(warehouse.read(RAW_SALES), [valid_sale])
        assert_rows(
            warehouse.read(OVERLONG_SALES), [(*overlong_sale, "producto too long")]
        )


@pytest.mark.parametrize("inputs", ["small_inputs", "odd_inputs", "empty_inputs"])
def test_run_log_persists_row_counts_and_duration(request, spark, inputs):
    data_dir = request.getfixturevalue(inputs)
    reference_sql = (
        files("tillhouse.plans") / "sql" / "rows_read_and_written.sql"
    ).read_text()
    run_log_df = load_metrics(spark, data_dir)
    assert_rows(
        run_log_df.where("seconds > 0").drop("seconds"),
        collect_rows(run_sql(data_dir, reference_sql)),
    )
    assert all("etl_ejecuciones" in file for file in run_log_df.inputFiles())

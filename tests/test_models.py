"""Test the staging, intermediate and mart models, and the job that publishes them."""

import pytest
from pyspark.errors import PySparkException

from tests.shop import CUSTOMERS, SALES
from tests.support import (
    assert_rows,
    day,
    make_df,
    collect_rows,
    parse_decimal,
    make_sale,
)
from tillhouse.models.marts import top_customers
from tillhouse.models.monthly import monthly_metrics, monthly_revenue
from tillhouse.models.staging import staged_customers, staged_sales
from tillhouse.plans.merges import merge_incoming
from tillhouse.plans.model_build import build_models
from tillhouse.tables import (
    INCOMING_CUSTOMERS,
    INCOMING_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    SALES_WITHOUT_ID,
)


def run_top_customers(spark, sales, customers=CUSTOMERS):
    raw_tables = make_df(spark, RAW_SALES, sales), make_df(
        spark, RAW_CUSTOMERS, customers
    )
    return collect_rows(top_customers(*raw_tables))


def test_customers_are_normalized(spark):
    assert_rows(
        staged_customers(make_df(spark, RAW_CUSTOMERS, CUSTOMERS)),
        [
            (1, "Ana", day("2024-01-10"), "web"),
            (2, "Juan P.", day("2024-01-11"), "referido"),
        ],
    )


def test_staging_converts_zero_quantity_to_null_and_keeps_row(spark):
    sales = [
        make_sale(1, None, "10.00", 0),
        make_sale(2, None, None, 2),
        make_sale(3, None, "10.00", -1),
    ]
    staged_df = staged_sales(make_df(spark, RAW_SALES, sales)).select(
        "cantidad", "monto"
    )
    assert_rows(staged_df, [(None, 0), (2, 0), (-1, -10)])


@pytest.mark.parametrize("model", [lambda df: df, monthly_revenue, monthly_metrics])
def test_amount_overflow_in_staging_fails_job(spark, model):
    overflow_df = make_df(
        spark, RAW_SALES, [make_sale(1, "2024-01-01", "9999999999.99", 101)]
    )
    with pytest.raises(PySparkException, match="does not fit"):
        model(staged_sales(overflow_df)).collect()


def test_monthly_metrics(spark):
    sales = [
        *SALES,
        make_sale(1, None, "7.00", customer=2),
        make_sale(2, "2024-05-09", "0.03", customer=2),
    ]
    sales.append(make_sale(3, "2024-05-31 23:59:59", "0.02", customer=2))
    assert_rows(
        monthly_metrics(staged_sales(make_df(spark, RAW_SALES, sales))),
        [
            (1, day("2024-02-01"), 110, 2, 55, 110),
            (2, None, 7, 1, 7, 7),
            (2, day("2024-02-01"), 200, 1, 200, 207),
            (
                2,
                day("2024-05-01"),
                parse_decimal("0.05"),
                2,
                parse_decimal("0.03"),
                parse_decimal("207.05"),
            ),
        ],
    )


def test_mart_sorts_customers_by_revenue_descending(spark):
    assert run_top_customers(spark, SALES) == [
        (2, "Juan P.", 200, 1),
        (1, "Ana", 110, 2),
    ]


def test_mart_window_spans_91_dates(spark):
    boundary_sales = [
        make_sale(1, "2023-11-22 00:00", "1.00"),
        make_sale(2, "2023-11-21 23:59:59", "500.00"),
    ]
    assert run_top_customers(spark, SALES + boundary_sales) == [
        (2, "Juan P.", 200, 1),
        (1, "Ana", 111, 2),
    ]


def test_orphan_sale_shifts_window_but_is_not_ranked(spark):
    customers = [(customer_id, None, None, None) for customer_id in range(1, 14)]
    tied_sales = [
        make_sale(customer_id, "2024-06-01", customer=customer_id)
        for customer_id in range(1, 13)
    ]
    out_of_window_sale = make_sale(20, "2024-03-15", "9.00", customer=13)
    orphan_sale = make_sale(21, "2024-07-01", "9.00", customer=99)
    lowest_ten_ids = [(customer_id, "", 1, 1) for customer_id in range(1, 11)]
    assert (
        run_top_customers(
            spark, [*tied_sales, out_of_window_sale, orphan_sale], customers
        )
        == lowest_ten_ids
    )


def test_model_job_is_idempotent_and_views_reflect_table_updates(spark, warehouse):
    messages = [
        (1, *make_sale(1004, "2024-02-20", "100.00")),
        (2, *make_sale(None, "2024-02-20")),
    ]
    inputs = [
        make_df(spark, RAW_CUSTOMERS, CUSTOMERS),
        make_df(spark, RAW_SALES, SALES),
        make_df(spark, INCOMING_CUSTOMERS, [(1, 1, "another name", None, None)]),
        make_df(spark, INCOMING_SALES, messages),
    ]
    assert collect_rows(build_models(warehouse, *inputs))[0] == (1, "Ana", 210, 1)
    version = warehouse.snapshot().version
    build_models(warehouse, *inputs)
    assert warehouse.snapshot().version == version
    assert_rows(warehouse.read(SALES_WITHOUT_ID), messages[1:])

    next_batch_df = make_df(
        spark,
        INCOMING_SALES,
        [(3, *make_sale(1005, "2024-03-01", "20.00", customer=2))],
    )
    merge_incoming(warehouse, next_batch_df, RAW_SALES, SALES_WITHOUT_ID)
    assert collect_rows(spark.sql("SELECT * FROM mart_top_clientes"))[0] == (
        2,
        "Juan P.",
        220,
        1,
    )
    assert (spark.table("stg_ventas").count(), spark.table("stg_clientes").count()) == (
        5,
        2,
    )
    v1_df, v2_df = (
        spark.table(f"int_ingresos_mensuales_v{number}") for number in (1, 2)
    )
    assert v2_df.columns[:3] == v1_df.columns
    assert_rows(v2_df.select(v1_df.columns), collect_rows(v1_df))

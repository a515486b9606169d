"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.support import day
from tillhouse.catalog import discover_queries
from tillhouse.models.daily import daily_totals
from tillhouse.sources.inputs import read_input
from tillhouse.sources.load_source import read_source
from tillhouse.tables import RAW_SALES


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(wide_spark, small_inputs, explain):
    return lambda name: explain(discover_queries()[name](wide_spark, small_inputs))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("stg_sales", 0),
        ("stg_customers", 0),
        ("customer_name_words", 0),
        ("daily_sales", 1),
        ("monthly_revenue", 1),
        ("monthly_revenue_metrics", 2),
        ("customer_trailing_revenue", 2),
        ("check_columns", 1),
        ("check_load_summary", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, expected):
    assert count_shuffles(plan_of(name)) == expected


def test_monthly_revenue_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of("monthly_revenue"))
    assert "producto" not in read_schema and "<id:" not in read_schema


@pytest.mark.parametrize(
    "name",
    [
        "top_customers",
        "channel_revenue_totals",
        "signup_cohort_revenue",
        "check_orphan_sales",
    ],
)
def test_customer_joins_do_not_force_broadcast(plan_of, name):
    assert not re.search("Broadcast|Cartesian", plan_of(name))


def test_incremental_refresh_pushes_down_start_date_filter(
    spark, warehouse, small_inputs, explain
):
    sales_df = read_input(spark, small_inputs, RAW_SALES)
    recent_df = read_source(
        warehouse.snapshot(), sales_df, "fecha_venta", day("2025-09-13")
    )
    assert "GreaterThanOrEqual(fecha_venta,2025-09-13T00:00)" in explain(
        daily_totals(recent_df)
    )

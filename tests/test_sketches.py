"""Test sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, date_from_unix_date, when

from tests.support import collect_rows, run_sql
from tillhouse.analytics import queries, sketches

EXACT_MONTHLY_BUYERS_SQL = """
SELECT producto_id, date_trunc('month', fecha)::DATE, count(*), count(DISTINCT cliente_id)
FROM ventas_crudas GROUP BY ALL
"""
EXACT_TRAILING_BUYERS_SQL = """
WITH sales AS (
    SELECT fecha_venta::DATE AS fecha, cliente_id FROM raw_ventas
    WHERE fecha_venta IS NOT NULL AND cliente_id IS NOT NULL
)
SELECT fecha, count(*), count(DISTINCT cliente_id),
       (SELECT count(DISTINCT cliente_id) FROM sales AS other
        WHERE other.fecha BETWEEN sales.fecha - 90 AND sales.fecha)
FROM sales GROUP BY fecha
"""
SORTED_AMOUNTS_SQL = """
SELECT date_trunc('month', fecha_venta)::DATE,
       list_sort(list(coalesce(cantidad * precio_unitario, 0)))
FROM raw_ventas GROUP BY ALL
"""
SALES_PER_CUSTOMER_SQL = """
SELECT cliente_id, count(*) FROM raw_ventas WHERE cliente_id IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["medium_inputs", "odd_inputs", "empty_inputs"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact, exact_columns):
    """Assert the first `exact_columns` columns are equal and the rest are within 5% or 2."""
    estimated, exact = sorted(collect_rows(estimated)), sorted(collect_rows(exact))
    assert [row[:exact_columns] for row in estimated] == [
        row[:exact_columns] for row in exact
    ]
    for estimate, expected in zip(estimated, exact, strict=True):
        assert estimate[exact_columns:] == pytest.approx(
            expected[exact_columns:], rel=0.05, abs=2
        )


def test_monthly_buyers(spark, data_dir):
    exact = run_sql(data_dir, EXACT_MONTHLY_BUYERS_SQL)
    assert_close(queries.approx_monthly_buyers(spark, data_dir), exact, exact_columns=3)


def test_trailing_buyers(spark, data_dir):
    exact = run_sql(data_dir, EXACT_TRAILING_BUYERS_SQL)
    assert_close(
        queries.approx_trailing_buyers(spark, data_dir), exact, exact_columns=2
    )


def test_trailing_window_length_is_exact_across_block_boundaries(spark):
    one_buyer_per_day_df = spark.range(-20, 20).select(
        col("id").alias("cliente_id"),
        date_from_unix_date(col("id").cast("int")).alias("at"),
    )
    daily_sketches_df = sketches.daily_buyer_sketches(
        one_buyer_per_day_df.withColumnRenamed("at", "fecha_venta")
    )
    windows = sorted(collect_rows(sketches.trailing_buyers(daily_sketches_df, days=6)))
    assert [row[3] for row in windows] == [
        min(day_number, 7) for day_number in range(1, 41)
    ]


def test_ticket_quantiles(spark, data_dir):
    amounts_by_month = dict(collect_rows(run_sql(data_dir, SORTED_AMOUNTS_SQL)))
    result = collect_rows(queries.approx_ticket_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (month, len(amounts)) for month, amounts in amounts_by_month.items()
    }
    for month, sale_count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts_by_month[month]
            assert (
                bisect_left(amounts_by_month[month], estimate)
                <= (quantile + 0.002) * sale_count
            )
            assert (
                bisect_right(amounts_by_month[month], estimate)
                >= (quantile - 0.002) * sale_count
            )


def test_frequent_customers(spark, data_dir):
    counts = dict(collect_rows(run_sql(data_dir, SALES_PER_CUSTOMER_SQL)))
    total = sum(counts.values())
    result = collect_rows(queries.approx_frequent_customers(spark, data_dir))
    heavy_hitters = {
        customer for customer, count in counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters <= {row[0] for row in result}
    for customer, estimate, reported_total in result:
        assert reported_total == total
        assert counts[customer] >= 0.004 * total
        assert abs(estimate - counts[customer]) <= 0.001 * total


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    customer_id = (
        when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 341, -3)
        .otherwise(col("id"))
    )
    sales_df = spark.range(300_000, numPartitions=5).select(
        customer_id.alias("cliente_id")
    )
    estimated_counts = {
        row[0]: row[1] for row in collect_rows(sketches.frequent_customers(sales_df))
    }
    assert estimated_counts == pytest.approx({-1: 99_900, -2: 1_500}, abs=300)

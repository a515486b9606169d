"""Test the ML models against holdout data, simple baselines and edge-case inputs."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest

from tests.support import (
    assert_rows,
    make_df,
    collect_rows,
    run_sql,
    make_sale,
    make_sale_row,
)
from tillhouse.learning import queries
from tillhouse.learning.forecast import forecast_sales
from tillhouse.learning.prices import estimate_missing_prices
from tillhouse.learning.repeat_purchase import predict_repeat_purchase
from tillhouse.learning.segments import customer_segments
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.tables import RAW_CUSTOMERS, RAW_SALES, SOURCE_ROWS

CUTOFF = date(2025, 8, 14)

ACTUAL_AND_BASELINE_SQL = """
SELECT producto_id, day::DATE, count(*) FILTER (fecha = day),
       count(*) FILTER (fecha BETWEEN '2025-07-18' AND '2025-08-14') / 28
FROM ventas_crudas, generate_series(DATE '2025-08-15', DATE '2025-09-11', INTERVAL 1 DAY) AS t (day)
GROUP BY ALL HAVING min(fecha) <= '2025-08-14'
"""
RECENCY_AND_REPURCHASE_SQL = """
WITH sales AS (
    SELECT cliente_id, max(fecha_venta::DATE) OVER () - 90 - fecha_venta::DATE AS age
    FROM raw_ventas
)
SELECT cliente_id, min(age) FILTER (age >= 0), min(age) < 0
FROM sales WHERE cliente_id IN (SELECT id FROM raw_clientes)
GROUP BY ALL HAVING max(age) >= 0
"""
CUSTOMER_RFM_SQL = """
SELECT cliente_id, (SELECT max(fecha_venta)::DATE FROM raw_ventas) - max(fecha_venta)::DATE,
       count(*), sum(coalesce(cantidad * precio_unitario, 0))
FROM raw_ventas WHERE fecha_venta IS NOT NULL AND cliente_id IN (SELECT id FROM raw_clientes)
GROUP BY cliente_id
"""
CLEANED_PRICES_SQL = """
SELECT id, lower(trim(producto, ' ')), fecha_venta::DATE, precio_unitario FROM raw_ventas
"""


@pytest.fixture(params=["small_inputs", "medium_inputs", "odd_inputs", "empty_inputs"])
def inputs(request):
    """Return an input directory and whether its data has learnable patterns."""
    is_realistic = request.param in ("small_inputs", "medium_inputs")
    return request.getfixturevalue(request.param), is_realistic


def roc_auc(scores, labels):
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(differences).mean() + 1) / 2


def within_cluster_sum_of_squares(points, groups):
    return sum(
        ((points[group] - points[group].mean(axis=0)) ** 2).sum() for group in groups
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, inputs):
    data_dir, is_realistic = inputs
    result = queries.forecast_daily_sales(spark, data_dir).toArrow()
    assert_rows(
        result.drop("forecast_ventas"),
        collect_rows(run_sql(data_dir, ACTUAL_AND_BASELINE_SQL)),
    )
    actual, baseline, forecast = (column.to_numpy() for column in result.columns[2:])
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    if is_realistic:
        assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_does_not_leak_holdout_data(spark, small_inputs):
    sales_df = read_input(spark, small_inputs, SOURCE_ROWS)
    without_holdout_df = forecast_sales(
        sales_df.where(sales_df.fecha <= CUTOFF).repartition(3), CUTOFF
    )
    with_holdout_df = forecast_sales(sales_df, CUTOFF)
    assert_rows(
        without_holdout_df.drop("actual_ventas"),
        collect_rows(with_holdout_df.drop("actual_ventas")),
    )


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    days = [CUTOFF + timedelta(offset) for offset in range(-20, 29)]
    rows = [make_sale_row(0, str(day)) for day in days for _ in range(day.weekday())]
    for *_, actual, _, forecast in collect_rows(
        forecast_sales(make_df(spark, SOURCE_ROWS, rows), CUTOFF)
    ):
        assert forecast == pytest.approx(actual)


def test_forecast_is_robust_to_single_day_spike(spark, medium_inputs):
    sales_df = read_input(spark, medium_inputs, SOURCE_ROWS)
    spike_df = make_df(
        spark, SOURCE_ROWS, [make_sale_row(0, "2025-06-02")] * (sales_df.count() // 2)
    )
    baseline_total, total_with_spike = (
        sum(row[-1] for row in collect_rows(forecast_sales(history_df, CUTOFF)))
        for history_df in (sales_df, sales_df.union(spike_df))
    )
    assert total_with_spike == pytest.approx(baseline_total, rel=0.02)


def run_shop_forecast(spark, sales_by_age):
    rows = [
        make_sale_row(0, str(CUTOFF - timedelta(age)))
        for age, n in sales_by_age
        for _ in range(n)
    ]
    return [
        row[-1]
        for row in collect_rows(
            forecast_sales(make_df(spark, SOURCE_ROWS, rows), CUTOFF)
        )
    ]


def test_forecast_does_not_zero_fill_gap_after_placeholder_date(spark):
    history = [*((age, 9) for age in range(42)), ((CUTOFF - date(1900, 1, 1)).days, 1)]
    assert run_shop_forecast(spark, history) == pytest.approx([9] * 28)


def test_forecast_tracks_sustained_level_shift(spark):
    history = [(age, 50 if age < 28 else 5) for age in range(70)]
    assert run_shop_forecast(spark, history) == pytest.approx([50] * 28, rel=0.02)


def test_repeat_purchase_model_trains_on_short_history(spark, medium_inputs, caplog):
    sales_df, customers_df = read_inputs(spark, medium_inputs, RAW_SALES, RAW_CUSTOMERS)
    recent_df = sales_df.where("fecha_venta > DATE '2025-09-14' - 170")
    result = predict_repeat_purchase(recent_df, customers_df).toArrow()
    recency, labels, probability = (column.to_numpy() for column in result.columns[1:])
    assert "base rate" not in caplog.text
    assert len(set(probability)) > len(set(recency))
    assert ((probability - labels) ** 2).mean() < labels.var()
    assert roc_auc(probability, labels) >= roc_auc(-recency, labels) - 0.03


def test_single_class_training_data_uses_and_logs_smoothed_base_rate(spark, caplog):
    sales = [make_sale(n, "2024-01-01", customer=n) for n in (1, 2)] + [
        make_sale(3, "2025-01-01")
    ]
    customers_df = make_df(
        spark,
        RAW_CUSTOMERS,
        [(customer_id, None, None, None) for customer_id in (1, 2)],
    )
    result_df = predict_repeat_purchase(make_df(spark, RAW_SALES, sales), customers_df)
    assert_rows(result_df.drop("recency_days"), [(1, True, 0.25), (2, False, 0.25)])
    assert "base rate: 0 of 2" in caplog.text


def test_repeat_purchase_model_outperforms_constant_baseline(spark, inputs):
    data_dir, is_realistic = inputs
    result = queries.predict_repeat_purchase(spark, data_dir).toArrow()
    assert_rows(
        result.drop("probability"),
        collect_rows(run_sql(data_dir, RECENCY_AND_REPURCHASE_SQL)),
    )
    recency, labels, probability = (column.to_numpy() for column in result.columns[1:])
    assert np.all((probability >= 0) & (probability <= 1))
    if is_realistic:
        assert ((probability - labels) ** 2).mean() < labels.var()
        assert roc_auc(probability, labels) >= roc_auc(-recency, labels) - 0.03


def test_predictions_ignore_sales_after_cutoff(spark, small_inputs):
    sales_df, customers_df = read_inputs(spark, small_inputs, RAW_SALES, RAW_CUSTOMERS)
    post_cutoff_sales = [
        make_sale(-customer_id, "2025-09-01", customer=customer_id)
        for customer_id in range(1, 300)
    ]
    augmented_df = sales_df.union(make_df(spark, RAW_SALES, post_cutoff_sales))
    original_scores, augmented_scores = (
        dict(
            collect_rows(
                predict_repeat_purchase(df, customers_df).select(
                    "cliente_id", "probability"
                )
            )
        )
        for df in (sales_df, augmented_df)
    )
    assert augmented_scores == pytest.approx(original_scores)


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, inputs):
    data_dir, is_realistic = inputs
    result = queries.customer_segments(spark, data_dir).toArrow()
    assert_rows(
        result.drop("segment"), collect_rows(run_sql(data_dir, CUSTOMER_RFM_SQL))
    )
    rows = sorted(collect_rows(result), key=lambda row: (row[3], row[0]))
    assert {row[4] for row in rows} <= set(range(5))
    if is_realistic:
        log_rfm = np.log1p(
            np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0)
        )
        points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
        labels = np.array([row[4] for row in rows])
        segment_masks = [labels == segment_id for segment_id in range(5)]
        centroids = np.array([points[mask].mean(axis=0) for mask in segment_masks])
        nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
            axis=1
        )
        assert (nearest_centroid == labels).mean() >= 0.95
        quintiles = np.array_split(np.arange(len(rows)), 5)
        assert within_cluster_sum_of_squares(
            points, segment_masks
        ) <= 0.85 * within_cluster_sum_of_squares(points, quintiles)


@pytest.mark.parametrize(
    ("prices", "segments"), [("111", [0, 0, 0]), ("191", [0, 1, 0])]
)
def test_identical_customers_share_segment_in_small_dataset(spark, prices, segments):
    sales = [
        make_sale(n, "2025-01-01", price, customer=n) for n, price in enumerate(prices)
    ]
    customers_df = make_df(
        spark,
        RAW_CUSTOMERS,
        [(customer_id, None, None, None) for customer_id in range(3)],
    )
    result_df = customer_segments(make_df(spark, RAW_SALES, sales), customers_df)
    assert_rows(result_df.select("cliente_id", "segment"), enumerate(segments))


def test_estimated_prices_are_close_to_monthly_median(spark, inputs):
    data_dir, _ = inputs
    sales = collect_rows(run_sql(data_dir, CLEANED_PRICES_SQL))
    prices = defaultdict(list)
    for _, product, day, price in sales:
        if product and price and price > 0:
            prices[product, day and day.replace(day=1)].append(float(price))
    priced_products = {product for product, _ in prices}

    result = queries.estimate_missing_prices(spark, data_dir).toArrow()
    assert_rows(
        result.drop("estimated_price"), [row[:3] for row in sales if row[3] is None]
    )
    within_tolerance = []
    for _, product, day, estimate in collect_rows(result):
        assert estimate > 0 if product in priced_products else estimate is None
        if day and len(known_prices := prices[product, day.replace(day=1)]) >= 5:
            within_tolerance.append(
                abs(float(estimate) / median(known_prices) - 1) <= 0.1
            )
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_month_without_prices_is_imputed_from_other_product_trends(spark):
    price_history = [
        ("2025-01-05", "10.00"),
        ("2025-02-05", "10.00"),
        ("2025-03-05", "12.00"),
    ] * 5
    sales = [
        make_sale(0, sale_date, price)
        for sale_date, price in [*price_history, ("2025-03-06", "1200.00")]
    ]
    sales += [make_sale(0, "2025-01-09", "50.00", product="silla")]
    sales += [
        make_sale(1, "2025-03-09", None, product="Silla "),
        make_sale(2, "2025-03-09", None),
    ]
    estimates_df = estimate_missing_prices(make_df(spark, RAW_SALES, sales))
    assert_rows(estimates_df.select("id", "estimated_price"), [(1, 60), (2, 12)])

"""Forecast daily sales counts per product.

Per-product sales are too sparse to show weekly seasonality, so the forecast is top-down: shop-wide
sales are modeled as level times weekday seasonality, then allocated by each product's share of a
typical day. Observation weights decay exponentially with age. Level and seasonality are medians,
so they are robust to outliers, such as a day when a backlog was entered, but fully reflect a
sustained increase.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.sources.scratch import stage

HORIZON_DAYS = 28

# Half-lives in days, tuned by backtesting: the level drifts; seasonality and shares barely change.
LEVEL_HALF_LIFE = 28
WEEKDAY_HALF_LIFE = 182
SHARE_HALF_LIFE = 224

# Longer gaps between sales are treated as shop closures rather than days with zero sales.
MAX_SALES_GAP_DAYS = 28


def forecast_sales(
    sales_df: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the `horizon` days after `cutoff` using data up to and including that date.

    Each row also includes the actual count and a baseline: the mean of the last `horizon` days.
    """
    age = col("age")
    daily_counts_df = stage(
        sales_df.where(col("fecha") <= date_add(lit(cutoff), horizon))
        .groupBy("producto_id", datediff(lit(cutoff), "fecha").alias("age"))
        .agg(count("*").alias("sales"))
    )
    # One row per calendar day regardless of sales volume, so it is safe to broadcast and collect.
    daily_totals_df = (
        daily_counts_df.where(age >= 0)
        .groupBy("age")
        .agg(F.sum("sales").alias("day_sales"))
    )
    # Sum as decimals so the weights do not depend on row order.
    decayed_share = (
        F.pow(lit(0.5), age / SHARE_HALF_LIFE) * col("sales") / col("day_sales")
    )
    history_df = daily_counts_df.join(broadcast(daily_totals_df), "age")
    product_stats_df = history_df.groupBy("producto_id").agg(
        F.sum(decayed_share.cast("decimal(18,17)")).cast("double").alias("weight"),
        (F.sum(when(age < horizon, col("sales")).otherwise(0)) / horizon).alias(
            "baseline"
        ),
    )
    sales_per_weight = lit(_shop_sales_per_weight(dict(daily_totals_df.collect())))[
        pmod(age, 7)
    ]
    return (
        product_stats_df.withColumn("age", explode(sequence(lit(-1), lit(-horizon))))
        .join(daily_counts_df.where(age < 0), ["producto_id", "age"], "left")
        .select(
            "producto_id",
            date_sub(lit(cutoff), age).alias("fecha"),
            coalesce("sales", lit(0)).alias("actual_ventas"),
            col("baseline").alias("baseline_ventas"),
            (col("weight") * sales_per_weight).alias("forecast_ventas"),
        )
    )


def _shop_sales_per_weight(sales_by_age: dict[int, int]) -> list[float]:
    """Return the shop-wide forecast per unit of product weight, indexed by weekday (age mod 7)."""
    total_weight = sum(0.5 ** (age / SHARE_HALF_LIFE) for age in sorted(sales_by_age))
    if not total_weight:
        return [0.0] * 7
    ages = _trading_days(np.array(sorted(sales_by_age)))
    sales = np.array([sales_by_age.get(age, 0) for age in ages.tolist()])

    def compute_median_sales(mask: np.ndarray) -> float:
        return _weighted_median_ratio(
            sales[mask], 1, 0.5 ** (ages[mask] / WEEKDAY_HALF_LIFE)
        )

    # Weekdays missing from the history fall back to the median over all other days.
    weekday_masks = [ages % 7 == weekday for weekday in range(7)]
    seasonality = np.array(
        [compute_median_sales(mask if mask.any() else ~mask) for mask in weekday_masks]
    )
    expected_sales = seasonality[ages % 7]
    level = _weighted_median_ratio(
        sales, expected_sales, expected_sales * 0.5 ** (ages / LEVEL_HALF_LIFE)
    )
    return (level * seasonality / total_weight).tolist()


def _trading_days(ages_with_sales: np.ndarray) -> np.ndarray:
    """Return the ages of days with sales, days in short gaps, and all days since the last sale."""
    lengths = np.diff(ages_with_sales, append=ages_with_sales[-1] + 1)
    lengths[lengths > MAX_SALES_GAP_DAYS + 1] = 1
    age_ranges = (
        np.arange(age, age + length) for age, length in zip(ages_with_sales, lengths)
    )
    return np.concatenate([np.arange(ages_with_sales[0]), *age_ranges])


def _weighted_median_ratio(
    counts: np.ndarray, denominator: np.ndarray | float, weights: np.ndarray
) -> float:
    """Compute the weighted median of `counts / denominator`.

    Each count is treated as the interval count +/- 0.5, so the median can be fractional at low sales
    volumes. Bisection finds the point where the weights above and below are equal.
    """

    def compute_imbalance(ratio: float) -> float:
        return weights @ np.clip(counts - ratio * denominator, -0.5, 0.5)

    low, high = 0.0, 1.0
    while compute_imbalance(high) > 0:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if compute_imbalance(mid) > 0 else (low, mid)
    return low

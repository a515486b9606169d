"""Approximate aggregations using mergeable sketches, whose size is bounded at any sales volume."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    when,
)

from tillhouse.functions.dates import TRAILING_DAYS, day_of, month_of
from tillhouse.functions.money import checked_decimal_cast, sale_amount
from tillhouse.tables import SALE_AMOUNT

# 2^14 registers give distinct counts a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# Tracking this many customers bounds the error of a count at about 0.02% of all sales.
MAX_TRACKED_CUSTOMERS = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_buyers(sales: DataFrame) -> DataFrame:
    """Compute exact sale counts and approximate distinct buyers per product and month."""
    return sales.groupBy("producto_id", month_of("fecha").alias("mes")).agg(
        count("*").alias("cantidad_ventas"),
        hll_sketch_estimate(_buyer_sketch_agg()).alias("buyers"),
    )


def daily_buyer_sketches(raw_sales: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per day, to be stored alongside the daily totals."""
    sales = raw_sales.where(
        col("cliente_id").isNotNull() & col("fecha_venta").isNotNull()
    )
    return sales.groupBy(day_of("fecha_venta").alias("fecha")).agg(
        count("*").alias("cantidad_ventas"), _buyer_sketch_agg().alias("buyers_sketch")
    )


def trailing_buyers(sketches: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Estimate daily and trailing-window distinct buyers using only the daily sketches.

    Dates are bucketed into window-sized blocks, so each window is a prefix of its own block plus a
    suffix of the previous one. Both are cumulative unions, so each sketch is merged only twice.
    """
    day_no = unix_date("fecha")
    is_current_block = col("ahead") == 0
    replicated = sketches.withColumn("ahead", explode(lit([0, 1]))).withColumns(
        {
            "block": floor(day_no / (days + 1)) + col("ahead"),
            "place": pmod(day_no, days + 1),
        }
    )
    prefix_window = Window.partitionBy("block").orderBy("place")
    suffix_window = Window.partitionBy("block").orderBy(desc("place"))
    suffix_window = suffix_window.rangeBetween(Window.unboundedPreceding, -1)
    sketch = col("buyers_sketch")
    partial_unions = replicated.withColumns(
        {
            "start": hll_union_agg(when(is_current_block, sketch)).over(prefix_window),
            "end": hll_union_agg(when(~is_current_block, sketch)).over(suffix_window),
            "has_end": bool_or(~is_current_block).over(suffix_window),
        }
    )
    trailing_sketch = when(col("has_end"), hll_union("start", "end")).otherwise(
        col("start")
    )
    return partial_unions.where(is_current_block).select(
        "fecha",
        "cantidad_ventas",
        hll_sketch_estimate(sketch).alias("buyers_day"),
        hll_sketch_estimate(trailing_sketch).alias("buyers_90_days"),
    )


def ticket_quantiles(raw_sales: DataFrame) -> DataFrame:
    """Estimate monthly `QUANTILES` of the sale amount. Each is an amount observed in that month."""
    estimates = percentile_approx(
        sale_amount(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return raw_sales.groupBy(month_of("fecha_venta").alias("mes")).agg(
        count("*").alias("cantidad_ventas"),
        *(
            checked_decimal_cast(estimates[i], SALE_AMOUNT).alias(name)
            for i, name in enumerate(QUANTILES)
        ),
    )


def frequent_customers(raw_sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers with at least `min_share` of all sales. May include some just below it."""
    # Lower the threshold slightly to allow for estimation error in either direction.
    threshold = 0.9 * min_share
    num_candidates = math.ceil(2 / threshold)
    max_tracked = max(MAX_TRACKED_CUSTOMERS, 20 * num_candidates)
    top_k = call_function(
        "approx_top_k", "cliente_id", lit(num_candidates), lit(max_tracked)
    )
    summary = raw_sales.where(col("cliente_id").isNotNull()).agg(
        top_k.alias("heaviest"), count("*").alias("all_ventas")
    )
    top_customers = summary.select(
        inline("heaviest").alias("cliente_id", "estimated_ventas"), "all_ventas"
    )
    return top_customers.where(col("estimated_ventas") >= col("all_ventas") * threshold)


def _buyer_sketch_agg() -> Column:
    return hll_sketch_agg("cliente_id", HLL_LG_CONFIG_K)

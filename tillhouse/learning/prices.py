"""Impute missing unit prices for sales that would otherwise count as zero revenue."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    when,
)

from tillhouse.functions.dates import month_of
from tillhouse.functions.text import clean_label, has_text
from tillhouse.models.staging import cleaned_sale_columns
from tillhouse.operators.joins import Lookup, join_null_safe
from tillhouse.sources.scratch import stage
from tillhouse.tables import PRICE

# Minimum sample size for a monthly median to be robust to one or two misplaced decimal points.
MIN_PRICE_SAMPLES = 5

# Prices are binned into log-scale buckets 0.5% wide, giving at most about 5,500 buckets.
BAND_WIDTH = 0.005

LOWEST_PRICE = Decimal("0.01")
HIGHEST_PRICE = Decimal("9999999999.99")


def estimate_missing_prices(raw_sales: DataFrame) -> DataFrame:
    """Return an `estimated_price` for each unpriced sale; null if the product was never priced."""
    unpriced_df = (
        raw_sales.where(col("precio_unitario").isNull())
        .select("id", *cleaned_sale_columns())
        .select("id", "producto", "fecha", month_of("fecha").alias("mes"))
    )
    price_lookup = Lookup(estimate_monthly_prices(raw_sales), ["producto", "mes"])
    return price_lookup.attach(unpriced_df, "left").drop("mes")


def estimate_monthly_prices(raw_sales: DataFrame) -> DataFrame:
    """Estimate each product's price for every month in which it was sold.

    Use the monthly median if there are enough samples. Otherwise, use the product's base price
    times a price index shared by all products. Medians keep each step robust to data entry errors.
    """
    medians_df = stage(_monthly_medians(raw_sales))
    # Each product's window partition and the price index both have just one row per month.
    product_window = Window.partitionBy("producto")
    log_price = log("median")
    price_index_df = (
        medians_df.withColumn(
            "above_usual", log_price - percentile(log_price, 0.5).over(product_window)
        )
        .groupBy("mes")
        .agg(coalesce(percentile_approx("above_usual", 0.5), lit(0.0)).alias("index"))
    )
    log_base_price = percentile(log_price - col("index"), 0.5, col("prices")).over(
        product_window
    )
    modeled_price = exp(log_base_price + col("index"))
    modeled_price = least(
        greatest(modeled_price, lit(LOWEST_PRICE)), lit(HIGHEST_PRICE)
    )
    estimated_price = when(col("prices") >= MIN_PRICE_SAMPLES, col("median")).when(
        log_base_price.isNotNull(), modeled_price.cast(PRICE)
    )
    joined_df = join_null_safe(medians_df, broadcast(price_index_df), ["mes"], "inner")
    return joined_df.select("producto", "mes", estimated_price.alias("estimated_price"))


def _monthly_medians(raw_sales: DataFrame) -> DataFrame:
    """Count positive `prices` per product and month, and estimate their `median` from buckets."""
    price = when(col("precio_unitario") > 0, col("precio_unitario"))
    bucket = floor(log(price) / BAND_WIDTH).alias("band")
    histogram_df = (
        raw_sales.where(has_text("producto"))
        .groupBy("producto", month_of("fecha_venta").alias("mes"), bucket)
        .agg(count(price).alias("prices"), F.min(price).alias("price"))
        .groupBy(clean_label("producto").alias("producto"), "mes", "band")
        .agg(F.sum("prices").alias("prices"), F.min("price").alias("price"))
    )
    window = Window.partitionBy("producto", "mes")
    price_count = F.sum("prices")
    is_upper_half = price_count.over(window.orderBy("band")) * 2 >= price_count.over(
        window
    )
    return (
        histogram_df.withColumn("upper_half", when(is_upper_half, col("price")))
        .groupBy("producto", "mes")
        .agg(price_count.alias("prices"), F.min("upper_half").alias("median"))
    )

"""Machine learning jobs that run on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import forecast, prices, repeat_purchase, segments
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.tables import RAW_CUSTOMERS, RAW_SALES, SOURCE_ROWS


def forecast_daily_sales(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 8, 14)
) -> DataFrame:
    """Return forecast and actual sales per product for the 28 days after the cutoff.

    The model uses no data after the cutoff. `baseline_ventas`, the mean of the preceding 28 days,
    is the benchmark for forecast error.
    """
    return forecast.forecast_sales(read_input(spark, data_dir, SOURCE_ROWS), cutoff)


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat purchase probability and outcome for the last 90 days of data.

    Those days are held out from training, so `probability` can be evaluated against `bought_again`.
    """
    sales_df, customers_df = read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    return repeat_purchase.predict_repeat_purchase(sales_df, customers_df)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value, and cluster customers into five segments.

    Segments are numbered from 0 in ascending order of revenue.
    """
    return segments.customer_segments(
        *read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a unit price for every sale that is missing one.

    The data models count these sales as 0.00. The estimate is based on the product's price in that
    month, and is null if the product has no price history.
    """
    return prices.estimate_missing_prices(read_input(spark, data_dir, RAW_SALES))

"""Entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.money import checked_decimal_cast
from tillhouse.models import daily, marts, monthly, staging
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.tables import DAY_TOTAL, RAW_CUSTOMERS, RAW_SALES


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sales and compute their amounts.

    The timestamp is truncated to a date, the product is trimmed and lowercased, and a quantity of 0
    becomes null. A sale without quantity or price has an amount of 0.00. No rows are dropped, so
    downstream layers reconcile with the raw table.
    """
    return staging.staged_sales(read_input(spark, data_dir, RAW_SALES))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with a normalized name, sign-up date and channel.

    Names are trimmed and title-cased, and a null name becomes ''. Channels are trimmed and
    lowercased so that reports group case and whitespace variants together.
    """
    return staging.staged_customers(read_input(spark, data_dir, RAW_CUSTOMERS))


def customer_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode customer names into words, for search and for inspecting name normalization.

    Names are split on spaces only, and consecutive spaces produce empty words. Every customer is
    included, and joining their words in `ordinal` order reconstructs the trimmed name.
    """
    return staging.explode_name_words(read_input(spark, data_dir, RAW_CUSTOMERS))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer and month.

    Sales without a customer or a date are grouped under a null key, so no revenue is lost. This
    v1 model remains available for consumers that haven't migrated to `monthly_revenue_metrics`.
    """
    return monthly.monthly_revenue(stg_sales(spark, data_dir))


def monthly_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sale count, average sale and running total per customer and month.

    This has the same rows as `monthly_revenue`, with extra columns. The average is rounded to
    cents. The running total starts with the customer's undated sales and ends at their lifetime
    revenue.
    """
    return monthly.monthly_metrics(stg_sales(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily amounts and counts directly from the raw sales, without persisting them.

    The result should match the stored daily totals, plus a null-date row for undated sales.
    """
    totals = daily.daily_totals(read_input(spark, data_dir, RAW_SALES))
    return totals.withColumn(
        "total_monto", checked_decimal_cast(col("total_monto"), DAY_TOTAL)
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most revenue in the 90 days up to the latest sale.

    The window follows the data instead of the clock, so the mart is never empty merely because a
    load is late. Equal totals share a rank, and at the tenth row the lower id wins. Sales of
    unknown customers can move the window but take no place.
    """
    return marts.top_customers(*read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS))


def top_customers_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per sign-up channel by trailing revenue.

    All channels use the same window as `top_customers`, and each is ranked separately.
    """
    return marts.top_customers_by_channel(
        *read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    )


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by trailing revenue at the end of every month.

    `ref_date` is the month's last sale date. Its rows match `top_customers` as of that date,
    including any late-arriving sales.
    """
    return marts.top_customers_by_month(
        *read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    )


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by trailing revenue.

    This is `top_customers` without the row limit: every known customer with a sale in the window.
    """
    return marts.customer_ranking(
        *read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    )

"""Built-in analytics queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, history, identity, returns, sketches
from tillhouse.plans.buyer_refresh import add_to_daily_buyers
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DAILY_BUYERS,
    INCOMING_CUSTOMERS,
    RAW_CUSTOMERS,
    RAW_SALES,
    ROW_FEED,
    SOURCE_ROWS,
)


def customer_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's trailing 90-day revenue as of each purchase date.

    The window counts calendar days, not purchases. `days_since_previous` is the gap since the
    customer's previous purchase date.
    """
    return customers.trailing_revenue(read_input(spark, data_dir, RAW_SALES))


def customer_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of revenue contributed by the top customers.

    Known customers are ranked by descending revenue, each with the cumulative revenue and its share
    of the total. Returns can push that share above 1 before the last row.
    """
    return customers.revenue_shares(
        *read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    )


def monthly_customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue changes by new, retained, returning and lapsed customers.

    A customer is 'retained' if they also bought in the previous month, 'returned' after a longer
    gap, and 'lapsed' in the first month of a gap. Each group includes the current and previous
    month's revenue.
    """
    return customers.monthly_movements(read_input(spark, data_dir, RAW_SALES))


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers and revenue over time for each monthly sign-up cohort.

    `month_offset` counts the months since sign-up, and is negative for earlier sales.
    `cohort_size` includes customers with no purchases.
    """
    return customers.cohort_revenue(
        *read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    )


def channel_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, sales, average sale and buyers by sign-up channel and month, with subtotals.

    `level` distinguishes subtotals from groups with a null channel or month. Every sale is included
    at every level, and buyer counts are exact.
    """
    return customers.channel_totals(
        *read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS)
    )


def customer_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's distinct products in order of first purchase.

    The cleaned names are joined with ' | '. Sales without a date or product are excluded.
    """
    return customers.product_lists(read_input(spark, data_dir, RAW_SALES))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that probably belong to the same person.

    Accounts match if their names are within an edit distance of one and they were opened
    within 30 days of each other. Each customer is returned with their group's lowest id and size.
    """
    return identity.identity_groups(read_input(spark, data_dir, RAW_CUSTOMERS))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return.

    The revenue models book a return in the month it occurs; this shows which month's sale it
    reverses. Timestamp ties are broken by the highest purchase id. Returns without a customer,
    timestamp or product are left unmatched.
    """
    return returns.match_returns(read_input(spark, data_dir, RAW_SALES))


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each sale in the feed, with its validity range.

    Resending an unchanged sale creates no new version. `valid_to` is null for the current version.
    """
    return history.sale_versions(read_input(spark, data_dir, ROW_FEED))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each stored or incoming customer.

    `valid_from` and `valid_to` are message numbers. `valid_from` is null for the stored row, and
    `valid_to` is null for the current version.
    """
    stored, incoming = read_inputs(spark, data_dir, RAW_CUSTOMERS, INCOMING_CUSTOMERS)
    return history.customer_versions(stored, incoming)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product and month.

    The estimates have a standard error below 1%, and the sale counts are exact.
    """
    return sketches.monthly_buyers(read_input(spark, data_dir, SOURCE_ROWS))


def approx_trailing_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate daily and 90-day distinct buyers.

    Distinct counts aren't additive across days, but sketches can be merged, so any window can be
    computed without rescanning the sales.
    """
    warehouse = Warehouse.scratch(spark)
    with warehouse.change() as transaction:
        add_to_daily_buyers(transaction, read_input(spark, data_dir, RAW_SALES))
    return sketches.trailing_buyers(warehouse.read(DAILY_BUYERS))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the sale amount per month.

    A few wholesale orders skew the mean; percentiles show both the typical sale and the tail.
    """
    return sketches.ticket_quantiles(read_input(spark, data_dir, RAW_SALES))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 0.5% of all sales, with estimated counts.

    These are the hot keys that would skew a join on customer id. Finding them takes a single pass
    and no shuffle of the sales.
    """
    return sketches.frequent_customers(read_input(spark, data_dir, RAW_SALES))

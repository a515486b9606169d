"""Mart layer: customers ranked by their revenue in a trailing window.

The window ends with the latest sale of anyone. Sales are summed before they meet the customer
table, so a dominant customer is one row in the join. Null and unknown customers drop out there,
before any ranking, and names are title-cased only for the rows that are returned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_sub, desc, explode, sequence

from tillhouse.functions.dates import TRAILING_DAYS, month_of
from tillhouse.functions.money import money_sum
from tillhouse.functions.text import clean_label, title_case
from tillhouse.models.staging import cleaned_sales
from tillhouse.operators.filters import trailing_days
from tillhouse.operators.ordered import OrderedRows, dense_rank
from tillhouse.operators.ranking import top_ranked
from tillhouse.sources.scratch import stage

TOP_ROWS = 10
WINDOW_TOTAL = "total_ult_90_dias"


def best_customers(
    window_sales: DataFrame, raw_customers: DataFrame, k: int = TOP_ROWS
) -> DataFrame:
    """The mart's rows, given the `cliente_id` and `monto` of everything inside the window."""
    best = _best(_customer_totals(window_sales, raw_customers), k)
    return best.orderBy("ranking_top", "cliente_id")


def top_customers(
    raw_sales: DataFrame,
    raw_customers: DataFrame,
    days: int = TRAILING_DAYS,
    k: int = TOP_ROWS,
) -> DataFrame:
    """The `k` best customers: `k` rows, not `k` ranks."""
    return best_customers(_window_sales(raw_sales, days), raw_customers, k)


def top_customers_by_channel(
    raw_sales: DataFrame,
    raw_customers: DataFrame,
    days: int = TRAILING_DAYS,
    k: int = TOP_ROWS,
) -> DataFrame:
    """The `k` best customers of each sign-up channel. Null and '' are two channels."""
    return _best(
        _customer_totals(_window_sales(raw_sales, days), raw_customers), k, ["canal"]
    )


def top_customers_by_month(
    raw_sales: DataFrame,
    raw_customers: DataFrame,
    days: int = TRAILING_DAYS,
    k: int = TOP_ROWS,
) -> DataFrame:
    """The mart as it stood on each month's last day with a sale.

    A day lies in several windows. Sales are therefore summed per stretch of days that share the
    same ones, and only those sums, once they are with their customer, are copied to each window.
    """
    sales = cleaned_sales(raw_sales.where(col("fecha_venta").isNotNull()))
    month_ends = sales.groupBy(month_of("fecha")).agg(F.max("fecha").alias("ref_date"))
    # `days + 1` rows per calendar month, however many sales there are.
    window_days = month_ends.select(
        "ref_date",
        explode(sequence(date_sub("ref_date", days), "ref_date")).alias("fecha"),
    )
    windows_of_day = Window.partitionBy("fecha")
    stretch = {
        "first_window": F.min("ref_date").over(windows_of_day),
        "last_window": F.max("ref_date").over(windows_of_day),
    }
    calendar = stage(window_days.withColumns(stretch))
    days_to_stretches = calendar.where(col("ref_date") == col("first_window")).drop(
        "ref_date"
    )
    in_windows = (
        sales.join(broadcast(days_to_stretches), "fecha")
        .groupBy("cliente_id", *stretch)
        .agg(F.sum("monto").alias("monto"))
        .repartition("cliente_id")
        .join(broadcast(calendar.drop("fecha").distinct()), list(stretch))
    )
    return _best(
        _customer_totals(in_windows, raw_customers, "ref_date"), k, ["ref_date"]
    )


def customer_ranking(
    raw_sales: DataFrame, raw_customers: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """The dense rank of every customer with a sale in the window."""
    totals = _customer_totals(_window_sales(raw_sales, days), raw_customers)
    ordered = OrderedRows.of(
        totals.select("cliente_id", WINDOW_TOTAL), [desc(WINDOW_TOTAL)]
    )
    return ordered.with_columns(ranking_top=dense_rank(WINDOW_TOTAL)).rows


def _window_sales(raw_sales: DataFrame, days: int) -> DataFrame:
    return cleaned_sales(trailing_days(raw_sales, "fecha_venta", days))


def _customer_totals(
    sales: DataFrame, raw_customers: DataFrame, *further_keys: str
) -> DataFrame:
    totals = sales.groupBy(*further_keys, "cliente_id").agg(
        money_sum("monto").alias(WINDOW_TOTAL)
    )
    customers = raw_customers.select(
        col("id").alias("cliente_id"),
        "nombre",
        clean_label("canalorigen").alias("canal"),
    )
    return totals.join(customers, "cliente_id")


def _best(totals: DataFrame, k: int, per: Sequence[str] = ()) -> DataFrame:
    return top_ranked(totals, WINDOW_TOTAL, "cliente_id", k, per).select(
        *per,
        "cliente_id",
        title_case("nombre").alias("nombre"),
        WINDOW_TOTAL,
        "ranking_top"
    )

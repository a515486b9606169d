"""Intermediate layer: revenue per customer and month. Null keys form their own groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count

from tillhouse.functions.dates import month_of
from tillhouse.functions.money import average_sale, money_sum


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned or staged sales into revenue and sale count per customer and month."""
    return sales.groupBy("cliente_id", month_of("fecha").alias("mes")).agg(
        money_sum("monto").alias("total_ingresos"), count("*").alias("cantidad_ventas")
    )


def with_average_sale(totals: DataFrame) -> DataFrame:
    """Add the average sale, `ticket_promedio`. Zero-amount sales are included and lower it."""
    average = average_sale(col("total_ingresos"), col("cantidad_ventas"))
    return totals.withColumn("ticket_promedio", average)


def with_running_total(totals: DataFrame) -> DataFrame:
    """Add the running total `acumulado_cliente`, which starts with undated sales and never resets.

    The window has one row per customer and month, so high-volume customers cause no skew.
    """
    customer_window = Window.partitionBy("cliente_id").orderBy(asc_nulls_first("mes"))
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return totals.withColumn(
        "acumulado_cliente", F.sum("total_ingresos").over(running_window)
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Build v1 of the model: revenue only."""
    return monthly_totals(sales).drop("cantidad_ventas")


def monthly_metrics(sales: DataFrame) -> DataFrame:
    """Build v2 of the model: the v1 columns, then sale count, average sale and running total."""
    return with_running_total(with_average_sale(monthly_totals(sales)))

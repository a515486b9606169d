"""Daily sales aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import money_sum, sale_amount

# Incremental refreshes start this many days before the watermark to pick up late-arriving sales.
OVERLAP_DAYS = 1


def daily_totals(raw_sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum and count sales per day. Null dates form one group; days without sales are omitted."""
    return raw_sales.groupBy(*extra_keys, day_of("fecha_venta").alias("fecha")).agg(
        money_sum(sale_amount()).alias("total_monto"),
        count("*").alias("cantidad_ventas"),
    )

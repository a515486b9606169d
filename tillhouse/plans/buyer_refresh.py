"""Maintain HyperLogLog sketches of daily buyers alongside the daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_union_agg

from tillhouse.analytics.sketches import daily_buyer_sketches
from tillhouse.sources.warehouse import Transaction
from tillhouse.tables import DAILY_BUYERS


def add_to_daily_buyers(change: Transaction, raw_sales: DataFrame) -> None:
    """Merge sales into the stored daily sketches without double-counting existing buyers."""
    sketches = daily_buyer_sketches(raw_sales)
    if change.folders(DAILY_BUYERS):
        combined = sketches.unionByName(change.read(DAILY_BUYERS))
        sketches = combined.groupBy("fecha").agg(
            F.sum("cantidad_ventas").alias("cantidad_ventas"),
            hll_union_agg("buyers_sketch").alias("buyers_sketch"),
        )
    change.replace(DAILY_BUYERS, sketches)

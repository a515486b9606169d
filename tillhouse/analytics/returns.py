"""Match returns to their original purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, when

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import sale_amount
from tillhouse.functions.nulls import any_null
from tillhouse.functions.text import clean_label
from tillhouse.operators.joins import Lookup
from tillhouse.operators.ordered import OrderedRows, previous_non_null
from tillhouse.sources.scratch import stage
from tillhouse.tables import TOTAL

RETURN_MATCH_KEY = ["cliente_id", "producto"]


def match_returns(raw_sales: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of the same product, if any.

    Returns and purchases are unioned and sorted, and each return takes the preceding purchase. This
    avoids a pairwise join and lets even a single customer-product key span multiple partitions.
    """
    sales = raw_sales.withColumn("producto", nullif(clean_label("producto"), lit("")))
    columns = ["id", *RETURN_MATCH_KEY, "fecha_venta"]
    is_matchable = ~any_null(columns)
    amount = sale_amount().cast(TOTAL).alias("monto")
    returns = stage(sales.where("cantidad < 0").select(*columns, amount))
    return_keys = Lookup(
        returns.where(is_matchable).select(*RETURN_MATCH_KEY).distinct(),
        RETURN_MATCH_KEY,
    )
    purchases = sales.where("cantidad > 0").where(is_matchable).select(*columns)
    events = returns.where(is_matchable).unionByName(
        return_keys.attach(purchases, "left_semi"), True
    )

    is_return = col("monto").isNotNull()
    purchase = when(~is_return, struct("id", day_of("fecha_venta").alias("fecha")))
    ordered_events = OrderedRows.of(
        events, ["fecha_venta", is_return, "id"], groups=RETURN_MATCH_KEY
    )
    with_original = ordered_events.with_columns(
        original=previous_non_null(purchase)
    ).rows.where(is_return)
    return with_original.unionByName(
        returns.where(~is_matchable), allowMissingColumns=True
    ).select(
        "id",
        day_of("fecha_venta").alias("fecha"),
        "monto",
        col("original.id").alias("original_id"),
        col("original.fecha").alias("original_fecha"),
    )

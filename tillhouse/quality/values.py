"""Data quality checks beyond keys: duplicate sales, price outliers and constraint violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import sale_amount
from tillhouse.functions.text import clean_label, has_text
from tillhouse.operators.constraints import is_missing, is_out_of_range, is_too_long
from tillhouse.operators.joins import Lookup
from tillhouse.operators.ordered import OrderedRows, overall_sum, running_sum
from tillhouse.sources.scratch import stage
from tillhouse.tables import RAW_SALES, TOTAL, TableSpec

# A price is an outlier if it differs from its product's median by at least this factor.
OUTLIER_FACTOR = 10


def count_constraint_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Count the not-null, length and range violations for each column of the table."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("checked"),
            count_if(is_missing(field)).alias("missing"),
            count_if(is_too_long(field)).alias("too_long"),
            count_if(is_out_of_range(field)).alias("out_of_range"),
        )
        for field in table.fields
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def duplicate_sales(raw_sales: DataFrame) -> DataFrame:
    """Return sales that duplicate one with a lower id, ignoring null customers and timestamps.

    Nearly all sales are unique and can be ruled out by shuffling only their hashes. The remaining
    candidates are compared by value, so a hash collision adds work but doesn't affect the result.
    """
    row_hash = xxhash64("cliente_id", "fecha_venta", "cantidad", "precio_unitario")
    sales = raw_sales.dropna(subset=["cliente_id", "fecha_venta"]).withColumn(
        "digest", row_hash
    )
    duplicate_hashes = (
        sales.groupBy("digest").count().where(col("count") > 1).select("digest")
    )
    candidates = Lookup(duplicate_hashes, ["digest"]).attach(sales, "left_semi")
    candidates = stage(candidates.withColumn("producto", clean_label("producto")))

    dedup_columns = RAW_SALES.value_columns
    groups = candidates.groupBy(*dedup_columns).agg(
        F.min("id").alias("original_id"), count("*").alias("copies")
    )
    joined = Lookup(groups, dedup_columns).attach(candidates)
    return joined.where(col("id") != col("original_id")).select(
        "id", "original_id", "copies", sale_amount().cast(TOTAL).alias("monto")
    )


def price_outliers(raw_sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return sales with a positive price at least `factor` times above or below the product median.

    Name cleaning and thresholds are computed once per raw product name, so each sale needs only
    two comparisons.
    """
    price = col("precio_unitario")
    median = col("median_price")
    valid_sales = raw_sales.where((price > 0) & has_text("producto"))
    sales = valid_sales.select("id", col("producto").alias("spelling"), price)
    thresholds = median_prices(sales).withColumns(
        {"high": median * factor, "low": floor(median / factor, 2)}
    )
    direction = when(price >= col("high"), "high").when(price <= col("low"), "low")
    flagged = (
        Lookup(thresholds, ["spelling"])
        .attach(sales)
        .withColumn("direction", direction)
    )
    return flagged.dropna(subset="direction").select(
        "id", "producto", price, median, "direction"
    )


def median_prices(sales: DataFrame) -> DataFrame:
    """Return the cleaned product name and its exact lower median price for each `spelling`.

    The median is computed from sale counts per price, so one product's prices can span tasks.
    """
    price_counts = sales.groupBy("spelling", "precio_unitario").agg(
        count("*").alias("sales")
    )
    price_counts = price_counts.withColumn("producto", clean_label("spelling"))
    ordered = OrderedRows.of(price_counts, ["precio_unitario"], groups=["producto"])
    cumulative = ordered.with_columns(
        so_far=running_sum("sales"), all=overall_sum("sales")
    ).rows
    upper_half_price = when(col("so_far") * 2 >= col("all"), col("precio_unitario"))
    medians = cumulative.groupBy("producto").agg(
        F.min(upper_half_price).alias("median_price")
    )
    return (
        ordered.rows.select("spelling", "producto").distinct().join(medians, "producto")
    )

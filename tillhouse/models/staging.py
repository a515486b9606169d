"""Staging layer: cleaned, typed rows. None of these transformations requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, nullif, posexplode

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import checked_decimal_cast, sale_amount
from tillhouse.functions.nulls import any_null
from tillhouse.functions.text import capitalize, clean_label, title_case, words
from tillhouse.tables import ROW_FEED, SALE_AMOUNT

# Sort key that puts row feed messages in the order they were sent.
MESSAGE_ORDER_COLUMNS = ("recibido_en", "envio_id")


def cleaned_sale_columns() -> list[Column]:
    """Return a sale's customer, date, cleaned product, quantity (null for 0) and price columns."""
    return [
        col("cliente_id"),
        day_of("fecha_venta").alias("fecha"),
        clean_label("producto").alias("producto"),
        nullif(col("cantidad"), lit(0)).alias("cantidad"),
        col("precio_unitario"),
    ]


def cleaned_sales(raw_sales: DataFrame) -> DataFrame:
    """Select the cleaned columns and the amount, without a range check. No sale id is required."""
    return raw_sales.select(*cleaned_sale_columns(), sale_amount().alias("monto"))


def staged_sales(raw_sales: DataFrame) -> DataFrame:
    """Return one cleaned row per sale. An amount that overflows decimal(14,2) fails the job."""
    return raw_sales.select(
        col("id").alias("venta_id"),
        *cleaned_sale_columns(),
        checked_decimal_cast(sale_amount(), SALE_AMOUNT).alias("monto"),
    )


def cleaned_customer_columns() -> list[Column]:
    """Return a customer's title-cased name, sign-up date and cleaned channel columns."""
    return [
        title_case("nombre").alias("nombre"),
        day_of("fechaalta").alias("fecha_alta"),
        clean_label("canalorigen").alias("canal"),
    ]


def staged_customers(raw_customers: DataFrame) -> DataFrame:
    """Return one cleaned row per customer."""
    return raw_customers.select("id", *cleaned_customer_columns())


def explode_name_words(raw_customers: DataFrame) -> DataFrame:
    """Explode names into one row per word, with its 1-based position, length and title case."""
    return raw_customers.select(
        "id", posexplode(words("nombre")).alias("index", "word")
    ).select(
        "id",
        (col("index") + 1).cast("bigint").alias("ordinal"),
        "word",
        length("word").alias("word_length"),
        capitalize("word").alias("titled"),
    )


def filter_complete_messages(feed: DataFrame) -> DataFrame:
    """Drop row feed messages that have a null in any feed column."""
    return feed.where(~any_null(ROW_FEED.columns))

"""Checks of keys: missing, repeated, already stored, or pointing at nobody."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import money_sum, sale_amount
from tillhouse.operators.bitsets import flag_existing_keys
from tillhouse.operators.filters import filter_by_key_range
from tillhouse.operators.joins import Lookup
from tillhouse.operators.merge import Batch, last_per_key
from tillhouse.tables import LOADED_ROWS, RAW_SALES, TableSpec


def find_key_violations(
    incoming: DataFrame, target: DataFrame, table: TableSpec = LOADED_ROWS
) -> DataFrame:
    """Return the keys that would make an append fail, with one row per key and violation."""
    (key,) = table.key
    counts = incoming.groupBy(key).agg(count("*").alias("row_count"))
    flagged_keys = flag_existing_keys(
        counts, filter_by_key_range(target, incoming, key), key, "stored"
    )
    violation_types = array(
        when(col(key).isNull(), "null_key").when(col("row_count") > 1, "repeated_key"),
        when(col("stored"), "already_loaded"),
    )
    violations = flagged_keys.select(
        explode(violation_types).alias("problem"), key, "row_count"
    )
    return violations.dropna(subset="problem")


def preview_upsert(
    incoming: DataFrame, target: DataFrame, table: TableSpec = RAW_SALES
) -> DataFrame:
    """Return the action an upsert would take for each message, without modifying the target."""
    (key,) = table.key
    values = struct(*table.value_columns)
    batch = Batch.staged(
        last_per_key(incoming.dropna(subset=key), [key], ["envio_id"]), table
    )
    matches = batch.matched_in(target).select(key, values.alias("stored"))
    outcome = (
        when(col("stored").isNull(), "insert")
        .when(col("stored") == values, "unchanged")
        .otherwise("update")
    )
    outcomes = batch.rows.join(matches, key, "left").select(
        key, col("envio_id").alias("latest_message"), outcome.alias("outcome")
    )
    messages = Lookup(outcomes, [key]).attach(
        incoming.select("envio_id", key).distinct(), "left"
    )
    action = (
        when(col(key).isNull(), "rejected")
        .when(col("envio_id") < col("latest_message"), "superseded")
        .otherwise(col("outcome"))
    )
    is_matched = coalesce(col("outcome") != "insert", lit(False))
    return messages.select(
        "envio_id", key, is_matched.alias("matched"), action.alias("action")
    )


def orphan_sales(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Aggregate sales per null or unknown customer id. Customer reports exclude this revenue."""
    customer_totals = raw_sales.groupBy("cliente_id").agg(
        count("*").alias("cantidad_ventas"),
        money_sum(sale_amount()).alias("total_monto"),
        day_of(F.min("fecha_venta")).alias("first_date"),
        day_of(F.max("fecha_venta")).alias("last_date"),
    )
    customer_ids = raw_customers.select(col("id").alias("cliente_id"))
    return customer_totals.join(customer_ids, "cliente_id", "left_anti")

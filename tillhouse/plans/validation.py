"""Route incoming sales to staging or quarantine, and reprocess quarantined sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.money import sale_amount
from tillhouse.models.staging import cleaned_sale_columns
from tillhouse.operators.bitsets import flag_existing_keys
from tillhouse.operators.joins import Lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.load_source import Source, read_source
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import NEW_SALES, RAW_CUSTOMERS, REJECTED_SALES, STAGED_SALES


def route_sales(
    change: Transaction, arrivals: DataFrame, raw_customers: Source = RAW_CUSTOMERS
) -> int:
    """Stage sales with a date and a known customer, quarantine the rest and return the staged count.

    Only distinct customer ids are looked up. The small set of unknown ids is then joined back,
    which avoids shuffling the sales by customer.
    """
    rejection_reason = (
        when(col("fecha_venta").isNull(), "no_date")
        .when(col("cliente_id").isNull(), "no_customer")
        .when(~col("known"), "unknown_customer")
    )
    customers = read_source(change, raw_customers).select(col("id").alias("cliente_id"))
    flagged_ids = flag_existing_keys(
        arrivals.select("cliente_id").distinct(), customers, "cliente_id", "known"
    )
    unknown_customers = Lookup(flagged_ids.where(~col("known")), ["cliente_id"])
    validated = unknown_customers.attach(arrivals, "left").withColumn(
        "outcome", rejection_reason
    )
    is_valid = col("outcome").isNull()
    columns = ["recibido_en", *cleaned_sale_columns(), sale_amount().alias("monto")]
    staging_result, _ = run_concurrently(
        change.spark,
        lambda: change.append(STAGED_SALES, validated.where(is_valid).select(*columns)),
        lambda: change.append(REJECTED_SALES, validated.where(~is_valid)),
    )
    return staging_result.rows


def reprocess_quarantined_sales(
    warehouse: Warehouse, raw_customers: Source = RAW_CUSTOMERS
) -> int:
    """Stage quarantined sales whose customer now exists and return the number released.

    Sales often arrive before their customer record. A sale is removed from quarantine and staged in
    the same transaction, so it is always in exactly one of the two tables.
    """
    change = warehouse.begin()
    quarantined = change.read(REJECTED_SALES).select(*NEW_SALES.columns)
    change.keep_folders(REJECTED_SALES, [])
    released_count = route_sales(change, quarantined, raw_customers)
    if released_count:
        change.publish()
    return released_count

"""Version history (SCD Type 2) for sales and customers, built from their feed messages.

A message starts a new version when its values differ from the previous message's. An unchanged
resend creates no version, but reverting to earlier values does.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse.models.staging import (
    MESSAGE_ORDER_COLUMNS,
    cleaned_customer_columns,
    filter_complete_messages,
)
from tillhouse.operators.ordered import (
    OrderedRows,
    next_value,
    previous_non_null,
    running_sum,
)
from tillhouse.tables import LOADED_ROWS


def sale_versions(feed: DataFrame) -> DataFrame:
    """Return one row per sale version, valid from its arrival until the next version arrives."""
    return build_version_history(
        filter_complete_messages(feed), LOADED_ROWS.value_columns, MESSAGE_ORDER_COLUMNS
    )


def customer_versions(
    raw_customers: DataFrame, incoming_customers: DataFrame
) -> DataFrame:
    """Return one row per customer version, with its validity range as message numbers.

    This captures the updates that the insert-only merge ignores. The stored row is the first
    version and has no message number. Values are compared after cleaning, so case is ignored.
    """
    messages = raw_customers.unionByName(
        incoming_customers.dropna(subset="id"), allowMissingColumns=True
    )
    cleaned = messages.select("id", "envio_id", *cleaned_customer_columns())
    return build_version_history(
        cleaned, ["nombre", "fecha_alta", "canal"], ["envio_id"]
    )


def build_version_history(
    messages: DataFrame, value_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Build the versions of each `id`, taking `valid_from` and `valid_to` from `order_columns[0]`.

    The messages for a single id may span multiple partitions.
    """
    state = struct(*value_columns)
    sequence_column = order_columns[0]
    versions = (
        OrderedRows.of(messages, order_columns, groups=["id"])
        .with_columns(earlier_state=previous_non_null(state))
        .where(~state.eqNullSafe(col("earlier_state")))
        .with_columns(
            version_no=running_sum(lit(1)), valid_to=next_value(sequence_column)
        )
    )
    return versions.rows.select(
        "id",
        col("version_no").cast("int"),
        *value_columns,
        col(sequence_column).alias("valid_from"),
        "valid_to",
    )

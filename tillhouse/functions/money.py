"""Exact decimal arithmetic. Monetary values are never converted to floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.tables import SALE_AMOUNT, TOTAL


def sale_amount(
    quantity_col: str = "cantidad", price_col: str = "precio_unitario"
) -> Column:
    """Return quantity times unit price, or 0 if either is null, in a type that can't overflow."""
    return coalesce(col(quantity_col) * col(price_col), lit(0))


def checked_decimal_cast(value: Column, target_type: DecimalType) -> Column:
    """Cast to a narrower decimal type. Overflow fails the job, even with ANSI mode disabled."""
    message = concat(
        value.cast("string"), lit(f" does not fit {target_type.simpleString()}")
    )
    return coalesce(
        value.try_cast(target_type), when(value.isNotNull(), raise_error(message))
    )


def money_sum(amount: Column | str) -> Column:
    """Aggregate to an exact decimal(38,2) sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def average_sale(total: Column, sale_count: Column) -> Column:
    """Return `total / sale_count` rounded to cents, half away from zero; null if the count is 0.

    Division of wide decimals keeps only six decimal places and would round 0.0049996 up to half a
    cent. Integer division truncates to thousandths instead, which never crosses the rounding
    boundary. It is much faster on 64-bit integers, so decimals are used only on bigint overflow.
    """
    scaled_total = total * 1000
    divisor = nullif(sale_count, lit(0))
    thousandths = coalesce(
        call_function("div", scaled_total.try_cast("bigint"), divisor),
        call_function("div", scaled_total, divisor),
    )
    return checked_decimal_cast(thousandths * lit(Decimal("0.001")), SALE_AMOUNT)

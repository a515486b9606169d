"""Integer bitsets, stored as one 64-bit mask per block of 64 consecutive values.

Sale ids are nearly consecutive, so map-side aggregation reduces the row count by up to 64x before
the shuffle. Sparse keys cost about the same as unpacked keys, and duplicate keys share one bit.
Results are exact in all cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    length,
    lit,
    sequence,
    when,
)

from tillhouse.operators.reports import union_all

BLOCK = "_block"
BLOCK_SIZE = 64


def block_start(value: Column) -> Column:
    """Return the lowest integer in the block containing `value`."""
    return value.bitwiseAND(-BLOCK_SIZE)


def bit_mask(value: Column) -> Column:
    """Return a mask with only the bit for `value` set."""
    return _shift_to_offset(value, 1)


def lower_bits_mask(value: Column) -> Column:
    """Return a mask of the integers below `value` in its block."""
    return bitwise_not(_shift_to_offset(value, -1))


def mask_contains(mask: Column, value: Column) -> Column:
    """Check whether the bit for `value` is set in its block's mask. A null mask counts as empty."""
    return coalesce(mask.bitwiseAND(bit_mask(value)) != 0, lit(False))


def max_in_mask(block: Column, mask: Column) -> Column:
    """Return the highest integer in a block's mask, or null if the mask is empty."""
    return when(mask != 0, block + (length(F.bin(mask)) - 1))


def build_key_masks(key: str, **tables: DataFrame) -> DataFrame:
    """Return one row per `BLOCK` with a key in any table, and a mask named after each table."""
    key_column = col(key)
    empty_mask = lit(0).cast("bigint")
    bits = union_all(
        df.select(
            block_start(key_column).alias(BLOCK),
            *(
                (bit_mask(key_column) if name == source_name else empty_mask).alias(
                    name
                )
                for name in tables
            ),
        )
        for source_name, df in tables.items()
    )
    return bits.groupBy(BLOCK).agg(*(bit_or(name).alias(name) for name in tables))


def flag_existing_keys(
    df: DataFrame, other: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a flag for whether each row's key exists in `other`. Keys must be unique in `df`."""
    key_column = col(key)
    joined = df.join(
        build_key_masks(key, _mask=other), block_start(key_column) == col(BLOCK), "left"
    )
    return joined.select(
        *df.columns, mask_contains(col("_mask"), key_column).alias(flag_column)
    )


def explode_mask(blocks: DataFrame, mask: Column, output_column: str) -> DataFrame:
    """Explode each block into one row per integer in its `mask`, stored in `output_column`."""
    offsets = blocks.withColumn(
        "_offset", explode(sequence(lit(0), lit(BLOCK_SIZE - 1)))
    )
    set_bits = offsets.where(getbit(mask, "_offset") == 1)
    return set_bits.withColumn(output_column, col(BLOCK) + col("_offset")).drop(
        "_offset"
    )


def _shift_to_offset(value: Column, bits: int) -> Column:
    offset = value.bitwiseAND(BLOCK_SIZE - 1).cast("int")
    return call_function("shiftleft", lit(bits).cast("bigint"), offset)

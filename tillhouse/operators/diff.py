"""Checksum-based comparison of two large tables without shuffling their rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, isnull, lit, xxhash64

from tillhouse.functions.dates import day_of
from tillhouse.operators.filters import distinct_days


def find_differing_days(
    left: DataFrame, right: DataFrame, date_column: str
) -> list[date]:
    """Return the dates on which two tables with the same columns differ. One may have duplicates.

    Each row with a non-null date gets a 128-bit fingerprint, and rows present on both sides cancel
    out under XOR. Duplicate pairs on one side also cancel, but the row counts detect them. Only one
    row per task and date is shuffled. The fingerprint detects accidental differences and is not
    safe against deliberate hash collisions.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*left.columns, *map(isnull, left.columns)]
    high_differs, low_differs = (
        bit_xor(xxhash64(lit(seed), *hash_inputs)) != 0 for seed in (1, 2)
    )
    daily_diff = (
        left.withColumn("_side", lit(1))
        .unionByName(right.withColumn("_side", lit(-1)))
        .dropna(subset=date_column)
        .groupBy(day_of(date_column).alias("day"))
        .agg((high_differs | low_differs | (F.sum("_side") != 0)).alias("differs"))
    )
    return sorted(distinct_days(daily_diff.where("differs"), "day"))

"""Many-to-one joins for skewed data, where a single join key may hold a third of the rows."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from tillhouse.session import fits_broadcast, shuffle_partitions
from tillhouse.sources.scratch import stage, stage_with_metrics

# Conservative size estimate for a fixed-width value, including its share of the row overhead.
VALUE_BYTES = 24

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Equi-join with null-safe equality, so null keys match each other as they do in GROUP BY."""
    return _join(left, right, keys, how, nullable=keys)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    nullable: Collection[str],
) -> DataFrame:
    """Join with null-safe equality on `nullable` keys only, since Spark hashes each as two keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if key in nullable
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


class Lookup:
    """A lookup table with one flat row per key, staged and sized to choose a safe join strategy.

    A small table is broadcast, which avoids shuffling the other side. Otherwise a salted join
    distributes the other side's skewed keys across several tasks.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        non_null_counts = {f"with {key}": count(key) for key in keys}
        self.rows, metrics = stage_with_metrics(
            rows,
            count=count("*"),
            bytes=F.sum(_estimate_row_bytes(rows)),
            **non_null_counts,
        )
        self.keys = list(keys)
        self.size: int = metrics["count"]
        self._bytes: int = metrics["bytes"] or 0
        self._nullable = [key for key in keys if metrics[f"with {key}"] < self.size]

    def attach(self, facts: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Join `facts` to the lookup table. Null keys match each other."""
        if fits_broadcast(facts.sparkSession, self._bytes):
            return _join(facts, broadcast(self.rows), self.keys, how, self._nullable)
        return join_salted(facts, self.rows, self.keys, how)


def join_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Shuffle join, salting the skewed keys in `facts` and replicating lookup rows per salt."""
    skewed_keys = broadcast(_find_skewed_keys(facts, keys))
    num_buckets = coalesce(col("_pieces"), lit(1))
    # Include the input partition id in the salt so that duplicate rows are distributed too.
    row_hash = xxhash64(*facts.columns, spark_partition_id())
    salted_facts = join_null_safe(facts, skewed_keys, keys, "left").withColumn(
        "_salt", pmod(row_hash, num_buckets)
    )
    salted_lookup = join_null_safe(lookup, skewed_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    joined = join_null_safe(
        salted_facts.drop("_pieces"),
        salted_lookup.drop("_pieces"),
        [*keys, "_salt"],
        how,
    )
    return joined.drop("_salt")


def _find_skewed_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the N most frequent keys and their salt bucket counts, for N shuffle partitions.

    Any other key has no more rows than an average partition.
    """
    num_partitions = shuffle_partitions(facts.sparkSession)
    counts = facts.groupBy(*keys).agg(count("*").alias("_rows"))
    top_keys = counts.orderBy(desc("_rows"), *keys).limit(num_partitions)
    row_fraction = col("_rows") / F.sum("_rows").over(Window.partitionBy())
    return stage(
        top_keys.select(*keys, ceil(row_fraction * num_partitions * 4).alias("_pieces"))
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    lengths = [
        coalesce(octet_length(field.name), lit(0))
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    return sum(lengths, lit(VALUE_BYTES * len(rows.columns)).cast("bigint"))

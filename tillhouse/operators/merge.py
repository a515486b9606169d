"""Operators for matching a batch against a much larger target table by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
)

from tillhouse.errors import raise_on_violations
from tillhouse.functions.dates import day_of
from tillhouse.functions.nulls import any_null
from tillhouse.operators.bitsets import (
    BLOCK,
    bit_mask,
    block_start,
    flag_existing_keys,
    build_key_masks,
)
from tillhouse.operators.filters import distinct_days
from tillhouse.operators.joins import VALUE_BYTES
from tillhouse.session import fits_broadcast
from tillhouse.sources.scratch import stage_with_metrics
from tillhouse.tables import TableSpec

IS_INCOMING = "_fresh"


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order`.

    Partial aggregation means each task shuffles one row per key, even for heavily skewed keys.
    """
    return _deduplicate_by_key(rows, key, order, F.min)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order`."""
    return _deduplicate_by_key(rows, key, order, F.max)


def upsert_by_union(
    target: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `incoming` into `target`, flagging the incoming rows with `IS_INCOMING`.

    This reads each side once but shuffles both, so it is intended for small tables.
    """
    combined = incoming.withColumn(IS_INCOMING, lit(True)).unionByName(
        target.withColumn(IS_INCOMING, lit(False))
    )
    return last_per_key(combined, key, [IS_INCOMING])


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(struct(*order, *value_cols)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*rows.columns)


@dataclass(frozen=True)
class Batch:
    """Incoming rows for a table with a single integer key, with metrics collected in one pass.

    The metrics are used to validate the batch and optimize key lookups. The key range prunes row
    groups in the target. A small batch has its keys broadcast to avoid shuffling the target; for
    a large batch, the target's keys are shuffled as bitmasks.
    """

    rows: DataFrame
    table: TableSpec
    size: int
    lowest_key: int | None
    highest_key: int | None
    last_date: date | None
    null_rows: int
    surplus_rows: int = 0
    """Number of rows with a duplicate key, excluding each key's first occurrence."""

    @staticmethod
    def figures(table: TableSpec) -> dict[str, Column]:
        """Return the aggregate expressions for collecting batch metrics during a write."""
        (key,) = table.key
        return {
            "size": count("*"),
            "lowest_key": F.min(key),
            "highest_key": F.max(key),
            "last_date": F.max(day_of(table.date_column or lit(None))),
            "null_rows": count_if(any_null(table.required_columns)),
        }

    @classmethod
    def of(cls, rows: DataFrame, table: TableSpec) -> Batch:
        """Build a batch and compute its metrics from rows that may contain duplicate keys."""
        key = col(*table.key)
        block_metrics = rows.groupBy(block_start(key)).agg(
            *(metric.alias(name) for name, metric in cls.figures(table).items()),
            (count(key) - bit_count(bit_or(bit_mask(key)))).alias("surplus_rows"),
        )
        count_cols = ("size", "null_rows", "surplus_rows")
        batch_metrics = block_metrics.agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            F.min("lowest_key").alias("lowest_key"),
            F.max("highest_key").alias("highest_key"),
            F.max("last_date").alias("last_date"),
        )
        return cls(rows, table, **batch_metrics.first().asDict())

    @classmethod
    def staged(cls, deduplicated: DataFrame, table: TableSpec) -> Batch:
        """Stage rows already deduplicated by key, collecting metrics during the write."""
        rows, metrics = stage_with_metrics(deduplicated, **cls.figures(table))
        return cls(rows, table, **metrics)

    @property
    def key(self) -> str:
        (name,) = self.table.key
        return name

    @property
    def is_small(self) -> bool:
        """Whether the batch's keys fit within the broadcast threshold."""
        return fits_broadcast(self.rows.sparkSession, self.size * VALUE_BYTES)

    def checked(self) -> Batch:
        """Return this batch, or raise `ConstraintViolationError` on nulls or duplicate keys."""
        violations = {
            "rows with nulls": self.null_rows,
            "repeated keys": self.surplus_rows,
        }
        raise_on_violations(self.table.name, violations)
        return self

    def key_clashes(self, target: DataFrame) -> tuple[int, int]:
        """Return counts of rows with a null or duplicate key and of keys already in the target."""
        existing = self.matched_in(target) if self.is_small else self._in_range(target)
        masks = build_key_masks(self.key, offered=self.rows, stored=existing)
        batch_mask = col("offered")
        distinct_count, existing_count = masks.agg(
            F.sum(bit_count(batch_mask)),
            F.sum(bit_count(batch_mask.bitwiseAND(col("stored")))),
        ).first()
        return self.size - (distinct_count or 0), existing_count or 0

    def stored_days(self, target: DataFrame) -> set[date | None]:
        """Return the dates of target rows matching this batch's keys, with None for null dates."""
        day = day_of(self.table.date_column).alias("day")
        if self.is_small:
            matches = self.matched_in(target).select(day)
        else:
            key = col(self.key)
            target_blocks = self._in_range(target).groupBy(
                block_start(key).alias(BLOCK), day
            )
            masks = target_blocks.agg(bit_or(bit_mask(key)).alias("stored"))
            masks = masks.join(build_key_masks(self.key, offered=self.rows), BLOCK)
            matches = masks.where(col("stored").bitwiseAND(col("offered")) != 0)
        return distinct_days(matches, "day")

    def matched_in(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose key is in this batch."""
        return self._in_range(target).join(self._keys(self.rows), self.key, "left_semi")

    def unmatched_in(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose key is not in this batch."""
        return target.join(self._keys(self.rows), self.key, "left_anti")

    def missing_from(self, target: DataFrame) -> DataFrame:
        """Return batch rows whose key is not in the target. Keys must be unique on both sides."""
        if self.is_small:
            return self.rows.join(
                self._keys(self.matched_in(target)), self.key, "left_anti"
            )
        flagged = flag_existing_keys(
            self.rows, self._in_range(target), self.key, "_stored"
        )
        return flagged.where(~col("_stored")).drop("_stored")

    def _in_range(self, target: DataFrame) -> DataFrame:
        return target.where(col(self.key).between(self.lowest_key, self.highest_key))

    def _keys(self, rows: DataFrame) -> DataFrame:
        """Select join keys, broadcast if the batch is small. `rows` must not exceed its size."""
        keys = rows.select(self.key)
        if self.is_small:
            return broadcast(keys)
        return keys.distinct() if self.surplus_rows else keys

"""Window functions over a whole table, or over groups too large for one task.

Rows are range-partitioned into slices of similar size. Each function is evaluated per slice, and
a summary of one or two rows per slice propagates its state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import stage

SLICE = "_slice"
SEQUENCE = "_sequence"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into a per-slice result and state carried between slices."""

    within: Callable[[WindowSpec], Column]
    """Computes the local result, using only the row's own slice."""
    summary: Column
    """Aggregates a slice into the state needed by other slices."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the state carried into a slice from the summaries and a window ordered by slice."""
    combine: Callable[[Column, Column], Column]
    """Combines the local result with the carried state, which is null if there is none."""


@dataclass(frozen=True)
class OrderedRows:
    """Rows globally ordered by `SLICE`, then by a `SEQUENCE` that increases within each slice."""

    sliced: DataFrame
    groups: tuple[str, ...] = ()
    cut_groups: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[Column | str], groups: Sequence[str] = ()
    ) -> OrderedRows:
        """Sort rows by `order_by` within `groups`.

        Range bounds are sampled, so the result is staged to give all downstream steps and retried
        tasks the same slice boundaries. Ties are broken by input partition ID, so even a run of
        identical rows is distributed across tasks.
        """
        sliced = stage(
            df.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*groups, *order_by, "_origin")
            .sortWithinPartitions(*groups, *order_by)
            .withColumns(
                {SLICE: spark_partition_id(), SEQUENCE: monotonically_increasing_id()}
            )
            .drop("_origin")
        )
        if not groups:
            return cls(sliced)
        # A group that spans a boundary must be the first group of some slice.
        first_groups = sliced.groupBy(SLICE).agg(F.min(struct(*groups)).alias("group"))
        return cls(sliced, tuple(groups), first_groups.select("group.*"))

    @property
    def rows(self) -> DataFrame:
        """The rows without the internal `SLICE` and `SEQUENCE` columns."""
        return self.sliced.drop(SLICE, SEQUENCE)

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows, preserving their order."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **measures: WindowMeasure) -> OrderedRows:
        """Add a column for each measure."""
        keys = [SLICE, *self.groups]
        window = Window.partitionBy(*keys).orderBy(SEQUENCE)
        local = self.sliced.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        joined = join_null_safe(local, broadcast(self._carries(measures)), keys, "left")
        result_cols = {
            name: measure.combine(col(name), col("_carry")[name])
            for name, measure in measures.items()
        }
        return replace(self, sliced=joined.withColumns(result_cols).drop("_carry"))

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the carried state: at most two rows per slice, for its first and last groups."""
        df = self.sliced
        if self.groups:
            df = join_null_safe(
                df, broadcast(self.cut_groups), self.groups, "left_semi"
            )
        summaries = df.groupBy(SLICE, *self.groups).agg(
            *(measure.summary.alias(name) for name, measure in measures.items())
        )
        window = Window.partitionBy(*self.groups).orderBy(SLICE)
        carry_cols = [
            m.carry(col(name), window).alias(name) for name, m in measures.items()
        ]
        return summaries.select(
            SLICE, *self.groups, struct(*carry_cols).alias("_carry")
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(value: Column, carry: Column) -> Column:
    return value + coalesce(carry, lit(0))


def global_row_number() -> WindowMeasure:
    """Number rows from 1 without another shuffle. Only valid for ungrouped, unfiltered rows."""
    return WindowMeasure(
        within=lambda _: col(SEQUENCE),
        summary=struct(count("*").alias("rows"), F.min(SEQUENCE).alias("start")),
        carry=lambda s, window: _add_carry(
            1 - s["start"], F.sum(s["rows"]).over(_preceding_frame(window))
        ),
        combine=_add_carry,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the cumulative sum up to and including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(_preceding_frame(window)),
        combine=lambda local, carry: coalesce(local + carry, local, carry),
    )


def overall_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum over the row's entire group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(_unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=max_by(value, when(value.isNotNull(), col(SEQUENCE))),
        carry=lambda last_value, window: last(last_value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Get the next row's value, like `lead`. The value must never be null."""
    return WindowMeasure(
        within=lambda window: lead(value).over(window),
        summary=min_by(value, SEQUENCE),
        carry=lambda first_value, window: lead(first_value).over(window),
        combine=coalesce,
    )


def dense_rank(value: str) -> WindowMeasure:
    """Compute the 1-based dense rank. `value` must be the sort column and contain no nulls."""

    def local_rank(window: WindowSpec) -> Column:
        is_new_value = ~col(value).eqNullSafe(lag(value).over(window))
        return count_if(is_new_value).over(_cumulative_frame(window))

    def rank_offset(summary: Column, window: WindowSpec) -> Column:
        # A tie that spans a slice boundary is counted in both slices.
        continues_tie = summary["first"] == lag(summary["last"]).over(window)
        double_counted = count_if(continues_tie).over(_cumulative_frame(window))
        return _add_carry(
            -double_counted, F.sum(summary["ranks"]).over(_preceding_frame(window))
        )

    summary = struct(
        min_by(value, SEQUENCE).alias("first"),
        max_by(value, SEQUENCE).alias("last"),
        count_distinct(value).alias("ranks"),
    )
    return WindowMeasure(local_rank, summary, rank_offset, _add_carry)

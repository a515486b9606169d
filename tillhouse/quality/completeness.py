"""Source-to-target completeness checks.

Most checks aggregate to daily row counts first, so later steps process one row per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    nullif,
    sequence,
    shiftleft,
    struct,
    when,
)

from tillhouse.functions.dates import date_literal, date_in_list, watermark_or_default
from tillhouse.functions.money import money_sum
from tillhouse.operators.bitsets import (
    BLOCK,
    lower_bits_mask,
    flag_existing_keys,
    max_in_mask,
    mask_contains,
    build_key_masks,
    explode_mask,
)
from tillhouse.operators.diff import find_differing_days
from tillhouse.operators.ordered import OrderedRows, previous_non_null
from tillhouse.tables import LOADED_ROWS

# Number of preceding weeks in the same-weekday baseline for daily volume.
BASELINE_WEEKS = 4


def load_summary(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with both row counts, whether they match, and the target's date range."""
    is_target = col("loaded")
    return _union_source_and_target(source, target, "fecha").agg(
        count_if(~is_target).alias("filas_crudas"),
        count_if(is_target).alias("filas_limpias"),
        (count_if(~is_target) == count_if(is_target)).alias("counts_match"),
        F.min(when(is_target, col("fecha"))).alias("min_fecha_limpias"),
        F.max(when(is_target, col("fecha"))).alias("max_fecha_limpias"),
    )


def rows_per_day(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return both row counts and their difference for each day in either table, newest first."""
    shortfall = col("filas_crudas") - col("filas_limpias")
    return (
        _day_counts(source, target)
        .withColumn("shortfall", shortfall)
        .orderBy(desc("fecha"))
    )


def find_missing_days(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find date gaps in the target. A gap with zero `source_rows` means the shop was closed."""
    date_window = Window.orderBy("fecha")
    unloaded_count = when(col("filas_limpias") == 0, col("filas_crudas")).otherwise(0)
    loaded_days = (
        _day_counts(source, target)
        .withColumn("unloaded_so_far", F.sum(unloaded_count).over(date_window))
        .where(col("filas_limpias") > 0)
    )
    gaps = loaded_days.select(
        date_add(lag("fecha").over(date_window), 1).alias("gap_start"),
        date_sub("fecha", 1).alias("gap_end"),
        (datediff("fecha", lag("fecha").over(date_window)) - 1).alias("gap_days"),
        (col("unloaded_so_far") - lag("unloaded_so_far").over(date_window)).alias(
            "source_rows"
        ),
    )
    return gaps.where(col("gap_days") > 0)


def find_id_gaps(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find gaps within the target's id range and count the missing ids present in the source.

    Each gap is identified by the preceding loaded id. Ids are shuffled and sorted as bitmasks. Only
    the relevant ones are exploded: source ids inside a gap and the loaded id that follows it.
    """
    id_ = col("id")
    block = col(BLOCK)
    target_mask = col("in_target")
    masks = OrderedRows.of(
        build_key_masks("id", in_source=source, in_target=target), [BLOCK]
    )
    masks = masks.with_columns(
        in_earlier_blocks=previous_non_null(max_in_mask(block, target_mask))
    ).rows

    consecutive_mask = target_mask.bitwiseAND(shiftleft(target_mask, 1))
    candidate_mask = target_mask.bitwiseOR(col("in_source")).bitwiseXOR(
        consecutive_mask
    )
    previous_id_in_block = max_in_mask(
        block, target_mask.bitwiseAND(lower_bits_mask(id_))
    )
    ids = explode_mask(masks, candidate_mask, "id").select(
        "id",
        mask_contains(target_mask, id_).alias("loaded"),
        (coalesce(previous_id_in_block, "in_earlier_blocks") + 1).alias("first_id"),
    )
    gaps = ids.groupBy("first_id").agg(
        F.max(when(col("loaded"), id_)).alias("next_loaded"),
        count_if(~col("loaded")).alias("in_source"),
    )
    return gaps.where(col("next_loaded") > col("first_id")).select(
        "first_id",
        (col("next_loaded") - 1).alias("last_id"),
        (col("next_loaded") - col("first_id")).alias("missing_ids"),
        "in_source",
    )


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Classify mismatched ids as 'pending', 'missed', or 'deleted' or 'changed' in the source.

    A mismatched id makes its day differ on each side that contains it, so only differing days need
    to be joined.
    """
    is_differing_day = date_in_list(
        "fecha", find_differing_days(source, target, "fecha")
    )
    values = struct(*LOADED_ROWS.value_columns)
    source_row = col("new")
    target_row = col("old")
    mismatches = (
        source.where(is_differing_day)
        .select("id", values.alias("new"))
        .join(
            target.where(is_differing_day).select("id", values.alias("old")),
            "id",
            "full",
        )
        .where(~source_row.eqNullSafe(target_row))
    )
    watermark = target.agg(watermark_or_default("fecha")).scalar()
    status = (
        when(source_row.isNull(), "deleted")
        .when(target_row.isNotNull(), "changed")
        .when(source_row["fecha"] > watermark, "pending")
        .otherwise("missed")
    )
    changed_columns = [
        when(source_row[name] != target_row[name], name)
        for name in LOADED_ROWS.value_columns
    ]
    return mismatches.select(
        "id",
        status.alias("status"),
        nullif(concat_ws(",", *changed_columns), lit("")).alias("changed_columns"),
        source_row["fecha"].alias("source_fecha"),
        target_row["fecha"].alias("target_fecha"),
        source_row["monto"].alias("source_monto"),
        target_row["monto"].alias("target_monto"),
    )


def append_dry_run(source: DataFrame, target: DataFrame) -> DataFrame:
    """Report what a load and its rerun would insert and leave missing under each append rule.

    The tables are compared once. Both runs of all three rules are then simulated on the resulting
    daily aggregates.
    """
    is_loaded = col("known")
    daily_counts = (
        flag_existing_keys(source, target, "id", "known")
        .groupBy("fecha")
        .agg(
            count_if(is_loaded).alias("known_rows"),
            count_if(~is_loaded).alias("new_rows"),
            F.sum(when(~is_loaded, col("monto"))).alias("new_monto"),
        )
    )
    # Add a placeholder row so that every rule appears in the output even if the source is empty.
    placeholder = source.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("new_rows")
    )
    daily_counts = daily_counts.unionByName(
        placeholder, allowMissingColumns=True
    ).select(
        "*",
        explode(lit(["strict", "overlap", "missing"])).alias("rule"),
        target.agg(watermark_or_default("fecha")).scalar().alias("watermark"),
    )
    simulated = _simulate_load(_simulate_load(daily_counts, "first"), "second")
    return simulated.groupBy("rule").agg(
        bool_or("first_refused").alias("refused"),
        F.sum("first_run").alias("first_run"),
        F.sum("second_run").alias("second_run"),
        F.sum("new_rows").alias("left_missing"),
        money_sum(when(col("new_rows") > 0, col("new_monto"))).alias("left_monto"),
    )


def _simulate_load(daily_counts: DataFrame, run: str) -> DataFrame:
    """Simulate one load per rule, recording daily results and updating the counts and watermark."""
    rule = col("rule")
    day = col("fecha")
    watermark = col("watermark")
    rule_window = Window.partitionBy("rule")
    is_selected = when(rule == "strict", day > watermark).when(
        rule == "overlap", day >= watermark
    )
    is_selected = is_selected.otherwise(True)
    is_rejected = (
        count_if((rule == "strict") & is_selected & (col("known_rows") > 0)).over(
            rule_window
        )
        > 0
    )
    rows_to_insert = when(is_selected & ~is_rejected, col("new_rows")).otherwise(0)
    inserted_count = col(f"{run}_run")
    return daily_counts.withColumns(
        {f"{run}_refused": is_rejected, f"{run}_run": rows_to_insert}
    ).withColumns(
        {
            "known_rows": col("known_rows") + inserted_count,
            "new_rows": col("new_rows") - inserted_count,
            "watermark": greatest(
                watermark, F.max(when(inserted_count > 0, day)).over(rule_window)
            ),
        }
    )


def volume_alerts(target: DataFrame, weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Find days with under half or over twice the mean row count of that weekday in prior weeks."""
    daily_counts = target.groupBy("fecha").agg(count("*").alias("rows"))
    global_window = Window.partitionBy()
    daily_counts = daily_counts.withColumns(
        {
            "first": F.min("fecha").over(global_window),
            "last": F.max("fecha").over(global_window),
        }
    )
    # Fan out each count to its own day and to the later days whose baseline includes it. An empty
    # day with an empty baseline is not an anomaly, so no date spine is needed.
    lagged_counts = daily_counts.withColumn(
        "lag", explode(sequence(lit(0), lit(7 * weeks), lit(7)))
    )
    evaluation_date = date_add("fecha", "lag")
    actual_count = F.sum(when(col("lag") == 0, col("rows")).otherwise(0))
    comparison = (
        lagged_counts.where(
            evaluation_date.between(date_add("first", 7 * weeks), col("last"))
        )
        .groupBy(evaluation_date.alias("fecha"))
        .agg(
            actual_count.alias("filas"), (F.sum("rows") - actual_count).alias("earlier")
        )
    )
    scaled_count = col("filas") * weeks
    baseline_total = col("earlier")
    direction = when(scaled_count * 2 < baseline_total, "low").when(
        scaled_count > baseline_total * 2, "high"
    )
    expected_count = (baseline_total.cast("decimal(20,0)") / weeks).cast(
        "decimal(18,2)"
    )
    alerts = comparison.select(
        "fecha",
        "filas",
        expected_count.alias("expected_filas"),
        direction.alias("direction"),
    )
    return alerts.dropna(subset="direction")


def run_quality_checks(
    source: DataFrame, target: DataFrame, today: date, max_days_behind: int = 1
) -> DataFrame:
    """Run the target's quality gate checks and report whether each one `passed`.

    All checks share one scan of both tables' dates, so they are cheap enough to run after every
    load. A target with no rows on or before `today` fails `days_behind` with a null `found`.
    """
    day = col("fecha")
    source_count = col("filas_crudas")
    target_count = col("filas_limpias")
    is_due = day <= date_literal(today)

    def sum_if(value: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    latest_date = F.max(when(is_due & (target_count > 0), day))
    checks = {
        "days_behind": (datediff(date_literal(today), latest_date), max_days_behind),
        "days_not_loaded": (count_if(is_due & (target_count == 0)), 0),
        "rows_lacking": (
            sum_if(source_count - target_count, is_due & (source_count > target_count)),
            0,
        ),
        "rows_in_excess": (
            sum_if(target_count - source_count, is_due & (target_count > source_count)),
            0,
        ),
        "future_rows": (sum_if(target_count, ~is_due), 0),
    }
    results = [
        struct(
            lit(name).alias("condition"),
            metric.cast("bigint").alias("found"),
            lit(threshold).cast("bigint").alias("allowed"),
            coalesce(metric <= threshold, lit(False)).alias("passed"),
        )
        for name, (metric, threshold) in checks.items()
    ]
    summary = _day_counts(source, target).agg(array(*results).alias("verdicts"))
    return summary.select(inline("verdicts"))


def _union_source_and_target(
    source: DataFrame, target: DataFrame, *columns: str
) -> DataFrame:
    """Union the given columns of both tables, setting `loaded` to true for target rows."""
    return source.select(*columns, lit(False).alias("loaded")).unionByName(
        target.select(*columns, lit(True).alias("loaded"))
    )


def _day_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    is_target = col("loaded")
    counts = count_if(~is_target).alias("filas_crudas"), count_if(is_target).alias(
        "filas_limpias"
    )
    return (
        _union_source_and_target(source, target, "fecha").groupBy("fecha").agg(*counts)
    )

"""Run the row loads against scratch copies of the input tables in a data directory."""

import logging
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from tillhouse.errors import ConstraintViolationError
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import money_sum
from tillhouse.operators.reports import with_labels, union_all
from tillhouse.plans import drills, feeds, repair, row_loads
from tillhouse.plans.changes import with_action, with_inserted_flag, written_rows
from tillhouse.plans.runs import record_run, run_history
from tillhouse.plans.setup import copy_inputs
from tillhouse.plans.watermarks import get_stored_watermark
from tillhouse.quality.completeness import load_summary
from tillhouse.sources.inputs import (
    AS_OF,
    split_by_arrival_date,
    create_literal_df,
    read_input,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CONTROL,
    FUTURE_DATED_ROWS,
    LOADED_ROWS,
    ROW_FEED,
    RUN_LOG,
    SOURCE_ROWS,
)

log = logging.getLogger(__name__)


def load_full_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the target with the source and return it with new ids flagged.

    This also applies updates and deletes. The old rows stay readable until the new ones are fully
    written and their keys validated.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    before = warehouse.snapshot()
    row_loads.load_full(warehouse, read_input(spark, data_dir, SOURCE_ROWS))
    return with_inserted_flag(before, warehouse.snapshot(), LOADED_ROWS)


def load_append_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows after the watermark and return the target, unchanged if the load is rejected.

    The watermark is the target's latest date. This is the cheapest strategy, but it misses
    late-arriving sales for days already loaded. `inserted` flags the appended rows.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    before = warehouse.snapshot()
    try:
        row_loads.append_strict(warehouse, read_input(spark, data_dir, SOURCE_ROWS))
    except ConstraintViolationError as exc:
        log.warning("Load refused: %s", exc)
    return with_inserted_flag(before, warehouse.snapshot(), LOADED_ROWS)


def load_append_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new ids dated on or after the watermark and return the target with inserts flagged.

    Rereading the watermark day picks up that day's sales that arrived after the previous load.
    Existing rows are never updated.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    before = warehouse.snapshot()
    row_loads.append_overlap(warehouse, read_input(spark, data_dir, SOURCE_ROWS))
    return with_inserted_flag(before, warehouse.snapshot(), LOADED_ROWS)


def load_append_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all missing ids regardless of date and return the target with inserts flagged.

    This compares all ids in both tables, so it suits an occasional backfill alongside a daily load.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    before = warehouse.snapshot()
    row_loads.append_missing(warehouse, read_input(spark, data_dir, SOURCE_ROWS))
    return with_inserted_flag(before, warehouse.snapshot(), LOADED_ROWS)


def load_upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows dated on or after the watermark and return the target with each row's action.

    `action` is 'inserted', 'updated' or 'kept'. An update that changes a sale's date removes it
    from its old partition. The target is partitioned by day, and only partitions containing an
    updated row are rewritten.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS, grain="day")
    before = warehouse.snapshot()
    row_loads.upsert_recent(warehouse, read_input(spark, data_dir, SOURCE_ROWS))
    return with_action(before, warehouse.snapshot(), LOADED_ROWS)


def load_append_controlled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load from the control table's watermark; return appended rows with old and new watermarks.

    Unlike a derived watermark, a stored one can be reset manually to pick up late-arriving rows.
    It advances to the latest date read and is committed together with the rows.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS, CONTROL)
    before = warehouse.snapshot()
    report = row_loads.append_controlled(
        warehouse, read_input(spark, data_dir, SOURCE_ROWS)
    )
    after = warehouse.snapshot()
    return written_rows(before, after, LOADED_ROWS).select(
        "*",
        date_literal(report.watermark).alias("watermark_before"),
        date_literal(get_stored_watermark(after, LOADED_ROWS.name)).alias(
            "watermark_after"
        ),
    )


def append_future_guard(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load new rows up to today, quarantine future-dated ones, and return both with their status.

    `status` is 'loaded' or 'held'. Without this guard, one sale with a mistyped year would advance
    the watermark and block all further loads.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    before = warehouse.snapshot()
    row_loads.append_until_today(
        warehouse, read_input(spark, data_dir, SOURCE_ROWS), today=today
    )
    after = warehouse.snapshot()
    return union_all(
        written_rows(before, after, table).withColumn("status", lit(status))
        for table, status in ((LOADED_ROWS, "loaded"), (FUTURE_DATED_ROWS, "held"))
    )


def append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the latest day is written, rerun the load, and return daily totals.

    A watermark derived from the partial write would skip all earlier days. The restart completes
    the same load instead; `inserted` counts the rows it added for each day.
    """
    source_df = read_input(spark, data_dir, SOURCE_ROWS)
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    before = warehouse.snapshot()
    with drills.stop_after_writing(
        warehouse, LOADED_ROWS, latest_day_only=True
    ) as failing_warehouse:
        row_loads.append_overlap(failing_warehouse, source_df)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    row_loads.append_overlap(reopened_warehouse, source_df)
    target_df = with_inserted_flag(before, reopened_warehouse.snapshot(), LOADED_ROWS)
    return target_df.groupBy("fecha").agg(
        count("*").alias("filas"),
        money_sum("monto").alias("total_monto"),
        count_if("inserted").alias("inserted"),
    )


def append_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty target in 180-day chunks and return one row per committed chunk.

    An initial load covering years of sales may not fit in one run. Each chunk is committed
    separately, so an interruption loses only the chunk in progress.
    """
    warehouse = Warehouse.scratch(spark)
    chunks = row_loads.catch_up(warehouse, read_input(spark, data_dir, SOURCE_ROWS))
    report_rows = [
        (chunk_no, *astuple(chunk), warehouse.read(LOADED_ROWS).count())
        for chunk_no, chunk in enumerate(chunks, start=1)
    ]
    return create_literal_df(
        spark,
        report_rows,
        "round_no int, watermark date, first_date date, last_date date, inserted bigint,"
        " target_rows bigint",
    )


def append_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each feed batch atomically and return its validation counts and commit status.

    A single null, duplicate id or existing id rejects the whole batch, as database constraints
    would. Later batches are still processed.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    report_rows = []
    for arrival_date, batch_df in split_by_arrival_date(
        read_input(spark, data_dir, ROW_FEED)
    ):
        result = feeds.append_atomically(warehouse, batch_df)
        report_rows.append(
            (arrival_date, *astuple(result), warehouse.read(LOADED_ROWS).count())
        )
    return create_literal_df(
        spark,
        report_rows,
        "delivery date, offered bigint, null_rows bigint, repeated_ids bigint, known_ids bigint,"
        " committed boolean, target_rows bigint",
    )


def append_job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append job end to end on empty tables and return the table state after each run.

    For each batch, the first complete record per id is inserted into the source, followed by a
    strict load. The difference between `filas_crudas` and `filas_limpias` is the number of
    late-arriving rows that this strategy misses.
    """
    warehouse = Warehouse.scratch(spark)
    runs = feeds.run_append_job(warehouse, read_input(spark, data_dir, ROW_FEED))
    summary_dfs = []
    for run_no, (arrival_date, report) in enumerate(runs):
        after = warehouse.snapshot()
        summary_df = load_summary(after.read(SOURCE_ROWS), after.read(LOADED_ROWS))
        labels = {
            "run_no": run_no,
            "delivery": date_literal(arrival_date),
            "watermark": date_literal(report.watermark),
            "inserted": lit(report.rows_written).cast("bigint"),
        }
        summary_dfs.append(with_labels(summary_df.drop("counts_match"), **labels))
    column_renames = {
        "min_fecha_limpias": "min_fecha",
        "max_fecha_limpias": "max_fecha",
    }
    return union_all(summary_dfs).withColumnsRenamed(column_renames)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run several load strategies in sequence against one target and return the run log.

    The runs are two overlap loads, a backfill of missing ids and a full load. The log records each
    run's watermark, rows read, rows written and duration.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    source_df = read_input(spark, data_dir, SOURCE_ROWS)
    for strategy in ("overlap", "overlap", "missing", "full"):
        record_run(warehouse, row_loads.load_rows(warehouse, source_df, strategy))
    return run_history(warehouse.read(RUN_LOG), LOADED_ROWS)


def repair_target_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target with the source and return the days that were overwritten.

    An updated row counts as removed on its old date and added on its new one. A mismatched day is
    detected even if its row count and total match the source.
    """
    warehouse = copy_inputs(spark, data_dir, LOADED_ROWS)
    return repair.repair_days(warehouse, read_input(spark, data_dir, SOURCE_ROWS))

"""Test load strategies for sale rows, including failure recovery and idempotency."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from tests.shop import ROWS, TODAY
from tests.support import (
    assert_rows,
    day,
    make_df,
    collect_rows,
    make_feed_message,
    parse_decimal,
    make_sale_row,
    overwrite_table,
)
from tillhouse.errors import ConstraintViolationError
from tillhouse.functions.dates import INITIAL_WATERMARK
from tillhouse.plans import drills, feeds, row_loads
from tillhouse.plans.changes import with_action
from tillhouse.plans.repair import repair_days
from tillhouse.plans.runs import format_run_log
from tillhouse.quality.completeness import load_summary
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CONTROL,
    FUTURE_DATED_ROWS,
    LOADED_ROWS,
    REJECTED_MESSAGES,
    ROW_FEED,
    RUN_LOG,
    SOURCE_ROWS,
    STORED_TABLES,
)


@pytest.fixture
def source(spark):
    return lambda *rows: make_df(spark, SOURCE_ROWS, rows)


@pytest.fixture
def loaded(warehouse):
    overwrite_table(warehouse, LOADED_ROWS, ROWS)
    return warehouse


def test_strict_append_loads_three_days_incrementally(warehouse, source):
    reports = [
        row_loads.append_strict(warehouse, source(*ROWS[:n])) for n in (0, 3, 6, 9, 9)
    ]
    assert [report.rows_written for report in reports] == [0, 3, 3, 3, 0]
    assert (reports[0].watermark, reports[-1].watermark) == (INITIAL_WATERMARK, TODAY)
    target_df = warehouse.read(LOADED_ROWS)
    assert collect_rows(load_summary(source(*ROWS), target_df)) == [
        (9, 9, True, day("2025-09-16"), TODAY)
    ]
    assert target_df.agg(F.sum("monto")).first()[0] == parse_decimal("839.35")


def test_append_strategies_have_increasing_lookback(loaded, source):
    same_day_rows = [
        make_sale_row(10, "2025-09-18", "50.00"),
        make_sale_row(11, "2025-09-18", "70.00"),
    ]
    source_df = source(
        *ROWS,
        *same_day_rows,
        make_sale_row(12, "2025-09-17"),
        make_sale_row(13, "1900-01-01"),
    )
    assert row_loads.append_strict(loaded, source_df).rows_written == 0
    assert row_loads.append_overlap(loaded, source_df).rows_written == 2
    assert row_loads.append_overlap(loaded, source_df).rows_written == 0
    assert row_loads.append_overlap(loaded, source_df, overlap_days=1).rows_written == 1
    assert row_loads.append_missing(loaded, source_df).rows_written == 1


def test_existing_id_with_new_date_fails_only_strict_load(loaded, source):
    source_df = source(make_sale_row(1, "2025-09-19"), make_sale_row(10, "2025-09-19"))
    with pytest.raises(ConstraintViolationError, match="already stored"):
        row_loads.append_strict(loaded, source_df)
    assert_rows(loaded.read(LOADED_ROWS), ROWS)
    assert row_loads.append_overlap(loaded, source_df).rows_written == 1


@pytest.mark.parametrize("rule", row_loads.LOAD_STRATEGIES)
def test_all_strategies_reject_duplicate_source_ids(loaded, source, rule):
    source_df = source(make_sale_row(10, "2025-09-19"), make_sale_row(10, "2025-09-20"))
    with pytest.raises(ConstraintViolationError, match="repeated keys"):
        row_loads.load_rows(loaded, source_df, rule.upper())
    assert loaded.snapshot().version == 1


def test_unknown_strategy_raises_error(warehouse):
    with pytest.raises(ValueError, match="strict"):
        row_loads.load_rows(warehouse, SOURCE_ROWS, "ful")


def test_full_load_write_failure_preserves_existing_rows(loaded, source):
    failing_amount = when(col("id") < 9, col("monto")).otherwise(
        raise_error("disk is gone")
    )
    source_df = (
        source(*ROWS)
        .repartition(3)
        .withColumn("monto", coalesce(failing_amount, lit(0)))
    )
    with pytest.raises(PySparkException, match="disk is gone"):
        row_loads.load_full(loaded, source_df)
    assert_rows(loaded.read(LOADED_ROWS), ROWS)


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
def test_upsert_moves_row_between_month_partitions(request, session):
    warehouse = Warehouse.scratch(request.getfixturevalue(session))
    unchanged = make_sale_row(30, "2025-02-01")
    overwrite_table(
        warehouse, LOADED_ROWS, [make_sale_row(20, "2025-01-01"), unchanged, *ROWS[7:]]
    )
    before = warehouse.snapshot()
    moved = make_sale_row(20, "2025-09-18")
    corrected = make_sale_row(9, "2025-09-18", "5.00")
    inserted = make_sale_row(40, "2025-09-18")
    overwrite_table(warehouse, SOURCE_ROWS, [moved, corrected, inserted, ROWS[7]])
    for expected_written in (3, 0):
        assert (
            row_loads.upsert_recent(warehouse, SOURCE_ROWS).rows_written
            == expected_written
        )
        assert warehouse.snapshot().version == 3
        expected_actions = [
            (moved, "updated"),
            (corrected, "updated"),
            (inserted, "inserted"),
        ]
        expected_actions += [(unchanged, "kept"), (ROWS[7], "kept")]
        result_df = with_action(before, warehouse.snapshot(), LOADED_ROWS)
        assert_rows(result_df, [(*row, action) for row, action in expected_actions])
    february = [before.period_of(day("2025-02-01"))]
    after = warehouse.snapshot()
    assert after.folders(LOADED_ROWS, february) == before.folders(LOADED_ROWS, february)


def test_lagging_control_watermark_loads_late_arriving_rows(loaded, source):
    last_updated = datetime(2025, 1, 1)
    now = datetime(2025, 9, 19)
    other_control_row = ("totales_diarios", None, last_updated)
    overwrite_table(
        loaded,
        CONTROL,
        [("ventas_limpias", day("2025-09-17"), last_updated), other_control_row],
    )
    source_df = source(
        *ROWS, make_sale_row(10, "2025-09-17"), make_sale_row(11, "2025-09-16")
    )
    for expected_written in (1, 0):
        report = row_loads.append_controlled(
            loaded, source_df, now=now.replace(tzinfo=UTC)
        )
        assert report.rows_written == expected_written
        assert_rows(
            loaded.read(CONTROL), [("ventas_limpias", TODAY, now), other_control_row]
        )


def test_future_dated_rows_are_deferred_until_sale_date(loaded, source):
    current_row = make_sale_row(10, "2025-09-18")
    future_row = make_sale_row(11, "2099-01-01")
    source_df = source(*ROWS, current_row, future_row)
    for _ in range(2):
        row_loads.append_until_today(loaded, source_df, today=TODAY)
        assert_rows(loaded.read(LOADED_ROWS), [*ROWS, current_row])
        assert_rows(loaded.read(FUTURE_DATED_ROWS), [future_row])
    assert (
        row_loads.append_until_today(
            loaded, source_df, today=day("2099-01-01")
        ).rows_written
        == 1
    )


def test_partial_write_does_not_advance_watermark(spark, loaded, source):
    new_rows = [
        make_sale_row(10, "2025-09-18"),
        make_sale_row(11, "2025-09-20"),
        make_sale_row(12, "2025-10-01"),
    ]
    with drills.stop_after_writing(
        loaded, LOADED_ROWS, latest_day_only=True
    ) as failing_warehouse:
        row_loads.append_overlap(failing_warehouse, source(*ROWS, *new_rows))
    on_disk_df = spark.read.parquet(
        f"{loaded.root}/{LOADED_ROWS.name}", recursiveFileLookup=True
    )
    assert_rows(on_disk_df, [*ROWS, new_rows[-1]])
    reopened = Warehouse(spark, loaded.root)
    assert (
        row_loads.append_overlap(reopened, source(*ROWS, *new_rows)).watermark == TODAY
    )
    assert_rows(reopened.read(LOADED_ROWS), ROWS + new_rows)
    rerun_report = row_loads.append_overlap(reopened, source(*ROWS, *new_rows))
    assert (rerun_report.watermark, rerun_report.rows_written) == (day("2025-10-01"), 0)


def test_catch_up_resumes_after_interruption(spark, warehouse, source):
    source_df = source(
        make_sale_row(0, "1900-01-01"), *ROWS, make_sale_row(10, "2099-01-01")
    )
    assert next(row_loads.catch_up(warehouse, source_df, days=2)).inserted == 6
    reopened = Warehouse(spark, warehouse.root)
    assert [
        batch.inserted for batch in row_loads.catch_up(reopened, source_df, days=2)
    ] == [3, 1]
    assert list(row_loads.catch_up(reopened, source_df, days=2)) == []
    assert reopened.read(LOADED_ROWS).count() == 10


def test_repair_reconciles_target_with_source(loaded, source):
    source_rows = [
        *ROWS[3:8],
        make_sale_row(9, "2025-09-18", "1.00"),
        make_sale_row(10, "2020-01-01"),
    ]
    assert_rows(
        repair_days(loaded, source(*source_rows)),
        [
            (day("2020-01-01"), 0, 0, 1, 1),
            (day("2025-09-16"), 3, 3, 0, 0),
            (TODAY, 3, 1, 1, 3),
        ],
    )
    assert_rows(loaded.read(LOADED_ROWS), source_rows)
    assert repair_days(loaded, source(*source_rows)).isEmpty()
    assert loaded.snapshot().version == 2


@pytest.mark.parametrize(
    "extra",
    [[make_sale_row(10, "2020-01-01")] * 2, [make_sale_row(1, "2020-01-01")]],
    ids=["exact copies", "in another month"],
)
def test_repair_rejects_duplicate_source_keys(loaded, source, extra):
    with pytest.raises(ConstraintViolationError, match="keys"):
        repair_days(loaded, source(*ROWS, *extra))
    assert_rows(loaded.read(LOADED_ROWS), ROWS)


def test_delivery_is_appended_atomically(loaded, source):
    valid_row = make_sale_row(10, "2020-01-01")
    invalid_df = source(valid_row, ROWS[0], ROWS[0], make_sale_row(11, None))
    assert feeds.append_atomically(loaded, invalid_df) == feeds.DeliveryResult(
        4, 1, 1, 1, committed=False
    )
    assert_rows(loaded.read(LOADED_ROWS), ROWS)
    assert feeds.append_atomically(loaded, source(valid_row)).committed
    assert_rows(loaded.read(LOADED_ROWS), [*ROWS, valid_row])


def test_append_job_quarantines_rejects_logs_runs_and_is_idempotent(spark, warehouse):
    first = make_feed_message(1, "2025-09-16 10:00", 1, "2025-09-16")
    resent = make_feed_message(2, "2025-09-16 11:00", 1, "2025-09-16", "9.00")
    invalid = make_feed_message(3, "2025-09-16 09:00", 1, None)
    feed_df = make_df(spark, ROW_FEED, [first, first, first, resent, invalid])
    assert [
        report.rows_written for _, report in feeds.run_append_job(warehouse, feed_df)
    ] == [0, 1]
    assert_rows(warehouse.read(LOADED_ROWS), [first[2:]])
    assert_rows(
        warehouse.read(REJECTED_MESSAGES),
        [
            (*first, "repeated_id", 2),
            (*resent, "repeated_id", 1),
            (*invalid, "null_value", 1),
        ],
    )
    (latest_log_line,), _ = collect_rows(format_run_log(warehouse.read(RUN_LOG)))
    assert (
        "| ventas_limpias | strict | watermark 1900-01-01 | 1 read, 1 written"
        in latest_log_line
    )

    before = warehouse.snapshot()
    assert [
        report.rows_written for _, report in feeds.run_append_job(warehouse, feed_df)
    ] == [0, 0]
    after = warehouse.snapshot()
    changed_tables = [
        t for t in STORED_TABLES.values() if before.folders(t) != after.folders(t)
    ]
    assert changed_tables == [RUN_LOG]

    late_message = make_feed_message(0, "2025-09-16 08:00", 2, "2025-09-17")
    extended_feed_df = feed_df.union(make_df(spark, ROW_FEED, [late_message]))
    assert [
        report.rows_written
        for _, report in feeds.run_append_job(warehouse, extended_feed_df)
    ] == [0, 1]
    assert warehouse.read(REJECTED_MESSAGES).count() == 3

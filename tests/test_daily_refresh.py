"""Test the daily totals and their watermark across full, incremental and failed refreshes."""

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.shop import SALES, TODAY
from tests.support import (
    assert_rows,
    day,
    make_df,
    collect_rows,
    make_sale,
    overwrite_table,
)
from tillhouse.errors import ConstraintViolationError
from tillhouse.models.daily import daily_totals
from tillhouse.operators.diff import find_differing_days
from tillhouse.plans import changes, daily_refresh, drills
from tillhouse.plans.daily_refresh import PROCESS, refresh_full, refresh_incremental
from tillhouse.plans.runs import retry_on_conflict
from tillhouse.plans.watermarks import get_stored_watermark
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Snapshot, Warehouse, period_of_folder
from tillhouse.tables import (
    CONTROL,
    DAILY_TOTALS,
    INCOMING_SALES,
    RAW_SALES,
    UNDATED_SALES,
)

FIRST = datetime(2025, 9, 18, 6)
SECOND = datetime(2025, 9, 19, 1)
STORED_ROWS = [
    (day("2024-02-01"), 50, 1, FIRST),
    (day("2024-02-15"), 60, 1, FIRST),
    (day("2024-02-20"), 200, 1, FIRST),
]


@pytest.fixture
def source(spark):
    return lambda *sales: make_df(spark, RAW_SALES, sales)


@pytest.fixture
def loaded(warehouse, source):
    """Return a warehouse after a full refresh of the three sample sales."""
    refresh_full(warehouse, source(*SALES), FIRST.replace(tzinfo=UTC))
    return warehouse


def run_second_refresh(warehouse, sales_df):
    return refresh_incremental(warehouse, sales_df, SECOND.replace(tzinfo=UTC))


def watermark(warehouse):
    return get_stored_watermark(warehouse.snapshot(), PROCESS)


def test_new_sale_adds_daily_total_and_advances_watermark(loaded, source):
    assert_rows(loaded.read(DAILY_TOTALS), STORED_ROWS)
    sales_df = source(*SALES, make_sale(1004, "2025-09-18 12:00", "55.00"))
    report = run_second_refresh(loaded, sales_df)
    assert (report.watermark, report.rows_read, report.rows_written) == (
        day("2024-02-20"),
        2,
        2,
    )
    expected = [
        *STORED_ROWS[:2],
        (day("2024-02-20"), 200, 1, SECOND),
        (TODAY, 55, 1, SECOND),
    ]
    assert_rows(loaded.read(DAILY_TOTALS), expected)
    latest_df = daily_refresh.latest_days(loaded.snapshot(), TODAY, n=1)
    assert collect_rows(latest_df) == [(TODAY, 55, 1, TODAY, 1)]

    refresh_incremental(loaded, sales_df, FIRST.replace(tzinfo=UTC))
    assert_rows(loaded.read(DAILY_TOTALS), [*expected[:3], (TODAY, 55, 1, FIRST)])


def test_late_sales_outside_overlap_require_backfill(loaded, source):
    sales_df = source(
        *SALES, make_sale(1, "2024-02-19 00:00"), make_sale(2, "2024-02-18 23:59:59")
    )
    run_second_refresh(loaded, sales_df)
    late_days_filter = "fecha BETWEEN '2024-02-16' AND '2024-02-19'"
    assert loaded.read(DAILY_TOTALS).where(late_days_filter).count() == 1
    control_dirs = loaded.snapshot().folders(CONTROL)
    daily_refresh.backfill(loaded, sales_df, day("2024-02-16"), day("2024-02-18"))
    assert loaded.read(DAILY_TOTALS).where(late_days_filter).count() == 2
    assert loaded.snapshot().folders(CONTROL) == control_dirs


def test_deleting_latest_sales_keeps_daily_total_and_rewinds_watermark(loaded, source):
    run_second_refresh(loaded, source(*SALES[:2], make_sale(1, "2024-02-19")))
    assert_rows(
        loaded.read(DAILY_TOTALS), [*STORED_ROWS, (day("2024-02-19"), 1, 1, SECOND)]
    )
    assert watermark(loaded) == day("2024-02-19")


def test_noop_refresh_leaves_control_row_unchanged(loaded, source):
    run_second_refresh(loaded, source(make_sale(1, None)))
    assert_rows(loaded.read(DAILY_TOTALS), STORED_ROWS)
    assert_rows(loaded.read(CONTROL), [(PROCESS, day("2024-02-20"), FIRST)])


def test_incremental_refresh_does_not_create_control_row(warehouse, source):
    other_process_row = ("another load", TODAY, FIRST)
    overwrite_table(warehouse, CONTROL, [other_process_row])
    assert run_second_refresh(warehouse, source(*SALES)).rows_written == 3
    assert_rows(warehouse.read(CONTROL), [other_process_row])


def test_full_refresh_without_dated_sales_clears_totals_and_watermark(loaded, source):
    other_process_row = ("another load", TODAY, FIRST)
    overwrite_table(loaded, CONTROL, [other_process_row, (PROCESS, TODAY, FIRST)])
    refresh_full(loaded, source(make_sale(1, None)), SECOND.replace(tzinfo=UTC))
    assert loaded.read(DAILY_TOTALS).isEmpty()
    assert_rows(loaded.read(CONTROL), [other_process_row, (PROCESS, None, SECOND)])
    assert_rows(loaded.read(UNDATED_SALES), [make_sale(1, None)])


def test_full_refresh_from_warehouse_quarantines_undated_sales(warehouse):
    overwrite_table(warehouse, RAW_SALES, [*SALES, make_sale(1, None)])
    refresh_full(warehouse, now=FIRST.replace(tzinfo=UTC))
    assert_rows(warehouse.read(DAILY_TOTALS), STORED_ROWS)
    assert_rows(warehouse.read(UNDATED_SALES), [make_sale(1, None)])


def test_refresh_does_not_commit_on_constraint_violation(loaded, source):
    with pytest.raises(ConstraintViolationError, match="null fecha"):
        refresh_full(
            loaded, source(*SALES, make_sale(1, None)), set_aside_undated=False
        )
    overflow_df = source(
        make_sale(1, "2025-01-01", "9999999999.99", quantity=2_000_000)
    )
    for refresh in (refresh_full, refresh_incremental):
        with pytest.raises(ConstraintViolationError, match="total_monto out of range"):
            refresh(loaded, overflow_df)
    assert loaded.snapshot().version == 1


@pytest.mark.parametrize(
    "latest_day_only", [True, False], ids=["in totals", "before watermark"]
)
def test_interrupted_refresh_commits_nothing_and_needs_no_cleanup(
    spark, loaded, source, latest_day_only
):
    sales_df = source(*SALES, make_sale(1, "2024-02-19"), make_sale(2, "2024-03-01"))
    with drills.stop_after_writing(
        loaded, DAILY_TOTALS, latest_day_only
    ) as failing_warehouse:
        run_second_refresh(failing_warehouse, sales_df)
        pytest.fail("the refresh was not stopped")
    reopened = Warehouse(spark, loaded.root)
    assert_rows(reopened.read(DAILY_TOTALS), STORED_ROWS)
    assert run_second_refresh(reopened, sales_df).watermark == day("2024-02-20")
    assert reopened.read(DAILY_TOTALS).count() == 5


def test_totals_and_watermark_stay_consistent_during_concurrent_refreshes(
    spark, loaded, source
):
    sales_df = source(*SALES, make_sale(1, "2024-03-01"))

    def make_refresh_task(mode):
        return lambda: retry_on_conflict(
            lambda: daily_refresh.refresh(loaded, sales_df, mode)
        )

    def read_states():
        return [
            daily_refresh.summarize_stored_totals(loaded.snapshot()).first()
            for _ in range(6)
        ]

    states, *_ = run_concurrently(
        spark, read_states, make_refresh_task("FULL"), make_refresh_task("ful")
    )
    assert all(state.last_day == state.watermark for state in states)
    assert watermark(loaded) == day("2024-03-01")


def test_correction_refreshes_old_and_new_sale_dates(spark, loaded):
    overwrite_table(loaded, RAW_SALES, SALES)
    corrections = [
        (2, *make_sale(1001, "2023-12-31", "7.00")),
        (1, *make_sale(1001, "2024-02-15", "9.00")),
    ]
    affected_days = daily_refresh.apply_corrections(
        loaded, make_df(spark, INCOMING_SALES, corrections), SECOND.replace(tzinfo=UTC)
    )
    assert affected_days == [day("2023-12-31"), day("2024-02-01")]
    assert_rows(
        loaded.read(DAILY_TOTALS), [(day("2023-12-31"), 7, 1, SECOND), *STORED_ROWS[1:]]
    )
    assert_rows(loaded.read(RAW_SALES), [corrections[0][1:], *SALES[1:]])


def test_refresh_changed_detects_late_updated_and_deleted_sales(warehouse):
    overwrite_table(warehouse, RAW_SALES, [*SALES, make_sale(1, "2023-01-01")])
    refresh_full(warehouse, now=FIRST.replace(tzinfo=UTC))
    corrected = make_sale(
        1002, "2024-02-15 09:10", "31.00", quantity=2, product="mouse"
    )
    overwrite_table(
        warehouse,
        RAW_SALES,
        [*SALES[::2], corrected, make_sale(2, "2023-06-01"), make_sale(3, None)],
    )
    expected = [
        (day("2023-06-01"), 1, 1, SECOND),
        (day("2024-02-15"), 62, 1, SECOND),
        *STORED_ROWS[::2],
    ]
    for days_written in (2, 0):
        report = daily_refresh.refresh_changed(warehouse, SECOND.replace(tzinfo=UTC))
        assert report.rows_written == days_written
        assert_rows(warehouse.read(DAILY_TOTALS), expected)


def test_refresh_changed_drops_sale_inserted_and_deleted_between_runs(warehouse):
    overwrite_table(warehouse, RAW_SALES, SALES)
    daily_refresh.refresh_changed(warehouse)
    overwrite_table(warehouse, RAW_SALES, [*SALES, make_sale(1, "2024-05-01")])
    refresh_incremental(warehouse)
    overwrite_table(warehouse, RAW_SALES, SALES)
    daily_refresh.refresh_changed(warehouse)
    assert_rows(
        warehouse.read(DAILY_TOTALS).drop("last_loaded_at"),
        [row[:3] for row in STORED_ROWS],
    )


def test_refresh_changed_reads_only_rewritten_partitions(spark, source, monkeypatch):
    read_folders = Snapshot.read_folders
    scanned_partitions = []

    def spy_read_folders(snapshot, table, folders):
        if table == RAW_SALES:
            scanned_partitions.extend(map(period_of_folder, folders))
        return read_folders(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "read_folders", spy_read_folders)
    warehouse = Warehouse.scratch(spark, grain="day")
    overwrite_table(warehouse, RAW_SALES, [*SALES, make_sale(1, None)])
    assert daily_refresh.refresh_changed(warehouse).rows_written == 3
    assert sorted(scanned_partitions) == [20240201, 20240215, 20240220]

    scanned_partitions.clear()
    with warehouse.change() as txn:
        updates_df = source(
            SALES[1], make_sale(2, "2024-02-20"), make_sale(3, "2024-03-01")
        )
        txn.replace_periods(RAW_SALES, updates_df, [20240201, 20240215])
    assert daily_refresh.refresh_changed(warehouse).rows_written == 2
    compared = [20240215, 20240215]
    aggregated = [20240220, 20240220, 20240301]
    assert sorted(scanned_partitions) == compared + aggregated


@pytest.mark.parametrize("grain", ["day", "month"])
def test_changed_days_match_full_table_diff(spark, source, grain):
    warehouse = Warehouse.scratch(spark, grain)
    sale_with_nulls = make_sale(2, "0987-06-05", *[None] * 4)
    writes = [
        ([], []),
        ([*SALES, make_sale(1, None), sale_with_nulls, sale_with_nulls], []),
        ([SALES[0], make_sale(3, None), make_sale(4, "1582-10-10")], []),
        ([SALES[1]], ["2024-02-15", "2024-02-20", None]),
        ([], ["0987-06-05"]),
    ]
    for rows, dropped_dates in writes:
        with warehouse.change() as txn:
            partitions = [txn.period_of(day(sale_date)) for sale_date in dropped_dates]
            txn.replace_periods(RAW_SALES, source(*rows), partitions)
        before_df = txn.base.read(RAW_SALES)
        after_df = txn.read(RAW_SALES)
        changed_days = changes.find_changed_days(
            txn, RAW_SALES, txn.base.folders(RAW_SALES)
        )
        assert sorted(changed_days) == find_differing_days(
            before_df, after_df, "fecha_venta"
        )


@given(
    st.lists(
        st.tuples(st.integers(-1, 40), st.integers(-3, 9)), min_size=5, max_size=20
    )
)
def test_incremental_matches_full_refresh_when_late_sales_are_within_overlap(
    spark, arrivals
):
    history = [
        make_sale(-day_of_month, f"2024-02-{day_of_month}")
        for day_of_month in (18, 19, 20)
    ]
    new_sales = [
        make_sale(
            sale_id, str(date(2024, 2, 20) + timedelta(day_offset)), quantity=quantity
        )
        for sale_id, (day_offset, quantity) in enumerate(arrivals)
    ]
    warehouse = Warehouse.scratch(spark)
    all_sales_df = make_df(spark, RAW_SALES, history + new_sales)
    refresh_full(warehouse, make_df(spark, RAW_SALES, history))
    refresh_incremental(warehouse, all_sales_df)
    totals_df = warehouse.read(DAILY_TOTALS).drop("last_loaded_at")
    assert_rows(totals_df, collect_rows(daily_totals(all_sales_df)))

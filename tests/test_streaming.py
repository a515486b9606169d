"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.shop import CUSTOMERS, SALES
from tests.support import (
    assert_rows,
    day,
    make_df,
    collect_rows,
    make_feed_message,
    parse_timestamp,
    parse_decimal,
    run_sql,
    make_sale,
    overwrite_table,
)
from tillhouse.analytics.sketches import trailing_buyers
from tillhouse.catalog import load_equivalent_sql
from tillhouse.models.queries import monthly_revenue_metrics
from tillhouse.plans import drills
from tillhouse.plans.revisions import read_current_rows
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming import queries, rows, totals, traffic
from tillhouse.streaming.inbox import read_inbox, replay_deliveries
from tillhouse.tables import (
    DAILY_BUYERS,
    DAILY_TOTALS,
    LOADED_ROWS,
    MONTHLY_SALES,
    NEW_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    REJECTED_MESSAGES,
    REJECTED_SALES,
    ROW_FEED,
    STAGED_SALES,
    TOP_CUSTOMERS,
    WINDOW_SALES,
)


@pytest.fixture
def deliver(spark):
    """Return a function that writes rows to this test's inbox and returns a stream reading it."""
    inbox_path = scratch_path(spark, "inbox")

    def write_to_inbox(table, *records):
        make_df(spark, table, records).write.parquet(f"{inbox_path}/{uuid4().hex}")
        return read_inbox(spark, inbox_path, table)

    return write_to_inbox


@pytest.fixture(params=[False, True], ids=["before publishing", "after publishing"])
def crash_and_restart(request, monkeypatch, warehouse):
    """Return a function that crashes a job during its next micro-batch, then restarts it."""
    original_publish = Transaction.publish

    def failing_publish(txn):
        if request.param:
            original_publish(txn)
        raise OSError("made-up crash")

    def run_with_restart(job, stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Transaction, "publish", failing_publish)
            job(stream, warehouse).awaitTermination()
        job(stream, warehouse).awaitTermination()

    return run_with_restart


def test_batch_is_applied_exactly_once_after_crash(
    warehouse, deliver, crash_and_restart
):
    totals.keep_monthly_sales(
        deliver(RAW_SALES, SALES[0]), warehouse
    ).awaitTermination()
    crash_and_restart(totals.keep_monthly_sales, deliver(RAW_SALES, SALES[1]))
    monthly_df = read_current_rows(warehouse.snapshot(), MONTHLY_SALES)
    assert_rows(monthly_df, [(1, day("2024-02-01"), 110, 2, 55)])


def test_deduplication_state_survives_crash(warehouse, deliver, crash_and_restart):
    first_message = make_feed_message(1, "2025-09-16 10:00", 1, "2025-09-15")
    crash_and_restart(traffic.keep_feed_traffic, deliver(ROW_FEED, first_message))
    stream = deliver(
        ROW_FEED, first_message, make_feed_message(2, "2025-09-16 10:59", 2, None)
    )
    traffic.keep_feed_traffic(stream, warehouse).awaitTermination()
    hourly_df = traffic.hourly_traffic(warehouse.snapshot())
    assert_rows(hourly_df, [(parse_timestamp("2025-09-16 10:00"), 2, 1, 1)])


def test_traffic_counts_late_and_out_of_order_messages(warehouse, deliver):
    arrival_times = [
        "2025-09-18 10:30",
        "2025-09-18 10:31",
        "2025-09-15 09:59",
        "1900-01-01 00:00",
    ]
    for i, arrival_time in enumerate(arrival_times):
        stream = deliver(ROW_FEED, make_feed_message(i, arrival_time, i, "2025-09-18"))
        traffic.keep_feed_traffic(stream, warehouse).awaitTermination()
    hourly_counts = {
        "2025-09-18 10:00": 2,
        "2025-09-15 09:00": 1,
        "1900-01-01 00:00": 1,
    }
    expected = [
        (parse_timestamp(hour), count, 0, 0) for hour, count in hourly_counts.items()
    ]
    assert_rows(traffic.hourly_traffic(warehouse.snapshot()), expected)


def test_stream_fails_on_checkpoint_mismatch(warehouse, deliver):
    with warehouse.change() as txn:
        txn.set_mark("checkpoint of monthly_sales", "an earlier query")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        totals.keep_monthly_sales(
            deliver(RAW_SALES, *SALES), warehouse
        ).awaitTermination()


@pytest.mark.parametrize(
    ("job", "feed", "target", "query"),
    [
        (rows.append_rows, ROW_FEED, LOADED_ROWS, queries.stream_append),
        (totals.keep_daily_totals, NEW_SALES, DAILY_TOTALS, queries.stream_daily_sales),
    ],
    ids=["append", "daily"],
)
def test_backlogged_deliveries_match_equivalent_sql(
    spark, warehouse, odd_inputs, job, feed, target, query
):
    *_, backlog = replay_deliveries(read_input(spark, odd_inputs, feed), feed)
    job(backlog, warehouse).awaitTermination()
    expected = run_sql(odd_inputs, load_equivalent_sql(query))
    assert_rows(
        warehouse.read(target).select(expected.column_names), collect_rows(expected)
    )


def test_append_uses_same_watermark_across_split_delivery(warehouse, deliver):
    messages = [
        make_feed_message(1, "2025-09-15 10:00", 1, "2025-09-10"),
        make_feed_message(2, "2025-09-16 10:00", 2, "2025-09-16"),
        make_feed_message(3, "2025-09-16 11:00", 3, "2025-09-10"),
        make_feed_message(4, "2025-09-16 12:00", 4, "2025-09-09"),
        make_feed_message(5, "2025-09-17 10:00", 5, "2025-09-10"),
    ]
    for message in messages:
        rows.append_rows(deliver(ROW_FEED, message), warehouse).awaitTermination()
    assert_rows(warehouse.read(LOADED_ROWS), [message[2:] for message in messages[:3]])


def test_daily_totals_use_same_watermark_across_split_delivery(warehouse, deliver):
    accepted_days = [("15", "10"), ("15", "01"), ("16", "16"), ("16", "09")]
    for arrival_day, sale_day in [*accepted_days, ("16", "08"), ("17", "14")]:
        sale = (
            parse_timestamp(f"2025-09-{arrival_day}"),
            *make_sale(None, f"2025-09-{sale_day}")[1:],
        )
        totals.keep_daily_totals(deliver(NEW_SALES, sale), warehouse).awaitTermination()
    expected = [(day(f"2025-09-{sale_day}"), 1, 1) for _, sale_day in accepted_days]
    assert_rows(warehouse.read(DAILY_TOTALS).drop("last_loaded_at"), expected)


def test_upsert_ignores_stale_messages_and_rejects_invalid_ones(warehouse, deliver):
    newer = make_feed_message(2, "2025-09-16 10:00", 1, "2025-09-16", "2.00")
    older = make_feed_message(1, "2025-09-16 10:00", 1, "2025-08-01", "1.00")
    invalid = make_feed_message(3, "2025-09-17 10:00", 1, "2025-09-17", None)
    rows.upsert_rows(deliver(ROW_FEED, newer), warehouse).awaitTermination()
    rows.upsert_rows(deliver(ROW_FEED, older, invalid), warehouse).awaitTermination()
    assert_rows(warehouse.read(LOADED_ROWS), [newer[2:]])
    assert_rows(warehouse.read(REJECTED_MESSAGES), [(*invalid, "null_value", 1)])


def test_sales_are_cleaned_and_staged_or_quarantined_unchanged(
    spark, warehouse, deliver
):
    arrival_time = parse_timestamp("2025-09-16 10:00")
    valid_sale = (
        arrival_time,
        *make_sale(None, "2025-09-15 08:00", "2.00", 0, product=" Mesa ")[1:],
    )
    orphan_sale = (arrival_time, 99, *valid_sale[2:])
    stream = deliver(NEW_SALES, valid_sale, orphan_sale)
    customers_df = make_df(spark, RAW_CUSTOMERS, CUSTOMERS)
    rows.validate_sales(stream, customers_df, warehouse).awaitTermination()
    assert_rows(
        warehouse.read(STAGED_SALES),
        [(arrival_time, 1, day("2025-09-15"), "mesa", None, 2, 0)],
    )
    assert_rows(warehouse.read(REJECTED_SALES), [(*orphan_sale, "unknown_customer")])


def test_running_stream_picks_up_new_customers(warehouse, deliver):
    sale = (
        parse_timestamp("2025-09-16 10:00"),
        *make_sale(None, "2025-09-16 08:00", customer=2)[1:],
    )
    overwrite_table(warehouse, RAW_CUSTOMERS, CUSTOMERS[:1])
    stream = deliver(NEW_SALES, sale)
    query = rows.validate_sales(
        stream, RAW_CUSTOMERS, warehouse, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        overwrite_table(warehouse, RAW_CUSTOMERS, CUSTOMERS)
        deliver(NEW_SALES, sale)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        warehouse.read(REJECTED_SALES).count(),
        warehouse.read(STAGED_SALES).count(),
    ) == (1, 1)


def test_batch_retries_on_write_conflict(warehouse, deliver):
    concurrent_row = (
        9,
        day("2024-02-01"),
        parse_decimal("1.00"),
        1,
        parse_decimal("1.00"),
    )

    def inject_conflict_once():
        if not warehouse.snapshot().has(MONTHLY_SALES):
            overwrite_table(warehouse, MONTHLY_SALES, [(*concurrent_row, 0, False)])

    conflicting_warehouse = drills.inject_fault_after_write(
        warehouse, MONTHLY_SALES, inject_conflict_once
    )
    totals.keep_monthly_sales(
        deliver(RAW_SALES, SALES[0]), conflicting_warehouse
    ).awaitTermination()
    monthly_df = read_current_rows(warehouse.snapshot(), MONTHLY_SALES)
    assert_rows(monthly_df, [concurrent_row, (1, day("2024-02-01"), 50, 1, 50)])


def test_daily_buyers_are_deduplicated_across_batches(warehouse, deliver):
    for customer_ids in ([1, 2], [2, 3]):
        sales = [
            make_sale(customer_id, "2025-01-01", customer=customer_id)
            for customer_id in customer_ids
        ]
        totals.keep_daily_buyers(
            deliver(RAW_SALES, *sales), warehouse
        ).awaitTermination()
    assert_rows(
        trailing_buyers(warehouse.read(DAILY_BUYERS)), [(day("2025-01-01"), 4, 3, 3)]
    )


def test_running_stream_advances_mart_window_and_evicts_expired_sales(
    spark, warehouse, deliver
):
    customers_df = make_df(spark, RAW_CUSTOMERS, CUSTOMERS)
    stream = deliver(RAW_SALES, *SALES)
    query = totals.keep_top_customers(
        stream, customers_df, warehouse, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(
            warehouse.read(TOP_CUSTOMERS), [(2, "Juan P.", 200, 1), (1, "Ana", 110, 2)]
        )
        deliver(RAW_SALES, make_sale(1, "2024-06-15", "5.00"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(warehouse.read(TOP_CUSTOMERS), [(1, "Ana", 5, 1)])
    assert_rows(warehouse.read(WINDOW_SALES), [(1, day("2024-06-15"), 5)])

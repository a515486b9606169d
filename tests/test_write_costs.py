"""Write amplification tests: a job's write volume scales with batch size, not table size."""

from uuid import uuid4

import pytest

from tests.shop import CUSTOMERS, ROWS, SALES
from tests.support import (
    assert_rows,
    day,
    make_df,
    collect_rows,
    make_feed_message,
    make_sale,
    make_sale_row,
    write_inputs,
)
from tillhouse.catalog import discover_queries
from tillhouse.models.monthly import monthly_metrics
from tillhouse.models.staging import staged_sales
from tillhouse.plans import revisions
from tillhouse.plans.changes import written_rows
from tillhouse.plans.monthly_refresh import add_to_monthly_metrics, add_to_monthly_sales
from tillhouse.plans.revisions import read_current_rows
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.warehouse import MAX_FOLDERS, Transaction, period_of_folder
from tillhouse.streaming import rows, totals
from tillhouse.streaming.inbox import read_inbox
from tillhouse.streaming.sink import apply_batches
from tillhouse.tables import (
    APPLIED_MESSAGES,
    LOADED_ROWS,
    MONTHLY_METRICS,
    MONTHLY_SALES,
    INCOMING_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    ROW_FEED,
    SOURCE_ROWS,
    TOP_CUSTOMERS,
    WINDOW_TOTALS,
)

CORRECTED_ROW = make_sale_row(7, "2025-09-18", "0.01")


@pytest.mark.parametrize(
    ("query", "table", "period"),
    [
        ("load_upsert_by_key", LOADED_ROWS, 20250918),
        ("stream_upsert", LOADED_ROWS, 20250918),
        ("daily_refresh_changed_days", RAW_SALES, 20240215),
        ("monthly_metrics_corrected", RAW_SALES, 20240215),
        ("warehouse_job_end_to_end", RAW_SALES, 20240215),
    ],
)
def test_correction_rewrites_only_affected_partition(
    spark, tmp_path, monkeypatch, query, table, period
):
    inputs = {
        LOADED_ROWS: ROWS,
        SOURCE_ROWS: [CORRECTED_ROW],
        ROW_FEED: [make_feed_message(1, "2025-09-18 10:00", 7, "2025-09-18", "0.01")],
        RAW_SALES: SALES,
        INCOMING_SALES: [(1, *make_sale(1002, "2024-02-15", "0.01"))],
    }
    original_write = Transaction.write
    partitions_per_write = []

    def spy_on_write(txn, target, *args):
        write_result = original_write(txn, target, *args)
        if target == table:
            partitions_per_write.append(
                list(map(period_of_folder, write_result.folders))
            )
        return write_result

    monkeypatch.setattr(Transaction, "write", spy_on_write)
    discover_queries()[query](spark, write_inputs(tmp_path, inputs))
    initial_partitions, *rewritten_partitions = partitions_per_write
    assert len(initial_partitions) == 3 and sum(rewritten_partitions, []) == [period]


def test_undated_sale_writes_only_affected_customer_months(spark, warehouse):
    history = [
        *SALES,
        make_sale(1, "2024-03-05", "3.00"),
        make_sale(2, "2024-03-05", customer=2),
    ]
    add_to_monthly_metrics(warehouse, make_df(spark, RAW_SALES, history), batch_no=0)
    snapshot_before = warehouse.snapshot()
    add_to_monthly_metrics(
        warehouse, make_df(spark, RAW_SALES, [make_sale(3, None, "7.00")]), batch_no=1
    )
    written_df = written_rows(snapshot_before, warehouse.snapshot(), MONTHLY_METRICS)
    expected = [(1, None, 7), (1, day("2024-02-01"), 117), (1, day("2024-03-01"), 120)]
    assert_rows(written_df.select("cliente_id", "mes", "acumulado_cliente"), expected)


def test_batch_writes_only_changed_customer_months(spark, warehouse):
    for batch in (
        [*SALES, make_sale(1, "2024-03-05")],
        [make_sale(2, "2024-02-09", "5.00")],
    ):
        snapshot_before = warehouse.snapshot()
        with warehouse.change() as txn:
            add_to_monthly_sales(txn, make_df(spark, RAW_SALES, batch))
    written_df = written_rows(snapshot_before, warehouse.snapshot(), MONTHLY_SALES)
    expected = [(1, day("2024-02-01"), 115)]
    assert_rows(written_df.select("cliente_id", "mes", "total_ingresos"), expected)


def test_revisions_are_compacted_periodically(spark, warehouse, monkeypatch):
    monkeypatch.setattr(revisions, "FOLD_REVISIONS", 2)
    sales = [make_sale(sale_id, "2024-02-01") for sale_id in range(4)]
    row_counts = []
    for batch_no, sale in enumerate(sales):
        add_to_monthly_metrics(warehouse, make_df(spark, RAW_SALES, [sale]), batch_no)
        row_counts.append(warehouse.read(MONTHLY_METRICS).count())
    assert row_counts == [1, 2, 1, 2]
    recomputed_df = monthly_metrics(staged_sales(make_df(spark, RAW_SALES, sales)))
    assert_rows(
        read_current_rows(warehouse.snapshot(), MONTHLY_METRICS),
        collect_rows(recomputed_df),
    )


def test_only_latest_applied_message_is_retained_per_sale(spark, warehouse):
    inbox_path = scratch_path(spark, "inbox")
    for message_id, sale_date in enumerate(["2025-09-16", "2025-07-01", "2025-09-17"]):
        message_df = make_df(
            spark,
            ROW_FEED,
            [make_feed_message(message_id, "2025-09-18 10:00", 1, sale_date)],
        )
        message_df.write.parquet(f"{inbox_path}/{message_id}")
        rows.upsert_rows(
            read_inbox(spark, inbox_path, ROW_FEED), warehouse
        ).awaitTermination()
    assert_rows(warehouse.read(APPLIED_MESSAGES).select("id", "envio_id"), [(1, 2)])


def test_mart_updates_only_totals_with_added_or_expired_days(spark, warehouse):
    inbox_path = scratch_path(spark, "inbox")
    customers_df = make_df(spark, RAW_CUSTOMERS, [*CUSTOMERS, (3, "eva", None, None)])
    first_batch = [*SALES, make_sale(1, "2024-02-02", customer=3)]
    for batch in (first_batch, [make_sale(2, "2024-05-15", "9.00", customer=99)]):
        snapshot_before = warehouse.snapshot()
        make_df(spark, RAW_SALES, batch).write.parquet(f"{inbox_path}/{uuid4().hex}")
        stream = read_inbox(spark, inbox_path, RAW_SALES)
        totals.keep_top_customers(stream, customers_df, warehouse).awaitTermination()
    written_df = written_rows(snapshot_before, warehouse.snapshot(), WINDOW_TOTALS)
    expected = [(1, 60, False), (3, 0, True), (99, 9, False)]
    assert_rows(written_df.select("cliente_id", "monto", "deleted"), expected)
    assert_rows(
        warehouse.read(TOP_CUSTOMERS), [(2, "Juan P.", 200, 1), (1, "Ana", 60, 2)]
    )


def test_folder_count_stays_bounded_over_fifty_batches(spark, warehouse):
    inbox_path = scratch_path(spark, "inbox")
    sales = [make_sale_row(n, "2025-09-18") for n in range(50)]
    make_df(spark, LOADED_ROWS, sales).write.option("maxRecordsPerFile", 1).parquet(
        inbox_path
    )
    stream = spark.readStream.schema(LOADED_ROWS.schema).load(
        inbox_path, maxFilesPerTrigger=1
    )
    folder_counts = []

    def append_batch(txn, batch_df):
        folder_counts.append(len(txn.folders(LOADED_ROWS)))
        txn.append(LOADED_ROWS, batch_df)

    apply_batches(stream, warehouse, "fifty", append_batch).awaitTermination()
    assert len(folder_counts) == 50 and max(folder_counts) == MAX_FOLDERS
    assert_rows(warehouse.read(LOADED_ROWS), sales)

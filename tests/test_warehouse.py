"""Transactions are atomic, reads use snapshot isolation, and concurrent writes lose no updates."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit

from tests.shop import ROWS, SALES
from tests.support import (
    assert_rows,
    day,
    make_df,
    parse_decimal,
    make_sale,
    make_sale_row,
    overwrite_table,
)
from tillhouse.errors import ConcurrentModificationError, ConstraintViolationError
from tillhouse.plans.merges import append_new
from tillhouse.plans.runs import retry_on_conflict
from tillhouse.plans.setup import ensure_tables
from tillhouse.session import get_observed_metrics, run_concurrently
from tillhouse.sources.inputs import create_literal_df
from tillhouse.sources.scratch import scratch_path, scratch_root, stage
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import FUTURE_DATED_ROWS, LOADED_ROWS, RAW_SALES, SOURCE_ROWS


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    df = make_df(spark, LOADED_ROWS, ROWS)
    with warehouse.change() as txn:
        txn.append(SOURCE_ROWS, df)
        assert txn.append(LOADED_ROWS, txn.read(SOURCE_ROWS)).rows == 9
        assert not warehouse.snapshot().has(SOURCE_ROWS)
    reopened_snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert reopened_snapshot.version == 1
    assert_rows(reopened_snapshot.read(LOADED_ROWS), ROWS)


def test_reader_keeps_its_snapshot_after_overwrite(warehouse):
    overwrite_table(warehouse, LOADED_ROWS, ROWS)
    snapshot_df = warehouse.read(LOADED_ROWS)
    overwrite_table(warehouse, LOADED_ROWS, [])
    assert_rows(snapshot_df, ROWS)
    assert warehouse.read(LOADED_ROWS).isEmpty()


@pytest.mark.parametrize(
    ("amount", "problem"),
    [(None, "null monto"), ("10000000000.00", "monto out of range")],
)
def test_constraint_violation_aborts_transaction(spark, warehouse, amount, problem):
    schema = "id int, cliente_id int, producto_id int, fecha date, monto decimal(20,2)"
    df = create_literal_df(
        spark, [ROWS[0], (2, 1, 1, day("2025-01-01"), parse_decimal(amount))], schema
    )
    with pytest.raises(ConstraintViolationError) as exc_info, warehouse.change() as txn:
        txn.append(SOURCE_ROWS, df.limit(1))
        txn.append(LOADED_ROWS, df)
    assert exc_info.value.problems == {problem: 1}
    assert warehouse.snapshot().version == 0


def test_commit_fails_on_read_write_conflict(warehouse):
    stale_txn = Transaction(warehouse.snapshot())
    stale_txn.replace(LOADED_ROWS, stale_txn.read(SOURCE_ROWS))
    overwrite_table(warehouse, SOURCE_ROWS, ROWS)
    with pytest.raises(ConcurrentModificationError, match="ventas_crudas"):
        stale_txn.publish()
    assert not warehouse.snapshot().has(LOADED_ROWS)


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse):
    pending_txn = Transaction(warehouse.snapshot())
    pending_txn.append(RAW_SALES, make_df(spark, RAW_SALES, SALES))
    overwrite_table(warehouse, SOURCE_ROWS, ROWS)
    pending_txn.publish()
    assert (warehouse.read(RAW_SALES).count(), warehouse.read(SOURCE_ROWS).count()) == (
        3,
        9,
    )


def test_concurrent_writers_do_not_lose_updates(spark, warehouse):
    def increment_counter():
        with Warehouse(spark, warehouse.root).change() as txn:
            txn.set_mark("counter", (txn.mark("counter") or 0) + 1)

    def run_writer():
        for _ in range(3):
            retry_on_conflict(increment_counter, attempts=50)

    run_concurrently(spark, *[run_writer] * 6)
    assert warehouse.snapshot().mark("counter") == 18


@pytest.mark.parametrize(("grain", "files"), [("month", 1), ("day", 2)])
def test_date_range_read_prunes_partitions(spark, grain, files):
    root = scratch_path(spark, "warehouse")
    out_of_range_sales = [
        make_sale(1, None),
        make_sale(2, "2024-01-31 23:59:59"),
        make_sale(3, "2024-03-01"),
    ]
    overwrite_table(
        Warehouse(spark, root, grain), RAW_SALES, SALES + out_of_range_sales
    )
    snapshot = Warehouse(spark, root).snapshot()
    in_range_df = snapshot.read(RAW_SALES, day("2024-02-15"), day("2024-02-29"))
    assert len(in_range_df.inputFiles()) == files
    assert_rows(in_range_df, SALES[1:])
    assert_rows(snapshot.read(RAW_SALES), SALES + out_of_range_sales)


@pytest.mark.parametrize(("grain", "kept"), [("month", 3), ("day", 2)])
def test_read_newest_prunes_older_partitions(spark, grain, kept):
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"), grain)
    sale_dates = ["2024-03-02", "2024-02-29", "2024-02-28", "2024-01-31", None]
    sales = [
        make_sale(sale_id, sale_date) for sale_id, sale_date in enumerate(sale_dates)
    ]
    overwrite_table(warehouse, RAW_SALES, sales)
    assert_rows(warehouse.snapshot().read_newest(RAW_SALES, days=2), sales[:kept])


@pytest.mark.parametrize("grain", ["month", "day"])
def test_skewed_partition_is_written_by_multiple_tasks(spark, grain):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    column_values = zip(LOADED_ROWS.value_columns, ROWS[0][1:], strict=True)
    df = session.range(40_000, numPartitions=8).withColumns(
        {c: lit(v) for c, v in column_values}
    )
    with Warehouse(session, scratch_path(spark, "warehouse"), grain).change() as txn:
        assert txn.append(LOADED_ROWS, df).rows == 40_000
    assert len(txn.read(LOADED_ROWS).inputFiles()) > 4


@pytest.mark.parametrize(
    "table", [LOADED_ROWS, FUTURE_DATED_ROWS], ids=["partitioned", "flat"]
)
def test_compaction_merges_small_appends_and_skips_large_folder(
    spark, warehouse, monkeypatch, table
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_FOLDERS", 2)
    bulk_rows = [make_sale_row(sale_id, "2025-09-01") for sale_id in range(100, 900)]
    overwrite_table(warehouse, table, bulk_rows)
    (large_folder,) = warehouse.snapshot().folders(table)
    with warehouse.change() as txn:
        for start in (0, 3, 6):
            txn.append(table, make_df(spark, table, ROWS[start : start + 3]))
    folders = warehouse.snapshot().folders(table)
    assert len(folders) == 2 and large_folder in folders
    assert_rows(warehouse.read(table), bulk_rows + ROWS)


def test_missing_observed_metrics_time_out_instead_of_hanging(spark):
    pending_observation = Observation()
    spark.range(1).observe(pending_observation, count("*").alias("rows"))
    with pytest.raises(TimeoutError, match="eventqueue"):
        get_observed_metrics(pending_observation, patience_seconds=0.05)


@pytest.mark.parametrize("arranged", [True, False])
def test_retried_tasks_write_and_count_each_row_once(spark, warehouse, arranged):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    column_values = zip(LOADED_ROWS.value_columns, ROWS[0][1:], strict=True)
    df = (
        spark.range(60_000, numPartitions=3)
        .mapInArrow(fail_at_end_of_first_attempt, "id bigint")
        .withColumns({column: lit(value) for column, value in column_values})
    )
    with warehouse.change() as txn:
        assert append_new(txn, FUTURE_DATED_ROWS, df, arranged) == 60_000
    assert warehouse.read(FUTURE_DATED_ROWS).count() == 60_000


def test_ensure_tables_key_check_rejects_duplicate_seed_keys(spark, warehouse):
    seeds = {RAW_SALES: make_df(spark, RAW_SALES, [*SALES, SALES[0]])}
    with pytest.raises(ConstraintViolationError, match="repeated keys"):
        ensure_tables(warehouse, seeds=seeds, check_keys=True)
    assert warehouse.snapshot().version == 0


def test_ensure_tables_does_not_seed_existing_empty_table(spark, warehouse):
    assert ensure_tables(warehouse, [LOADED_ROWS]) == [LOADED_ROWS]
    seed_df = make_df(spark, LOADED_ROWS, [make_sale_row(1, "2025-01-01")])
    seeds = {LOADED_ROWS: seed_df, SOURCE_ROWS: seed_df}
    assert ensure_tables(warehouse, seeds, seeds) == [SOURCE_ROWS]
    assert warehouse.read(SOURCE_ROWS).count() == 1
    assert warehouse.read(LOADED_ROWS).isEmpty()
    assert warehouse.read(LOADED_ROWS).schema == LOADED_ROWS.schema


def test_stage_writes_to_shared_checkpoint_dir(spark):
    (file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))

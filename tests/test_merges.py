"""Test insert-only merges, surrogate key assignment and incremental monthly metrics."""

import pytest

from tests.shop import CUSTOMERS, SALES
from tests.support import (
    assert_rows,
    day,
    make_df,
    collect_rows,
    parse_timestamp,
    make_sale,
    overwrite_table,
)
from tillhouse.errors import ConstraintViolationError
from tillhouse.models.monthly import monthly_metrics
from tillhouse.models.staging import staged_sales
from tillhouse.plans.merges import append_with_new_keys, merge_incoming
from tillhouse.plans.monthly_refresh import add_to_monthly_metrics, refresh_changed
from tillhouse.plans.revisions import read_current_rows
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CUSTOMERS_WITHOUT_ID,
    MONTHLY_METRICS,
    NEW_SALES,
    INCOMING_CUSTOMERS,
    RAW_CUSTOMERS,
    RAW_SALES,
)


def test_merge_inserts_only_first_message_per_new_id(spark, warehouse):
    overwrite_table(warehouse, RAW_CUSTOMERS, CUSTOMERS)
    first = (4, 3, None, None, " Web ")
    without_id = (6, None, "eva", None, None)
    messages = [
        (5, 3, "later", None, None),
        first,
        first,
        (1, 1, "renamed", None, None),
    ]
    messages = make_df(spark, INCOMING_CUSTOMERS, [*messages, without_id, without_id])
    for expected_inserted in (1, 0):
        assert (
            merge_incoming(warehouse, messages, RAW_CUSTOMERS, CUSTOMERS_WITHOUT_ID)
            == expected_inserted
        )
        assert_rows(warehouse.read(RAW_CUSTOMERS), [*CUSTOMERS, first[1:]])
        assert_rows(warehouse.read(CUSTOMERS_WITHOUT_ID), [without_id])


def test_new_keys_continue_from_max_key_in_arrival_order(spark, warehouse):
    overwrite_table(warehouse, RAW_SALES, SALES)
    dated = make_sale(None, "2025-01-01")[1:]
    undated = make_sale(None, None)[1:]
    early_ts = parse_timestamp("2025-09-14 10:00")
    late_ts = parse_timestamp("2025-09-14 11:00")
    new_sales = [
        (late_ts, *dated),
        (late_ts, *undated),
        (early_ts, *dated),
        (late_ts, *dated),
    ]
    with warehouse.change() as txn:
        assert append_with_new_keys(txn, make_df(spark, NEW_SALES, new_sales)) == 4
    expected_new_rows = [
        (1004, *dated),
        (1005, *undated),
        (1006, *dated),
        (1007, *dated),
    ]
    assert_rows(warehouse.read(RAW_SALES), SALES + expected_new_rows)


@pytest.mark.parametrize("others", [SALES, []], ids=["beside newer ones", "alone"])
def test_max_key_includes_sales_with_null_date(spark, warehouse, others):
    overwrite_table(warehouse, RAW_SALES, [*others, make_sale(5000, None)])
    new_sale = make_sale(5001, "2025-09-14")
    with warehouse.change() as txn:
        append_with_new_keys(
            txn,
            make_df(spark, NEW_SALES, [(parse_timestamp("2025-09-14"), *new_sale[1:])]),
        )
    assert_rows(warehouse.read(RAW_SALES), [*others, make_sale(5000, None), new_sale])


def test_append_fails_on_key_overflow(spark, warehouse):
    overwrite_table(warehouse, RAW_SALES, [make_sale(2**63 - 1, None)])
    new_sales_df = make_df(
        spark, NEW_SALES, [(parse_timestamp("2025-09-14"), *SALES[0][1:])]
    )
    with pytest.raises(ConstraintViolationError), warehouse.change() as txn:
        append_with_new_keys(txn, new_sales_df)


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
def test_late_batch_propagates_to_later_months_exactly_once(request, session):
    spark = request.getfixturevalue(session)
    warehouse = Warehouse.scratch(spark)
    history = [
        make_sale(1, "2023-11-05", "3.00"),
        make_sale(2, "2024-04-01", customer=None),
        *SALES,
    ]
    late_sales = [
        make_sale(3, "2024-01-09", "5.00"),
        make_sale(4, "2024-02-02", customer=None),
    ]
    add_to_monthly_metrics(warehouse, make_df(spark, RAW_SALES, history), batch_no=0)
    before = warehouse.snapshot()
    for expected_applied in (True, False):
        assert (
            add_to_monthly_metrics(warehouse, make_df(spark, RAW_SALES, late_sales), 1)
            is expected_applied
        )
    expected_df = monthly_metrics(
        staged_sales(make_df(spark, RAW_SALES, history + late_sales))
    )
    after = warehouse.snapshot()
    assert_rows(read_current_rows(after, MONTHLY_METRICS), collect_rows(expected_df))
    november = [after.period_of(day("2023-11-01"))]
    assert after.folders(MONTHLY_METRICS, november) == before.folders(
        MONTHLY_METRICS, november
    )


def assert_metrics_match_sales(warehouse):
    expected_df = monthly_metrics(staged_sales(warehouse.read(RAW_SALES)))
    assert_rows(
        read_current_rows(warehouse.snapshot(), MONTHLY_METRICS),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
def test_metrics_reflect_updated_moved_and_deleted_sales(request, session):
    warehouse = Warehouse.scratch(request.getfixturevalue(session))
    oldest = make_sale(1, "2023-11-05", "3.00")
    overwrite_table(
        warehouse,
        RAW_SALES,
        [oldest, make_sale(2, "2024-04-01", None, customer=None), *SALES],
    )
    assert refresh_changed(warehouse) == 4
    before = warehouse.snapshot()

    repriced = make_sale(1001, "2024-02-01", "0.01")
    moved = make_sale(1003, "2024-03-01", customer=1)
    overwrite_table(warehouse, RAW_SALES, [oldest, repriced, SALES[1], moved])
    # Two customer-month rows are upserted, and two are marked as deleted.
    assert [refresh_changed(warehouse), refresh_changed(warehouse)] == [4, 0]
    assert_metrics_match_sales(warehouse)
    november_dirs = before.folders(
        MONTHLY_METRICS, [before.period_of(day("2023-11-01"))]
    )
    assert {*november_dirs} < {*warehouse.snapshot().folders(MONTHLY_METRICS)}


def test_metrics_are_rebuilt_after_write_by_another_job(spark, warehouse):
    overwrite_table(warehouse, RAW_SALES, SALES[:2])
    refresh_changed(warehouse)
    overwrite_table(warehouse, RAW_SALES, SALES)
    add_to_monthly_metrics(warehouse, make_df(spark, RAW_SALES, SALES[2:]), batch_no=0)
    refresh_changed(warehouse)
    assert_metrics_match_sales(warehouse)

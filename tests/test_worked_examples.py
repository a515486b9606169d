"""Test data quality checks and reports on small inputs against hand-calculated results."""

from datetime import UTC, datetime

import pytest

from tests.support import (
    assert_rows,
    day,
    collect_rows,
    make_feed_message,
    parse_timestamp,
    make_sale,
    make_sale_row,
    write_inputs,
)
from tillhouse.catalog import discover_queries
from tillhouse.sources.inputs import create_literal_df
from tillhouse.tables import (
    CONTROL,
    LOADED_ROWS,
    NEW_SALES,
    INCOMING_CUSTOMERS,
    INCOMING_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    ROW_FEED,
    SALE_LINES,
    SOURCE_ROWS,
)

JAN, FEB, MAR, APR = (day(f"2025-0{month}-01") for month in (1, 2, 3, 4))

# Three customers with a sales window of 1 January to 1 April, plus a sale to an unknown customer.
SHOP_TABLES = {
    RAW_CUSTOMERS: [
        (1, " ana  LÍA", parse_timestamp("2025-02-10"), " Web"),
        (2, None, parse_timestamp("2025-02-28 23:59"), "web"),
        (3, "eva", None, None),
    ],
    RAW_SALES: [
        make_sale(1, "2025-01-01 00:00", "10.00", product="Silla "),
        make_sale(2, "2025-02-03 09:00", "5.00", quantity=2),
        make_sale(3, "2025-02-03 09:00", "20.00", customer=2),
        make_sale(4, "2025-04-01 23:59", "4.00", quantity=-1, customer=3, product=" "),
        make_sale(5, "2025-04-01 08:00", None, product="cama"),
        make_sale(6, None, "99.00", customer=9),
    ],
}


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, tables: discover_queries()[name](
        spark, write_inputs(tmp_path, tables)
    )


def make_incoming_sale(arrival_time, sale_time, price="1.00"):
    return (parse_timestamp(arrival_time), *make_sale(None, sale_time, price)[1:])


def make_rows_for_days(*days, first_id=1):
    return [
        make_sale_row(sale_id, sale_date)
        for sale_id, sale_date in enumerate(days, start=first_id)
    ]


def test_rows_per_day_are_sorted_by_date_descending(query):
    source = make_rows_for_days("2025-01-02", "1900-01-01", "2025-01-02", "2025-01-03")
    target = make_rows_for_days("2025-01-02", "2099-01-01", "2025-01-03")
    assert collect_rows(
        query("check_rows_per_day", {SOURCE_ROWS: source, LOADED_ROWS: target})
    ) == [
        (day("2099-01-01"), 0, 1, -1),
        (day("2025-01-03"), 1, 1, 0),
        (day("2025-01-02"), 2, 1, 1),
        (day("1900-01-01"), 1, 0, 1),
    ]


def test_day_loaded_check_handles_day_boundaries(query):
    sale_times = [
        "2025-09-18 00:00",
        "2025-09-18 23:59:59.999999",
        "2025-09-19 00:00",
        None,
    ]
    tables = {
        RAW_SALES: [
            make_sale(sale_id, sale_time)
            for sale_id, sale_time in enumerate(sale_times)
        ],
        SOURCE_ROWS: make_rows_for_days("2025-09-15", "2099-01-01"),
        LOADED_ROWS: make_rows_for_days("2099-01-01"),
    }
    expected = [
        ("raw_ventas", 2, 1, 1, day("2025-09-18"), 0),
        ("ventas_nuevas", 0, 0, 0, None, None),
        ("ventas_crudas", 0, 0, 1, day("2025-09-15"), 3),
        ("ventas_limpias", 0, 0, 1, None, None),
    ]
    assert_rows(query("check_day_loaded", tables), expected)


def test_recent_activity_starts_at_midnight_and_has_no_upper_bound(query):
    sale_times = ["2025-06-19 23:59:59", "2025-06-20 00:00", "2099-01-01", None]
    sales = [
        make_sale(sale_id, sale_time) for sale_id, sale_time in enumerate(sale_times)
    ]
    assert_rows(
        query("check_recent_activity", {RAW_SALES: sales}), [(day("2025-06-20"), 2)]
    )


def test_rerun_check_reports_each_load_strategy(query):
    source = make_rows_for_days("2025-01-09", "2025-01-05", "2025-01-04", "2025-01-06")
    result_df = query(
        "check_rerun_is_noop",
        {SOURCE_ROWS: source, LOADED_ROWS: make_rows_for_days("2025-01-05")},
    )
    expected = [("strict", True, 0, 0, 3, 3), ("overlap", False, 2, 0, 1, 1)]
    assert_rows(result_df, [*expected, ("missing", False, 3, 0, 0, 0)])


def test_primary_key_check_reports_multiple_violations_per_id(query):
    feed = [
        make_feed_message(n, "2025-01-01", key, None)
        for n, key in enumerate([1, 1, 2, 3, None, None])
    ]
    tables = {
        ROW_FEED: feed,
        LOADED_ROWS: make_rows_for_days("2020-01-01", "2020-01-01"),
    }
    expected = [("null_key", None, 2), ("repeated_key", 1, 2)]
    expected += [("already_loaded", 1, 2), ("already_loaded", 2, 1)]
    assert_rows(query("check_primary_key", tables), expected)


def test_load_checks_on_target_with_date_and_id_gaps(query):
    target = [
        make_sale_row(-1, "2025-09-10"),
        make_sale_row(0, "2025-09-11"),
        make_sale_row(200, "2025-09-16"),
    ]
    source = [
        make_sale_row(1, "2025-09-12"),
        make_sale_row(199, "2025-09-15"),
        make_sale_row(200, "2025-09-16"),
    ]
    tables = {SOURCE_ROWS: source, LOADED_ROWS: target}
    summary = (3, 3, True, day("2025-09-10"), day("2025-09-16"))
    assert_rows(query("check_load_summary", tables), [summary])
    assert_rows(
        query("check_missing_days", tables),
        [(day("2025-09-12"), day("2025-09-15"), 4, 2)],
    )
    assert_rows(query("check_id_gaps", tables), [(1, 199, 199, 2)])
    failed_checks = [
        (name, 2, 0, False)
        for name in ("days_not_loaded", "rows_lacking", "rows_in_excess")
    ]
    expected = [
        ("days_behind", 2, 1, False),
        *failed_checks,
        ("future_rows", 0, 0, True),
    ]
    assert_rows(query("check_load_gate", tables), expected)


def test_reconciliation_classifies_each_mismatch_type(query):
    target = make_rows_for_days("2025-01-01", "2025-02-01")
    source = [
        make_sale_row(1, "2025-03-01", "2.00"),
        *make_rows_for_days("2025-02-01", "2025-03-01", first_id=3),
    ]
    expected = [
        (1, "changed", "fecha,monto", MAR, JAN, 2, 1),
        (2, "deleted", None, None, FEB, None, 1),
        (3, "missed", None, FEB, None, 1, None),
        (4, "pending", None, MAR, None, 1, None),
    ]
    assert_rows(
        query("reconcile_rows", {SOURCE_ROWS: source, LOADED_ROWS: target}), expected
    )


def test_rows_in_gregorian_cutover_gap_are_reconciled_and_repaired(query):
    tables = {
        SOURCE_ROWS: make_rows_for_days("1582-10-05"),
        LOADED_ROWS: make_rows_for_days("1582-10-14", first_id=2),
    }
    mismatches_df = query("reconcile_rows", tables).select("id", "status")
    assert_rows(mismatches_df, [(1, "missed"), (2, "deleted")])
    expected = [(day("1582-10-05"), 0, 0, 1, 1), (day("1582-10-14"), 1, 1, 0, 0)]
    assert_rows(query("repair_target_days", tables), expected)


def test_volume_exactly_at_threshold_does_not_alert(query):
    counts = [2] * 28 + [4, 1, 0]
    days = [
        f"2025-01-{n:02}"
        for n, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    alerts_df = query(
        "daily_volume_alerts",
        {LOADED_ROWS: make_rows_for_days(*days, *["2025-02-01"] * 5)},
    )
    assert_rows(alerts_df, [(day("2025-01-31"), 0, 2, "low"), (FEB, 5, 2, "high")])


def test_drift_lateness_and_overlap_reports_for_incoming_sales(query):
    sale_times = [
        "2025-01-09 00:00",
        "2025-01-08 23:59",
        "2025-01-01",
        "2025-01-12",
        None,
    ]
    tables = {
        RAW_SALES: [make_sale(1, "2025-01-01", "5.00"), make_sale(2, "2025-01-10")],
        NEW_SALES: [
            make_incoming_sale("2025-01-11 00:00", sale_time)
            for sale_time in sale_times
        ],
    }
    expected_drift = [(JAN, 5, 6, 1, 2, 1), (day("2025-01-08"), None, 1, None, 1, 1)]
    assert_rows(query("daily_drift_audit", tables), expected_drift)
    expected_profile = [
        (-1, 1, 1, 0.25),
        (2, 1, 1, 0.5),
        (3, 1, 1, 0.75),
        (10, 1, 1, 1.0),
    ]
    assert_rows(query("lateness_profile", tables), expected_profile)
    overlaps_df = query("overlap_tradeoff", tables).where(
        "overlap_days IN (0, 1, 8, 9)"
    )
    assert_rows(overlaps_df, [(0, 2, 3, 3), (1, 3, 2, 2), (8, 4, 1, 1), (9, 6, 0, 0)])


def test_watermark_lookup_requires_exact_process_name(query):
    now = datetime(2025, 1, 1, tzinfo=UTC)
    tables = {
        CONTROL: [("ventas_limpias", JAN, now), ("Totales_diarios", MAR, now)],
        LOADED_ROWS: make_rows_for_days("2025-02-01"),
        SOURCE_ROWS: make_rows_for_days("2025-02-01", "2025-02-02", "2025-02-02"),
        RAW_SALES: [
            make_sale(1, "1900-01-01 12:00"),
            make_sale(2, "2025-01-01"),
            make_sale(3, None),
        ],
    }
    expected = [
        ("ventas_limpias", "target", FEB, 2, 1),
        ("ventas_limpias", "control", JAN, 3, 2),
    ]
    expected += [("totales_diarios", "control", day("1900-01-01"), 1, 1)]
    assert_rows(query("watermark_status", tables), expected)


def test_merge_preview_reports_every_action_type(query):
    existing_sales = [make_sale(1, None, None), make_sale(2, None)]
    updated_sale = make_sale(2, None, product="Mesa")
    incoming_sales = [
        make_sale(None, None),
        make_sale(3, None),
        make_sale(3, None),
        existing_sales[0],
        updated_sale,
    ]
    feed = [(seq_no, *row) for seq_no, row in enumerate(incoming_sales)]
    expected = [
        (0, None, False, "rejected"),
        (1, 3, False, "superseded"),
        (2, 3, False, "insert"),
    ]
    expected += [(3, 1, True, "unchanged"), (4, 2, True, "update")]
    assert_rows(
        query("merge_preview", {RAW_SALES: existing_sales, INCOMING_SALES: feed * 2}),
        expected,
    )


def test_duplicate_detection_requires_customer_and_timestamp(query):
    spellings = [" MESA", "mesa", "mesa"]
    duplicates = [
        make_sale(n, "2025-01-01", None, product=name)
        for n, name in enumerate(spellings)
    ]
    non_duplicates = [
        make_sale(5, None),
        make_sale(6, None),
        make_sale(7, "2025-01-01", None, product="mesa\t"),
    ]
    assert_rows(
        query("duplicate_sales", {RAW_SALES: duplicates + non_duplicates}),
        [(1, 0, 3, 0), (2, 0, 3, 0)],
    )


def test_price_outliers_are_measured_from_lower_median(query):
    prices = ["0.00", "1.00", "1.01", "10.00", "20.00", "99.99", "100.00"]
    sales = [make_sale(sale_id, None, price) for sale_id, price in enumerate(prices)]
    expected = [(1, "mesa", 1, 10, "low"), (6, "mesa", 100, 10, "high")]
    assert_rows(query("price_outliers", {RAW_SALES: sales}), expected)


def test_feed_constraint_check_detects_overflow_from_wider_types(spark, tmp_path):
    (tmp_path / "usual").mkdir()
    write_inputs(tmp_path / "usual", {})
    for table in (INCOMING_CUSTOMERS, ROW_FEED):
        filename = f"{table.name}.parquet"
        (tmp_path / filename).symlink_to(tmp_path / "usual" / filename)
    widened_schema = (
        INCOMING_SALES.schema.toDDL()
        .replace(" INT", " BIGINT")
        .replace("(12,2)", "(20,2)")
    )
    incoming_sales = [make_sale(None, None, "10000000000.00", 2**31, product="x" * 101)]
    incoming_sales += [
        make_sale(1, None, "9999999999.99", 2**31 - 1, product="x" * 100)
    ]
    feed_df = create_literal_df(
        spark, [(1, *sale) for sale in incoming_sales], widened_schema
    )
    feed_df.write.parquet(f"{tmp_path}/{INCOMING_SALES.name}.parquet")
    report_df = discover_queries()["check_feed_constraints"](spark, str(tmp_path))
    expected = [("id", 2, 1, 0, 0), ("producto", 2, 0, 1, 0)]
    expected += [("cantidad", 2, 0, 0, 1), ("precio_unitario", 2, 0, 0, 1)]
    assert_rows(
        report_df.where("missing + too_long + out_of_range > 0").drop("feed"), expected
    )


def test_column_check_counts_missing_and_invalid_values_in_sale_lines(query):
    # These synthetic lines are deliberately malformed.
    lines = [
        None,
        "1;2",
        ";-1;20250229;;1.0;1,5",
        "1;;2024-02-29 23:59:59;mesa;-1;-0.5",
    ]
    report_df = query("check_columns", {SALE_LINES: [("caja", line) for line in lines]})
    counts = [(1, 1), (1, 1), (0, 1), (1, 0), (0, 1), (0, 1)]
    assert_rows(
        report_df,
        [("caja", name, 2, 2, *n) for name, n in zip(RAW_SALES.columns, counts)],
    )


def test_reverting_to_previous_values_creates_new_version(query):
    first_ts = parse_timestamp("2025-01-01 10:00")
    second_ts = parse_timestamp("2025-01-01 11:00")
    updates = [
        (first_ts, "1.00"),
        (first_ts, "1.00"),
        (second_ts, "2.00"),
        (second_ts, None),
        (second_ts, "1.00"),
    ]
    feed = [
        make_feed_message(n, str(ts), 1, "2025-01-01", amount)
        for n, (ts, amount) in enumerate(updates)
    ]
    versions_df = query("sale_version_history", {ROW_FEED: feed})
    expected = [
        (1, 1, first_ts, second_ts),
        (2, 2, second_ts, second_ts),
        (3, 1, second_ts, None),
    ]
    assert_rows(
        versions_df.select("version_no", "monto", "valid_from", "valid_to"), expected
    )

    incoming_customers = [
        (5, 1, " ANA", None, None),
        (6, 1, "eva", None, None),
        (7, None, "x", None, None),
    ]
    tables = {
        RAW_CUSTOMERS: [(1, "ana", None, None)],
        INCOMING_CUSTOMERS: incoming_customers,
    }
    expected = [(1, 1, "Ana", None, None, None, 6), (1, 2, "Eva", None, None, 6, None)]
    assert_rows(query("customer_version_history", tables), expected)


def test_return_matches_latest_purchase_as_of_return_time(query):
    sales = [
        make_sale(1, "2025-01-01"),
        make_sale(8, "2025-02-01"),
        make_sale(9, "2025-02-01", product=" MESA"),
    ]
    sales += [make_sale(2, "2025-02-01 00:01"), make_sale(3, "2025-01-20", quantity=0)]
    return_dates = {4: "2025-02-01", 5: "2025-01-31", 6: "2024-12-31", 7: None}
    sales += [
        make_sale(sale_id, return_date, "2.50", quantity=-2)
        for sale_id, return_date in return_dates.items()
    ]
    expected = [(4, FEB, -5, 9, FEB), (5, day("2025-01-31"), -5, 1, JAN)]
    expected += [(6, day("2024-12-31"), -5, None, None), (7, None, -5, None, None)]
    assert_rows(query("match_returns", {RAW_SALES: sales}), expected)

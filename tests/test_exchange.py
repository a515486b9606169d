"""Test text file ingestion and export."""

from pathlib import Path

import pytest
from tests.support import assert_rows, day, parse_timestamp, parse_decimal
from tillhouse.exchange.export import (
    get_latest_export_path,
    export_monthly_revenue,
    read_numbered_lines,
)
from tillhouse.exchange.ingest import ingest_files
from tillhouse.sources.inputs import create_literal_df
from tillhouse.tables import LOADED_ROWS, RAW_SALES, REJECTED_LINES, SOURCE_ROWS


def test_ingest_loads_valid_lines_once_and_records_rejection_reasons(
    tmp_path, warehouse
):
    # All lines are synthetic, and some are deliberately malformed.
    rejection_reasons = {
        "": "wrong_field_count",
        ";1;;mesa;1;1": "invalid_id",
        "2;1;20250230;mesa;1;1": "invalid_fecha_venta",
        "3;1;;mesa;1;1,5": "invalid_precio_unitario",
        "4;1;;mesa;1;1": "conflicting_id",
        "4;1;;mesa;2;1": "conflicting_id",
    }
    (tmp_path / "a.txt").write_text(
        "\n".join([*rejection_reasons, "1;;20250901; Ñu;-2;1.5"]), "utf-8"
    )
    (tmp_path / "b.txt").write_text("01;;2025-09-01 00:00:00; Ñu;-2;1.50\r\n", "utf-8")
    expected_sale = (
        1,
        None,
        parse_timestamp("2025-09-01"),
        " Ñu",
        -2,
        parse_decimal("1.50"),
    )
    for _ in range(2):
        ingest_files(warehouse, str(tmp_path))
        assert_rows(warehouse.read(RAW_SALES), [expected_sale])
        assert_rows(
            warehouse.read(REJECTED_LINES).drop("archivo"), rejection_reasons.items()
        )

    (tmp_path / "c.txt").write_text("1;;20250901; Ñu;-2;1.5\n5;;;;;\n", "utf-8")
    ingest_files(warehouse, str(tmp_path))
    (tmp_path / "d.txt").write_text("1;;;;;\n", "utf-8")
    ingest_files(warehouse, str(tmp_path))
    assert_rows(
        warehouse.read(RAW_SALES), [expected_sale, (5, None, None, None, None, None)]
    )
    new_rejects_df = (
        warehouse.read(REJECTED_LINES)
        .where("archivo NOT LIKE '%a.txt'")
        .drop("archivo")
    )
    assert_rows(new_rejects_df, [("1;;;;;", "conflicting_id")])


@pytest.mark.parametrize("step", [1, -1])
def test_rejects_line_with_byte_order_mark_anywhere_in_file(tmp_path, warehouse, step):
    lines = ["\ufeff1;;;;;", "2;;;;;"]
    (tmp_path / "caja 1 ñ.txt").write_text("\n".join(lines[::step]), "utf-8")
    ingest_files(warehouse, str(tmp_path))
    assert_rows(warehouse.read(RAW_SALES).select("id"), [(2,)])
    assert_rows(
        warehouse.read(REJECTED_LINES).drop("archivo"), [(lines[0], "invalid_id")]
    )


def test_export_is_globally_sorted_and_supersedes_previous_export(wide_spark, tmp_path):
    schema = "cliente_id bigint, mes date, total_ingresos decimal(38,2)"
    rows = [
        (customer_id, day("2025-03-01"), parse_decimal("-0.50"))
        for customer_id in range(200, 0, -1)
    ]
    export_monthly_revenue(
        create_literal_df(wide_spark, rows[:1], schema), str(tmp_path)
    )
    revenue_df = create_literal_df(
        wide_spark, [*rows, (None, None, parse_decimal("0"))], schema
    )
    export_dir = export_monthly_revenue(revenue_df, str(tmp_path))

    assert export_dir == str(max(tmp_path.iterdir())) == f"{tmp_path}/export-0000000002"
    assert get_latest_export_path(wide_spark, str(tmp_path)).endswith(export_dir)
    files = sorted(Path(export_dir).glob("part-*"))
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert len(files) > 1
    assert lines == [
        ";;0.00",
        *(f"{customer_id};2025-03-01;-0.50" for customer_id in range(1, 201)),
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 301)]
    (tmp_path / "part-1").write_text("\n".join(lines[:20]))
    (tmp_path / "part-2").write_text("\n".join(lines[20:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    assert_rows(read_numbered_lines(session, str(tmp_path)), enumerate(lines, start=1))

"""End-to-end CLI tests, from setup to export."""

from pathlib import Path

import pytest

from tests.shop import CUSTOMERS, ROWS, SALES
from tests.support import (
    make_df,
    collect_rows,
    make_sale,
    make_sale_row,
    overwrite_table,
    write_inputs,
)
from tillhouse.cli import main
from tillhouse.commands import STREAMS
from tillhouse.sources.inputs import read_input
from tillhouse.tables import (
    LOADED_ROWS,
    INCOMING_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    SOURCE_ROWS,
    STORED_TABLES,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main(args, spark) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(
        tmp_path, {RAW_CUSTOMERS: CUSTOMERS, RAW_SALES: SALES, SOURCE_ROWS: ROWS}
    )


def test_jobs_share_one_warehouse(run, warehouse, inputs):
    root = warehouse.root
    seed_tables = ["raw_clientes", "raw_ventas", "ventas_crudas"]
    assert "totales_diarios" in run(
        "setup", root, "--inputs", inputs, "--seed", *seed_tables
    )
    assert "nothing" in run("setup", root)
    assert "totales_diarios has 3 rows" in run("daily", root, "FULL")
    assert "totales_diarios has 3 rows" in run(
        "backfill", root, "2024-02-01", "2024-02-10"
    )
    assert "ventas_limpias has 9 rows" in run("rows", root)
    assert "2025" not in run("repair", root)
    assert "Juan P." in run("sql", root, "SELECT * FROM mart_top_clientes")
    assert "9 read, 9 written" in run("log", root)
    (export_file,) = Path(run("export", root, f"{root}-exports").strip()).glob("part-*")
    assert export_file.read_text() == "1;2024-02-01;110.00\n2;2024-02-01;200.00\n"


def test_queries_can_be_listed_shown_and_saved(spark, run, inputs):
    assert "top_customers: The ten customers" in run("list")
    assert "ten customers" in run("describe", "top_customers")
    assert "Juan P." in run("query", "top_customers", inputs)
    run("--output", f"{inputs}/result", "query", "stg_sales", inputs)
    assert spark.read.parquet(f"{inputs}/result").count() == 3


def test_rejected_load_returns_nonzero_exit_code(spark, warehouse):
    overwrite_table(warehouse, LOADED_ROWS, ROWS)
    overwrite_table(warehouse, SOURCE_ROWS, [make_sale_row(1, "2025-09-19")])
    assert main(["rows", warehouse.root], spark) == 1


def test_merged_and_corrected_sales_propagate_to_daily_totals(spark, run, warehouse):
    root = warehouse.root
    overwrite_table(warehouse, RAW_SALES, SALES)
    incoming = [
        (1, *make_sale(1001, "2024-02-01", "7.77")),
        (2, *make_sale(2000, "2023-01-01", "3.33")),
    ]
    make_df(spark, INCOMING_SALES, incoming).write.parquet(f"{root}-offers")
    assert "raw_ventas has 4 rows" in run("merge", root, "raw_ventas", f"{root}-offers")
    assert "totales_diarios has 4 rows" in run("daily-changed", root)
    assert "7.77" not in run("latest", root)
    assert "refreshed 2 days" in run("correct", root, f"{root}-offers")
    assert "7.77" in run("latest", root)


def test_nightly_run_is_idempotent_and_updates_published_views(
    spark, run, warehouse, tmp_path
):
    incoming = {INCOMING_SALES: [(1, *make_sale(1, "2024-02-20", "100.00"))]}
    data_dir = write_inputs(
        tmp_path, {RAW_CUSTOMERS: CUSTOMERS, RAW_SALES: SALES, **incoming}
    )
    run("setup", warehouse.root, "--inputs", data_dir)
    assert "mart_top_clientes" in run("views", warehouse.root, "--database", "tienda")
    assert "is published" in run("night", warehouse.root, data_dir, "1")
    assert "was published before" in run("night", warehouse.root, data_dir, "1")
    assert "210.00" in run("sql", warehouse.root, "SELECT * FROM top_clientes")
    assert collect_rows(spark.newSession().table("tienda.mart_top_clientes"))[0] == (
        1,
        "Ana",
        210,
        1,
    )


def test_longer_overlap_or_earlier_watermark_loads_late_arriving_sales(run, warehouse):
    root = warehouse.root
    overwrite_table(warehouse, RAW_SALES, SALES[2:])
    run("daily", root, "full")
    overwrite_table(warehouse, RAW_SALES, SALES)
    assert "has 1 rows" in run("daily", root)
    assert "has 2 rows" in run("daily", root, "--overlap-days", "5")
    run("watermark", root, "totales_diarios", "2024-02-02")
    assert "has 3 rows" in run("daily", root)
    assert "wrote 2 customer months" in run("monthly", root)
    assert "wrote 0 customer months" in run("monthly", root)
    assert "wrote 2 customer months" in run("monthly", root, "--rebuild")
    assert "released 0 sales" in run("release", root)


def test_check_fails_until_target_is_up_to_date(spark, run, warehouse):
    overwrite_table(warehouse, SOURCE_ROWS, ROWS)
    check_args = ["check", warehouse.root, "--today", "2025-09-19"]
    assert main(check_args, spark) == 1
    assert "2025-09-16 to 2025-09-17: 6 rows" in run(
        "catch-up", warehouse.root, "--days", "2"
    )
    assert "passed" in run(*check_args)
    assert main([*check_args, "--max-days-behind", "0"], spark) == 1

    overwrite_table(warehouse, SOURCE_ROWS, [*ROWS, make_sale_row(10, "1900-01-01")])
    assert main(check_args, spark) == 1
    assert "passed" in run(*check_args, "--since", "2025-01-01")


def test_missing_warehouse_or_jdbc_url_logs_error(
    spark, run, warehouse, monkeypatch, caplog
):
    assert main(["daily", warehouse.root], spark) == 2
    assert "run setup first" in caplog.text
    assert warehouse.snapshot().version == 0

    run("setup", warehouse.root)
    monkeypatch.delenv("TILLHOUSE_JDBC_URL", raising=False)
    assert main(["daily", warehouse.root, "--from-database"], spark) == 2
    assert "Set TILLHOUSE_JDBC_URL" in caplog.text


@pytest.mark.parametrize(
    ("job", "target"),
    [
        ("append-rows", "ventas_limpias"),
        ("upsert-rows", "ventas_limpias"),
        ("feed-traffic", "envios_por_hora"),
        ("number-sales", "raw_ventas"),
        ("validate-sales", "ventas_validadas"),
        ("daily-totals", "totales_diarios"),
        ("monthly-sales", "ventas_mensuales"),
        ("monthly-metrics", "metricas_mensuales"),
        ("daily-buyers", "compradores_diarios"),
        ("top-customers", "top_clientes"),
    ],
)
def test_stream_processes_input_files_exactly_once(
    spark, run, warehouse, odd_inputs, job, target
):
    input_dir = f"{warehouse.root}-inbox"
    _, source_table, _ = STREAMS[job]
    read_input(spark, odd_inputs, source_table).write.parquet(f"{input_dir}/first")
    overwrite_table(warehouse, RAW_CUSTOMERS, CUSTOMERS)
    run("stream", warehouse.root, job, input_dir)
    first_snapshot = warehouse.snapshot()
    assert not first_snapshot.read(STORED_TABLES[target]).isEmpty()
    run("stream", warehouse.root, job, input_dir)
    assert warehouse.snapshot().version == first_snapshot.version

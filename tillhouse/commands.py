"""CLI subcommands that operate on a warehouse. Each command's docstring is also its help text."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.errors import CheckFailed
from tillhouse.exchange.export import export_monthly_revenue
from tillhouse.exchange.ingest import ingest_files
from tillhouse.models.daily import OVERLAP_DAYS
from tillhouse.models.monthly import monthly_revenue
from tillhouse.models.staging import cleaned_sales
from tillhouse.models.views import VIEWS
from tillhouse.plans import (
    daily_refresh,
    merges,
    model_build,
    monthly_refresh,
    nightly,
    row_loads,
    runs,
)
from tillhouse.plans.repair import repair_days
from tillhouse.plans.revisions import read_current_rows
from tillhouse.plans.setup import CORE_TABLES, ensure_tables
from tillhouse.plans.validation import reprocess_quarantined_sales
from tillhouse.plans.watermarks import reset_watermark
from tillhouse.quality.completeness import run_quality_checks
from tillhouse.session import new_session
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.sources.jdbc import Database, DatabaseTable
from tillhouse.sources.load_source import Source
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import rows as row_streams
from tillhouse.streaming import totals, traffic
from tillhouse.streaming.inbox import read_inbox
from tillhouse.tables import (
    DAILY_TOTALS,
    LOADED_ROWS,
    RAW_CUSTOMERS,
    RAW_SALES,
    SOURCE_ROWS,
    STORED_TABLES,
    TableSpec,
)

Argument = tuple[str, dict[str, Any]]
Job = Callable[[Warehouse, Namespace], DataFrame | None]


@dataclass(frozen=True)
class Command:
    """A job and its CLI arguments after the warehouse path. The job may return a result to show."""

    run: Job
    arguments: tuple[Argument, ...]


COMMANDS: dict[str, Command] = {}


def command(*arguments: Argument) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand of the same name."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = Command(job, arguments)
        return job

    return register


def argument(name: str, **settings: Any) -> Argument:
    """Bundle an argument's name and settings for `ArgumentParser.add_argument`."""
    return name, settings


FOLDER_ARG = argument("folder")
TODAY_ARG = argument(
    "--today", type=date.fromisoformat, help="by default this machine's date"
)
FROM_DATABASE_ARG = argument(
    "--from-database",
    action="store_true",
    help="read the source table from the database at TILLHOUSE_JDBC_URL",
)

# Raw table name -> (incoming feed spec, quarantine table for rows without an id).
MERGES = {
    RAW_CUSTOMERS.name: (tables.INCOMING_CUSTOMERS, tables.CUSTOMERS_WITHOUT_ID),
    RAW_SALES.name: (tables.INCOMING_SALES, tables.SALES_WITHOUT_ID),
}

# Streaming job name -> (start function, table spec of the inbox files, required stored tables).
STREAMS = {
    "append-rows": (row_streams.append_rows, tables.ROW_FEED, []),
    "upsert-rows": (row_streams.upsert_rows, tables.ROW_FEED, []),
    "feed-traffic": (traffic.keep_feed_traffic, tables.ROW_FEED, []),
    "number-sales": (row_streams.number_sales, tables.NEW_SALES, []),
    "validate-sales": (row_streams.validate_sales, tables.NEW_SALES, [RAW_CUSTOMERS]),
    "daily-totals": (totals.keep_daily_totals, tables.NEW_SALES, []),
    "monthly-sales": (totals.keep_monthly_sales, RAW_SALES, []),
    "monthly-metrics": (totals.keep_monthly_metrics, RAW_SALES, []),
    "daily-buyers": (totals.keep_daily_buyers, RAW_SALES, []),
    "top-customers": (totals.keep_top_customers, RAW_SALES, [RAW_CUSTOMERS]),
}


@command(
    argument("--grain", choices=["day", "month"], help="partition size, set only once"),
    argument("--inputs", help="folder of input tables to fill new tables from"),
    argument(
        "--seed",
        nargs="+",
        choices=[table.name for table in CORE_TABLES],
        default=[RAW_CUSTOMERS.name, RAW_SALES.name],
        help="the tables to fill",
    ),
)
def setup(warehouse: Warehouse, options: Namespace) -> None:
    """create the missing tables"""
    seed_tables = (
        [STORED_TABLES[name] for name in options.seed] if options.inputs else []
    )
    seeds = {
        table: read_input(warehouse.spark, options.inputs, table)
        for table in seed_tables
    }
    created = ensure_tables(warehouse, seeds=seeds, check_keys=True)
    print("created:", ", ".join(table.name for table in created) or "nothing")


@command(argument("table", choices=MERGES), FOLDER_ARG)
def merge(warehouse: Warehouse, options: Namespace) -> None:
    """insert customers or sales with new ids from a Parquet folder"""
    table, (feed, quarantine) = STORED_TABLES[options.table], MERGES[options.table]
    incoming = warehouse.spark.read.schema(feed.schema).parquet(options.folder)
    runs.retry_on_conflict(
        lambda: merges.merge_incoming(warehouse, incoming, table, quarantine)
    )
    _print_row_count(warehouse, table)


@command(FOLDER_ARG)
def correct(warehouse: Warehouse, options: Namespace) -> None:
    """upsert sales from a Parquet folder and refresh the affected daily totals"""
    corrections = warehouse.spark.read.schema(tables.INCOMING_SALES.schema).parquet(
        options.folder
    )
    days = runs.retry_on_conflict(
        lambda: daily_refresh.apply_corrections(warehouse, corrections)
    )
    print(f"refreshed {len(days)} days")


@command(
    FOLDER_ARG,
    argument("number", type=int, help="rises from night to night, as 20250918 does"),
)
def night(warehouse: Warehouse, options: Namespace) -> None:
    """ingest a folder's three feeds, and publish daily totals, monthly metrics and the mart"""
    feed_specs = tables.INCOMING_CUSTOMERS, tables.INCOMING_SALES, tables.NEW_SALES
    feeds = read_inputs(warehouse.spark, options.folder, *feed_specs)
    is_new = runs.retry_on_conflict(
        lambda: nightly.run_nightly_job(warehouse, *feeds, options.number)
    )
    print(
        f"night {options.number}", "is published" if is_new else "was published before"
    )


@command(FOLDER_ARG)
def ingest(warehouse: Warehouse, options: Namespace) -> None:
    """load new point-of-sale text files into raw_ventas"""
    ingest_files(warehouse, options.folder)
    _print_row_count(warehouse, RAW_SALES)


@command()
def release(warehouse: Warehouse, options: Namespace) -> None:
    """move quarantined sales to staging if their customer now exists"""
    print(
        f"released {runs.retry_on_conflict(lambda: reprocess_quarantined_sales(warehouse))} sales"
    )


@command(
    argument("mode", nargs="?", default="incremental", help="or full"),
    argument(
        "--overlap-days", type=int, default=OVERLAP_DAYS, help="how late a sale may be"
    ),
    FROM_DATABASE_ARG,
)
def daily(warehouse: Warehouse, options: Namespace) -> None:
    """refresh the daily totals from raw_ventas"""
    source = _resolve_source(warehouse, options, RAW_SALES)
    refresh = partial(
        daily_refresh.refresh, mode=options.mode, overlap_days=options.overlap_days
    )
    _run_load(warehouse, lambda: refresh(warehouse, source))


@command()
def daily_changed(warehouse: Warehouse, options: Namespace) -> None:
    """refresh the daily totals only for days whose stored sales have changed"""
    _run_load(warehouse, lambda: daily_refresh.refresh_changed(warehouse))


@command(
    argument("first", type=date.fromisoformat),
    argument("last", type=date.fromisoformat),
    FROM_DATABASE_ARG,
)
def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """recompute the daily totals for a date range"""
    source = _resolve_source(warehouse, options, RAW_SALES)
    _run_load(
        warehouse,
        lambda: daily_refresh.backfill(warehouse, source, options.first, options.last),
    )


@command(argument("--rebuild", action="store_true", help="sum all sales again"))
def monthly(warehouse: Warehouse, options: Namespace) -> None:
    """refresh the stored monthly metrics from raw_ventas"""
    refresh = partial(monthly_refresh.refresh_changed, warehouse, options.rebuild)
    print(f"wrote {runs.retry_on_conflict(refresh)} customer months")


@command(
    argument("process", choices=[LOADED_ROWS.name, DAILY_TOTALS.name]),
    argument("day", type=date.fromisoformat),
)
def watermark(warehouse: Warehouse, options: Namespace) -> None:
    """set a watermark in etl_control, e.g. rewind it so the next run loads late-arriving rows"""
    runs.retry_on_conflict(
        lambda: reset_watermark(warehouse, options.process, options.day)
    )
    print(f"the watermark of {options.process} is {options.day}")


@command(
    argument(
        "rule",
        nargs="?",
        default="strict",
        type=str.lower,
        choices=row_loads.LOAD_STRATEGIES,
    ),
    FROM_DATABASE_ARG,
)
def rows(warehouse: Warehouse, options: Namespace) -> None:
    """load ventas_limpias from ventas_crudas"""
    source = _resolve_source(warehouse, options, SOURCE_ROWS)
    _run_load(warehouse, lambda: row_loads.load_rows(warehouse, source, options.rule))


@command(
    argument("--days", type=int, default=row_loads.CATCH_UP_CHUNK_DAYS),
    FROM_DATABASE_ARG,
)
def catch_up(warehouse: Warehouse, options: Namespace) -> None:
    """load a long history into ventas_limpias in stretches, each of which is kept if it stops"""
    source = _resolve_source(warehouse, options, SOURCE_ROWS)
    for chunk in row_loads.catch_up(warehouse, source, days=options.days):
        print(f"{chunk.first_date} to {chunk.last_date}: {chunk.inserted} rows")
    _print_row_count(warehouse, LOADED_ROWS)


@command(FROM_DATABASE_ARG)
def repair(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """replace the days on which ventas_limpias differs from ventas_crudas"""
    source = _resolve_source(warehouse, options, SOURCE_ROWS)
    return runs.retry_on_conflict(lambda: repair_days(warehouse, source)).orderBy(
        "fecha"
    )


@command(
    argument("job", choices=STREAMS),
    argument("inbox", help="folder into which deliveries of Parquet files are moved"),
    argument(
        "--every",
        help="keep running, with a batch as often as this, such as '5 minutes'",
    ),
)
def stream(warehouse: Warehouse, options: Namespace) -> None:
    """run a streaming job on the unprocessed files in an inbox"""
    start_stream, feed, required_tables = STREAMS[options.job]
    inbox = read_inbox(warehouse.spark, options.inbox, feed)
    start_stream(inbox, *required_tables, warehouse, options.every).awaitTermination()


@command(
    TODAY_ARG,
    argument("--since", type=date.fromisoformat, help="read and judge no earlier days"),
    argument("--max-days-behind", type=int, default=1),
)
def check(warehouse: Warehouse, options: Namespace) -> None:
    """fail unless ventas_limpias is current and complete"""
    snapshot = warehouse.snapshot()
    source, target = (
        snapshot.read(table, options.since) for table in (SOURCE_ROWS, LOADED_ROWS)
    )
    results = run_quality_checks(
        source, target, options.today or date.today(), options.max_days_behind
    )
    if failed := results.where("NOT passed").collect():
        raise CheckFailed(
            ", ".join(f"{row.condition} is {row.found}" for row in failed)
        )
    print("all checks passed")


@command(TODAY_ARG)
def latest(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """show the latest daily totals, the watermark and whether today has been loaded"""
    today = options.today or date.today()
    return daily_refresh.latest_days(warehouse.snapshot(), today, options.show)


@command(argument("--database", default="default", help="of Spark's catalog"))
def views(warehouse: Warehouse, options: Namespace) -> None:
    """publish the models as views that other sessions can read"""
    model_build.publish_views(warehouse, options.database)
    print("published:", ", ".join(VIEWS))


@command(argument("statement"))
def sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """query a snapshot of the tables and models with Spark SQL"""
    session = new_session(warehouse.spark)
    snapshot = Warehouse(session, warehouse.root).snapshot()
    for name, table in STORED_TABLES.items():
        read_current_rows(snapshot, table).createTempView(name)
    for name, query in VIEWS.items():
        model = session.sql(
            query.format(sales=RAW_SALES.name, customers=RAW_CUSTOMERS.name)
        )
        model.createTempView(name)
    return session.sql(options.statement)


@command()
def log(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """show the run log"""
    return runs.format_run_log(warehouse.read(tables.RUN_LOG))


@command(FOLDER_ARG)
def export(warehouse: Warehouse, options: Namespace) -> None:
    """write monthly revenue as sorted text files to the next numbered export in a folder"""
    revenue = monthly_revenue(cleaned_sales(warehouse.read(RAW_SALES)))
    print(export_monthly_revenue(revenue, options.folder))


@command(
    argument("table", choices=[LOADED_ROWS.name, DAILY_TOTALS.name]),
    argument("--since", type=date.fromisoformat, help="leave earlier days as they are"),
)
def publish(warehouse: Warehouse, options: Namespace) -> None:
    """replace a table's rows in the database at TILLHOUSE_JDBC_URL"""
    table = STORED_TABLES[options.table]
    database = Database.from_environment(warehouse.spark)
    df = warehouse.snapshot().read(table, options.since)
    print(f"published {database.publish(table, df, since=options.since)} rows")


def _resolve_source(
    warehouse: Warehouse, options: Namespace, table: TableSpec
) -> Source:
    if options.from_database:
        return DatabaseTable(Database.from_environment(warehouse.spark), table)
    return table


def _run_load(warehouse: Warehouse, load: Callable[[], runs.LoadReport]) -> None:
    report = runs.retry_on_conflict(load)
    runs.record_run(warehouse, report)
    _print_row_count(warehouse, STORED_TABLES[report.target])


def _print_row_count(warehouse: Warehouse, table: TableSpec) -> None:
    print(f"{table.name} has {warehouse.read(table).count()} rows")

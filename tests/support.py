"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import tables
from tillhouse.sources.inputs import create_literal_df

INPUT_TABLES = (
    tables.RAW_CUSTOMERS,
    tables.RAW_SALES,
    tables.INCOMING_CUSTOMERS,
    tables.INCOMING_SALES,
    tables.NEW_SALES,
    tables.SALE_LINES,
    tables.SOURCE_ROWS,
    tables.LOADED_ROWS,
    tables.ROW_FEED,
    tables.CONTROL,
)


def day(text):
    return text and date.fromisoformat(text)


def parse_timestamp(text):
    return text and datetime.fromisoformat(text)


def parse_decimal(text):
    return None if text is None else Decimal(text)


def make_sale(sale_id, sale_time, price="1.00", quantity=1, customer=1, product="mesa"):
    """Build a row for the raw sales table."""
    return (
        sale_id,
        customer,
        parse_timestamp(sale_time),
        product,
        quantity,
        parse_decimal(price),
    )


def make_sale_row(sale_id, sale_date, amount="1.00", customer=1, product=100):
    """Build a row for the source or target table of a row-level load."""
    return (sale_id, customer, product, day(sale_date), parse_decimal(amount))


def make_feed_message(seq, arrival_time, *args, **kwargs):
    """Build a row feed message: a sequence number and arrival time followed by a sale row."""
    return (seq, parse_timestamp(arrival_time), *make_sale_row(*args, **kwargs))


def make_df(spark, table, rows):
    return create_literal_df(spark, rows, table.schema)


def overwrite_table(warehouse, table, rows):
    """Overwrite a warehouse table with the given rows."""
    with warehouse.change() as txn:
        txn.replace(table, make_df(warehouse.spark, table, rows))


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, normalizing timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def assert_rows(result, expected_rows):
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual = Counter(collect_rows(result))
    expected = Counter(expected_rows)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert actual == expected, f"unexpected {unexpected}, missing {missing}"


def write_inputs(data_dir, rows_by_table):
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    for table in INPUT_TABLES:
        rows = [
            dict(zip(table.columns, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB SQL statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(f"{value:.10g}") if isinstance(value, float) else value

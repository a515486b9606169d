"""Read and write relational database tables over JDBC.

Dates are transferred as ISO strings, because JDBC's date type can't represent the ten days of
October 1582 skipped by the Gregorian calendar cutover.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tillhouse.errors import ConfigurationError, raise_on_violations
from tillhouse.functions.dates import date_in_range
from tillhouse.tables import (
    BIGINT,
    DATE,
    LOCAL_TIMESTAMP,
    TEXT,
    UTC_TIMESTAMP,
    Field,
    TableSpec,
)

ENVIRONMENT_PREFIX = "TILLHOUSE_JDBC_"

DEFAULT_CONNECTIONS = 8
DEFAULT_TIMESTAMP_TYPE = "TIMESTAMP"

# VARCHAR length for text fields that declare no maximum length.
DEFAULT_TEXT_LENGTH = 4000
ISO_DATE_SQL_TYPE = "CHAR(10)"


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


class Database:
    """A JDBC database to which Spark opens at most `connections` concurrent connections.

    `properties` are JDBC connection properties, such as `user` and `password`. `timestamp_type` is
    the database's type for a timestamp without time zone. Set `truncate` only if the database can
    roll back TRUNCATE TABLE.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
        batch_size: int = 10_000,
        timestamp_type: str = DEFAULT_TIMESTAMP_TYPE,
        truncate: bool = False,
    ):
        self.spark = spark
        self.url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._timestamp_type = timestamp_type
        self._empty_table = "TRUNCATE TABLE" if truncate else "DELETE FROM"
        self._options = {
            **self._properties,
            "url": url,
            "batchsize": batch_size,
            "fetchsize": batch_size,
            "preferTimestampNTZ": True,
        }

    @classmethod
    def from_environment(cls, spark: SparkSession) -> Database:
        """Configure a database from the `TILLHOUSE_JDBC_*` environment variables.

        `URL` is required. `USER`, `PASSWORD`, `CONNECTIONS` and `TIMESTAMP_TYPE` are optional.
        """
        settings = {
            name.removeprefix(ENVIRONMENT_PREFIX).lower(): value
            for name, value in os.environ.items()
            if name.startswith(ENVIRONMENT_PREFIX)
        }
        if "url" not in settings:
            raise ConfigurationError(
                f"Set {ENVIRONMENT_PREFIX}URL to the database's JDBC URL"
            )
        return cls(
            spark,
            settings["url"],
            {name: settings[name] for name in ("user", "password") if name in settings},
            connections=int(settings.get("connections", DEFAULT_CONNECTIONS)),
            timestamp_type=settings.get("timestamp_type", DEFAULT_TIMESTAMP_TYPE),
        )

    def read(
        self,
        table: TableSpec,
        start: date | None = None,
        end: date | None = None,
        after: date | None = None,
    ) -> DataFrame:
        """Read the table in parallel, partitioned by key range and optionally filtered by date.

        The filter is pushed down to the database. Ranges are balanced by filtered row count, so
        neither a recent slice of a large table nor an outlier key skews the read onto one task.
        Tables keyed by date or name are small and are read over a single connection.
        """
        (key,) = table.key
        where_clause = self._where_dated(table, {">=": start, "<=": end, ">": after})
        columns = ", ".join(
            (
                f"CAST({f.name} AS {ISO_DATE_SQL_TYPE}) AS {f.name}"
                if f.type == DATE
                else f.name
            )
            for f in table.fields
        )
        subquery = f"(SELECT {columns} FROM {table.name}{where_clause}) selected"
        bounds = (
            self._even_cuts(subquery, key)
            if table.schema[key].dataType == BIGINT
            else []
        )
        lower = ["1 = 1", *(f"{key} >= {bound}" for bound in bounds)]
        upper = [*(f"({key} < {bound} OR {key} IS NULL)" for bound in bounds), "1 = 1"]
        predicates = [
            f"{low} AND {high}" for low, high in zip(lower, upper, strict=True)
        ]
        properties = {name: str(value) for name, value in self._options.items()}
        df = self.spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=properties
        )
        return df.select(
            *(col(f.name).cast(f.type).alias(f.name) for f in table.fields)
        )

    def ensure_table(self, table: TableSpec) -> bool:
        """Create the table with primary key and not-null constraints. Return False if it exists."""
        columns = [
            self._column(field) + (" NOT NULL" if field.required else "")
            for field in table.fields
        ]
        with self._transaction() as stmt:
            if self._exists(stmt, table.name):
                return False
            definition = ", ".join([*columns, f"PRIMARY KEY ({', '.join(table.key)})"])
            stmt.executeUpdate(f"CREATE TABLE {table.name} ({definition})")
        return True

    def publish(
        self,
        table: TableSpec,
        df: DataFrame,
        overwrite: bool = True,
        since: date | None = None,
    ) -> int:
        """Overwrite the table with `df`, or append to it, and return the number of rows inserted.

        If `since` is set, rows dated earlier are skipped in `df` and left untouched in the table.

        Executors insert batches into a staging table, which is then copied to the target in one
        transaction. Readers never see a partial load, and a constraint violation or row count
        mismatch rolls it back. A task retried after its commit leaves duplicates in the staging
        table, which the copy removes.
        """
        self.ensure_table(table)
        columns = ", ".join(table.columns)
        delete_sql = f"{self._empty_table} {table.name}"
        if since is not None:
            df = df.where(date_in_range(table.date_column, since))
            delete_sql = f"DELETE FROM {table.name}" + self._where_dated(
                table, {">=": since}
            )
        expected = df.count()
        with self._work_table(table) as staging:
            staging_df = df.select(*map(_to_staging_column, table.fields))
            writer = staging_df.repartition(self._connections, *table.key).write
            writer.format("jdbc").options(**self._options, dbtable=staging).mode(
                "append"
            ).save()
            with self._transaction() as stmt:
                (staged,) = self._numbers(stmt, f"SELECT COUNT(*) FROM {staging}")
                select = "SELECT DISTINCT" if staged > expected else "SELECT"
                if overwrite:
                    stmt.executeLargeUpdate(delete_sql)
                query = f"{select} {', '.join(map(self._as_stored, table.fields))} FROM {staging}"
                inserted = stmt.executeLargeUpdate(
                    f"INSERT INTO {table.name} ({columns}) {query}"
                )
                raise_on_violations(
                    table.name, {"rows repeated or lost": abs(expected - inserted)}
                )
        return inserted

    def _even_cuts(self, subquery: str, key: str) -> list[int]:
        """Compute balanced partition boundaries by counting key ranges and bisecting large ones."""

        def query_range(where: str = "") -> _KeyRange:
            query = (
                f"SELECT MIN({key}), MAX({key}), COUNT({key}) FROM {subquery} {where}"
            )
            return _KeyRange(*self._numbers(stmt, query))

        def split_range(keys: _KeyRange) -> list[_KeyRange]:
            if (
                keys.rows * 4 * self._connections <= full_range.rows
                or keys.low == keys.high
            ):
                return [keys]
            midpoint = (keys.low + keys.high) // 2
            halves = (keys.low, midpoint), (midpoint + 1, keys.high)
            stats = (
                query_range(f"WHERE {key} BETWEEN {low} AND {high}")
                for low, high in halves
            )
            return [subrange for half in stats for subrange in split_range(half)]

        with self._transaction() as stmt:
            full_range = query_range()
            subranges = split_range(full_range)
        bounds, rows_seen = [], 0
        for subrange in subranges:
            if (
                rows_seen
                and rows_seen * self._connections >= (len(bounds) + 1) * full_range.rows
            ):
                bounds.append(subrange.low)
            rows_seen += subrange.rows
        return bounds

    def _where_dated(self, table: TableSpec, bounds: Mapping[str, date | None]) -> str:
        """Build a WHERE clause on the date column, or an empty string if no bound is set."""
        literals = {
            op: self._date(f"'{day.isoformat()}'") for op, day in bounds.items() if day
        }
        if not literals:
            return ""
        column = table.date_column
        if table.schema[column].dataType == LOCAL_TIMESTAMP:
            column = f"CAST({column} AS DATE)"
        return " WHERE " + " AND ".join(
            f"{column} {op} {bound}" for op, bound in literals.items()
        )

    def _as_stored(self, field: Field) -> str:
        """Return the SQL expression that reverses `_to_staging_column`."""
        return self._date(field.name) if field.type == DATE else field.name

    def _date(self, expr: str) -> str:
        """Return SQL that parses an ISO string as a date, treating an empty string as NULL.

        Derby needs DATE() because its CAST goes through JDBC's date type.
        """
        expr = f"NULLIF({expr}, '')"
        return (
            f"DATE({expr})"
            if self.url.startswith("jdbc:derby")
            else f"CAST({expr} AS DATE)"
        )

    def _column(self, field: Field) -> str:
        if field.type == TEXT:
            return f"{field.name} VARCHAR({field.max_length or DEFAULT_TEXT_LENGTH})"
        if field.type in (LOCAL_TIMESTAMP, UTC_TIMESTAMP):
            return f"{field.name} {self._timestamp_type}"
        return f"{field.name} {field.type.simpleString().upper()}"

    @staticmethod
    def _numbers(stmt: Any, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, with 0 for NULL."""
        with closing(stmt.executeQuery(query)) as result:
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    @staticmethod
    def _exists(stmt: Any, name: str) -> bool:
        """Return whether the table exists in the connection's current schema.

        Matches are rechecked by name because JDBC treats '_' as a single-character wildcard.
        """
        connection = stmt.getConnection()
        metadata = connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        namespace = connection.getCatalog(), connection.getSchema()
        with closing(metadata.getTables(*namespace, stored_name, None)) as matches:
            while matches.next():
                if matches.getString("TABLE_NAME").lower() == name.lower():
                    return True
        return False

    @contextmanager
    def _work_table(self, table: TableSpec) -> Iterator[str]:
        """Create a staging table without constraints, yield its name and drop it on exit."""
        name = f"work_{uuid4().hex[:16]}"
        columns = (
            (
                f"{field.name} {ISO_DATE_SQL_TYPE}"
                if field.type == DATE
                else self._column(field)
            )
            for field in table.fields
        )
        with self._transaction() as stmt:
            stmt.executeUpdate(f"CREATE TABLE {name} ({', '.join(columns)})")
        try:
            yield name
        finally:
            with self._transaction() as stmt:
                stmt.executeUpdate(f"DROP TABLE {name}")

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@dataclass(frozen=True)
class DatabaseTable:
    """A database table used as the source of a load."""

    database: Database
    table: TableSpec


def _to_staging_column(field: Field) -> Column:
    """Convert a column for staging: dates become ISO strings, and null dates empty strings."""
    column = col(field.name)
    return (
        concat_ws("", column.cast(TEXT)).alias(field.name)
        if field.type == DATE
        else column
    )

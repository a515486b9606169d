"""Atomic transactions across Parquet tables, using the write-audit-publish pattern.

Spark writes each batch to a new folder and never overwrites data. A versioned manifest lists the
folders in each table, and a transaction becomes visible when the next manifest is committed. A
job that fails or is stopped before the commit has no effect, and readers keep seeing the snapshot
that they started with.

    <root>/_versions/0000000007/manifest.json
    <root>/ventas_limpias/<write id>/period=20250801/part-*.parquet
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from posixpath import basename
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_if,
    dayofmonth,
    lit,
    month,
    year,
)

from tillhouse.errors import ConcurrentModificationError, raise_on_violations
from tillhouse.functions.dates import date_in_range, day_of, days_before
from tillhouse.operators.constraints import cast_to_schema, enforced_rules
from tillhouse.session import get_observed_metrics
from tillhouse.sources.files import SharedFileSystem
from tillhouse.sources.scratch import scratch_path
from tillhouse.tables import TableSpec

# The partition column holds the partition's start date as a yyyymmdd integer, or 0 for null dates.
PERIOD = "period"
UNDATED = 0

# A partition or unpartitioned table with more folders than this is compacted on commit.
MAX_FOLDERS = 16

Grain = Literal["month", "day"]


def period_of_folder(folder: str) -> int:
    """Parse the partition value from a partition folder's path."""
    return int(folder.rpartition("=")[2])


class Snapshot:
    """A read-only view of all warehouse tables at one version."""

    def __init__(self, warehouse: Warehouse, version: int, entries: dict[str, Any]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self._entries = entries
        self._grain = entries["grain"]

    def _entry(self, key: str) -> Any:
        return self._entries.get(key)

    def has(self, table: TableSpec) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._entry(f"table:{table.name}") is not None

    def mark(self, name: str) -> Any:
        """Return a metadata value that a job committed with its data, such as a batch number."""
        return self._entry(f"mark:{name}")

    def period(self, date_column: str) -> Column:
        """Return the partition value expression for a date or timestamp column."""
        day = day_of(date_column)
        day_of_month = dayofmonth(day) if self._grain == "day" else lit(1)
        return coalesce(
            year(day) * 10000 + month(day) * 100 + day_of_month, lit(UNDATED)
        )

    def period_of(self, day: date | None) -> int:
        """Return the partition value for a date."""
        if day is None:
            return UNDATED
        return (
            day.year * 10000
            + day.month * 100
            + (day.day if self._grain == "day" else 1)
        )

    def only_day_of(self, period: int) -> date | None:
        """Return the date of a daily partition, or None for a monthly or undated one."""
        if self._grain != "day" or period == UNDATED:
            return None
        return date.fromisoformat(f"{period:08}")

    def periods(self, table: TableSpec) -> list[int]:
        """List the non-empty partitions of a partitioned table, oldest first."""
        return sorted({period_of_folder(folder) for folder in self.folders(table)})

    def folders(
        self, table: TableSpec, periods: Collection[int] | None = None
    ) -> list[str]:
        """List the table's folders relative to the root, optionally filtered by partition."""
        folders = self._entry(f"table:{table.name}") or []
        if periods is None:
            return folders
        return [folder for folder in folders if period_of_folder(folder) in periods]

    def read_folders(self, table: TableSpec, folders: Iterable[str]) -> DataFrame:
        """Read the given folders of the table."""
        paths = [f"{self.warehouse.root}/{folder}" for folder in folders]
        if not paths:
            empty_df = self.spark.range(0).where(lit(False))
            return empty_df.select(
                *(lit(None).cast(f.type).alias(f.name) for f in table.fields)
            )
        return self.spark.read.schema(table.schema).parquet(*paths)

    def read_periods(self, table: TableSpec, periods: Iterable[int]) -> DataFrame:
        """Read the given partitions of the table."""
        return self.read_folders(table, self.folders(table, set(periods)))

    def read(
        self, table: TableSpec, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the table, optionally from `start` to `end` inclusive with partition pruning.

        A table that doesn't exist reads as empty.
        """
        if start is None and end is None:
            return self.read_folders(table, self.folders(table))
        periods = range(
            self.period_of(start or date.min), self.period_of(end or date.max) + 1
        )
        folders = self.folders(table, periods if table.partitioned else None)
        return self.read_folders(table, folders).where(
            date_in_range(table.date_column, start, end)
        )

    def read_newest(self, table: TableSpec, days: int = 0) -> DataFrame:
        """Read the partitions that may contain rows within `days` of the table's latest date."""
        periods = self.periods(table)
        if periods and periods[-1] != UNDATED:
            cutoff = self.period_of(
                days_before(date.fromisoformat(f"{periods[-1]:08}"), days)
            )
            periods = [period for period in periods if period >= cutoff]
        return self.read_periods(table, periods)

    def as_sql(self, table: TableSpec) -> str:
        """Return a Spark SQL query that reads the table at this snapshot."""
        if folders := self.folders(table):
            root = SharedFileSystem(self.spark, self.warehouse.root).qualified(
                self.warehouse.root
            )
            path_glob = f"{root}/{{{','.join(folders)}}}".replace("`", "``")
            return f"SELECT {', '.join(table.columns)} FROM parquet.`{path_glob}`"
        null_columns = (
            f"CAST(NULL AS {f.type.simpleString()}) AS {f.name}" for f in table.fields
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"


class Transaction(Snapshot):
    """Pending writes on top of a snapshot, visible only to this transaction until committed."""

    def __init__(self, base: Snapshot):
        super().__init__(base.warehouse, base.version, base._entries)
        self.base = base
        self._edits: dict[str, Any] = {}
        self._used: set[str] = set()
        self._written: dict[str, TableSpec] = {}

    def _entry(self, key: str) -> Any:
        self._used.add(key)
        return self._edits.get(key, super()._entry(key))

    def set_mark(self, name: str, value: Any) -> None:
        """Set a small JSON metadata value to commit atomically with this transaction's data."""
        self._edits[f"mark:{name}"] = value

    def keep_folders(self, table: TableSpec, folders: Iterable[str]) -> None:
        """Set the table's folder list. An empty list creates or truncates the table."""
        self._written[table.name] = table
        self._edits[f"table:{table.name}"] = list(folders)

    def append(
        self,
        table: TableSpec,
        rows: DataFrame,
        *,
        arranged: bool = False,
        **metrics: Column,
    ) -> Row:
        """Append rows to the table.

        Every write returns the number of `rows` written, their `folders`, and any aggregates given
        as `metrics`. Set `arranged` to skip rebalancing rows that are already evenly partitioned.
        The flag has no effect on tables partitioned by day.
        """
        return self.write(table, rows, self.folders(table), arranged, metrics)

    def replace(self, table: TableSpec, rows: DataFrame, **metrics: Column) -> Row:
        """Overwrite the table with `rows`."""
        return self.write(table, rows, [], False, metrics)

    def drop_periods(self, table: TableSpec, periods: Iterable[int]) -> None:
        """Drop the given partitions from the table."""
        self.keep_folders(table, self._folders_outside(table, periods))

    def replace_periods(
        self, table: TableSpec, rows: DataFrame, periods: Iterable[int]
    ) -> Row:
        """Drop the given partitions and append `rows`, which may belong to any partition."""
        return self.write(table, rows, self._folders_outside(table, periods), False, {})

    def _folders_outside(self, table: TableSpec, periods: Iterable[int]) -> list[str]:
        return self.folders(table, set(self.periods(table)) - set(periods))

    def write(
        self,
        table: TableSpec,
        rows: DataFrame,
        retained_folders: list[str],
        arranged: bool,
        metrics: dict[str, Column],
    ) -> Row:
        """Write `rows` to a new folder and set the table to that plus `retained_folders`.

        Not-null and range violations are counted in the same pass and fail the write.
        """
        folder = f"{table.name}/{uuid4().hex}"
        rules = enforced_rules(table, rows.schema)
        metrics = {"rows": count("*"), **metrics}
        agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
        agg_exprs += [
            count_if(is_violated).alias(rule) for rule, is_violated in rules.items()
        ]
        columns = cast_to_schema(table, rows.schema)

        # Observe after the last shuffle so each row is counted once, even if a stage is retried.
        observation = Observation()
        rows = self._dealt_to_writers(table, rows, arranged)
        if table.partitioned:
            writer = (
                rows.withColumn(PERIOD, self.period(table.date_column))
                .observe(observation, *agg_exprs, collect_set(PERIOD).alias("periods"))
                .select(*columns, PERIOD)
                .write.partitionBy(PERIOD)
            )
        else:
            writer = rows.observe(observation, *agg_exprs).select(*columns).write
        writer.parquet(f"{self.warehouse.root}/{folder}")

        observed = get_observed_metrics(observation)
        raise_on_violations(table.name, {rule: observed[rule] for rule in rules})
        if table.partitioned:
            new_folders = [
                f"{folder}/{PERIOD}={period}" for period in sorted(observed["periods"])
            ]
        else:
            new_folders = [folder] if observed["rows"] else []
        self.keep_folders(table, retained_folders + new_folders)
        return Row(folders=new_folders, **{name: observed[name] for name in metrics})

    def _dealt_to_writers(
        self, table: TableSpec, rows: DataFrame, arranged: bool
    ) -> DataFrame:
        """Rebalance the rows before writing to avoid many small files.

        Each task writes one file per table partition it has rows for. Rebalancing by partition
        colocates those rows, while Spark still splits a skewed partition across tasks.
        """
        if table.small or arranged and not (table.partitioned and self._grain == "day"):
            return rows
        if not table.partitioned:
            return rows.hint("rebalance")
        return rows.withColumn(PERIOD, self.period(table.date_column)).hint(
            "rebalance", PERIOD
        )

    def _merge_small_folders(self, table: TableSpec) -> None:
        """Compact the smaller folders of each partition that exceeds `MAX_FOLDERS` into one."""
        partitions, to_compact = defaultdict(list), []
        for folder in self.folders(table):
            partitions[period_of_folder(folder) if table.partitioned else None].append(
                folder
            )
        for folders in partitions.values():
            if len(folders) > MAX_FOLDERS:
                to_compact += sorted(folders, key=self.warehouse.size_of)[
                    : -MAX_FOLDERS // 2
                ]
        if to_compact:
            retained = sorted({*self.folders(table)} - {*to_compact})
            relaxed_spec = replace(table, enforce_lengths=False)
            self.write(
                relaxed_spec, self.read_folders(table, to_compact), retained, False, {}
            )

    def publish(self) -> None:
        """Commit all writes atomically, using optimistic concurrency control.

        Raises `ConcurrentModificationError` if another job has changed a table or metadata value
        that this transaction read or wrote.
        """
        for table in list(self._written.values()):
            self._merge_small_folders(table)
        edits = {
            key: new
            for key, new in self._edits.items()
            if new != self._entries.get(key)
        }
        latest = self.base
        while edits and not self.warehouse.add_version(
            latest.version + 1, latest._entries | edits
        ):
            latest = self.warehouse.snapshot()
            used_keys = sorted(self._used | edits.keys())
            conflicts = [
                key for key in used_keys if latest._entry(key) != self.base._entry(key)
            ]
            if conflicts:
                raise ConcurrentModificationError(", ".join(conflicts))
        for table in self._written.values():
            for view in latest.mark(f"views of {table.name}") or []:
                self.warehouse.point_view(view, table)


class Warehouse:
    """A folder of versioned tables. `grain` is the partition granularity, fixed at creation.

    Correcting a sale rewrites its partition, so use daily partitions if corrections are expected.
    """

    def __init__(self, spark: SparkSession, root: str, grain: Grain = "month"):
        self.spark = spark
        self.root = root.rstrip("/")
        self._grain = grain
        self._files = SharedFileSystem(spark, root)
        self._last_seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession, grain: Grain = "month") -> Warehouse:
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, scratch_path(spark, "warehouse"), grain)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version. Version 0 is the empty warehouse."""
        version = self._latest_version()
        entries = (
            self._manifest(version)["entries"] if version else {"grain": self._grain}
        )
        return Snapshot(self, version, entries)

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table's latest version. Use one `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Start a transaction on the latest version. The caller commits it with `publish`."""
        return Transaction(self.snapshot())

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Yield a transaction that is committed on success and discarded on error."""
        txn = self.begin()
        yield txn
        txn.publish()

    def size_of(self, folder: str) -> int:
        return self._files.size(f"{self.root}/{folder}")

    def expose(self, database: str, *tables: TableSpec) -> list[str]:
        """Register a view per table in Spark's catalog, refreshed on each commit to that table.

        Returns the view names, which end in a hash of the root to keep them unique per warehouse.
        """
        suffix = f"{zlib.crc32(self.root.encode()):08x}"
        views = [f"{database}.{table.name}_{suffix}" for table in tables]
        with self.change() as txn:
            for table, view in zip(tables, views):
                mark_name = f"views of {table.name}"
                txn.set_mark(mark_name, sorted({*(txn.mark(mark_name) or []), view}))
        for table, view in zip(tables, views):
            self.point_view(view, table)
        return views

    def point_view(self, view: str, table: TableSpec) -> None:
        """Point a view at the table's latest folders, retrying if they change concurrently."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.rpartition('.')[0]}")
        applied_sql = None
        while (latest_sql := self.snapshot().as_sql(table)) != applied_sql:
            command = (
                "ALTER VIEW" if self.spark.catalog.tableExists(view) else "CREATE VIEW"
            )
            self.spark.sql(f"{command} {view} AS {latest_sql}")
            applied_sql = latest_sql

    def add_version(self, version: int, entries: dict[str, Any]) -> bool:
        """Try to commit a manifest as `version`. Return False if another writer committed first.

        A folder rename never replaces an existing folder, so only the first commit succeeds.
        """
        writer_id = uuid4().hex
        temp_folder = f"{self.root}/_versions/draft-{writer_id}"
        manifest = {"version": version, "writer": writer_id, "entries": entries}
        self._files.create_text(
            f"{temp_folder}/manifest.json", json.dumps(manifest, indent=1)
        )
        self._files.rename(temp_folder, self._version_folder(version))
        return self._manifest(version)["writer"] == writer_id

    def _latest_version(self) -> int:
        """Return the latest version number, probing forward from the last one seen.

        Versions are listed only once, so streaming jobs don't slow down as versions accumulate.
        """
        version = self._last_seen
        if not version:
            latest_path = self._files.last_match(f"{self.root}/_versions/[0-9]*")
            version = int(basename(latest_path)) if latest_path else 0
        while self._files.exists(self._version_folder(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def _version_folder(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}"

    def _manifest(self, version: int) -> dict[str, Any]:
        return json.loads(
            self._files.read_text(f"{self._version_folder(version)}/manifest.json")
        )

"""Detect changes to a table by comparing the snapshots before and after a load."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.operators.bitsets import flag_existing_keys
from tillhouse.operators.diff import find_differing_days
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.warehouse import UNDATED, Snapshot, period_of_folder
from tillhouse.tables import TableSpec


def written_rows(before: Snapshot, after: Snapshot, table: TableSpec) -> DataFrame:
    """Return the rows in folders added between the two snapshots."""
    return after.read_folders(
        table, sorted({*after.folders(table)} - {*before.folders(table)})
    )


def superseded_rows(before: Snapshot, after: Snapshot, table: TableSpec) -> DataFrame:
    """Return the old rows of partitions rewritten or dropped between the two snapshots."""
    return before.read_folders(
        table, sorted({*before.folders(table)} - {*after.folders(table)})
    )


def read_changed_rows(
    snapshot: Snapshot,
    table: TableSpec,
    previous_folders: Collection[str],
    periods: Collection[int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the superseded rows and the newly written rows, relative to `previous_folders`.

    If `periods` is given, only those partitions are read.
    """
    folder_diff = _diff_folders(snapshot, table, previous_folders)
    if periods is not None:
        folder_diff = [
            [name for name in folders if period_of_folder(name) in periods]
            for folders in folder_diff
        ]
    return tuple(snapshot.read_folders(table, folders) for folders in folder_diff)


def find_changed_days(
    snapshot: Snapshot, table: TableSpec, previous_folders: Collection[str]
) -> set[date]:
    """Return the days whose rows changed in a partitioned table, relative to `previous_folders`.

    Folders are never empty, so a single-day partition with only additions or only removals must
    have changed and is not read. Other affected partitions may have been rewritten with the same
    data or may span several days, so their rows are compared.
    """
    folder_diff = _diff_folders(snapshot, table, previous_folders)
    removed, added = (
        {*map(period_of_folder, folders)} - {UNDATED} for folders in folder_diff
    )
    known_changed = {
        period: day
        for period in removed ^ added
        if (day := snapshot.only_day_of(period))
    }
    to_compare = read_changed_rows(
        snapshot, table, previous_folders, (removed | added) - known_changed.keys()
    )
    return {
        *known_changed.values(),
        *find_differing_days(*to_compare, table.date_column),
    }


def with_action(before: Snapshot, after: Snapshot, table: TableSpec) -> DataFrame:
    """Return the table as of `after`, with an `action` column: 'inserted', 'updated' or 'kept'.

    Folders are immutable, so only rewritten partitions are compared and appends need no join.
    """
    unchanged = _read_unchanged_rows(before, after, table).withColumn(
        "action", lit("kept")
    )
    written = written_rows(before, after, table)
    if _is_append_only(before, after, table):
        return unchanged.unionByName(written.withColumn("action", lit("inserted")))
    return unchanged.unionByName(
        classify_changes(written, superseded_rows(before, after, table), table.key)
    )


def classify_changes(new: DataFrame, old: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add an `action` column to `new` by comparing its rows with `old` by key."""
    values = struct(*(name for name in new.columns if name not in key))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == values, "kept")
        .otherwise("updated")
    )
    joined = join_null_safe(new, old.select(*key, values.alias("old")), key, "left")
    return joined.select(*new.columns, action.alias("action"))


def with_inserted_flag(
    before: Snapshot, after: Snapshot, table: TableSpec
) -> DataFrame:
    """Return the table as of `after`, with `inserted` true for keys not present in `before`."""
    written = written_rows(before, after, table)
    if _is_append_only(before, after, table):
        flagged = written.withColumn("inserted", lit(True))
    else:
        key_matches = flag_existing_keys(
            written, superseded_rows(before, after, table), *table.key, "known"
        )
        flagged = key_matches.select(*table.columns, (~col("known")).alias("inserted"))
    unchanged = _read_unchanged_rows(before, after, table)
    return unchanged.withColumn("inserted", lit(False)).unionByName(flagged)


def _diff_folders(
    snapshot: Snapshot, table: TableSpec, previous_folders: Collection[str]
) -> list[list[str]]:
    previous = {*previous_folders}
    current = {*snapshot.folders(table)}
    return [sorted(previous - current), sorted(current - previous)]


def _is_append_only(before: Snapshot, after: Snapshot, table: TableSpec) -> bool:
    return {*before.folders(table)} <= {*after.folders(table)}


def _read_unchanged_rows(
    before: Snapshot, after: Snapshot, table: TableSpec
) -> DataFrame:
    return after.read_folders(
        table, sorted({*after.folders(table)} & {*before.folders(table)})
    )

"""Merge-on-read storage for aggregate tables where each batch updates a few scattered keys.

Each batch appends only its changed rows under the next revision number, and readers resolve the
latest row per key. Once enough revisions accumulate they are compacted into revision 0, which
keeps the amortized cost of a batch to a small multiple of its row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.merge import last_per_key
from tillhouse.sources.warehouse import Transaction, Snapshot
from tillhouse.tables import DELETED, REVISION, TableSpec

# Compact when both thresholds are met: the revision count and the ratio of pending to base rows.
FOLD_REVISIONS = 16
COMPACTION_RATIO = 0.25


def read_current_rows(snapshot: Snapshot, table: TableSpec) -> DataFrame:
    """Return the table's current rows. A table without a revision column is returned as is."""
    df = snapshot.read(table)
    return (
        resolve_latest_revisions(snapshot, table, df)
        if REVISION in table.columns
        else df
    )


def resolve_latest_revisions(
    snapshot: Snapshot, table: TableSpec, stored: DataFrame
) -> DataFrame:
    """Return each key's latest row unless deleted. `stored` must hold all revisions of its keys."""
    current_df = stored.where(col(REVISION) == 0)
    if _get_revision_state(snapshot, table)["revision"]:
        latest_df = last_per_key(stored.where(col(REVISION) > 0), table.key, [REVISION])
        unchanged_df = join_null_safe(
            current_df, latest_df.select(*table.key), table.key, "left_anti"
        )
        current_df = unchanged_df.unionByName(latest_df.where(~col(DELETED)))
    return current_df.drop(REVISION, DELETED)


def overwrite_table(txn: Transaction, table: TableSpec, rows: DataFrame) -> int:
    """Overwrite the table with `rows` as revision 0 and return the number of rows written."""
    base_df = rows.withColumns({REVISION: lit(0), DELETED: lit(False)})
    rows_written = txn.replace(table, base_df).rows
    txn.set_mark(
        _mark_name(table), {"revision": 0, "folded": rows_written, "pending": 0}
    )
    return rows_written


def write_revision(txn: Transaction, table: TableSpec, changed_df: DataFrame) -> int:
    """Append changed rows and `DELETED` tombstones as a revision. Return the written row count."""
    state = _get_revision_state(txn, table)
    revision = state["revision"] + 1
    rows_written = txn.append(
        table, changed_df.withColumn(REVISION, lit(revision))
    ).rows
    if not rows_written:
        return 0
    pending_count = state["pending"] + rows_written
    txn.set_mark(
        _mark_name(table), state | {"revision": revision, "pending": pending_count}
    )
    if (
        revision >= FOLD_REVISIONS
        and pending_count >= COMPACTION_RATIO * state["folded"]
    ):
        rows_written += overwrite_table(txn, table, read_current_rows(txn, table))
    return rows_written


def _get_revision_state(snapshot: Snapshot, table: TableSpec) -> dict[str, int]:
    return snapshot.mark(_mark_name(table)) or {
        "revision": 0,
        "folded": 0,
        "pending": 0,
    }


def _mark_name(table: TableSpec) -> str:
    return f"revisions of {table.name}"

"""Inserts that enforce the declared string length limits, which other loads do not check."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, count_if, when

from tillhouse.errors import ConstraintViolationError
from tillhouse.operators.constraints import length_rules
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.merge import Batch
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InsertAttempt:
    """The result of one attempt to insert a batch."""

    offered: int
    too_long: int
    committed: bool


def insert_with_length_checks(
    warehouse: Warehouse,
    deduplicated: DataFrame,
    table: TableSpec,
    quarantine: TableSpec,
) -> Iterator[InsertAttempt]:
    """Insert rows whose ids are not in the table, yielding a result after each attempt.

    Any length violation rejects the entire first attempt. A retry quarantines the invalid rows,
    with the offending columns as the reason, and inserts the rest. Values are never truncated.
    """
    constrained_table = replace(table, enforce_lengths=True)
    rules = length_rules(table)
    batch = Batch.staged(deduplicated.select(*table.columns), table)
    reason = concat_ws(
        ", ", *(when(is_violated, label) for label, is_violated in rules.items())
    )
    try:
        with warehouse.change() as change:
            new_rows = batch.missing_from(change.read(table))
            write_result = change.append(constrained_table, new_rows)
    except ConstraintViolationError as error:
        log.warning("Batch refused: %s", error)
        yield InsertAttempt(
            *new_rows.agg(count("*"), count_if(reason != "")).first(), committed=False
        )
        with warehouse.change() as change:
            new_rows = batch.missing_from(change.read(table)).withColumn(
                "reason", reason
            )
            quarantined = change.read(quarantine)
            invalid_rows = new_rows.where("reason != ''")
            change.append(
                quarantine,
                join_null_safe(invalid_rows, quarantined, table.columns, "left_anti"),
            )
            write_result = change.append(
                constrained_table, new_rows.where("reason = ''")
            )
    yield InsertAttempt(write_result.rows, 0, committed=True)

"""Source types that a load supports, and a reader that filters each by date range."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_in_range
from tillhouse.sources.jdbc import DatabaseTable
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Snapshot
from tillhouse.tables import TableSpec

# A table in the load's own warehouse, a database table, or a DataFrame whose contents don't
# change during the load.
Source = TableSpec | DatabaseTable | DataFrame


def read_source(
    snapshot: Snapshot,
    source: Source,
    date_column: str | None = None,
    start: date | None = None,
    end: date | None = None,
    single_pass: bool = False,
) -> DataFrame:
    """Read the source, optionally filtered on `date_column` from `start` to `end` inclusive.

    A database can change during a load, so its rows are staged first to give every step the same
    data. Set `single_pass` to skip staging if the result is read only once.
    """
    if isinstance(source, TableSpec):
        return snapshot.read(source, start, end)
    if isinstance(source, DatabaseTable):
        df = source.database.read(source.table, start, end)
        return df if single_pass else stage(df)
    return (
        source.where(date_in_range(date_column, start, end)) if start or end else source
    )

"""Null checks across multiple columns."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (col(name).isNull() for name in columns), lit(False))

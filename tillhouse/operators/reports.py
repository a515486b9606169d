"""Helpers for combining multiple DataFrames into one report."""

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def with_labels(rows: DataFrame, **labels: Any) -> DataFrame:
    """Prepend a literal column for each label."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)

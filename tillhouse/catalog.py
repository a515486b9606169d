"""Discover the built-in queries and load their equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.exchange import queries as exchange
from tillhouse.learning import queries as learning
from tillhouse.models import queries as models
from tillhouse.plans import daily_queries, row_queries, setup_queries
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    models,
    setup_queries,
    daily_queries,
    row_queries,
    exchange,
    quality,
    streaming,
    analytics,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Load the query's DuckDB SQL over the input tables from its package's `sql` folder, if any."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

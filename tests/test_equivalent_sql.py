"""Test that every query matches its documented schema and, if it has one, its equivalent SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_rows, collect_rows, run_sql
from tillhouse.catalog import load_equivalent_sql, discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]

QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \|.*\| `(.*)` \|$", QUERY_DOCS, re.MULTILINE)
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, because each is too small to saturate Spark."""

    def run_query(name, data_dir):
        # Results must not depend on the session time zone, so use one with a UTC offset and DST.
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "America/New_York")
        result_df = QUERIES[name](session, data_dir)
        return result_df.toArrow(), result_df.dtypes

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, inputs): pool.submit(
                run_query, name, request.getfixturevalue(inputs)
            )
            for name, inputs in dict.fromkeys(cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["small_inputs", "odd_inputs", "empty_inputs"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(request, results, name, inputs):
    actual, _ = results[name, inputs].result()
    expected = run_sql(
        request.getfixturevalue(inputs), load_equivalent_sql(QUERIES[name])
    )
    assert actual.column_names == expected.column_names
    assert_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("inputs", ["odd_inputs", "empty_inputs"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_documented_schema(results, name, inputs):
    _, dtypes = results[name, inputs].result()
    assert ", ".join(map(" ".join, dtypes)) == DOCUMENTED_COLUMNS[name]

"""Test operators against naive equivalents on skewed data (a third or more of rows on one key)."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
)

from tests.support import assert_rows, day, make_df, collect_rows, make_sale_row
from tillhouse.errors import ConstraintViolationError
from tillhouse.operators import ordered
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.operators.diff import find_differing_days
from tillhouse.operators.joins import Lookup, join_null_safe
from tillhouse.operators.merge import Batch, first_per_key, last_per_key
from tillhouse.operators.ordered import OrderedRows
from tillhouse.operators.ranking import select_top_k
from tillhouse.sources.inputs import create_literal_df
from tillhouse.tables import LOADED_ROWS


@pytest.fixture(scope="module")
def skewed(wide_spark):
    rng = random.Random(1)
    keys = [rng.choice([7, 7, None, rng.randrange(30)]) for _ in range(600)]
    rows = [
        (n, key, rng.choice([5, rng.randrange(-9, 40)])) for n, key in enumerate(keys)
    ]
    return create_literal_df(wide_spark, rows, "id bigint, key bigint, value bigint")


def largest_task_share(df):
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_distributed_window_functions_match_global_window(skewed):
    order_by = [desc("value"), "id"]
    result = OrderedRows.of(skewed, order_by).with_columns(
        place=ordered.global_row_number(),
        rank=ordered.dense_rank("value"),
        so_far=ordered.running_sum("key"),
        overall=ordered.overall_sum("key"),
    )
    window = Window.orderBy(*order_by)
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        dense_rank().over(Window.orderBy(order_by[0])),
        F.sum("key").over(window),
        F.sum("key").over(Window.partitionBy()),
    )
    assert result.sliced.select(ordered.SLICE).distinct().count() > 4
    assert_rows(result.rows, collect_rows(expected_df))


def test_distributed_window_functions_handle_groups_spanning_slices(skewed):
    sparse_value = when(col("value") > 35, col("value"))
    predicate = col("value") != 5
    result = (
        OrderedRows.of(skewed, ["id"], groups=["key"])
        .with_columns(
            before=ordered.previous_non_null(sparse_value),
            overall=ordered.overall_sum("value"),
        )
        .where(predicate)
        .with_columns(
            after=ordered.next_value("id"), so_far=ordered.running_sum("value")
        )
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = (
        skewed.withColumn(
            "before", last(sparse_value, ignorenulls=True).over(preceding_window)
        )
        .withColumn("overall", F.sum("value").over(Window.partitionBy("key")))
        .where(predicate)
        .select("*", lead("id").over(window), F.sum("value").over(window))
    )
    assert_rows(result.rows, collect_rows(expected_df))


def test_identical_rows_are_numbered_across_multiple_tasks(wide_spark):
    duplicates_df = wide_spark.range(400, numPartitions=8).select(
        lit("same").alias("value")
    )
    numbered = OrderedRows.of(duplicates_df, ["value"]).with_columns(
        place=ordered.global_row_number()
    )
    assert_rows(numbered.rows, [("same", row_number) for row_number in range(1, 401)])
    assert numbered.sliced.select(ordered.SLICE).distinct().count() > 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_splits_skewed_keys(skewed, how):
    labels = [(key, f"label {key}") for key in [None, 7, 1, 2, 99]]
    lookup_df = create_literal_df(
        skewed.sparkSession, labels, "key bigint, label string"
    )
    joined_df = Lookup(lookup_df, ["key"]).attach(skewed, how)
    assert_rows(
        joined_df, collect_rows(join_null_safe(skewed, lookup_df, ["key"], how))
    )
    assert largest_task_share(joined_df) < 0.4


def test_top_k_limits_row_count_and_assigns_dense_rank(wide_spark):
    rows = [
        (group, row_id, min(row_id, 2)) for group in (None, "a") for row_id in range(5)
    ]
    scores_df = create_literal_df(wide_spark, rows, "group string, id int, score int")
    expected_per_group = [(2, 2, 1), (3, 2, 1), (4, 2, 1), (1, 1, 2)]
    assert_rows(
        select_top_k(scores_df, "score", "id", 4, per=["group"]),
        [(group, *row) for group in (None, "a") for row in expected_per_group],
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    rows = [(1, 2, "b"), (1, 1, None), (1, 1, None), (1, 3, None), (2, 9, "z")]
    messages_df = create_literal_df(spark, rows, "id int, number int, value string")
    assert_rows(
        first_per_key(messages_df, ["id"], ["number"]), [(1, 1, None), (2, 9, "z")]
    )
    assert_rows(
        last_per_key(messages_df, ["id"], ["number"]), [(1, 3, None), (2, 9, "z")]
    )


def test_batch_counts_nulls_and_duplicate_keys(spark):
    rows = [make_sale_row(4, "2025-01-02")] * 3 + [
        make_sale_row(None, "2025-01-05")
    ] * 2
    rows.append(make_sale_row(9, None))
    batch = Batch.of(make_df(spark, LOADED_ROWS, rows), LOADED_ROWS)
    assert (batch.size, batch.null_rows, batch.surplus_rows) == (6, 3, 2)
    assert_rows(find_duplicate_keys(batch.rows, ["id"]), [(4,)])
    assert (batch.lowest_key, batch.highest_key, batch.last_date) == (
        4,
        9,
        day("2025-01-05"),
    )
    with pytest.raises(ConstraintViolationError, match="repeated keys"):
        batch.checked()


@pytest.mark.parametrize(
    "session", ["spark", "wide_spark"], ids=["broadcast", "bit masks"]
)
def test_batch_matches_keys_at_bitmask_and_bigint_boundaries(request, session):
    spark = request.getfixturevalue(session)
    keys = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**40, 2**63 - 2, 2**63 - 1]
    existing = {
        key: make_sale_row(key, f"2025-01-{n:02}")
        for n, key in enumerate(keys[::2], start=1)
    }
    incoming = {key: make_sale_row(key, "2025-02-01") for key in [*keys[::3], 63, -65]}
    target_df = make_df(spark, LOADED_ROWS, existing.values())
    batch = Batch.of(make_df(spark, LOADED_ROWS, incoming.values()), LOADED_ROWS)
    matched_keys = existing.keys() & incoming.keys()

    assert batch.is_small == (session == "spark")
    assert batch.key_clashes(target_df) == (0, len(matched_keys))
    assert batch.stored_days(target_df) == {existing[key][3] for key in matched_keys}
    assert_rows(batch.matched_in(target_df), [existing[key] for key in matched_keys])
    assert_rows(
        batch.unmatched_in(target_df),
        [existing[key] for key in existing.keys() - matched_keys],
    )
    assert_rows(
        batch.missing_from(target_df),
        [incoming[key] for key in incoming.keys() - matched_keys],
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(501, 560)),
    ]
    edges_df = create_literal_df(
        spark, [*edges, (900, 900), (501, 500)], "a bigint, b bigint"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    members = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert members == [list(range(100)), list(range(500, 560))]


def test_diff_detects_changed_days_with_equal_count_and_sum(spark):
    unchanged_row = make_sale_row(3, "2025-01-02")
    left = [
        make_sale_row(1, "2025-01-01", "1.00"),
        make_sale_row(2, "2025-01-01", "2.00"),
        unchanged_row,
    ]
    right = [
        make_sale_row(1, "2025-01-01", "2.00"),
        make_sale_row(2, "2025-01-01", "1.00"),
        unchanged_row,
    ]
    tables = make_df(spark, LOADED_ROWS, left), make_df(spark, LOADED_ROWS, right)
    assert find_differing_days(*tables, "fecha") == [day("2025-01-01")]

"""Test identity resolution against brute force, and the reports' large-data code paths."""

import random
import re
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tests.support import assert_rows, make_df, collect_rows, run_sql
from tillhouse.analytics import queries
from tillhouse.analytics.identity import identity_groups
from tillhouse.catalog import load_equivalent_sql, discover_queries
from tillhouse.sources.inputs import read_input
from tillhouse.tables import RAW_CUSTOMERS, SOURCE_ROWS


def within_one_edit(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_identity_groups(customers):
    candidates = []
    for customer_id, name, signup_time, _ in customers:
        name = re.sub(" +", " ", (name or "").strip(" ").lower())
        if signup_time and name not in ("", "sin nombre"):
            candidates.append((customer_id, name, signup_time.date()))
    groups = {customer[0]: {customer[0]} for customer in customers}
    for (id_a, name_a, day_a), (id_b, name_b, day_b) in combinations(candidates, 2):
        if abs((day_a - day_b).days) <= 30 and within_one_edit(name_a, name_b):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (customer_id, min(group), len(group)) for customer_id, group in groups.items()
    ]


@pytest.mark.parametrize("inputs", ["small_inputs", "odd_inputs", "empty_inputs"])
def test_identity_groups_match_brute_force(request, spark, inputs):
    data_dir = request.getfixturevalue(inputs)
    expected = brute_force_identity_groups(
        collect_rows(read_input(spark, data_dir, RAW_CUSTOMERS))
    )
    assert_rows(queries.customer_identity_groups(spark, data_dir), expected)


def test_identity_groups_match_brute_force_with_many_similar_names(spark):
    # Generate names from a tiny alphabet so that most are within two edits of many others.
    rng = random.Random(3)
    names = ["".join(rng.choices("aB 🙂", k=rng.randrange(1, 6))) for _ in range(200)]
    names += ["same name"] * 100 + ["z" * 500, "z" * 499 + "y", "y" + "z" * 500]
    customers = [
        (
            customer_id,
            name,
            datetime(2020, 1, 1) + timedelta(hours=rng.randrange(40_000)),
            None,
        )
        for customer_id, name in enumerate(names)
    ]
    customers[-3:] = [
        (*customer[:2], datetime(2020, 1, 1), None) for customer in customers[-3:]
    ]
    groups_df = identity_groups(make_df(spark, RAW_CUSTOMERS, customers))
    assert_rows(groups_df, brute_force_identity_groups(customers))


def test_links_names_with_one_edit_at_any_position(spark):
    # Synthetic name pairs sign up 40 days apart, so a name can match only within its own pair.
    pairs = [
        (name, name[:position] + "#" + name[position + n_replaced :])
        for name in ("abcdefghijk"[:length] for length in range(1, 12))
        for position in range(len(name) + 1)
        for n_replaced in (0, 1)
    ]
    customers = [
        (
            2 * pair_index + offset,
            name,
            datetime(1990, 1, 1) + timedelta(40 * pair_index),
            None,
        )
        for pair_index, pair in enumerate(pairs)
        for offset, name in enumerate(pair)
    ]
    groups_df = identity_groups(make_df(spark, RAW_CUSTOMERS, customers))
    assert_rows(
        groups_df,
        [
            (customer_id, customer_id - customer_id % 2, 2)
            for customer_id, *_ in customers
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "assign_sale_keys",
        "check_id_gaps",
        "customer_ranking",
        "customer_revenue_shares",
        "duplicate_sales",
        "merge_preview",
        "price_outliers",
        "sale_version_history",
        "top_customers_by_month",
    ],
)
def test_query_matches_sql_with_many_partitions_and_no_broadcasts(
    wide_spark, odd_inputs, name
):
    query = discover_queries()[name]
    assert_rows(
        query(wide_spark, odd_inputs),
        collect_rows(run_sql(odd_inputs, load_equivalent_sql(query))),
    )

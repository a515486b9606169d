"""Test random sequences of source changes and loads against a dict-based reference model."""

import random
from contextlib import nullcontext
from datetime import date, timedelta

import pytest

from tests.support import assert_rows, make_sale_row, overwrite_table
from tillhouse.errors import ConstraintViolationError
from tillhouse.functions.dates import INITIAL_WATERMARK
from tillhouse.plans import row_loads
from tillhouse.plans.repair import repair_days
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import LOADED_ROWS, SOURCE_ROWS

DATE_INDEX = LOADED_ROWS.columns.index("fecha")
LOADS = {
    "strict": row_loads.append_strict,
    "overlap": row_loads.append_overlap,
    "missing": row_loads.append_missing,
    "upsert": row_loads.upsert_recent,
    "full": row_loads.load_full,
    "repair": repair_days,
}


def expected_target_after_load(strategy, source, target):
    """Return the expected target rows keyed by ID, or None if the load must be rejected."""
    watermark = max(
        (row[DATE_INDEX] for row in target.values()), default=INITIAL_WATERMARK
    )
    on_or_after_watermark = {
        key: row for key, row in source.items() if row[DATE_INDEX] >= watermark
    }
    after_watermark = {
        key: row for key, row in source.items() if row[DATE_INDEX] > watermark
    }
    return {
        "strict": (
            None if after_watermark.keys() & target.keys() else after_watermark | target
        ),
        "overlap": on_or_after_watermark | target,
        "missing": source | target,
        "upsert": target | on_or_after_watermark,
        "full": source,
        "repair": source,
    }[strategy]


def apply_random_changes(source, today, rng):
    """Return a copy of the source with random deletes, inserts and updates, some backdated."""
    updated_source = {key: row for key, row in source.items() if rng.random() > 0.1}
    for key in rng.sample(range(-70, 70), 12):
        sale_date = today - timedelta(rng.choice([0, 0, 1, 9, 10, 45]))
        updated_source[key] = make_sale_row(
            key, str(sale_date), rng.choice(["1.00", "2.00"])
        )
    return updated_source


@pytest.mark.parametrize("grain", ["month", "day"])
@pytest.mark.parametrize("session", ["spark", "wide_spark"])
def test_random_load_sequence_matches_reference_model(
    request, monkeypatch, session, grain
):
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_FOLDERS", 2)
    spark = request.getfixturevalue(session)
    rng = random.Random(f"{session} {grain}")
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"), grain)
    source, target = {}, {}
    for step, strategy in enumerate(
        ["strict", *rng.sample(list(LOADS), len(LOADS)), "upsert"]
    ):
        source = apply_random_changes(
            source, date(2024, 12, 1) + timedelta(10 * step), rng
        )
        overwrite_table(warehouse, SOURCE_ROWS, source.values())
        expected = expected_target_after_load(strategy, source, target)
        with (
            pytest.raises(ConstraintViolationError)
            if expected is None
            else nullcontext()
        ):
            LOADS[strategy](warehouse, SOURCE_ROWS)
        target = target if expected is None else expected
        assert_rows(warehouse.read(LOADED_ROWS), target.values())

"""Test the ordinal toxicity model on data with known parameters and on held-out texts."""

import random

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.toxicity import (
    OrdinalModel,
    SparseRows,
    train_toxicity_model,
    score_toxicity,
)

# Made-up insults for the test.
INSULTS = ["grawlix", "snarfle", "blergh", "zogwit"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_graded_text(doc_id):
    """Return a (doc_id, text) row of grade `doc_id % 4`; higher grades contain more insults."""
    insults = random.Random(doc_id).choices(INSULTS, k=(0, 3, 9, 27)[doc_id % 4])
    return doc_id, " ".join([generate_text(doc_id, 80), *insults])


@pytest.mark.parametrize("highest_label", [3, 1])
def test_predicts_held_out_grades_from_ordinal_or_refined_binary_labels(
    spark, highest_label
):
    rows = [make_graded_text(doc_id) for doc_id in range(600)] + edge_case_rows()
    labels = [(doc_id, min(doc_id % 4, highest_label)) for doc_id in range(400)]
    labels_df = make_documents_df(
        spark, [*labels, *labels[:9], (None, 1), (500, None), (9010, 0)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        make_documents_df(spark, rows), labels_df, refine_into=3
    )
    assert len(model.ordinal.thresholds) == 3 and all(
        np.diff(model.ordinal.thresholds) > 0
    )

    scored = collect_rows(score_toxicity(make_documents_df(spark, rows), model))
    held_out = [row for row in scored if row[0] in range(400, 600)]
    assert np.mean([grade == doc_id % 4 for doc_id, _, grade, _, _ in held_out]) > 0.9
    assert (
        np.mean([abs(severity - doc_id % 4) for doc_id, severity, *_ in held_out])
        < 0.15
    )
    assert all(toxic == (doc_id % 4 > 0) for doc_id, *_, toxic in held_out)
    edge_case_flags = [
        toxic for doc_id, *_, toxic in scored if doc_id not in range(600)
    ]
    assert edge_case_flags == [False] * len(edge_case_rows())


def test_fit_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [1.5, -0.7]
    thresholds = [-1.0, 0.2, 2.0]
    features = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    rows = SparseRows(
        RaggedArray(np.tile([0, 1], 20_000), np.arange(0, 40_001, 2)), features.ravel()
    )
    model = OrdinalModel.fit(rows, grades, size=2, penalty=0.0)
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.06
    )


@pytest.mark.parametrize(("known", "grade"), [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_predicts_constant_with_fewer_than_two_grades(spark, known, grade):
    docs_df = make_documents_df(spark, [make_graded_text(1), (2, None)])
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(docs_df, make_documents_df(spark, known, LABELS_SCHEMA)),
    )
    assert_rows(
        scored_df.select("expected_severity", "toxic"), [(grade, grade > 0)] * 2
    )


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    model = train_toxicity_model(
        empty_df, make_documents_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert score_toxicity(empty_df, model).count() == 0

"""Test co-training from a small labelled set, evaluating on the unlabelled documents."""

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows
from tillhouse.llm.fitting import LogisticModel, sample_labels, sigmoid
from tillhouse.llm.quality import co_train, extract_page_features, score_quality

PAGES_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def make_page(doc_id):
    """Build a page row. Every third page is one of three spam variants, mostly from one source."""
    text = generate_text(doc_id, 40 + doc_id % 90)
    if doc_id % 3:
        return doc_id, text.capitalize() + ".", f"site {doc_id % 7}", "north"
    spam_variants = [
        text.replace(" ", "$$ "),
        text.upper().replace(" ", "!! "),
        (text[:6] + " ") * 60,
    ]
    return doc_id, spam_variants[doc_id // 3 % 3], "farm" if doc_id % 5 else None, None


def test_both_views_and_combined_score_detect_low_quality_pages(spark):
    rows = [make_page(doc_id) for doc_id in range(600)] + [
        (*row, None, None) for row in edge_case_rows()
    ]
    seed_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    labels_df = make_documents_df(
        spark,
        [*seed_labels, *seed_labels[:5], (None, 1), (200, None), (7777, 0)],
        LABELS_SCHEMA,
    )
    features_df = extract_page_features(make_documents_df(spark, rows, PAGES_SCHEMA))
    model = co_train(features_df, labels_df)
    assert model.pseudo_labels > 100

    scored_rows = collect_rows(score_quality(features_df, model))
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for row in scored_rows for score in row[1:4]
    )
    unlabelled = np.array([row for row in scored_rows if row[0] in range(150, 600)])
    true_labels = unlabelled[:, :1] % 3 > 0
    assert (((unlabelled[:, 1:] >= 0.5) == true_labels).mean(axis=0) > 0.97).all()
    assert ((unlabelled[:, 3:4] - true_labels) ** 2).mean() < 0.02


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, known, score):
    features_df = extract_page_features(
        make_documents_df(
            spark, [make_page(doc_id) for doc_id in range(9)], PAGES_SCHEMA
        )
    )
    scored_df = score_quality(
        features_df,
        co_train(features_df, make_documents_df(spark, known, LABELS_SCHEMA)),
    )
    assert [row.quality_score for row in scored_df.collect()] == pytest.approx(
        [score] * 9, abs=0.01
    )


def test_sample_labels_selects_lowest_id_hashes(spark):
    labels_df = spark.range(20_000).selectExpr(
        "id % 10000 AS doc_id", "int(id >= 10000) AS quality"
    )
    expected_ids_df = spark.range(10_000).orderBy(xxhash64("id")).limit(300)
    assert_rows(
        sample_labels(labels_df, "quality", 300),
        [(row.id, 1) for row in expected_ids_df.collect()],
    )


def test_logistic_fit_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(loc=3, size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2.0, -1.0] - 2.5)
    model = LogisticModel.fit(features, labels, penalty=0.0)
    assert [*model.weights, model.intercept] == pytest.approx(
        [2.0, -1.0, -2.5], abs=0.15
    )


def test_empty_table(spark):
    features_df = extract_page_features(make_documents_df(spark, [], PAGES_SCHEMA))
    assert (
        score_quality(
            features_df,
            co_train(features_df, make_documents_df(spark, [(1, 1)], LABELS_SCHEMA)),
        ).count()
        == 0
    )

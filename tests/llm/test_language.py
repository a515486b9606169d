"""Test language identification on held-out text, and the guarantees of the language filters."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows
from tillhouse.llm.language import (
    CELL_BITS,
    PROBES,
    LanguageFilters,
    drop_unidentified,
    identify_languages,
    train_language_filters,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    noisy_rows = [
        (100, generate_text(100, 200, "east"), "north"),
        (101, "words", None),
        (102, None, "south"),
    ]
    return train_language_filters(
        make_documents_df(
            spark, [*rows, *noisy_rows, (103, "123", "digits")], LABELLED_SCHEMA
        )
    )


def test_identifies_held_out_texts_as_short_as_one_word(spark, model):
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (1, 2, 5, 300)
    ] * 5
    rows = [
        (i, generate_text(1000 + i, num_words, lang).upper())
        for i, (lang, num_words) in enumerate(cases)
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), model)
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"),
        enumerate(lang for lang, _ in cases),
    )
    assert all(0.8 < row.score <= 1 for row in predictions_df.collect())


def test_handles_edge_case_rows(spark, model):
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, edge_case_rows()), model)
    )
    assert len(predictions) == len(edge_case_rows())
    assert {doc_id for doc_id, lang, *_ in predictions if lang == "und"} == {
        9000,
        9001,
        9002,
        9003,
        None,
    }
    assert all(lang in SYLLABLES or score == 0 for _, lang, score, _ in predictions)
    assert sorted(model.languages) == sorted(SYLLABLES)


def test_drops_unknown_languages_and_preserves_columns(spark, model):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (3, generate_text(3, 9, "east")),
    ]
    docs_df = make_documents_df(
        spark, [*valid_rows, (3, "ψυχή και σώμα"), (4, "42"), (None, None)]
    )
    result_df = drop_unidentified(docs_df, model)
    assert result_df.columns == docs_df.columns
    assert_rows(result_df.select("doc_id", "text"), valid_rows)


def test_score_corrects_for_false_positives_in_saturated_filter():
    masks = (np.random.default_rng(1).random((1 << CELL_BITS, 1)) < 0.9).astype(
        np.uint8
    )
    saturated_filter = LanguageFilters(("full",), masks, np.array([0.9**PROBES]))
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=50_000))
    assert saturated_filter.identify(pa.array([noise]))[1][0] < 0.05


def test_handles_many_languages_and_breaks_ties(spark):
    rows = [
        (i, letter * 5, f"only {letter}")
        for i, letter in enumerate(string.ascii_lowercase)
    ]
    model = train_language_filters(
        make_documents_df(
            spark, [*rows, (30, "aaaaa aaaaa", "more a")], LABELLED_SCHEMA
        )
    )
    predictions = model.identify(pa.array(["aaaaa", "zzzzz", "kkkkk"]))[0].to_pylist()
    assert predictions == ["more a", "only z", "only k"]


def test_training_excludes_mixed_language_label(spark):
    words = [letter * 5 for letter in string.ascii_lowercase]
    rows = [(i, word, f"only {word[0]}") for i, word in enumerate(words)]
    model = train_language_filters(
        make_documents_df(
            spark, [*rows, (30, " ".join(words), "mixed")], LABELLED_SCHEMA
        )
    )
    assert sorted(model.languages) == [lang for *_, lang in rows]
    assert model.identify(pa.array(["kkkkk"]))[0].to_pylist() == ["only k"]


def test_empty_training_set(spark):
    model = train_language_filters(make_documents_df(spark, [], LABELLED_SCHEMA))
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "...")])
    assert_rows(
        identify_languages(docs_df, model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows(drop_unidentified(docs_df, model).select("doc_id"), [(1,)])

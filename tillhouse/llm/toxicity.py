"""Toxicity severity scoring with cumulative-link ordinal regression.

A single weight vector maps a text's sparse term features to a score, and ordered thresholds divide
that score into grades: P(grade > g) = sigmoid(score - threshold[g]). Grade 0 is non-toxic. Terms
are lowercase words and their prefixes, which approximate stems.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, when

from tillhouse.llm.arrays import (
    RaggedArray,
    SortedHashes,
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
)
from tillhouse.llm.documents import select_texts
from tillhouse.llm.fitting import sample_labels, minimise, sigmoid
from tillhouse.llm.tasks import Columns, map_chunks, map_texts, stage_and_clean_shuffle
from tillhouse.llm.words import TokenizedTexts, tokenize_letters

STEM_LENGTHS = (4, 6)
# Feature selection threshold: a G-test must associate the term with toxicity at about p = 0.001.
MIN_CHI_SQUARE = 10.83


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with one row of feature indices and values per text."""

    features: RaggedArray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = self.values * weights[self.features.values]
        return np.bincount(self.features.owners, products, len(self.features))

    def transposed_times(self, row_weights: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(
            self.features.values, self.values * row_weights[self.features.owners], size
        )


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model with shared weights and increasing thresholds between grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, matrix: SparseRows, labels: np.ndarray, size: int, penalty: float
    ) -> OrdinalModel:
        """Maximise the L2-penalised likelihood. Gaps between thresholds are fitted in log space."""
        grades, level = np.unique(labels, return_inverse=True)
        if len(grades) < 2:
            return cls(
                grades if len(grades) else np.zeros(1, int), np.zeros(size), np.zeros(0)
            )

        def threshold_steps(params: np.ndarray) -> np.ndarray:
            return np.append(params[size], np.exp(params[size + 1 :].clip(-20, 20)))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:size]
            gaps = np.concatenate([[np.inf], threshold_steps(params)[1:], [np.inf]])
            bounds = np.concatenate(
                [[-np.inf], np.cumsum(threshold_steps(params)), [np.inf]]
            )
            scores = matrix.times(weights)
            below = bounds[level] - scores
            above = scores - bounds[level + 1]
            # P(grade) = sigmoid(-below) * sigmoid(-above) * (1 - exp(-gap)) avoids cancellation.
            gap_factor = -np.expm1(-gaps[level])
            loss = (
                np.logaddexp(0, below) + np.logaddexp(0, above) - np.log(gap_factor)
            ).sum()
            gap_grad = 1 / gap_factor - 1
            bound_grad = np.bincount(level, sigmoid(below) + gap_grad, len(bounds))
            bound_grad -= np.bincount(level + 1, sigmoid(above) + gap_grad, len(bounds))
            step_grad = np.cumsum(bound_grad[-2:0:-1])[::-1] * np.append(1, gaps[1:-1])
            weight_grad = matrix.transposed_times(sigmoid(above) - sigmoid(below), size)
            loss += penalty / 2 * weights @ weights
            return loss, np.concatenate([weight_grad + penalty * weights, step_grad])

        best_params = minimise(loss_and_gradient, np.zeros(size + len(grades) - 1))
        return cls(grades, best_params[:size], np.cumsum(threshold_steps(best_params)))

    def probabilities(self, matrix: SparseRows) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        cumulative_probs = sigmoid(
            self.thresholds - matrix.times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


@dataclass(frozen=True)
class ToxicityModel:
    terms: SortedHashes
    """Maps each term hash to its feature index, or -1 if it is out of vocabulary."""
    ordinal: OrdinalModel

    def score(self, batch: pa.Array) -> Columns:
        grades = self.ordinal.grades
        probs = self.ordinal.probabilities(_extract_features(batch, self.terms))
        median = grades[(probs.cumsum(axis=1) >= 0.5).argmax(axis=1)]
        return (
            probs @ grades,
            median,
            probs[:, grades > 0].sum(axis=1).clip(0, 1),
            median > 0,
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    refine_into: int = 1,
    max_examples: int = 20_000,
    max_terms: int = 10_000,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Fit the model to the grades in `labels[label_column]`, on at most `max_examples` documents.

    Term counting and feature selection run on the executors. Only the examples' feature vectors,
    with at most `max_terms` values each, are collected to the driver for fitting.

    With binary labels, `refine_into` splits the toxic examples into that many equal-sized grades
    by their scores from an initial fit. If the labels contain a single grade, the model always
    predicts it. With no labels, it always predicts grade 0.
    """
    sample = broadcast(sample_labels(labels, label_column, max_examples))
    labelled = select_texts(documents).join(sample, "doc_id").groupBy("doc_id", "label")
    examples = stage_and_clean_shuffle(labelled.agg(F.max("text").alias("text")))
    vocabulary = _select_terms(examples, max_terms)
    terms = SortedHashes(vocabulary, np.arange(len(vocabulary)), default=-1)

    def vectorize(batch: pa.Array) -> Columns:
        matrix = _extract_features(batch, terms)
        return (
            matrix.features.to_lists(),
            RaggedArray(matrix.values, matrix.features.offsets).to_lists(),
        )

    table = map_texts(
        examples, vectorize, "features array<int>, values array<float>"
    ).toArrow()
    _, grades, features, values = (
        c.combine_chunks() for c in table.sort_by("doc_id").columns
    )
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    matrix = SparseRows(
        RaggedArray(features.flatten().to_numpy(), offsets), values.flatten().to_numpy()
    )
    model = OrdinalModel.fit(matrix, grades.to_numpy(), len(vocabulary), penalty)
    if refine_into > 1 and model.grades.tolist() == [0, 1]:
        is_toxic = grades.to_numpy() > 0
        scores = matrix.times(model.weights)
        quantiles = np.quantile(
            scores[is_toxic], np.arange(1, refine_into) / refine_into
        )
        refined_grades = is_toxic * (1 + np.searchsorted(quantiles, scores))
        model = OrdinalModel.fit(matrix, refined_grades, len(vocabulary), penalty)
    return ToxicityModel(terms, model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `expected_severity`, the median `grade`, `p_toxic` and `toxic` per row.

    `p_toxic` is the probability of any grade above 0, and `toxic` is true when it exceeds 0.5. A
    null or empty text has no terms and gets the model's base rates. Rows are not deduplicated.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "expected_severity double, grade int, p_toxic double, toxic boolean"
    return map_texts(
        select_texts(documents),
        lambda batch: broadcast_model.value.score(batch),
        schema,
    )


def _hash_terms(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of term hashes per distinct token, and the row index of every token."""
    distinct, inverse = tokens.spellings.distinct()
    stems = [
        distinct.slices(distinct.starts, distinct.lengths.clip(max=n))
        for n in STEM_LENGTHS
    ]
    hashes = [
        splitmix64(terms.hashes() + term_type)
        for term_type, terms in enumerate([distinct, *stems])
    ]
    return np.stack(hashes, axis=1), inverse


def _extract_features(batch: pa.Array, terms: SortedHashes) -> SparseRows:
    """Return log-scaled, length-normalized frequencies of the vocabulary terms in each text."""
    tokens = tokenize_letters(batch)
    hashes, inverse = _hash_terms(tokens)
    feature_ids = terms.get(hashes.ravel()).reshape(hashes.shape)[inverse]
    token_idx, term_type = np.nonzero(feature_ids >= 0)
    text_idx = tokens.by_text(inverse).owners[token_idx]
    pairs, counts = np.unique(
        text_idx << 32 | feature_ids[token_idx, term_type], return_counts=True
    )
    features = RaggedArray(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(len(batch) + 1))
    )
    return SparseRows(
        features, np.log1p(counts * 100 / (tokens.counts[features.owners] + 50))
    )


def _select_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most overrepresented in toxic examples, ranked by G-test statistic."""
    num_toxic, num_non_toxic = examples.selectExpr(
        "count_if(label > 0)", "count_if(label = 0)"
    ).first()
    if not num_toxic or not num_non_toxic:
        return np.zeros(0, np.uint64)

    def g_contribution(
        observed: Column, marginal_total: Column, class_size: int
    ) -> Column:
        expected = marginal_total * class_size / (num_toxic + num_non_toxic)
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    partial_counts = map_chunks(
        examples, _count_terms, "term long, toxic long, harmless long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum("harmless").alias("b")
    )
    doc_freqs = col("a"), col("b")
    g_statistic = sum(
        g_contribution(a, a + b, num_toxic) + g_contribution(b, a + b, num_non_toxic)
        for a, b in [
            doc_freqs,
            (num_toxic - doc_freqs[0], num_non_toxic - doc_freqs[1]),
        ]
    )
    is_overrepresented = col("a") * num_non_toxic > col("b") * num_toxic
    significant_terms = counts.where(
        is_overrepresented & (g_statistic >= MIN_CHI_SQUARE)
    )
    top_terms = (
        significant_terms.orderBy(g_statistic.desc(), "term").limit(max_terms).collect()
    )
    return np.array([row.term for row in top_terms], np.int64).view(np.uint64)


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    """Return each term's document frequency in the chunk's toxic and non-toxic texts."""
    tokens = tokenize_letters(chunk["text"])
    hashes, inverse = _hash_terms(tokens)
    terms, term_ids = np.unique(hashes, return_inverse=True)
    occurrences = (
        tokens.by_text(inverse).owners[:, None] << 32
        | term_ids.reshape(hashes.shape)[inverse]
    )
    occurrences = np.sort(occurrences, axis=None)
    pairs = occurrences[run_start_mask(occurrences)]
    is_toxic = chunk["label"].to_numpy()[pairs >> 32] > 0
    pair_term_ids = pairs & 0xFFFFFFFF
    counts = (
        np.bincount(pair_term_ids[mask], minlength=len(terms))
        for mask in (is_toxic, ~is_toxic)
    )
    return terms.view(np.int64), *counts

"""A quality classifier co-trained on two views of a page.

See Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (COLT 1998).

The content view uses bag-of-words features. The page view uses only the page's metadata, size and
layout. Each has its own logistic regression. In every round, both views score all unlabelled
documents, and each view's most confident predictions become pseudo-labels for the other. A third
regression combines their calibrated log-odds into the final score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.documents import doc_id, select_texts
from tillhouse.llm.fitting import LogisticModel, sample_labels, sigmoid
from tillhouse.llm.tasks import (
    Columns,
    map_chunks,
    map_partitions,
    stage_and_clean_shuffle,
)
from tillhouse.llm.words import tokenize_whitespace

VIEWS = ("content", "page")
CONTENT_FEATURES = 512
METADATA_FEATURES = 64
LAYOUT_FEATURES = 12
VIEW_DIMENSIONS = {
    "content": CONTENT_FEATURES,
    "page": METADATA_FEATURES + LAYOUT_FEATURES,
}
VIEW_PENALTY, CALIBRATION_PENALTY = 0.01, 0.1
# Every nth labelled example is held out from training to calibrate and combine the views.
CALIBRATION_INTERVAL = 4
# Cap the number of ranking tasks, since each sends its top predictions to a single task.
RANKING_TASKS = 1024


@dataclass(frozen=True)
class Examples:
    features: np.ndarray
    good: np.ndarray

    def __add__(self, other: Examples) -> Examples:
        return Examples(
            np.vstack([self.features, other.features]), np.append(self.good, other.good)
        )


@dataclass(frozen=True)
class ViewModel:
    """A single-view classifier calibrated with Platt scaling."""

    classifier: LogisticModel
    calibration: LogisticModel

    @classmethod
    def fit(cls, training: Examples, holdout: Examples) -> ViewModel:
        classifier = LogisticModel.fit(training.features, training.good, VIEW_PENALTY)
        raw_logits = classifier.logits(holdout.features)[:, None]
        return cls(classifier, _fit_calibration(raw_logits, holdout.good))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.logits(self.classifier.logits(features)[:, None])


@dataclass(frozen=True)
class QualityModel:
    views: dict[str, ViewModel]
    combination: LogisticModel
    pseudo_labels: int
    """Number of pseudo-labelled examples exchanged between the views."""

    def scores(self, pages: DataFrame, *passthrough: str) -> DataFrame:
        """Return the `passthrough` columns of `pages` with per-view and combined probabilities."""

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                logits = np.stack(
                    [self.views[v].logits(_feature_matrix(batch, v)) for v in VIEWS],
                    axis=1,
                )
                combined = self.combination.logits(logits)
                yield *batch.select(passthrough).columns, *sigmoid(logits.T), sigmoid(
                    combined
                )

        passthrough_ddl = pages.select(*passthrough).schema.toNullable().toDDL()
        schema = f"{passthrough_ddl}, content_score double, page_score double, quality_score double"
        return map_partitions(pages, score_batches, schema)


def extract_page_features(
    documents: DataFrame, metadata: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Stage each row's `doc_id` with both views, as float16 feature vectors `content` and `page`.

    `metadata` lists categorical columns, such as source or host. Null counts as its own category.
    """
    hashed = [xxhash64(lit(name), col(name).cast("string")) for name in metadata]
    categories = array(*(pmod(value, lit(METADATA_FEATURES)) for value in hashed))
    rows = select_texts(documents, categories.cast("array<int>").alias("categories"))
    views = map_chunks(
        rows, _extract_view_features, "doc_id long, content binary, page binary"
    )
    return stage_and_clean_shuffle(
        views.withColumn("row", monotonically_increasing_id())
    )


def co_train(
    pages: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rounds: int = 3,
    growth_rate: float = 0.25,
    min_confidence: float = 0.9,
    max_examples: int = 10_000,
) -> QualityModel:
    """Co-train a model on `extract_page_features` output and at most `max_examples` labels.

    A label of 0 is bad and a positive label is good. In each round, a view contributes up to
    `growth_rate` times as many pseudo-labels as there are labelled examples, in the same class
    ratio, using only predictions of at least `min_confidence`. If the labels have only one class,
    every score is the smoothed class prior; with no labels, every score is 0.5.
    """
    sample = broadcast(sample_labels(labels, label_column, max_examples))
    example_per_doc = F.max(struct("label", *VIEWS)).alias("example")
    labelled = pages.join(sample, "doc_id").groupBy("doc_id").agg(example_per_doc)
    table = labelled.select("doc_id", "example.*").toArrow()
    table = table.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    is_holdout = np.arange(1, len(table) + 1) % CALIBRATION_INTERVAL == 0
    training = {view: _to_examples(table.filter(~is_holdout), view) for view in VIEWS}
    holdout = {view: _to_examples(table.filter(is_holdout), view) for view in VIEWS}
    n_positive = int((table["label"].to_numpy() > 0).sum())
    quotas = {
        1: int(growth_rate * n_positive),
        0: int(growth_rate * (len(table) - n_positive)),
    }

    labelled_ids = labels.dropna(subset=label_column).select(doc_id())
    used_rows = pages.select("row").limit(0)
    model = _fit_quality_model(training, holdout, pseudo_labels=0)
    for _ in range(max_rounds if all(quotas.values()) else 0):
        scores = model.scores(pages, "row", "doc_id")
        unlabelled = scores.join(labelled_ids, "doc_id", "left_anti")
        candidates = stage_and_clean_shuffle(
            unlabelled.join(broadcast(used_rows), "row", "left_anti")
        )
        pseudo_labels = stage_and_clean_shuffle(
            _select_pseudo_labels(candidates, quotas, min_confidence)
        )
        new_examples = (
            pages.join(broadcast(pseudo_labels), "row").toArrow().sort_by("doc_id")
        )
        if not len(new_examples):
            break
        for student_view in VIEWS:
            from_other_view = new_examples["teacher"].to_numpy() != student_view
            training[student_view] += _to_examples(
                new_examples.filter(from_other_view), student_view
            )
        used_rows = used_rows.union(pseudo_labels.select("row"))
        model = _fit_quality_model(
            training, holdout, model.pseudo_labels + len(new_examples)
        )
    return model


def score_quality(pages: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `content_score`, `page_score`, `quality_score` and `keep` for each page.

    `pages` is the output of `extract_page_features`. Scores are probabilities of good quality, and
    `keep` is true when `quality_score` is at least 0.5. A null text is scored as an empty one.
    Duplicate rows are each scored.
    """
    return model.scores(pages, "doc_id").withColumn("keep", col("quality_score") >= 0.5)


def _fit_quality_model(
    training: dict[str, Examples], holdout: dict[str, Examples], pseudo_labels: int
) -> QualityModel:
    views = {view: ViewModel.fit(training[view], holdout[view]) for view in VIEWS}
    logits = np.stack(
        [views[view].logits(holdout[view].features) for view in VIEWS], axis=1
    )
    return QualityModel(
        views, _fit_calibration(logits, holdout["page"].good), pseudo_labels
    )


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit a logistic regression on log-odds, falling back to their mean if a class is missing."""
    if labels.all() or not labels.any():
        return LogisticModel(np.full(logits.shape[1], 1 / logits.shape[1]), 0.0)
    return LogisticModel.fit(logits, labels, CALIBRATION_PENALTY)


def _select_pseudo_labels(
    scores: DataFrame, quotas: dict[int, int], min_confidence: float
) -> DataFrame:
    """Return `row`, `label` and `teacher` for each view's most confident predictions per class."""
    selections = []
    scores = scores.coalesce(RANKING_TASKS)
    for view in VIEWS:
        for label, quota in quotas.items():
            confidence = col(f"{view}_score") if label else 1 - col(f"{view}_score")
            ranked = scores.where(confidence >= min_confidence).orderBy(
                confidence.desc(), "doc_id"
            )
            label_columns = lit(label).alias("label"), lit(view).alias("teacher")
            selections.append(ranked.limit(quota).select("row", *label_columns))
    return reduce(DataFrame.union, selections)


def _to_examples(table: pa.Table, view: str) -> Examples:
    return Examples(_feature_matrix(table, view), table["label"].to_numpy() > 0)


def _feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    values = np.frombuffer(b"".join(rows[view].to_pylist()), np.float16)
    return values.reshape(len(rows), VIEW_DIMENSIONS[view]).astype(np.float32)


def _extract_view_features(chunk: pa.RecordBatch) -> Columns:
    categories = chunk["categories"].flatten().to_numpy().reshape(len(chunk), -1)
    metadata = np.zeros((len(chunk), METADATA_FEATURES))
    np.put_along_axis(metadata, categories, 0.1, axis=1)
    matrices = _content_features(chunk["text"]), np.hstack(
        [metadata, _layout_features(chunk["text"])]
    )
    return chunk["doc_id"], *(
        [row.tobytes() for row in m.astype(np.float16)] for m in matrices
    )


def _content_features(batch: pa.Array) -> np.ndarray:
    """Return the square-root relative frequencies of hashed words and of word-final bytes."""
    words = tokenize_whitespace(batch)
    n_buckets = CONTENT_FEATURES // 2
    last_bytes = words.spellings.values[words.spellings.offsets[1:] - 1]
    bucket_ids = (words.spellings.hashes() % n_buckets).astype(np.int64), last_bytes
    return np.sqrt(
        np.hstack(
            [
                _relative_frequencies(words.by_text(values), n_buckets)
                for values in bucket_ids
            ]
        )
    )


def _layout_features(batch: pa.Array) -> np.ndarray:
    """Compute byte class frequency, compression ratio, size and line length features per page."""
    pages = RaggedArray.from_binary(batch)
    byte_freqs = _relative_frequencies(pages, 256)
    symbols = [bytes([byte]) for byte in range(256)]
    predicates = (
        bytes.islower,
        bytes.isupper,
        bytes.isdigit,
        bytes.isspace,
        b".,".__contains__,
    )
    class_masks = np.array(
        [[*(pred(s) for pred in predicates), not s.isascii()] for s in symbols]
    )
    class_freqs = byte_freqs @ np.column_stack([class_masks, ~class_masks.any(axis=1)])

    codec = pa.Codec("lz4_raw")
    sizes = pages.lengths + 1
    compressed_sizes = [
        codec.compress(text).size for text in batch.cast(pa.binary()).to_pylist()
    ]
    line_counts = byte_freqs[:, ord("\n")] * pages.lengths + 1
    log_lengths = np.log(sizes) / 8, np.log(sizes / line_counts) / 8
    inverse_lengths = 1 / line_counts, 32 / (sizes + 32)
    size_features = compressed_sizes / sizes, *log_lengths, *inverse_lengths
    return np.column_stack([np.sqrt(class_freqs), *size_features])


def _relative_frequencies(rows: RaggedArray, n_buckets: int) -> np.ndarray:
    counts = np.bincount(
        rows.owners * n_buckets + rows.values, minlength=len(rows) * n_buckets
    )
    return counts.reshape(-1, n_buckets) / np.maximum(rows.lengths, 1)[:, None]

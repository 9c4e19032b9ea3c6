"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Words are runs of alphanumeric characters or of punctuation. Case is preserved, since all-caps text and symbols are
useful signals. A word equal to the previous one is replaced by a repeat marker, so repetition is learned once rather
than per word. Each text is encoded as a sparse unit vector of the square roots of its unigram and bigram frequencies.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013), whose L1 term
keeps most weights at zero. Tasks train on shards of the examples, and their weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.arrays import (
    TextBlock,
    sizes_to_offsets,
    build_byte_class_table,
    mix64,
    group_indices,
    extend_ngram_hashes,
    run_offsets,
)
from scenelake.llm.frames import map_groups, portions, make_text_udf, sanitized_text
from scenelake.operators.joins import Batch

THRESHOLD = 0.7

_WORD_AND_PUNCT_BYTES = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)
_REPEAT_MARKER = 0
_BIAS = 0


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training on at most ``max_examples`` labelled documents, in shards of about ``shard_examples``.

    Each shard runs enough epochs to reach ``min_updates`` updates, so small training sets also give confident scores.
    ``alpha`` and ``beta`` set the per-feature learning rate; ``l1`` and ``l2`` are the regularisation strengths.
    """

    max_examples: int = 20_000
    shard_examples: int = 2_500
    min_updates: int = 10_000
    hash_bits: int = 20
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01


class FtrlProximal:
    """Online logistic regression. Weights are computed on demand from per-feature gradient accumulators."""

    def __init__(self, settings: TrainingSettings):
        self._settings = settings
        self._leaders, self._squares = np.zeros((2, 1 << settings.hash_bits))

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised linear loss."""
        settings = self._settings
        linear_terms = self._leaders[features]
        soft_thresholded = (
            np.clip(linear_terms, -settings.l1, settings.l1) - linear_terms
        )
        return soft_thresholded / (
            (settings.beta + np.sqrt(self._squares[features])) / settings.alpha
            + settings.l2
        )

    def update(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        """Update the model with one example. ``features`` must not contain duplicates."""
        weights = self.weights(features)
        old_sum_sq = self._squares[features]
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sum_sq = self._squares[features] = old_sum_sq + gradient**2
        self._leaders[features] += (
            gradient
            - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq))
            / self._settings.alpha
            * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, holding one weight per hashed feature and the number of training examples."""

    weights: np.ndarray
    examples: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of label 1. A model with no training examples scores every text as 1."""
        if not self.examples:
            return pa.array(np.ones(len(texts)))
        feature_counts, features, values = _extract_features(texts, len(self.weights))
        return pa.array(
            _sigmoid(
                np.add.reduceat(
                    self.weights[features] * values,
                    sizes_to_offsets(feature_counts)[:-1],
                )
            )
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Other labels, null ids and labels with no matching document are ignored, and conflicting labels are averaged. For
    duplicate ids, the lexicographically smallest text is used. Sampling, sharding and training order are based on a
    hash of the id, so the model does not depend on how the tables are partitioned.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = Batch.of(
        matched_labels.orderBy(id_hash, "doc_id").limit(settings.max_examples)
    )
    weights = np.zeros(1 << settings.hash_bits, np.float32)
    if sample.max_rows:
        shard_id = F.pmod(id_hash, math.ceil(sample.max_rows / settings.shard_examples))
        labelled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
            sample.join_side(), "doc_id"
        )
        examples = labelled_docs.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
        shards = examples.select(
            shard_id.alias("shard"), id_hash.alias("draw"), "label", "text"
        )
        shard_weights = map_groups(
            shards,
            "shard",
            partial(_train_shards, settings),
            "feature long, weight double",
        )
        weight_sums = (
            shard_weights.groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
        weights[weight_sums["feature"].to_numpy()] = (
            weight_sums["weight"].to_numpy() / sample.max_rows
        )
    return QualityModel(weights, sample.max_rows)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for each row of ``docs``.

    Each score depends only on the document's full text. Null and empty texts are scored on the bias term alone.
    """
    scored = docs.select("doc_id", _score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows scoring at least ``threshold``, preserving all columns."""
    return docs.where(_score(model) >= threshold)


def _score(model: QualityModel) -> Column:
    return make_text_udf("score_quality", model.score, "double")(sanitized_text())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _extract_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text feature counts and the flattened feature indices and values. Each text starts with the bias."""
    words = TextBlock.of(texts).words(_WORD_AND_PUNCT_BYTES)
    rows = group_indices(words.sizes)
    hashes = words.hashes()
    is_same_text = rows[1:] == rows[:-1]
    hashes[1:][is_same_text & (hashes[1:] == hashes[:-1])] = _REPEAT_MARKER
    unigrams = mix64(hashes)
    ngrams = np.concatenate(
        [unigrams, extend_ngram_hashes(unigrams[:-1], unigrams[1:])[is_same_text]]
    )
    flat_indices = np.concatenate(
        [rows, rows[1:][is_same_text]]
    ) * num_buckets + np.maximum(ngrams.view(np.int64) & num_buckets - 1, 1)
    flat_indices = np.sort(
        np.concatenate([flat_indices, np.arange(len(texts)) * num_buckets + _BIAS])
    )

    bounds = run_offsets(flat_indices)
    rows, features = np.divmod(flat_indices[bounds[:-1]], num_buckets)
    ngram_totals = np.where(features == _BIAS, 1, 2 * words.sizes[rows] - 1)
    return np.bincount(rows), features, np.sqrt(np.diff(bounds) / ngram_totals)


def _train_shards(
    settings: TrainingSettings, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Train a model on each shard and yield its non-zero weights, scaled by the shard's example count."""
    for shard_start, shard_end in pairwise(bounds):
        shard = batch[shard_start:shard_end].sort_by("draw")
        vectors = []
        for chunk in portions(shard["text"]):
            feature_counts, features, values = _extract_features(
                shard["text"][chunk], 1 << settings.hash_bits
            )
            vectors += [
                (features[start:end], values[start:end])
                for start, end in pairwise(sizes_to_offsets(feature_counts))
            ]
        learner = FtrlProximal(settings)
        labels = shard["label"].to_pylist()
        for _ in range(math.ceil(settings.min_updates / len(shard))):
            for (features, values), label in zip(vectors, labels):
                learner.update(features, values, label)
        weights = learner.weights()
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(weights),
                "weight": weights[weights != 0] * len(shard),
            }
        )

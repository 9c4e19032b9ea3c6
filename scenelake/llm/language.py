"""Language identification using error-correcting output codes (ECOC).

Languages are assigned well-separated codewords of +1 and -1 bits, and each bit has a logistic classifier over hashed
byte n-grams (Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting Output Codes", 1995).
The predicted language is the one whose codeword minimizes the loss over the classifiers' margins. Each bit's loss is
weighted by its accuracy for that language (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes", 2010), making predictions robust to a few incorrect or weak classifiers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.llm.arrays import TextBlock, binary_array, mix64, struct_array
from scenelake.llm.frames import make_text_udf, sanitized_text

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_MULTIPLIERS = mix64(np.arange(_MAX_NGRAM_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
_PROFILE_TYPE = np.dtype("<f2")
_LETTER = r"\p{L}"

_NUM_UPDATES = 1500
_BATCH_ROWS = 64
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_L2 = 1e-5


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model with a codeword and decoding weights per language, and a linear classifier per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_weights: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each row of ``margins`` against each codeword."""
        pos_weights, neg_weights = (
            self.bit_weights * (self.codewords == sign) for sign in (1, -1)
        )
        return (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )

    def predict(self, min_lead: float, texts: pa.Array) -> pa.Array:
        """Return each text's language, its probability, and whether the runner-up is less than ``min_lead`` behind."""
        best_idx = np.zeros(len(texts), np.int64)
        probs = np.zeros((len(texts), len(self.languages) + 2))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            profiles = _compute_ngram_profiles(
                texts.filter(has_letter), len(self.coefficients)
            )
            losses = self.losses(profiles @ self.coefficients + self.intercepts)
            # Any two codewords differ in about half their bits, so twice the loss difference approximates the log odds.
            odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
            best_idx[has_letter], probs[has_letter, 2:] = losses.argmin(
                axis=1
            ) + 1, odds / odds.sum(axis=1, keepdims=True)
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, *self.languages], pa.string())
        return struct_array(
            lang_pred=labels.take(best_idx),
            score=top_prob,
            ambiguous=top_prob - second_prob < min_lead,
        )


def codewords(count: int) -> np.ndarray:
    """Return ``count`` Hadamard matrix rows without the constant column. Any two differ in over half their bits."""
    size = max(2, 1 << (count - 1).bit_length())
    return np.where(
        np.bitwise_count(np.arange(count)[:, None] & np.arange(1, size)) % 2, -1, 1
    )


def train_language_model(
    examples: DataFrame, max_examples: int = 4000, buckets: int = 4096
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a sample of at most ``max_examples`` untruncated texts.

    The sample is stratified equally by language and selected by text hash, so it is independent of row order. Rows
    with a null language or no letters are skipped, and duplicates count once. Only n-gram profiles of length
    ``buckets`` (a power of two) are collected to the driver, where they take ``2 * max_examples * buckets`` bytes.
    """
    if buckets < 2 or buckets.bit_count() != 1:
        raise ValueError("buckets must be a power of two")
    labelled_df = examples.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    counts = dict(labelled_df.groupBy("lang").count().take(max_examples + 1))
    if len(counts) > max_examples:
        raise ValueError("there are more languages than max_examples")
    fractions = [
        F.lit(value)
        for lang, count in counts.items()
        for value in (lang, max_examples / len(counts) / count)
    ]
    fraction = F.try_element_at(
        F.create_map(*fractions).cast("map<string, double>"), F.col("lang")
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    sampled_df = labelled_df.where(
        (sample_key < fraction) & F.col("text").rlike(_LETTER)
    ).distinct()
    profile_udf = make_text_udf(
        "ngram_profile", partial(_compute_packed_profiles, buckets), "binary"
    )
    profiles_df = sampled_df.select(
        sample_key.alias("draw"), "lang", profile_udf(F.col("text")).alias("profile")
    )
    sample = (
        profiles_df.orderBy(F.col("draw") / fraction, "lang")
        .limit(max_examples)
        .toArrow()
    )

    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    profiles = np.frombuffer(
        b"".join(sample["profile"].to_pylist()), _PROFILE_TYPE
    ).reshape(-1, buckets)
    return _fit(tuple(languages), labels, profiles)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row of ``docs``.

    Each prediction uses the full text and is independent of other rows. It is ambiguous if its score is less than
    ``min_lead`` above the runner-up's; ties are broken by language name. Null texts and texts with no letters are
    labelled ``und`` with score 0 and marked ambiguous, as are all texts if the model had no training data.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    predict_udf = make_text_udf(
        "identify_language", partial(model.predict, min_lead), schema
    )
    return docs.select("doc_id", predict_udf(sanitized_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def _compute_ngram_profiles(texts: pa.Array, buckets: int) -> np.ndarray:
    """Return the square roots of the hashed byte n-gram frequencies of each lowercased, space-padded text."""
    block = TextBlock.of(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    padded = np.concatenate([block.data, np.zeros(_MAX_NGRAM_SIZE, np.uint8)])
    windows = np.ndarray(len(block.data), "<u4", padded, strides=(1,)).copy()
    row_offsets = np.repeat(np.arange(len(texts)) * buckets, np.diff(block.bounds))
    discard_bin = len(texts) * buckets
    counts = np.zeros(discard_bin + 1, np.float32)
    for size, multiplier in enumerate(_MULTIPLIERS, 1):
        bins = row_offsets + (
            (windows & (1 << 8 * size) - 1) * multiplier >> 33 - buckets.bit_length()
        )
        bins[block.bounds[1:, None] - np.arange(1, size + 1)] = discard_bin
        counts += np.bincount(bins, minlength=len(counts))
    counts = counts[:discard_bin].reshape(len(texts), buckets)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _compute_packed_profiles(buckets: int, texts: pa.Array) -> pa.Array:
    profiles = _compute_ngram_profiles(texts, buckets).astype(_PROFILE_TYPE)
    return binary_array(profiles, np.arange(len(texts) + 1) * profiles[0].nbytes).cast(
        pa.binary()
    )


def _fit(
    languages: tuple[str, ...], labels: np.ndarray, profiles: np.ndarray
) -> LanguageModel:
    """Train all bit classifiers together with mini-batch SGD, then weight each by its per-language accuracy."""
    codebook = codewords(len(languages))
    weights = np.zeros((profiles.shape[1] + 1, codebook.shape[1]), np.float32)
    if not languages:
        return LanguageModel(
            (), codebook, np.zeros(codebook.shape), weights[:-1], weights[-1]
        )
    mean_profile = profiles.mean(axis=0, dtype=np.float32)
    targets = codebook[labels].astype(np.float32)

    def get_features(rows: np.ndarray | slice) -> np.ndarray:
        return np.pad(
            profiles[rows] - mean_profile, ((0, 0), (0, 1)), constant_values=0.5
        )

    velocity = np.zeros_like(weights)
    for rows in np.random.default_rng(0).integers(
        len(labels), size=(_NUM_UPDATES, _BATCH_ROWS)
    ):
        batch = get_features(rows)
        errors = (np.tanh(batch @ weights / 2) - targets[rows]) / 2
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * (
            batch.T @ errors / len(rows) + _L2 * weights
        )
        weights += velocity

    margins = np.vstack(
        [
            get_features(slice(i, i + _BATCH_ROWS)) @ weights
            for i in range(0, len(labels), _BATCH_ROWS)
        ]
    )
    correct = np.ones(codebook.shape)
    np.add.at(correct, labels, margins * targets > 0)
    intercepts = weights[-1] / 2 - mean_profile @ weights[:-1]
    return LanguageModel(
        languages,
        codebook,
        correct / correct.sum(axis=1, keepdims=True),
        weights[:-1],
        intercepts,
    )

"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from housetide.llm.arrays import get_bytes_and_offsets, sliced_arrow_udf, slices
from housetide.llm.expressions import text_or_empty
from housetide.llm.sampling import sample_to_byte_limit
from housetide.session import runs_in_tasks

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _WORD if byte.isalnum() or not byte.isascii() else _SYMBOL
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Feature extractor that hashes n-grams of 1 to ``max_n`` words into ``2 ** bits`` buckets.

    Case is preserved and a run of punctuation counts as a word, since both are quality signals.
    All n-grams that repeat the preceding n-gram share a bucket, regardless of content. Each value
    is the square root of the bucket's relative frequency, so vectors have unit L2 norm.
    """

    max_n: int = 2
    bits: int = 20

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors as (row indices, buckets, values), sorted by row."""
        rows, word_hashes = _hash_words(texts)
        flat_indices, ngrams = [], word_hashes
        for n in range(1, self.max_n + 1):
            start_rows = rows[: len(ngrams)]
            end_rows = rows[n - 1 :]
            is_repeat = np.zeros(len(ngrams), bool)
            is_repeat[n:] = (ngrams[n:] == ngrams[:-n]) & (
                end_rows[n:] == start_rows[:-n]
            )
            buckets = _mix_hashes(np.where(is_repeat, n, ngrams)) >> (64 - self.bits)
            flat_indices.append(
                (start_rows << self.bits | buckets.view(np.int64))[
                    start_rows == end_rows
                ]
            )
            ngrams = _mix_hashes(ngrams[:-1]) + word_hashes[n:]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.bits
        frequencies = counts / np.bincount(rows, counts)[rows]
        return rows, flat_indices & ((1 << self.bits) - 1), np.sqrt(frequencies)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader (FTRL) optimizer with per-coordinate learning rates."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4

    def fit(self, examples: Sequence[Example], dimensions: int) -> np.ndarray:
        """Train on (unique indices, values, label) examples and return the weights."""
        gradient_sums = np.zeros(dimensions)
        squared_gradient_sums = np.zeros(dimensions)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                sums = gradient_sums[indices]
                square_sums = squared_gradient_sums[indices]
                weights = self._leader(sums, square_sums)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_square_sums = square_sums + gradient**2
                sigma = (np.sqrt(new_square_sums) - np.sqrt(square_sums)) / self.alpha
                gradient_sums[indices] = sums + gradient - sigma * weights
                squared_gradient_sums[indices] = new_square_sums
        return self._leader(gradient_sums, squared_gradient_sums)

    def _leader(self, sums: np.ndarray, square_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(square_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """Classifier trained on ``example_count`` texts, with one weight per bucket and the bias last."""

    features: HashedNgramFeatures
    weights: np.ndarray
    example_count: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full, untruncated text.

        Duplicate rows get the same score, and empty input gives empty output. Null or empty text
        is scored using only the bias. A model with no training examples returns 0.5.
        """
        predict = partial(_predict_probabilities, self.features, self.weights)
        return sliced_arrow_udf(predict, "double")(text_or_empty(text))

    def accepted(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Return rows scoring at least ``threshold``, or all rows if the model is untrained."""
        return (
            docs.filter(self.score(text_column) >= threshold)
            if self.example_count
            else docs
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    features: HashedNgramFeatures = HashedNgramFeatures(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    max_examples: int = 5_000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Fit a model on a sample of the documents labeled 0 or 1 in ``labels``.

    Sampling stops at ``max_examples`` labels or ``max_bytes`` of text, and only sampled texts are
    shuffled. Other labels and null ids are ignored, and null text is treated as empty. Examples
    are deduplicated by text and label.
    """
    sampled_labels = (
        labels.select(col(id_column).alias("id"), col(label_column).alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .join(docs.select(col(id_column).alias("id")), "id", "left_semi")
        .distinct()
        .orderBy(xxhash64("id"), "id", "label")
        .limit(max_examples)
    )
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sample = sample_to_byte_limit(
        texts.join(broadcast(sampled_labels), "id"), lit("all"), max_bytes
    )
    dimensions = (1 << features.bits) + 1

    def fit(table: pa.Table) -> pa.Table:
        weights = optimizer.fit(
            _build_examples(table.sort_by("draw"), features), dimensions
        )
        return pa.table(
            {"weights": [weights.astype(np.float32)], "examples": [len(table)]}
        )

    schema = "weights array<float>, examples long"
    fit_result = sample.groupBy("group").applyInArrow(fit, schema).toArrow()
    if not len(fit_result):
        return QualityModel(features, np.zeros(dimensions, np.float32), 0)
    weights = fit_result["weights"][0].values
    example_count = fit_result["examples"][0]
    return QualityModel(features, weights.to_numpy(), example_count.as_py())


@runs_in_tasks
def _predict_probabilities(
    features: HashedNgramFeatures, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    rows, buckets, values = features.of(texts)
    dot_products = np.bincount(rows, weights[buckets] * values, len(texts))
    return pa.array(_sigmoid(dot_products + float(weights[-1])))


def _build_examples(table: pa.Table, features: HashedNgramFeatures) -> list[Example]:
    """Build a labeled sparse vector for each text, appending a constant 1 for the bias term."""
    vectors = []
    for texts in slices(table["text"].combine_chunks()):
        rows, buckets, values = features.of(texts)
        for start, end in pairwise(np.searchsorted(rows, np.arange(len(texts) + 1))):
            indices = np.append(buckets[start:end], 1 << features.bits)
            vectors.append(
                (indices, np.append(values[start:end], 1).astype(np.float32))
            )
    return [
        (*vector, label) for vector, label in zip(vectors, table["label"].to_pylist())
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and polynomial hash of each word."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_kinds = _BYTE_KINDS[data]
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])

    powers = np.full(len(data), _HASH_MULTIPLIER, np.uint64).cumprod()
    inverse_powers = np.full(
        len(data), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64
    ).cumprod()
    hashes = np.add.reduceat(powers * data, run_starts) * inverse_powers[run_starts]
    is_word = byte_kinds[run_starts] != _SPACE
    words_per_row = np.diff(np.searchsorted(run_starts[is_word], offsets))
    return np.repeat(np.arange(len(texts)), words_per_row), _mix_hashes(hashes[is_word])


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 29) * np.uint64(_HASH_MULTIPLIER)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

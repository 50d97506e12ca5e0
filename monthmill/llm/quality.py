"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Its
L1 term keeps most weights at exactly zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthmill.llm.arrays import mix, row_sums, lengths_to_row_indices
from monthmill.llm.examples import (
    Example,
    SparseRows,
    sample_examples,
    iter_shuffled_epochs,
    sigmoid,
)
from monthmill.llm.texts import (
    hashes_to_buckets,
    map_texts,
    rolling_hashes,
    split_words,
)

# Character classes for word shapes: lowercase or non-ASCII, uppercase, and digit.
# All other bytes map to themselves.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[128:] = ord("a")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualitySettings:
    """Quality model hyperparameters.

    Attributes:
        longest: Maximum word n-gram length.
        bits: N-grams are hashed into ``2**bits`` weights.
        alpha, beta: The per-weight learning rate is ``alpha / (beta + accumulated gradient norm)``.
        l1, l2: Regularisation strengths.
        n_steps: Epochs over the sample repeat until this many updates have been made.
        max_rows, max_bytes: Size limits for the sample of labelled documents.
        seed: Random seed for the order of updates.
    """

    longest: int = 2
    bits: int = 20
    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01
    n_steps: int = 12_000
    max_rows: int = 10_000
    max_bytes: int = 24 * 2**20
    seed: int = 0

    def features(self, texts: pa.Array) -> SparseRows:
        """Extract each text's word and word-shape n-grams as a vector with L2 norm at most 1.

        Words keep their case and punctuation. A shape encodes the character class of a word's first
        and last byte, its length, and whether it ends a repeated trigram, so all-caps text, symbol
        noise and repetition are detected even in out-of-vocabulary words.
        """
        words = split_words(texts, lower=False)
        row_idx = lengths_to_row_indices(words.counts)
        hashes = words.hashes()
        data = np.frombuffer(words.data, np.uint8)
        shapes = (
            _BYTE_SHAPE_TABLE[data[words.starts]] << 8
            | _BYTE_SHAPE_TABLE[data[words.ends - 1]]
        )
        shapes = shapes << 8 | np.minimum((words.ends - words.starts) // 3, 4).view(
            np.uint64
        )
        shapes = shapes << 1 | _is_repeated_trigram(hashes, row_idx)

        remaining_words = words.offsets[1:][row_idx] - np.arange(len(row_idx))
        rows, buckets = [], []
        for token_hashes in (hashes, mix(shapes)):
            for n, ngrams in enumerate(
                rolling_hashes(token_hashes, self.longest), start=1
            ):
                rows.append(row_idx[remaining_words >= n])
                buckets.append(
                    hashes_to_buckets(ngrams[remaining_words >= n], self.bits)
                )
        counts = SparseRows.count(
            np.concatenate(rows), np.concatenate(buckets), len(texts)
        )
        term_freqs = counts.scaled(
            1 / np.maximum(row_sums(counts.values, counts.offsets), 1)
        )
        return term_freqs._replace(values=np.sqrt(term_freqs.values))


def _is_repeated_trigram(hashes: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Return whether each word ends a trigram that occurred earlier in the same text."""
    is_repeat = np.zeros(len(hashes), bool)
    *_, trigrams = rolling_hashes(hashes + row_idx.view(np.uint64), 3)
    starts = np.flatnonzero(row_idx[2:] == row_idx[:-2])
    trigram_ids = pa.array(trigrams[starts]).dictionary_encode().indices.to_numpy()
    is_repeat[starts[1:] + 2] = (
        trigram_ids[1:] <= np.maximum.accumulate(trigram_ids)[:-1]
    )
    return is_repeat


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket and a bias."""

    settings: QualitySettings
    weights: np.ndarray
    bias: float


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a model to predict the 0/1 ``label_col`` of ``labels`` from only the text in ``docs``.

    The model is fitted on a bounded sample; see :func:`sample_examples` for null and duplicate
    handling. With no examples, all weights are zero and every text scores 0.5.
    """
    examples = sample_examples(
        docs,
        labels,
        label_col,
        settings.features,
        settings.max_rows,
        settings.max_bytes,
    )
    return fit_ftrl(examples, settings)


def fit_ftrl(examples: list[Example], settings: QualitySettings) -> QualityModel:
    """Fit with per-example FTRL-Proximal updates. The bias is an extra, always-active bucket."""
    bias_idx = 2**settings.bits
    z = np.zeros(bias_idx + 1)
    gradient_norms = np.zeros(bias_idx + 1)

    def compute_weights(z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + norms) / settings.alpha + settings.l2
        )

    for example in iter_shuffled_epochs(examples, settings.n_steps, settings.seed):
        buckets = np.append(example.buckets, bias_idx)
        values = np.append(example.values, 1.0)
        active_z, norms = z[buckets], gradient_norms[buckets]
        weights = compute_weights(active_z, norms)
        gradient = (sigmoid((weights * values).sum()) - example.label) * values
        new_norms = np.sqrt(norms**2 + gradient**2)
        z[buckets] = (
            active_z + gradient - (new_norms - norms) / settings.alpha * weights
        )
        gradient_norms[buckets] = new_norms

    weights = compute_weights(z, gradient_norms)
    return QualityModel(
        settings, weights[:bias_idx].astype(np.float32), float(weights[bias_idx])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, into: str = "score"
) -> DataFrame:
    """Add the probability, from 0 to 1, that each full text is high quality.

    Rows are scored independently without a shuffle, so duplicates and null ids are preserved, and
    identical texts get identical scores. Null or empty texts are scored by the bias alone. An
    existing column named ``into`` is overwritten.
    """
    settings, bias = model.settings, model.bias
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(settings.features(texts).dot(weights_bc.value) + bias))

    return docs.withColumn(into, map_texts(score, "double", "text"))

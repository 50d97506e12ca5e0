"""A toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017), with
the subwords of Bojanowski et al. (2017): a word is a bag of character n-grams, including word
boundaries. An unseen misspelling therefore shares most of its embeddings with the original word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from monthmill.llm.arrays import row_sums, lengths_to_row_indices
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
    normalise_code_points,
)

# The softmax layer is initially biased towards the clean class, and its learning rate decays to
# zero so that it converges. Examples with a negligible prediction error are skipped.
_INITIAL_BIASES = (0.5, -0.5)
_SOFTMAX_LEARNING_RATE = 0.5
_NEGLIGIBLE_ERROR = 1e-3

# Parameters that map subword counts to learning rate multipliers; see _compute_toxicity_evidence.
_MAX_COUNT_PER_TEXT = 10
_CLEAN_WEIGHT = 8
_PRIOR_CLEAN = 1
_SUPPORT_THRESHOLD = 3
_EVIDENCE_SHARPNESS = 6
_MIN_LEARNING_RATE = 1e-4


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity model.

    Attributes:
        shortest, longest: Minimum and maximum n-gram length; a word boundary is one character.
        bits: Subwords are hashed into ``2**bits`` embedding buckets.
        dimensions: Embedding size.
        padding: Number of zero vectors added to each mean, so one word cannot dominate a short text.
        learning_rate: Maximum embedding step size; AdaGrad reduces later steps.
        n_steps: Training iterates over the sample until this many updates have been made.
        max_rows, max_bytes: Size limits for the sample of labelled documents.
        seed: Random seed for weight initialisation and shuffling.
    """

    shortest: int = 3
    longest: int = 5
    bits: int = 19
    dimensions: int = 8
    padding: int = 1_000
    learning_rate: float = 500.0
    n_steps: int = 4_000
    max_rows: int = 6_000
    max_bytes: int = 12 * 2**20
    seed: int = 0

    def subwords(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield each position's hash bucket and a within-word mask."""
        in_word = np.append(code_points != 0, np.zeros(self.longest, bool))
        is_subword = np.ones(len(code_points), bool)
        for n, hashes in enumerate(rolling_hashes(code_points, self.longest), start=1):
            if n > 2:
                is_subword = is_subword & in_word[n - 2 : n - 2 + len(code_points)]
            if n >= self.shortest:
                yield hashes_to_buckets(hashes, self.bits), is_subword

    def features(self, texts: pa.Array) -> SparseRows:
        """Return the relative frequency of each subword bucket in each text."""
        code_points, offsets = normalise_code_points(texts, np.strings.isalnum)
        row_ids = lengths_to_row_indices(np.diff(offsets))
        entries = [
            (row_ids[mask], buckets[mask])
            for buckets, mask in self.subwords(code_points)
        ]
        counts = SparseRows.count(
            *map(np.concatenate, zip(*entries, strict=True)), len(texts)
        )
        return counts.scaled(
            1 / (row_sums(counts.values, counts.offsets) + self.padding)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights: one embedding per hash bucket and a two-class (clean, toxic) softmax layer."""

    settings: ToxicitySettings
    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model to predict the 0/1 ``label_col`` of ``labels`` from only the text in ``docs``.

    The model is fitted on a bounded sample; see :func:`sample_examples` for null and duplicate
    handling. With no examples, every text gets the initial score of 0.27 and is classified as clean.
    """
    examples = sample_examples(
        docs,
        labels,
        label_col,
        settings.features,
        settings.max_rows,
        settings.max_bytes,
    )
    return fit_embeddings(examples, settings)


def fit_embeddings(
    examples: list[Example], settings: ToxicitySettings
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with AdaGrad on per-example cross-entropy."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((2**settings.bits, settings.dimensions), np.float32)
    layer = np.vstack([rng.normal(size=(settings.dimensions, 2)), _INITIAL_BIASES])
    rates = settings.learning_rate * _compute_toxicity_evidence(
        examples, len(embeddings)
    )
    embedding_accum = np.full(len(embeddings), 1e-12, np.float32)
    layer_accum = np.ones_like(layer)

    shuffled_examples = list(
        iter_shuffled_epochs(examples, settings.n_steps, settings.seed)
    )
    layer_rates = np.linspace(_SOFTMAX_LEARNING_RATE, 0, len(shuffled_examples))
    for (buckets, freqs, label), layer_rate in zip(
        shuffled_examples, layer_rates, strict=True
    ):
        vectors = embeddings.take(buckets, axis=0)
        hidden = np.append(freqs @ vectors, 1.0)
        logits = hidden @ layer
        errors = np.exp(logits - np.logaddexp(*logits)) - (1 - label, label)
        if abs(errors[0]) < _NEGLIGIBLE_ERROR:
            continue

        hidden_grad = (layer[:-1] @ errors).astype(np.float32)
        accum = embedding_accum[buckets] + freqs**2 * (hidden_grad @ hidden_grad)
        embedding_accum[buckets] = accum
        embeddings[buckets] = vectors - np.outer(
            rates[buckets] * freqs / np.sqrt(accum), hidden_grad
        )

        layer_grad = np.outer(hidden, errors)
        layer_accum += layer_grad**2
        layer -= layer_rate * layer_grad / np.sqrt(layer_accum)
    return ToxicityModel(settings, embeddings, layer[:-1], layer[-1])


def _compute_toxicity_evidence(examples: list[Example], n_buckets: int) -> np.ndarray:
    """Score each bucket from 0 to 1 by how specific it is to toxic texts and how many contain it.

    Toxicity depends on a few words among thousands of harmless subwords. With a uniform learning
    rate the model overfits to rare harmless subwords, so each bucket's rate is scaled by this score.
    """
    toxic_counts, clean_counts, n_toxic_texts = np.zeros((3, n_buckets))
    for buckets, freqs, label in examples:
        counts = np.minimum(freqs / freqs.min(initial=1), _MAX_COUNT_PER_TEXT)
        toxic_counts[buckets] += label * counts
        clean_counts[buckets] += (1 - label) * counts
        n_toxic_texts[buckets] += label
    penalty = (
        _CLEAN_WEIGHT * clean_counts * toxic_counts.sum() / max(clean_counts.sum(), 1)
        + _PRIOR_CLEAN
    )
    support = np.minimum(n_toxic_texts / _SUPPORT_THRESHOLD, 1)
    return (
        (toxic_counts / (toxic_counts + penalty)) ** _EVIDENCE_SHARPNESS * support**2
        + _MIN_LEARNING_RATE
    ).astype(np.float32)


def toxicity_probability(
    spark: SparkSession, model: ToxicityModel, text_col: Column | str = "text"
) -> Column:
    """Return the probability that each text is toxic. Texts without words use only the biases.

    Mean pooling and the output projection are both linear, so the embeddings are projected in
    advance and only one scalar per bucket is broadcast.
    """
    settings = model.settings
    bias = model.biases[1] - model.biases[0]
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    broadcast_margins = spark.sparkContext.broadcast(margins.astype(np.float32))

    def score_batch(texts: pa.Array) -> pa.Array:
        code_points, offsets = normalise_code_points(texts, np.strings.isalnum)
        margin_sums = np.zeros(len(code_points), np.float32)
        n_subwords = np.zeros(len(code_points), "u1")
        for buckets, is_subword in settings.subwords(code_points):
            margin_sums += broadcast_margins.value.take(buckets) * is_subword
            n_subwords += is_subword
        padded_counts = row_sums(n_subwords, offsets, np.int64) + settings.padding
        return pa.array(
            sigmoid(row_sums(margin_sums, offsets, np.float64) / padded_counts + bias)
        )

    return map_texts(score_batch, "double", text_col)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, into: str = "score"
) -> DataFrame:
    """Add a column with each document's toxicity probability, from 0 to 1.

    Rows are scored independently without a shuffle, so duplicate rows and null IDs are preserved
    and identical texts get identical scores. Null text is treated as empty. An existing column
    named ``into`` is overwritten.
    """
    return docs.withColumn(into, toxicity_probability(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with the schema unchanged."""
    return docs.filter(toxicity_probability(docs.sparkSession, model) < threshold)

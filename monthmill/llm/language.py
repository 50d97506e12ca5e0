"""Language identification: multinomial naive Bayes over hashed character n-grams.

Each task computes partial n-gram counts for its labelled texts, and Spark aggregates them. Model
size depends only on the number of buckets and languages, so it can be broadcast for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from monthmill.llm.arrays import row_sums, to_struct_array
from monthmill.llm.documents import unpack_row
from monthmill.llm.texts import (
    rebatch_by_text_size,
    hashes_to_buckets,
    map_texts,
    rolling_hashes,
    normalise_code_points,
    text_slices,
)

UNDETERMINED = "und"

# Bytes of text a task processes before emitting its partial counts.
_COUNT_BLOCK_BYTES = 32 * 2**20


@dataclass(frozen=True)
class LanguageSettings:
    """Language model hyperparameters. The model uses at most ``4 * max_languages * 2**bits`` bytes.

    Attributes:
        shortest, longest: Minimum and maximum n-gram length. Text is lowercased, and each run of
            non-letters is collapsed to a single space.
        bits: N-grams are hashed into ``2**bits`` buckets.
        smoothing: Additive smoothing constant applied to every count.
        max_languages: Training raises ``ValueError`` if there are more distinct languages.
    """

    shortest: int = 2
    longest: int = 4
    bits: int = 17
    smoothing: float = 0.1
    max_languages: int = 256

    def ngrams(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the hash bucket at each position, one array per n-gram length.

        N-grams that cross a text boundary get the sentinel bucket ``2**bits``.
        """
        for n, hashes in enumerate(rolling_hashes(code_points, self.longest), start=1):
            if n >= self.shortest:
                buckets = hashes_to_buckets(hashes, self.bits)
                for from_end in range(1, n):
                    buckets[np.maximum(offsets[1:] - from_end, offsets[:-1])] = (
                        2**self.bits
                    )
                yield buckets


@dataclass(frozen=True)
class LanguageModel:
    """The sorted languages, their log priors, and a log probability per bucket and language."""

    settings: LanguageSettings
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Train on the full text of every row with a non-null ``label_col``, including duplicates."""
    labelled = docs.select(
        col(label_col).cast("string").alias("lang"), col("text").cast("string")
    )
    labelled = labelled.dropna(subset="lang")
    doc_counts = dict(labelled.groupBy("lang").count().head(settings.max_languages + 1))
    if len(doc_counts) > settings.max_languages:
        raise ValueError(
            f"{label_col} has more than {settings.max_languages} different values"
        )
    languages = sorted(doc_counts)
    n_buckets = 2**settings.bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _COUNT_BLOCK_BYTES):
            for language in block["lang"].unique():
                texts = block["text"].filter(pc.equal(block["lang"], language))
                counts = np.zeros(n_buckets + 1, np.int64)
                for rows in text_slices(texts):
                    code_points, offsets = normalise_code_points(
                        texts[rows], np.strings.isalpha
                    )
                    for buckets in settings.ngrams(code_points, offsets):
                        np.add.at(counts, buckets, 1)
                nonzero_buckets = np.flatnonzero(counts[:n_buckets])
                flat_indices = nonzero_buckets * len(languages) + languages.index(
                    language.as_py()
                )
                yield pa.record_batch(
                    {"cell": flat_indices, "n": counts[nonzero_buckets]}
                )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((n_buckets + 1, len(languages)))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    # Ignore n-grams unseen in training; smoothing would favour the language with the least data.
    is_observed = counts.any(axis=1)
    smoothed = counts[is_observed] + settings.smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[is_observed] = np.log(smoothed / smoothed.sum(axis=0))
    priors = np.array([doc_counts[language] for language in languages], np.float64)
    return LanguageModel(
        settings, languages, np.log(priors / priors.sum()), log_probabilities
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its posterior ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Rows are scored independently, so
    duplicates and null ids are preserved. Existing columns with either name are overwritten.
    """
    settings = model.settings
    log_priors = model.log_priors
    labels = pa.array([*model.languages, UNDETERMINED])
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(texts: pa.Array) -> pa.Array:
        code_points, offsets = normalise_code_points(texts, np.strings.isalpha)
        log_joint = log_priors + sum(
            row_sums(log_probs_bc.value.take(buckets, axis=0), offsets, np.float64)
            for buckets in settings.ngrams(code_points, offsets)
        )
        best = np.full(len(texts), len(log_priors))
        posterior = np.zeros(len(texts))
        if len(log_priors):
            has_letter = np.diff(offsets) > 1
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))[has_letter]
            best[has_letter], posterior[has_letter] = odds.argmax(axis=1), 1 / odds.sum(
                axis=1
            )
        return to_struct_array(lang=labels.take(best), score=posterior)

    prediction = map_texts(predict, "lang string, score double", "text")
    scored_docs = docs.select(struct("*").alias("row"), prediction.alias("guess"))
    return unpack_row(scored_docs, lang_pred="guess.lang", score="guess.score")

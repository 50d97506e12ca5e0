"""Language-model scoring with byte-level prediction by partial matching (PPM).

Each byte is predicted from the longest context in which it was observed during training. Every
longer context incurs an escape probability, estimated by method C (Moffat, "Implementing the PPM
data compression scheme", 1990), and its symbols are excluded when backing off to a shorter one. A
document's code length is the sum over its bytes and one end-of-text symbol.

Only the counts at the deepest level of the context trie are stored; the rest are derived from them.
The trie is sharded by the last two context bytes, so each shard holds complete subtries, and only
the top two levels (at most 65,536 counts) are replicated to every task. A word unigram model with
add-one smoothing is trained in the same passes as a baseline.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from monthmill.llm.arrays import find, mix, row_sums, run_offsets
from monthmill.llm.counts import (
    CountTable,
    EventSpec,
    KeyCounts,
    count_events,
    sum_over_events,
)
from monthmill.llm.documents import WIDE_ROW_PARQUET_OPTIONS
from monthmill.llm.texts import eight_byte_windows, concat_text_bytes, split_words
from monthmill.session import new_scratch_path
from monthmill.sources.filesystem import read_bytes, write_text

# This byte never occurs in UTF-8. It marks the end of a text and pads the initial context.
_BOUNDARY = b"\xff"
_N_SYMBOLS = 256

# Key of the token appended after each text's words.
_END_OF_TEXT_TOKEN = 0

_SETTINGS_FILE = "_model.json"


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model.

    Attributes:
        order: Maximum context length, in bytes.
        table: Counts of ``grams`` (a symbol with its longest context) and of ``tokens``.
        pairs: Byte bigram counts.
        n_tokens, n_distinct_tokens: Token count and vocabulary size of the training corpus.
    """

    order: int
    table: CountTable
    pairs: KeyCounts
    n_tokens: int
    n_distinct_tokens: int


def train_ppm(
    docs: DataFrame, order: int = 4, model_dir: str | None = None
) -> PpmModel:
    """Train by counting all contexts and words in each full ``text``, after ASCII lowercasing.

    The model is written to a new ``model_dir``, by default in scratch storage. Null texts are
    treated as empty, and rows are not deduplicated. Empty input gives a uniform distribution.
    """
    if not 2 <= order <= 7:
        raise ValueError("The order must be from 2 to 7")
    spark = docs.sparkSession
    table = count_events(docs, _build_event_specs(order))
    model_dir = model_dir or new_scratch_path(spark, "ppm")
    table.shards.write.options(**WIDE_ROW_PARQUET_OPTIONS).parquet(model_dir)
    settings = {"order": order, "n_shards": table.n_shards}
    write_text(spark, f"{model_dir}/{_SETTINGS_FILE}", json.dumps(settings))
    return load_ppm(spark, model_dir)


def load_ppm(spark: SparkSession, model_dir: str) -> PpmModel:
    """Load a model saved by :func:`train_ppm`."""
    settings = json.loads(read_bytes(spark, f"{model_dir}/{_SETTINGS_FILE}"))
    order = settings["order"]
    table = CountTable(
        _build_event_specs(order), spark.read.parquet(model_dir), settings["n_shards"]
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = _truncate_contexts(KeyCounts.stored_in(batch), order=1)
            yield pa.record_batch({"pair": keys.view(np.int64), "n": counts})

    pairs = table.shards.filter("kind = 'grams'").mapInArrow(
        count_bigrams, "pair long, n long"
    )
    pairs = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    bigram_counts = KeyCounts.of(
        pairs["pair"].to_numpy().view(np.uint64), pairs["n"].to_numpy()
    )
    token_stats = (
        table.shards.filter("kind = 'tokens'")
        .agg(F.sum("total"), F.sum("n_keys"))
        .first()
    )
    return PpmModel(
        order, table, bigram_counts, token_stats[0] or 0, token_stats[1] or 0
    )


def score_likelihood(docs: DataFrame, model: PpmModel) -> DataFrame:
    """Return each row's ``doc_id`` and the likelihood of its full ``text``, ASCII-lowercased.

    ``score`` is the log10 probability under PPM, and ``bits_per_byte`` the code length per symbol.
    ``base_score`` is the unigram log10 probability of the text's ``n_tokens`` tokens (its words
    plus an end-of-text token), of which ``n_known`` were seen in training.

    Null texts are scored as empty, on the end symbol alone. Duplicate rows and null ids are
    preserved, and identical texts get identical scores. Other columns are ignored, and empty input
    gives an empty result.
    """
    scorers = {
        "grams": partial(log10_probabilities, pairs=model.pairs, order=model.order),
        "tokens": lambda key_counts, wanted: np.log10(
            _lookup_counts(key_counts, wanted) + 1
        ),
    }
    log_denominator = log10(model.n_tokens + model.n_distinct_tokens + 1)
    return sum_over_events(docs, model.table, scorers).select(
        "doc_id",
        col("tokens.n_events").alias("n_tokens"),
        col("tokens.n_nonzero").alias("n_known"),
        (col("tokens.total") - col("tokens.n_events") * log_denominator).alias(
            "base_score"
        ),
        col("grams.total").alias("score"),
        (-col("grams.total") / log10(2) / col("grams.n_events")).alias("bits_per_byte"),
    )


def log10_probabilities(
    grams: KeyCounts, wanted: np.ndarray, pairs: KeyCounts, order: int
) -> np.ndarray:
    """Return the log10 probability of each ``wanted`` n-gram's last symbol, given its context.

    Uses the subtries in ``grams``. All n-grams back off together from the deepest level to the
    root. A context contains every symbol of its longer contexts, so the exclusion set is exactly
    the previous context's symbols, and their counts are summed per node instead of per n-gram.
    """
    levels = {order: grams, 1: pairs, 0: _truncate_contexts(pairs, 0)}
    for depth in range(order - 1, 1, -1):
        levels[depth] = _truncate_contexts(levels[depth + 1], depth)

    probabilities = np.ones(len(wanted))
    pending = np.arange(len(wanted))
    excluded_count = excluded_symbols = np.zeros(len(wanted), np.int64)
    for depth in range(order, -1, -1):
        level = levels[depth]
        keys = _last_bytes(wanted[pending], depth + 1)
        node_offsets = run_offsets(level.keys >> 8)
        node_idx = find(level.keys[node_offsets[:-1]] >> 8, keys >> 8)
        n_symbols = _at(np.diff(node_offsets), node_idx)

        escapes = n_symbols - excluded_symbols
        denominator = (
            _at(row_sums(level.counts, node_offsets), node_idx)
            - excluded_count
            + escapes
        )
        counts = _lookup_counts(level, keys)
        numerator = np.where(counts > 0, counts, escapes)
        probabilities[pending] *= np.divide(
            numerator, denominator, np.ones(len(keys)), where=escapes > 0
        )

        backoff_counts = _lookup_counts(
            levels[max(depth - 1, 0)], _last_bytes(level.keys, depth)
        )
        excluded_count = _at(row_sums(backoff_counts, node_offsets), node_idx)[
            counts == 0
        ]
        excluded_symbols = n_symbols[counts == 0]
        pending = pending[counts == 0]
    probabilities[pending] /= _N_SYMBOLS - excluded_symbols
    return np.log10(probabilities)


def _build_event_specs(order: int) -> dict[str, EventSpec]:
    return {
        "grams": EventSpec(
            partial(_extract_ngrams, order=order),
            route=lambda keys: mix(keys >> 8 & 0xFFFF),
        ),
        "tokens": EventSpec(_extract_tokens, route=mix),
    }


def _extract_ngrams(
    texts: pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte or end symbol into the low byte of a key, with its context in higher bytes."""
    pad_length = order + 1
    data, offsets = concat_text_bytes(texts, _BOUNDARY * pad_length)
    windows = eight_byte_windows(bytes(7) + data.lower() + _BOUNDARY, ">")
    # The first padding byte is the previous text's end symbol; the rest are context only.
    is_symbol = np.ones(len(windows), bool)
    is_symbol[0] = is_symbol[offsets[:-1, None] + np.arange(1, pad_length)] = False
    return _last_bytes(windows, pad_length)[is_symbol], offsets - order * np.arange(
        len(offsets)
    )


def _extract_tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    keys = np.insert(words.hashes(), words.offsets[1:], _END_OF_TEXT_TOKEN)
    return keys, words.offsets + np.arange(len(words.offsets))


def _last_bytes(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & np.uint64(256**n - 1)


def _truncate_contexts(grams: KeyCounts, order: int) -> KeyCounts:
    """Aggregate counts to the trie level whose contexts are ``order`` bytes long."""
    return KeyCounts.of(_last_bytes(grams.keys, order + 1), grams.counts)


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, or 0 where the index is -1."""
    return np.append(values, 0)[indices]


def _lookup_counts(key_counts: KeyCounts, wanted: np.ndarray) -> np.ndarray:
    return _at(key_counts.counts, find(key_counts.keys, wanted))

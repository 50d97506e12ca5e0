"""Tests comparing PPM scoring with a symbol-by-symbol reference implementation."""

import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from monthmill.jobs.definitions import read_job_sql
from monthmill.llm import counts, queries
from monthmill.llm.counts import KeyCounts
from monthmill.llm.ppm import load_ppm, log10_probabilities, score_likelihood, train_ppm
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    query_duckdb,
    with_conflicting_columns,
    words_of,
)


def get_context_symbol_pairs(text, order):
    padded = b"\xff" * order + lower(text).encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


class ReferencePpm:
    """Textbook PPM implementation using escape method C with exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        pair_counts = Counter(
            pair for text in texts for pair in get_context_symbol_pairs(text, order)
        )
        for (context, symbol), n in pair_counts.items():
            for start in range(order + 1):
                self.trie[context[start:]][symbol] += n

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            symbol_counts = {
                s: n for s, n in self.trie[context[start:]].items() if s not in excluded
            }
            if symbol_counts:
                denominator = sum(symbol_counts.values()) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / denominator
                escape_prob *= len(symbol_counts) / denominator
                excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        pair_counts = Counter(get_context_symbol_pairs(text, self.order))
        return sum(
            n * log10(self.probability(*pair)) for pair, n in pair_counts.items()
        )


def sort_by_id_and_value(pairs):
    return sorted((doc_id or -1, value) for doc_id, value in pairs)


@pytest.mark.parametrize(("order", "n_training"), [(2, 30), (4, 30), (7, 30), (4, 0)])
def test_scores_match_reference_across_shards_and_blocks(
    spark, monkeypatch, order, n_training
):
    monkeypatch.setattr(counts, "_SHARD_BYTES", 4000)
    monkeypatch.setattr(counts, "_BLOCK_BYTES", 60_000)
    monkeypatch.setattr(counts, "_BLOCKS_PER_SHARD", 2)
    training_rows = (
        [(n, generate_text(n, 40)) for n in range(1, 26)] + EDGE_CASE_ROWS[:5]
    )[:n_training]
    rows = training_rows[:5] + [(100, "Tari MONKE unseen zq")] + EDGE_CASE_ROWS
    model = train_ppm(documents(spark, training_rows), order)
    scored_rows = score_likelihood(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()

    reference = ReferencePpm([row[1] for row in training_rows], order)
    expected = sort_by_id_and_value((row[0], reference.score(row[1])) for row in rows)
    assert np.allclose(
        sort_by_id_and_value((r.doc_id, r.score) for r in scored_rows),
        expected,
        rtol=1e-9,
    )

    def tokenise(text):
        return [*words_of(lower(text)), None]

    token_counts = Counter(token for row in training_rows for token in tokenise(row[1]))
    denominator = token_counts.total() + len(token_counts) + 1
    expected_baseline = [
        (
            row[0],
            sum(log10((token_counts[t] + 1) / denominator) for t in tokenise(row[1])),
        )
        for row in rows
    ]
    actual_baseline = [(row.doc_id, row.base_score) for row in scored_rows]
    assert np.allclose(
        sort_by_id_and_value(actual_baseline),
        sort_by_id_and_value(expected_baseline),
        rtol=1e-9,
    )


def test_probabilities_sum_to_one_for_each_context(spark, tmp_path):
    train_ppm(
        documents(spark, [(1, generate_text(1, 300)), (2, "")]),
        3,
        str(tmp_path / "model"),
    )
    model = load_ppm(spark, str(tmp_path / "model"))
    ngram_counts = KeyCounts.stored_in(
        model.table.shards.filter("kind = 'grams'").toArrow()
    )
    for context in (b"mon", b"xon", b"xxn", b"xxx", b"\xff\xff\xff"):
        ngram_keys = np.arange(256, dtype=np.uint64) + np.uint64(
            int.from_bytes(context) << 8
        )
        assert (
            10 ** log10_probabilities(ngram_counts, ngram_keys, model.pairs, 3)
        ).sum() == pytest.approx(1)
    assert score_likelihood(documents(spark, []), model).collect() == []


def test_likelihood_report_baseline_matches_reference_sql(spark, sample_dir):
    rows = sorted(queries.score_document_likelihood(spark, sample_dir).collect())
    ids = [row.doc_id for row in rows]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 7 == 2 for n in ids]}
    )
    sql = read_job_sql(queries.score_document_likelihood, "unigram_scores")
    expected = sorted(query_duckdb(sample_dir, sql, folds=folds))
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected], 1e-9
    )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3

"""Tests for mixing sources according to target weights."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthmill.llm.mixing import (
    mix_sources,
    repeat_documents,
    build_block_schedule,
    allocate_budget,
)
from monthmill.llm.queries import build_standard_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)

ROWS = [
    (n, generate_text(n, 5 + n % 60), "en", "big" if n % 3 else f"s{n % 4}")
    for n in range(400)
]


@given(st.lists(st.tuples(st.integers(0, 50), st.integers(1, 4))), st.integers(0, 400))
def test_allocate_budget_matches_iterative_redistribution(sources, total):
    sizes, weights = (
        {n: source[field] for n, source in enumerate(sources)} for field in (0, 1)
    )
    capped = {}
    while True:
        remaining, uncapped = total - sum(capped.values()), sizes.keys() - capped
        shares = {
            n: Fraction(remaining * weights[n], sum(map(weights.get, uncapped)))
            for n in uncapped
        }
        if not (
            newly_capped := {
                n: 2 * sizes[n] for n in uncapped if shares[n] > 2 * sizes[n]
            }
        ):
            break
        capped |= newly_capped
    assert allocate_budget(sizes, weights, Fraction(total), 2) == capped | shares


@pytest.mark.parametrize(
    "n_blocks", [[], [1], [0, 2, 0], [300, 0, 100, 7, 200], [96, 32]]
)
def test_block_schedule_is_contiguous_and_every_prefix_is_proportional(spark, n_blocks):
    slots = sorted(build_block_schedule(spark, np.array(n_blocks, int)).collect())
    assert [slot.position for slot in slots] == list(range(sum(n_blocks)))
    block_counts = [0] * len(n_blocks)
    for position, source, block in slots:
        assert block == block_counts[source]
        block_counts[source] += 1
        assert np.allclose(
            block_counts, np.multiply(n_blocks, (position + 1) / len(slots)), atol=4
        )
    assert block_counts == n_blocks


def test_spans_fill_fixed_size_blocks_and_sum_to_sampled_word_counts(spark):
    mix = mix_sources(
        documents(spark, ROWS), {"big": 1, "s0": 1, "s1": 5}, 0.9, 3, block_words=50
    )
    words_per_block = Counter()
    words_per_doc = Counter()
    for span in sorted(mix.spans.collect()):
        assert span.place == words_per_block[span.position]
        assert span.first_word + span.n_words <= len(words_of(ROWS[span.doc_id][1]))
        words_per_block[span.position] += span.n_words
        words_per_doc[span.doc_id] += span.n_words
    assert sorted(words_per_block) == list(range(len(words_per_block)))
    assert sum(size != 50 for size in words_per_block.values()) <= 3
    rows = mix.documents.collect()
    assert {row.doc_id: row.taken for row in rows if row.taken} == words_per_doc
    assert {row.taken / row.size for row in rows if row.source == "s1"} == {3}
    assert {row.taken for row in rows if row.source == "s2"} == {0}


def test_mix_with_edge_cases_meets_targets_regardless_of_partitioning(spark):
    rows = ROWS + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_rows = build_standard_mix(docs).documents.drop("key").collect()
    assert Counter(map(tuple, mixed_rows)) == collect_multiset(
        build_standard_mix(documents(spark, rows[::-1], 5)).documents.drop("key")
    )
    assert Counter((r.doc_id, r.size) for r in mixed_rows) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in mixed_rows)
    targets = {row.source: row.target for row in mixed_rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in mixed_rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == round(target)


def test_weights_callback_receives_sources_in_code_point_order_nulls_last(spark):
    received_sources = []
    mix_sources(
        documents(spark, EDGE_CASE_ROWS),
        lambda sources: received_sources.extend(sources) or {},
    )
    assert received_sources == ["", "Web", "news", "web", None]


def test_repeat_documents_emits_one_copy_per_epoch(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    repeated_df = repeat_documents(
        docs, mix_sources(docs, {"news": 1, None: 1}, budget=1, max_epochs=2)
    )
    selected_df = docs.filter("source = 'news' OR doc_id = 9007")
    assert repeated_df.columns == docs.columns and collect_multiset(
        repeated_df
    ) == collect_multiset(selected_df.union(selected_df))


def test_mix_handles_empty_input_and_rejects_negative_weights(spark):
    docs = documents(spark, ROWS[:2])
    mix = build_standard_mix(docs.limit(0))
    assert mix.documents.collect() == mix.spans.collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"big": -1})


def test_hot_duplicates_are_distributed_evenly_across_blocks(spark):
    rows = [(n, generate_text(n, 10)) for n in range(1200)] + [
        (None, generate_text("hot", 10))
    ] * 600
    docs = documents(spark, rows)
    mix = mix_sources(docs, {"web": 1}, budget=2, max_epochs=2, block_words=3000)
    duplicates_per_block = Counter(
        span.position for span in mix.spans.collect() if span.doc_id is None
    )
    assert [duplicates_per_block[n] for n in range(12)] == pytest.approx(
        [100] * 12, abs=35
    )
    assert collect_multiset(repeat_documents(docs, mix)) == collect_multiset(
        docs.union(docs)
    )

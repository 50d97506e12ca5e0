"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from monthmill.llm import jaccard_join, shingles
from monthmill.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def get_shingles(text, n):
    words = words_of(lower(text))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def meets_jaccard_threshold(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def cluster_brute_force(rows, settings):
    shingle_sets = [get_shingles(row[1], settings.n) for row in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], settings.percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_group = {
        g: [r[0] for r, label in zip(rows, labels) if label == g and r[0] is not None]
        for g in labels
    }
    return Counter(
        (r[0], len(s), min(ids_by_group[g], default=None))
        for r, s, g in zip(rows, shingle_sets, labels)
    )


def generate_near_duplicates(seed, n_texts):
    """Generate texts by applying small edits to earlier ones, so many pairs are near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(f"{seed} {n}", rng.randint(1, 70)).split() for n in range(12)
    ]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = generate_text(
                rng.random(), 2
            ).split()[1:]
        texts.append(words)
    return list(zip(rng.sample(range(1000), n_texts), map(" ".join, texts)))


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Force the large-corpus code paths.

    Salts frequent shingles, tiles the sets that contain them, verifies candidates over multiple
    rounds and disables broadcast joins.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    monkeypatch.setattr(shingles, "_SAMPLED_ONE_IN", 4)
    monkeypatch.setattr(shingles, "_HOT_SAMPLES", 2)
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 5000)
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 4)
    monkeypatch.setattr(jaccard_join, "_FEW_COMPARISONS", 0)


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(2, 90, n_fragments=1)]
)
def test_groups_match_connected_components_of_similarity_graph(spark, settings):
    rows = generate_near_duplicates(settings.n, 250) + EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_multiset(
        find_near_duplicate_groups(docs_df, settings)
    ) == cluster_brute_force(rows, settings)


def test_large_corpus_optimizations_preserve_results(spark, as_if_large):
    rows = generate_near_duplicates("large", 120)
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert collect_multiset(groups_df) == cluster_brute_force(rows, JoinSettings())


def test_returns_each_similar_pair_of_distinct_sets_once(spark, as_if_large):
    rows = generate_near_duplicates("pairs", 200)
    pairs_df, members_df = find_similar_pairs(documents(spark, rows))
    sets = {
        row.set_id: get_shingles(dict(rows)[row.doc_id], 5)
        for row in members_df.collect()
    }
    assert collect_multiset(pairs_df) == Counter(
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 75)
    )


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    comparison_counts = []
    original_verify = jaccard_join._SimilarityJoin.verify

    def count_and_verify(join, pairs):
        comparison_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "verify", count_and_verify)
    near_duplicates = [
        (n, f"{generate_text('original', 80)} page {n}") for n in range(2000)
    ]
    boilerplate = [
        (n, f"{generate_text('licence', 60)} {generate_text(n, 15)}")
        for n in range(2000, 4000)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, near_duplicates + boilerplate)
    )
    assert {row.component_id for row in groups_df.collect()} == {0, *range(2000, 4000)}
    assert sum(comparison_counts) < 2100


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    threshold_rows = [(1, "a b c d e f G h"), (2, "A b c d e f g"), (3, "a b c d e f")]
    docs_df = with_conflicting_columns(
        documents(spark, threshold_rows + EDGE_CASE_ROWS)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_rows = collect_multiset(docs_df) - collect_multiset(deduplicated_df)
    assert Counter(row[:2] for row in dropped_rows.elements()) == Counter(
        [
            threshold_rows[1],
            (9008, generate_text("twice", 40)),
            (None, generate_text("twice", 40)),
        ]
    )
    assert deduplicated_df.count() == len(threshold_rows + EDGE_CASE_ROWS) - 3


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        JoinSettings(percent=0)

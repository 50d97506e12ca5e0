"""Tests for benchmark decontamination against a brute-force scan of every text and window."""

import random
import re
from collections import Counter

import pytest

from monthmill.llm import documents as document_helpers
from monthmill.llm.decontamination import (
    build_index,
    compute_contamination,
    drop_contaminated,
    find_matches,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def holds(span, window):
    remaining = iter(span)
    return all(word in remaining for word in window)


def find_matches_brute_force(doc_id, text, items, width, slop):
    """Return a document's ID, word count, matched word count and matched item IDs.

    A match is a minimal span containing a window's words in order, with at most ``slop`` others.
    """
    words = terms(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, terms(item)) for item_id, item in items):
        n = min(width, len(item))
        for window in (item[i : i + n] for i in range(len(item) - n + 1) if n):
            for start in range(len(words)):
                for end in range(start + n, min(start + n + slop, len(words)) + 1):
                    span = words[start:end]
                    has_shorter_match = holds(span[1:], window) or holds(
                        span[:-1], window
                    )
                    if holds(span, window) and not has_shorter_match:
                        matched_positions.update(range(start, end))
                        matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids - {None})),
    )


def collect_matches(index_df, matches_df):
    rows = compute_contamination(index_df, matches_df).collect()
    return Counter((*row[:3], tuple(row.item_ids)) for row in rows)


@pytest.mark.parametrize(("width", "slop"), [(1, 0), (4, 0), (10, 0), (4, 1), (5, 3)])
def test_phrase_and_proximity_matches_across_segments_and_blocks(spark, width, slop):
    rng = random.Random(width + slop)

    def make_random_text(max_words):
        words = rng.choices(["a", "B", "b", "c", "é", "7"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n % 9, make_random_text(13)) for n in range(12)]
    items += [(20, None), (21, "?!"), (22, "unseen a"), (None, "c c 7"), items[0]]
    rows = [(n % 110 or None, make_random_text(30)) for n in range(120)] + [(200, None)]
    rows += [
        (300 + n, f"{make_random_text(3)} {item}") for n, (_, item) in enumerate(items)
    ]
    index_df = build_index(documents(spark, rows), segment_bytes=1500)
    matches_df = find_matches(
        index_df, make_benchmark_df(spark, items), width, slop, block_bytes=400
    )
    assert collect_matches(index_df, matches_df) == Counter(
        find_matches_brute_force(*row, items, width, slop) for row in rows
    )


def test_matches_are_merged_spans_that_never_cross_documents(spark, tmp_path):
    docs_df = documents(
        spark, [(1, "x a b"), (2, "c d x A-b c, d! x b c d"), (3, "c")], 1
    )
    build_index(docs_df.sortWithinPartitions("doc_id"), str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    matches_df = find_matches(
        index_df, make_benchmark_df(spark, [(5, "a b c d")]), window=3
    )
    assert collect_multiset(
        matches_df.select("key.doc_id", "item_id", "start", "end")
    ) == Counter([(2, 5, 3, 7), (2, 5, 8, 11)])


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_drops_only_contaminated_rows(spark, monkeypatch, configure, most_broadcast):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_ROWS", most_broadcast)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    long_text_suffix = " ".join(EDGE_CASE_ROWS[5][1].split()[-10:])
    benchmark_df = make_benchmark_df(
        spark, [(1, generate_text("twice", 12).upper()), (2, long_text_suffix)]
    )
    contaminated_texts = (generate_text("twice", 40), EDGE_CASE_ROWS[5][1])
    assert collect_multiset(
        drop_contaminated(docs_df, with_conflicting_columns(benchmark_df))
    ) == Counter(
        row
        for row in collect_multiset(docs_df).elements()
        if row[1] not in contaminated_texts
    )


def test_handles_empty_tables_and_texts_without_words(spark):
    docs_df = documents(spark, [(1, None), (2, "...")])
    benchmark_df = make_benchmark_df(spark, [(1, "a")])
    index_df = build_index(docs_df)
    for items_df in (benchmark_df, benchmark_df.limit(0)):
        assert set(collect_matches(index_df, find_matches(index_df, items_df))) == {
            (1, 0, 0, ()),
            (2, 0, 0, ()),
        }
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []

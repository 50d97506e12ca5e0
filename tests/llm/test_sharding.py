"""Tests for range sharding with sampled split points."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from monthmill.llm import sharding
from monthmill.llm.sharding import ShardSettings, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = [(n, generate_text(n % 1500, 1 + n % 1500 % 97)) for n in range(3000)]


def collect_and_validate_shards(sharded_df):
    """Return each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def assert_shards_balanced(shards, n_shards, tolerance):
    sizes = [
        sum(len((r.text or "").encode()) + 8 for r in shards[n])
        for n in range(n_shards)
    ]
    assert sizes == pytest.approx([sum(sizes) / n_shards] * n_shards, rel=tolerance)


def test_shards_are_balanced_and_colocate_duplicates_regardless_of_partitioning(spark):
    shards = collect_and_validate_shards(assign_shards(documents(spark, ROWS), 7))
    assert_shards_balanced(shards, 7, 0.03)
    text_shard_pairs = {
        (row.text, shard) for shard, rows in shards.items() for row in rows
    }
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))
    assert (
        collect_and_validate_shards(assign_shards(documents(spark, ROWS[::-1], 5), 7))
        == shards
    )


@pytest.mark.parametrize("ids", [range(3000, 4000), [7] * 1000, [None] * 1000])
def test_oversized_duplicate_group_is_split_across_shards(spark, ids):
    duplicates = [(doc_id, generate_text("hot", 150)) for doc_id in ids]
    assert_shards_balanced(
        collect_and_validate_shards(
            assign_shards(documents(spark, ROWS + duplicates), 12)
        ),
        12,
        0.1,
    )


def test_shards_are_range_partitioned_by_custom_key(spark):
    docs = documents(spark, [*ROWS, (None, "first")])
    shards = collect_and_validate_shards(
        assign_shards(docs, 5, key=col("doc_id") - 1000)
    )
    assert [row.doc_id for n in range(5) for row in shards[n]] == [None, *range(3000)]
    assert_shards_balanced(shards, 5, 0.03)


def test_oversized_ranges_from_sparse_sample_are_resampled(spark, monkeypatch):
    max_range_sizes = []
    original_measure = sharding._measure

    def measure_spy(located_df):
        ranges = original_measure(located_df)
        max_range_sizes.append(max(ranges["size"].to_pylist()))
        return ranges

    monkeypatch.setattr(sharding, "_measure", measure_spy)
    settings = ShardSettings(ranges_per_shard=8, samples_per_range=1)
    assign_shards(documents(spark, ROWS), 4, settings=settings)
    assert len(max_range_sizes) > 1 and max_range_sizes[-1] < max_range_sizes[0]


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    stored_df = write_shards(assign_shards(docs, 24), str(tmp_path / "shards"))
    assert collect_multiset(stored_df.drop("shard", "slot")) == collect_multiset(
        docs.drop("shard", "slot")
    )
    shards = collect_and_validate_shards(stored_df)
    partition_dirs = Counter(
        path.parent.name for path in Path(tmp_path).rglob("part-*")
    )
    assert set(partition_dirs) == {f"shard={n}" for n in shards} and set(shards) <= set(
        range(24)
    )


def test_assign_shards_handles_empty_input_and_rejects_zero_shards(spark):
    docs = documents(spark, [])
    assert assign_shards(docs, 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs, 0)


@pytest.mark.parametrize("doc_id", [7, None])
def test_hot_duplicates_are_sorted_across_multiple_tasks(spark, monkeypatch, doc_id):
    max_row_counts = []
    original_measure = sharding._measure

    def measure_spy(located_df):
        ranges = original_measure(located_df)
        max_row_counts.append(max(ranges["n_rows"].to_pylist()))
        return ranges

    monkeypatch.setattr(sharding, "_measure", measure_spy)
    rows = ROWS + [(doc_id, generate_text("hot", 40))] * 3000
    shards = collect_and_validate_shards(assign_shards(documents(spark, rows), 6))
    assert max_row_counts[-1] < 300 and sum(map(len, shards.values())) == len(rows)
    assert_shards_balanced(shards, 6, 0.1)
    assert (
        collect_and_validate_shards(assign_shards(documents(spark, rows[::-1], 5), 6))
        == shards
    )

"""Tests that heavily duplicated rows are distributed across tasks to avoid data skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from monthmill.llm import counts
from monthmill.llm.documents import (
    COPIES_PER_CHUNK,
    document_key,
    expand_counts,
    join_decisions,
    total_text_bytes,
)
from monthmill.llm.ppm import score_likelihood, train_ppm
from monthmill.llm.texts import ROW_OVERHEAD_BYTES
from tests.llm.corpus import collect_multiset, documents, generate_text


def test_expand_counts_numbers_copies_contiguously_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    copy_counts = {
        "one": 1,
        "run": COPIES_PER_CHUNK,
        "more": COPIES_PER_CHUNK + 1,
        None: 100 * COPIES_PER_CHUNK + 7,
    }
    copies_df = expand_counts(
        spark.createDataFrame(copy_counts.items(), "key string, count long"), "key"
    )
    assert collect_multiset(copies_df) == Counter(
        (key, n) for key, n_copies in copy_counts.items() for n in range(n_copies)
    )
    rows_per_partition = collect_multiset(copies_df.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_collapsing_hot_duplicates_preserves_scores(spark, monkeypatch):
    rows = [(n, generate_text(n, 20)) for n in range(50)] + [(1, generate_text(1, 20))]
    docs = documents(spark, rows + [(None, None), (7, generate_text("hot", 20))] * 600)
    model = train_ppm(docs)
    expected_scores = collect_multiset(score_likelihood(docs, model))

    monkeypatch.setattr(counts, "_CROWD_BYTES", 10_000)
    collapsed_df, n_bytes = counts._collapse_hot_duplicates(
        docs.select("doc_id", "text")
    )
    assert collect_multiset(collapsed_df.select("count")) == {(1,): 51, (600,): 2}
    assert n_bytes == total_text_bytes(collapsed_df, per_row=ROW_OVERHEAD_BYTES)
    assert (
        collect_multiset(score_likelihood(docs, model)) == expected_scores
        and expected_scores.total() == 1251
    )


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_join_decisions_distributes_hot_key_when_too_large_to_broadcast(
    spark, configure, monkeypatch, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr("monthmill.llm.documents.MAX_BROADCAST_ROWS", 0)
    docs = documents(
        spark, [(1, "one"), (2, "two")] + [(None, "hot")] * 800, n_partitions=16
    )
    decision_rows = [(2, "two")] if how == "anti" else [(1, "one"), (None, "hot")]
    decisions_df = documents(spark, decision_rows).select(document_key().alias("key"))
    joined_df = join_decisions(docs, decisions_df, document_key(), how)
    rows = joined_df.select("row.doc_id", spark_partition_id().alias("task")).collect()
    assert Counter(row.doc_id for row in rows) == {1: 1, None: 800}
    assert max(Counter(row.task for row in rows).values()) < 400

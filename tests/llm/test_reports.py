"""Tests for corpus-level reports and the pipeline on sample, edge-case and empty corpora."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from monthmill.jobs.definitions import defining_sql
from monthmill.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    query_duckdb,
    with_conflicting_columns,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.score_document_quality,
    queries.score_document_toxicity,
    queries.identify_document_languages,
    queries.score_document_likelihood,
    queries.mix_document_sources,
    queries.find_benchmark_overlap,
    queries.shard_documents,
    queries.scan_document_secrets,
]
SHORT_EDGE_CASE_ROWS = [row for row in EDGE_CASE_ROWS if row[0] != 9006]

# Documents 0-9 contain a fake insult, 70 and 71 are exact and near duplicates of 10,
# and 72 leaks a benchmark item.
SYNTHETIC_ROWS = [
    (n, generate_text(n, 50) + " zorblugger" * (n < 10), "en", f"s{n % 3}")
    for n in range(70)
] + [
    (70, generate_text(10, 50), "en", "s0"),
    (71, f"{generate_text(10, 50)} more", "en", "s0"),
    (72, f"{generate_text(72, 50)} {generate_text('item', 11)}", "en", "s0"),
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    labels = [(n, n % 2, int(n < 10)) for n in range(2, 60)] + [
        (None, 1, 1),
        (9001, None, None),
    ]
    benchmark_items = [
        (10, generate_text("item", 20)),
        (9, generate_text("item", 3)),
        (None, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        SYNTHETIC_ROWS + SHORT_EDGE_CASE_ROWS,
        labels,
        benchmark_items,
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize(
    "report", [queries.find_benchmark_overlap, queries.group_near_duplicates]
)
def test_exact_reports_match_reference_sql(spark, request, report, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert collect_multiset(report(spark, data_dir)) == Counter(
        query_duckdb(data_dir, defining_sql(report))
    )


@pytest.mark.parametrize("report", PER_DOCUMENT_QUERIES)
def test_report_returns_one_row_per_input_row(spark, odd_corpus, empty_corpus, report):
    id_counts = Counter(row.doc_id for row in report(spark, odd_corpus).collect())
    assert id_counts == Counter(row[0] for row in SYNTHETIC_ROWS + SHORT_EDGE_CASE_ROWS)
    assert report(spark, empty_corpus).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    scores = []
    for flip_held_out in (False, True):
        is_flipped = [
            flip_held_out and zlib.crc32(b"%d" % n) % 5 == 0 for n in range(70)
        ]
        labels = [(n, None, int((n < 10) != is_flipped[n])) for n in range(70)]
        corpus = write_corpus(tmp_path_factory.mktemp("folds"), SYNTHETIC_ROWS, labels)
        scores.append(collect_multiset(queries.score_document_toxicity(spark, corpus)))
    assert scores[0] == scores[1]


def test_shard_report_includes_document_size_and_checksum(spark, odd_corpus):
    texts = [
        (row[0], row[1] and row[1].encode())
        for row in SYNTHETIC_ROWS + SHORT_EDGE_CASE_ROWS
    ]
    report_df = queries.shard_documents(spark, odd_corpus).select(
        "doc_id", "size", "text_crc32"
    )
    assert collect_multiset(report_df) == Counter(
        (
            doc_id,
            len(text or b"") + 8,
            None if text is None else zlib.crc32(text or b""),
        )
        for doc_id, text in texts
    )


def test_each_pipeline_stage_outputs_expected_documents(spark, odd_corpus, tmp_path):
    docs, stage_input_ids = spark.read.parquet(f"{odd_corpus}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        stage_input_ids.append(Counter(row.doc_id for row in docs.collect()))
        stage(spark, with_conflicting_columns(docs), odd_corpus).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))

    assert stage_input_ids[0] - stage_input_ids[1] == Counter(range(10))
    assert stage_input_ids[1] - stage_input_ids[2] == Counter([70, 71, 9008, None])
    assert stage_input_ids[2] - stage_input_ids[3] == Counter([72])
    assert {stage_input_ids[4][n] for n in range(10, 70)} == {0, 1, 2}
    assert Counter(row.doc_id for row in docs.collect()) == stage_input_ids[4]
    assert collect_multiset(corpus_pipeline.run(spark, odd_corpus)) == collect_multiset(
        docs
    )


def test_empty_corpus_returns_empty_results(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert result_df.collect() == [] and result_df.columns[-2:] == ["shard", "slot"]
    assert queries.find_nearest_embeddings(spark, empty_corpus).collect() == []

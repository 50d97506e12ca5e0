"""Tests for the quality and toxicity classifiers and their training data sampling."""

import zlib
from math import copysign, exp, log, sqrt

import numpy as np
import pyarrow as pa
import pytest

from monthmill.llm import queries
from monthmill.llm.examples import (
    Example,
    SparseRows,
    sample_examples,
    iter_shuffled_epochs,
)
from monthmill.llm.quality import (
    QualitySettings,
    fit_ftrl,
    score_quality,
    train_quality,
)
from monthmill.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

# A made-up insult.
TOXIC_WORD = "zorblugger"


def make_labels_df(spark, rows, label_col):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        (
            generate_text(n, 40)
            if n % 3
            else generate_text(n, 40).upper().replace(" ", "!! ")
        )
        for n in range(60)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (9001, 0),
        (9004, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    settings = QualitySettings(n_steps=600)
    return train_quality(
        docs_df, make_labels_df(spark, labels, "quality"), settings=settings
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [generate_text(n, 30) + f" {TOXIC_WORD}" * (n % 4 == 0) for n in range(80)]
    labels = [(n, int(n % 4 == 0)) for n in range(80)] + [
        (9002, 0),
        (9008, 0),
        (9008, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    settings = ToxicitySettings(n_steps=800)
    return train_toxicity(
        docs_df, make_labels_df(spark, labels, "toxic"), settings=settings
    )


@pytest.mark.parametrize(
    ("report", "label", "fold"),
    [
        (queries.score_document_quality, "quality", (3, 1)),
        (queries.score_document_toxicity, "toxic", (5, 0)),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, sample_dir, report, label, fold
):
    labels_df = queries.read_table(spark, sample_dir, "labels", "doc_id", label)
    rows = report(spark, sample_dir).join(labels_df, "doc_id", "left").collect()
    assert (
        len(rows)
        == queries.read_table(spark, sample_dir, "documents", "doc_id").count()
    )
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for value in (0, 1):
        correct = [
            row.predicted == value
            for row in rows
            if row.held_out and row[label] == value
        ]
        assert np.mean(correct) >= 0.8


def test_ftrl_updates_match_published_algorithm():
    settings = QualitySettings(bits=3, l1=0.3, n_steps=40)
    rng = np.random.default_rng(1)
    examples = [
        Example(rng.permutation(7)[:3], rng.random(3), n % 2) for n in range(10)
    ]
    z, n = [0.0] * 9, [0.0] * 9

    def compute_weight(i):
        if abs(z[i]) <= settings.l1:
            return 0.0
        denominator = (settings.beta + sqrt(n[i])) / settings.alpha + settings.l2
        return -(z[i] - copysign(settings.l1, z[i])) / denominator

    for buckets, values, label in iter_shuffled_epochs(
        examples, settings.n_steps, settings.seed
    ):
        x = dict(zip(buckets, values)) | {8: 1.0}
        w = {i: compute_weight(i) for i in x}
        p = 1 / (1 + exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (p - label) * x[i]
            z[i] += g - (sqrt(n[i] + g * g) - sqrt(n[i])) / settings.alpha * w[i]
            n[i] += g * g

    model = fit_ftrl(examples, settings)
    assert [*model.weights, model.bias] == pytest.approx(
        list(map(compute_weight, range(9))), abs=1e-6
    )
    assert model.weights[7] == 0


def test_drop_toxic_detects_unseen_misspellings(spark, toxicity_model):
    spellings = [
        TOXIC_WORD,
        "zorbluger",
        "Z0RBLUGGER",
        "zorrblugger",
        "zorbluggerz",
        "",
    ]
    docs_df = documents(
        spark,
        [(n, f"{generate_text(-n, 20)} {word}") for n, word in enumerate(spellings)],
    )
    assert [row.doc_id for row in drop_toxic(docs_df, toxicity_model).collect()] == [5]


def test_toxicity_scores_match_softmax_of_mean_embedding(spark, toxicity_model):
    texts = [f"{generate_text(1, 90)} {TOXIC_WORD}", "a", ""]
    features = toxicity_model.settings.features(pa.array(texts))
    mean_embeddings = np.stack(
        [features.dot(column) for column in toxicity_model.embeddings.T], axis=1
    )
    exp_logits = np.exp(mean_embeddings @ toxicity_model.output + toxicity_model.biases)
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), toxicity_model)
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5)


@pytest.mark.parametrize(
    ("score", "model", "tail"),
    [
        (score_quality, "quality_model", " BUY!!"),
        (score_toxicity, "toxicity_model", f" {TOXIC_WORD}"),
    ],
)
def test_scores_all_edge_case_rows_without_truncation(
    spark, request, score, model, tail
):
    model = request.getfixturevalue(model)
    long_text = EDGE_CASE_ROWS[5][1]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text + tail * 20_000)])
    )
    scored_df = score(docs_df, model)
    assert scored_df.columns == docs_df.columns and "score" in CONFLICTING_COLUMNS
    assert collect_multiset(scored_df.drop("score")) == collect_multiset(
        docs_df.drop("score")
    )
    scores = {(row.text or "", row.score) for row in scored_df.collect()}
    score_by_text = dict(scores)
    assert len(score_by_text) == len(scores) and all(
        0 <= value <= 1 for value in score_by_text.values()
    )
    base_score, tail_score = (score_by_text[long_text + tail * n] for n in (0, 20_000))
    assert (
        abs(
            log(tail_score / base_score)
            - log((1 - tail_score + 1e-300) / (1 - base_score))
        )
        > 1
    )
    assert score(docs_df.limit(0), model).collect() == []


def test_empty_training_set_rejects_no_documents(spark):
    docs_df = documents(spark, [(1, "some words")])
    quality = train_quality(
        docs_df.limit(0), make_labels_df(spark, [(1, 1)], "quality")
    )
    toxicity = train_toxicity(docs_df, make_labels_df(spark, [], "toxic"))
    assert score_quality(docs_df, quality).first().score == 0.5
    assert drop_toxic(docs_df, toxicity).count() == 1


def test_sampling_is_bounded_deterministic_and_keeps_minority_class(spark):
    def extract_length_features(texts):
        sizes = np.array([len(text) for text in texts.to_pylist()])
        return SparseRows(sizes, np.ones(len(sizes)), np.arange(len(sizes) + 1))

    rows = [(n, "x" * (100 + n)) for n in range(200)] + [(0, "x" * 100)] * 50
    labels_df = make_labels_df(
        spark, [(n, int(n < 3)) for n in range(300)] + [(1, 0)], "y"
    )

    def take_sample(n_partitions, max_rows, max_bytes):
        docs_df = documents(spark, rows, n_partitions)
        examples = sample_examples(
            docs_df, labels_df, "y", extract_length_features, max_rows, max_bytes
        )
        return [(example.buckets[0], example.label) for example in examples]

    row_limited = take_sample(1, 20, 10**6)
    byte_limited = take_sample(3, 1000, 2000)
    assert len(row_limited) == 13 and row_limited == take_sample(5, 20, 10**6)
    assert sorted(entry for entry in byte_limited if entry[1]) == [
        (100, 1),
        (101, 0.5),
        (102, 1),
    ]
    assert 700 < sum(size for size, label in byte_limited if not label) <= 1000

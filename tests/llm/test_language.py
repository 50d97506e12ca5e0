"""Tests for language identification."""

import re
from collections import Counter
from math import exp, log

import pytest

from monthmill.llm import queries
from monthmill.llm.language import (
    LanguageSettings,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    with_conflicting_columns,
)


def predict_languages(spark, model, texts):
    predictions_df = identify_language(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents", "doc_id", "lang")
    held_out_df = queries.identify_document_languages(spark, sample_dir).filter(
        "held_out"
    )
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.95 * len(rows) > 0


def test_posteriors_match_reference_naive_bayes(spark):
    training = [
        ("ab, abba", "x"),
        ("Ba ba", "x"),
        ("ab éb", "y"),
        (None, "y"),
        ("aa", "y"),
    ]

    def extract_ngrams(text):
        padded = " ".join(["", *re.findall(r"[^\W\d]+", (text or "").lower()), ""])
        return [
            padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
        ]

    counts = {lang: Counter() for _, lang in training}
    for text, lang in training:
        counts[lang].update(extract_ngrams(text))
    vocabulary = set().union(*counts.values())

    def compute_joint(text, lang):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        log_likelihood = sum(
            log((counts[lang][g] + 0.1) / total)
            for g in extract_ngrams(text)
            if g in vocabulary
        )
        return exp(log_likelihood) * sum(lang == label for _, label in training)

    rows = [
        (n, text, lang, None)
        for n, (text, lang) in enumerate([*training, ("bbb", None)])
    ]
    texts = ["ab", "BA éb!", "zzz", "b 1 a"]
    predictions = predict_languages(
        spark, train_language_model(documents(spark, rows)), texts
    )
    for text, (lang, score) in zip(texts, predictions):
        assert score >= 0.5
        assert score == pytest.approx(
            compute_joint(text, lang)
            / (compute_joint(text, "x") + compute_joint(text, "y")),
            1e-4,
        )


def test_handles_ties_and_texts_without_letters(spark):
    model = train_language_model(
        documents(spark, [(1, "same", "b", None), (2, "same", "a", None)])
    )
    assert predict_languages(spark, model, ["same", "東京", None, "", "12 ½ 🙂 _"]) == [
        *[("a", 0.5)] * 2,
        *[("und", 0.0)] * 3,
    ]


def test_preserves_edge_case_rows_and_overwrites_conflicting_output_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    model = train_language_model(docs_df)
    predictions_df = identify_language(docs_df, model)
    assert sorted(predictions_df.columns) == sorted(docs_df.columns)
    assert collect_multiset(
        predictions_df.drop("score", "lang_pred")
    ) == collect_multiset(docs_df.drop("score", "lang_pred"))
    assert predictions_df.filter("doc_id = 9005").first().lang_pred == "fr"
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_handles_empty_training_set_and_rejects_too_many_languages(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5])
    assert predict_languages(
        spark, train_language_model(docs_df.limit(0)), ["words"]
    ) == [("und", 0.0)]
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(docs_df, settings=LanguageSettings(max_languages=1))

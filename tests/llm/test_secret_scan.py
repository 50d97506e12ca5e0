"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import random
import re
import string
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthmill.llm import queries
from monthmill.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zr2LxW9vTb4KmE8sYc1HdP"
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(texts, scanner=SecretScanner()):
    return scanner.scan(pa.array(texts, pa.string()))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"aab0Zz+"), min_size=8, max_size=60), st.integers(1, 8)
)
def test_window_entropies_match_direct_computation(symbols, window):
    expected = [
        -sum(
            c / window * log2(c / window)
            for c in Counter(symbols[i : i + window]).values()
        )
        for i in range(len(symbols) - window + 1)
    ]
    actual = window_entropies(np.array(symbols, np.uint8), window)
    assert list(actual) == pytest.approx(expected, abs=1e-7)


FRAGMENTS = ["Token", "API_key", "apikey", "passwd", "ſecret", "toKen", *"=: '\"\né🙂"]
FRAGMENTS += ["AKIA", "ABCDEF1", "deadbeef", "0123456", "abc.def"]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_pattern_spans_match_reference_regexes(texts):
    for text, spans in zip(texts, scan(texts)):
        assert [
            span for span in spans if not span[0].startswith("entropy")
        ] == find_reference_spans(text)


def test_short_match_suppresses_overlapping_match_and_kinds_keep_pattern_order():
    assert scan(["token=secret = abcdefghijklmnop", "é secret:0f0f0f0f0f0f0f0f"]) == [
        [],
        [("assign", 2, 25), ("hex", 9, 25)],
    ]


def test_high_entropy_value_reports_pattern_matches_and_one_entropy_class():
    assert scan(["token: 9f3c1b7e5a0d8246c9e1f7b3a5d08642"]) == [
        [("assign", 0, 39), ("hex", 7, 39), ("entropy_hex", 7, 39)]
    ]


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_letters + string.digits + "+/", 40),
        (string.ascii_letters + string.digits, 24),
        (string.ascii_uppercase + string.digits, 26),
        ("0123456789ABCDEF", 40),
    ],
)
def test_random_strings_are_detected_in_full_with_high_recall(alphabet, length):
    rng = random.Random(1)
    texts = [f"für {''.join(rng.choices(alphabet, k=length))}." for _ in range(300)]
    assert (
        sum([span[1:] for span in spans] == [(4, 4 + length)] for spans in scan(texts))
        >= 291
    )


def test_allowlist_suppresses_false_positives_but_not_pattern_matches():
    false_positives = [
        "3F2504E0-4F89-41D3-9A0C-0B75E82C6301",
        "AbstractSingletonProxyFactoryBean",
        "/usr/share/doc/python3/quickly-jumping/box",
        "abcdefghijklmnopqrstuvwxyz",
        "q7Zr2LxW9vTb4KmEXAMPLEKEY",
    ]
    assert not any(scan(false_positives))
    assert all(scan(false_positives, SecretScanner(allowed=())))
    assert scan([RANDOM_KEY, f"token={RANDOM_KEY}"], SecretScanner(allowed=[".*"])) == [
        [],
        [("assign", 0, 30)],
    ]


def test_find_secrets_preserves_edge_case_rows_and_scans_long_text_in_full(spark):
    long_text = EDGE_CASE_ROWS[5][1]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, f"{long_text} {RANDOM_KEY}")])
    )
    scanned_df = find_secrets(docs)
    assert collect_multiset(scanned_df.drop("secrets")) == collect_multiset(
        docs.drop("secrets")
    )
    [row] = scanned_df.filter("size(secrets) > 0").collect()
    assert row.secrets == [("entropy_base64", len(long_text) + 1, len(long_text) + 25)]
    assert find_secrets(docs.limit(0)).collect() == []


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [f"{RANDOM_KEY} é token=0f0f0f0f0f0f0f0f!", "clean", None]
    redacted_df = redact_secrets(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted_df.collect()] == [
        "[SECRET] é [SECRET]!",
        "clean",
        None,
    ]


def test_secrets_report_counts_and_hashes_pattern_spans(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents", "doc_id", "text").collect()
    )
    rows = queries.scan_document_secrets(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))

"""Tests comparing the vectorised text helpers with reference regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from monthmill.llm.texts import (
    NOT_ALPHANUMERIC,
    rebatch_by_text_size,
    normalise_code_points,
    split_words,
)
from tests.llm.corpus import lower, words_of

TEXTS = st.lists(
    st.none() | st.text("aAzZ09 \t\n\v\x1c\x00,_Éß東🙂 ", max_size=40), min_size=1
)


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_reference_regexes(texts):
    column = pa.array(texts, pa.string())
    whitespace_tokens = split_words(column)
    alnum_tokens = split_words(column, NOT_ALPHANUMERIC)
    assert split_by_offsets(
        whitespace_tokens.strings().cast("string").to_pylist(),
        whitespace_tokens.offsets,
    ) == [words_of(lower(text)) for text in texts]
    assert split_by_offsets(
        alnum_tokens.strings().cast("string").to_pylist(), alnum_tokens.offsets
    ) == [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) for text in texts]


def test_word_hash_uses_every_byte_and_is_position_independent():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(26)
        for suffix_len in range(26)
        for char in ("a", "b", "\x00")
    }
    forward_hashes, reverse_hashes = (
        split_words(pa.array([" ".join(sorted(words, reverse=reverse))])).hashes()
        for reverse in (False, True)
    )
    assert len(set(forward_hashes)) == len(words)
    assert list(forward_hashes) == list(reverse_hashes[::-1])


@settings(deadline=None)
@given(TEXTS)
def test_normalise_code_points_returns_lowercase_zero_delimited_words(texts):
    code_points, offsets = normalise_code_points(
        pa.array(texts, pa.string()), np.strings.isalpha
    )
    assert [
        "".join(map(chr, codes)) for codes in split_by_offsets(code_points, offsets)
    ] == [
        "\0".join(["", *re.findall(r"[^\W\d_]+", (text or "").lower()), ""])
        for text in texts
    ]


def test_rebatch_preserves_row_order_and_isolates_oversized_text():
    texts = ["a" * 100, None, "b" * 5000, "", "c" * 100, "d" * 100, "e" * 100]
    batches = [
        pa.record_batch({"text": texts})[start : start + 3] for start in (0, 7, 3, 6)
    ]
    assert [
        batch["text"].to_pylist() for batch in rebatch_by_text_size(batches, 300)
    ] == [
        texts[:2],
        texts[2:3],
        texts[3:6],
        texts[6:],
    ]

"""Vectorised text tokenisation and hashing. Null texts are treated as empty throughout."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from monthmill.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_size,
    ragged_indices,
    mix,
    lengths_to_offsets,
    row_sums,
    to_binary_array,
)

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Texts are processed in chunks of this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

# Added to each row's text size so that batches of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 32

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of up to roughly ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches that have a ``text`` column into tables of about ``max_bytes`` of text."""
    remainder = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else []), batch]
        )
        *full_slices, last_slice = text_slices(table["text"], max_bytes)
        yield from (table[rows] for rows in full_slices)
        remainder = table[last_slice]
    if remainder:
        yield remainder
    _release_free_memory()


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column in chunks, as an Arrow UDF of Spark type ``return_type``."""

    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([func(texts[rows]) for rows in text_slices(texts)])
        _release_free_memory()

    return apply_in_chunks(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def _release_free_memory() -> None:
    """Release unused memory to the OS.

    Spark reuses Python workers, whose allocators would otherwise retain their peak memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray, prefix: bytes
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each after ``prefix``; return the bytes and prefix offsets."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return prefix.join([b"", *encoded]), lengths_to_offsets(lengths + len(prefix))


def eight_byte_windows(data: bytes, byte_order: str) -> np.ndarray:
    """Return a strided view whose element ``i`` is ``data[i : i + 8]`` read as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Tokenised texts: each word is a byte range in ``data``, grouped into texts by ``offsets``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        words_and_separators = to_binary_array(
            np.frombuffer(self.data, np.uint8), boundaries
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, eight bytes at a time."""
        lengths = self.ends - self.starts
        windows = eight_byte_windows(self.data, "<")
        hashes = mix(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        parent_indices, chunk_indices = ragged_indices(n_chunks)
        word_indices = long_words[parent_indices]
        byte_offsets = 8 * (chunk_indices + 1)
        chunks = windows[self.starts[word_indices] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        hashes[long_words] += row_sums(
            mix(mix(chunks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(n_chunks),
        )
        return mix(hashes)


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    lower: bool = True,
) -> Words:
    """Split texts on ``separators``, which must include a space. ``lower`` only affects A-Z."""
    data, text_starts = concat_text_bytes(texts, b" ")
    data = (data.lower() if lower else data) + b" " * 8
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = np.frombuffer(data.translate(is_word_byte.tobytes()), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def count_words(text: Column | str) -> Column:
    """Count the words in each text, splitting on ASCII whitespace."""
    return map_texts(
        lambda texts: pa.array(split_words(texts, lower=False).counts), "long", text
    )


def normalise_code_points(
    texts: pa.Array, predicate: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts and the per-text offsets.

    Each run of characters that fail ``predicate`` collapses to one zero, and each text starts and
    ends with a zero. A text with no matching characters becomes a single zero.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lowercased = [f" {raw.decode(errors='replace').lower()} " for raw in encoded]
    offsets = lengths_to_offsets(
        np.fromiter(map(len, lowercased), np.int64, len(lowercased))
    )
    codes = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32)
    codes = (alphabet * predicate(alphabet.view("U1"))).take(codes)
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    keep_mask[offsets[:-1]] = True
    return codes[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets, np.int64))


def rolling_hashes(items: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every position for n from 1 to ``max_n``, zero-padding the end.

    Only the high bits of each hash are well mixed.
    """
    padded = np.concatenate([items, np.zeros(max_n, items.dtype)], dtype=np.uint64)
    hashes = np.full(len(items), GOLDEN_RATIO_64)
    for n in range(max_n):
        hashes = hashes + padded[n : n + len(items)]
        hashes *= GOLDEN_RATIO_64
        yield hashes


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2**bits`` buckets using its high bits."""
    return (hashes >> (64 - bits)).view(np.int64)

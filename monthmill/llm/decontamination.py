"""Benchmark decontamination with a positional inverted index.

The index is partitioned by document: each segment stores the postings for a few megabytes of text
in a single row. Posting lists are bounded by the segment size regardless of term frequency, and
neither indexing nor searching needs a shuffle. An index can be reused across benchmarks.

A benchmark window is looked up by its rarest term in the segment. That term's positions, minus its
offset in the window, are the candidate starts; they are intersected with the offset-adjusted
postings of the next rarest term, and so on. Terms are compared as strings, so matches are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from monthmill.llm.arrays import (
    slice_by_size,
    ragged_indices,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from monthmill.llm.documents import (
    WIDE_ROW_PARQUET_OPTIONS,
    document_key,
    join_decisions,
    total_text_bytes,
    unpack_row,
)
from monthmill.llm.texts import (
    NOT_ALPHANUMERIC,
    ROW_OVERHEAD_BYTES,
    rebatch_by_text_size,
    split_words,
)
from monthmill.operators.rows import union_by_name
from monthmill.session import ScratchStorage, materialize, new_scratch_path

SEGMENT_BYTES = 2 * 2**20

# A posting is packed into one integer: term id in the high bits, position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1

# Approximate limit on the number of candidate start positions held in memory at once.
_CANDIDATE_BATCH_SIZE = 2**20


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index all words in ``text`` and write the index to a new ``path`` (scratch by default).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each
    row is a separate document, even with a null or duplicate ``doc_id``. A null text has no words,
    and a very long one gets its own segment. Load a saved index with ``spark.read.parquet``.
    """
    segments = _build_segments(docs, segment_bytes)
    path = path or new_scratch_path(docs.sparkSession, "index")
    segments.write.options(**WIDE_ROW_PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(segments.schema).parquet(path)


def _build_segments(docs: DataFrame, segment_bytes: int) -> DataFrame:
    """Build one row per segment: documents, space-separated ``terms`` and postings by term."""
    keyed = docs.select(document_key().alias("key"), col("text").cast("string"))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, segment_bytes):
            words = split_words(block["text"], NOT_ALPHANUMERIC)
            encoded = words.strings().dictionary_encode()
            term_ids = encoded.indices.to_numpy().astype(np.int64)
            postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
            frequencies = np.bincount(term_ids).astype(np.uint32)
            segment = {
                "keys": to_list_array(block["key"].combine_chunks(), [0, len(block)]),
                "n_words": to_list_array(words.counts, [0, len(block)]),
                "terms": pc.binary_join(
                    to_list_array(encoded.dictionary, [0, len(frequencies)]), b" "
                ),
                "frequencies": to_binary_array(frequencies, [0, len(frequencies)]),
                "positions": to_binary_array(
                    postings.astype(np.uint32), [0, len(postings)]
                ),
            }
            yield pa.record_batch(segment)

    schema = (
        f"keys array<{keyed.schema['key'].dataType.simpleString()}>, n_words array<long>, "
        "terms binary, frequencies binary, positions binary"
    )
    return keyed.mapInArrow(index_partition, schema).withColumn(
        "segment", monotonically_increasing_id()
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Sliding windows over benchmark items, each with its item index and ``vocabulary`` indices.

    Short windows are padded with the sentinel index ``len(vocabulary)``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, window: int) -> _BenchmarkWindows:
        words = split_words(texts, NOT_ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        item_idx, starts = ragged_indices(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        positions = (words.offsets[item_idx] + starts)[:, None] + np.arange(window)
        term_ids = encoded.indices.to_numpy().take(positions, mode="clip")
        term_ids[np.arange(window) >= lengths[item_idx, None]] = len(encoded.dictionary)
        return cls(encoded.dictionary, term_ids, lengths[item_idx], item_idx)


class _IndexSegment:
    """One row of the index, deserialized for searching."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.terms = pc.split_pattern(row["terms"].cast(pa.binary()), b" ").flatten()
        self.frequencies = from_binary_array(row["frequencies"], np.uint32).astype(
            np.int64
        )
        self.list_starts = lengths_to_offsets(self.frequencies)
        self.text_starts = lengths_to_offsets(row["n_words"].flatten().to_numpy())
        term_bits = np.repeat(
            np.arange(len(self.frequencies)) << _POSITION_BITS, self.frequencies
        )
        self.postings = np.append(
            term_bits | from_binary_array(row["positions"], np.uint32), 2**62
        )

    def match(self, windows: _BenchmarkWindows, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches as four-row arrays: document, item, start and exclusive end."""
        vocab_idx = pc.index_in(self.terms, windows.vocabulary).fill_null(-1).to_numpy()
        vocab_to_term = np.full(len(windows.vocabulary) + 1, -1)
        vocab_to_term[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        vocab_freqs = np.append(self.frequencies, 0)[vocab_to_term]
        vocab_freqs[-1] = len(self.postings)

        min_freqs = vocab_freqs[windows.words].min(axis=1)
        candidates = np.flatnonzero(min_freqs)
        for batch_slice in slice_by_size(
            min_freqs[candidates] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            batch = candidates[batch_slice]
            term_ids = vocab_to_term[windows.words[batch]]
            lengths = windows.lengths[batch]
            freq_order = np.argsort(vocab_freqs[windows.words[batch]], axis=1)
            hits, starts = self._intersect(term_ids, freq_order, slop)
            ends = starts + lengths[hits]
            if slop:
                hits, starts, ends = self._tighten(term_ids, hits, starts, slop)
            doc_idx = np.searchsorted(self.text_starts, starts, "right") - 1
            valid = (ends - starts <= lengths[hits] + slop) & (
                ends <= self.text_starts[doc_idx + 1]
            )
            offsets = self.text_starts[doc_idx]
            matches = np.stack(
                [doc_idx, windows.items[batch[hits]], starts - offsets, ends - offsets]
            )
            yield matches[:, valid & (starts >= 0)]

    def _intersect(
        self, term_ids: np.ndarray, freq_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find windows and starts where every term is within ``slop`` of its expected position."""
        rarest_terms = term_ids[np.arange(len(term_ids)), freq_order[:, 0]]
        hits, posting_idx = ragged_indices(self.frequencies[rarest_terms])
        positions = (
            self.postings[self.list_starts[rarest_terms[hits]] + posting_idx]
            & _POSITION_MASK
        )
        starts = positions - freq_order[hits, 0]
        for offsets in freq_order.T[1:]:
            term = term_ids[hits, offsets[hits]]
            target = (term << _POSITION_BITS) + starts + offsets[hits]
            in_range = (
                self.postings[np.searchsorted(self.postings, target - slop)]
                <= target + slop
            )
            hits = hits[in_range | (term < 0)]
            starts = starts[in_range | (term < 0)]
        return hits, starts

    def _tighten(
        self, term_ids: np.ndarray, hits: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the minimal spans near the candidates that contain their window's terms in order.

        A forward pass finds the earliest end after a start; a backward pass finds the latest start.
        """
        hits = np.repeat(hits, slop + 1)
        ends = np.maximum(starts[:, None] - np.arange(slop + 1), 0).ravel()
        for column in term_ids.T:
            term = column[hits]
            posting = self.postings[
                np.searchsorted(self.postings, (term << _POSITION_BITS) + ends)
            ]
            ends = np.where(term < 0, ends, (posting & _POSITION_MASK) + 1)
            is_match = (term < 0) | (posting >> _POSITION_BITS == term)
            hits, ends = hits[is_match], ends[is_match]
        starts = ends
        for column in term_ids.T[::-1]:
            term = column[hits]
            prev_idx = (
                np.searchsorted(self.postings, (term << _POSITION_BITS) + starts) - 1
            )
            starts = np.where(
                term < 0, starts, self.postings[prev_idx] & _POSITION_MASK
            )
        return hits, starts, ends


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent matches for each document and benchmark item."""
    doc_idx, item_idx, starts, ends = matches[:, np.lexsort(matches[::-1])]
    group_offsets = run_offsets(doc_idx, item_idx)
    shift = np.repeat(
        np.arange(len(group_offsets) - 1) << _POSITION_BITS, np.diff(group_offsets)
    )
    max_ends = np.maximum.accumulate(ends + shift)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts + shift)[1:] > max_ends[:-1]
    first = np.flatnonzero(is_boundary[:-1])
    last = np.flatnonzero(is_boundary[1:])
    return np.stack(
        [doc_idx[first], item_idx[first], starts[first], (max_ends - shift)[last]]
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Search the index for windows from ``benchmark``, which has ``item_id`` and ``text`` columns.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A match
    may contain up to ``slop`` extra words. The result has the document's ``segment``, its
    ``number`` within it and its ``key``, the ``item_id``, and the word span ``[start, end)``.
    Overlapping matches of one benchmark row are merged. An item without words matches nothing.

    The benchmark is broadcast in blocks of ``block_bytes``, with one index scan per block.
    """
    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    key_type = index.schema["keys"].dataType.elementType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"segment long, number long, key {key_type}, item_id {item_type}, start int, end int"

    def find_block_matches(block: pa.Table) -> DataFrame:
        broadcast_block = index.sparkSession.sparkContext.broadcast(block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            windows = _BenchmarkWindows.of(broadcast_block.value["text"], window)
            item_ids = broadcast_block.value["item_id"].combine_chunks()
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                matches = np.zeros((4, 0), np.int64)
                for new_matches in _IndexSegment(row).match(windows, slop):
                    matches = _merge_overlaps(np.hstack([matches, new_matches]))
                doc_idx, item_idx, starts, ends = matches
                columns = {
                    "segment": np.full(len(doc_idx), row["segment"][0].as_py()),
                    "number": doc_idx,
                    "key": row["keys"].flatten().take(doc_idx),
                    "item_id": item_ids.take(item_idx),
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                }
                yield pa.record_batch(columns)

        return index.mapInArrow(search_partition, schema)

    return union_by_name(
        [find_block_matches(block) for block in _iter_item_blocks(items, block_bytes)]
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect the items to the driver in blocks of about ``block_bytes``, one block at a time."""
    n_blocks = total_text_bytes(items, per_row=ROW_OVERHEAD_BYTES) // block_bytes + 1
    for block_id in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()


def compute_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each indexed document.

    ``n_hit`` counts each matched word once, even if matches overlap. Benchmark rows with the same
    id are one item. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    documents = index.select(
        "segment", posexplode(arrays_zip("keys", "n_words"))
    ).select(
        "segment",
        col("pos").cast("long").alias("number"),
        "col.keys.doc_id",
        "col.n_words",
    )
    coverage = aggregate(
        sort_array(collect_set(struct("start", "end"))),
        expr("named_struct('n_hit', 0L, 'end', 0L)"),
        lambda acc, span: struct(
            (
                acc.n_hit + greatest(span.end, acc.end) - greatest(span.start, acc.end)
            ).alias("n_hit"),
            greatest(span.end, acc.end).alias("end"),
        ),
    )
    hits = matches.groupBy("segment", "number").agg(
        coverage.n_hit.alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return documents.join(hits, ["segment", "number"], "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark window, leaving the columns unchanged.

    Each row is checked on its own text, even if its id is null or shared with another row.
    """
    with ScratchStorage() as scratch:
        index = scratch.store(
            _build_segments(docs, SEGMENT_BYTES), WIDE_ROW_PARQUET_OPTIONS
        )
        matches = find_matches(index, benchmark, window, slop)
        contaminated = materialize(matches.select("key").distinct())
    return unpack_row(join_decisions(docs, contaminated, document_key(), "anti"))

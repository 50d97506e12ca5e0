"""Convert documents to sets of word n-grams (shingles), globally ordered by ascending frequency.

Each shingle is a 56-bit hash, and each set is identified by a 64-bit hash of its shingles.
Duplicate documents therefore share a ``set_id`` and are processed only once downstream.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, pmod, shiftright

from monthmill.llm.arrays import (
    find,
    from_binary_array,
    mix,
    lengths_to_offsets,
    row_sums,
    lengths_to_row_indices,
    run_offsets,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from monthmill.llm.documents import document_key
from monthmill.llm.texts import (
    rebatch_by_text_size,
    map_texts,
    rolling_hashes,
    split_words,
    text_slices,
)

# A rank packs a shingle into the low bits and its log-scale frequency bin into the high bits.
_SHINGLE_BITS = 56
_FREQUENCY_BINS_PER_DOUBLING = 3

# Target number of shingles per shuffle partition, and the size of the input blocks they come from.
_SHINGLES_PER_RANGE = 2**20
_BLOCK_BYTES = 8 * 2**20

# Hot shingles (in thousands of sets) are detected by sampling and salted across all partitions.
_SAMPLED_ONE_IN = 256
_HOT_SAMPLES = 16
_MAX_HOT_SHINGLES = 200_000

# Signature length in 64-bit words.
SIGNATURE_WORDS = 16

_PACKED_SCHEMA = "part int, set_ids binary, lengths binary, values binary"


class ShingleSets(NamedTuple):
    """The sorted, distinct ``shingles`` of each text in a batch, delimited by ``offsets``."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, n: int) -> ShingleSets:
        """Build sets of ``n``-word shingles. A text with 1 to ``n - 1`` words yields one shingle."""
        words = split_words(texts)
        counts = words.counts
        padded = np.zeros(counts.sum() + n * len(counts), np.uint64)
        padded[np.arange(counts.sum()) + n * lengths_to_row_indices(counts)] = (
            words.hashes()
        )
        *_, ngrams = rolling_hashes(padded, n)
        ngrams = (mix(ngrams) >> (64 - _SHINGLE_BITS)).view(np.int64)

        sizes = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
        spans = zip(lengths_to_offsets(counts + n)[:-1], sizes, strict=True)
        shingles = np.concatenate(
            [np.sort(ngrams[start : start + size]) for start, size in spans]
        )
        unique_indices = run_offsets(shingles, lengths_to_row_indices(sizes))[:-1]
        return cls(
            shingles[unique_indices],
            np.searchsorted(unique_indices, lengths_to_offsets(sizes)),
        )

    def ids(self) -> np.ndarray:
        """Return the 64-bit hash of each set."""
        return row_sums(mix(self.shingles.view(np.uint64)), self.offsets).view(np.int64)


def summarise_shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    """Return each document's ``key`` with its set's ``set_id``, ``size`` and a small ``sample``."""

    def summarise_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, n)
        ids, sizes = sets.ids(), np.diff(sets.offsets)
        sample_indices = np.flatnonzero(
            (sets.shingles ^ np.repeat(ids, sizes)) % _SAMPLED_ONE_IN == 0
        )
        sample = to_list_array(
            sets.shingles[sample_indices], np.searchsorted(sample_indices, sets.offsets)
        )
        return to_struct_array(set_id=ids, size=sizes, sample=sample)

    summary = map_texts(
        summarise_batch, "set_id long, size long, sample array<long>", "text"
    )
    return docs.select(document_key().alias("key"), summary.alias("set")).select(
        "key", "set.*"
    )


def rank_shared_shingles(
    docs: DataFrame,
    summaries: DataFrame,
    n: int,
    n_shingles: int,
    min_shared_percent: int,
) -> DataFrame:
    """Return each distinct set's ``set_id``, ``size`` and the sorted ``ranks`` of shared shingles.

    ``summaries`` is the output of :func:`summarise_shingle_sets`, and ``n_shingles`` is its total
    shingle count. Most shingles occur in only one set. These sort first in the global order and
    cannot contribute to an overlap, so they are dropped, as are sets that share less than
    ``min_shared_percent`` of their shingles. Each bit of a set's ``signature`` is the parity of
    the number of its ranks that map to that bit.
    """
    sc = docs.sparkSession.sparkContext
    n_partitions = max(n_shingles // _SHINGLES_PER_RANGE + 1, sc.defaultParallelism)
    hot_broadcast = sc.broadcast(_find_hot_shingles(summaries))

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            yield _partition_block_shingles(
                block["text"], n, hot_broadcast.value[0], n_partitions
            )

    def rank_partition(partition: pa.Table) -> pa.Table:
        set_ids, ranks = _rank_range(*_unpack(partition), *hot_broadcast.value)
        return pa.table(_pack(set_ids, ranks, set_ids, n_partitions))

    def assemble_partition(ranked: pa.Table, sizes: pa.Table) -> pa.Table:
        return _assemble_sets(*_unpack(ranked), sizes, min_shared_percent)

    ranked = (
        docs.select(col("text").cast("string"))
        .mapInArrow(partition_shingles, _PACKED_SCHEMA)
        .repartitionById(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(rank_partition, _PACKED_SCHEMA)
    )
    sizes = summaries.select("set_id", "size").distinct()
    return (
        ranked.groupBy("part")
        .cogroup(
            sizes.withColumn("part", pmod("set_id", n_partitions).cast("int")).groupBy(
                "part"
            )
        )
        .applyInArrow(
            assemble_partition,
            "set_id long, size long, ranks array<long>, signature array<long>",
        )
    )


def estimate_shingle_frequency(rank_col: str) -> Column:
    """Estimate the number of sets containing a shingle from its rank."""
    return F.pow(2, shiftright(rank_col, _SHINGLE_BITS) / _FREQUENCY_BINS_PER_DOUBLING)


def _find_hot_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and their estimated set counts.

    The estimates only affect the global shingle order, and any order yields the same matches.
    """
    sampled = (
        summaries.select("set_id", "sample")
        .distinct()
        .select(explode("sample").alias("hot"))
    )
    frequent = sampled.groupBy("hot").count().filter(col("count") >= _HOT_SAMPLES)
    table = (
        frequent.orderBy(desc("count"), "hot")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("hot")
    )
    return table["hot"].to_numpy(), table["count"].to_numpy() * _SAMPLED_ONE_IN


def _partition_block_shingles(
    texts: pa.ChunkedArray, n: int, hot_shingles: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Deduplicate a block's sets and pack their shingles by partition, salting hot shingles."""
    chunks = [ShingleSets.of(texts[rows], n) for rows in text_slices(texts)]
    ids = np.concatenate([chunk.ids() for chunk in chunks])
    sizes = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids, return_index=True)[1]] = True
    shingles = np.concatenate([chunk.shingles for chunk in chunks])[
        np.repeat(is_first, sizes)
    ]
    set_ids = np.repeat(ids, sizes * is_first)
    return _pack(
        set_ids,
        shingles,
        shingles ^ set_ids * _is_in(shingles, hot_shingles),
        n_partitions,
    )


def _pack(
    set_ids: np.ndarray, values: np.ndarray, hashes: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Partition values by ``hashes`` into one row per non-empty partition, run-length encoding ids."""
    partition_ids = (hashes % n_partitions).astype(np.min_scalar_type(n_partitions))
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    set_ids = set_ids[order]
    partition_offsets = run_offsets(partition_ids)
    set_offsets = run_offsets(partition_ids, set_ids)
    first_set_indices = np.searchsorted(set_offsets, partition_offsets)
    packed = {
        "part": partition_ids[partition_offsets[:-1]].astype(np.int32),
        "set_ids": to_binary_array(set_ids[set_offsets[:-1]], first_set_indices),
        "lengths": to_binary_array(
            np.diff(set_offsets).astype(np.uint32), first_set_indices
        ),
        "values": to_binary_array(values[order], partition_offsets),
    }
    return pa.record_batch(packed)


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into parallel arrays of set ids and values."""
    set_ids = np.repeat(
        from_binary_array(packed["set_ids"], np.int64),
        from_binary_array(packed["lengths"], "u4"),
    )
    return set_ids, from_binary_array(packed["values"], np.int64)


def _rank_range(
    set_ids: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: np.ndarray,
    hot_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count sets per shingle in a partition and return the set ids and ranks of shared shingles."""
    sorted_shingles = np.sort(shingles)
    is_repeated = _is_in(
        shingles,
        np.append(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]],
            hot_shingles,
        ),
    )
    shingles = shingles[is_repeated]
    set_ids = set_ids[is_repeated]

    # Deduplicate again: duplicate documents in different blocks each emit the same set.
    order = np.lexsort((shingles, set_ids))
    order = order[run_offsets(set_ids[order], shingles[order])[:-1]]
    shingles = shingles[order]
    set_ids = set_ids[order]

    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(codes)[codes]
    hot_indices = find(hot_shingles, shingles)
    frequencies[hot_indices >= 0] = hot_counts[hot_indices[hot_indices >= 0]]
    frequency_bins = (np.log2(frequencies) * _FREQUENCY_BINS_PER_DOUBLING).astype(
        np.int64
    )
    return (
        set_ids[frequencies > 1],
        (frequency_bins << _SHINGLE_BITS | shingles)[frequencies > 1],
    )


def _assemble_sets(
    set_ids: np.ndarray, ranks: np.ndarray, sizes: pa.Table, min_shared_percent: int
) -> pa.Table:
    """Regroup ranks by set, drop sets with too few shared shingles, and compute signatures."""
    set_indices = pc.index_in(set_ids, sizes["set_id"].combine_chunks()).to_numpy()
    n_shared = np.bincount(set_indices, minlength=len(sizes))
    meets_threshold = (n_shared > 0) & (
        100 * n_shared >= min_shared_percent * sizes["size"].to_numpy()
    )
    set_indices, ranks = (
        set_indices[meets_threshold[set_indices]],
        ranks[meets_threshold[set_indices]],
    )
    ranks = ranks[np.lexsort((ranks, set_indices))]
    lengths = n_shared[meets_threshold]

    signatures = np.zeros((len(lengths), SIGNATURE_WORDS), np.int64)
    word_indices, bit_indices = np.divmod(ranks % (64 * SIGNATURE_WORDS), 64)
    np.bitwise_xor.at(
        signatures, (lengths_to_row_indices(lengths), word_indices), 1 << bit_indices
    )
    signature_offsets = np.arange(len(lengths) + 1) * SIGNATURE_WORDS
    return (
        sizes.select(["set_id", "size"])
        .filter(meets_threshold)
        .append_column("ranks", to_list_array(ranks, lengths_to_offsets(lengths)))
        .append_column(
            "signature", to_list_array(signatures.ravel(), signature_offsets)
        )
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)

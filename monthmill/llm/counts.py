"""Sharded event counts for a corpus, and per-document sums of values derived from those counts.

Counts are never pruned and the table is never broadcast, so it can exceed a single machine's
memory. To score documents, each block requests its *distinct* event keys from the shards, which
return one value per key. An event is shuffled once per block regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from monthmill.llm.arrays import (
    from_binary_array,
    row_sums,
    run_offsets,
    to_binary_array,
    to_struct_array,
)
from monthmill.llm.documents import expand_counts, text_bytes, total_text_bytes
from monthmill.llm.texts import ROW_OVERHEAD_BYTES, rebatch_by_text_size, text_slices

# Texts are counted and scored in blocks, and each block is processed in chunks.
_BLOCK_BYTES = 16 * 2**20
_CHUNK_BYTES = 2 * 2**20

# Duplicates of a row are pre-aggregated before partitioning if their total size exceeds this.
_CROWD_BYTES = 64 * 2**20

# Bytes of training text per shard, which bounds the number of distinct events in a shard.
_SHARD_BYTES = 32 * 2**20
_MAX_SHARDS = 2**16

# Each shard replica serves this many blocks per shard, so it gets this many blocks' worth of keys.
_BLOCKS_PER_SHARD = 4


class EventSpec(NamedTuple):
    """How to extract and shard one kind of event.

    Attributes:
        extract: Returns the events in the texts as unsigned 64-bit keys, with per-text offsets.
        route: Hashes keys. Keys with the same hash go to the same shard.
    """

    extract: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]
    route: Callable[[np.ndarray], np.ndarray]


class KeyCounts(NamedTuple):
    """Sorted, distinct ``keys`` and their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray | None = None) -> KeyCounts:
        """Sum ``counts`` (1 each by default) by key. The keys need not be sorted."""
        if counts is None:
            keys = np.sort(keys)
            offsets = run_offsets(keys)
            return cls(keys[offsets[:-1]], np.diff(offsets))
        order = np.argsort(keys, kind="stable")
        offsets = run_offsets(keys[order])
        return cls(keys[order[offsets[:-1]]], row_sums(counts[order], offsets))

    @classmethod
    def merged(cls, partials: Iterable[KeyCounts]) -> KeyCounts:
        """Merge any number of partial counts, using memory proportional to the result."""
        pending = [cls(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for partial in partials:
            pending.append(partial)
            if sum(len(keys) for keys, _ in pending) > 4 * len(pending[0].keys):
                pending = [cls.of(*map(np.concatenate, zip(*pending, strict=True)))]
        return cls.of(*map(np.concatenate, zip(*pending, strict=True)))

    @classmethod
    def stored_in(cls, rows: pa.Table | pa.RecordBatch) -> KeyCounts:
        """Deserialize the ``keys`` and ``counts`` columns and sum the counts by key."""
        return cls.of(
            from_binary_array(rows["keys"], np.uint64),
            from_binary_array(rows["counts"], np.int64),
        )


# Computes a value for each requested key from the counts of the shard that owns those keys.
type Valuation = Callable[[KeyCounts, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CountTable:
    """Event counts per ``kind`` and ``shard``: ``keys``, ``counts``, ``n_keys`` and ``total``."""

    kinds: Mapping[str, EventSpec]
    shards: DataFrame
    n_shards: int


def count_events(docs: DataFrame, event_specs: Mapping[str, EventSpec]) -> CountTable:
    """Count events in the full ``text`` of every document. Materialize the shards before use."""
    n_shards = min(total_text_bytes(docs) // _SHARD_BYTES + 1, _MAX_SHARDS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            yield from _count_by_shard(block["text"], event_specs, n_shards)

    def merge_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = KeyCounts.merged(map(KeyCounts.stored_in, batches))
        shard = {
            "kind": [key[0]],
            "shard": [key[1]],
            "keys": [keys.tobytes()],
            "counts": [counts.tobytes()],
            "n_keys": [len(keys)],
            "total": [counts.sum()],
        }
        yield pa.record_batch(shard)

    schema = "kind string, shard long, keys binary, counts binary"
    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, schema
    )
    shards = partial_counts.groupBy("kind", "shard").applyInArrow(
        merge_shard, f"{schema}, n_keys long, total long"
    )
    return CountTable(event_specs, shards, n_shards)


def _count_by_shard(
    texts: pa.ChunkedArray, event_specs: Mapping[str, EventSpec], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for kind, spec in event_specs.items():
        key_chunks = (
            spec.extract(texts[rows])[0] for rows in text_slices(texts, _CHUNK_BYTES)
        )
        keys, counts = KeyCounts.merged(map(KeyCounts.of, key_chunks))
        shard_ids = (spec.route(keys) % n_shards).astype(np.uint16)
        order = np.argsort(shard_ids, kind="stable")
        offsets = run_offsets(shard_ids[order])
        columns = {
            "kind": pa.repeat(kind, len(offsets) - 1),
            "shard": shard_ids[order[offsets[:-1]]].astype(np.int64),
            "keys": to_binary_array(keys[order], offsets),
            "counts": to_binary_array(counts[order], offsets),
        }
        yield pa.record_batch(columns)


def sum_over_events(
    docs: DataFrame, table: CountTable, value_fns: Mapping[str, Valuation]
) -> DataFrame:
    """Sum the event values of each document.

    Returns ``doc_id`` and, for each kind, a struct of ``n_events``, ``n_nonzero`` and ``total``.
    Texts are shuffled once, into blocks. Duplicate rows are scored once and then expanded again.
    """
    event_specs = table.kinds
    n_shards = table.n_shards
    texts, n_bytes = _collapse_hot_duplicates(
        docs.select("doc_id", col("text").cast("string"))
    )
    n_blocks = max(
        n_bytes // _BLOCK_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    n_replicas = n_blocks // (_BLOCKS_PER_SHARD * n_shards) + 1

    def build_requests(block: pa.Table) -> pa.Table:
        block_counts = pa.Table.from_batches(
            _count_by_shard(block["text"], event_specs, n_shards)
        )
        block_ids = pa.repeat(block["block"][0], len(block_counts))
        return block_counts.drop("counts").append_column("asker", block_ids)

    def lookup_values(key: tuple, requests: pa.Table, shard: pa.Table) -> pa.Table:
        encoded = pa.array(
            from_binary_array(requests["keys"], np.uint64)
        ).dictionary_encode()
        values = value_fns[key[0].as_py()](
            KeyCounts.stored_in(shard), encoded.dictionary.to_numpy()
        )
        ends = pc.cumulative_sum(pc.binary_length(requests["keys"])).to_numpy() // 8
        responses = to_binary_array(
            values[encoded.indices.to_numpy()], np.append(0, ends)
        )
        return requests.select(["asker", "kind", "keys"]).append_column(
            "values", responses
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        sums = {
            kind: _sum_event_values(
                block["text"], spec, responses.filter(pc.field("kind") == kind)
            )
            for kind, spec in event_specs.items()
        }
        return pa.table({"doc_id": block["doc_id"], "count": block["count"], **sums})

    partitioned = (
        texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), n_blocks).cast("int")
        )
        .repartitionById(n_blocks, "block")
        .groupBy("block", "doc_id", "text")
        .agg(F.sum("count").alias("count"))
    )
    requests = (
        partitioned.groupBy("block")
        .applyInArrow(build_requests, "kind string, shard long, keys binary, asker int")
        .withColumn("copy", col("asker") % n_replicas)
    )
    replicas = table.shards.withColumn(
        "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    responses = (
        requests.groupBy("kind", "shard", "copy")
        .cogroup(replicas.groupBy("kind", "shard", "copy"))
        .applyInArrow(
            lookup_values, "asker int, kind string, keys binary, values binary"
        )
        .repartitionById(n_blocks, "asker")
    )
    fields = [f"doc_id {texts.schema['doc_id'].dataType.simpleString()}", "count long"]
    fields += [
        f"{kind} struct<n_events long, n_nonzero long, total double>"
        for kind in event_specs
    ]
    scored = (
        partitioned.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score_block, ", ".join(fields))
    )
    return expand_counts(scored, xxhash64("doc_id", *event_specs)).drop("copy")


def _collapse_hot_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Pre-aggregate heavily duplicated rows to avoid skew.

    Returns the rows with a ``count`` column (1 unless aggregated) and their total size in bytes.
    """
    row_hash = xxhash64("doc_id", "text")
    size = text_bytes() + ROW_OVERHEAD_BYTES
    hash_counts = texts.groupBy(row_hash.alias("hash"), size.alias("size")).count()
    is_hot = (col("count") - 1) * col("size") > _CROWD_BYTES
    n_bytes, hot_hashes = hash_counts.agg(
        F.sum(when(is_hot, 1).otherwise(col("count")) * col("size")),
        collect_list(when(is_hot, col("hash"))),
    ).first()
    counted = texts.filter(~row_hash.isin(hot_hashes)).withColumn("count", lit(1))
    if hot_hashes:
        counted = counted.union(
            texts.filter(row_hash.isin(hot_hashes)).groupBy(texts.columns).count()
        )
    return counted, n_bytes or 0


def _sum_event_values(
    texts: pa.ChunkedArray, spec: EventSpec, responses: pa.Table
) -> pa.ChunkedArray:
    response_keys = pa.array(from_binary_array(responses["keys"], np.uint64))
    response_values = from_binary_array(responses["values"], np.float64)

    def sum_chunk(rows: slice) -> pa.Array:
        keys, offsets = spec.extract(texts[rows])
        values = response_values.take(pc.index_in(keys, response_keys).to_numpy())
        return to_struct_array(
            n_events=np.diff(offsets),
            n_nonzero=row_sums(values != 0, offsets, np.int64),
            total=row_sums(values, offsets),
        )

    return pa.chunked_array(map(sum_chunk, text_slices(texts, _CHUNK_BYTES)))

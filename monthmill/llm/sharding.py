"""Sample-based range partitioning into ordered shards of roughly equal byte size.

Keys are sampled in proportion to record size, and the sample quantiles become the splitters that
divide the key space into ranges. Exact range sizes are then computed, and oversized ranges are
resampled and split again. A shard spans consecutive ranges and each range is sorted by one task,
so neither a large shard nor a hot key causes task skew. Rows with enough duplicates to overflow a
range are numbered first, so that splitters can fall between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from monthmill.llm.arrays import lengths_to_offsets, run_offsets
from monthmill.llm.documents import (
    COPIES_PER_CHUNK,
    WIDE_ROW_PARQUET_OPTIONS,
    text_bytes,
    unpack_row,
)
from monthmill.session import ScratchStorage, materialize

_LEAST = np.iinfo(np.int64).min
_GREATEST = np.iinfo(np.int64).max


def record_size() -> Column:
    """Return the record size in bytes: the text's UTF-8 length (0 if null) plus 8 for the id."""
    return text_bytes() + 8


@dataclass(frozen=True)
class ShardSettings:
    """Tuning parameters for range partitioning.

    Attributes:
        ranges_per_shard: Target number of ranges per shard. The target range size is capped at
            ``max_range_bytes``. A range more than twice the target size is oversized.
        max_range_bytes: Cap on the target number of bytes sorted by one task.
        samples_per_range: Expected number of sampled keys between two splitters.
        max_passes: Maximum number of sample-and-measure passes.
        leeway: How far a boundary may move to keep records with the same key together, as a
            fraction of the shard size. Half the largest record size is used if that is greater.
        seed: Random seed for sampling.
    """

    ranges_per_shard: int = 64
    max_range_bytes: int = 128 * 2**20
    samples_per_range: int = 8
    max_passes: int = 4
    leeway: float = 0.05
    seed: int = 0


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Assign each record a zero-based ``shard`` and a consecutive ``slot`` within that shard.

    Records are sorted by the integer ``key``, nulls first, with ties broken by a hash of
    ``doc_id``. The default key is a hash of the text, which randomises the corpus order and
    co-locates identical texts, unless there are enough of them to unbalance the shards.

    All rows are preserved: duplicates get consecutive slots, and a null text is sized as an empty
    one. Texts are never split, so a very long one may leave an adjacent shard empty. Empty input
    produces empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    key = xxhash64(col("text").cast("string")) if key is None else key.cast("long")
    records = docs.select(
        coalesce(key, lit(_LEAST)).alias("key"),
        # Halve the hash so that a duplicate's index can be added without overflow.
        shiftright(xxhash64("doc_id"), 1).alias("tie"),
        record_size().alias("size"),
        struct("*").alias("row"),
    )
    with ScratchStorage() as scratch:
        key_sizes, total_bytes = scratch.store_and_measure(
            _aggregate_key_sizes(records), F.sum("size")
        )
        avg_range_bytes = total_bytes / n_shards / settings.ranges_per_shard
        target_bytes = max(min(avg_range_bytes, settings.max_range_bytes), 1)
        if hot_keys := _find_hot_keys(key_sizes, target_bytes):
            records = _split_hot_keys(records, hot_keys)
            key_sizes = scratch.store(_aggregate_key_sizes(records))
        splitters, ranges = _find_ranges(key_sizes, target_bytes, settings)
    segments = _split_ranges_by_shard(
        ranges, _compute_shard_offsets(ranges, n_shards, settings.leeway)
    )

    range_window = Window.partitionBy("range").orderBy("key", "tie", "size")
    numbered = records.withColumn("range", _range_index(splitters)).withColumn(
        "number", row_number().over(range_window) - 1
    )
    assigned = numbered.join(
        broadcast(docs.sparkSession.createDataFrame(segments)), "range"
    ).filter("number >= first_number AND number < first_number + n_rows")
    return unpack_row(
        assigned, shard="shard", slot=expr("first_slot + number - first_number")
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write :func:`assign_shards` output to a new folder, partitioned by shard, and read it back."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def _aggregate_key_sizes(records: DataFrame) -> DataFrame:
    return records.groupBy("key", "tie").agg(
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        count("*").alias("n_rows"),
    )


def _find_hot_keys(key_sizes: DataFrame, target_bytes: float) -> pa.Table:
    """Collect the ``(key, tie)`` pairs whose duplicates overflow a range (at most one per range)."""
    is_hot = (col("size") > target_bytes) & (col("n_rows") > COPIES_PER_CHUNK)
    return key_sizes.filter(is_hot).select("key", "tie").toArrow()


def _split_hot_keys(records: DataFrame, hot_keys: pa.Table) -> DataFrame:
    """Assign consecutive tiebreakers to the records of each hot key.

    Rows are numbered within chunks and offset by the preceding chunks' row counts, so no single
    task has to process an entire hot key.
    """
    key_cols = ["key", "tie"]
    chunk_cols = ["key", "tie", "run"]
    hot_keys_df = broadcast(records.sparkSession.createDataFrame(hot_keys))
    hot_rows = records.join(hot_keys_df, key_cols, "semi").withColumn(
        "id", monotonically_increasing_id()
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    index_in_chunk = (
        row_number().over(Window.partitionBy(*chunk_cols).orderBy("id")) - 1
    )
    with ScratchStorage() as scratch:
        hot_rows = scratch.store(hot_rows, WIDE_ROW_PARQUET_OPTIONS).withColumn(
            "run", expr(f"id div {COPIES_PER_CHUNK}")
        )
        chunk_offsets = hot_rows.groupBy(*chunk_cols).agg(
            F.sum(count("*")).over(preceding_window).alias("before")
        )
        tiebreaker = col("tie") + zeroifnull("before") + index_in_chunk
        numbered = hot_rows.join(chunk_offsets, chunk_cols).select(
            "key", tiebreaker.alias("tie"), "size", "row"
        )
        return records.join(hot_keys_df, key_cols, "anti").unionByName(
            materialize(numbered)
        )


def _find_ranges(
    key_sizes: DataFrame, target_bytes: float, settings: ShardSettings
) -> tuple[np.ndarray, pa.Table]:
    """Return the splitters and statistics for each non-empty range between them.

    The key space starts as a single oversized range, so the first pass samples from all records.
    """
    bytes_per_sample = target_bytes / settings.samples_per_range
    splitters = _encode_sort_keys([], [])
    oversized = key_sizes
    for attempt in range(settings.max_passes):
        uniform_draw = (
            xxhash64(lit(settings.seed), lit(attempt), "key", "tie") / 2.0**64 + 0.5
        )
        sample = oversized.filter(
            uniform_draw * bytes_per_sample < col("size")
        ).toArrow()
        splitters = np.union1d(
            splitters, _compute_splitters(sample, bytes_per_sample, target_bytes)
        )

        with_range = key_sizes.withColumn("range", _range_index(splitters))
        ranges = _measure(with_range)
        is_oversized = (
            ranges["size"].to_numpy() > 2 * target_bytes + ranges["heaviest"].to_numpy()
        )
        if not is_oversized.any():
            break
        ranges_to_split = key_sizes.sparkSession.createDataFrame(
            ranges.filter(is_oversized)
        )
        oversized = with_range.join(broadcast(ranges_to_split), "range", "semi")
    return splitters, ranges


def _compute_splitters(
    sample: pa.Table, bytes_per_sample: float, target_bytes: float
) -> np.ndarray:
    """Choose a splitter every ``target_bytes`` (estimated), plus one at each end of its key."""
    sample = sample.sort_by([("key", "ascending"), ("tie", "ascending")])
    range_ids = (
        np.cumsum(np.maximum(sample["size"].to_numpy(), bytes_per_sample))
        // target_bytes
    )
    boundary_rows = sample.take(run_offsets(range_ids)[:-1])
    keys = boundary_rows["key"].to_numpy()
    tiebreakers = (
        np.full_like(keys, _LEAST),
        boundary_rows["tie"].to_numpy(),
        np.full_like(keys, _GREATEST),
    )
    return _encode_sort_keys(
        np.tile(keys, len(tiebreakers)), np.concatenate(tiebreakers)
    )


def _encode_sort_keys(keys: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving byte strings."""
    pairs = np.stack(
        [np.asarray(keys, np.int64), np.asarray(tiebreakers, np.int64)], axis=1
    )
    return (pairs ^ _LEAST).astype(">i8").view("S16").ravel()


def _range_index(splitters: np.ndarray) -> Column:
    @arrow_udf("long")
    def lookup_range(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(splitters, _encode_sort_keys(keys, tiebreakers), "right")
        )

    return lookup_range("key", "tie")


def _measure(located: DataFrame) -> pa.Table:
    range_stats = located.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.sum("n_rows").alias("n_rows"),
        F.max("size").alias("heaviest"),
        F.max("largest").alias("largest"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    )
    return range_stats.toArrow().sort_by("range")


def _compute_shard_offsets(
    ranges: pa.Table, n_shards: int, tolerance: float
) -> np.ndarray:
    """Return the global row offset at which each shard starts.

    A shard starts at the key boundary nearest its target byte offset. If that is too far away,
    it starts within one key's records, as close to the target as their sizes allow.
    """
    byte_offsets = lengths_to_offsets(ranges["size"].to_numpy())
    row_offsets = lengths_to_offsets(ranges["n_rows"].to_numpy())
    bytes_per_shard = byte_offsets[-1] / n_shards
    target_offsets = np.arange(n_shards) * bytes_per_shard

    is_key_boundary = np.ones(len(byte_offsets), bool)
    is_key_boundary[1:-1] = (
        ranges["first_key"].to_numpy()[1:] != ranges["last_key"].to_numpy()[:-1]
    )
    boundaries = np.flatnonzero(is_key_boundary)
    nearest = boundaries[
        np.rint(
            np.interp(target_offsets, byte_offsets[boundaries], range(len(boundaries)))
        ).astype(int)
    ]
    max_shift = max(
        tolerance * bytes_per_shard, ranges["largest"].to_numpy().max(initial=0) / 2
    )
    interpolated = np.rint(np.interp(target_offsets, byte_offsets, row_offsets)).astype(
        np.int64
    )
    shard_offsets = np.where(
        abs(byte_offsets[nearest] - target_offsets) <= max_shift,
        row_offsets[nearest],
        interpolated,
    )
    return np.maximum.accumulate(shard_offsets)


def _split_ranges_by_shard(ranges: pa.Table, shard_offsets: np.ndarray) -> pa.Table:
    """Split ranges at shard boundaries, giving at most one segment per (range, shard) pair."""
    row_offsets = lengths_to_offsets(ranges["n_rows"].to_numpy())
    boundaries = np.union1d(row_offsets, shard_offsets)
    starts = boundaries[:-1]
    range_indices = np.searchsorted(row_offsets, starts, "right") - 1
    shards = np.searchsorted(shard_offsets, starts, "right") - 1
    return pa.table(
        {
            "range": ranges["range"].to_numpy()[range_indices],
            "first_number": starts - row_offsets[range_indices],
            "n_rows": np.diff(boundaries),
            "shard": shards.astype(np.int32),
            "first_slot": starts - shard_offsets[shards],
        }
    )

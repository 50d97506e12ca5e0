"""Mix sources to target weights using a low-discrepancy schedule.

Each source is a stream of documents, reshuffled every epoch and split into blocks with a fixed
word count. The schedule maps the van der Corput sequence through the sources' cumulative weights,
so the target proportions hold over every contiguous range of the mix as well as overall. A
source's n-th slot in the schedule is joined to its n-th block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from monthmill.llm.arrays import lengths_to_offsets
from monthmill.llm.documents import (
    document_key,
    expand_counts,
    join_decisions,
    unpack_row,
)
from monthmill.llm.texts import count_words
from monthmill.session import materialize

type Source = str | None
type Weights = Mapping[Source, float]

# Targets are computed on the driver and broadcast, which limits the number of sources.
MAX_SOURCES = 1_000_000

# Running totals are computed in buckets of about this many documents, regardless of source size.
_ROWS_PER_BUCKET = 50_000
_MIN_BUCKETS = 256


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Sizes and offsets are measured in words.

    Attributes:
        documents: One row per input row: ``doc_id``, ``source``, ``size``, the source's
            ``source_size`` and ``target``, the number of words sampled (``taken``), the first
            block containing any of them (``first_position``), and the row's ``key``.
        spans: The contents of the mix. Block ``position`` contains, at word offset ``place``,
            ``n_words`` words starting at ``first_word`` of document ``doc_id``, from the given
            ``source`` and ``epoch``.
    """

    documents: DataFrame
    spans: DataFrame


def allocate_budget(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            total * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count from ``doc_id``, ``source``, ``text``.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the list of
    all sources, sorted by code point with null last. Null is treated as a separate source, and
    sources without a weight are not sampled. Each source contributes exactly its target, rounded
    to a word, so only its last block can be short and at most one of its documents is truncated.
    Long texts span multiple blocks.

    Null and empty texts have size 0 and are never sampled. Duplicate rows and null ids count as
    separate documents and are shuffled independently. Other columns are ignored. The plan is
    deterministic given the rows and ``seed``, and empty input produces an empty plan.
    """
    spark = docs.sparkSession
    row_sizes = materialize(_compute_row_sizes(docs))
    totals = (
        row_sizes.groupBy("key.source")
        .agg(F.sum("size"), count("*"))
        .head(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources; group them first")

    totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = {source: size for source, size, _ in totals}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_budget(
        sizes, weights, Fraction(budget) * sum(sizes.values()), max_epochs
    )
    quotas = np.array([round(target) for target in targets.values()], np.int64)
    columns = {
        "source": pa.array(sizes, pa.string()),
        "source_no": np.arange(len(sizes)),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "source_rows": pa.array([n_rows for _, _, n_rows in totals], pa.int64()),
        "target": pa.array(map(float, targets.values()), pa.float64()),
        "quota": quotas,
    }
    sources = broadcast(spark.createDataFrame(pa.table(columns)))
    rows = row_sizes.join(sources, col("key.source").eqNullSafe(col("source")))

    slots = build_block_schedule(spark, -(-quotas // block_words))
    spans = _assign_blocks_to_slots(
        slots, _compute_stream_offsets(rows, seed), block_words
    )
    usage = spans.groupBy("row").agg(
        F.sum("n_words").alias("taken"), F.min("position").alias("first_position")
    )
    documents = rows.join(usage, "row", "left").select(
        *("key.document.doc_id", "source", "size", "source_size", "target"),
        zeroifnull("taken").alias("taken"),
        *("first_position", "key"),
    )
    return MixPlan(documents, spans.drop("row"))


def _row_key() -> Column:
    source = col("source").cast("string")
    return struct(document_key().alias("document"), source.alias("source"))


def _compute_row_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``size``, duplicate index (``copy``) and unique id (``row``)."""
    row_sizes = docs.select(_row_key().alias("key"), count_words("text").alias("size"))
    numbered = expand_counts(row_sizes.groupBy("key", "size").count(), "key")
    return numbered.withColumn("row", monotonically_increasing_id())


def _compute_stream_offsets(rows: DataFrame, seed: int) -> DataFrame:
    """Compute each document's ``start`` and ``end`` offsets in its source stream, per ``epoch``.

    The running total is computed at two levels, within buckets and over bucket subtotals, so no
    task has to sort an entire source.
    """
    n_buckets = expr(f"greatest(source_rows div {_ROWS_PER_BUCKET}, {_MIN_BUCKETS})")
    shuffled = (
        rows.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("(quota - 1) div source_size")))
        )
        .withColumn("turn", xxhash64(lit(seed), "epoch", "key", "copy"))
        .withColumn("stretch", pmod("turn", n_buckets))
    )
    bucket_keys = ["source_no", "epoch", "stretch"]
    frame = (Window.unboundedPreceding, -1)
    source_window = (
        Window.partitionBy("source_no").orderBy("epoch", "stretch").rowsBetween(*frame)
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("turn", "key", "copy")
        .rowsBetween(*frame)
    )
    bucket_offsets = shuffled.groupBy(*bucket_keys).agg(
        F.sum(F.sum("size")).over(source_window).alias("before")
    )
    start = zeroifnull("before") + zeroifnull(F.sum("size").over(bucket_window))
    return (
        shuffled.join(bucket_offsets, bucket_keys)
        .withColumn("start", start)
        .filter("start < quota")
        .withColumn("end", least(col("start") + col("size"), "quota"))
    )


def build_block_schedule(spark: SparkSession, n_blocks: np.ndarray) -> DataFrame:
    """Map each ``position`` in the mix to a ``source_no`` and its rank in that source (``block``).

    Point ``i`` is the bit reversal of ``i``. Each source is assigned a contiguous range with one
    value per block, and points beyond the last range are skipped. Ranks are computed in closed
    form, which avoids both a shuffle and a window over a large source.
    """
    edges = lengths_to_offsets(n_blocks)
    total = int(edges[-1])
    bits = max(total - 1, 0).bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["id"].to_numpy()
            points = np.zeros_like(indices)
            for bit in range(bits):
                points |= (indices >> bit & 1) << (bits - 1 - bit)
            points = points[points < total]
            sources = np.searchsorted(edges, points, "right") - 1
            n_below_start, n_below_end = (
                _count_earlier_points_below(points, edges[sources + i], bits)
                for i in (0, 1)
            )
            positions = _count_earlier_points_below(points, total, bits)
            yield pa.record_batch(
                {
                    "position": positions,
                    "source_no": sources,
                    "block": n_below_end - n_below_start,
                }
            )

    indices = spark.range(0, 2**bits, 1, max(1, 2**bits // 2**20))
    return indices.mapInArrow(assign_slots, "position long, source_no long, block long")


def _count_earlier_points_below(
    points: np.ndarray, limits: np.ndarray | int, bits: int
) -> np.ndarray:
    """For each point, count the earlier points in the sequence that are below its limit.

    Each set bit of a point corresponds to a run of earlier points: the values that share its lower
    bits and have a zero in that bit. These values are evenly spaced.
    """
    counts = np.zeros_like(points)
    for bit in range(bits):
        first, stride = points % 2**bit, 2 ** (bit + 1)
        counts += (points >> bit & 1) * -((first - limits) // stride)
    return counts


def _assign_blocks_to_slots(
    slots: DataFrame, doc_offsets: DataFrame, block_words: int
) -> DataFrame:
    """Split the source streams into blocks and join each block to the slot with the same rank."""
    block_range = expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    spans = doc_offsets.withColumn("block", explode(block_range))
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_end = least("end", block_start + block_words)
    return spans.join(slots, ["source_no", "block"]).select(
        "position",
        (span_start - block_start).alias("place"),
        *("source", "epoch", "key.document.doc_id"),
        (span_start - col("start")).alias("first_word"),
        (span_end - span_start).alias("n_words"),
        "row",
    )


def repeat_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as whole documents, emitting each row of ``docs`` once per time it is sampled.

    A source's truncated document counts if at least half of it is sampled. Rows with the same id,
    text and source are all represented by the minimum row, so every column must be orderable.
    """
    n_copies = F.sum(expr("(2 * taken + size) div (2 * size)")).alias("times")
    per_key = (
        plan.documents.filter("size > 0")
        .groupBy("key")
        .agg(n_copies, count("*").alias("n"))
    )
    sampled_keys = materialize(per_key.filter("times > 0"))
    unique_docs = join_decisions(
        docs, sampled_keys.filter("n = 1"), _row_key(), "inner"
    )
    rows = unique_docs.select("row", explode(sequence(lit(1), "times")))
    if not (duplicate_keys := sampled_keys.filter("n > 1")).isEmpty():
        duplicates = join_decisions(docs, duplicate_keys, _row_key(), "inner")
        deduped = duplicates.groupBy("key", col("times").alias("count")).agg(
            F.min("row").alias("row")
        )
        rows = rows.union(expand_counts(deduped, "key").select("row", "copy"))
    return unpack_row(rows)

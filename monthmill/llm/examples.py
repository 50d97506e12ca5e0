"""Bounded, deterministic sampling of labelled texts, with sparse features computed on executors."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, when, xxhash64

from monthmill.llm.arrays import row_sums, run_offsets, to_binary_array, to_struct_array
from monthmill.llm.documents import text_bytes
from monthmill.llm.texts import map_texts
from monthmill.operators.rows import union_by_name
from monthmill.session import ScratchStorage


class SparseRows(NamedTuple):
    """A CSR matrix, one row per text. ``offsets`` delimit each row's ``buckets`` and ``values``."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def count(cls, row_idx: np.ndarray, buckets: np.ndarray, n_rows: int) -> SparseRows:
        """Build per-row bucket counts from one (row, bucket) pair per occurrence."""
        pairs = np.sort(row_idx << 32 | buckets)
        pair_offsets = run_offsets(pairs)
        distinct_pairs = pairs[pair_offsets[:-1]]
        offsets = np.searchsorted(distinct_pairs, np.arange(n_rows + 1) << 32)
        return cls(
            distinct_pairs & 0xFFFFFFFF,
            np.diff(pair_offsets).astype(np.float64),
            offsets,
        )

    def scaled(self, factors: np.ndarray) -> SparseRows:
        """Return a copy with each row multiplied by its factor."""
        return self._replace(
            values=self.values * np.repeat(factors, np.diff(self.offsets))
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return row_sums(weights.take(self.buckets) * self.values, self.offsets)


class Example(NamedTuple):
    """A training example: the sparse features of one text and its label in [0, 1]."""

    buckets: np.ndarray
    values: np.ndarray
    label: float


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[pa.Array], SparseRows],
    max_rows: int,
    max_bytes: int,
) -> list[Example]:
    """Sample and featurize up to ``max_rows`` labelled documents and ``max_bytes`` of total text.

    ``labels`` has ``doc_id`` and the 0/1 column ``label_col``. Sampling is stratified so that a
    minority class stays represented: each class gets up to half of both limits, taking whole texts
    in id hash order. Null ids and labels are ignored. Ids are deduplicated using the mean label
    and the minimum text.
    """
    doc_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumns({"positive": col("label") >= 0.5, "turn": xxhash64("doc_id")})
    )
    sampled_labels = union_by_name(
        doc_labels.filter(col("positive") == positive)
        .orderBy("turn", "doc_id")
        .limit(max_rows // 2)
        for positive in (False, True)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = (
        labelled.filter(text_bytes() <= max_bytes // 2)
        .groupBy("doc_id", "label", "positive", "turn")
        .agg(F.min("text").cast("string").alias("text"))
        .withColumn("size", text_bytes())
    )

    def encode_features(chunk: pa.Array) -> pa.Array:
        features = featurize(chunk)
        return to_struct_array(
            buckets=to_binary_array(
                features.buckets.astype(np.int32), features.offsets
            ),
            values=to_binary_array(
                features.values.astype(np.float32), features.offsets
            ),
        )

    with ScratchStorage() as scratch:
        texts = scratch.store(texts)
        encoded = map_texts(
            encode_features, "buckets binary, values binary", "text"
        ).alias("features")
        sample = scratch.store(
            _limit_to_byte_budget(texts, max_bytes // 2).select(
                "turn", "label", encoded
            )
        )
        examples = {
            id_hash: Example(
                np.frombuffer(buckets, np.int32), np.frombuffer(values, "f4"), target
            )
            for id_hash, target, (buckets, values) in sample.toLocalIterator(
                prefetchPartitions=True
            )
        }
    return [examples[id_hash] for id_hash in sorted(examples)]


def _limit_to_byte_budget(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep each class's texts, in id hash order, up to a cumulative size of ``max_bytes``."""
    bytes_by_class, cutoffs = Counter(), {}
    for id_hash, positive, size in sorted(
        sample.select("turn", "positive", "size").collect()
    ):
        bytes_by_class[positive] += size
        if bytes_by_class[positive] <= max_bytes:
            cutoffs[positive] = id_hash
    cutoff = when(col("positive"), cutoffs.get(True)).otherwise(cutoffs.get(False))
    return sample.filter(col("turn") <= cutoff)


def iter_shuffled_epochs(
    examples: list[Example], n_steps: int, seed: int
) -> Iterator[Example]:
    """Yield examples in full, reshuffled epochs until at least ``n_steps`` have been yielded."""
    rng = np.random.default_rng(seed)
    for _ in range(0, n_steps if examples else 0, len(examples) or 1):
        for i in rng.permutation(len(examples)):
            yield examples[i]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)

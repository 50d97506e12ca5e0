"""Approximate nearest neighbour search by cosine similarity, using randomly rotated one-bit codes.

Implements the estimator from Gao and Long, "RaBitQ" (2024). Each unit vector's residual from the
centroid is randomly rotated and quantised to sign bits, plus a few scalars that make the inner
product estimate unbiased and bound its error. The exact cosine is computed only for vectors whose
upper bound reaches the best scores found, so there is no candidate count to tune.

Query blocks are cogrouped with code blocks in tiles of bounded size. Neither side is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from monthmill.llm.arrays import (
    ragged_indices,
    from_binary_array,
    run_offsets,
    to_binary_array,
    to_struct_array,
)
from monthmill.session import ScratchStorage, materialize, materialize_and_aggregate

# Batch sizes within a tile: queries per estimation batch, and vector components per rerank batch.
_QUERY_BATCH_SIZE = 128
_RERANK_VALUES = 2**21

# Top estimates to rerank first, per requested neighbour, to set the pruning threshold for the rest.
_INITIAL_CANDIDATES_PER_NEIGHBOUR = 4

# Estimates are computed in single precision, so their bounds are widened by this tolerance.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantiser:
    """The unit vectors' centroid (``centre``) and a random ``rotation`` with one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, least_bits: int, seed: int) -> Quantiser:
        """Fit a quantiser, zero-padding to a multiple of 64 bits. More bits tighten the bounds."""
        n_bits = -(-max(sample.shape[1], least_bits) // 64) * 64
        gaussian = np.random.default_rng(seed).normal(size=(n_bits, sample.shape[1]))
        centroid = _l2_normalise(sample).sum(axis=0) / max(len(sample), 1)
        return cls(centroid, np.linalg.qr(gaussian).Q.T)

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each vector as packed ``signs`` plus the estimator's scalar terms.

        If ``q`` is a unit query's residual from the centroid, the cosine is about ``scale * (signs
        . rotated q) + shift + centre . query``, with a standard error of at most ``spread * |q|``.
        """
        residuals = _l2_normalise(vectors) - self.centre
        rotated = residuals @ self.rotation
        n_bits = self.rotation.shape[1]
        squared_norms = np.einsum("ij,ij->i", residuals, residuals)
        scale = squared_norms / np.maximum(
            abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        spread = np.sqrt(
            np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1)
        )
        return to_struct_array(
            signs=to_binary_array(
                np.packbits(rotated > 0), np.arange(len(vectors) + 1) * n_bits // 8
            ),
            scale=scale.astype(np.float32),
            shift=(residuals @ self.centre).astype(np.float32),
            spread=spread.astype(np.float32),
        )


@dataclass(frozen=True)
class CodeIndex:
    """An index of ``n_rows`` materialised ``codes``, each with its ``vec_id`` and ``embedding``."""

    quantiser: Quantiser
    codes: DataFrame
    n_rows: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of valid rows; other columns are ignored.

    Drops null ids and vectors that are null, empty, all zero, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the minimum valid vector.
    """
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    valid = vectors.filter(col("vec_id").isNotNull() & has_no_nulls)
    valid = valid.filter((max_abs > 0) & (max_abs < float("inf")))
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_code_index(
    vectors: DataFrame, least_bits: int = 256, sample_rows: int = 4096, seed: int = 0
) -> CodeIndex:
    """Index all valid vectors with the most common dimension, preferring the larger on a tie.

    Only the centroid is fitted on a sample: the ``sample_rows`` vectors with the lowest id hashes.
    """
    with ScratchStorage() as scratch:
        valid = scratch.store(filter_valid_vectors(vectors))
        lengths = valid.groupBy(size("embedding").alias("length")).count()
        dimensions, n_rows = lengths.orderBy(desc("count"), desc("length")).first() or (
            1,
            0,
        )
        valid = valid.filter(size("embedding") == dimensions)
        sample = valid.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
        quantiser = Quantiser.fit(
            _to_scaled_matrix(sample["embedding"], dimensions), least_bits, seed
        )

        @arrow_udf("signs binary, scale float, shift float, spread float")
        def encode(embeddings: pa.Array) -> pa.Array:
            return quantiser.encode(_to_scaled_matrix(embeddings, dimensions))

        encoded = valid.withColumn("code", encode("embedding"))
        return CodeIndex(
            quantiser, materialize(encoded.select(*valid.columns, "code.*")), n_rows
        )


def find_nearest_neighbours(
    index: CodeIndex,
    queries: DataFrame,
    k: int = 5,
    sigmas: float = 2.5,
    tile_bits: int = 2**22,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact cosine in double precision, and ties go to the smaller id. A vector with
    the same id as the query is excluded. Queries that are invalid or do not match the index's
    dimension produce no rows, and an empty index or query table gives an empty result.

    A vector is reranked if its estimate is within ``sigmas`` standard errors of the best scores.
    Each query or index block corresponds to about ``tile_bits`` bits of codes.
    """
    quantiser = index.quantiser
    dimensions, n_bits = quantiser.rotation.shape
    queries = filter_valid_vectors(queries).filter(size("embedding") == dimensions)
    queries, n_queries = materialize_and_aggregate(queries, count("*"))
    n_query_blocks, n_code_blocks = (
        n * n_bits // tile_bits + 1 for n in (n_queries, index.n_rows)
    )

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        block_id = pmod(xxhash64("vec_id"), n_blocks).cast("int")
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
        return df.withColumn(block_col, block_id).withColumn(replica_col, replica_id)

    def search(tile_queries: pa.Table, codes: pa.Table) -> pa.Table:
        return _Tile(codes, quantiser, k).search(tile_queries, sigmas)

    query_type, id_type = (
        df.schema["vec_id"].dataType for df in (queries, index.codes)
    )
    schema = f"query_id {query_type.simpleString()}, vec_id {id_type.simpleString()}, score double"
    candidates = (
        assign_tiles(queries, "row", n_query_blocks, "column", n_code_blocks)
        .groupBy("row", "column")
        .cogroup(
            assign_tiles(
                index.codes, "column", n_code_blocks, "row", n_query_blocks
            ).groupBy("row", "column")
        )
        .applyInArrow(search, schema)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Tile:
    """A block of codes sorted by id, with the full vectors used for reranking."""

    def __init__(self, codes: pa.Table, quantiser: Quantiser, k: int) -> None:
        self.quantiser, self.k = quantiser, k
        codes = codes.sort_by("vec_id")
        vectors = _to_scaled_matrix(codes["embedding"], len(quantiser.centre))

        # Duplicate vectors tie, so keep only the first k, plus one in case of a self-match.
        vector_keys = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
        order = np.argsort(vector_keys, kind="stable")
        candidates = np.sort(
            order[ragged_indices(np.diff(run_offsets(vector_keys[order])))[1] <= k]
        )
        self.codes = codes.take(candidates)
        self.vectors = vectors[candidates]
        self.norms = np.linalg.norm(self.vectors, axis=1)

    def search(self, queries: pa.Table, sigmas: float) -> pa.Table:
        """Return each query's ``k`` nearest neighbours in this block."""
        ids = self.codes["vec_id"].combine_chunks()
        vectors = _to_scaled_matrix(queries["embedding"], len(self.quantiser.centre))
        self_idx = pc.index_in(queries["vec_id"], ids).fill_null(-1).to_numpy()
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start, estimates, errors in self._estimates(vectors):
            batch = slice(start, start + len(estimates))
            bounds = estimates + sigmas * errors
            query_idx, vec_idx, scores = self._rerank(
                vectors[batch], self_idx[batch], estimates, bounds
            )
            results.append((start + query_idx, vec_idx, scores))
        query_idx, vec_idx, scores = map(np.concatenate, zip(*results, strict=True))
        return pa.table(
            {
                "query_id": queries["vec_id"].take(query_idx),
                "vec_id": ids.take(vec_idx),
                "score": scores,
            }
        )

    def _estimates(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the start offset, estimated cosines and standard errors for each query batch."""
        centroid = self.quantiser.centre
        rotation = self.quantiser.rotation
        scale, shift, spread = (
            self.codes[n].to_numpy() for n in ("scale", "shift", "spread")
        )
        bits = np.unpackbits(from_binary_array(self.codes["signs"], np.uint8))
        scaled = np.where(
            bits.reshape(-1, rotation.shape[1]), scale[:, None], -scale[:, None]
        )
        for start in range(0, len(queries) if len(scaled) else 0, _QUERY_BATCH_SIZE):
            normalised = _l2_normalise(queries[start : start + _QUERY_BATCH_SIZE])
            rotated = ((normalised - centroid) @ rotation).astype(np.float32)
            estimates = (
                rotated @ scaled.T
                + shift
                + (normalised @ centroid).astype(np.float32)[:, None]
            )
            yield start, estimates, np.outer(np.linalg.norm(rotated, axis=1), spread)

    def _rerank(
        self,
        queries: np.ndarray,
        self_idx: np.ndarray,
        estimates: np.ndarray,
        bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector indices and exact cosines of each query's top ``k``.

        The exact cosines of the top estimates set a threshold that other vectors' upper bounds
        must reach. It is the ``(k + 1)``-th best score, since one may be a self-match.
        """
        n_initial = min(_INITIAL_CANDIDATES_PER_NEIGHBOUR * self.k, estimates.shape[1])
        top_vec_idx = np.argpartition(estimates, -n_initial, axis=1)[
            :, -n_initial:
        ].ravel()
        top_query_idx = np.repeat(np.arange(len(queries)), n_initial)
        top_scores = np.sort(
            self._cosines(queries, top_query_idx, top_vec_idx).reshape(-1, n_initial)
        )
        thresholds = top_scores[:, max(n_initial - self.k - 1, 0)]

        is_candidate = (
            bounds >= (thresholds - _ROUNDING_TOLERANCE).astype(np.float32)[:, None]
        )
        is_candidate[top_query_idx, top_vec_idx] = True
        is_candidate[self_idx >= 0, self_idx[self_idx >= 0]] = False
        query_idx, vec_idx = np.nonzero(is_candidate)
        scores = self._cosines(queries, query_idx, vec_idx)
        order = np.lexsort((vec_idx, -scores, query_idx))
        top_k = order[ragged_indices(np.diff(run_offsets(query_idx)))[1] < self.k]
        return query_idx[top_k], vec_idx[top_k], scores[top_k]

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
    ) -> np.ndarray:
        """Compute cosines pair by pair, so identical vectors get identical scores in any tile."""
        products = np.empty(len(query_idx))
        step = _RERANK_VALUES // queries.shape[1] + 1
        for batch in (
            slice(start, start + step) for start in range(0, len(query_idx), step)
        ):
            products[batch] = (
                queries[query_idx[batch]] * self.vectors[vec_idx[batch]]
            ).sum(axis=1)
        return products / (
            np.linalg.norm(queries, axis=1)[query_idx] * self.norms[vec_idx]
        )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squares cannot overflow."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    return np.ldexp(values, -np.frexp(abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

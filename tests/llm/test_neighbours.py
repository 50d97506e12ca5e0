"""Tests comparing nearest-neighbour search on binary-quantised vectors with exact search."""

import numpy as np
import pyarrow as pa
import pytest

from monthmill.jobs.definitions import read_job_sql
from monthmill.llm import queries
from monthmill.llm.neighbours import (
    Quantiser,
    _Tile,
    build_code_index,
    find_nearest_neighbours,
)
from tests.llm.corpus import query_duckdb, with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_nearest_embeddings_report_has_high_recall_and_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = read_job_sql(queries.find_nearest_embeddings, "exact_nearest_embeddings")
    exact_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in query_duckdb(data_dir, sql)
    }
    neighbours = queries.find_nearest_embeddings(spark, data_dir).collect()
    true_positives = [
        row for row in neighbours if (row.query_id, row.vec_id) in exact_scores
    ]
    assert len(neighbours) == len(exact_scores) and len(true_positives) >= 0.97 * len(
        exact_scores
    )
    assert all(
        abs(row.score - exact_scores[row.query_id, row.vec_id]) < 1e-12
        for row in true_positives
    )


def test_estimates_are_unbiased_and_error_bounds_prune_most_candidates(monkeypatch):
    vectors = np.random.default_rng(1).normal(0.3, 1, (4000, 48))
    quantiser = Quantiser.fit(vectors[:500], least_bits=256, seed=0)
    table = pa.table({"vec_id": np.arange(4000), "embedding": vectors.tolist()})
    codes = pa.Table.from_struct_array(quantiser.encode(vectors))
    encoded_table = pa.table(
        table.columns + codes.columns, table.column_names + codes.column_names
    )
    tile = _Tile(encoded_table, quantiser, 5)

    [(_, estimates, std_errors)] = tile._estimates(vectors[:100])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    z_scores = (estimates - unit_vectors[:100] @ unit_vectors.T) / std_errors
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.1

    rerank_counts = []
    original_cosines = tile._cosines
    monkeypatch.setattr(
        tile,
        "_cosines",
        lambda *args: rerank_counts.append(len(args[1])) or original_cosines(*args),
    )
    tile.search(table[:100], sigmas=2.5)
    assert sum(rerank_counts) < 0.05 * 100 * 4000


def test_duplicate_vectors_break_ties_by_lowest_id_across_tiles(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 20))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    neighbours_df = find_nearest_neighbours(
        build_code_index(vectors_df), vectors_df, k=3, sigmas=6, tile_bits=256 * 250
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (unit_vectors[:, None] * unit_vectors).sum(axis=2) - 3 * np.eye(600)
    expected = np.argsort(-cosines, axis=1, kind="stable")[:, :3]
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == list(
        expected.ravel()
    )


def test_invalid_vectors_are_excluded(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, -1e-300]),
        (3, [3e300, 4e300]),
        (3, [3e300, 4e300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [-inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    vectors_df = with_conflicting_columns(vectors_df)
    assert sorted(
        find_nearest_neighbours(build_code_index(vectors_df), vectors_df).collect()
    ) == [
        (1, 1, 3, pytest.approx(0.6)),
        (1, 2, 2, 0),
        (2, 1, 1, 0),
        (2, 2, 3, pytest.approx(-0.8)),
        (3, 1, 1, pytest.approx(0.6)),
        (3, 2, 2, pytest.approx(-0.8)),
    ]


def test_empty_inputs_or_single_vector_return_no_neighbours(spark):
    single_df = make_vectors_df(spark, [(1, [2.0])])
    empty_df = make_vectors_df(spark, [])
    for indexed_df, query_df in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ):
        assert (
            find_nearest_neighbours(build_code_index(indexed_df), query_df).collect()
            == []
        )

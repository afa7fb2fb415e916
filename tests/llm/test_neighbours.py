"""Tests for nearest-neighbour search, checked against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from martwright.llm import neighbours
from martwright.llm.cross_polytope import CrossPolytopes, hadamard_transform
from martwright.llm.neighbours import find_neighbours
from tests.comparison import assert_same_rows

COLUMNS = "vec_id LONG, embedding ARRAY<FLOAT>"


def compute_recall(results: list, ids: np.ndarray, matrix: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that scores are exact and that every query has k results in rank order."""
    index_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    by_query = defaultdict(list)
    hits = 0
    for row in sorted(results):
        by_query[row.query_id].append(row)
    assert sorted(by_query) == sorted(ids[ids % 20 == 0])
    for query_id, rows in by_query.items():
        scores = (matrix.astype(float) * matrix[index_by_id[query_id]]).sum(axis=1)
        scores[index_by_id[query_id]] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[index_by_id[row.vec_id]] for row in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(ids[np.lexsort((ids, -scores))[:k]])
        )
    return hits / (k * len(by_query))


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_multiprobe_expands_from_primary_bucket_to_all_buckets():
    lsh = CrossPolytopes.of(dimensions=6, tables=3, buckets=50, seed=0)
    vectors = np.random.default_rng(1).normal(size=(20, 6))
    single, multi, exhaustive = (
        lsh.nearest_buckets(vectors, probes) for probes in (1, 5, lsh.buckets)
    )
    assert lsh.buckets == 64
    assert all(
        set(a) < set(b) < set(c) == set(range(3 * 64))
        for a, b, c in zip(single, multi, exhaustive)
    )
    assert (lsh.nearest_buckets(vectors * 1e30) == single).all()


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["unequal lengths", "a third alike"]
)
def test_meets_recall_target_on_held_out_queries(table, monkeypatch, crowded):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 200)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 12)) * (
        1 if crowded else rng.lognormal(sigma=0.5, size=(3000, 1))
    )
    if crowded:
        matrix[::3] = matrix[0]
        matrix[::6] += rng.normal(scale=0.01, size=(500, 12))
    matrix = matrix.astype(np.float32)
    vectors_df = table(COLUMNS, list(enumerate(matrix.tolist())))
    result_df = find_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        k=10,
        tables=6,
        tuning_queries=40,
    )
    assert compute_recall(result_df.collect(), np.arange(3000), matrix, k=10) >= 0.9


def test_excludes_invalid_vectors_and_fully_ranks_small_table(table):
    valid = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2]),
        (3, [-1, 0]),
        (-20, [0, -1]),
    ]
    invalid = [
        (20, None),
        (40, []),
        (5, [0, -0.0]),
        (6, [1, None]),
        (7, [np.nan, 1]),
        (8, [np.inf, 1]),
        (None, [9]),
    ]
    vectors_df = table(COLUMNS, valid + invalid).selectExpr(
        "*", "1 AS score", "2 AS bucket", "3 AS rank"
    )
    assert_same_rows(
        find_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0")),
        [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, -20, 0.0), (0, 4, 3, -1.0)]
        + [(-20, 1, 0, 0.0), (-20, 2, 2, 0.0), (-20, 3, 3, 0.0), (-20, 4, 1, -5.0)],
    )


def test_outlier_query_probes_until_k_neighbours_are_found(table):
    cluster = np.random.default_rng(3).normal(loc=5, scale=0.01, size=(200, 4)).tolist()
    queries_df = table(COLUMNS, [*enumerate(cluster), (999, [-1, -1, -1, -1])])
    result_df = find_neighbours(
        table(COLUMNS, list(enumerate(cluster))), queries_df, k=3
    )
    assert_same_rows(
        result_df.groupBy("query_id").count(),
        [(query_id, 3) for query_id in [*range(200), 999]],
    )


def test_empty_input_returns_no_rows(table):
    result_df = find_neighbours(table(COLUMNS, []), table(COLUMNS, []))
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )

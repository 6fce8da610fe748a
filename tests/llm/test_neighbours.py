"""Test the permutation index against a brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from smeltery.llm import queries
from smeltery.llm.neighbours import InvertedFiles, PermutationIndex
from tests.llm.corpus import with_clashing_columns
from tests.rows import values


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def recall(neighbours_df, matrix, query_ids, k):
    """Return recall@k, also asserting that each query's scores and ranking are correct."""
    rows = values(neighbours_df, "query_id", "rank", "vec_id", "score")
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for start, query_id in zip(range(0, len(rows), k), query_ids, strict=True):
        query_rows = rows[start : start + k]
        scores = (matrix * matrix[query_id]).sum(axis=1)
        assert [row[3] for row in query_rows] == pytest.approx(
            scores[[row[2] for row in query_rows]], rel=1e-12
        )
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        scores[query_id] = -math.inf
        hits += len(
            {row[2] for row in query_rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(rows)


def test_inverted_files_compute_exact_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(30)[:8] for _ in range(50)])
    positions = np.full((50, 30), 8)
    positions[np.arange(50)[:, None], permutations] = np.arange(8)
    inverted_files = InvertedFiles(permutations, 30)
    for i in range(50):
        assert (
            inverted_files.footrule(permutations[i]).tolist()
            == np.abs(positions - positions[i]).sum(axis=1).tolist()
        )


@pytest.mark.parametrize(
    "shape", ["unit", "uneven lengths", "a third are copies", "a third are near copies"]
)
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "uneven lengths":
        matrix *= rng.lognormal(0, 1, (6000, 1))
    if shape == "a third are copies":
        matrix[::3] = matrix[0]
    if shape == "a third are near copies":
        matrix[::3] = matrix[0] + 0.05 * matrix[::3]
    embeddings_df = make_embeddings(spark, list(enumerate(matrix.tolist())))
    neighbours_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 100 = 0"), k=10
    )
    assert recall(neighbours_df, matrix, range(0, 6000, 100), 10) >= 0.9


def test_batched_search_returns_results_for_every_query(spark):
    matrix = np.random.default_rng(2).normal(size=(60, 4))
    embeddings_df = make_embeddings(spark, list(enumerate(matrix.tolist())))
    assert (
        recall(
            PermutationIndex.build(embeddings_df).search(
                embeddings_df, k=5, task_rows=10
            ),
            matrix,
            range(60),
            5,
        )
        == 1
    )


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0]),
    ]
    invalid_vectors = [
        [0.0, -0.0],
        None,
        [],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    embeddings_df = with_clashing_columns(
        make_embeddings(
            spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    neighbours_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 1 OR vec_id >= 10"), k=20
    )
    assert values(neighbours_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_search_without_candidates_or_queries_returns_no_rows(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(0, [1.0])])
    assert PermutationIndex.build(empty_df).search(single_row_df, k=3).collect() == []
    index = PermutationIndex.build(single_row_df)
    assert (
        index.search(empty_df, k=3).collect()
        == index.search(single_row_df, k=3).collect()
        == []
    )
    assert values(index.search(single_row_df, k=3, skip_own_id=False)) == [
        (0, 1, 0, 1.0)
    ]


def test_nearest_neighbours_query_meets_recall_target(spark, medium_dir):
    embedding_rows = values(
        queries.read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    matrix = np.array([vector for _, vector in embedding_rows])
    assert (
        recall(
            queries.nearest_neighbours(spark, medium_dir),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.9
    )

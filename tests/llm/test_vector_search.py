"""Test exact and approximate vector search against brute-force inner product search."""

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from ordermill.llm import queries
from ordermill.llm.exact_search import exact_top_k, quantize_vectors
from ordermill.llm.nearest_neighbours import (
    CollisionIndex,
    approximate_neighbours,
    collision_threshold,
)
from ordermill.llm.vector_search import Tiling
from ordermill.plain_sql import plain_sql
from tests.llm import corpora
from tests.llm.corpora import make_embeddings

SPARSE_SCHEMA = "vec_id long, entries array<struct<term: long, weight: long>>"
INVALID_VECTORS = [None, [None, 1], [np.nan, 1], [np.inf, 1]]
IRREGULAR_VECTORS = [
    [1, 0],
    [0.5, 1],
    [0.5, 1],
    [2],
    [0, 0],
    *INVALID_VECTORS,
    [9, 9],
    [-1, 0],
    [3, 0],
]
IRREGULAR_IDS = [0, 2, 1, 3, 4, 5, 6, 7, 8, None, 9, 9]


def brute_force_knn(
    ids: np.ndarray, matrix: np.ndarray, k: int, query_stride: int
) -> list[tuple]:
    rows = []
    for query_index in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query_index]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query_index][:k]
        rows += [
            (ids[query_index], rank, ids[i], scores[i])
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("density, largest", [(0.03, 3), (0.9, 3), (0.3, 10**7)])
def test_exact_search_matches_brute_force_across_tiles(
    spark, like_a_cluster, density, largest
):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-largest, largest, (300, 40)) * (
        rng.random((300, 40)) < density
    )
    matrix[100:200] = matrix[0]
    rows = [
        (vec_id, list(zip(range(0, 10**12, 10**10), row)))
        for vec_id, row in enumerate(matrix.tolist())
    ]
    vectors = spark.createDataFrame(rows, SPARSE_SCHEMA)
    actual = exact_top_k(
        vectors.filter("vec_id % 5 = 0"), vectors, 7, Tiling(queries=25, candidates=70)
    )
    assert sorted_rows(actual) == brute_force_knn(np.arange(300), matrix, 7, 5)


def test_exact_search_handles_edge_case_rows(spark):
    vectors = corpora.with_conflicting_columns(
        quantize_vectors(make_embeddings(spark, IRREGULAR_VECTORS, IRREGULAR_IDS), 2)
    )
    actual = exact_top_k(vectors.filter("vec_id = 0"), vectors)
    assert sorted_rows(actual) == [
        (0, 1, 3, 8),
        (0, 2, 1, 2),
        (0, 3, 2, 2),
        (0, 4, 4, 0),
        (0, 5, 9, -4),
    ]


def test_sums_duplicate_terms_and_ignores_null_entries(spark):
    rows = [
        (0, [(1, 2), (1, 3), (None, 9)]),
        (1, [(1, 1), (1, 1), (2, None), None]),
        (2, []),
        (3, None),
    ]
    vectors = spark.createDataFrame(rows, SPARSE_SCHEMA)
    assert sorted_rows(exact_top_k(vectors, vectors, 1, Tiling(1, 1))) == [
        (0, 1, 1, 10),
        (1, 1, 0, 10),
        (2, 1, 0, 0),
    ]


def test_raises_on_int64_score_overflow(spark):
    vectors = spark.createDataFrame(
        [(0, [(1, 2**40)]), (1, [(1, 2**40)])], SPARSE_SCHEMA
    )
    with pytest.raises(PythonException, match="too large"):
        exact_top_k(vectors, vectors).collect()


def test_exact_query_matches_brute_force(spark, large):
    ids, matrix = corpora.load_sample_vectors(large)
    assert sorted_rows(queries.exact_top_k_search(spark, large)) == brute_force_knn(
        ids, np.floor(64 * matrix), 20, 20
    )


def test_exact_query_matches_reference_sql(spark, medium):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(plain_sql("exact_top_k_search")).fetchall()
    assert sorted_rows(queries.exact_top_k_search(spark, medium)) == sorted(expected)


def test_approximate_search_handles_edge_case_rows(spark):
    vectors = corpora.with_conflicting_columns(
        make_embeddings(spark, IRREGULAR_VECTORS, IRREGULAR_IDS)
    )
    actual = approximate_neighbours(vectors.filter("vec_id IN (0, 4, 5)"), vectors)
    assert sorted_rows(actual) == [
        (0, 1, 3, 2.0),
        (0, 2, 1, 0.5),
        (0, 3, 2, 0.5),
        (0, 4, 9, -1.0),
    ]


def test_recall_with_varying_norms_and_many_duplicates(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    matrix = (
        rng.standard_normal((1500, 200)) * rng.lognormal(0, 0.3, (1500, 1))
    ).astype(np.float32)
    matrix[1000:] = 2 * matrix[0]
    vectors = make_embeddings(spark, matrix.tolist())
    actual = sorted_rows(
        approximate_neighbours(
            vectors.filter("vec_id % 20 = 0"), vectors, tiling=Tiling(40, 800)
        )
    )
    assert (
        recall(actual, brute_force_knn(np.arange(1500), matrix.astype(float), 20, 20))
        >= 0.95
    )
    assert [row[2] for row in actual[:20]] == list(range(1000, 1020))


def test_collision_threshold_prunes_candidates(large):
    _, matrix = corpora.load_sample_vectors(large)
    results = CollisionIndex(matrix, 128, 0).search(
        matrix[:20], 20, collision_threshold(128, 0.1)
    )
    candidate_counts = [result.candidates for result in results]
    assert 20 <= min(candidate_counts) and np.mean(candidate_counts) < len(matrix) / 4


def test_approximate_query_has_high_recall_and_exact_scores(spark, large):
    ids, matrix = corpora.load_sample_vectors(large)
    actual = sorted_rows(queries.approximate_nearest_neighbours(spark, large))
    expected = brute_force_knn(ids, matrix, 20, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    by_id = dict(zip(ids, matrix))
    assert all(
        score == pytest.approx(by_id[query] @ by_id[other], abs=1e-14)
        for query, _, other, score in actual
    )


@pytest.mark.parametrize(
    "has_queries, has_candidates", [(False, False), (True, False), (False, True)]
)
def test_empty_queries_or_candidates_return_no_rows(spark, has_queries, has_candidates):
    query_df, candidate_df = (
        make_embeddings(spark, [[1], [2]]).filter(lit(has_rows))
        for has_rows in (has_queries, has_candidates)
    )
    assert approximate_neighbours(query_df, candidate_df).collect() == []
    assert (
        exact_top_k(
            quantize_vectors(query_df, 1), quantize_vectors(candidate_df, 1)
        ).collect()
        == []
    )

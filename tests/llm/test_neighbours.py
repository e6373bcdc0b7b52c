import math

import numpy as np

from martwright.llm.neighbours import Codes, nearest_neighbours
from martwright.llm.queries import nearest_embeddings
from martwright.plain_sql import render_sql
from martwright.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, data_dir, expected_rows, collect_sorted


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<float>")
    )


def test_corpus_search_has_full_recall(spark):
    result = nearest_embeddings(spark, data_dir("sf0.1"))
    sql = render_sql("llm/nearest_embeddings")
    assert_same_rows(
        result.collect(), expected_rows(sql, data_dir("sf0.1"), result.columns)
    )


def test_multi_block_search_with_mixed_scales_and_skew_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 8)) * 10.0 ** rng.choice(
        [-30, 0, 0, 0, 30], (900, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    expected = [
        (query_id, rank, neighbour_id, distance)
        for query_id, query_vector in rows[::7]
        for rank, (distance, neighbour_id) in enumerate(
            sorted((_distance(query_vector, v), i) for i, v in rows if i != query_id)[
                :10
            ],
            start=1,
        )
    ]
    queries = embeddings(spark, rows[::7])
    corpus = embeddings(spark, rows)
    assert_same_rows(
        nearest_neighbours(queries, corpus, block_components=400).collect(), expected
    )


def _distance(left, right):
    return math.sqrt(np.cumsum(np.square(np.subtract(left, right)))[-1])


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 0.0]),
        (12, [1.0, 2.0, 3.0]),
    ]
    corpus = embeddings(spark, rows + [(11, [4.0, 4.0])] * 2)
    expected = [(10, 1, 11, 5), (10, 2, 11, 5), (11, 1, 10, 5)]
    assert collect_sorted(nearest_neighbours(corpus, corpus)) == expected
    assert nearest_neighbours(corpus, corpus.limit(0)).collect() == []
    assert nearest_neighbours(corpus.limit(0), corpus).collect() == []


def test_bounds_contain_true_distances():
    for dim in (3, 64, 1500):
        vectors = np.random.default_rng(dim).standard_cauchy((60, dim))
        lower, upper = Codes.of(vectors).distance_bounds(Codes.of(vectors))
        distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
        assert (lower <= distances).all() and (distances <= upper).all()

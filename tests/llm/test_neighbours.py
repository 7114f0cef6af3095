"""Tests for HNSW nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from erstwhile.llm.hnsw import NO_NODE, HnswGraph
from erstwhile.llm.neighbours import VectorIndex
from tests.llm.corpus import as_multiset, with_clashing_columns


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return with_clashing_columns(df)


@pytest.mark.parametrize("spread", [0, 30])
def test_hnsw_recall_on_unclustered_and_clustered_vectors(spread):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1600, 24)) + spread * rng.normal(size=(16, 24)).repeat(
        100, axis=0
    )
    queries, vectors = np.split(rng.permutation(points), [100])
    graph = HnswGraph.build(vectors, degree=12, beam=48)
    expected = np.linalg.norm(queries[:, None] - vectors, axis=2).argsort(axis=1)[
        :, :10
    ]
    actual = graph.search(queries, beam=48)[:, :10]
    assert np.mean([np.isin(*pair) for pair in zip(expected, actual)]) > 0.97
    assert graph.offsets[1] > 2 * graph.degree
    assert (graph.neighbours[graph.offsets[:-1]] != NO_NODE).all()


def test_search_across_shards_and_query_blocks_matches_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(900, 16))
    points[::3] = points[0]
    vectors = embeddings(spark, list(enumerate(points.tolist())))
    queries = vectors.filter("vec_id % 50 = 0")
    index = VectorIndex.build(vectors, shard_vectors=300)
    expected = []
    for query_id in range(0, 900, 50):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ][:10]
        expected += [
            (query_id, rank, n, pytest.approx(distances[n]))
            for rank, n in enumerate(nearest, 1)
        ]
    assert sorted(index.search(queries, block_queries=7).collect()) == expected
    assert sorted(index.search_exactly(queries).collect()) == expected
    assert index.recall(queries) == 1


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 12)) + 4 * rng.normal(size=(50, 12)).repeat(
        60, axis=0
    )
    rows = [*enumerate(points.tolist()), (-50, [1.0]), (-1, [2.0])]
    vectors = embeddings(spark, rows)
    index = VectorIndex.build(vectors, shard_vectors=150, max_examples=2000)
    assert len(index.cells.centroids) > 25 and index.cells.probes <= 4
    assert index.recall(vectors.filter("vec_id % 50 = 0")) >= 0.95
    assert as_multiset(index.search(vectors.filter("vec_id = -50"))) == [
        (-50, 1, -1, 1.0)
    ]


def test_distinct_vectors_with_same_id_are_ranked_separately(spark):
    index = VectorIndex.build(embeddings(spark, [(2, [3.0]), (2, [4.0])]))
    assert as_multiset(index.search(embeddings(spark, [(1, [1.0])]))) == [
        (1, 1, 2, 2.0),
        (1, 2, 2, 3.0),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0] * 900),
    ]
    vectors = embeddings(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    assert as_multiset(VectorIndex.build(vectors).search(vectors)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 4.0),
    ]


def test_handles_empty_input(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert as_multiset(VectorIndex.build(empty_df).search(single_row_df)) == []
    assert as_multiset(VectorIndex.build(single_row_df).search(empty_df)) == []

"""Tests for approximate nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from cartpath.llm import queries
from cartpath.llm.neighbours import CollisionIndex, LshConfig, find_nearest_neighbours


@pytest.fixture
def table_of(spark):
    schema = "vec_id long, embedding array<double>, score string, rank string"
    return lambda rows: spark.createDataFrame(
        [(*row, "clash", "clash") for row in rows], schema
    )


def recall(rows, vectors, query_ids):
    """Return recall@10, asserting that scores are exact distances and no ranks are missing."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        neighbours = sorted(row[1:] for row in rows if row.query_id == query_id)
        ranks, neighbour_ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, 11)) and scores == sorted(scores)
        assert scores == pytest.approx(distances[neighbour_ids], rel=1e-12)
        hits += len(
            set(neighbour_ids) & set(np.argsort(distances, kind="stable")[:10].tolist())
        )
    return hits / (10 * len(query_ids))


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy(
        "vec_id"
    )
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    rows = queries.nearest_embeddings(spark, data_dir).collect()
    assert recall(rows, vectors, range(0, len(vectors), 100)) >= 0.95


@pytest.mark.parametrize(("scale", "size"), [(1e-6, 700), (1e6, 700), (1, 40)])
def test_recall_across_shards_with_clustered_and_duplicate_vectors(
    table_of, scale, size
):
    rng = np.random.default_rng(0)
    vectors = scale * (
        20 * rng.normal(size=(6, 24)).repeat(500, 0) + rng.normal(size=(3000, 24))
    )
    vectors[::3] = vectors[0]
    embeddings_df = table_of(list(enumerate(vectors.tolist())))
    rows = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), shard_vectors=size
    ).collect()
    assert recall(rows, vectors, range(0, 3000, 20)) >= 0.95


def test_skips_distance_computation_for_most_vectors():
    vectors = np.random.default_rng(1).normal(size=(8000, 64))
    index = CollisionIndex(np.arange(8000), vectors, LshConfig())
    searches = index.search(np.arange(20), vectors[:20], k=10)
    assert np.mean([search.unmeasured.mean() for search in searches]) > 0.7


def test_bounded_search_returns_only_neighbours_within_bound():
    vectors = np.random.default_rng(2).normal(size=(2000, 16))
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    nearest_ids = np.argsort(distances)[1:]
    bound = (distances[nearest_ids[3:5]].mean(), 0)
    index = CollisionIndex(np.arange(2000), vectors, LshConfig())
    [search] = index.search(np.arange(1), vectors[:1], k=10, bounds=[bound])
    assert search.ids.tolist() == nearest_ids[:4].tolist()


def test_breaks_ties_by_smallest_id_across_search_rounds(table_of):
    embeddings_df = table_of(
        [(vec_id, [0.1, 0.7, -1e3 / 3] * 20) for vec_id in range(600)]
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0"), shard_vectors=25
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, n, n, 0.0) for n in range(1, 11)
    ]


def test_handles_edge_case_rows_ties_and_column_collisions(table_of):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (1, [1.0, -3.0]),
        (1, [1.0, -3.0]),
        (3, [1.0, 0.0]),
    ]
    embeddings_df = table_of(
        [*rows, (None, [1.0, 0.0]), (4, [1.0] * 5000), *enumerate(invalid_vectors, 10)]
    )
    actual = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0 or vec_id >= 4")
    ).collect()
    assert list(map(tuple, actual)) == [(0, 1, 3, 0.0), (0, 2, 1, 3.0), (0, 3, 2, 3.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_rows(table_of, rows):
    assert find_nearest_neighbours(table_of(rows), table_of(rows)).collect() == []

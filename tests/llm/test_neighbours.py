"""Test cross-polytope LSH, and nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from coinassay.llm.neighbours import SearchConfig, find_nearest_neighbours
from coinassay.llm.polytopes import CrossPolytopeLSH, hadamard_transform
from coinassay.llm.queries import read_table, similar_embeddings
from tests.llm.corpus import table

VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "id": pa.string()}
)


def units(embeddings: np.ndarray) -> np.ndarray:
    return embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)


def recall(results: list, embeddings: np.ndarray, query_ids: range) -> float:
    similarities = units(embeddings)[query_ids] @ units(embeddings).T
    similarities[range(len(query_ids)), query_ids] = -2
    true_neighbours = np.argsort(-similarities, axis=1)[:, :5].tolist()
    assert sorted(row[:2] for row in results) == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    for row in results:
        assert row.score == pytest.approx(
            similarities[query_ids.index(row.query_id), row.vec_id], 1e-12
        )
    return np.mean(
        [
            row.vec_id in true_neighbours[query_ids.index(row.query_id)]
            for row in results
        ]
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


def test_probes_start_at_primary_bucket_are_unique_and_favour_nearby_vectors():
    rng = np.random.default_rng(0)
    points = units(rng.normal(size=(2_000, 48)))
    nearby_points = units(points + 0.08 * rng.normal(size=points.shape))
    lsh = CrossPolytopeLSH(dimension=48, tables=2, bits=10, seed=0)
    primary_buckets = lsh.probe(points, 1, 1)
    probed_buckets = lsh.probe(points, 1, 16)
    assert (probed_buckets[:, :1] == primary_buckets).all()
    assert sorted(lsh.probe(points[:1], 1, 5_000)[0]) == list(range(1024, 2048))
    assert (probed_buckets == lsh.probe(nearby_points, 1, 1)).any(axis=1).mean() > 0.7
    assert (probed_buckets == primary_buckets[::-1]).any(axis=1).mean() < 0.04


def test_query_meets_recall_target(spark, large_dir):
    rows = read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    embeddings = np.array([row.embedding for row in rows])
    results = similar_embeddings(spark, large_dir).collect()
    assert recall(results, embeddings, range(0, len(rows), 50)) >= 0.95


def test_handles_unsampled_queries_and_skewed_bucket(spark, many_partitions):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(1_500, 20))
    embeddings[::3] = embeddings[0] + 0.01 * embeddings[::3]
    vectors = table(
        spark, list(enumerate(embeddings.tolist())), VECTORS_SCHEMA
    ).repartition(3)
    queries = vectors.filter("vec_id % 2 = 0")
    baseline = find_nearest_neighbours(
        vectors, queries, search=SearchConfig(sample_queries=100)
    ).collect()
    tiled = find_nearest_neighbours(
        vectors, queries, search=SearchConfig(sample_queries=100, tile_rows=150)
    )
    assert recall(baseline, embeddings, range(0, 1_500, 2)) >= 0.9
    assert sorted(tiled.collect()) == sorted(baseline)


def test_duplicate_vectors_rank_by_smallest_id_excluding_self(spark):
    embeddings = np.random.default_rng(2).normal(size=(900, 20))
    embeddings[::3] = embeddings[0]
    vectors = table(
        spark, list(enumerate(embeddings.tolist())), VECTORS_SCHEMA
    ).repartition(3)
    duplicate_ids = range(0, 900, 3)
    results = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 3 = 0")
    ).collect()
    assert sorted(row[:3] for row in results) == [
        (query_id, rank, vec_id)
        for query_id in duplicate_ids
        for rank, vec_id in enumerate(
            [vec_id for vec_id in duplicate_ids if vec_id != query_id][:5], start=1
        )
    ]


def test_handles_edge_cases_ties_and_empty_tables(spark):
    valid_rows = [
        (0, [1, 0, 0]),
        (3, [2, 0, 0]),
        (2, [1e300, 0, 0]),
        (4, [-1e-300, 0, 0]),
    ]
    duplicate_id_rows = [(3, [2, 0, 0]), (3, [5, 5, 5])]
    invalid_embeddings = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [math.nan, 1, 0],
        [math.inf, 0, 0],
        [1, 0],
    ]
    rows = [
        *valid_rows,
        *duplicate_id_rows,
        (None, [1, 0, 0]),
        *enumerate(invalid_embeddings, start=10),
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    results = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(results.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -1.0),
    ]
    assert find_nearest_neighbours(vectors, vectors.limit(0)).count() == 0
    assert find_nearest_neighbours(vectors.limit(0), vectors).count() == 0

"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from breachlake.llm import index_shards, jobs, neighbours
from breachlake.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from breachlake.llm.index_shards import Shards
from breachlake.llm.neighbours import NeighbourIndex, compute_recall
from breachlake.operators.frames import create_literal_df
from tests.support import to_multiset, rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids, k: int = 10
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[vec_id], vectors[query_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_fast_transform_matches_orthonormal_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (r & c).bit_count() for c in range(16)] for r in range(16)])
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("rotations", [2, 5])
def test_first_probe_is_own_bucket_regardless_of_magnitude(rotations):
    hasher = CrossPolytopeHash(100, tables=1, rotations=rotations)
    vector = np.random.default_rng(0).normal(size=100)
    buckets, scaled_buckets = hasher.buckets(np.stack([vector, 1e200 * vector]))
    assert (
        buckets.tolist() == scaled_buckets.tolist() == hasher.probes(vector, 1).tolist()
    )


def test_limited_probes_return_top_ranked_buckets():
    hasher = CrossPolytopeHash(16, tables=3, rotations=3)
    vector = np.random.default_rng(0).normal(size=16)
    all_probes = hasher.probes(vector, hasher.bucket_count)
    _, table_starts = np.unique(all_probes // hasher.table_size, return_index=True)
    assert sorted(all_probes) == list(range(hasher.bucket_count))
    assert all_probes[table_starts].tolist() == hasher.buckets(vector[None])[0].tolist()
    for count in (1, 7, 200):
        top_probes = hasher.probes(vector, count)
        assert len(top_probes) >= count and set(top_probes) == set(
            all_probes[: len(top_probes)]
        )


def test_splitting_oversized_buckets_preserves_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 1e-7)
    monkeypatch.setattr(index_shards, "BUCKETS_PER_SECTION", 500)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(100, 48)).repeat(20, axis=0) + rng.normal(
        0, 0.1, (2000, 48)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_literal_df(spark, VECTORS_SCHEMA, vectors.items())
    index = NeighbourIndex.build(vectors_df, shard_rows=600)
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    results = index.search(queries_df).collect()
    monkeypatch.setattr(Shards, "copies_by_bucket", lambda *args: 0)

    assert index.hashing.rotations == 5
    assert (
        to_multiset(results) & to_multiset(brute_force_knn(vectors, range(0, 2000, 20)))
    ).total() >= 900
    assert to_multiset(index.search(queries_df).collect()) == to_multiset(results)


def test_skips_bucket_splitting_that_requires_too_many_probes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 1e-7)
    points = np.random.default_rng(5).normal(size=(100, 48))
    vectors_df = create_literal_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    assert NeighbourIndex.build(vectors_df).hashing.rotations == 2


def test_finds_clustered_vectors_across_shards_with_few_probes(spark, monkeypatch):
    monkeypatch.setattr(index_shards, "QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 48)).repeat(20, axis=0) + rng.normal(
        0, 0.3, (2000, 48)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_literal_df(spark, VECTORS_SCHEMA, vectors.items())
    index = NeighbourIndex.build(vectors_df, shard_rows=600)
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    num_probes = index.probes_for(0.98)
    approximate_df = index.search(queries_df, probes=num_probes)
    exact_df = index.exact_search(queries_df)

    assert num_probes < index.hashing.bucket_count / 1000
    assert to_multiset(exact_df.collect()) == to_multiset(
        brute_force_knn(vectors, range(0, 2000, 20))
    )
    assert compute_recall(approximate_df, exact_df) >= 0.95
    assert approximate_df.count() == 1000


def test_bucket_routing_preserves_results_with_bounded_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(index_shards, "QUERIES_PER_BLOCK", 10)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 48)).repeat(30, axis=0) + rng.normal(
        0, 0.1, (1800, 48)
    )
    points[:600] = points[0]
    vectors_df = create_literal_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    index = NeighbourIndex.build(vectors_df, 2, shard_rows=100)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    routings = []
    original_by_bucket = Shards.by_bucket

    def record_routing(shards, query_probes_df):
        routings.append(original_by_bucket(shards, query_probes_df))
        return routings[-1]

    monkeypatch.setattr(Shards, "by_bucket", record_routing)
    routed_results = index.search(queries_df, probes=4).collect()
    monkeypatch.setattr(Shards, "by_bucket", Shards.everywhere)

    assert to_multiset(routed_results) == to_multiset(
        index.search(queries_df, probes=4).collect()
    )
    (routing,) = routings
    query_counts, vector_counts = (
        [n for *_, n in df.groupBy("shard", "block").count().collect()]
        for df in routing
    )
    assert max(query_counts) < 30 and max(vector_counts) < 150
    assert sum(vector_counts) < index.shards.everywhere(queries_df).rows.count() / 2


def test_falls_back_to_exact_search_with_too_few_candidates(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(60, 48)).tolist()))
    vectors_df = create_literal_df(spark, VECTORS_SCHEMA, vectors.items())
    results_df = NeighbourIndex.build(vectors_df, shard_rows=20).search(
        vectors_df.filter("vec_id < 3"), probes=1
    )
    assert to_multiset(results_df.collect()) == to_multiset(
        brute_force_knn(vectors, range(3))
    )


def test_meets_recall_target_on_stored_embeddings(spark, data_root):
    folder = str(data_root / "sf0.1")
    vectors = dict(
        jobs.read_corpus_table(spark, folder, "embeddings")[
            "vec_id", "embedding"
        ].collect()
    )
    results = (
        jobs.nearest_embeddings(spark, folder, query_every=20).drop("rank").collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = [
        (query_id, *rest) for query_id, _, *rest in brute_force_knn(vectors, query_ids)
    ]
    assert len(results) == len(expected)
    assert (to_multiset(results) & to_multiset(expected)).total() >= 0.95 * len(
        expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1, 0]), (3, [0, 1]), (2, [0, -1]), (4, [1, 0]), (5, [-9, 0])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 0, 0]]
    rows = [
        *valid_rows,
        *valid_rows,
        (3, [50, 50]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_literal_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 shard", "2 probes", "3 score"
    )
    results_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(rows_of(results_df)) == brute_force_knn(dict(valid_rows), [0])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    vectors_df = create_literal_df(spark, VECTORS_SCHEMA, rows)
    assert NeighbourIndex.build(vectors_df).search(vectors_df).isEmpty()

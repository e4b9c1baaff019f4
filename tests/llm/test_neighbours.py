"""Tests for the partitioned nearest-neighbour index against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support.results import collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.llm.neighbours.index import PartitionIndex, find_nearest_neighbours
from tillworks.llm.neighbours.router import (
    MAX_IMBALANCE,
    partition_graph,
    build_knn_graph,
)


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<float>", list(rows))


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in sorted(query_ids):
        scores = (matrix * matrix[ids == query_id]).cumsum(axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort([ids, -scores]) if ids[idx] != query_id][:k]
        yield from (
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        )


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    return len(
        ground_truth
        & {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    ) / len(ground_truth)


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(16, 24))
    return (
        centroids[rng.integers(16, size=count)] + 0.4 * rng.normal(size=(count, 24))
    ).astype("f4")


def test_graph_partitions_are_balanced_and_colocate_neighbours():
    vectors = make_clustered_vectors(2000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = build_knn_graph(vectors, 8)
    partition_ids = partition_graph(vectors, graph, 10)
    assert np.bincount(partition_ids).max() <= math.ceil((1 + MAX_IMBALANCE) * 200)
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.8


def test_unnormalized_clustered_vectors_reach_high_recall_with_few_probes(spark):
    vectors = dict(
        enumerate(
            (
                make_clustered_vectors(4000)
                * np.random.default_rng(1).uniform(0.2, 3, (4000, 1))
            ).tolist()
        )
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    index = PartitionIndex.build(vectors_df, max_training_vectors=2000)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    assert index.sizes.sum() == 4000 and len(index.sizes) > 25
    measured_recall = recall(
        index.search(queries_df, 20, probes=6).collect(),
        brute_force_neighbours(vectors, range(0, 4000, 20), 20),
    )
    assert measured_recall >= 0.9
    assert index.recall_by_probes(queries_df, 20)[5] == pytest.approx(measured_recall)


def test_partition_count_scales_beyond_training_sample_limit(spark):
    candidate_counts = []
    for count in (3000, 48_000):
        rng = np.random.default_rng(count)
        topics = rng.normal(size=(16, 24))[rng.integers(16, size=count // 100)]
        centroids = topics + rng.normal(size=topics.shape)
        matrix = centroids[
            rng.integers(len(centroids), size=count)
        ] + 0.25 * rng.normal(size=(count, 24))
        vectors = dict(
            enumerate(
                (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
                .astype("f4")
                .tolist()
            )
        )
        vectors_df = make_vectors_df(spark, vectors.items())
        query_ids = range(0, count, count // 100)
        index = PartitionIndex.build(vectors_df, max_training_vectors=2048)
        neighbours = index.search(
            vectors_df.where(vectors_df.vec_id.isin(*query_ids)), 20, probes=3
        ).collect()
        assert (
            index.sizes.sum() == count
            and recall(neighbours, brute_force_neighbours(vectors, query_ids, 20))
            >= 0.9
        )
        candidate_counts.append(np.sort(index.sizes)[-3:].sum())
    assert len(index.sizes) > 3 * len(index.router.branches)
    assert candidate_counts[1] < 6 * candidate_counts[0]


def test_blocked_search_over_duplicate_vectors_breaks_ties_by_lowest_id(spark):
    vectors = {
        n: vector if n % 3 else [0.1] * 24
        for n, vector in enumerate(make_clustered_vectors(600).tolist())
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    neighbours_df = PartitionIndex.build(vectors_df, parts=4).search(
        vectors_df.where("vec_id < 90"), 5, probes=4, block_rows=40
    )
    assert collect_sorted_tuples(neighbours_df) == list(
        brute_force_neighbours(vectors, range(90), 5)
    )


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [-1.0, 4.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, rows))
    expected = list(
        brute_force_neighbours({1: [1, 0], 2: [2, 0], 3: [-1, 4]}, [1, 2, 3], 20)
    )
    assert (
        collect_sorted_tuples(find_nearest_neighbours(vectors_df, vectors_df))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_input_without_candidates_returns_no_rows(spark, rows):
    assert find_nearest_neighbours(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows)
    ).isEmpty()

"""Test posting-list nearest neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.centroids import CentroidGraph, find_nearest_centroids
from rollbook.llm.neighbours import PostingIndex, SearchParams, nearest_neighbours
from rollbook.operators.frames import literal_frame
from tests.llm.corpus import with_clashing_columns
from tests.support import data_folder, rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_id, k):
    scores = {
        vec_id: float(np.cumsum(np.multiply(vectors[query_id], vector))[-1])
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def group_by_query(result_df):
    hits = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(rows(result_df)):
        hits[query_id].append((vec_id, score))
        assert rank == len(hits[query_id])
    return hits


def recall(hits, vectors, k):
    assert {len(top_k) for top_k in hits.values()} == {k}
    num_correct = sum(
        len(set(top_k) & set(brute_force_neighbours(vectors, query_id, k)))
        for query_id, top_k in hits.items()
    )
    return num_correct / (k * len(hits))


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    return (points + rng.normal(size=points.shape) / 3) * rng.uniform(
        0.7, 1.3, (4000, 1)
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroids(clustered):
    graph = CentroidGraph.fit(clustered, 200)
    exact_ids, _ = find_nearest_centroids(clustered, graph.centroids, 5)
    assert np.bincount(exact_ids[:, 0]).max() < 4 * len(clustered) / 200
    approx_ids, _ = graph.search(clustered[:300], 12)
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact_ids, approx_ids)
            ]
        )
        > 0.95
    )

    assignments = graph.closure(clustered, replicas=3, slack=0.2)
    assert (assignments == exact_ids[:, :1]).any(axis=1).all()
    assert 1 < (assignments >= 0).sum(axis=1).mean() < 3


def test_probing_few_lists_gives_high_recall_on_unnormalized_vectors(spark, clustered):
    vectors = dict(enumerate(clustered.tolist()))
    vectors_df = literal_frame(spark, vectors.items(), SCHEMA)
    index = PostingIndex.build(vectors_df, list_size=25)
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    assert index.postings.count() == len(vectors)
    params = index.tune(queries_df, 10, recall=0.96, trials=50)
    assert params.recall >= 0.96 and params.width < index.lists / 2
    assert (
        recall(
            group_by_query(index.search(queries_df, 10, params, block_size=16)),
            vectors,
            10,
        )
        >= 0.9
    )


@pytest.mark.parametrize("longest", [1.0, 1e7])
def test_outlier_queries_find_all_neighbours(spark, longest):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 16))[rng.integers(20, size=3000)]
    points += rng.normal(size=points.shape) / 10
    points[::1000] = rng.normal(size=(3, 16))
    points[7] *= longest
    vectors = dict(enumerate(points.tolist()))
    vectors_df = literal_frame(spark, vectors.items(), SCHEMA)
    hits = group_by_query(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"), 20)
    )
    assert hits == {
        query_id: brute_force_neighbours(vectors, query_id, 20)
        for query_id in range(0, 3000, 50)
    }


def test_search_handles_ties_invalid_rows_and_short_posting_lists(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate([[0.1, 0.7, 0.3]] * 40 + rng.normal(size=(60, 3)).tolist())
    )
    invalid_vectors = [None, [], [1.0], [0.0, -0.0, 0.0]]
    invalid_vectors += [[value, 1.0, 1.0] for value in (None, math.nan, math.inf)]
    records = [
        *vectors.items(),
        (7, vectors[7]),
        (None, [9.0] * 3),
        *enumerate(invalid_vectors, 100),
    ]
    vectors_df = with_clashing_columns(literal_frame(spark, records, SCHEMA))
    index = PostingIndex.build(vectors_df, list_size=10)
    hits = group_by_query(
        index.search(
            vectors_df.filter("vec_id % 3 = 1"), 200, SearchParams(1, 1.0), block_size=8
        )
    )
    assert hits == {
        query_id: brute_force_neighbours(vectors, query_id, 200)
        for query_id in range(1, 100, 3)
    }


@pytest.mark.parametrize(
    "records", [[], [(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]]
)
def test_returns_empty_result_without_queries_or_neighbours(spark, records):
    vectors_df = literal_frame(spark, records, SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"), 5)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_recall_on_sample_embeddings(spark):
    folder = data_folder("sf0.1")
    vectors_df = queries.read_table(spark, folder, "embeddings")
    vectors = dict(rows(vectors_df.select("vec_id", "embedding")))
    hits = group_by_query(queries.nearest_embeddings(spark, folder))
    assert set(hits) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert recall(hits, vectors, 20) >= 0.9

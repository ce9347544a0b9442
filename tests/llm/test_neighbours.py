"""Test graph-based nearest neighbour search against brute-force search."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from claimsieve.llm import queries
from claimsieve.llm.neighbours import (
    GraphSettings,
    build_graph,
    route_queries,
    search_graph,
)
from claimsieve.llm.regions import Regions
from claimsieve.sources.staging import materialize
from tests.llm.corpus import add_conflicting_columns


def make_vectors_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(
    results: list, vectors: dict[int, list[float]], k: int = 20
) -> float:
    """Return the mean recall@k. Also validate ranks, ordering and scores."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    rows_by_query, recalls = defaultdict(list), []
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(ids[ids % 20 == 0])
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids.tolist(), matrix @ vectors[query_id]))
        del scores[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        np.testing.assert_allclose(
            [row.score for row in rows],
            [scores[row.vec_id] for row in rows],
            rtol=1e-12,
        )
        true_neighbours = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :k
        ]
        recalls.append(len({row.vec_id for row in rows} & set(true_neighbours)) / k)
    return float(np.mean(recalls))


def test_recall_across_shards_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4000, 32)) * rng.uniform(0.5, 1.5, (4000, 1))
    matrix[::3] = matrix[0] + rng.normal(0, 0.01, matrix[::3].shape)
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    graph = build_graph(
        vectors_df, GraphSettings(shard_size=2000, queries_per_block=150)
    )
    assert graph.n_shards == 2 and graph.nodes.count() == len(rows)
    assert (
        compute_recall(
            search_graph(graph, vectors_df.where("vec_id % 20 = 0")).collect(),
            dict(rows),
        )
        > 0.9
    )


def test_recall_on_full_shard_of_high_dimensional_random_vectors(spark):
    matrix = np.random.default_rng(3).normal(size=(30_000, 128)).astype(np.float32)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    )
    vectors_df = materialize(vectors_df, "vectors")
    query_ids = np.arange(0, len(matrix), 100)
    results = search_graph(
        build_graph(vectors_df), vectors_df.where("vec_id % 100 = 0")
    ).collect()
    true_neighbours = dict(
        zip(query_ids, np.argsort(matrix[query_ids] @ matrix.T)[:, -21:-1])
    )
    assert (
        sum(row.vec_id in true_neighbours[row.query_id] for row in results)
        / (20 * len(query_ids))
        > 0.9
    )


def generate_clustered_vectors(n_vectors: int) -> list[tuple]:
    """Generate vectors clustered around random centroids, with one centroid per 100 vectors."""
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(n_vectors // 100, 24))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return list(
        enumerate(
            (
                rng.choice(centroids, n_vectors) + rng.normal(0, 0.05, (n_vectors, 24))
            ).tolist()
        )
    )


def test_candidate_nodes_per_query_grow_sublinearly(spark):
    def count_nodes_per_query(n_vectors: int) -> float:
        rows = generate_clustered_vectors(n_vectors)
        vectors_df = materialize(make_vectors_df(spark, rows), "vectors")
        graph = build_graph(vectors_df, GraphSettings(shard_size=1000, max_passes=2))
        queries_df = vectors_df.where("vec_id % 20 = 0")
        assert (
            compute_recall(search_graph(graph, queries_df).collect(), dict(rows)) > 0.95
        )
        return (
            route_queries(graph, queries_df).join(graph.nodes, "region").count()
            / queries_df.count()
        )

    baseline_count = count_nodes_per_query(4000)
    scaled_count = count_nodes_per_query(16_000)
    assert scaled_count < 1.5 * baseline_count and scaled_count < 16_000 / 6


def test_unclustered_search_probes_more_regions_and_all_their_shards(spark):
    rows = list(enumerate(np.random.default_rng(6).normal(size=(3000, 32)).tolist()))
    vectors_df = make_vectors_df(spark, [*rows, (5001, [1.0]), (5002, [2.0])])
    graph = build_graph(
        vectors_df,
        GraphSettings(
            shard_size=250, max_regions=4, max_passes=0, queries_per_block=60
        ),
    )
    assert graph.layout.n_regions == 4 and graph.n_shards >= 10
    assert (
        max(row["count"] for row in graph.nodes.groupBy("shard").count().collect())
        < 400
    )
    results = search_graph(
        graph, vectors_df.where("vec_id % 20 = 0 OR vec_id = 5001")
    ).collect()
    assert [row for row in results if row.query_id == 5001] == [(5001, 1, 5002, 2.0)]
    assert (
        compute_recall([row for row in results if row.query_id != 5001], dict(rows))
        > 0.98
    )


def test_regions_handle_parallel_and_opposite_vectors():
    parallel = np.outer([1e-300, 1.0, 2.0, 1e300], [1.0, 1.0])
    assert Regions.fit(parallel, 3).closest(parallel).tolist() == [[0]] * 4
    opposite = np.array([[1.0, 0.0], [-1.0, 0.0]] * 40)
    assert sorted(Regions.fit(opposite, 2).closest(opposite[:2], 1).ravel()) == [0, 1]


def test_nn_descent_converges_to_nearest_neighbours(spark):
    matrix = np.random.default_rng(1).normal(size=(2000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest_ids = np.argsort(matrix @ matrix.T)[:, -2]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))

    def compute_graph_recall(max_passes: int) -> float:
        nodes = build_graph(
            vectors_df, GraphSettings(degree=8, max_passes=max_passes)
        ).nodes.collect()
        return np.mean([nearest_ids[node.vec_id] in node.around for node in nodes])

    assert compute_graph_recall(0) < 0.2 and compute_graph_recall(6) > 0.98


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)] + list(
        enumerate(invalid_vectors)
    )
    rows += [(50, [1.0, 5.0]), (50, [1.0, 5.0]), (500, [2.0, 0.0]), (None, [9.0, 9.0])]
    rows += [(60, [1.0]), (61, [-3.0]), (70, [1.0] * 3)]
    vectors_df = make_vectors_df(spark, rows)
    result_df = search_graph(
        build_graph(vectors_df), vectors_df.where("vec_id <= 100"), k=3
    )
    assert sorted(result_df.collect()) == [
        *[(50, 1, 500, 2.0), (50, 2, 100, 1.0), (50, 3, 101, 1.0)],
        *[(60, 1, 61, -3.0), (61, 1, 60, -3.0)],
        *[(100, 1, 500, 2.0), (100, 2, 50, 1.0), (100, 3, 101, 1.0)],
    ]


def test_query_batching_does_not_change_results(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(600, 8)).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    graph = build_graph(vectors_df, GraphSettings(max_passes=1))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    batched_graph = replace(
        graph, settings=GraphSettings(queries_per_block=10, blocks_per_wave=2)
    )
    results = search_graph(batched_graph, queries_df).collect()
    assert (
        sorted(results) == sorted(search_graph(graph, queries_df).collect())
        and compute_recall(results, dict(rows)) > 0.98
    )


def test_duplicate_id_gets_one_node_per_vector_dimension(spark):
    rows = [(1, [1.0]), (2, [2.0]), (1, [1.0, 0.0]), (8, [3.0, 1.0]), (9, [4.0, 1.0])]
    vectors_df = make_vectors_df(spark, rows)
    result_df = search_graph(
        build_graph(vectors_df), vectors_df.where("vec_id IN (2, 9)")
    )
    assert sorted(result_df.collect()) == [
        (2, 1, 1, 2.0),
        (9, 1, 8, 13.0),
        (9, 2, 1, 4.0),
    ]


def test_handles_empty_table_and_rejects_oversized_k(spark):
    vectors_df = make_vectors_df(spark, [])
    graph = build_graph(vectors_df)
    assert search_graph(graph, make_vectors_df(spark, [(1, [1.0])])).collect() == []
    with pytest.raises(ValueError):
        search_graph(graph, vectors_df, k=101)


def test_query_recall_on_sample_data(spark, sample_dir):
    vectors = dict(
        queries.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert (
        compute_recall(queries.nearest_neighbours(spark, sample_dir).collect(), vectors)
        > 0.98
    )

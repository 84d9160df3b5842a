import math

import numpy as np
import pytest

from tests.support import assert_rows_equal, data_dir, frame
from tillflow.llm import queries
from tillflow.llm.vector_partitions import partition_graph, build_knn_graph
from tillflow.llm.vector_search import build_index, search

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(num_vectors, num_clusters):
    rng = np.random.default_rng(1)
    return 5 * rng.normal(size=(num_clusters, 12))[
        np.arange(num_vectors) % num_clusters
    ] + rng.normal(size=(num_vectors, 12))


def compute_recall(results, points, query_ids):
    """Return recall@10 against exact search, also asserting each query's result count, order and distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        matches = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in matches] == list(range(1, 11))
        assert [row.score for row in matches] == pytest.approx(
            sorted(distances[row.vec_id] for row in matches), abs=1e-12
        )
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        hits += len({row.vec_id for row in matches} & set(true_neighbours))
    return hits / (10 * len(query_ids))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1000, 20)
    neighbours = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, neighbours, 7)
    assert set(np.bincount(partition_ids)) == {142, 143}
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.15


def test_blocked_search_on_skewed_clusters_has_high_recall_with_few_probes(spark):
    points = make_clustered_vectors(3000, 30)
    points[::3] = points[0]
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    index = build_index(vectors_df, sample_size=1500)
    assert (
        index.sizes.sum() == 3000
        and index.probes <= len(index.sizes) / 3
        and index.measured_recall >= 0.97
    )
    results = search(
        index, vectors_df.filter("vec_id % 20 = 0"), block_rows=40
    ).collect()
    assert compute_recall(results, points, range(0, 3000, 20)) >= 0.9


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (*row, "mine")
        for row in (*valid_rows, *enumerate(invalid_embeddings, 5), (None, [1.0, 0.0]))
    ]
    vectors_df = frame(spark, f"{VECTORS_SCHEMA}, partition string", rows)
    results_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id > 4")
    )
    assert_rows_equal(results_df, [(1, 1, 4, 0.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_returns_no_results_for_empty_or_single_row_input(spark, rows):
    vectors_df = frame(spark, VECTORS_SCHEMA, rows)
    assert search(build_index(vectors_df), vectors_df).isEmpty()


def test_recall_on_embeddings_table(spark):
    input_dir = data_dir("sf0.1")
    points = np.array(
        [
            row.embedding
            for row in sorted(
                queries.read_table(spark, input_dir, "embeddings").collect()
            )
        ]
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, input_dir).collect(),
            points,
            range(0, len(points), 100),
        )
        >= 0.9
    )

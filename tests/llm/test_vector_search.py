"""Test the graph and threshold vector indexes against brute-force search."""

import math

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import shared_dir, read_shared_rows
from tests.support import assert_same_rows, rows
from tillhouse.llm import jobs, jobs_sql
from tillhouse.llm.graph_search import (
    GraphIndex,
    GraphSettings,
    build_graph,
    search_graph,
)
from tillhouse.llm.threshold_search import (
    ThresholdIndex,
    run_threshold_algorithm,
    sort_lists,
)
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.scratch import short_lived_stages

INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 0.0]),
    (903, [math.nan, 0.0, 1.0]),
    (904, [-math.inf, 0.0, 1.0]),
    (None, [1.0, 1.0, 1.0]),
]


def embeddings(spark, vectors):
    df = create_small_dataframe(spark, vectors, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'x' AS shard", "1 AS score")


def brute_force(vectors, query_ids, score_fn, k, sign):
    expected = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        scored = sorted(
            (sign * score_fn(query, vector), vec_id)
            for vec_id, vector in candidates
            if len(vector) == len(query)
        )
        expected += [
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return expected


def quantized_product(one, other):
    return sum(math.floor(64 * x) * math.floor(64 * y) for x, y in zip(one, other))


def test_graph_search_reaches_90_percent_recall_with_exact_distances(spark):
    vectors = dict(
        read_shared_rows("embeddings", "vec_id", "embedding", tables="sf0.1")
    )
    actual = rows(jobs.nearest_neighbours(spark, shared_dir("sf0.1")))
    expected = brute_force(
        vectors, [key for key in vectors if key % 100 == 0], math.dist, 10, 1
    )
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(score, math.dist(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, score in actual
    )


def test_graph_search_handles_duplicates_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = {
        key: [1.0, 2.0, 3.0] if key % 3 else rng.integers(1, 5, 3).tolist()
        for key in range(240)
    }
    vectors |= {300: [1.0, 1.0], 301: [3e38, -3e38]}
    df = embeddings(
        spark,
        [
            *vectors.items(),
            *INVALID_VECTORS,
            (905, [0.0, -0.0, 0.0]),
            (3, vectors[3]),
            (4, [9.0] * 3),
        ],
    )
    actual_df = GraphIndex.build(df, GraphSettings(shard_rows=70)).nearest(df)
    assert_same_rows(actual_df, brute_force(vectors, vectors, math.dist, 10, 1))


def test_sparse_graph_of_distant_clusters_stays_connected_with_bounded_degree():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 8)) + 1000 * rng.normal(size=(12, 8)).repeat(
        50, axis=0
    )
    ids = np.arange(len(points))
    graph = build_graph(ids, points, GraphSettings(degree=6, build_width=12))
    assert graph["edges"].shape[1] == 9 and not (graph["edges"] == ids[:, None]).any()
    _, reachable_ids, _ = search_graph(
        graph, np.array([-1]), points[:1], k=600, width=600
    )
    assert sorted(reachable_ids) == ids.tolist()


def test_pruning_keeps_both_adjacent_neighbours_of_collinear_points():
    graph = build_graph(
        np.arange(40), np.arange(40.0)[:, None], GraphSettings(degree=2, relaxation=1.0)
    )
    assert all(
        {node - 1, node + 1} <= set(graph["edges"][node]) for node in range(1, 39)
    )


def test_highest_inner_products_match_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{shared_dir('sf0.1')}/embeddings.parquet'"
        )
        expected = connection.sql(jobs_sql.HIGHEST_INNER_PRODUCTS).fetchall()
    assert_same_rows(jobs.highest_inner_products(spark, shared_dir("sf0.1")), expected)


def test_threshold_search_is_exact_with_ties_zeros_and_large_components(spark):
    rng = np.random.default_rng(3)
    vectors = {
        key: (rng.integers(-3, 4, 3) / 50).tolist() if key % 3 else [0.1, -0.2, 0.0]
        for key in range(200)
    }
    vectors |= {
        300: [0.0] * 3,
        301: [1.0, 1.0],
        302: [-2.0, 0.5],
        303: [1e7 + 0.3, 3.0, 1.0],
        304: [1e7 + 0.7] * 3,
    }
    vectors |= {905: [4e7, 0.0, 0.0]}
    df = embeddings(spark, [*vectors.items(), *INVALID_VECTORS, (7, vectors[7])])
    actual_df = ThresholdIndex.build(df, shard_rows=60).highest(df)
    assert_same_rows(
        actual_df, brute_force(vectors, vectors, quantized_product, 20, -1)
    )


def test_threshold_search_accepts_large_magnitudes_if_top_k_scores_do_not_overflow(
    spark,
):
    vectors = {key: [key - 3.0, key - 3.0, 0.0, -1.0, key / 7] for key in range(12)}
    # Cover products that cancel out, a component only ever multiplied by zero, and scores too low for the top k.
    vectors |= {
        20: [1e30, -1e30, 0.0, 0.0, 9.0],
        21: [0.0, 0.0, 3e38, 0.0, 1e12],
        22: [0.0, 0.0, 0.0, 1e30, 1.0],
    }
    df = embeddings(spark, vectors.items())
    actual_df = ThresholdIndex.build(df, shard_rows=2).highest(df, k=2)
    assert_same_rows(actual_df, brute_force(vectors, vectors, quantized_product, 2, -1))


@pytest.mark.parametrize(
    ("component", "message"),
    [
        (1e30, "query 0 and vector 905 doesn't fit"),
        (-1e30, "query 0 and vector 905 doesn't fit"),
        (1e308, "vector 905 is infinite"),
    ],
)
def test_threshold_search_raises_on_overflow(spark, component, message):
    df = embeddings(spark, [(0, [1.0, 0.0, 0.0]), (905, [component, 0.0, 0.0])])
    with pytest.raises(Exception, match=message):
        ThresholdIndex.build(df).highest(df.filter("vec_id = 0")).collect()


def test_threshold_search_terminates_early_when_bound_allows():
    vectors = (
        np.random.default_rng(4).normal(scale=100, size=(20_000, 3)).astype(np.int64)
    )
    queries = np.array([[5, -2, 1], [0, 0, 7]])
    _, scores, depths = run_threshold_algorithm(
        sort_lists(np.arange(20_000), vectors), np.array([-1, -2]), queries, 5
    )
    assert scores.tolist() == np.sort(queries @ vectors.T)[:, :-6:-1].tolist()
    assert depths.max() < 1000


def test_saved_indexes_load_after_staging_cleanup(spark, tmp_path):
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(40, 3)).tolist()))
    df = embeddings(spark, vectors.items())
    index_dir = str(tmp_path)
    with short_lived_stages(spark):
        GraphIndex.build(df, GraphSettings(shard_rows=15)).save(index_dir)
        with pytest.raises(FileNotFoundError, match="threshold_index"):
            ThresholdIndex.load(spark, index_dir)
        threshold_index = ThresholdIndex.build(df, scale=5, shard_rows=25)
        threshold_index.save(index_dir)
        expected_top_k = rows(threshold_index.highest(df))
    assert_same_rows(
        GraphIndex.load(spark, index_dir).nearest(df),
        brute_force(vectors, vectors, math.dist, 10, 1),
    )
    assert_same_rows(ThresholdIndex.load(spark, index_dir).highest(df), expected_top_k)


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, vectors):
    df = embeddings(spark, vectors)
    assert (
        rows(GraphIndex.build(df).nearest(df))
        == rows(ThresholdIndex.build(df).highest(df))
        == []
    )

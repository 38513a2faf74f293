"""Test top-k vector search against a brute-force reference."""

from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import values
from tests.llm.corpus import with_conflicting_columns
from tillmarts.llm.kd_tree import METRICS, KDTree
from tillmarts.llm.search import quantize, top_k


def brute_force(queries, candidates, k, metric):
    def score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            a * b if metric == "inner_product" else -((a - b) ** 2) for a, b in pairs
        )

    results = []
    for query_id, query in queries:
        neighbors = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        ]
    return sorted(results)


def search(spark, queries, candidates, k, *options):
    input_dfs = (
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
        for rows in (queries, candidates)
    )
    result_df = top_k(
        *(with_conflicting_columns(df.coalesce(2)) for df in input_dfs), k, *options
    )
    return values(result_df, *result_df.columns)


@pytest.mark.parametrize("metric", METRICS)
def test_sharded_search_is_exact_with_ties_and_skew(strained, metric):
    rng = np.random.default_rng(0)
    rows = [
        (vec_id, [3, 3, 3] if vec_id % 3 == 0 else rng.integers(-4, 5, 3).tolist())
        for vec_id in range(2400)
    ]
    assert search(strained, rows[::41], rows, 5, metric, 1000) == brute_force(
        rows[::41], rows, 5, metric
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 1]),
        (3, []),
        (4, [-5, 0, 7]),
        (-5, [0, 0]),
    ]
    rows = [*valid_rows, valid_rows[0], (None, [9]), (6, None), (7, [1, None])]
    assert search(spark, rows, rows, 10) == brute_force(
        valid_rows, valid_rows, 10, "inner_product"
    )


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_eligible_candidates(spark, queries, candidates):
    assert search(spark, queries, candidates, 3) == []


@pytest.mark.parametrize("metric", METRICS)
def test_kd_tree_prunes_nodes_and_score_lower_bound_reduces_comparisons(metric):
    rng = np.random.default_rng(1)
    points, queries = (
        rng.integers(-1000, 1000, (num_rows, 3)).astype(float)
        for num_rows in (20_000, 4)
    )
    tree = KDTree(np.arange(len(points)), points, leaf_size=16)
    sentinel_ids = np.full(4, -1)
    _, ids, scores = tree.search(
        sentinel_ids, queries, np.full(4, -math.inf), 5, metric
    )
    assert (
        scores.tolist()
        == (-np.sort(-METRICS[metric].scores(queries, points))[:, :5]).ravel().tolist()
    )
    baseline_comparisons, tree.comparisons = tree.comparisons, 0
    assert (
        tree.search(sentinel_ids, queries, scores[4::5], 5, metric)[1].tolist()
        == ids.tolist()
    )
    assert tree.comparisons < baseline_comparisons < 0.2 * len(points) * len(queries)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = F.lit([0.5, -0.001, math.nan, math.inf, -math.inf, None]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantize(vector)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]

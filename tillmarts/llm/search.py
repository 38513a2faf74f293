"""Exact top-k search over integer vectors, using one KD-tree per shard.

Each query first searches the shard it hashes to, its primary shard. The k-th score there is a lower bound on its
final k-th score and is sent with it (as ``floor``) to all other shards, which prune bounding boxes that cannot
reach it. Integer components keep scores, bounds and ties exact; use ``quantize`` to convert float vectors.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmarts.llm.arrays import counts_to_row_indices, concat_ranges, find_runs
from tillmarts.llm.kd_tree import METRICS, KDTree
from tillmarts.llm.tasks import (
    Batches,
    distribute_groups,
    groups,
    map_batches,
    task_count,
)
from tillmarts.primitives.ranking import top_n_per_group
from tillmarts.sources.scratch import stage

QUERY_BLOCK_SIZE = 2048
NO_SCORE_THRESHOLD = -(2**63)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    shard_values: int = 2**20,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. ``metric`` is
    'inner_product' or 'euclidean' (negative squared distance). Each shard holds about ``shard_values`` components.

    A query never matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped. Shorter vectors, including empty ones, are zero-padded. Identical rows are deduplicated; different
    vectors with the same id are ranked independently. A score that overflows 64 bits raises an error.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {sorted(METRICS)}")
    queries = stage(_prepare_vectors(queries))
    candidates = stage(_prepare_vectors(candidates))
    ((num_rows, width),) = (
        candidates.union(queries)
        .select(F.count("*"), F.max(F.size("vector")))
        .collect()
    )
    width = width or 1
    num_shards = max(1, math.ceil(num_rows * width / shard_values))
    primary_shard = F.pmod("key", F.lit(num_shards))
    sharded_candidates = candidates.withColumns(
        {"shard": primary_shard, "floor": F.lit(None).cast("long")}
    )

    def run_search(sharded_queries: DataFrame) -> DataFrame:
        sorted_rows = distribute_groups(
            sharded_candidates.unionByName(sharded_queries),
            "shard",
            F.asc_nulls_first("floor"),
        )
        schema = "query_id long, key long, vec_id long, score long"
        return map_batches(
            sorted_rows,
            partial(_search_shards, k=k, metric=metric, width=width),
            schema,
        )

    primary_results = stage(
        run_search(
            queries.withColumns(
                {"shard": primary_shard, "floor": F.lit(NO_SCORE_THRESHOLD)}
            )
        )
    )
    thresholds = primary_results.groupBy(F.col("query_id").alias("vec_id"), "key").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    fanout_queries = (
        queries.join(thresholds, ["vec_id", "key"], "left")
        .withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE_THRESHOLD)))
        # The data is small before the explode, so repartition to keep Spark from running it in only a few tasks.
        .repartition(task_count(queries.sparkSession), "key")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        .filter(F.col("shard") != primary_shard)
    )
    ranked = top_n_per_group(
        primary_results.union(run_search(fanout_queries)),
        ["query_id", "key"],
        [F.desc("score"), "vec_id"],
        k,
        "rank",
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)
    )
    typed_vectors = valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_vectors.distinct().withColumn("key", F.xxhash64("vec_id", "vector"))


def _search_shards(batches: Batches, k: int, metric: str, width: int) -> Batches:
    """Index each shard's candidates, then run its queries in blocks. Candidates (null ``floor``) must come first."""
    for _, shard_batches in groups(batches, "shard"):
        split_batches = (
            batch.slice(*run)
            for batch in shard_batches
            for run in zip(*find_runs(np.asarray(batch["floor"].is_valid())))
        )
        shard = None
        for is_query, group_batches in groupby(
            split_batches, lambda batch: batch["floor"][0].is_valid
        ):
            if not is_query:
                shard = _Shard(pa.concat_batches(list(group_batches)), width)
            elif shard:
                for batch in group_batches:
                    for start in range(0, len(batch), QUERY_BLOCK_SIZE):
                        yield shard.search(
                            batch.slice(start, QUERY_BLOCK_SIZE), k, metric
                        )


class _Shard:
    """Search index for one shard. Uses float64 for speed when exact, and arbitrary-precision integers otherwise."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self._ids = batch["vec_id"].to_numpy()
        self._points = _matrix(batch["vector"], width)
        self._largest = _max_abs(self._points)
        self._trees: dict[type, KDTree] = {}

    def search(self, batch: pa.RecordBatch, k: int, metric: str) -> pa.RecordBatch:
        width = self._points.shape[1]
        queries = _matrix(batch["vector"], width)
        dtype = (
            np.float64
            if width * (self._largest + _max_abs(queries)) ** 2 < 2**53
            else object
        )
        if dtype not in self._trees:
            self._trees[dtype] = KDTree(self._ids, self._points.astype(dtype))
        queries = queries.astype(dtype)
        thresholds = batch["floor"].to_numpy().astype(dtype)
        query_indices, ids, scores = self._trees[dtype].search(
            batch["vec_id"].to_numpy(), queries, thresholds, k, metric
        )
        columns = [
            batch["vec_id"].take(query_indices),
            batch["key"].take(query_indices),
            ids,
            scores.astype(np.int64),
        ]
        return pa.record_batch(columns, ["query_id", "key", "vec_id", "score"])


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[counts_to_row_indices(sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _max_abs(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()))

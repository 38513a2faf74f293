"""A KD-tree for exact, batched top-k queries using best-first search."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from tillmarts.llm.arrays import concat_ranges, find_runs

LEAF_SIZE = 128


class InnerProduct:
    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score, using the highest-scoring corner of the bounding box."""
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


class Euclidean:
    """Scores are negative squared distances, so higher means closer."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (
            2 * (queries @ points.T) - (queries**2).sum(1)[:, None] - (points**2).sum(1)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score, using the nearest point of the bounding box."""
        return -((queries - queries.clip(low, high)) ** 2).sum(1)


METRICS = {"inner_product": InnerProduct, "euclidean": Euclidean}


@dataclass
class Node:
    """A tree node with the minimum bounding box of the points at ``rows``. Non-leaf nodes have two children."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple[Node, ...]


class KDTree:
    """A KD-tree that splits at the median of the widest dimension, so it stays balanced even with duplicate points."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        self._ids = ids
        self._points = points
        self._leaf_size = leaf_size
        self._root = self._build(np.arange(len(ids)))
        self.comparisons = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        metric: str,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's top ``k`` points that meet its minimum score, excluding points with the query's own id.

        Returns query row indices, point ids and scores, breaking ties by smaller id. Queries traverse the tree as a
        batch. A node is pruned for a query once its upper bound is below that query's k-th best score, and the node
        with the highest mean bound is visited next.
        """
        scorer = METRICS[metric]
        min_scores = min_scores.copy()
        hits = _TopKHits(len(queries), k, min_scores.dtype)
        tiebreaker, frontier = count(), []

        def push(node: Node, active_idx: np.ndarray) -> None:
            bounds = scorer.bounds(queries[active_idx], node.low, node.high)
            heapq.heappush(
                frontier, (-bounds.mean(), next(tiebreaker), node, active_idx, bounds)
            )

        push(self._root, np.arange(len(queries)))
        while frontier:
            _, _, node, active_idx, bounds = heapq.heappop(frontier)
            active_idx = active_idx[bounds >= min_scores[active_idx]]
            if not len(active_idx):
                continue
            for child in node.children:
                push(child, active_idx)
            if not node.children:
                ids = self._ids[node.rows]
                scores = scorer.scores(queries[active_idx], self._points[node.rows])
                self.comparisons += scores.size
                query_idx, point_idx = np.nonzero(
                    (scores >= min_scores[active_idx, None])
                    & (ids != query_ids[active_idx, None])
                )
                hits.add(
                    active_idx[query_idx], ids[point_idx], scores[query_idx, point_idx]
                )
                full_idx = active_idx[hits.counts[active_idx] == k]
                min_scores[full_idx] = hits.scores[full_idx, -1]
        return hits.of(np.arange(len(queries)))

    def _build(self, rows: np.ndarray) -> Node:
        points = self._points[rows]
        low, high = points.min(0), points.max(0)
        if len(rows) <= self._leaf_size:
            return Node(rows, low, high, ())
        mid = len(rows) // 2
        rows = rows[np.argpartition(points[:, np.argmax(high - low)], mid)]
        return Node(rows, low, high, (self._build(rows[:mid]), self._build(rows[mid:])))


class _TopKHits:
    """Tracks the top ``k`` hits for each query, sorted by descending score."""

    def __init__(self, num_queries: int, k: int, dtype: np.dtype) -> None:
        self.counts = np.zeros(num_queries, np.int64)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.zeros((num_queries, k), dtype)

    def of(self, query_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx = np.repeat(query_rows, self.counts[query_rows])
        ranks = concat_ranges(0, self.counts[query_rows])
        return query_idx, self.ids[query_idx, ranks], self.scores[query_idx, ranks]

    def add(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_queries = np.unique(query_idx)
        query_idx, ids, scores = map(
            np.concatenate, zip(self.of(affected_queries), (query_idx, ids, scores))
        )
        order = np.lexsort((ids, -scores, query_idx))
        starts, sizes = find_runs(query_idx[order])
        self.counts[affected_queries] = sizes = np.minimum(sizes, self.ids.shape[1])
        top_idx = order[concat_ranges(starts, sizes)]
        ranks = concat_ranges(0, sizes)
        self.ids[query_idx[top_idx], ranks], self.scores[query_idx[top_idx], ranks] = (
            ids[top_idx],
            scores[top_idx],
        )

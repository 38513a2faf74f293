"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.primitives.lookups import fits_in_broadcast, join_lookup
from tillmarts.sources.scratch import stage


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, component_col: str
) -> DataFrame:
    """Add ``component_col``: the smallest node ID reachable from ``node_col`` via the two-column ``edges``."""
    roots = _edges_to_roots(edges).toDF(node_col, component_col)
    return join_lookup(df, roots, [node_col]).withColumn(
        component_col, F.coalesce(component_col, node_col)
    )


def _edges_to_roots(edges: DataFrame) -> DataFrame:
    """Rewire the graph until each non-root node has a single edge to its root, the smallest node in its component.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the
    grandparent and all other edges to the parents of their endpoints. This preserves components,
    halves path lengths and never adds an edge (based on Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components", 2019). A node's neighbours are never collected
    into one task, so high-degree nodes do not cause skew.
    """
    edges = stage(
        _canonicalize_edges(edges.toDF("one", "other").withColumn("moved", F.lit(True)))
    )
    can_broadcast = fits_in_broadcast(edges)
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low"))
        with_parents = join_lookup(
            edges, parents.toDF("high", "high_parent"), ["high"], small=can_broadcast
        )
        with_parents = join_lookup(
            with_parents,
            parents.toDF("low", "low_parent"),
            ["low"],
            small=can_broadcast,
        )
        is_parent_edge = F.col("low") == F.col("high_parent")
        rewired = with_parents.select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("high_parent"))
            .alias("one"),
            F.coalesce("low_parent", "low").alias("other"),
            (~is_parent_edge | F.isnotnull("low_parent")).alias("moved"),
        )
        edges = stage(_canonicalize_edges(rewired))
    return edges.drop("moved")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the higher to the lower node and deduplicate them."""
    return (
        edges.filter(F.col("one") != F.col("other"))
        .groupBy(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
        .agg(F.bool_or("moved").alias("moved"))
    )

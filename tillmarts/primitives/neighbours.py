"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Places are converted to 3D Cartesian points, so the poles and the antimeridian need no special
handling. Each point searches the few cubic grid cells around it, and pairwise distances are computed
only for sparse cells. A dense cell is pruned or accepted in bulk if its bounding box determines the
result, and is otherwise subdivided and searched at the next grid level.

The functions take one row per place, with the columns ``place``, ``latitude`` and ``longitude``.
Distances are great-circle and rounded to whole metres.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmarts.primitives.components import with_component
from tillmarts.primitives.frames import union_all
from tillmarts.primitives.lookups import join_lookup, with_group_totals
from tillmarts.primitives.ranking import top_n_per_group
from tillmarts.sources.scratch import stage

EARTH_RADIUS = 6_371_000.0

# Maximum number of places in a sparse cell.
SPARSE_CELL_THRESHOLD = 64
# Subdivisions per axis for a dense cell, and the maximum grid depth, at which cells are nanometres wide.
CELL_SPLIT_FACTOR = 4
MAX_GRID_LEVELS = 20

AXES = ("x", "y", "z")


def find_nearest_neighbours(
    places: DataFrame,
    radius: int,
    k: int,
    sparse_threshold: int = SPARSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return each place's ``k`` nearest neighbours within ``radius``, as ``neighbour``, ``metres`` and ``rank``.

    Distance ties are broken by ascending neighbour ID.
    """

    def classify_cells(cells: DataFrame, level: int) -> DataFrame:
        # The far corners of cells that together hold more than k places bound the k-th neighbour's distance.
        distance_window = Window.partitionBy("place").orderBy("far")
        bounded = cells.withColumn(
            "bound", F.when(F.sum("size").over(distance_window) > k, F.col("far"))
        )
        search_radius = F.least(
            "reach", F.min("bound").over(Window.partitionBy("place"))
        )
        return bounded.withColumns(
            {"reach": search_radius, "whole": F.col("near") == F.col("far")}
        )

    resolved, members = _search_grid(
        stage(_to_cartesian(places)), radius, sparse_threshold, classify_cells
    )
    # All places in a cell flagged ``whole`` are equidistant, so only its k + 1 lowest IDs are candidates.
    top_members = top_n_per_group(
        members, ["cell"], ["neighbour"], k + 1, "order"
    ).drop("order")
    candidates = members.withColumn("whole", F.lit(False)).union(
        top_members.withColumn("whole", F.lit(True))
    )
    pairs = join_lookup(
        resolved, candidates, ["cell", "whole"], "inner", spread_by=["place"]
    )
    neighbours = pairs.select(
        "place", "neighbour", _distance_to_neighbour().alias("metres")
    ).filter((F.col("place") != F.col("neighbour")) & (F.col("metres") <= radius))
    return top_n_per_group(neighbours, ["place"], ["metres", "neighbour"], k, "rank")


def cluster_places(
    places: DataFrame, radius: int, sparse_threshold: int = SPARSE_CELL_THRESHOLD
) -> DataFrame:
    """Return each place's ``neighbour_count`` within ``radius`` and its ``cluster``, the smallest place ID
    in its connected component of the neighbour graph.
    """

    def classify_cells(cells: DataFrame, level: int) -> DataFrame:
        return cells.withColumn("whole", (F.col("far") <= radius) & F.lit(level > 0))

    # All places in a level-1 cell are mutual neighbours, so they collapse into a single graph node.
    points = stage(_to_cartesian(places).withColumn("block", _cell_id(radius, 1)))
    points = stage(
        with_group_totals(points, ["block"], F.min("place").alias("node")).drop("block")
    )
    resolved, members = _search_grid(
        points,
        radius,
        sparse_threshold,
        classify_cells,
        F.min("node").alias("cell_node"),
    )

    cell_matches = resolved.filter("whole").select(
        "place", "node", F.col("cell_node").alias("neighbour_node"), "size"
    )
    point_matches = join_lookup(
        resolved.filter(~F.col("whole")),
        members,
        ["cell"],
        "inner",
        spread_by=["place"],
    )
    point_matches = point_matches.filter(_distance_to_neighbour() <= radius).select(
        "place", "node", "neighbour_node", F.lit(1)
    )
    grouped_pairs = cell_matches.union(point_matches).groupBy(
        "place", "node", "neighbour_node"
    )
    edges = stage(grouped_pairs.agg(F.sum("size").alias("size")))

    counts = edges.groupBy("place", "node").agg(
        (F.sum("size") - 1).alias("neighbour_count")
    )
    return with_component(
        counts, "node", edges.select("node", "neighbour_node"), "cluster"
    ).drop("node")


def _search_grid(
    points: DataFrame,
    radius: int,
    sparse_threshold: int,
    classify_cells: Callable[[DataFrame, int], DataFrame],
    *cell_aggregates: Column,
) -> tuple[DataFrame, DataFrame]:
    """Pair each point with the cells in its search radius that are sparse or can be accepted in bulk.

    ``classify_cells`` receives candidate point-cell pairs with the cell's ``size`` and its ``near`` and
    ``far`` distance bounds. It adds the ``whole`` flag and may reduce the search radius, ``reach``.
    Returns the resolved pairs and the members of each cell.
    """
    bound_funcs = {"low": F.min, "high": F.max}
    bounding_box = [
        agg_func(axis).alias(f"{name}_{axis}")
        for axis in AXES
        for name, agg_func in bound_funcs.items()
    ]
    box_offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in AXES
    ]
    distances = {
        "near": _great_circle_metres(
            [F.greatest(below, above, F.lit(0.0)) for below, above in box_offsets]
        ),
        "far": _great_circle_metres(
            [F.least(below, above) for below, above in box_offsets]
        ),
    }
    neighbour_columns = [
        F.col(name).alias("neighbour" if name == "place" else f"neighbour_{name}")
        for name in points.columns
    ]

    resolved, members = [], []
    pending = _explode_nearby_cells(points, radius)
    for level in range(MAX_GRID_LEVELS):
        cell = _cell_id(radius, level).alias("cell")
        cells = points.groupBy(
            _cell_id(radius, max(level - 1, 0)).alias("parent"), cell
        )
        cells = cells.agg(F.count("*").alias("size"), *bounding_box, *cell_aggregates)
        candidates = classify_cells(
            join_lookup(
                pending, cells, ["parent"], "inner", spread_by=["place"]
            ).withColumns(distances),
            level,
        )
        candidates = stage(candidates.filter(F.col("near") <= F.col("reach")))

        is_resolved = (
            F.col("whole")
            | (F.col("size") <= sparse_threshold)
            | F.lit(level == MAX_GRID_LEVELS - 1)
        )
        resolved.append(candidates.filter(is_resolved))
        members.append(points.select(cell, *neighbour_columns))
        pending = candidates.filter(~is_resolved).select(
            *points.columns, "reach", F.col("cell").alias("parent")
        )
        if pending.isEmpty():
            break
    return union_all(resolved), union_all(members)


def _to_cartesian(places: DataFrame) -> DataFrame:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return places.select(
        "place",
        (EARTH_RADIUS * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS * F.sin(latitude)).alias("z"),
    )


def _root_cell_size(radius: int) -> float:
    """Return the level-0 cell width, chosen so a level-1 cell's diagonal just fits in ``radius`` after rounding."""
    chord = (
        2
        * EARTH_RADIUS
        * math.sin(min((radius + 0.25) / (2 * EARTH_RADIUS), math.pi / 2))
    )
    return CELL_SPLIT_FACTOR * chord / math.sqrt(3)


def _cell_id(radius: int, level: int) -> Column:
    indexes = (
        F.floor(F.col(axis) / _root_cell_size(radius) * CELL_SPLIT_FACTOR**level)
        for axis in AXES
    )
    return F.array(F.lit(level).cast("bigint"), *indexes)


def _explode_nearby_cells(points: DataFrame, radius: int) -> DataFrame:
    """Explode each point into one row per level-0 cell that its search radius overlaps (at most eight)."""
    exploded = points
    for axis in AXES:
        index_bounds = (
            F.floor((F.col(axis) + sign * (radius + 0.5)) / _root_cell_size(radius))
            for sign in (-1, 1)
        )
        exploded = exploded.withColumn(
            f"index_{axis}", F.explode(F.sequence(*index_bounds))
        )
    parent = F.array(F.lit(0).cast("bigint"), *(f"index_{axis}" for axis in AXES))
    return exploded.select(
        *points.columns,
        F.lit(radius).cast("bigint").alias("reach"),
        parent.alias("parent"),
    )


def _distance_to_neighbour() -> Column:
    return _great_circle_metres(
        [F.col(f"neighbour_{axis}") - F.col(axis) for axis in AXES]
    )


def _great_circle_metres(offsets: list[Column]) -> Column:
    chord = F.sqrt(sum(offset * offset for offset in offsets))
    return F.floor(
        2 * EARTH_RADIUS * F.asin(F.least(chord / (2 * EARTH_RADIUS), F.lit(1.0))) + 0.5
    )

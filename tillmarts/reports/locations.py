"""Geospatial site reports: nearest-neighbour benchmarks and trade area clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.amounts import safe_ratio, sum_or_zero
from tillmarts.functions.lines import delivery_order, all_not_null
from tillmarts.primitives.lookups import join_lookup
from tillmarts.primitives.neighbours import cluster_places, find_nearest_neighbours
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage


def nearby_site_benchmark(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    radius: int = 10_000,
    peers: int = 5,
) -> DataFrame:
    """Compare each site's current-year sales with the mean of its nearest ``peers`` within ``radius`` metres."""
    settings = settings or Settings()
    is_current_year = F.col("business_date").between(settings.cy_start, settings.cy_end)
    sites = stage(
        _latest_site_locations(
            read_lines(spark, source),
            sum_or_zero("sales_usd", is_current_year).alias("site_sales"),
        )
    )
    neighbour_sales = sites.select(F.col("place").alias("neighbour"), "site_sales")
    benchmarks = (
        join_lookup(
            find_nearest_neighbours(sites, radius, peers),
            neighbour_sales,
            ["neighbour"],
            "inner",
        )
        .groupBy("place")
        .agg(
            F.count("*").cast("int").alias("peer_count"),
            F.min_by("neighbour", "rank").alias("nearest_site"),
            safe_ratio(F.sum("site_sales"), F.count("*")).alias("peer_avg_sales"),
        )
    )
    return sites.join(benchmarks, "place", "left").select(
        F.col("place").alias("site_number"),
        "site_sales",
        F.zeroifnull("peer_count").alias("peer_count"),
        "nearest_site",
        "peer_avg_sales",
        safe_ratio("site_sales", "peer_avg_sales").alias("sales_index"),
    )


def trade_area_clusters(
    spark: SparkSession, source: Source, radius: int = 3_000
) -> DataFrame:
    """Cluster sites linked transitively within ``radius`` metres into trade areas, identified by their smallest site number."""
    sites = cluster_places(_latest_site_locations(read_lines(spark, source)), radius)
    cluster_sizes = sites.groupBy("cluster").agg(F.count("*").alias("area_sites"))
    return join_lookup(sites, cluster_sizes, ["cluster"], "inner").selectExpr(
        "place AS site_number", "cluster AS area_id", "area_sites", "neighbour_count"
    )


def _latest_site_locations(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each site, as ``place``, with its latest valid coordinates and ``aggregates`` over all its lines."""
    has_valid_position = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    latest_position = F.max_by(
        F.struct("latitude", "longitude"), F.when(has_valid_position, delivery_order())
    )
    lines_by_site = lines.filter(all_not_null("site_number")).groupBy(
        F.col("site_number").alias("place")
    )
    site_locations = lines_by_site.agg(
        latest_position.alias("position"), *aggregates
    ).filter(all_not_null("position"))
    return site_locations.select("*", "position.*").drop("position")

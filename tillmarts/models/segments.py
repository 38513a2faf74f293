"""Segment sites by their sales mix."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.amounts import sum_or_zero
from tillmarts.functions.lines import all_not_null
from tillmarts.models.training import cluster_sites
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage

KMEANS_RESTARTS = 12


def site_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    segments: int = 4,
) -> DataFrame:
    """Cluster sites into segments by their sales mix across age-restricted categories.

    ``distance`` is the Euclidean distance from the site's category shares to its segment's centroid.
    """
    settings = settings or Settings()
    is_valid_sale = (
        all_not_null("site_number")
        & (F.col("sales_usd") > 0)
        & F.col("unified_category").isin(*settings.categories)
    )
    # Use integer cents so that identical sales mixes produce bit-identical shares.
    cents = (F.col("sales_usd") * 100).cast("bigint")
    shares = (
        sum_or_zero(cents, F.col("unified_category") == name, "bigint") / F.sum(cents)
        for name in settings.categories
    )
    sites = stage(
        read_lines(spark, source)
        .filter(is_valid_sale)
        .groupBy("site_number")
        .agg(
            sum_or_zero("sales_usd").alias("total_sales"),
            F.array(*shares).alias("shares"),
        )
    ).withColumn("features", array_to_vector("shares"))
    clustered = cluster_sites(
        sites, "segment", segments, KMEANS_RESTARTS, tol=0.0, maxIter=300
    )

    dimensions = range(len(settings.categories))
    centroids = clustered.groupBy("segment").agg(
        F.array(*(F.avg(F.get("shares", i)) for i in dimensions)).alias("centre")
    )
    distance = F.sqrt(
        sum((F.get("shares", i) - F.get("centre", i)) ** 2 for i in dimensions)
    )
    # Safe to broadcast: there is only one row per segment.
    joined = clustered.join(F.broadcast(centroids), "segment")
    return joined.select(
        "site_number", "total_sales", "segment", distance.alias("distance")
    )

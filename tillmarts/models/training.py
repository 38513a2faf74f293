"""Helpers for reproducible Spark ML training."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.primitives.threads import concurrently
from tillmarts.sources.scratch import stage

ROWS_PER_PARTITION = 20_000


@contextmanager
def training_set(rows: DataFrame, count: int, *key: str) -> Iterator[DataFrame]:
    """Yield the ``count`` staged ``rows``, deterministically partitioned and sorted by ``key``, and cached.

    Seeded estimators sample by row position, so results would otherwise depend on how the source files are split.
    """
    cached = (
        rows.repartition(1 + count // ROWS_PER_PARTITION, *key)
        .sortWithinPartitions(*key)
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def cluster_sites(
    sites: DataFrame,
    prediction_col: str,
    k: int,
    restarts: int = 1,
    **kmeans_params: object,
) -> DataFrame:
    """Run k-means on the staged sites' ``features`` and add a zero-based cluster ID as ``prediction_col``.

    K-means converges to a local optimum, so the lowest-cost model from ``restarts`` runs is used. Sites with
    identical features are collapsed into one weighted point, and ``k`` is capped at the number of points.
    """
    points = stage(
        sites.groupBy("features").agg(
            F.min("site_number").alias("site"), F.count("*").alias("sites")
        )
    )
    point_count = points.count()
    k = min(k, point_count)
    if k < 2:
        return sites.withColumn(prediction_col, F.lit(0))

    with training_set(points, point_count, "site") as train_df:

        def fit(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=k,
                initSteps=k,
                seed=seed,
                weightCol="sites",
                predictionCol=prediction_col,
                **kmeans_params,
            )
            return kmeans.fit(train_df)

        models = concurrently(sites.sparkSession, fit, range(restarts))
    return min(models, key=lambda model: model.summary.trainingCost).transform(sites)

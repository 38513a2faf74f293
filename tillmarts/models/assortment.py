"""Recommend items for each site to stock, based on sites with a similar assortment."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.lines import all_not_null
from tillmarts.models.training import cluster_sites
from tillmarts.primitives.lookups import join_lookup
from tillmarts.primitives.ranking import (
    first_row_per_group,
    with_running_sums,
    top_n_per_group,
)
from tillmarts.settings import RECENT_DAYS, Settings
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage

NUM_PEER_GROUPS = 8
# Weight of sales lines older than 13 weeks when computing a site's category affinity.
OLD_LINE_WEIGHT = 0.1

# Items are ranked per peer group and category. The chain-wide ranking has a null peer group.
RANKING_KEYS = ["peer_group", "category"]


def assortment_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    picks: int = 10,
    range_features: int = 2**16,
) -> DataFrame:
    """Recommend items that each site had not sold as of 13 weeks ago; ``sold_later`` flags those it has sold since.

    Sites are clustered by assortment. An item's score is the number of peer sites that sold it recently,
    times the square root of the site's share of its peer group's lines in that category. Items without a
    peer score fall back to a negative score that increases with the number of sites selling them chain-wide.

    The result is the exact top ``picks`` of all items on sale, without a site-item cross join: for a site
    that has already sold n items in a ranking, only the top n + ``picks`` need to be scored.

    For clustering, each assortment is hashed into ``range_features`` buckets. Set this to several times the
    item count of the largest site, or hash collisions will inflate the similarity between sites.
    """
    settings = settings or Settings()
    holdout_weeks = RECENT_DAYS // 7
    business_date = F.col("business_date")
    is_training = business_date <= settings.weeks_earlier(holdout_weeks).cy_end
    is_recent = is_training & (
        business_date > settings.weeks_earlier(2 * holdout_weeks).cy_end
    )
    listings = stage(
        read_lines(spark, source)
        .filter(
            all_not_null("site_number", "product_key", "business_date")
            & (F.col("single_units") > 0)
        )
        .groupBy(
            "site_number", "product_key", F.col("unified_category").alias("category")
        )
        .agg(
            F.count_if(is_training).alias("lines"),
            F.count_if(is_recent).alias("recent_lines"),
        )
    )
    site_items = _with_peers_and_category(
        listings.filter(F.col("lines") > 0), range_features
    )

    sold = listings.groupBy("site_number", "product_key").agg(
        F.sum("lines").alias("lines")
    )
    candidates = _score_candidate_items(site_items, picks).join(
        sold, ["site_number", "product_key"], "left"
    )
    unsold = candidates.filter(F.zeroifnull("lines") == 0).withColumn(
        "sold_later", all_not_null("lines")
    )
    recommendations = top_n_per_group(
        unsold, ["site_number"], [F.desc("score"), "product_key"], picks, "pick"
    )
    return recommendations.select(
        "site_number", "pick", "product_key", "score", "sold_later"
    )


def _with_peers_and_category(listings: DataFrame, range_features: int) -> DataFrame:
    """Stage one row per site and item, with the site's ``peer_group`` and the item's most frequent ``category``."""
    category_counts = listings.groupBy("product_key", "category").agg(
        F.sum("lines").alias("lines")
    )
    categories = first_row_per_group(
        category_counts, ["product_key"], [F.desc("lines"), "category"]
    ).drop("lines")
    line_sums = (F.sum(name).alias(name) for name in ("lines", "recent_lines"))
    site_items = listings.groupBy("site_number", "product_key").agg(*line_sums)
    site_items = join_lookup(site_items, categories, ["product_key"])
    return stage(
        join_lookup(site_items, _peer_groups(listings, range_features), ["site_number"])
    )


def _peer_groups(listings: DataFrame, range_features: int) -> DataFrame:
    # Matches HashingTF's bucket index. Keeping one key per bucket gives the same vector and bounds the row size.
    bucket = F.pmod(F.hash("product_key"), range_features)
    bucket_keys = listings.groupBy("site_number", bucket).agg(
        F.min("product_key").alias("key")
    )
    assortments = stage(
        bucket_keys.groupBy("site_number").agg(F.collect_list("key").alias("keys"))
    )
    hashing_tf = HashingTF(
        inputCol="keys", outputCol="features", numFeatures=range_features, binary=True
    )
    sites = cluster_sites(
        hashing_tf.transform(assortments),
        "peer_group",
        NUM_PEER_GROUPS,
        distanceMeasure="cosine",
    )
    return sites.select("site_number", "peer_group")


def _score_candidate_items(site_items: DataFrame, picks: int) -> DataFrame:
    """Compute the ``score`` of each site's candidate items, including those it has already sold."""

    def aggregate_by_ranking(key: str, *aggregates: Column) -> DataFrame:
        return site_items.groupingSets(
            [[key, *RANKING_KEYS], [key]], key, *RANKING_KEYS
        ).agg(*aggregates)

    def compute_affinity(lines_col: str, recent_lines_col: str) -> Column:
        return OLD_LINE_WEIGHT * F.col(lines_col) + (1 - OLD_LINE_WEIGHT) * F.col(
            recent_lines_col
        )

    line_sums = [F.sum(name).alias(name) for name in ("lines", "recent_lines")]
    items = aggregate_by_ranking(
        "product_key",
        F.count_if(F.col("recent_lines") > 0).alias("sellers"),
        *line_sums,
    )
    rankings = with_running_sums(
        items,
        RANKING_KEYS,
        [F.desc("sellers"), "product_key"],
        place=F.lit(1),
        all=F.col("lines"),
        recent=F.col("recent_lines"),
    )
    rankings = rankings.filter(F.col("sellers") > 0).select(
        *RANKING_KEYS,
        "place",
        "product_key",
        "sellers",
        compute_affinity("all_total", "recent_total").alias("peers_appetite"),
    )

    candidate_ranks = aggregate_by_ranking(
        "site_number", F.count("*").alias("sold"), *line_sums
    ).select(
        "site_number",
        *RANKING_KEYS,
        compute_affinity("lines", "recent_lines").alias("appetite"),
        F.explode(F.sequence(F.lit(1), F.col("sold") + picks)).alias("place"),
    )
    candidates = join_lookup(
        candidate_ranks,
        stage(rankings),
        [*RANKING_KEYS, "place"],
        "inner",
        nulls_match=True,
    )
    peer_score = F.col("sellers") * F.sqrt(F.col("appetite") / F.col("peers_appetite"))
    score = F.when(all_not_null("peer_group"), peer_score).otherwise(
        -1 / F.col("sellers")
    )
    return candidates.groupBy("site_number", "product_key").agg(
        F.max(score).alias("score")
    )

"""Approximate brand reach, assortment size, price quantiles and frequent items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.labels import reporting_brand
from tillmarts.functions.lines import all_not_null, is_paid_sale
from tillmarts.sources.reader import Source, read_lines

# A theta sketch of 2**13 hashes is exact up to that many distinct values, with a 1.1% standard error above that.
# Unlike Spark's HLL sketch, it gives the same estimate regardless of row order or duplicates.
THETA_BITS = 13
# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, a frequent item is overcounted by less than 0.1% of all lines and never undercounted.
TRACKED_ITEMS = 3_000

TRAILING_WEEKS = (13, 52)


def approx_brand_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct sites and site-weeks selling each brand, by country and category."""
    return (
        read_lines(spark, source)
        .filter(
            all_not_null("site_number", "week_end_date") & (F.col("single_units") > 0)
        )
        .groupBy("country", "unified_category", reporting_brand().alias("brand_desc"))
        .agg(
            F.count("*").alias("line_count"),
            F.theta_sketch_estimate(_distinct_sketch("site_number")).alias(
                "approx_sites"
            ),
            F.theta_sketch_estimate(
                _distinct_sketch("site_number", "week_end_date")
            ).alias("approx_site_weeks"),
        )
    )


def approx_rolling_assortment(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct site-item pairs sold per category over the trailing 13 and 52 weeks.

    One sketch is built per category and week. The trailing windows merge these instead of rescanning the lines.
    """
    weekly_sketches = (
        read_lines(spark, source)
        .filter(
            all_not_null(
                "site_number", "product_key", "unified_category", "week_end_date"
            )
            & (F.col("single_units") > 0)
        )
        .groupBy("unified_category", "week_end_date")
        .agg(
            F.count("*").alias("line_count"),
            _distinct_sketch("site_number", "product_key").alias("points"),
        )
    )
    date_window = Window.partitionBy("unified_category").orderBy(
        F.unix_date("week_end_date")
    )
    trailing_estimates = {
        f"approx_points_{num_weeks}wk": F.theta_sketch_estimate(
            F.theta_union_agg("points", THETA_BITS).over(
                date_window.rangeBetween(1 - 7 * num_weeks, 0)
            )
        )
        for num_weeks in TRAILING_WEEKS
    }
    return weekly_sketches.withColumns(trailing_estimates).drop("points")


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min, max and approximate 5th, 50th and 95th percentile unit prices by sub-category and size."""
    unit_price = F.col("sales_usd").cast("double") / F.col("single_units")
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    price_stats = (
        read_lines(spark, source)
        .filter(is_paid_sale())
        .groupBy("unified_category", "unified_sub_category", "size_desc")
        .agg(
            F.count("*").alias("line_count"),
            F.min(unit_price).alias("min_price"),
            F.max(unit_price).alias("max_price"),
            F.percentile_approx(
                unit_price, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    estimates = {
        name: F.get("quantiles", index) for index, name in enumerate(quantiles)
    }
    return price_stats.withColumns(estimates).drop("quantiles")


def approx_heavy_items(spark: SparkSession, source: Source) -> DataFrame:
    """Find items that account for at least 1% of their category's POS lines.

    There are no false negatives, but items just below 1% may be included.
    """
    # An estimate of 1% implies a true share above 0.9%, so at most 111 items can qualify.
    top_items = F.expr(f"approx_top_k(product_key, 128, {TRACKED_ITEMS})")
    return (
        read_lines(spark, source)
        .filter(all_not_null("unified_category", "product_key"))
        .groupBy("unified_category")
        .agg(F.count("*").alias("category_lines"), top_items.alias("leaders"))
        .select("unified_category", "category_lines", F.inline("leaders"))
        .filter(F.col("count") * 100 >= F.col("category_lines"))
        .selectExpr(
            "unified_category",
            "item AS product_key",
            "category_lines",
            "count AS approx_lines",
        )
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build a theta sketch of the distinct combinations of ``columns``, which must be non-null."""
    return F.theta_sketch_agg(F.xxhash64(*columns), THETA_BITS)

"""Brand, item and assortment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import safe_ratio, sum_or_zero, sum_money_columns
from tillmarts.functions.lines import all_not_null, is_paid_sale
from tillmarts.operators.enrichment import BRAND_KEYS, OTHER_BRANDS, brand_groups
from tillmarts.operators.measures import SALES, YEARS
from tillmarts.plans.run import RunContext
from tillmarts.primitives.lookups import (
    fits_in_broadcast,
    join_lookup,
    with_group_totals,
)
from tillmarts.primitives.ranking import with_running_sums, top_n_per_group
from tillmarts.settings import RECENT_DAYS, Settings
from tillmarts.sources.reader import Source
from tillmarts.sources.scratch import stage

# An item qualifies for a class if higher-ranked items total less than this percentage of sales; the rest are 'C'.
ABC_LIMITS = {"A": 80, "B": 95}
# A product is core in a market if at least this many sites, and at least half of the category's sites, sell it.
CORE_MIN_SITES = 3


def brand_group_share(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each brand group's sales share by country and category for both years. A brand counts in only one group."""
    context = RunContext(spark, source, settings)
    mapping = brand_groups(context.table("brand_mapping"))
    deduplicated_mapping = mapping.groupBy(*BRAND_KEYS).agg(
        F.min("brand_group").alias("brand_group")
    )
    group_sales = (
        context.sales_by(*BRAND_KEYS)
        .join(deduplicated_mapping, BRAND_KEYS, "left")
        .fillna({"brand_group": OTHER_BRANDS})
        .groupBy("country", "unified_category", "brand_group")
        .agg(*sum_money_columns(*SALES))
    )
    # Window partition size is bounded by the number of brand groups in the mapping sheet.
    category_window = Window.partitionBy("country", "unified_category")
    return group_sales.withColumns(
        {
            f"share_{year}": safe_ratio(
                f"sales_{year}", F.sum(f"sales_{year}").over(category_window)
            )
            for year in YEARS
        }
    )


def top_items_by_market(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the best-selling items per market and category, with their prior-year rank among all items in that group."""
    group_keys = ["market", "unified_category"]
    item_sales = (
        RunContext(spark, source, settings)
        .sales_by(*group_keys, "product_key")
        .filter(all_not_null("product_key"))
    )
    prior_year_ranked = with_running_sums(
        item_sales, group_keys, [F.desc("sales_py"), "product_key"], place=F.lit(1)
    )
    active_items = prior_year_ranked.filter(F.col("sales_cy") > 0)
    top_items = top_n_per_group(
        active_items, group_keys, [F.desc("sales_cy"), "product_key"], count, "rank_cy"
    )
    rank_py = F.when(F.col("sales_py") > 0, F.col("place").cast("int"))
    return top_items.select(
        *group_keys, "product_key", "rank_cy", rank_py.alias("rank_py"), *SALES
    )


def item_abc_classes(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Classify items by cumulative sales share per business unit and category; 'C' items are delisting candidates."""
    group_keys = ["business_unit", "unified_category"]
    item_sales = (
        RunContext(spark, source, settings)
        .current_year.filter(all_not_null("product_key"))
        .groupBy(*group_keys, "product_key")
        .agg(sum_or_zero("sales_usd").alias("sales_cy"))
        .filter(F.col("sales_cy") > 0)
    )
    ranked = with_running_sums(
        item_sales,
        group_keys,
        [F.desc("sales_cy"), "product_key"],
        place=F.lit(1),
        sales=F.col("sales_cy"),
    )
    scaled_preceding_sales = (F.col("sales") - F.col("sales_cy")) * 100
    class_cases = (
        F.when(scaled_preceding_sales < F.col("sales_total") * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.select(
        *item_sales.columns,
        F.col("place").cast("int").alias("sales_rank"),
        safe_ratio("sales", "sales_total").alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )


def item_distribution_velocity(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each item's distribution and sales velocity over the last 13 full weeks.

    Numeric distribution is the share of the category's sites that sold the item. Weighted distribution
    weights those sites by their category sales.
    """
    settings = settings or Settings()
    num_weeks = RECENT_DAYS // 7
    is_recent = F.col("business_date") > settings.weeks_earlier(num_weeks).cy_end
    site_keys = ["unified_category", "site_number"]
    site_items = stage(
        RunContext(spark, source, settings)
        .scoped.filter(
            is_recent & all_not_null("site_number", "product_key") & is_paid_sale()
        )
        .groupBy(*site_keys, "product_key")
        .agg(F.sum("single_units").alias("units"), F.sum("sales_usd").alias("sales"))
    )
    site_totals = site_items.groupBy(*site_keys).agg(
        sum_or_zero("sales").alias("store_sales")
    )
    category_totals = site_totals.groupBy("unified_category").agg(
        F.count("*").alias("all_sites"), sum_or_zero("store_sales").alias("all_sales")
    )
    can_broadcast = fits_in_broadcast(site_totals)

    item_totals = (
        join_lookup(site_items, site_totals, site_keys, "inner", small=can_broadcast)
        .groupBy("unified_category", "product_key")
        .agg(
            F.count("*").alias("selling_sites"),
            F.sum("units").alias("units"),
            sum_or_zero("store_sales").alias("reached"),
        )
    )
    return join_lookup(
        item_totals,
        category_totals,
        ["unified_category"],
        "inner",
        small=can_broadcast or None,
    ).select(
        "unified_category",
        "product_key",
        "selling_sites",
        "units",
        safe_ratio("selling_sites", "all_sites").alias("numeric_distribution"),
        safe_ratio("reached", "all_sales").alias("weighted_distribution"),
        (F.col("units") / num_weeks / F.col("selling_sites")).alias(
            "units_per_site_week"
        ),
    )


def assortment_voids(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    block_sites: int = 1024,
) -> DataFrame:
    """Find a market's core items that a site active in their category doesn't sell, with the expected units.

    A market's sites are hashed into buckets of about ``block_sites``. An item's voids are each bucket's
    sites minus those that sell it, which avoids a cross join of sites and items.
    """
    group_keys = ["market", "unified_category"]
    item_keys = [*group_keys, "product_key"]
    site_items = stage(
        RunContext(spark, source, settings)
        .current_year.filter(
            all_not_null("market", "site_number", "product_key")
            & (F.col("single_units") > 0)
        )
        .groupBy(*item_keys, "site_number")
        .agg(F.sum("single_units").alias("units"))
    )
    num_buckets = F.ceil(F.col("category_sites") / block_sites)
    site_items = with_group_totals(
        site_items, group_keys, F.count_distinct("site_number").alias("category_sites")
    )
    site_items = site_items.withColumn(
        "block", F.pmod(F.xxhash64("site_number"), num_buckets)
    )

    core_items = (
        site_items.groupBy(*item_keys, "category_sites")
        .agg(
            F.count("*").alias("product_sites"), F.avg("units").alias("expected_units")
        )
        .filter(
            (F.col("product_sites") >= CORE_MIN_SITES)
            & (2 * F.col("product_sites") >= F.col("category_sites"))
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    )
    selling_sites = site_items.groupBy(*item_keys, "block").agg(
        F.collect_list("site_number").alias("sellers")
    )
    bucket_sites = site_items.groupBy(*group_keys, "block").agg(
        F.collect_set("site_number").alias("sites")
    )
    missing_sites = F.array_except("sites", F.coalesce("sellers", F.array()))
    return (
        core_items.join(selling_sites, [*item_keys, "block"], "left")
        .join(bucket_sites, [*group_keys, "block"])
        .select(
            *item_keys,
            F.explode(missing_sites).alias("site_number"),
            "category_sites",
            "product_sites",
            "expected_units",
        )
    )

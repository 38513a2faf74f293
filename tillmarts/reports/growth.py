"""Reports on year-over-year growth and its drivers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.amounts import (
    MONEY_TYPE,
    floor_divide,
    growth_rate,
    safe_ratio,
    rounded_divide,
    sum_or_zero,
    sum_money_columns,
)
from tillmarts.functions.lines import all_not_null
from tillmarts.functions.status import CY_ONLY, EXCLUDED, PY_ONLY, SAME_SITE
from tillmarts.operators.measures import SALES
from tillmarts.operators.same_site import (
    GROUP_KEYS,
    filter_matchable_sales,
    sum_with_status,
)
from tillmarts.plans.run import RunContext
from tillmarts.primitives.ranking import with_rank, top_n_per_group
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source

GEOGRAPHY = ["country", "business_unit", "market", "site_number"]


def same_site_growth(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return same-site growth per business unit and category, splitting the remaining change into new, lost and unrated sales."""
    context = RunContext(spark, source, settings)
    sales_with_status = sum_with_status(
        context.sales, [*GROUP_KEYS, "business_unit"], context.settings.liquor
    ).select(
        "business_unit",
        "unified_category",
        F.when(all_not_null(*GROUP_KEYS), F.col("same_site"))
        .otherwise(EXCLUDED)
        .alias("status"),
        *(F.zeroifnull(name).alias(name) for name in SALES),
    )
    status = F.col("status")
    change = F.col("sales_cy") - F.col("sales_py")
    totals = sales_with_status.groupBy("business_unit", "unified_category").agg(
        *sum_money_columns(*SALES),
        *(
            sum_or_zero(name, status == SAME_SITE).alias(f"same_{name}")
            for name in SALES
        ),
        sum_or_zero(change, status == CY_ONLY).alias("cy_only_change"),
        sum_or_zero(change, status == PY_ONLY).alias("py_only_change"),
        sum_or_zero(change, status == EXCLUDED).alias("unrated_change"),
    )
    return totals.withColumns(
        {
            "growth": growth_rate(),
            "same_site_growth": growth_rate("same_sales_cy", "same_sales_py"),
        }
    )


def geography_rollup(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Roll up each category's sales at five geographic levels, from the whole chain (0) down to a single site (4)."""
    site_sales = RunContext(spark, source, settings).sales_by(
        "unified_category", *GEOGRAPHY
    )
    site_sales = site_sales.withColumn("site", F.col("site_number"))
    grouping_sets = [
        ["unified_category", *GEOGRAPHY[:depth]] for depth in range(len(GEOGRAPHY) + 1)
    ]
    rollup = site_sales.groupingSets(grouping_sets, "unified_category", *GEOGRAPHY).agg(
        (len(GEOGRAPHY) - F.bit_count(F.grouping_id())).alias("depth"),
        *sum_money_columns(*SALES),
        F.count_distinct("site").alias("site_count"),
    )
    return rollup.select(
        "unified_category",
        "depth",
        *GEOGRAPHY,
        *SALES,
        "site_count",
        growth_rate().alias("growth"),
    )


def franchise_comparison(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compare franchise and company sites by country and category, with all subtotals.

    ``totalled`` is the grouping ID bitmask of rolled-up columns: 4 for the franchise flag, 2 for country, 1 for category.
    """
    context = RunContext(spark, source, settings)
    site_sales = context.franchises.flag(
        context.sales_by("site_number", "country", "unified_category").filter(
            all_not_null("site_number")
        )
    )
    keys = ["franchise_flag", "country", "unified_category"]
    cube = site_sales.cube(*keys).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.count_distinct("site_number").alias("site_count"),
        *sum_money_columns(*SALES),
    )
    sales_per_site = safe_ratio("sales_cy", "site_count").alias("sales_per_site")
    return cube.select(
        "totalled",
        *keys,
        "site_count",
        *SALES,
        sales_per_site,
        growth_rate().alias("growth"),
    )


def price_volume_bridge(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Decompose the sales change per business unit and category into volume, price, new-item, lost-item and other effects.

    Both years are measured in single units, and the prior year needs no calendar alignment.
    """
    settings = settings or Settings()
    year_filters = {
        "cy": F.col("business_date") >= settings.cy_start,
        "py": F.col("business_date") <= settings.py_end,
    }
    keys = ["business_unit", "unified_category"]
    product_totals = (
        RunContext(spark, source, settings)
        .scoped.groupBy(*keys, "product_key")
        .agg(
            *(
                sum_or_zero("single_units", in_year, "bigint").alias(f"units_{year}")
                for year, in_year in year_filters.items()
            ),
            *(
                sum_or_zero("sales_usd", in_year).alias(f"sales_{year}")
                for year, in_year in year_filters.items()
            ),
        )
    )
    sold_cy, sold_py = (
        all_not_null("product_key") & (F.col(f"units_{year}") > 0)
        for year in year_filters
    )
    change = F.col("sales_cy") - F.col("sales_py")
    volume_effect = sum_or_zero(_volume_effect(), sold_cy & sold_py)
    return product_totals.groupBy(*keys).agg(
        *sum_money_columns(*SALES),
        volume_effect.alias("volume_effect"),
        (sum_or_zero(change, sold_cy & sold_py) - volume_effect)
        .cast(MONEY_TYPE)
        .alias("price_effect"),
        sum_or_zero(change, sold_cy & ~sold_py).alias("new_effect"),
        sum_or_zero(change, ~sold_cy & sold_py).alias("lost_effect"),
        sum_or_zero(change, ~sold_cy & ~sold_py).alias("other_effect"),
    )


def _volume_effect() -> Column:
    """Return an item's change in units valued at the prior-year price, rounded to cents.

    Whole multiples of prior-year units are priced separately so that the remaining division fits in a bigint.
    """
    units_change = F.col("units_cy") - F.col("units_py")
    units_py = F.col("units_py")
    sales_py_cents = (F.col("sales_py") * 100).cast("decimal(22,0)")
    quotient_cents = sales_py_cents * F.call_function("div", units_change, units_py)
    return (
        quotient_cents
        + rounded_divide(sales_py_cents * (units_change % units_py), units_py)
    ) * Decimal("0.01")


def site_growth_ranking(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Rank sites within each category by same-site growth in basis points and assign deciles; 1 is best."""
    same_site_sales = filter_matchable_sales(
        RunContext(spark, source, settings).statuses
    ).filter(F.col("same_site") == SAME_SITE)
    site_sales = (
        same_site_sales.groupBy("unified_category", "site_number")
        .agg(*sum_money_columns(*SALES))
        .filter(F.col("sales_py") > 0)
    )
    change = F.col("sales_cy") - F.col("sales_py")
    site_sales = site_sales.withColumn(
        "growth_bp", floor_divide(change * 10_000, F.col("sales_py"))
    )
    decile = 1 + floor_divide(
        (F.col("growth_rank") - 1).cast("bigint") * 10, F.col("group_size")
    )
    ranked = with_rank(site_sales, ["unified_category"], "growth_bp", "growth_rank")
    return ranked.select(
        *site_sales.columns, "growth_rank", decile.cast("int").alias("decile")
    )


def item_movers(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the items with the largest same-site sales gains and losses in each category."""
    context = RunContext(spark, source, settings)
    item_sales = sum_with_status(
        filter_matchable_sales(context.sales),
        [*GROUP_KEYS, "product_key"],
        context.settings.liquor,
    )
    change = F.col("sales_change")
    item_changes = (
        item_sales.filter(
            all_not_null("product_key") & (F.col("same_site") == SAME_SITE)
        )
        .groupBy("unified_category", "product_key")
        .agg(*sum_money_columns(*SALES))
        .withColumn(
            "sales_change", (F.col("sales_cy") - F.col("sales_py")).cast(MONEY_TYPE)
        )
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "gain").otherwise("loss"))
    )
    sort_order = [F.abs(change).desc(), "product_key"]
    top_movers = top_n_per_group(
        item_changes, ["unified_category", "direction"], sort_order, count, "mover_rank"
    )
    return top_movers.select(
        "unified_category",
        "product_key",
        "direction",
        "mover_rank",
        *SALES,
        "sales_change",
    )

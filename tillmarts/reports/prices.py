"""Reports on unit price changes, per site and across the chain."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import from_cents, safe_ratio, sum_money_columns
from tillmarts.functions.lines import all_not_null, is_paid_sale, unit_price_cents
from tillmarts.operators.measures import FACT_MEASURES, SALES, total_by
from tillmarts.plans.run import RunContext
from tillmarts.primitives.ranking import first_row_per_group
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source, read_lines


def price_change_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dates on which an item's regular unit price at a site differs from its previous sale date.

    The daily price is the mode of that day's non-promotional prices, with ties going to the lowest.
    """
    site_item_keys = ["site_number", "product_key"]
    price_counts = (
        read_lines(spark, source)
        .filter(
            all_not_null(*site_item_keys, "business_date")
            & F.isnull("promotion_key")
            & is_paid_sale()
        )
        .groupBy(*site_item_keys, "business_date", unit_price_cents().alias("cents"))
        .count()
    )
    daily_prices = first_row_per_group(
        price_counts, [*site_item_keys, "business_date"], [F.desc("count"), "cents"]
    )

    date_window = Window.partitionBy(*site_item_keys).orderBy("business_date")
    price = from_cents("cents")
    return daily_prices.select(
        *site_item_keys,
        "business_date",
        F.lag("business_date").over(date_window).alias("previous_date"),
        F.lag(price).over(date_window).alias("old_price"),
        price.alias("new_price"),
    ).filter(F.col("old_price") != F.col("new_price"))


def category_price_index(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each category's weekly year-over-year price index (1 means no change) and its growth at constant prices.

    The index is a weighted geometric mean over items sold in that week of both years, so a mix shift to higher-priced
    items counts as growth. Each item is weighted by the smaller of its two years' sales, so an outlier can't inflate
    its weight. Returns and giveaways are excluded.
    """
    settings = settings or Settings()
    week_keys = ["unified_category", "week_end_date"]
    sales = RunContext(
        spark, source, replace(settings, py_units_column="single_units")
    ).aligned
    item_totals = total_by(
        sales.filter(all_not_null(*week_keys, "product_key") & is_paid_sale()),
        [*week_keys, "product_key"],
        FACT_MEASURES,
    )
    log_price_ratio = F.log(
        safe_ratio("sales_cy", "units_cy") / safe_ratio("sales_py", "units_py")
    )
    weight = F.least(*SALES)
    weekly_index = item_totals.groupBy(*week_keys).agg(
        *sum_money_columns(*SALES),
        F.count(log_price_ratio).alias("matched_items"),
        F.exp(safe_ratio(F.sum(weight * log_price_ratio), F.sum(weight))).alias(
            "price_index"
        ),
    )
    return weekly_index.withColumn(
        "real_growth", safe_ratio("sales_cy", "sales_py") / F.col("price_index") - 1
    )

"""Demand models: seasonal indexes, weekly sales forecasts and price elasticity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import MONEY_TYPE
from tillmarts.functions.lines import all_not_null, is_paid_sale
from tillmarts.primitives.lookups import fits_in_broadcast, join_lookup
from tillmarts.settings import RECENT_DAYS, Settings
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage

# Sums of squares and slopes below this threshold are treated as floating-point error.
EPSILON = 1e-6


def seasonal_index_fit(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Fit a weekly seasonal index per category, scaled to a mean of 1 and adjusted for site openings and closures.

    Sales are modelled as a site level times a weekly index, and the two are fitted alternately. Each site's
    weeks are collected into one row, so an iteration only shuffles partial sums per category and week.
    """
    join_keys = ["unified_category"]
    weekly_sales = stage(
        read_lines(spark, source)
        .filter(all_not_null("unified_category", "site_number", "week_end_date"))
        .groupBy("unified_category", "site_number", "week_end_date")
        .agg(F.sum("sales_usd").cast("double").alias("sales"))
        .filter(F.col("sales") > 0)
    )
    calendars = stage(
        weekly_sales.groupBy("unified_category", "week_end_date")
        .agg(F.count("*").alias("site_count"), F.sum("sales").alias("sales"))
        .groupBy("unified_category")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("week_end_date", "site_count", "sales"))
            ).alias("weeks")
        )
    )
    can_broadcast = fits_in_broadcast(calendars)

    # Store each site's weeks as positions in the category's calendar, which is aligned with the index array.
    week_position = (F.array_position("dates", F.col("week_end_date")) - 1).cast("int")
    dates = calendars.select(
        "unified_category", F.col("weeks.week_end_date").alias("dates")
    )
    sites = stage(
        join_lookup(weekly_sales, dates, join_keys, "inner", small=can_broadcast)
        .groupBy("unified_category", "site_number")
        .agg(
            F.sum("sales").alias("site_sales"),
            F.collect_list(F.struct(week_position.alias("slot"), "sales")).alias(
                "cells"
            ),
        )
    )

    indexes = calendars.select(
        "unified_category", F.array_repeat(F.lit(1.0), F.size("weeks")).alias("index")
    )
    site_index_sum = F.aggregate(
        "cells", F.lit(0.0), lambda acc, week: acc + F.get("index", week.slot)
    )
    site_level = F.col("site_sales") / site_index_sum
    for _ in range(iterations):
        indexes = stage(
            join_lookup(
                sites,
                indexes,
                join_keys,
                "inner",
                spread_by=["site_number"],
                small=can_broadcast,
            )
            .withColumn("level", site_level)
            .select("unified_category", "level", F.inline("cells"))
            .groupBy("unified_category", "slot")
            .agg((F.sum("sales") / F.sum("level")).alias("value"))
            .groupBy("unified_category")
            .agg(
                F.sort_array(F.collect_list(F.struct("slot", "value")))["value"].alias(
                    "index"
                )
            )
        )

    mean_index = F.aggregate(
        "index", F.lit(0.0), lambda acc, value: acc + value
    ) / F.size("index")
    fitted = calendars.join(indexes, join_keys).withColumn("mean", mean_index)
    return fitted.select(
        "unified_category", "mean", F.inline(F.arrays_zip("weeks", "index"))
    ).selectExpr(
        "unified_category",
        "weeks.week_end_date",
        "weeks.site_count",
        "index / mean AS seasonal_index",
    )


def weekly_sales_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    weeks: int = 4,
    decay: float = 0.9,
) -> DataFrame:
    """Backtest the last ``weeks`` full weeks per site and category, returning forecast and actual sales.

    The forecast is an exponentially weighted median of all training weeks since the site first traded; weights
    shrink by a factor of ``decay`` per week of age. Site-level weekly sales are sparse with extreme outliers, and the
    median minimises absolute error. It is lower than the mean, so forecasts should not be summed for budgeting.
    """
    settings = settings or Settings()
    series_keys = ["site_number", "unified_category"]
    cutoff = F.lit(settings.weeks_earlier(weeks).cy_end)
    # Age in weeks: 0 for the last training week, negative for the forecast weeks.
    age = F.floor(F.datediff(cutoff, "business_date") / 7).cast("int")
    histories = (
        read_lines(spark, source)
        .filter(
            all_not_null(*series_keys, "sales_usd")
            & (F.col("business_date") <= settings.cy_end)
        )
        .groupBy(*series_keys, age.alias("age"))
        .agg(F.sum("sales_usd").alias("sales"))
        .groupBy(*series_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age", "sales"))).alias("sales"),
            F.bool_or(F.col("age").between(0, RECENT_DAYS // 7 - 1)).alias("active"),
            F.max("age").alias("oldest"),
        )
        .withColumn(
            "weeks_traded", F.max("oldest").over(Window.partitionBy("site_number")) + 1
        )
        .filter("active")
    )

    def get_sales(week_age: Column) -> Column:
        return F.zeroifnull(F.try_element_at("sales", week_age)).cast(MONEY_TYPE)

    def make_entry(value: Column, weight: Column) -> Column:
        return F.struct(value.cast("double").alias("value"), weight.alias("weight"))

    # Weeks without sales are collapsed into a single zero entry with the remaining weight.
    ages = F.sort_array(F.filter(F.map_keys("sales"), lambda week_age: week_age >= 0))
    sales_entries = F.transform(
        ages, lambda week_age: make_entry(get_sales(week_age), F.pow(decay, week_age))
    )
    total_weight = (1 - F.pow(decay, "weeks_traded")) / (1 - decay)
    zero_entry = make_entry(
        F.lit(0),
        F.aggregate(
            ages, total_weight, lambda acc, week_age: acc - F.pow(decay, week_age)
        ),
    )
    median = _weighted_median(F.array_append(sales_entries, zero_entry), total_weight)
    return (
        histories.withColumn("forecast_sales", F.greatest(median, F.lit(0.0)))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .select(
            *series_keys,
            F.date_add(cutoff, 7 * F.col("ahead")).alias("week_end_date"),
            get_sales(-F.col("ahead")).alias("actual_sales"),
            "forecast_sales",
        )
    )


def _weighted_median(entries: Column, total_weight: Column) -> Column:
    """Return the smallest ``value`` at which the cumulative ``weight`` reaches half of ``total_weight``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        next_acc = F.struct(
            entry.value.alias("value"), (acc.weight + entry.weight).alias("weight")
        )
        return F.when(acc.weight < total_weight / 2, next_acc).otherwise(acc)

    initial = F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("weight"))
    return F.aggregate(F.sort_array(entries), initial, accumulate).value


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate within-item price elasticity per category: the % change in units per line for a 1% unit price change.

    Each item's variance and covariance are already centred on its own means, so a single pass is enough.
    """
    log_price = F.log(F.col("sales_usd").cast("double") / F.col("single_units"))
    log_units = F.log("single_units")
    item_stats = (
        read_lines(spark, source)
        .filter(all_not_null("unified_category", "product_key") & is_paid_sale())
        .groupBy("unified_category", "product_key")
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxx(log_units, log_price).alias("xx"),
            F.regr_sxy(log_units, log_price).alias("xy"),
        )
    )
    slope = F.when(F.sum("xx") >= EPSILON, F.sum("xy") / F.sum("xx"))
    return item_stats.groupBy("unified_category").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("product_count"),
        F.when(F.abs(slope) < EPSILON, 0.0).otherwise(slope).alias("elasticity"),
    )

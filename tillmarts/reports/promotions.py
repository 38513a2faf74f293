"""Promotion reports: sales mix, lift and point-of-sale compliance with the promotion plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import safe_ratio, sum_or_zero, sum_money_columns
from tillmarts.functions.lines import all_not_null
from tillmarts.operators.measures import SALES, YEARS, total_by
from tillmarts.operators.years import FACT_KEYS
from tillmarts.plans.run import RunContext
from tillmarts.primitives.lookups import join_lookup, with_group_totals
from tillmarts.primitives.spans import join_prefix_sums
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source, read_lines, read_table
from tillmarts.sources.scratch import stage

# Length in days of the comparison periods before and after a promotion run.
COMPARISON_DAYS = 28
SPANS = ["run", "before", "after"]


def promotion_sales_mix(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each promotion type's share of sales per business unit and category.

    A promotion counts toward a year if at least one of its weekly fact rows has positive sales in that year.
    """
    is_promoted = all_not_null("promotion_key")
    keys = ["business_unit", "unified_category", "promoted", "promotion_type"]
    # Only promoted lines, a small minority, need to be aggregated at the weekly fact grain.
    promotion_columns = {
        "fact_row": F.struct(*FACT_KEYS),
        "promotion_type": F.col("promotion_type"),
    }
    sales = RunContext(spark, source, settings).sales.withColumns(
        {"promoted": is_promoted}
        | {
            name: F.when(is_promoted, value)
            for name, value in promotion_columns.items()
        }
    )
    promotion_totals = (
        total_by(sales, [*keys, "promotion_key", "fact_row"], SALES)
        .groupBy(*keys, "promotion_key")
        .agg(
            *sum_money_columns(*SALES),
            *(
                F.bool_or(F.col(f"sales_{year}") > 0).alias(f"ran_{year}")
                for year in YEARS
            ),
        )
    )
    type_totals = promotion_totals.groupBy(*keys).agg(
        *sum_money_columns(*SALES),
        *(
            F.count_if(is_promoted & F.col(f"ran_{year}")).alias(f"promotions_{year}")
            for year in YEARS
        ),
    )
    category_window = Window.partitionBy("business_unit", "unified_category")
    return type_totals.withColumns(
        {
            f"share_{year}": safe_ratio(
                f"sales_{year}", F.sum(f"sales_{year}").over(category_window)
            )
            for year in YEARS
        }
    )


def promotion_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Return chain-wide units of each promotion's items during its run and in the four weeks before and after.

    ``lift`` is units per day during the run divided by units per day before it, so 1 means no change.
    """
    daily_promotion_units = stage(
        read_lines(spark, source)
        .filter(all_not_null("business_date", "product_key"))
        .groupBy("product_key", "business_date", "promotion_key")
        .agg(F.sum("single_units").alias("units"))
    )
    daily_units = daily_promotion_units.groupBy("product_key", "business_date").agg(
        sum_or_zero("units", data_type="bigint").alias("units")
    )
    prefix_sums = join_prefix_sums(
        promotion_runs(daily_promotion_units, ["product_key"]),
        comparison_periods(),
        daily_units,
        ["product_key"],
        ["units"],
    )
    promotion_totals = prefix_sums.groupBy(
        "promotion_key", "start_date", "end_date", "product_count"
    ).agg(
        *(
            sum_or_zero("units", F.col("span") == span, "bigint").alias(f"{span}_units")
            for span in SPANS
        )
    )
    run_days = F.datediff("end_date", "start_date") + 1
    return promotion_totals.withColumn(
        "lift",
        safe_ratio(
            F.col("run_units") / run_days, F.col("before_units") / COMPARISON_DAYS
        ),
    )


def promotion_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Report where each site missed a planned discount or applied a promotion outside its dates or items.

    A line is eligible for a planned run if it sells a listed product between the start and end dates, inclusive.
    Eligible lines are ``applied`` if they have the promotion key and ``missed`` otherwise; ineligible lines with
    the key are ``stray``. ``missed_discount`` is the amount customers overpaid.
    """
    plan = read_table(spark, source, "promotion_plan")
    # Collect planned runs into one row per product, so lines are joined once and exploded only for relevant runs.
    runs_by_product = (
        read_table(spark, source, "promotion_items")
        .join(plan.filter("start_date <= end_date"), "promotion_key")
        .groupBy("product_key")
        .agg(
            F.collect_set(F.struct("promotion_key", "start_date", "end_date")).alias(
                "runs"
            )
        )
    )
    is_valid_sale = all_not_null("site_number", "product_key", "business_date") & (
        F.col("single_units") > 0
    )
    lines = join_lookup(
        read_lines(spark, source).filter(is_valid_sale),
        stage(runs_by_product),
        ["product_key"],
        spread_by=["line_id"],
    )
    active_runs = F.filter(
        "runs", lambda run: F.col("business_date").between(run.start_date, run.end_date)
    )
    line_promotions = (
        lines.withColumnRenamed("promotion_key", "rung_up")
        .withColumn("covering", F.coalesce(active_runs["promotion_key"], F.array()))
        .withColumn(
            "promotion_key", F.explode(F.array_union("covering", F.array("rung_up")))
        )
        .filter(all_not_null("promotion_key"))
    )
    is_eligible = F.array_contains("covering", F.col("promotion_key"))
    is_applied = F.equal_null("promotion_key", "rung_up")
    site_totals = line_promotions.groupBy("promotion_key", "site_number").agg(
        F.count_if(is_eligible & is_applied).alias("applied_lines"),
        F.count_if(~is_applied).alias("missed_lines"),
        F.count_if(~is_eligible).alias("stray_lines"),
        sum_or_zero("sales_usd", ~is_applied).alias("missed_sales"),
        sum_or_zero("sales_usd", ~is_eligible).alias("stray_sales"),
    )
    return site_totals.join(
        plan.withColumn("planned", F.lit(True)), "promotion_key", "left"
    ).select(
        *site_totals.columns[:2],
        all_not_null("planned").alias("planned"),
        *site_totals.columns[2:],
        (F.col("missed_sales").cast("double") * F.col("discount_percent") / 100).alias(
            "missed_discount"
        ),
        safe_ratio(
            "applied_lines", F.col("applied_lines") + F.col("missed_lines")
        ).alias("compliance"),
    )


def promotion_runs(daily_df: DataFrame, product: list[str]) -> DataFrame:
    """Return one staged row per promotion and ``product``, with the promotion's date range and ``product_count``."""
    product_dates = (
        daily_df.filter(all_not_null("promotion_key"))
        .groupBy("promotion_key", *product)
        .agg(
            F.min("business_date").alias("first"), F.max("business_date").alias("last")
        )
    )
    run_aggregates = (
        F.min("first").alias("start_date"),
        F.max("last").alias("end_date"),
        F.count("*").alias("product_count"),
    )
    return stage(
        with_group_totals(product_dates, ["promotion_key"], *run_aggregates).drop(
            "first", "last"
        )
    )


def comparison_periods() -> dict[str, tuple[Column, Column]]:
    """Return the inclusive start and end dates of a promotion run and of the periods before and after it."""
    start = F.col("start_date")
    end = F.col("end_date")
    return {
        "run": (start, end),
        "before": (F.date_sub(start, COMPARISON_DAYS), F.date_sub(start, 1)),
        "after": (F.date_add(end, 1), F.date_add(end, COMPARISON_DAYS)),
    }

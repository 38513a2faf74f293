"""Sensitivity analyses for the business rules behind growth and same-site status."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import (
    growth_rate,
    safe_ratio,
    sum_or_zero,
    sum_money_columns,
)
from tillmarts.functions.lines import all_not_null
from tillmarts.functions.status import (
    CY_ONLY,
    EXCLUDED,
    PY_ONLY,
    SAME_SITE,
    is_liquor,
    liquor_status,
    units_status,
)
from tillmarts.operators.measures import LIQUOR_MEASURES, SALES, UNITS, minor, total_by
from tillmarts.operators.same_site import GROUP_KEYS, with_status
from tillmarts.plans.run import RunContext
from tillmarts.settings import LiquorRule, Settings
from tillmarts.sources.reader import Source

ALTERNATIVE_RULES = tuple(
    LiquorRule(*thresholds)
    for thresholds in product((10, 20, 30), (50, 75, 90), (50, 100, 200))
)


def extra_day_effect(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compare each category's reported growth with its 52-week growth, which excludes each year's extra day.

    The extra day is the Sunday on which the 365-day year starts. It forms a one-day reporting week. The current
    year's extra day is also the last day of the prior year, so its sales are double-counted.
    """
    settings = settings or Settings()
    sales_df = RunContext(spark, source, settings).aligned.withColumn(
        "extra", F.col("report_date") == settings.cy_start
    )
    category_totals_df = (
        total_by(sales_df, ["unified_category", "extra"], SALES)
        .groupBy("unified_category")
        .agg(
            *sum_money_columns(*SALES),
            *(
                sum_or_zero(name, F.col("extra")).alias(f"extra_{name}")
                for name in SALES
            ),
        )
    )
    sales_cy_52wk, sales_py_52wk = (
        F.col(name) - F.col(f"extra_{name}") for name in SALES
    )
    return category_totals_df.withColumns(
        {
            "growth": growth_rate(),
            "growth_52wk": safe_ratio(sales_cy_52wk - sales_py_52wk, sales_py_52wk),
        }
    )


def units_basis_gap(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Measure how non-liquor prior-year units and statuses would change if both years used single units."""
    sales_df = RunContext(spark, source, settings).aligned.filter(~is_liquor())
    sales_df = sales_df.withColumn(
        minor("single_units_py"), F.when(~F.col("is_cy"), F.col("single_units"))
    )
    measures = [*UNITS, "single_units_py"]
    groups_df = total_by(sales_df, GROUP_KEYS, measures)
    return groups_df.groupBy(
        "unified_category",
        units_status().alias("reported_status"),
        units_status(units_py="single_units_py").alias("restated_status"),
    ).agg(
        F.count("*").alias("group_count"),
        *(
            F.sum(name).cast(groups_df.schema[name].dataType).alias(name)
            for name in measures
        ),
    )


def liquor_threshold_sensitivity(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    rules: Sequence[LiquorRule] = ALTERNATIVE_RULES,
) -> DataFrame:
    """Compute liquor status counts and same-site sales under each of the given touch-button rules."""
    groups_df = (
        RunContext(spark, source, settings)
        .groups.filter(is_liquor())
        .select(*LIQUOR_MEASURES)
    )
    # An all-null placeholder row affects no totals but ensures every rule is reported even with no liquor sales.
    groups_df = groups_df.unionByName(
        spark.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    rule_fields = (
        ", ".join(f"{value} AS {name}" for name, value in asdict(rule).items())
        for rule in rules
    )
    rules_sql = ", ".join(f"struct({rule})" for rule in rule_fields)
    classified_df = groups_df.selectExpr(
        "*", f"explode(array({rules_sql})) AS rule"
    ).select(
        "rule.*",
        "sales_cy",
        "sales_py",
        F.when(all_not_null("sales_cy"), liquor_status(F.col("rule"))).alias("status"),
    )
    statuses = {
        "same_site": SAME_SITE,
        "cy_only": CY_ONLY,
        "py_only": PY_ONLY,
        "excluded": EXCLUDED,
    }
    return classified_df.groupBy("low_pct", "high_pct", "min_sales").agg(
        *(
            F.count_if(F.col("status") == status).alias(f"{name}_groups")
            for name, status in statuses.items()
        ),
        sum_or_zero("sales_cy", F.col("status") == SAME_SITE).alias("same_sales_cy"),
        sum_or_zero("sales_py", F.col("status") == SAME_SITE).alias("same_sales_py"),
    )


def status_transitions(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Count week-over-week status transitions to measure the stability of the same-site base."""
    settings = settings or Settings()
    groups_df = with_status(
        RunContext(spark, source, settings).groups.filter(all_not_null(*GROUP_KEYS)),
        settings.liquor,
    )
    # Also partition by day of week so that a mislabelled week end date cannot sort between two valid ones.
    series_window = Window.partitionBy(
        "site_number",
        "unified_category",
        "unified_sub_category",
        F.dayofweek("week_end_date"),
    )
    week_window = series_window.orderBy("week_end_date")
    has_next_week = F.lead("week_end_date").over(week_window) == F.date_add(
        "week_end_date", 7
    )
    transitions_df = groups_df.select(
        "unified_category",
        "week_end_date",
        F.col("same_site").alias("from_status"),
        F.when(has_next_week, F.lead("same_site").over(week_window))
        .otherwise("absent")
        .alias("to_status"),
    )
    counts_df = (
        transitions_df.filter(
            F.col("week_end_date") <= settings.weeks_earlier(1).cy_end
        )
        .groupBy("unified_category", "from_status", "to_status")
        .agg(F.count("*").alias("transitions"))
    )
    from_status_total = F.sum("transitions").over(
        Window.partitionBy("unified_category", "from_status")
    )
    return counts_df.withColumn("share", F.col("transitions") / from_status_total)

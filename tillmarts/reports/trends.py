"""Sales trend reports. All windows run over weekly aggregates, so their size is bounded by the number of weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import MONEY_TYPE, growth_rate, sum_or_zero
from tillmarts.functions.lines import all_not_null
from tillmarts.operators.measures import SALES
from tillmarts.plans.run import RunContext, read_calendar
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source, read_lines

FISCAL_LABELS = ["fiscal_year", "fiscal_period", "fiscal_week"]


def rolling_category_trend(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return weekly, trailing 4-week and trailing 13-week sales for both years by business unit and category."""
    series_keys = ["business_unit", "unified_category"]
    weekly_sales = (
        RunContext(spark, source, settings)
        .sales_by(*series_keys, "week_end_date")
        .filter(all_not_null("week_end_date"))
    )
    date_window = Window.partitionBy(*series_keys).orderBy(F.unix_date("week_end_date"))
    trailing_sums = {
        f"{name}_{num_weeks}wk": F.sum(name)
        .over(date_window.rangeBetween(1 - 7 * num_weeks, 0))
        .cast(MONEY_TYPE)
        for num_weeks in (4, 13)
        for name in SALES
    }
    return weekly_sales.withColumns(trailing_sums).withColumn(
        "growth_13wk", growth_rate("sales_cy_13wk", "sales_py_13wk")
    )


def fiscal_period_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return period-to-date, year-to-date and prior-year-to-date sales by week of the fiscal calendar."""
    calendar = (
        read_calendar(spark, source)
        .select("business_date", *FISCAL_LABELS)
        .filter(all_not_null(*FISCAL_LABELS))
    )
    series_keys = ["region", "unified_category"]
    weekly_sales = (
        read_lines(spark, source)
        .select(*series_keys, "business_date", "sales_usd")
        .join(F.broadcast(calendar), "business_date")
        .groupBy(*series_keys, *FISCAL_LABELS)
        .agg(sum_or_zero("sales_usd").alias("week_sales"))
    )
    # Duplicate each week into the next fiscal year to provide the prior-year comparison.
    exploded_sales = weekly_sales.withColumn("years_ago", F.explode(F.lit([0, 1])))
    reporting_year = F.col("fiscal_year").cast("bigint") + F.col("years_ago")

    def cumulative_sales(years_ago: int, *partition_keys: str) -> Column:
        window = Window.partitionBy(*series_keys, "year", *partition_keys).orderBy(
            "fiscal_week"
        )
        return (
            F.sum(F.when(F.col("years_ago") == years_ago, F.col("week_sales")))
            .over(window)
            .cast(MONEY_TYPE)
        )

    return (
        exploded_sales.withColumn("year", reporting_year)
        .withColumns(
            {
                "year_to_date": cumulative_sales(0),
                "prior_year_to_date": cumulative_sales(1),
            }
        )
        .filter(F.col("years_ago") == 0)
        .withColumn("period_to_date", cumulative_sales(0, "fiscal_period"))
        .select(
            *weekly_sales.columns,
            "period_to_date",
            "year_to_date",
            "prior_year_to_date",
        )
    )


def weekly_sales_anomalies(
    spark: SparkSession, source: Source, min_weeks: int = 13, deviations: int = 5
) -> DataFrame:
    """Find weekly sales more than ``deviations`` median absolute deviations from the site and category median."""
    series_keys = ["site_number", "unified_category"]
    histories = (
        read_lines(spark, source)
        .filter(all_not_null(*series_keys, "week_end_date", "sales_usd"))
        .groupBy(*series_keys, "week_end_date")
        .agg(F.sum("sales_usd").alias("week_sales"))
        .groupBy(*series_keys)
        .agg(F.collect_list(F.struct("week_end_date", "week_sales")).alias("weeks"))
        .filter(F.size("weeks") >= min_weeks)
    )

    def abs_deviation(sales: Column) -> Column:
        return F.abs(sales - F.col("median_sales"))

    weekly_sales = (
        histories.withColumn("median_sales", _lower_median(F.col("weeks.week_sales")))
        .withColumn(
            "median_deviation",
            _lower_median(F.transform("weeks.week_sales", abs_deviation)).cast(
                MONEY_TYPE
            ),
        )
        .select(*series_keys, F.inline("weeks"), "median_sales", "median_deviation")
    )
    nonzero_mad = F.nullif("median_deviation", F.lit(0))
    direction = F.when(F.col("week_sales") > F.col("median_sales"), "high").otherwise(
        "low"
    )
    return weekly_sales.filter(
        abs_deviation(F.col("week_sales")) > deviations * nonzero_mad
    ).withColumn("direction", direction)


def _lower_median(values: Column) -> Column:
    return F.get(F.sort_array(values), ((F.size("weeks") - 1) / 2).cast("int"))

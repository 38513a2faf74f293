"""Build a dense site, week and category spine so that reports can show weeks without sales.

The spine is exploded from one row per site instead of joined. Only reported categories and week end dates
are collected into arrays. The dates include the sales lines' own week labels, which may be incorrect, so
there are typically a hundred or so, and never more than the number of distinct dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmarts.functions.labels import site_week_key
from tillmarts.primitives.shuffles import task_count

SPINE_KEYS = ["site_number", "week_end_date", "unified_category"]


def site_spans(site_weeks: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per site, given the distinct site-weeks and the categories with reportable sales.

    ``weeks_present`` counts the site's weeks with reportable sales, from ``site_min_date`` to ``site_max_date``.
    ``chain_weeks`` and ``categories`` hold the values across all sites, and ``open_weeks`` holds the chain
    weeks within the site's date range. All arrays are sorted. ``site_weeks`` is scanned twice.
    """

    def collect_distinct(df: DataFrame, column: str) -> Column:
        return df.select(F.sort_array(F.collect_set(column))).scalar()

    def is_in_site_range(week: Column) -> Column:
        return week.between(F.col("site_min_date"), F.col("site_max_date"))

    return (
        site_weeks.groupBy("site_number")
        .agg(
            F.min("week_end_date").alias("site_min_date"),
            F.max("week_end_date").alias("site_max_date"),
            F.count("*").alias("weeks_present"),
        )
        .withColumn("chain_weeks", collect_distinct(site_weeks, "week_end_date"))
        .withColumn("categories", collect_distinct(categories, "unified_category"))
        .withColumn("open_weeks", F.filter("chain_weeks", is_in_site_range))
    )


def build_spine(spans: DataFrame, weeks: str = "open_weeks") -> DataFrame:
    """Generate one row per site, week in its ``weeks`` column and category, whether or not it had sales.

    Spark would size partitions from the small ``spans`` input, so it is first repartitioned for the exploded row count.
    """
    ((row_count,),) = spans.select(
        F.zeroifnull(F.sum(F.size(weeks) * F.size("categories")))
    ).collect()
    return (
        spans.repartition(
            task_count(spans.sparkSession, row_count), F.xxhash64("site_number")
        )
        .select("site_number", "categories", F.explode(weeks).alias("week_end_date"))
        .withColumn("site_week_key", site_week_key())
        .select(
            "site_week_key",
            "site_number",
            "week_end_date",
            F.explode("categories").alias("unified_category"),
        )
    )

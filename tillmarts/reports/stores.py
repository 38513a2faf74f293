"""Site-level reports on fixture performance, sales gaps and touch-button usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import growth_rate, safe_ratio, sum_money_columns
from tillmarts.functions.lines import all_not_null
from tillmarts.functions.status import is_liquor, is_wine
from tillmarts.operators.enrichment import FIXTURES, with_fixture_flags
from tillmarts.operators.measures import (
    LIQUOR_MEASURES,
    SALES,
    YEARS,
    measure_totals,
    minor,
    total_by,
)
from tillmarts.operators.same_site import GROUP_KEYS, MATCH_KEYS, has_status
from tillmarts.operators.spine import SPINE_KEYS, site_spans
from tillmarts.operators.years import current_year_fact
from tillmarts.plans.run import RunContext
from tillmarts.primitives.lookups import join_lookup
from tillmarts.primitives.ranking import with_running_sums
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source
from tillmarts.sources.scratch import stage


def wine_fixture_performance(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compare wine sales at sites with and without each fixture type, including exact median site sales."""
    run = RunContext(spark, source, settings)
    wine_sales = run.sales.filter(is_wine() & all_not_null("site_number"))
    site_sales = with_fixture_flags(
        total_by(wine_sales, ["site_number"], SALES), run.table("site_fixtures")
    )
    site_sales = site_sales.unpivot(
        ["site_number", *SALES], FIXTURES, "fixture", "equipped"
    )
    ranked_sites = with_running_sums(
        site_sales, ["fixture", "equipped"], ["sales_cy", "site_number"], place=F.lit(1)
    )
    is_median_row = F.abs(2 * F.col("place") - F.col("place_total") - 1) <= 1
    median = F.avg(F.when(is_median_row, F.col("sales_cy"))).cast("double")
    return (
        ranked_sites.groupBy("fixture", "equipped")
        .agg(
            F.count("*").alias("site_count"),
            *sum_money_columns(*SALES),
            median.alias("median_site_sales"),
        )
        .withColumn("growth", growth_rate())
    )


def sales_per_site_week(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return average sales per active site by week and category, including active sites with no category sales.

    Site counts are derived from each site's date range, which avoids building the site-week table.
    """
    weekly_sales = _spine_cells(RunContext(spark, source, settings))
    reportable = weekly_sales.filter("reportable")
    spans = stage(
        site_spans(
            reportable.select("site_number", "week_end_date").distinct(), reportable
        )
    )

    group_keys = ["week_end_date", "unified_category"]
    active_site_counts = (
        spans.select("categories", F.explode("open_weeks").alias("week_end_date"))
        .groupBy("week_end_date", "categories")
        .agg(F.count("*").alias("active_sites"))
        .select(
            "week_end_date",
            F.explode("categories").alias("unified_category"),
            "active_sites",
        )
    )
    active_site_sales = weekly_sales.join(
        spans.select("site_number", "site_min_date", "site_max_date"), "site_number"
    ).filter(
        F.col("week_end_date").between(F.col("site_min_date"), F.col("site_max_date"))
    )
    weekly_totals = (
        active_site_counts.unionByName(active_site_sales, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("active_sites").alias("active_sites"),
            *(
                F.count_if(F.col(f"sales_{year}") > 0).alias(f"selling_sites_{year}")
                for year in YEARS
            ),
            *sum_money_columns(*SALES),
        )
    )
    averages = {f"avg_{name}": safe_ratio(name, "active_sites") for name in SALES}
    return weekly_totals.filter(all_not_null("active_sites")).withColumns(averages)


def zero_sales_streaks(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    min_weeks: int = 3,
) -> DataFrame:
    """Find consecutive weeks in which an active site stopped selling a category, e.g. after losing a licence.

    A streak is the gap between a selling week and the next one, or the end of the site's date range. Its
    length is counted in weeks of the site-week table, without generating the zero-sales rows.
    """
    run = RunContext(spark, source, settings)
    weekly_sales = _spine_cells(run)
    reportable = weekly_sales.filter("reportable")
    # The unpartitioned window is safe: there is one row per date regardless of sales volume.
    weeks = reportable.select("week_end_date").distinct()
    weeks = F.broadcast(
        stage(
            weeks.withColumn(
                "place", F.row_number().over(Window.orderBy("week_end_date"))
            )
        )
    )
    site_ranges = reportable.join(weeks, "week_end_date").groupBy("site_number")
    site_ranges = site_ranges.agg(
        F.min("place").alias("opened"), F.max("place").alias("closed")
    )

    next_sale_index = F.lead("place").over(
        Window.partitionBy("site_number", "unified_category").orderBy("place")
    )
    gaps = (
        _selling_weeks(weekly_sales, run.current_year)
        .join(weeks, "week_end_date")
        .join(site_ranges, "site_number")
        .filter("place BETWEEN opened AND closed")
        .withColumn("next_place", next_sale_index)
        .withColumns(
            {
                "first": F.col("place") + 1,
                "last": F.coalesce(F.col("next_place") - 1, "closed"),
            }
        )
        .withColumns(
            {
                "idle_weeks": F.col("last") - F.col("place"),
                "resumed": all_not_null("next_place"),
            }
        )
        .filter(F.col("idle_weeks") >= min_weeks)
    )
    streaks = gaps.join(weeks.toDF("first_week", "first"), "first").join(
        weeks.toDF("last_week", "last"), "last"
    )
    return streaks.select(
        "site_number",
        "unified_category",
        "first_week",
        "last_week",
        "idle_weeks",
        "resumed",
    )


def _spine_cells(run: RunContext) -> DataFrame:
    """Aggregate and checkpoint sales by site, week and category, with a ``reportable`` flag.

    ``net_units`` is the maximum current-year unit total of any sub-category; ``line_units`` is that of any line.
    """
    units = minor("units_cy")
    return stage(
        run.sales.filter(all_not_null("site_number", "week_end_date"))
        .groupBy(*GROUP_KEYS)
        .agg(
            *measure_totals(LIQUOR_MEASURES),
            F.sum(units).alias("net_units"),
            F.max(units).alias("line_units"),
        )
        .withColumn(
            "rated",
            all_not_null("unified_sub_category") & has_status(run.settings.liquor),
        )
        # Each site-week now has one row per sub-category. The window and the aggregation share this shuffle.
        .repartition("site_number", "week_end_date")
        .withColumn(
            "reportable", F.bool_or("rated").over(Window.partitionBy(*MATCH_KEYS))
        )
        .groupBy(*SPINE_KEYS)
        .agg(
            *sum_money_columns(*SALES),
            *(
                F.max(name).alias(name)
                for name in ("reportable", "net_units", "line_units")
            ),
        )
    )


def _selling_weeks(weekly_sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the site, week and category keys that have a weekly fact row with positive units.

    Positive net units guarantee such a row, so the wide fact rows are built only where returns offset or exceed sales.
    """
    is_net_positive = F.col("net_units") > 0
    ambiguous_keys = weekly_sales.filter(
        (F.col("line_units") > 0) & ~is_net_positive
    ).select(*SPINE_KEYS)
    fact = current_year_fact(
        join_lookup(
            lines, ambiguous_keys, SPINE_KEYS, "left_semi", spread_by=["line_id"]
        )
    )
    return (
        weekly_sales.filter(is_net_positive)
        .select(*SPINE_KEYS)
        .union(fact.filter("units_cy > 0").select(*SPINE_KEYS).distinct())
    )


def touch_button_offenders(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find sites with a high touch-button share of liquor sales in at least half of their trading weeks."""
    settings = settings or Settings()
    liquor_sales = RunContext(spark, source, settings).sales.filter(
        is_liquor() & all_not_null("site_number", "week_end_date")
    )
    is_trading_week = F.col("sales_cy") > 0
    has_high_share = is_trading_week & (
        F.col("tb_sales_cy") * 100 >= F.col("sales_cy") * settings.liquor.low_pct
    )
    site_totals = (
        total_by(liquor_sales, ["site_number", "week_end_date"], LIQUOR_MEASURES)
        .groupBy("site_number")
        .agg(
            F.count_if(is_trading_week).alias("trading_weeks"),
            F.count_if(has_high_share).alias("heavy_weeks"),
            F.max(F.when(has_high_share, F.col("week_end_date"))).alias(
                "last_heavy_week"
            ),
            *sum_money_columns("tb_sales_cy", "sales_cy", "tb_sales_py", "sales_py"),
        )
    )
    flagged_sites = site_totals.filter(
        (F.col("heavy_weeks") > 0)
        & (2 * F.col("heavy_weeks") >= F.col("trading_weeks"))
    )
    shares = {
        f"tb_prcnt_{year}": safe_ratio(f"tb_sales_{year}", f"sales_{year}")
        for year in YEARS
    }
    return flagged_sites.withColumns(shares).drop("tb_sales_py", "sales_py")

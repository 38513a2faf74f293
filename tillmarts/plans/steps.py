"""Standalone jobs for each step of the refresh, used to trace how a published figure was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.status import is_liquor, is_wine, is_liquor_traded
from tillmarts.operators.calendar import two_year_calendar, with_reporting_windows
from tillmarts.operators.enrichment import enrich, reportable_fact
from tillmarts.operators.measures import FACT_MEASURES, SALES, YEARS
from tillmarts.operators.same_site import (
    GROUP_KEYS,
    MATCH_KEYS,
    with_touch_button_shares,
)
from tillmarts.operators.sites import is_recent
from tillmarts.operators.spine import build_spine
from tillmarts.operators.years import (
    FACT_KEYS,
    current_year_fact,
    sum_fact,
    weekly_fact,
)
from tillmarts.plans.run import RunContext
from tillmarts.plans.star import StarSchemaBuilder, build_summary
from tillmarts.settings import WINE, Settings
from tillmarts.sources.reader import Source, read_table


def reporting_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current-year, prior-year and 13-week windows for a run on each calendar date."""
    return with_reporting_windows(
        read_table(spark, source, "calendar_days").selectExpr(
            "calendar_date AS run_date"
        )
    )


def fiscal_calendar(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the two-year fiscal calendar, mapping each date to the same weekday a year earlier."""
    settings = settings or Settings()
    return two_year_calendar(RunContext(spark, source, settings).calendar, settings)


def franchise_sites(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the full-franchise records from the site master, with region and business unit."""
    return RunContext(spark, source, settings).franchises.entries


def business_unit_resolve(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Count lines by site, region, POS-reported business unit and resolved business unit."""
    run = RunContext(spark, source, settings)
    resolved = run.franchises.resolve_business_unit(
        run.lines.withColumn("sent_unit", F.col("business_unit"))
    )
    return resolved.groupBy("site_number", "region", "sent_unit", "business_unit").agg(
        F.count("*").alias("line_count")
    )


def scoped_lines(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return both years' age-restricted lines that have a business unit, with current- and prior-year flags."""
    settings = settings or Settings()
    return RunContext(spark, source, settings).scoped.select(
        "line_id",
        "loaded_at",
        "site_number",
        "region",
        "business_unit",
        "business_date",
        "unified_category",
        "product_key",
        "single_units",
        "sales_usd",
        (F.col("business_date") >= settings.cy_start).alias("in_cy"),
        (F.col("business_date") <= settings.py_end).alias("in_py"),
    )


def sales_current_year(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Sum current-year units and sales by site, week, item and promotion, using the lines' own week labels."""
    return current_year_fact(RunContext(spark, source, settings).current_year)


def sales_prior_year_aligned(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return prior-year units and sales, aligned to the fiscal weeks 364 days later."""
    settings = settings or Settings()
    # The date predicate is redundant with the flag, but unlike the flag it can be pushed down to the scan.
    is_py = ~F.col("is_cy") & (F.col("business_date") <= settings.py_end)
    return sum_fact(
        RunContext(spark, source, settings).sales.filter(is_py),
        ["units_py", "sales_py"],
    )


def sales_cy_py_union(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the union of current- and prior-year weekly rows, with the other year's measures set to 0."""
    sales = RunContext(spark, source, settings).sales.withColumn(
        "period", F.when(F.col("is_cy"), "CY").otherwise("PY")
    )
    return sum_fact(sales, FACT_MEASURES, [*FACT_KEYS, "period"])


def sales_cy_py_combined(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the weekly fact table: current- and prior-year measures by site, week, item and promotion."""
    return weekly_fact(RunContext(spark, source, settings).sales)


def brand_desc(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the reporting brand name and both years' sales for each category, brand and manufacturer."""
    return RunContext(spark, source, settings).sales_by(
        "unified_category", "brand", "manufacturer", "brand_desc"
    )


def touch_button_share(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the share of sales entered with generic liquor touch buttons, by site, week and sub-category."""
    return with_touch_button_shares(RunContext(spark, source, settings).groups)


def liquor_site_flags(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Flag whether each site, week and liquor sub-category qualifies as traded in each year (1 or 0)."""
    settings = settings or Settings()
    flags = [
        is_liquor_traded(year, settings.liquor).cast("int").alias(f"liquor_site_{year}")
        for year in YEARS
    ]
    liquor_groups = touch_button_share(spark, source, settings).filter(is_liquor())
    return liquor_groups.select(
        *MATCH_KEYS, *SALES, "tb_prcnt_cy", "tb_prcnt_py", *flags
    )


def same_site_status(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Classify each site, week and sub-category as traded in one or both years. Liquor must be barcode-scanned."""
    return RunContext(spark, source, settings).statuses.select(*GROUP_KEYS, "same_site")


def same_site_filtered(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each reportable weekly fact row once, without the join fan-out found in enriched sales."""
    run = RunContext(spark, source, settings)
    return reportable_fact(run.sales, run.settings.liquor)


def enriched_sales(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Enrich the reportable weekly fact rows with brand group, site fixtures and same-site status."""
    run = RunContext(spark, source, settings)
    return enrich(
        run.sales,
        run.settings.liquor,
        run.table("brand_mapping"),
        run.table("site_fixtures"),
    )


def franchise_flag(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Flag each site with sales in either year: 'Y' for a full franchise, otherwise 'N'."""
    run = RunContext(spark, source, settings)
    return run.franchises.flag(run.sales_by("site_number"))


def site_status_13wk(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each site's trading status and units over the last 13 weeks for all categories except wine."""
    settings = settings or Settings()
    run = RunContext(spark, source, settings)
    return (
        StarSchemaBuilder(run, build_summary(run, ["site"], only=is_recent(settings)))
        .site_units()
        .filter(~is_wine())
    )


def site_status_52wk(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each site's wine trading status and units over the full year."""
    run = RunContext(spark, source, settings)
    return (
        StarSchemaBuilder(
            run, build_summary(run, ["site"], only=run.sub_categories.used_by(WINE))
        )
        .site_units()
        .filter(is_wine())
    )


def site_active_range(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each site's first and last reportable week, and the number of chain-wide weeks missing in between."""
    spans = StarSchemaBuilder.of(
        RunContext(spark, source, settings), ["site_week"]
    ).site_spans()
    weeks_missing = (F.size("open_weeks") - F.col("weeks_present")).alias(
        "weeks_missing"
    )
    return spans.select(
        "site_number", "site_min_date", "site_max_date", "weeks_present", weeks_missing
    )


def site_week_grid(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return every combination of site, reported week and category, including weeks outside a site's active range."""
    return build_spine(
        StarSchemaBuilder.of(
            RunContext(spark, source, settings), ["site_week"]
        ).site_spans(),
        weeks="chain_weeks",
    )

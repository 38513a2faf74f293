"""Reconciliation and integrity checks for the refresh outputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import sum_or_zero
from tillmarts.functions.labels import site_week_key
from tillmarts.functions.lines import all_not_null
from tillmarts.functions.status import EXCLUDED, is_liquor
from tillmarts.operators.enrichment import count_enriched
from tillmarts.operators.measures import SALES, YEARS, total_by
from tillmarts.operators.same_site import MATCH_KEYS, with_status
from tillmarts.plans.run import RunContext
from tillmarts.plans.star import StarSchemaBuilder
from tillmarts.primitives.frames import union_all
from tillmarts.primitives.lookups import join_lookup
from tillmarts.primitives.ranking import first_row_per_group
from tillmarts.settings import YEAR_DAYS, Settings
from tillmarts.sources.reader import Source
from tillmarts.sources.scratch import stage

# Join keys that reports use between enriched sales and each published table.
JOIN_KEYS = {
    "product": ["product_key"],
    "site": ["site_number", "unified_category"],
    "date": ["week_end_date"],
    "site_week": ["site_week_key", "unified_category"],
    "promotion": ["promotion_key"],
}


def sales_reconciliation(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Reconcile every POS line in each year it falls in, as either reported or dropped at a specific step."""
    settings = settings or Settings()
    run = RunContext(spark, source, settings)
    business_date = F.col("business_date")
    periods = (
        F.when(business_date == settings.cy_start, F.lit(["CY", "PY"]))
        .when(business_date.between(settings.cy_start, settings.cy_end), F.lit(["CY"]))
        .when(business_date.between(settings.py_start, settings.py_end), F.lit(["PY"]))
        .otherwise(F.lit(["none"]))
    )
    shifted_calendar_df = run.calendar.select(
        F.date_sub(business_date, YEAR_DAYS).alias("business_date"),
        F.struct("week_end_date").alias("year_later"),
    )
    is_py = F.col("period") == "PY"
    lines_df = (
        run.franchises.mark_known_unit(run.lines)
        .join(F.broadcast(shifted_calendar_df), "business_date", "left")
        .withColumn("period", F.explode(periods))
        .withColumn(
            "week_end_date",
            F.when(is_py, F.col("year_later.week_end_date")).otherwise(
                F.col("week_end_date")
            ),
        )
    )
    outcome = (
        F.when(F.col("period") == "none", "outside_window")
        .when(
            F.isnull("unified_category")
            | ~F.col("unified_category").isin(*settings.categories),
            "other_category",
        )
        .when(~F.col("has_unit"), "no_business_unit")
        .when(is_py & F.isnull("year_later"), "no_calendar_day")
        .when(~all_not_null(*MATCH_KEYS), "no_status")
        .when(~is_liquor(), "reported")
    )

    # Only liquor lines still lack an outcome, so only they keep their join keys through the shuffle.
    pending_keys = [
        F.when(F.isnull("outcome"), F.col(key)).alias(key) for key in MATCH_KEYS
    ]
    totals = lines_df.withColumn("outcome", outcome).groupBy(
        "period", "outcome", *pending_keys
    )
    totals = totals.agg(
        F.count("*").alias("line_count"), F.sum("sales_usd").alias("amount")
    )
    return (
        totals.join(
            run.excluded.withColumn("verdict", F.lit("no_status")), MATCH_KEYS, "left"
        )
        .groupBy(
            "period",
            F.coalesce("outcome", "verdict", F.lit("reported")).alias("outcome"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def redelivery_overstatement(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Measure the sales overstated per category because the refresh does not deduplicate redelivered lines.

    ``excess_cy`` and ``excess_py`` are the amounts that keeping only each line's latest delivery would remove.
    """
    run = RunContext(spark, source, settings)
    redelivered_df = (
        run.lines.groupBy("line_id")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"), F.count("*").alias("deliveries")
        )
        .filter(F.col("deliveries") > 1)
    )
    lines_df = join_lookup(
        run.lines, stage(redelivered_df), ["line_id"], spread_by=["loaded_at"]
    )
    # For the few redelivered lines, count every delivery as excess and then subtract the latest one.
    latest_df = first_row_per_group(
        lines_df.filter(F.col("loaded_at") == F.col("last_loaded_at")), ["line_id"]
    )
    weighted_df = lines_df.withColumns(
        {"reported": F.lit(1), "excess": all_not_null("deliveries").cast("int")}
    ).unionByName(latest_df.withColumns({"reported": F.lit(0), "excess": F.lit(-1)}))
    totals_df = total_by(
        replace(run, lines=weighted_df).aligned,
        ["unified_category", "reported", "excess"],
        SALES,
    )
    return totals_df.groupBy("unified_category").agg(
        *(sum_or_zero(F.col(name) * F.col("reported")).alias(name) for name in SALES),
        *(
            sum_or_zero(F.col(f"sales_{year}") * F.col("excess")).alias(
                f"excess_{year}"
            )
            for year in YEARS
        ),
    )


def shared_sub_category_audit(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Measure how much enriched sales are overstated because the status join key omits the category.

    ``doubled`` sales have their own status and are duplicated for each sub-category with the same name in
    another category. ``let_in`` sales are excluded liquor, retained only because of such a match.
    """
    settings = settings or Settings()
    groups_df = with_status(
        RunContext(spark, source, settings).groups.filter(all_not_null(*MATCH_KEYS)),
        settings.liquor,
    )
    is_included = F.col("same_site") != EXCLUDED
    # Each window partition has at most one row per reported category.
    collision_count = F.count_if(is_included).over(
        Window.partitionBy(*MATCH_KEYS)
    ) - is_included.cast("int")
    affected_df = groups_df.withColumn("namesakes", collision_count).filter(
        F.col("namesakes") > 0
    )
    return affected_df.groupBy("unified_category", "unified_sub_category").agg(
        F.count("*").alias("group_count"),
        *(
            sum_or_zero(F.col(name) * F.col("namesakes"), condition).alias(
                f"{effect}_{name}"
            )
            for effect, condition in [
                ("doubled", is_included),
                ("let_in", ~is_included),
            ]
            for name in SALES
        ),
    )


def calendar_gap_impact(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find current-year dates that lose their prior-year sales to a calendar gap, and report which join fails."""
    settings = settings or Settings()
    run = RunContext(spark, source, settings)
    required_dates_df = (
        run.scoped.filter(F.col("business_date") <= settings.py_end)
        .groupBy(F.date_add("business_date", YEAR_DAYS).alias("calendar_date"))
        .agg(
            F.count("*").alias("lost_lines"),
            sum_or_zero("sales_usd").alias("lost_sales"),
        )
    )
    calendar_joins = {
        "no_day": ("calendar_days", "calendar_date"),
        "no_week": ("fiscal_weeks", "fiscal_week_key"),
        "no_period": ("fiscal_periods", "fiscal_period_key"),
    }
    for reason, (table, key) in calendar_joins.items():
        required_dates_df = required_dates_df.join(
            run.table(table).withColumn(reason, F.lit(False)), key, "left"
        )
    reason = F.coalesce(
        *(F.when(F.isnull(reason), reason) for reason in calendar_joins)
    )
    return required_dates_df.select(
        "calendar_date", reason.alias("reason"), "lost_lines", "lost_sales"
    ).filter(all_not_null("reason"))


def star_integrity_check(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Count the enriched sales rows with zero, one or multiple matches in each of the five star schema tables."""
    run = RunContext(spark, source, settings)
    sales = count_enriched(
        run.sales,
        run.settings.liquor,
        run.table("brand_mapping"),
        run.table("site_fixtures"),
    )
    builder = StarSchemaBuilder.of(run)
    tables = {name: builder.table(name) for name in JOIN_KEYS}
    return count_matches(sales.withColumn("site_week_key", site_week_key()), tables)


def count_matches(sales: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum the ``rows`` counts in ``sales`` by number of matches in each table, without joining.

    Both sides are aggregated to a count per key, so a key that is skewed on both sides produces only one row.
    """
    key_columns = list(
        dict.fromkeys(column for name in tables for column in JOIN_KEYS[name])
    )
    key_dfs = [
        sales.select(
            F.explode(F.lit(list(tables))).alias("table_name"), *key_columns, "rows"
        )
    ]
    for name, table_df in tables.items():
        key_dfs.append(
            table_df.select(
                F.lit(name).alias("table_name"),
                *JOIN_KEYS[name],
                F.lit(1).alias("table"),
            )
        )
    # Add a placeholder row per table, counted on neither side, so every table is reported even with no sales.
    key_dfs.append(
        sales.sparkSession.range(1).select(
            F.explode(F.lit(list(tables))).alias("table_name")
        )
    )

    def is_join_key(column: str) -> Column:
        return F.col("table_name").isin(
            [name for name, keys in JOIN_KEYS.items() if column in keys]
        )

    key_counts_df = (
        union_all(key_dfs)
        .groupBy(
            "table_name",
            *(
                F.when(is_join_key(column), F.col(column)).alias(column)
                for column in key_columns
            ),
        )
        .agg(F.sum("rows").alias("sales"), F.count("table").alias("table"))
    )
    has_key = reduce(
        and_, (all_not_null(column) | ~is_join_key(column) for column in key_columns)
    )
    match_count = F.col("table")
    return key_counts_df.groupBy("table_name").agg(
        sum_or_zero("sales", ~has_key, "bigint").alias("null_key_rows"),
        sum_or_zero("sales", has_key & (match_count == 0), "bigint").alias(
            "orphan_rows"
        ),
        sum_or_zero("sales", has_key & (match_count == 1), "bigint").alias(
            "single_rows"
        ),
        sum_or_zero("sales", has_key & (match_count > 1), "bigint").alias(
            "ambiguous_rows"
        ),
        sum_or_zero(F.col("sales") * match_count, has_key, "bigint").alias(
            "matched_pairs"
        ),
    )

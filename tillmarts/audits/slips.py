"""Checks for anomalies that pass schema validation: near-miss labels, price outliers and missing days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.amounts import MONEY_TYPE, from_cents, safe_ratio, sum_or_zero
from tillmarts.functions.lines import all_not_null, is_paid_sale, unit_price_cents
from tillmarts.primitives.frames import union_all
from tillmarts.primitives.lookups import join_lookup
from tillmarts.settings import UNKNOWN_UNIT, Settings
from tillmarts.sources.reader import Source, read_lines, read_table
from tillmarts.sources.scratch import stage


def near_miss_labels(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find labels that fail to match a rule only because of case, spacing or punctuation, and total their lines.

    The rules compare strings exactly: 'beer' is not reported, 'UNKNOWN' counts as a real business unit,
    'Tb Liquor' counts as scanned, and a store in a misspelt division is not treated as a franchise.
    """
    settings = settings or Settings()
    line_columns = ["unified_category", "business_unit", "item_desc", "site_number"]
    grouped_lines = read_lines(spark, source).groupingSets(
        [[column] for column in line_columns], *line_columns
    )
    value_totals_df = stage(
        grouped_lines.agg(
            F.count("*").alias("line_count"), F.sum("sales_usd").alias("amount")
        )
    )
    divisions_df = (
        read_table(spark, source, "site_info")
        .select("site_number", "division_desc")
        .distinct()
    )

    near_miss_dfs = [
        _find_near_misses(value_totals_df, "unified_category", settings.categories),
        _find_near_misses(value_totals_df, "business_unit", [UNKNOWN_UNIT]),
        _find_near_misses(
            value_totals_df, "item_desc", [settings.touch_button_marker], anywhere=True
        ),
        _find_near_misses(
            divisions_df.join(value_totals_df, "site_number", "left"),
            "division_desc",
            settings.franchise_divisions,
        ),
    ]
    return (
        union_all(near_miss_dfs)
        .groupBy("column_name", "label", "expected")
        .agg(
            sum_or_zero("line_count", data_type="bigint").alias("line_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def _find_near_misses(
    df: DataFrame, column: str, expected_labels: Sequence[str], anywhere: bool = False
) -> DataFrame:
    """Return rows whose ``column`` matches one of ``expected_labels`` only after normalization.

    Normalization uppercases the text and keeps only letters and digits. Set ``anywhere`` to match substrings.
    """

    def normalize(text: Column) -> Column:
        return F.upper(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))

    def matches(text: Column, target: Column) -> Column:
        return text.contains(target) if anywhere else text == target

    label, expected = F.col(column), F.col("expected")
    return (
        df.withColumn(
            "expected", F.explode(F.lit(list(expected_labels)).cast("array<string>"))
        )
        .filter(
            matches(normalize(label), normalize(expected)) & ~matches(label, expected)
        )
        .select(
            F.lit(column).alias("column_name"),
            label.alias("label"),
            "expected",
            "line_count",
            "amount",
        )
    )


def price_outlier_lines(
    spark: SparkSession, source: Source, factor: int = 30
) -> DataFrame:
    """Find lines priced at least ``factor`` times the product's usual unit price, e.g. cents sent as dollars.

    The usual price is the product's modal price, with ties resolved to the lowest. ``excess_sales`` is the
    line's sales minus its value at the usual price.
    """
    sales_df = read_lines(spark, source).filter(
        all_not_null("product_key") & is_paid_sale()
    )
    sales_df = sales_df.withColumn("cents", unit_price_cents()).filter(
        F.col("cents") > 0
    )
    modal_cents = F.min(F.struct(-F.col("count"), "cents")).cents
    # Limit the lookup to the few products that have an outlier.
    outlier_products_df = (
        sales_df.groupBy("product_key", "cents")
        .count()
        .groupBy("product_key")
        .agg(modal_cents.alias("usual_cents"), F.max("cents").alias("highest_cents"))
        .filter(F.col("highest_cents") >= factor * F.col("usual_cents"))
    )
    candidates_df = join_lookup(
        sales_df,
        stage(outlier_products_df),
        ["product_key"],
        "inner",
        spread_by=["line_id"],
    )
    usual_price = from_cents("usual_cents")
    return candidates_df.filter(F.col("cents") >= factor * F.col("usual_cents")).select(
        "line_id",
        "loaded_at",
        "site_number",
        "business_date",
        "product_key",
        "single_units",
        "sales_usd",
        usual_price.alias("usual_price"),
        (F.col("sales_usd") - usual_price * F.col("single_units"))
        .cast(MONEY_TYPE)
        .alias("excess_sales"),
    )


def feed_completeness(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    weeks: int = 8,
) -> DataFrame:
    """Check each site's feed completeness for the latest reporting week against the preceding ``weeks`` weeks.

    A site is 'silent' if it has no lines that week, 'thin' if it has lines on fewer than half its usual days,
    and 'complete' otherwise. Usual days and sales are averages over the earlier weeks in which it had lines.
    """
    settings = settings or Settings()
    business_date = F.col("business_date")
    weeks_back = F.floor(F.datediff(F.lit(settings.cy_end), business_date) / 7)
    in_lookback_window = (business_date > settings.weeks_earlier(weeks + 1).cy_end) & (
        business_date <= settings.cy_end
    )
    site_weeks_df = (
        read_lines(spark, source)
        .filter(all_not_null("site_number") & in_lookback_window)
        .groupBy("site_number", weeks_back.alias("weeks_back"))
        .agg(
            F.count_distinct("business_date").alias("days"),
            sum_or_zero("sales_usd").alias("sales"),
            F.max("business_date").alias("last_date"),
        )
    )
    is_latest_week = F.col("weeks_back") == 0
    site_stats_df = site_weeks_df.groupBy("site_number").agg(
        F.max("last_date").alias("last_date"),
        sum_or_zero("days", is_latest_week, "bigint").alias("week_days"),
        safe_ratio(
            sum_or_zero("days", ~is_latest_week, "bigint"), F.count_if(~is_latest_week)
        ).alias("usual_days"),
        sum_or_zero("sales", is_latest_week).alias("week_sales"),
        safe_ratio(
            sum_or_zero("sales", ~is_latest_week), F.count_if(~is_latest_week)
        ).alias("usual_sales"),
    )
    active_days = F.col("week_days")
    feed_status = (
        F.when(active_days == 0, "silent")
        .when(2 * active_days < F.col("usual_days"), "thin")
        .otherwise("complete")
    )
    return site_stats_df.withColumn("verdict", feed_status)

"""Enrich sales with the manually maintained brand group and store fixture lookups.

Both lookups contain duplicate keys. The published tables count a sale once per matching row, so these
joins preserve that fan-out; ``lookup_fanout_audit`` lists the keys to clean up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmarts.functions.labels import reporting_brand, site_week_key, year_week_label
from tillmarts.functions.status import EXCLUDED
from tillmarts.operators.measures import (
    FACT_MEASURES,
    LIQUOR_MEASURES,
    STATUS_MEASURES,
    UNITS,
    from_minor_units,
    minor,
    minor_sums,
)
from tillmarts.operators.same_site import (
    GROUP_KEYS,
    MATCH_KEYS,
    filter_matchable_sales,
    sum_with_status,
    with_status_count,
)
from tillmarts.operators.years import FACT_KEYS, aggregate_fact
from tillmarts.primitives.lookups import fits_in_broadcast, join_lookup
from tillmarts.primitives.shuffles import TASK_COLUMN
from tillmarts.settings import LiquorRule

BRAND_KEYS = ["country", "unified_category", "brand_desc"]
FIXTURES = ["wine_fixture", "pb_rack", "breezer_cooler", "standing_cooler"]

# Defaults shown in reports when a lookup has no matching row or a null value.
OTHER_BRANDS = "Other"
FIXTURE_DEFAULTS = {**dict.fromkeys(FIXTURES, "No"), "fixture_group": "None"}


def brand_groups(brand_mapping: DataFrame) -> DataFrame:
    """Rename the brand mapping's category column to match the sales schema."""
    return brand_mapping.withColumnRenamed("category", "unified_category")


def with_brand_group(df: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Add ``brand_group``, producing one row per mapping match and defaulting to 'Other'."""
    return join_lookup(df, brand_groups(brand_mapping), BRAND_KEYS).fillna(
        {"brand_group": OTHER_BRANDS}
    )


def weight_by_brand_matches(sales: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Multiply each line's units by the fan-out it would have in ``with_brand_group``.

    Only brands with duplicate keys in the mapping are joined.
    """
    duplicate_counts = _count_duplicate_keys(brand_groups(brand_mapping), BRAND_KEYS)
    joined = join_lookup(
        sales,
        duplicate_counts,
        BRAND_KEYS,
        spread_by=["line_id"],
        small=fits_in_broadcast(brand_mapping),
    )
    weighted_units = {
        minor(name): F.expr(f"{minor(name)} * coalesce(_rows, 1)") for name in UNITS
    }
    return joined.withColumns(weighted_units).drop("_rows")


def with_fixture_flags(sites: DataFrame, site_fixtures: DataFrame) -> DataFrame:
    """Add a flag for each of ``FIXTURES``: true if any lookup row for the site is 'yes' or 'y' (case-insensitive)."""
    flag_exprs = (
        F.bool_or(F.col(fixture).rlike(r"\A *(?i:y|yes) *\z")).alias(fixture)
        for fixture in FIXTURES
    )
    flags = site_fixtures.groupBy("site_number").agg(*flag_exprs)
    return sites.join(flags, "site_number", "left").fillna(False, FIXTURES)


def reportable_fact(sales: DataFrame, rule: LiquorRule) -> DataFrame:
    """Return weekly fact rows that match a status, without fan-out. The sums and statuses share one shuffle."""
    fact = aggregate_fact(
        filter_matchable_sales(sales),
        minor_sums(STATUS_MEASURES),
        spread_by=["site_number"],
    )
    reportable = with_status_count(fact, rule, [TASK_COLUMN, *MATCH_KEYS]).filter(
        "status_count > 0"
    )
    measures = (
        from_minor_units(name, F.col(minor(name))).alias(name) for name in FACT_MEASURES
    )
    return reportable.select(
        *FACT_KEYS, *measures, reporting_brand().alias("brand_desc")
    )


def count_enriched(
    sales: DataFrame,
    rule: LiquorRule,
    brand_mapping: DataFrame,
    site_fixtures: DataFrame,
) -> DataFrame:
    """Count the ``rows`` that ``enrich`` returns per group, brand, product and promotion, without materializing them."""
    fact = aggregate_fact(
        filter_matchable_sales(sales),
        minor_sums(LIQUOR_MEASURES),
        spread_by=["site_number"],
    )
    keys = [
        *GROUP_KEYS,
        "country",
        reporting_brand().alias("brand_desc"),
        "product_key",
        "promotion_key",
    ]
    sums = (F.sum(minor(name)).alias(minor(name)) for name in LIQUOR_MEASURES)
    aggregated = fact.groupBy(TASK_COLUMN, *keys).agg(F.count("*").alias("rows"), *sums)
    row_counts = with_status_count(aggregated, rule, [TASK_COLUMN, *MATCH_KEYS]).drop(
        TASK_COLUMN
    )
    row_counts = row_counts.withColumn("rows", F.col("rows") * F.col("status_count"))
    for lookup, join_keys in [
        (brand_groups(brand_mapping), BRAND_KEYS),
        (site_fixtures, ["site_number"]),
    ]:
        row_counts = join_lookup(
            row_counts,
            _count_duplicate_keys(lookup, join_keys),
            join_keys,
            small=fits_in_broadcast(lookup),
        )
        row_counts = row_counts.withColumn(
            "rows", F.expr("rows * coalesce(_rows, 1)")
        ).drop("_rows")
    return row_counts


def _count_duplicate_keys(lookup: DataFrame, keys: list[str]) -> DataFrame:
    return lookup.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1")


def enrich(
    sales: DataFrame,
    rule: LiquorRule,
    brand_mapping: DataFrame,
    site_fixtures: DataFrame,
) -> DataFrame:
    """Return the reportable weekly fact rows, repeated for each matching status, brand group and fixture row.

    The sums and statuses share one shuffle. Its keys include week and sub-category, which avoids skew from large sites.
    """
    fact = sum_with_status(
        filter_matchable_sales(sales).repartition(*MATCH_KEYS), FACT_KEYS, rule
    )
    status = F.when(
        F.col("same_site") != EXCLUDED, F.struct("unified_category", "same_site")
    )
    classified = (
        fact.withColumn(
            "statuses", F.collect_set(status).over(Window.partitionBy(*MATCH_KEYS))
        )
        .withColumn("same_site", F.explode("statuses.same_site"))
        .withColumn("brand_desc", reporting_brand())
    )
    enriched = join_lookup(
        with_brand_group(classified, brand_mapping), site_fixtures, ["site_number"]
    )
    return enriched.fillna(FIXTURE_DEFAULTS).select(
        *FACT_KEYS,
        *FACT_MEASURES,
        "brand_desc",
        "brand_group",
        *FIXTURE_DEFAULTS,
        "same_site",
        year_week_label().alias("fiscal_year_week"),
        site_week_key().alias("site_week_key"),
    )

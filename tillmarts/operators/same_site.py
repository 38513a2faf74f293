"""Assign same-site statuses and determine which sales are included in the published tables.

Statuses are assigned per *group*: a site, week, category and sub-category. Sales are *reportable* if any
group with the same site, week and sub-category has a status. Category is not a match key, so liquor that
fails the liquor rule is still included if the site sold beer under the same sub-category name that week.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmarts.functions.lines import all_not_null
from tillmarts.functions.status import (
    is_liquor,
    liquor_qualifies,
    liquor_status,
    units_status,
)
from tillmarts.operators.measures import (
    FACT_MEASURES,
    LIQUOR_MEASURES,
    SALES,
    STATUS_MEASURES,
    from_minor_units,
    measure_totals,
    minor,
    minor_sums,
    total_by,
)
from tillmarts.settings import LiquorRule

GROUP_KEYS = [
    "site_number",
    "week_end_date",
    "unified_category",
    "unified_sub_category",
]
MATCH_KEYS = ["site_number", "week_end_date", "unified_sub_category"]


def with_touch_button_sales(sales: DataFrame, marker: str) -> DataFrame:
    """Add columns with each year's sales for items rung up on a generic touch button, and null for other items."""
    is_touch_button = F.col("item_desc").contains(marker)
    return sales.withColumns(
        {
            minor(f"tb_{name}"): F.when(is_touch_button, F.col(minor(name)))
            for name in SALES
        }
    )


def sum_groups(sales: DataFrame) -> DataFrame:
    """Sum the measures that determine each group's status, with nulls coalesced to 0."""
    return total_by(sales, GROUP_KEYS, STATUS_MEASURES)


def with_touch_button_shares(groups: DataFrame) -> DataFrame:
    """Add the touch-button share of each year's sales, or 0 if there are no sales."""

    def compute_share(year: str) -> Column:
        tb_sales = F.col(f"tb_sales_{year}").cast("double")
        sales = F.col(f"sales_{year}").cast("double")
        return F.when((tb_sales != 0) & (sales != 0), tb_sales / sales).otherwise(0.0)

    return groups.withColumns(
        {"tb_prcnt_cy": compute_share("cy"), "tb_prcnt_py": compute_share("py")}
    )


def with_status(groups: DataFrame, rule: LiquorRule) -> DataFrame:
    """Add ``same_site``, based on scanned sales for liquor (which may yield 'exclude') and on units otherwise."""
    return groups.withColumn(
        "same_site", F.when(is_liquor(), liquor_status(rule)).otherwise(units_status())
    )


def has_status(rule: LiquorRule) -> Column:
    """Return a predicate that matches every group except excluded liquor."""
    return ~is_liquor() | liquor_qualifies(rule)


def filter_and_classify_groups(groups: DataFrame, rule: LiquorRule) -> DataFrame:
    """Filter to the groups that have a status and add it as ``same_site``."""
    return with_status(groups.filter(has_status(rule)), rule)


def sum_with_status(
    sales: DataFrame, keys: Sequence[str], rule: LiquorRule
) -> DataFrame:
    """Sum both years' measures by ``keys``, which must include the group keys, and add each group's ``same_site``.

    The status is derived from these sums to avoid rescanning the lines. It may be 'exclude'.
    """
    aggregated = sales.groupBy(*keys).agg(*minor_sums(STATUS_MEASURES))
    group_window = Window.partitionBy(*MATCH_KEYS, "unified_category")
    totals = aggregated.withColumns(
        {
            name: F.zeroifnull(F.sum(minor(name)).over(group_window))
            for name in STATUS_MEASURES
        }
    )
    measures = (
        from_minor_units(name, F.col(minor(name))).alias(name) for name in FACT_MEASURES
    )
    return with_status(totals, _in_cents(rule)).select(*keys, *measures, "same_site")


def filter_matchable_sales(sales: DataFrame) -> DataFrame:
    """Drop sales with a null match key, which can never match a status."""
    return sales.filter(all_not_null(*MATCH_KEYS))


def excluded_keys(sales: DataFrame, rule: LiquorRule) -> DataFrame:
    """Return the match keys with no status: only liquor was sold, and it qualifies in neither year."""
    grouped = filter_matchable_sales(sales).groupBy(*MATCH_KEYS)
    grouped = grouped.agg(
        F.bool_and(is_liquor()).alias("only_liquor"), *measure_totals(LIQUOR_MEASURES)
    )
    return grouped.filter(F.col("only_liquor") & ~liquor_qualifies(rule)).select(
        *MATCH_KEYS
    )


def with_status_count(
    aggregated: DataFrame, rule: LiquorRule, keys: Sequence[str]
) -> DataFrame:
    """Add ``status_count``, the number of statuses that match each row.

    ``aggregated`` holds sales pre-aggregated to a few rows per group, and ``keys`` names its match key columns.
    """
    key_window = Window.partitionBy(*keys)
    liquor_cents = {
        name: F.sum(F.when(is_liquor(), F.zeroifnull(minor(name)))).over(key_window)
        for name in LIQUOR_MEASURES
    }
    non_liquor_count = F.size(
        F.collect_set(F.when(~is_liquor(), F.col("unified_category"))).over(key_window)
    )
    liquor_count = F.when(liquor_qualifies(_in_cents(rule)), 1).otherwise(0)
    return (
        aggregated.withColumns(liquor_cents | {"status_count": non_liquor_count})
        .withColumn("status_count", F.col("status_count") + liquor_count)
        .drop(*liquor_cents)
    )


def _in_cents(rule: LiquorRule) -> LiquorRule:
    return replace(rule, min_sales=100 * rule.min_sales)

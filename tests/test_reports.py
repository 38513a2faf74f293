"""Tests for tie-breaking, boundary conditions and rounding in audits and reports."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql, assert_dataframes_equal, values
from tests.rows import DAY, FRANCHISE, FIXED_SETTINGS, WEEK, YEAR_AGO, line, wine
from tillmarts.audits.inputs import line_quarantine
from tillmarts.audits.lookups import brand_match_suggestions
from tillmarts.audits.outputs import count_matches, redelivery_overstatement
from tillmarts.audits.rules import extra_day_effect
from tillmarts.audits.slips import (
    feed_completeness,
    near_miss_labels,
    price_outlier_lines,
)
from tillmarts.definitions import build_definition_sql
from tillmarts.reports.growth import price_volume_bridge, site_growth_ranking
from tillmarts.reports.prices import category_price_index, price_change_events
from tillmarts.reports.products import assortment_voids, item_abc_classes
from tillmarts.reports.promotions import promotion_sales_mix
from tillmarts.reports.stores import zero_sales_streaks
from tillmarts.sources.reader import read_lines
from tillmarts.sources.tables import open_folder


def test_accepted_and_quarantined_lines_equal_input_even_after_smaller_rerun(
    spark, messy, chain, tmp_path
):
    folder = open_folder(spark, tmp_path)
    for source in (messy, chain([line()])):
        line_quarantine(spark, source, tmp_path)
        combined_df = folder.read("accepted_lines").union(
            folder.read("quarantined_lines")
        )
        assert_dataframes_equal(
            combined_df.drop("reasons", "load_month"), read_lines(spark, source)
        )


def test_counts_sales_rows_by_join_cardinality(spark):
    sales_df = spark.createDataFrame(
        [(None, 1), (1, 1), (2, 2), (3, 1), (3, 2)], "product_key bigint, rows bigint"
    )
    products_df = spark.createDataFrame(
        [(None,), (2,), (3,), (3,), (4,)], "product_key bigint"
    )
    assert [
        tuple(row)
        for row in count_matches(sales_df, {"product": products_df}).collect()
    ] == [("product", 1, 1, 2, 3, 8)]


def test_overstatement_counts_all_but_latest_delivery_as_excess(spark, chain):
    original = line(sales_usd=10)
    corrected = original | {
        "sales_usd": Decimal(7),
        "loaded_at": datetime(2025, 6, 1, tzinfo=UTC),
    }
    result_df = redelivery_overstatement(
        spark, chain([original, original, corrected, corrected, line(sales_usd=100)])
    )
    assert values(result_df, "sales_cy", "excess_cy") == [(134, 27)]


def test_brand_suggestions_use_character_edit_distance_and_break_ties_by_name(
    spark, chain
):
    # Synthetic misspellings.
    lines = [
        wine(brand=brand)
        for brand in ("\tÉLÈVE", "eleve", "Vinx", "Nothing alike", "\t")
    ]
    groups = [("Élève", "A"), ("vina", "B"), ("Vino", "D"), ("Vino", "C")]
    mapping = [(brand, "Arden", "Wine", group) for brand, group in groups]
    suggestions_df = brand_match_suggestions(spark, chain(lines, brand_mapping=mapping))
    assert values(
        suggestions_df,
        "brand_desc",
        "suggested_brand",
        "suggested_group",
        "edit_distance",
    ) == [
        ("\tÉLÈVE", "Élève", "A", 0),
        ("Vinx", "Vino", "C", 1),
        ("eleve", "Élève", "A", 2),
    ]


def test_volume_effect_is_rounded_once_half_away_from_zero(spark, chain):
    py_cy_units_by_case = {
        "half down": (2, 1),
        "half up": (2, 3),
        "nearly half": (10**9 + 1, 15 * 10**8 + 1),
    }
    lines = [
        line(day, business_unit=case, single_units=units, sales_usd="0.01")
        for case, py_cy_units in py_cy_units_by_case.items()
        for day, units in zip((YEAR_AGO, DAY), py_cy_units)
    ]
    effects = values(
        price_volume_bridge(spark, chain(lines)), "business_unit", "volume_effect"
    )
    assert effects == [
        ("half down", Decimal("-0.01")),
        ("half up", Decimal("0.01")),
        ("nearly half", 0),
    ]


def test_growth_is_rounded_down_and_ties_share_a_rank(spark, chain):
    lines = [line(YEAR_AGO, site_number=site, sales_usd=3) for site in range(4)]
    lines += [
        line(site_number=site, sales_usd=sales)
        for site, sales in enumerate([4, 4, 3, 2])
    ]
    ranking = values(
        site_growth_ranking(spark, chain(lines)),
        "site_number",
        "growth_bp",
        "growth_rank",
        "decile",
    )
    assert ranking == [(0, 3333, 1, 1), (1, 3333, 1, 1), (2, 0, 3, 6), (3, -3334, 4, 8)]


def test_abc_class_drops_when_preceding_share_is_exactly_80_or_95_percent(spark, chain):
    lines = [
        line(product_key=product, sales_usd=sales)
        for product, sales in enumerate([80, 15, 5, 0])
    ]
    assert values(
        item_abc_classes(spark, chain(lines)), "product_key", "abc_class"
    ) == [(0, "A"), (1, "B"), (2, "C")]


def test_assortment_voids_are_independent_of_site_block_size(spark, data):
    source = data / "sf0.01"
    assert_matches_sql(
        assortment_voids(spark, source, block_sites=2),
        build_definition_sql("assortment_voids"),
        source,
    )


def test_daily_price_is_the_mode_with_ties_broken_by_lowest_price(spark, chain):
    daily_sales = [[("0.05", 2)], [(9, 1), (9, 1), (5, 1)], [(9, 1), (16, 2)], [(8, 1)]]
    lines = [
        line(DAY + timedelta(10 * day_index), sales_usd=sales, single_units=units)
        for day_index, day_sales in enumerate(daily_sales)
        for sales, units in day_sales
    ]
    assert values(
        price_change_events(spark, chain(lines)), "old_price", "new_price"
    ) == [(Decimal("0.03"), 9), (9, 8)]


def test_promotion_is_counted_if_any_fact_row_is_positive(spark, chain):
    lines = [line(promotion_key=key, sales_usd=10) for key in (1, 2)]
    lines += [
        line(promotion_key=1, sales_usd=-10),
        line(promotion_key=2, sales_usd=-10, size_desc="Large"),
    ]
    assert values(
        promotion_sales_mix(spark, chain(lines)), "sales_cy", "promotions_cy"
    ) == [(0, 1)]


def test_zero_sales_streak_ends_on_positive_fact_row_but_not_cancelled_sale(
    spark, chain
):
    def weeks_ago(weeks):
        return DAY - timedelta(weeks=weeks)

    lines = [line(weeks_ago(weeks)) for weeks in range(9)]
    lines += [
        wine(weeks_ago(8)),
        wine(weeks_ago(6)),
        wine(weeks_ago(6), single_units=-1),
    ]
    lines += [
        wine(weeks_ago(3)),
        wine(weeks_ago(3), single_units=-5, size_desc="Magnum"),
    ]
    assert values(
        zero_sales_streaks(spark, chain(lines)),
        "first_week",
        "last_week",
        "idle_weeks",
        "resumed",
    ) == [
        (WEEK - timedelta(weeks=7), WEEK - timedelta(weeks=4), 4, True),
        (WEEK - timedelta(weeks=2), WEEK, 3, False),
    ]


def test_reports_only_near_miss_labels(spark, chain):
    lines = [
        line(
            unified_category=" beer", business_unit="UNKNOWN", item_desc="Tb-Liquor 2"
        ),
        line(
            unified_category="Root Beer",
            business_unit="Unknown",
            item_desc="TB LIQUOR",
            site_number=None,
        ),
    ]
    site_info = [
        (site, 10, FRANCHISE.upper(), "East", name)
        for site in (1, None)
        for name in ("Old", "New")
    ]
    near_misses_df = near_miss_labels(spark, chain(lines, site_info=site_info))
    expected = [FRANCHISE, "Beer", "TB LIQUOR", "Unknown"]
    assert values(near_misses_df, "expected", "line_count", "amount") == [
        (label, 1, 10) for label in expected
    ]


def test_price_outliers_include_amount_in_cents_but_not_bulk_sale(spark, chain):
    lines = [
        line(),
        line(single_units=100, sales_usd=1000),
        line(sales_usd=1000),
        line(sales_usd="299.99"),
    ]
    outliers_df = price_outlier_lines(
        spark, chain([*lines, line(product_key=2, sales_usd=1000)])
    )
    assert values(outliers_df, "single_units", "usual_price", "excess_sales") == [
        (1, 10, 990)
    ]


def test_feed_completeness_uses_per_site_baseline(spark, chain):
    days_ago = {1: [7], 2: [0, 7, 8, 9], 3: [0, 14, 15], 4: [6], 5: [63, -1]}
    lines = [
        line(FIXED_SETTINGS.cy_end - timedelta(offset), site_number=site)
        for site in days_ago
        for offset in days_ago[site]
    ]
    verdicts = values(
        feed_completeness(spark, chain(lines)), "site_number", "usual_days", "verdict"
    )
    assert verdicts == [
        (1, 1, "silent"),
        (2, 3, "thin"),
        (3, 2, "complete"),
        (4, None, "complete"),
    ]


def test_52_week_growth_counts_overlapping_day_in_prior_year_only(spark, chain):
    effect_df = extra_day_effect(
        spark,
        chain(
            [line(FIXED_SETTINGS.cy_start), line(FIXED_SETTINGS.cy_end, sales_usd=15)]
        ),
    )
    assert values(effect_df, "growth", "growth_52wk") == [(1.5, 0.5)]


def test_new_expensive_item_counts_as_real_growth_not_inflation(spark, chain):
    lines = [
        line(YEAR_AGO, package_qty=6),
        line(single_units=2, sales_usd=22),
        line(product_key=2, sales_usd=88),
    ]
    ((price_index, real_growth),) = values(
        category_price_index(spark, chain(lines)), "price_index", "real_growth"
    )
    assert (price_index, real_growth) == pytest.approx((1.1, 9))


def test_volume_effect_is_exact_when_cents_exceed_bigint_range(spark, chain):
    lines = [
        line(YEAR_AGO, single_units=3, sales_usd=10**9),
        line(single_units=10**10 + 3),
    ]
    assert values(price_volume_bridge(spark, chain(lines)), "volume_effect") == [
        Decimal("3333333333333333333.33")
    ]

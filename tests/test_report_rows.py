"""Test reports on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import collect_sorted, values
from tests.rows import (
    DAY,
    FRANCHISE,
    NORTH_FRANCHISE,
    WEEK,
    YEAR_AGO,
    line,
    liquor,
    touch_button,
    wine,
)
from tillmarts.reports import growth, identity, locations, products, stores, trends


def weeks_before(num_weeks, day=DAY):
    return day - timedelta(weeks=num_weeks)


def test_rollup_counts_distinct_sites_and_separates_null_markets_from_subtotals(
    spark, chain
):
    lines = [
        line(),
        line(YEAR_AGO, market=None, sales_usd=5),
        line(site_number=None, market=None, sales_usd=None),
    ]
    result = growth.geography_rollup(spark, chain(lines))
    assert values(
        result,
        "depth",
        "market",
        "site_number",
        "sales_cy",
        "sales_py",
        "site_count",
        "growth",
    ) == [
        *((depth, None, None, 10, 5, 1, 1) for depth in range(3)),
        (3, None, None, 0, 5, 1, -1),
        (3, "Town", None, 10, 0, 1, None),
        (4, None, None, 0, 0, 0, None),
        (4, None, 1, 0, 5, 1, -1),
        (4, "Town", 1, 10, 0, 1, None),
    ]


def test_franchise_in_another_region_is_flagged_without_double_counting(spark, chain):
    lines = [
        line(),
        wine(),
        line(YEAR_AGO, site_number=2, country=None, sales_usd=8),
        line(site_number=None),
    ]
    sites = [(1, 20, FRANCHISE, "East"), (1, 20, NORTH_FRANCHISE, "East")]
    result = growth.franchise_comparison(spark, chain(lines, site_info=sites))
    assert collect_sorted(
        result.filter("totalled IN (3, 5, 7)").drop("unified_category")
    ) == [
        (3, "N", None, 1, 0, 8, 0, -1),
        (3, "Y", None, 1, 20, 0, 20, None),
        (5, None, None, 1, 0, 8, 0, -1),
        (5, None, "Arden", 1, 20, 0, 20, None),
        (7, None, None, 2, 20, 8, 10, 1.5),
    ]


def test_rolling_windows_use_date_ranges_not_row_counts(spark, chain):
    lines = [
        line(weeks_before(lag), sales_usd=2**index)
        for index, lag in enumerate([0, 3, 4, 12, 13])
    ]
    result = trends.rolling_category_trend(
        spark, chain([*lines, line(YEAR_AGO), line(week_end_date=None)])
    )
    assert [row[3:] for row in collect_sorted(result)] == [
        (16, 0, 16, 0, 16, 0, None),
        (8, 0, 24, 0, 24, 0, None),
        (4, 0, 4, 0, 28, 0, None),
        (2, 0, 6, 0, 30, 0, None),
        (1, 10, 3, 10, 15, 10, 0.5),
    ]


def test_period_to_date_uses_fiscal_calendar_and_handles_missing_prior_year_week(
    spark, chain
):
    lines = [
        line(weeks_before(lag, YEAR_AGO), sales_usd=amount)
        for lag, amount in [(1, 1), (-1, 2)]
    ]
    lines += [
        line(weeks_before(lag), sales_usd=amount)
        for lag, amount in [(4, 4), (3, 8), (-1, None)]
    ]
    lines += [
        line(fiscal_year=1999, fiscal_week=1, sales_usd=16),
        line(date(2030, 1, 1)),
    ]
    assert [
        row[2:]
        for row in collect_sorted(trends.fiscal_period_to_date(spark, chain(lines)))
    ] == [
        (2024, 4, 15, 1, 1, 1, None),
        (2024, 5, 17, 2, 2, 3, None),
        (2025, 3, 12, 4, 4, 4, None),
        (2025, 4, 13, 8, 8, 12, None),
        (2025, 4, 16, 16, 24, 28, 1),
        (2025, 5, 17, 0, 0, 28, 3),
    ]


def test_anomalies_exceed_five_mads_and_require_enough_history_and_nonzero_mad(
    spark, chain
):
    series = {
        1: [94, 99, 99, 99, 99, 99, 100, 101, 101, 101, 101, 101, 105, 106],
        2: [7] * 12 + [900],
    }
    series[3] = series[1][2:]
    lines = [
        line(weeks_before(lag), site_number=site, sales_usd=amount)
        for site, amounts in series.items()
        for lag, amount in enumerate(amounts)
    ]
    assert collect_sorted(trends.weekly_sales_anomalies(spark, chain(lines))) == [
        (1, "Beer", weeks_before(13, WEEK), 106, 100, 1, "high"),
        (1, "Beer", WEEK, 94, 100, 1, "low"),
    ]


def test_brand_with_multiple_groups_counts_once_under_min_group_name(spark, chain):
    mapping = [
        ("Hill Brewing", "Arden", "Beer", group)
        for group in ("big", "Small", "Small", None)
    ]
    lines = [line(sales_usd=30), line(manufacturer=None), line(YEAR_AGO, sales_usd=-5)]
    result = products.brand_group_share(spark, chain(lines, brand_mapping=mapping))
    assert [row[2:] for row in collect_sorted(result)] == [
        ("Other", 10, 0, 0.25, None),
        ("Small", 30, -5, 0.75, None),
    ]


def test_distribution_counts_positive_sales_in_last_13_full_weeks(spark, chain):
    lines = [
        line(date(2025, 3, 10), product_key=1, single_units=13),
        line(single_units=25, sales_usd=20),
    ]
    lines += [
        line(site_number=2),
        line(date(2025, 3, 9), site_number=3),
        line(site_number=4, sales_usd=0),
    ]
    result = products.item_distribution_velocity(
        spark, chain([*lines, line(site_number=5, product_key=None)])
    )
    assert collect_sorted(result) == [
        ("Beer", 1, 1, 13, 0.5, 0.75, 1),
        ("Beer", 100, 2, 26, 1, 1, 1),
    ]


def test_product_keys_are_grouped_transitively_by_exact_upc_match(spark, chain):
    codes = [
        (3, "01"),
        (2, "01"),
        (2, "02"),
        (1, "02"),
        (4, "1"),
        (4, ""),
        (5, ""),
        (5, None),
    ]
    codes += [(None, "01"), (None, "1")]
    result = identity.product_identity_groups(
        spark, chain([line(product_key=key, upc=upc) for key, upc in codes])
    )
    assert collect_sorted(result) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 0),
    ]


def test_any_yes_sets_fixture_flag_and_median_interpolates_for_even_counts(
    spark, chain
):
    lines = [
        wine(site_number=site, sales_usd=amount)
        for site, amount in enumerate([10, 15, 1, 2, 9])
    ]
    fixtures = [(0, " Y "), (0, "No"), (1, "YES"), (1, "YES"), (2, "yes\n"), (3, None)]
    source = chain(
        [*lines, wine(YEAR_AGO, sales_usd=20), wine(site_number=None), line()],
        site_fixtures=fixtures,
    )
    assert collect_sorted(stores.wine_fixture_performance(spark, source)) == [
        *(
            (fixture, False, 5, 37, 20, 9, 0.85)
            for fixture in ("breezer_cooler", "pb_rack", "standing_cooler")
        ),
        ("wine_fixture", False, 3, 12, 0, 2, None),
        ("wine_fixture", True, 2, 25, 20, 12.5, 0.25),
    ]


def test_average_includes_open_sites_without_sales(spark, chain):
    lines = [
        line(weeks_before(2)),
        line(),
        line(weeks_before(1), site_number=2),
        line(YEAR_AGO, sales_usd=-4),
    ]
    unclassified = [
        line(site_number=site, unified_sub_category=None, sales_usd=1)
        for site in (1, 2)
    ]
    assert [
        row[2:]
        for row in collect_sorted(
            stores.sales_per_site_week(spark, chain(lines + unclassified))
        )
    ] == [
        (1, 1, 0, 10, 0, 10, 0),
        (2, 1, 0, 10, 0, 5, 0),
        (1, 1, 0, 11, -4, 11, -4),
    ]


def test_flags_sites_with_20_percent_touch_button_share_in_half_of_trading_weeks(
    spark, chain
):
    def make_lines(site, touch_button_sales):
        latest_week = [
            touch_button(site_number=site, sales_usd=touch_button_sales),
            liquor(site_number=site, sales_usd=80),
        ]
        return [
            *latest_week,
            *(
                liquor(weeks_before(lag), site_number=site, sales_usd=60 - 30 * lag)
                for lag in (1, 2)
            ),
        ]

    result = stores.touch_button_offenders(
        spark, chain(make_lines(1, 20) + make_lines(2, Decimal("19.99")))
    )
    assert collect_sorted(result) == [
        (1, 2, 1, WEEK, 20, 130, pytest.approx(20 / 130), None)
    ]


def test_trade_areas_cluster_latest_coordinates_transitively_across_date_line(
    spark, chain
):
    # At the equator, 0.02698 degrees of longitude is 3,000 metres and 0.02699 degrees is 3,001 metres.
    longitudes = {4: 179.99, 2: -179.98302, 3: -179.96, 1: -179.93301}
    lines = [
        line(site_number=site, latitude=0.0, longitude=lon)
        for site, lon in longitudes.items()
    ]
    lines += [line(YEAR_AGO, site_number=4), line(WEEK, site_number=3, latitude=91.0)]
    lines.append(line(site_number=5, latitude=None))
    result = locations.trade_area_clusters(spark, chain(lines))
    assert collect_sorted(result) == [
        (1, 1, 1, 0),
        (2, 2, 3, 2),
        (3, 2, 3, 1),
        (4, 2, 3, 1),
    ]

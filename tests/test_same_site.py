"""Tests for same-site status classification and filtering sales by status."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from tests.compare import values
from tests.rows import FIXED_SETTINGS, YEAR_AGO, line, liquor, touch_button
from tillmarts.plans import steps
from tillmarts.settings import LiquorRule


def test_liquor_flag_thresholds_are_exact(spark, chain):
    cases = [
        ("75.00", "100.00", 1),
        ("75.01", "100.00", 0),
        ("20.00", "100.00", 1),
        ("50.00", "99.99", 0),
        ("10.00", "50.00", 0),
        ("9.99", "50.00", 1),
        ("0.07", "0.35", 0),
        ("-5.00", "50.00", 1),
        ("500.00", "500.00", 0),
        ("5.00", "0.00", 0),
        ("0.00", "-5.00", 0),
    ]
    lines = []
    for site, (touch_button_sales, total_sales, _) in enumerate(cases):
        lines += [
            touch_button(site_number=site, sales_usd=touch_button_sales),
            liquor(
                site_number=site,
                sales_usd=Decimal(total_sales) - Decimal(touch_button_sales),
            ),
        ]
    flags = values(
        steps.liquor_site_flags(spark, chain(lines)), "site_number", "liquor_site_cy"
    )
    assert flags == [
        (site, expected_flag) for site, (_, _, expected_flag) in enumerate(cases)
    ]


def test_touch_button_detection_requires_exact_marker_substring(spark, chain):
    descriptions = ["A TB LIQUOR KEY", "tb liquor", "TB  LIQUOR", None]
    shares_df = steps.touch_button_share(
        spark, chain([liquor(item_desc=desc) for desc in descriptions])
    )
    assert values(shares_df, "tb_prcnt_cy", "tb_prcnt_py") == [(0.25, 0.0)]


def test_liquor_status_is_based_on_scanned_sales(spark, chain):
    factories = [
        (liquor, liquor),
        (liquor, touch_button),
        (touch_button, liquor),
        (touch_button, touch_button),
    ]
    lines = [
        make_cy_line(site_number=site, single_units=0)
        for site, (make_cy_line, _) in enumerate(factories)
    ]
    lines += [
        make_py_line(YEAR_AGO, site_number=site)
        for site, (_, make_py_line) in enumerate(factories)
    ]
    source = chain(lines)
    status_df = steps.same_site_status(spark, source)
    assert values(status_df, "site_number", "same_site") == [
        (0, "Same Site"),
        (1, "CY Only"),
        (2, "PY Only"),
    ]

    lenient_settings = replace(
        FIXED_SETTINGS, liquor=LiquorRule(high_pct=100, min_sales=1)
    )
    assert (
        values(steps.same_site_status(spark, source, lenient_settings), "same_site")
        == ["Same Site"] * 4
    )


def test_non_liquor_status_is_based_on_net_units(spark, chain):
    lines = [
        *(line(site_number=1, single_units=-1), line(YEAR_AGO, site_number=1)),
        *(line(site_number=2), line(YEAR_AGO, site_number=2, package_qty=None)),
        *(line(site_number=3), line(site_number=3, single_units=-1)),
        line(site_number=None),
    ]
    assert values(
        steps.same_site_status(spark, chain(lines)), "site_number", "same_site"
    ) == [
        (None, "CY Only"),
        (1, "Same Site"),
        (2, "CY Only"),
        (3, "PY Only"),
    ]


def test_shared_sub_category_duplicates_sales_and_retains_excluded_liquor(spark, chain):
    overrides = {"unified_sub_category": "Ready To Drink"}
    lines = [
        *(line(site_number=1, **overrides), liquor(site_number=1, **overrides)),
        *(line(site_number=2, **overrides), touch_button(site_number=2, **overrides)),
        touch_button(site_number=3, **overrides),
    ]
    source = chain(lines)
    columns = ("site_number", "unified_category")
    distinct_rows = [(1, "Beer"), (1, "Liquor"), (2, "Beer"), (2, "Liquor")]
    assert values(steps.same_site_filtered(spark, source), *columns) == distinct_rows
    assert values(steps.enriched_sales(spark, source), *columns) == sorted(
        distinct_rows + distinct_rows[:2]
    )


def test_sales_with_null_join_key_match_no_status(spark, chain):
    lines = [
        line(site_number=None),
        line(week_end_date=None),
        line(unified_sub_category=None),
        line(site_number=0),
    ]
    assert values(steps.enriched_sales(spark, chain(lines)), "site_week_key") == [
        "0|2025-05-18"
    ]


def test_missing_lookup_values_get_defaults_and_empty_strings_are_preserved(
    spark, chain
):
    source = chain(
        [
            line(site_number=1),
            line(site_number=2, manufacturer="Dale", fiscal_year=None),
        ],
        brand_mapping=[
            ("Hill Brewing", "Arden", "Beer", "Big"),
            ("Hops", "Arden", "Beer", "By brand"),
        ],
        site_fixtures=[(1, "", None, "Yes", "No", None)],
    )
    columns = (
        "site_number",
        "brand_group",
        "wine_fixture",
        "pb_rack",
        "fixture_group",
        "fiscal_year_week",
    )
    assert values(steps.enriched_sales(spark, source), *columns) == [
        (1, "Big", "", "No", "None", "2025|16"),
        (2, "Other", "No", "No", "None", "16"),
    ]

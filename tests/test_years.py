"""Tests for reporting windows, business unit resolution and year-over-year alignment."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import values
from tests.rows import (
    DAY,
    FRANCHISE,
    NORTH_FRANCHISE,
    FIXED_SETTINGS,
    WEEK,
    YEAR_AGO,
    calendar_days,
    line,
    wine,
)
from tillmarts.plans import steps
from tillmarts.settings import RUN_DATE_VARIABLE, Settings


@pytest.mark.parametrize(
    ("run_date", "cy_end"),
    [
        (date(2025, 6, 7), date(2025, 6, 1)),
        (date(2025, 6, 8), date(2025, 6, 8)),
        (date(2025, 6, 9), date(2025, 6, 8)),
    ],
    ids=["saturday", "sunday", "monday"],
)
def test_current_year_ends_on_latest_sunday(run_date, cy_end):
    assert Settings(run_date).cy_end == cy_end


def test_years_overlap_by_one_day_and_recent_window_uses_run_date():
    assert (FIXED_SETTINGS.py_start, FIXED_SETTINGS.py_end) == (
        date(2023, 6, 11),
        date(2024, 6, 9),
    )
    assert (FIXED_SETTINGS.cy_start, FIXED_SETTINGS.cy_end) == (
        date(2024, 6, 9),
        date(2025, 6, 8),
    )
    assert FIXED_SETTINGS.recent_start == date(2025, 3, 12)


def test_run_date_defaults_to_today(monkeypatch):
    monkeypatch.delenv(RUN_DATE_VARIABLE)
    assert date.today() - Settings().run_date <= timedelta(1)


def test_reporting_window_columns_match_settings(spark, chain):
    for row in steps.reporting_windows(spark, chain([])).collect():
        assert row.asDict() == {
            name: getattr(Settings(row.run_date), name) for name in row.asDict()
        }


def test_unknown_business_units_are_resolved_by_site_and_region(spark, chain):
    site_info = [
        (1, 10, FRANCHISE, "East", "Resolved"),
        (2, 20, FRANCHISE, "East", "In another region"),
        (3, 10, FRANCHISE, None, "Without a unit name"),
        (4, 10, "Company", "East", "No franchise"),
    ]
    lines = [
        line(site_number=site, business_unit="Unknown") for site in (1, 2, 3, 4, None)
    ]
    lines += [
        line(site_number=3, business_unit=unit) for unit in ("West", "UNKNOWN", None)
    ]
    scoped_df = steps.scoped_lines(spark, chain(lines, site_info=site_info))
    assert values(scoped_df, "site_number", "business_unit") == [
        (1, "East"),
        (3, "UNKNOWN"),
        (3, "West"),
    ]


def test_franchise_join_fans_out_per_division_but_not_per_duplicate_entry(spark, chain):
    entries = [(FRANCHISE, "Old"), (FRANCHISE, "New"), (NORTH_FRANCHISE, "")]
    site_info = [(1, 10, division, "East", name) for division, name in entries]
    fact_df = steps.sales_cy_py_combined(spark, chain([line()], site_info=site_info))
    assert values(fact_df, "business_unit", "sales_cy") == [("North", 20)]


def test_boundary_date_counts_in_both_years(spark, chain):
    days = [
        FIXED_SETTINGS.py_start - timedelta(1),
        FIXED_SETTINGS.cy_start,
        FIXED_SETTINGS.cy_end + timedelta(1),
    ]
    fact_df = steps.sales_cy_py_combined(spark, chain([line(day) for day in days]))
    assert values(fact_df, "week_end_date", "sales_cy", "sales_py") == [
        (FIXED_SETTINGS.cy_start, 10, 0),
        (FIXED_SETTINGS.cy_end, 0, 10),
    ]


def test_only_prior_year_requires_calendar_row(spark, chain):
    source = chain(
        [line(DAY, fiscal_week=99), line(YEAR_AGO)],
        calendar_days=calendar_days(without=[DAY]),
    )
    assert values(
        steps.sales_cy_py_combined(spark, source), "fiscal_week", "sales_cy", "sales_py"
    ) == [(99, 10, 0)]


def test_prior_year_units_use_package_qty_unless_overridden(spark, chain):
    source = chain(
        [line(YEAR_AGO, package_qty="6.5", single_units=units) for units in (12, -2)]
    )
    assert values(
        steps.sales_prior_year_aligned(spark, source), "week_end_date", "units_py"
    ) == [(WEEK, 13)]
    single_unit_settings = replace(FIXED_SETTINGS, py_units_column="single_units")
    assert values(
        steps.sales_prior_year_aligned(spark, source, single_unit_settings), "units_py"
    ) == [10]


def test_null_measures_stay_null_only_when_other_year_is_missing(spark, chain):
    lines = [line(product_key=product, sales_usd=None) for product in (1, 2)] + [
        line(YEAR_AGO, product_key=2)
    ]
    fact_df = steps.sales_cy_py_combined(spark, chain(lines))
    assert values(fact_df, "product_key", "sales_cy", "sales_py") == [
        (1, None, 0),
        (2, 0, 10),
    ]


def test_sums_of_max_decimal_values_are_exact(spark, chain):
    lines = [
        line(YEAR_AGO, sales_usd="9999999999.99", package_qty="999999999.999")
    ] * 1001
    fact_df = steps.sales_cy_py_combined(spark, chain(lines))
    assert values(fact_df, "sales_py", "units_py") == [
        (Decimal("10009999999989.99"), Decimal("1000999999998.999"))
    ]


def test_item_labels_and_reporting_brands(spark, chain):
    lines = [
        line(upc=None, item_desc=None, brand=" Hops ", manufacturer=" Hill "),
        wine(upc="", item_desc="RED", brand=" Vine\t "),
        wine(upc="07", item_desc=None, brand=None),
    ]
    assert values(
        steps.sales_cy_py_combined(spark, chain(lines)),
        "item_upc_desc",
        "brand",
        "brand_desc",
    ) == [
        ("", "Hops", " Hill "),
        ("07", None, None),
        ("||RED", "Vine\t", "Vine\t"),
    ]


def test_categories_and_divisions_are_configurable(spark, chain):
    lines = [
        line(unified_category=category, business_unit="Unknown")
        for category in ("Beer", "Fireworks")
    ]
    source = chain(lines, site_info=[(1, 10, "Partners", "East", "")])
    settings = replace(
        FIXED_SETTINGS, categories=("Fireworks",), franchise_divisions=("Partners",)
    )
    scoped_df = steps.scoped_lines(spark, source, settings)
    assert values(scoped_df, "unified_category", "business_unit") == [
        ("Fireworks", "East")
    ]

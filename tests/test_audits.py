"""Tests for the audit jobs, using small inputs and hand-computed expected rows."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from tests.compare import collect_sorted, values
from tests.rows import (
    DAY,
    FRANCHISE,
    NORTH_FRANCHISE,
    FIXED_SETTINGS,
    WEEK,
    YEAR_AGO,
    calendar_days,
    fiscal_periods,
    line,
    liquor,
    touch_button,
    wine,
)
from tillmarts.audits import inputs, lookups, outputs, rules

NEXT_DAY = DAY + timedelta(1)
NEXT_WEEK = DAY + timedelta(7)


def test_reports_first_fiscal_label_mismatch_per_line(spark, chain):
    wrong_week = line(week_end_date=None, fiscal_week=1, sales_usd=None)
    lines = [
        line(),
        line(business_date=None),
        wrong_week,
        *[line(fiscal_year=None)] * 2,
        line(NEXT_DAY),
    ]
    result_df = inputs.fiscal_label_mismatches(
        spark, chain(lines, calendar_days=calendar_days(without=[NEXT_DAY]))
    )
    assert collect_sorted(result_df) == [
        (DAY, None, 2025, 1, "week_end", WEEK, 2025, 16, 1, 0),
        (DAY, WEEK, None, 16, "label", WEEK, 2025, 16, 2, 20),
        (NEXT_DAY, WEEK, 2025, 16, "no_calendar", None, None, None, 1, 10),
    ]


def test_arrival_delay_uses_utc_date_of_first_load(strained, chain):
    def make_loaded_at(day, hour=0):
        return {"loaded_at": datetime(2025, 5, day, hour, tzinfo=UTC)}

    redelivered = line(**make_loaded_at(15, 23))
    undated = line(business_date=None)
    lines = [
        redelivered,
        redelivered,
        redelivered | make_loaded_at(30),
        undated,
        undated | make_loaded_at(30) | {"business_date": DAY},
    ]
    lines += [
        line(**make_loaded_at(13)),
        line(**make_loaded_at(20, 23)),
        line(**make_loaded_at(21)),
    ]
    assert collect_sorted(inputs.late_arrival_profile(strained, chain(lines))) == [
        ("MAIN", WEEK, 4, 2, 1, 1, 1, 7, 7)
    ]


def test_reports_duplicate_lookup_keys_with_fanout_sales(spark, chain):
    source = chain(
        [line(), line(sales_usd=None), wine(brand=" Vine ", region=20, sales_usd=4)],
        site_info=[
            (1, 10, FRANCHISE, "East", "A"),
            (1, 10, FRANCHISE, "East", "B"),
            (1, 10, NORTH_FRANCHISE, "East"),
        ],
        site_fixtures=[
            (1, "Yes"),
            (1, "Yes"),
            (1, None),
            (9, "No"),
            (9, "No"),
            (None, "No"),
            (None, "No"),
        ],
        brand_mapping=[("Vine", "Arden", "Wine", "Big")] * 2
        + [("Hops", "Arden", "Beer", group) for group in "AB"],
    )
    assert collect_sorted(lookups.lookup_fanout_audit(spark, source)) == [
        ("brand", None, None, "Hops", "Arden", "Beer", 2, 2, 0, 0),
        ("brand", None, None, "Vine", "Arden", "Wine", 2, 1, 1, 4),
        ("fixture", 1, None, None, None, None, 3, 2, 3, 28),
        ("fixture", 9, None, None, None, None, 2, 1, 0, 0),
        ("franchise", 1, 10, None, None, None, 2, 2, 2, 10),
    ]


def test_reports_first_matching_reason_per_unresolved_site(spark, chain):
    lines = [
        line(site_number=site, business_unit="Unknown")
        for site in (None, 1, 2, 3, 4, 5)
    ]
    lines += [
        line(NEXT_DAY, business_unit="Unknown", sales_usd=None),
        line(site_number=6, business_unit="UNKNOWN"),
    ]
    sites = [
        (2, 10, "Company", "East"),
        (3, 20, FRANCHISE, "East"),
        (4, 10, FRANCHISE, "Unknown"),
    ]
    sites += [
        (5, 10, FRANCHISE, None),
        (5, 10, FRANCHISE, "East"),
        (None, 10, FRANCHISE, "East"),
    ]
    assert collect_sorted(
        lookups.unresolved_sites(spark, chain(lines, site_info=sites))
    ) == [
        (None, 10, "not_listed", 1, 10, DAY, DAY),
        (1, 10, "not_listed", 2, 10, DAY, NEXT_DAY),
        (2, 10, "not_franchise", 1, 10, DAY, DAY),
        (3, 10, "other_region", 1, 10, DAY, DAY),
        (4, 10, "no_unit_name", 1, 10, DAY, DAY),
    ]


def test_unmapped_brands_share_rank_on_ties(spark, chain):
    lines = [wine(brand="Known"), wine(brand=None), wine(brand="Blank")]
    lines.append(wine(YEAR_AGO, brand="known", site_number=None))
    mapping = [
        ("Known", "Arden", "Wine", "Other"),
        ("Blank", "Arden", "Wine", None),
        (None, "Arden", "Wine", "Big"),
    ]
    result_df = lookups.unmapped_brands(spark, chain(lines, brand_mapping=mapping * 2))
    assert values(result_df, *result_df.columns[2:]) == [
        (None, 10, 0, 1, 1),
        ("Blank", 10, 0, 1, 1),
        ("known", 0, 10, 0, 3),
    ]


def test_reconciliation_counts_each_line_once_per_applicable_year(spark, chain):
    lines = [
        line(FIXED_SETTINGS.cy_start, sales_usd=1),
        line(FIXED_SETTINGS.py_start - timedelta(1), sales_usd=2),
        line(business_date=None, sales_usd=None),
        line(unified_category=None, business_unit="Unknown", sales_usd=4),
        line(site_number=2, business_unit="Unknown", sales_usd=8),
        line(business_unit="Unknown", sales_usd=16),
        line(YEAR_AGO, sales_usd=32),
        line(week_end_date=None, sales_usd=64),
        touch_button(sales_usd=128),
        touch_button(unified_sub_category="Lager", sales_usd=256),
    ]
    sites = [(1, 10, FRANCHISE, "East"), (1, 10, NORTH_FRANCHISE, "West")]
    source = chain(lines, site_info=sites, calendar_days=calendar_days(without=[DAY]))
    assert collect_sorted(outputs.sales_reconciliation(spark, source)) == [
        ("CY", "no_business_unit", 1, 8),
        ("CY", "no_status", 2, 64 + 128),
        ("CY", "other_category", 1, 4),
        ("CY", "reported", 3, 1 + 16 + 256),
        ("PY", "no_calendar_day", 1, 32),
        ("PY", "reported", 1, 1),
        ("none", "outside_window", 2, 2),
    ]


def test_shared_sub_category_double_counts_sales_and_leaks_excluded_sales(spark, chain):
    shared = {"unified_sub_category": "Cans"}
    lines = [
        line(**shared),
        wine(YEAR_AGO, **shared, sales_usd=3),
        touch_button(**shared, sales_usd=7),
    ]
    assert collect_sorted(
        outputs.shared_sub_category_audit(
            spark, chain([*lines, line(**shared, site_number=2)])
        )
    ) == [
        ("Beer", "Cans", 1, 10, 0, 0, 0),
        ("Liquor", "Cans", 1, 0, 0, 14, 0),
        ("Wine", "Cans", 1, 0, 3, 0, 0),
    ]


def test_calendar_gaps_drop_only_prior_year_lines(spark, chain):
    missing_period_date = date(2025, 1, 1)
    days = [(NEXT_DAY, None), *calendar_days(without=[DAY, NEXT_DAY])]
    periods = [period for period in fiscal_periods() if period[1:] != (2024, 13)]
    lines = [
        line(day - timedelta(offset))
        for day in (missing_period_date, DAY, DAY, NEXT_DAY, NEXT_WEEK)
        for offset in (0, 364)
    ]
    result_df = outputs.calendar_gap_impact(
        spark, chain(lines, calendar_days=days, fiscal_periods=periods)
    )
    assert collect_sorted(result_df) == [
        (missing_period_date, "no_period", 1, 10),
        (DAY, "no_day", 2, 20),
        (NEXT_DAY, "no_week", 1, 10),
    ]


def test_returns_offset_single_units_but_not_package_quantity(spark, chain):
    lines = [
        line(),
        *(line(YEAR_AGO, package_qty=6, single_units=units) for units in (2, -2)),
        liquor(),
    ]
    lines += [
        wine(YEAR_AGO, site_number=None, single_units=None),
        wine(YEAR_AGO, single_units=3),
    ]
    assert collect_sorted(rules.units_basis_gap(spark, chain(lines))) == [
        ("Beer", "Same Site", "CY Only", 1, 1, 12, 0),
        ("Wine", "PY Only", "PY Only", 2, 0, 2, 3),
    ]


def test_status_transitions_compare_consecutive_weeks(spark, chain):
    lines = [liquor(DAY - timedelta(14)), liquor(), touch_button(NEXT_WEEK)]
    lines += [line(FIXED_SETTINGS.cy_end), line(site_number=None)]
    assert collect_sorted(rules.status_transitions(spark, chain(lines))) == [
        ("Liquor", "CY Only", "absent", 1, 0.5),
        ("Liquor", "CY Only", "exclude", 1, 0.5),
        ("Liquor", "exclude", "absent", 1, 1),
    ]


def test_star_integrity_check_counts_lookup_fanout_as_fact_rows(spark, chain):
    source = chain(
        [
            line(),
            line(),
            line(item_desc="NEW TEXT"),
            line(DAY - timedelta(200), site_number=2),
            touch_button(),
        ],
        site_fixtures=[(1, "Yes"), (1, "No")],
        brand_mapping=[("Hill Brewing", "Arden", "Beer", "Big")] * 3,
    )
    assert collect_sorted(outputs.star_integrity_check(spark, source)) == [
        ("date", 0, 0, 15, 0, 15),
        ("product", 0, 0, 0, 15, 30),
        ("promotion", 15, 0, 0, 0, 0),
        ("site", 0, 3, 0, 12, 24),
        ("site_week", 0, 0, 15, 0, 15),
    ]

"""Tests for the contents of the five star schema tables."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.compare import values
from tests.rows import FIXED_SETTINGS, YEAR_AGO, line, touch_button, wine
from tillmarts.plans import steps
from tillmarts.plans.run import RunContext
from tillmarts.plans.star import StarSchemaBuilder


def test_contested_filter_matches_only_liquor_and_shared_sub_categories(spark, chain):
    lines = [
        line(),
        wine(),
        touch_button(),
        line(unified_sub_category="Mixed"),
        wine(unified_sub_category="Mixed"),
    ]
    ctx = RunContext(
        spark, chain([*lines, line(unified_category="Snacks")]), FIXED_SETTINGS
    )
    filtered_df = ctx.wanted.filter(ctx.sub_categories.contested())
    assert values(filtered_df, "unified_sub_category") == ["Mixed", "Mixed", "Vodka"]


def test_unknown_table_name_raises(spark, messy):
    with pytest.raises(ValueError, match="choose from product, site"):
        StarSchemaBuilder.of(RunContext(spark, messy, FIXED_SETTINGS), ["customer"])


def test_site_status_uses_52_weeks_for_wine_and_13_for_other_categories(spark, chain):
    future_week = FIXED_SETTINGS.run_date + timedelta(4)
    weeks = [
        FIXED_SETTINGS.recent_start - timedelta(1),
        FIXED_SETTINGS.recent_start,
        FIXED_SETTINGS.run_date,
        future_week,
    ]
    lines = [
        make_line(site_number=site, week_end_date=week)
        for site, week in enumerate(weeks)
        for make_line in (line, wine)
    ]
    source = chain(lines)
    assert values(steps.site_status_13wk(spark, source), "site_number") == [1, 2]
    assert values(steps.site_status_52wk(spark, source), "site_number") == [0, 1, 2, 3]


def test_sale_and_return_do_not_cancel_when_lookup_join_fans_out_only_one(spark, chain):
    lines = [wine(brand="Vine", single_units=5), wine(brand="Vyne", single_units=-5)]
    mapping = [("Vine", "Arden", "Wine", "Big")]
    fixtures = [(1, "Yes", None, "No", "No", None)]
    baseline_df = steps.site_status_52wk(spark, chain(lines, brand_mapping=mapping))
    assert values(baseline_df, "units_cy", "same_site") == [(0, "PY Only")]
    fan_out_df = steps.site_status_52wk(
        spark, chain(lines, brand_mapping=mapping * 2, site_fixtures=fixtures * 3)
    )
    assert values(fan_out_df, "units_cy", "same_site") == [(15, "CY Only")]


def test_site_with_only_null_units_is_not_considered_active(spark, chain):
    lines = [
        line(site_number=1, single_units=None),
        line(YEAR_AGO, site_number=2, package_qty=None),
    ]
    status_df = steps.site_status_13wk(spark, chain(lines))
    assert values(status_df, "units_cy", "units_py", "same_site") == [
        (None, 0, "PY Only"),
        (0, None, "PY Only"),
    ]

"""Tests that the summary used to build the five star schema tables limits shuffle volume without data loss."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.compare import sum_shuffle_metric
from tests.rows import DAY, FIXED_SETTINGS, YEAR_AGO, line, liquor, touch_button, wine
from tillmarts.plans.run import RunContext
from tillmarts.plans.star import TABLE_KEYS, build_summary


@pytest.fixture(scope="module")
def fixed_plans(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_summary_does_not_shuffle_every_site_week_category_combination(
    fixed_plans, chain
):
    lines = [
        line(
            DAY - timedelta(weeks=week),
            site_number=site,
            unified_category=category,
            unified_sub_category=category,
        )
        for site in range(20)
        for week in range(8)
        for category in ("Beer", "Wine", "Cigarettes", "E-Cigs Pods")
    ]
    summary_df = build_summary(
        RunContext(fixed_plans, chain(lines), FIXED_SETTINGS), TABLE_KEYS
    )
    # Per site, each of the three shuffles needs 8 week rows and 4 category rows, under half of the 32 combinations.
    assert sum_shuffle_metric(summary_df, "shuffleRecordsWritten") < 3 * len(lines) / 2


def test_shuffle_bytes_per_liquor_line_are_bounded(fixed_plans, chain):
    lines = [
        liquor(site_number=site, product_key=key)
        for site in range(100)
        for key in range(10)
    ]
    summary_df = build_summary(
        RunContext(fixed_plans, chain(lines), FIXED_SETTINGS), TABLE_KEYS
    )
    assert sum_shuffle_metric(summary_df, "dataSize") < 850 * len(lines)


def make_edge_case_lines():
    # Synthetic data with nulls, empty strings and control characters.
    samples = [None, "", "a", "\x1f", "\x1e", "a\x1f"]
    lines = [
        make_line(
            manufacturer=first,
            size_desc=second,
            promotion_id=second,
            promotion_desc=first,
        )
        for make_line in (line, liquor)
        for first in samples
        for second in samples
    ]
    keys = [
        "site_number",
        "week_end_date",
        "fiscal_year",
        "unified_sub_category",
        "product_key",
        "country",
    ]
    lines += [
        make_line(**{column: None})
        for make_line in (wine, liquor)
        for column in [*keys, "single_units", "sales_usd"]
    ]
    excluded = [
        touch_button(site_number=2, fiscal_week=99),
        liquor(site_number=2, product_key=7, sales_usd=1),
    ]
    retained = [
        touch_button(YEAR_AGO, site_number=3, product_key=8),
        wine(site_number=3, unified_sub_category="Vodka"),
    ]
    return [*lines, *lines[::5], *excluded, *retained]

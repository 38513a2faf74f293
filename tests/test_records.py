"""Test refresh steps and current-record jobs on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted, values
from tests.rows import (
    DAY,
    FRANCHISE,
    NORTH_FRANCHISE,
    FIXED_SETTINGS,
    WEEK,
    YEAR_AGO,
    line,
)
from tillmarts.incremental import history
from tillmarts.operators.measures import minor, sum_by
from tillmarts.plans import steps
from tillmarts.streaming.deliveries import stream_promotion_upsert


def test_franchise_sites_deduplicates_ignoring_name_and_matches_division_exactly(
    spark, chain
):
    sites = [
        (1, 10, FRANCHISE, None, "Old"),
        (1, 10, FRANCHISE, None, "New"),
        (None, None, NORTH_FRANCHISE, "East"),
    ]
    sites += [
        (2, 10, division, "East")
        for division in (FRANCHISE.upper(), f"{FRANCHISE} ", None)
    ]
    result = steps.franchise_sites(spark, chain([], site_info=sites))
    assert collect_sorted(result) == [
        (None, None, NORTH_FRANCHISE, "East"),
        (1, 10, FRANCHISE, None),
    ]


def test_resolves_only_unknown_business_units_and_counts_lines_per_franchise_match(
    spark, chain
):
    lines = [
        line(business_unit="Unknown"),
        line(),
        line(business_unit="Unknown", region=20),
    ]
    result = steps.business_unit_resolve(
        spark, chain(lines, site_info=[(1, 10, FRANCHISE, "East"), (1, 10, FRANCHISE)])
    )
    assert collect_sorted(result) == [
        (1, 10, "North", "North", 2),
        (1, 10, "Unknown", None, 1),
        (1, 10, "Unknown", "East", 1),
        (1, 20, "Unknown", "Unknown", 1),
    ]


def test_current_year_has_inclusive_bounds_and_does_not_require_calendar(spark, chain):
    days = [
        FIXED_SETTINGS.cy_start - timedelta(1),
        FIXED_SETTINGS.cy_start,
        FIXED_SETTINGS.cy_end,
        FIXED_SETTINGS.cy_end + timedelta(1),
    ]
    lines = [
        *map(line, days),
        line(brand=" Hops ", upc=None),
        line(upc=None, single_units=-3, sales_usd=None),
    ]
    lines += [line(brand="Hops\t", upc="", single_units=None)]
    result = steps.sales_current_year(spark, chain(lines, calendar_days=[]))
    assert values(
        result, "week_end_date", "brand", "item_upc_desc", "units_cy", "sales_cy"
    ) == [
        (FIXED_SETTINGS.cy_start, "Hops", "0100||HOPS LAGER", 1, 10),
        (WEEK, "Hops", "HOPS LAGER", -2, 10),
        (WEEK, "Hops\t", "||HOPS LAGER", None, 10),
        (FIXED_SETTINGS.cy_end, "Hops", "0100||HOPS LAGER", 1, 10),
    ]


def test_cy_py_union_zero_fills_other_period_and_overlaps_by_one_day(spark, chain):
    result = steps.sales_cy_py_union(
        spark, chain([line(FIXED_SETTINGS.cy_start, package_qty=6, sales_usd=None)])
    )
    assert values(
        result,
        "period",
        "week_end_date",
        "units_cy",
        "units_py",
        "sales_cy",
        "sales_py",
    ) == [
        ("CY", FIXED_SETTINGS.cy_start, 1, 0, None, 0),
        ("PY", FIXED_SETTINGS.cy_end, 0, 6, 0, None),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_minor_unit_sums_are_exact_beyond_int64_range(spark, ansi):
    session = spark.newSession()
    num_rows = 9_300_000
    max_value = 10**12 - 1
    session.conf.set("spark.sql.ansi.enabled", ansi)
    lines = session.range(num_rows).withColumns(
        {minor("units_py"): F.lit(max_value), minor("sales_cy"): F.lit(-max_value)}
    )
    total = Decimal(num_rows * max_value)
    assert collect_sorted(sum_by(lines, [], ["units_py", "sales_cy"])) == [
        (total / 1000, -total / 100)
    ]


def test_site_history_uses_latest_daily_record_and_versions_reverted_values(
    spark, chain
):
    days = [DAY + timedelta(offset) for offset in (0, 1, 5, 9)]
    lines = [
        line(days[0], market="Outvoted"),
        line(days[0]),
        line(days[1]),
        line(days[2], market=None),
        line(days[3]),
    ]
    result = history.site_attribute_history(
        spark, chain([*lines, line(business_date=None, market="Undated")])
    )
    assert values(result, "version_number", "valid_from", "valid_to", "market") == [
        (1, days[0], days[2] - timedelta(1), "Town"),
        (2, days[2], days[3] - timedelta(1), None),
        (3, days[3], None, "Town"),
    ]


def test_product_record_keeps_latest_non_blank_value_per_attribute(spark, chain):
    lines = [
        line(YEAR_AGO, item_desc=" hops lager"),
        line(upc=" ", brand="Loses the tie"),
    ]
    lines.append(line(upc=None, brand=" A\t "))
    lines += [
        line(WEEK, business_date=None, item_desc="HOPS LAGER ", upc="09"),
        line(product_key=None),
    ]
    lines += [line(product_key=2, business_date=None, item_desc="")]
    result = history.product_current_record(spark, chain(lines))
    assert values(
        result, "product_key", "upc", "item_desc", "brand", *result.columns[-3:]
    ) == [
        (2, "0100", None, "Hops", 0, None, None),
        (100, "0100", "HOPS LAGER", "A\t", 2, YEAR_AGO, DAY),
    ]


def test_promotion_upsert_keeps_latest_non_null_value_per_attribute(spark, chain):
    lines = [
        line(
            YEAR_AGO,
            promotion_key=1,
            promotion_id="P1",
            promotion_desc="Old",
            promotion_type="Bundle",
        ),
        line(
            promotion_key=1, promotion_desc="Loses the tie", promotion_type="Price Cut"
        ),
        line(promotion_key=1, promotion_desc="", business_date=None),
        line(promotion_key=2, business_date=None),
        line(promotion_id="No key"),
    ]
    assert collect_sorted(
        stream_promotion_upsert(spark, chain(lines)).drop("first_loaded_at")
    ) == [
        (1, "P1", "", "Price Cut", YEAR_AGO, DAY),
        (2, None, None, None, None, None),
    ]

"""Tests comparing sketch estimates with exact results on groups that exceed sketch capacity."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_dataframes_equal, run_sql
from tests.rows import WEEK, line
from tillmarts.sketches import estimates
from tillmarts.sources.reader import read_lines


@pytest.fixture(scope="module")
def source(spark, chain, messy, tmp_path_factory):
    """Copy the `messy` dataset and append long-tail beer sales with high-cardinality sites, items and prices."""
    source_dir = shutil.copytree(messy, tmp_path_factory.mktemp("large") / "chain")
    overrides = {
        "site_number": F.pmod(F.xxhash64("n"), 40_000),
        "product_key": F.floor(F.pow(200_000, F.rand(1))),
        "week_end_date": F.date_sub(F.lit(WEEK), 7 * (F.col("n") % 60)),
        "sales_usd": (1 + F.rand(2) * 500).cast("decimal(12,2)"),
    }
    exploded_df = read_lines(spark, chain([line()])).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(120_000)))
    )
    exploded_df.withColumns(overrides).drop("n").repartition(4).write.parquet(
        str(source_dir / "pos_lines.parquet"), "append"
    )
    return source_dir


def index_by_key(table, keys):
    rows_by_key = {tuple(row[key] for key in keys): row for row in table.to_pylist()}
    assert len(rows_by_key) == table.num_rows
    return rows_by_key


def assert_counts_are_close(result_df, exact_sql, source):
    keys = result_df.columns[: result_df.columns.index("line_count")]
    estimated = index_by_key(result_df.toArrow(), keys)
    exact = index_by_key(run_sql(exact_sql, source), keys)
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key]["line_count"] == row["line_count"] for key, row in exact.items()
    )
    for column in result_df.columns[len(keys) + 1 :]:
        assert max(row[column] for row in exact.values()) > 2 * 2**estimates.THETA_BITS
        for key, row in exact.items():
            assert estimated[key][column] == pytest.approx(row[column], rel=0.05)


def test_brand_reach(spark, source):
    exact_sql = """
        SELECT country, unified_category, if(unified_category = 'Beer', manufacturer, trim(brand, ' ')) AS brand_desc,
               count(*) AS line_count, count(DISTINCT site_number) AS approx_sites,
               count(DISTINCT (site_number, week_end_date)) AS approx_site_weeks
        FROM pos_lines
        WHERE site_number IS NOT NULL AND week_end_date IS NOT NULL AND single_units > 0
        GROUP BY ALL"""
    assert_counts_are_close(
        estimates.approx_brand_reach(spark, source), exact_sql, source
    )


def test_rolling_assortment(spark, source):
    exact_sql = """
        WITH sold AS (
            SELECT unified_category, week_end_date, (site_number, product_key) AS point
            FROM pos_lines
            WHERE site_number IS NOT NULL AND product_key IS NOT NULL AND single_units > 0
        )
        SELECT w.*, count(DISTINCT point) FILTER (w.week_end_date - s.week_end_date <= 90) AS approx_points_13wk,
               count(DISTINCT point) AS approx_points_52wk
        FROM (SELECT unified_category, week_end_date, count(*) AS line_count FROM sold GROUP BY ALL) w
        JOIN sold s USING (unified_category)
        WHERE w.week_end_date - s.week_end_date BETWEEN 0 AND 363
        GROUP BY ALL"""
    assert_counts_are_close(
        estimates.approx_rolling_assortment(spark, source), exact_sql, source
    )


@pytest.mark.parametrize(
    "job", [estimates.approx_brand_reach, estimates.approx_rolling_assortment]
)
def test_duplicates_and_row_order_do_not_change_distinct_counts(spark, source, job):
    lines_df = read_lines(spark, source)
    duplicated_source = {"pos_lines": lines_df.union(lines_df).repartition(7)}
    assert_dataframes_equal(
        job(spark, duplicated_source).drop("line_count"),
        job(spark, source).drop("line_count"),
    )


def test_price_quantile_rank_error_is_within_one_percent(spark, source):
    keys = ["unified_category", "unified_sub_category", "size_desc"]
    sql = f"""
        SELECT {", ".join(keys)}, list_sort(list(sales_usd::DOUBLE / single_units)) AS prices
        FROM pos_lines
        WHERE single_units > 0 AND sales_usd > 0
        GROUP BY ALL"""
    estimated = index_by_key(
        estimates.approx_price_quantiles(spark, source).toArrow(), keys
    )
    exact = index_by_key(run_sql(sql, source), keys)
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        prices = exact[key]["prices"]
        assert (row["line_count"], row["min_price"], row["max_price"]) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for column, quantile in [("p05", 0.05), ("p50", 0.5), ("p95", 0.95)]:
            low = math.floor((quantile - 0.01) * len(prices))
            high = math.ceil((quantile + 0.01) * len(prices))
            assert prices[max(low, 1) - 1] <= row[column] <= prices[high - 1]


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, source):
    keys = ["unified_category", "product_key"]
    sql = """
        SELECT unified_category, product_key, count(*) AS lines,
               (sum(count(*)) OVER (PARTITION BY unified_category))::BIGINT AS category_lines
        FROM pos_lines
        WHERE unified_category IS NOT NULL AND product_key IS NOT NULL
        GROUP BY unified_category, product_key"""
    estimated = index_by_key(
        estimates.approx_heavy_items(spark, source).toArrow(), keys
    )
    exact = index_by_key(run_sql(sql, source), keys)
    assert len(exact) > 5 * estimates.TRACKED_ITEMS
    assert estimated.keys() >= {
        key for key, row in exact.items() if 100 * row["lines"] >= row["category_lines"]
    }
    for key, row in estimated.items():
        item_lines = exact[key]["lines"]
        category_lines = exact[key]["category_lines"]
        assert row["category_lines"] == category_lines
        assert (
            0.009 * category_lines
            <= item_lines
            <= row["approx_lines"]
            <= item_lines + 0.001 * category_lines
        )

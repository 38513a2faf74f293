"""Test the physical plans of jobs that scan the POS lines table."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.rows import FIXED_SETTINGS, line
from tillmarts.incremental.latest_lines import LatestLines
from tillmarts.jobs import JOBS
from tillmarts.plans.run import RunContext
from tillmarts.plans.star import TABLE_KEYS, build_summary
from tillmarts.sources.reader import LineStream, read_table
from tillmarts.sources.schemas import SCHEMAS

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def find_line_scans(plan):
    return [
        node for node in plan.split("\n\n") if re.search(r"Location: .*pos_lines", node)
    ]


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        *map(
            JOBS.get,
            [
                "sales_cy_py_combined",
                "same_site_status",
                "site_status_13wk",
                "site_dim_changes",
            ],
        ),
        *map(JOBS.get, ["same_site_growth", "enriched_sales", "item_movers"]),
    ],
)
def test_both_years_use_single_scan_with_predicate_pushdown(spark, data, job):
    (scan,) = find_line_scans(get_physical_plan(job(spark, data / "sf0.001")))
    pushed_filters = re.search("PushedFilters: (.*)", scan)[1]
    assert (
        "In(unified_category" in pushed_filters
        and "LessThanOrEqual(business_date,2025-06-08)" in pushed_filters
    )


@pytest.mark.parametrize(
    ("job", "streaming", "passes"),
    [
        (JOBS["line_quarantine"], False, 1),
        (
            lambda spark, source: LatestLines(spark).upsert(source["pos_lines"]),
            False,
            2,
        ),
        (JOBS["stream_line_dedup"], True, 2),
        (JOBS["stream_feed_sessions"], True, 1),
    ],
)
def test_batch_write_reads_input_at_most_twice(spark, chain, job, streaming, passes):
    source_dir = chain([line()] * 2)
    rows_read = spark.sparkContext.accumulator(0)
    counting_filter = F.udf(lambda: rows_read.add(1)).asNondeterministic()().isNull()
    source = {name: read_table(spark, source_dir, name) for name in SCHEMAS}
    lines = LineStream(spark, source_dir).lines() if streaming else source["pos_lines"]
    job(spark, source | {"pos_lines": lines.filter(counting_filter)})
    assert rows_read.value == 2 * passes


def test_same_site_status_prunes_columns_and_shuffles_lines_once(spark, data):
    plan = get_physical_plan(JOBS["same_site_status"](spark, data / "sf0.001"))
    assert not re.search(
        "brand|promotion|latitude|fiscal_year", find_line_scans(plan)[0]
    )
    # The other shuffle deduplicates the franchise entries.
    assert count_shuffles(plan) == 2


def whole_summary(spark, source):
    return build_summary(RunContext(spark, source, FIXED_SETTINGS), TABLE_KEYS)


def test_all_five_tables_are_aggregated_from_single_scan(spark, data):
    (scan,) = find_line_scans(get_physical_plan(whole_summary(spark, data / "sf0.001")))
    assert not re.search("line_id|loaded_at|environment_name", scan)


def test_wine_status_pushes_down_sub_category_filter(spark, data):
    (scan,) = find_line_scans(
        get_physical_plan(JOBS["site_status_52wk"](spark, data / "sf0.001"))
    )
    assert "In(unified_sub_category" in scan


@pytest.mark.parametrize(
    "job",
    [
        whole_summary,
        *map(JOBS.get, ["enriched_sales", "site_dim_changes", "item_movers"]),
    ],
)
def test_generated_methods_fit_jit_size_limit(spark, data, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_physical_plan(job(session, data / "sf0.001"), "codegen"),
    )
    assert max(map(int, sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_liquor_jobs_push_down_category_filter(spark, data):
    (scan,) = find_line_scans(
        get_physical_plan(JOBS["liquor_site_flags"](spark, data / "sf0.001"))
    )
    assert "EqualTo(unified_category,Liquor)" in scan


@pytest.mark.parametrize(
    "name", ["top_items_by_market", "item_movers", "nearby_site_benchmark"]
)
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, data, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(JOBS[name](spark, data / "sf0.001")),
    )


@pytest.mark.parametrize(
    "name",
    [
        "site_week_grid",
        "assortment_voids",
        "promotion_lift",
        "liquor_threshold_sensitivity",
    ],
)
def test_grid_and_range_jobs_avoid_cartesian_and_nested_loop_joins(spark, data, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(JOBS[name](spark, data / "sf0.001"))
    )

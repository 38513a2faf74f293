"""Tests that partition sizes stay bounded and wide rows are shuffled once, regardless of input size."""

from __future__ import annotations

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted, values
from tests.rows import DAY, FIXED_SETTINGS, YEAR_AGO, deliver, line
from tests.test_plans import MAX_COMPILED_METHOD_BYTES
from tillmarts.definitions import build_definition_sql
from tillmarts.incremental.latest_lines import LatestLines
from tillmarts.jobs import JOBS
from tillmarts.operators.enrichment import count_enriched
from tillmarts.plans.run import RunContext
from tillmarts.plans.star import StarSchemaBuilder
from tillmarts.primitives.lookups import BROADCAST_LIMIT, split_by_candidate_keys
from tillmarts.primitives.shuffles import (
    ROWS_PER_TASK,
    aggregate_wide,
    repartition_by_date,
    pack_texts,
    rows_per_date,
    unpack_texts,
)
from tillmarts.sources.reader import read_lines
from tillmarts.sources.scratch import stage
from tillmarts.sources.tables import MAX_OPEN_FILES

TASK_ROWS = 100


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, str(TASK_ROWS))
    return session


@pytest.fixture(scope="module")
def busy_week(chain):
    key_pairs = [(site, product) for site in range(200) for product in range(3)]
    return chain(
        [
            line(day, site_number=site, product_key=key)
            for day in (DAY, YEAR_AGO)
            for site, key in key_pairs
        ]
    )


def max_partition_rows(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


def get_file_row_counts(table_path):
    return [
        pq.read_metadata(file).num_rows for file in table_path.glob("*=*/*.parquet")
    ]


def assert_aggregates_in_small_partitions(job_name, session, source):
    result_df = JOBS[job_name](session, source)
    plan = get_physical_plan(result_df, "simple")
    assert plan.index("partial_sum") < plan.index("Exchange")
    assert max_partition_rows(result_df) < 1.5 * TASK_ROWS
    assert_matches_sql(result_df, build_definition_sql(job_name), source)


def test_packed_strings_round_trip_byte_for_byte(spark):
    # Synthetic data with control characters and invalid UTF-8.
    samples = [
        None,
        b"",
        b" a ",
        "é🍷".encode(),
        b"\x1f",
        b"\x1e",
        b"a\x1fb",
        b"\xc3",
        b"\xa9",
    ]
    raw_df = spark.createDataFrame(
        [(a, b) for a in samples for b in samples], "a binary, b binary"
    )
    packed_df = pack_texts(
        raw_df.selectExpr("string(a) AS a", "string(b) AS b"), ["a", "b"]
    ).distinct()
    assert collect_sorted(
        unpack_texts(packed_df, ["a", "b"]).selectExpr(
            "binary(a) AS a", "binary(b) AS b"
        )
    ) == collect_sorted(raw_df)


def test_repartition_by_date_balances_skewed_and_null_dates(small_tasks):
    day_expr = (
        "CASE WHEN id >= 400 THEN date_from_unix_date(int(least(id, 450))) END AS day"
    )
    df = small_tasks.range(1000).selectExpr("id", day_expr)
    repartitioned_df = repartition_by_date(df, "day", rows_per_date(df, "day"), ["id"])
    assert values(repartitioned_df, "id") == list(range(1000))
    assert max_partition_rows(repartitioned_df) < 1.5 * TASK_ROWS


def test_both_integrity_check_inputs_have_small_partitions(small_tasks, chain):
    source = chain(
        [
            line(day, site_number=site)
            for site in range(300)
            for day in (DAY, DAY - timedelta(14))
        ]
    )
    ctx = RunContext(small_tasks, source, FIXED_SETTINGS)
    sales_df = count_enriched(
        ctx.sales,
        FIXED_SETTINGS.liquor,
        ctx.table("brand_mapping"),
        ctx.table("site_fixtures"),
    )
    assert max_partition_rows(sales_df) < 1.5 * TASK_ROWS
    assert (
        max_partition_rows(StarSchemaBuilder.of(ctx, ["site_week"]).table("site_week"))
        < 1.5 * TASK_ROWS
    )


def test_upsert_splits_large_partition_across_small_tasks(small_tasks, chain, tmp_path):
    lines = [line(line_id=1000 * i) for i in range(600)]
    LatestLines(small_tasks, tmp_path).upsert(
        read_lines(small_tasks, chain(lines + lines[:20]))
    )
    row_counts = get_file_row_counts(tmp_path / "table=latest_lines")
    assert sum(row_counts) == 600 and max(row_counts) < 1.5 * TASK_ROWS


def test_candidate_split_stays_selective_when_keys_exceed_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, "2000")
    candidate_ids, other_ids = (
        values(df, "id")
        for df in split_by_candidate_keys(
            session.range(5000), session.range(200), ["id"]
        )
    )
    assert candidate_ids[:200] == list(range(200)) and len(candidate_ids) < 400
    assert sorted(candidate_ids + other_ids) == list(range(5000))


def test_upsert_applies_corrections_exceeding_broadcast_limit(spark, chain, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, "500")
    table = LatestLines(session, tmp_path)
    for day, units, ids in [
        (DAY, 1, range(100)),
        (DAY + timedelta(1), 2, range(60, 160)),
    ]:
        table.upsert(
            read_lines(
                session,
                chain(
                    [line(day, line_id=line_id, single_units=units) for line_id in ids]
                ),
            )
        )
    assert values(table.read(), "line_id", "single_units") == [
        (line_id, 1 + (line_id >= 60)) for line_id in range(160)
    ]


def test_stream_dedup_splits_monthly_partition_across_small_tasks(
    small_tasks, chain, tmp_path
):
    lines = [line(line_id=1000 * i) for i in range(600)]
    JOBS["stream_line_dedup"](small_tasks, chain(lines + lines[:20]), tmp_path)
    row_counts = get_file_row_counts(tmp_path / "table=deliveries")
    assert sum(row_counts) == 600 and max(row_counts) < 1.5 * TASK_ROWS


@pytest.mark.parametrize(("own", "expected"), [(None, "64"), ("3", "3")])
def test_quarantine_uses_concurrent_writers_and_restores_session_config(
    spark, messy, monkeypatch, own, expected
):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    open_file_limits = []
    if own:
        session.conf.set(MAX_OPEN_FILES, own)

    def record_limit_and_write(*args, **kwargs):
        open_file_limits.append(session.conf.get(MAX_OPEN_FILES))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    assert_matches_sql(
        JOBS["line_quarantine"](session, messy),
        build_definition_sql("line_quarantine"),
        messy,
    )
    assert (open_file_limits[0], session.conf.get(MAX_OPEN_FILES, None)) == (
        expected,
        own,
    )


@pytest.mark.parametrize("limit", [-1, 5000, 10**6])
def test_string_grouping_is_byte_exact_with_no_partial_or_full_dictionary_encoding(
    spark, limit
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, str(TASK_ROWS))
    session.conf.set(BROADCAST_LIMIT, str(limit))
    # Synthetic data with control characters, invalid UTF-8 and an oversized string.
    samples = [None, b"", b" a ", "é🍷".encode(), b"\x1f", b"\x1e", b"\xc3", b"x" * 500]
    triples = [(a, b, c) for a in samples for b in samples for c in samples]
    raw_df = session.createDataFrame(
        triples + triples[::3], "a binary, b binary, c binary"
    )
    df = raw_df.selectExpr(
        "date(NULL) AS day",
        "hash(a, b, c) AS site",
        *(f"string({c}) AS {c}" for c in "abc"),
    )
    counts_df = aggregate_wide(
        df, df.columns, [F.count("*").alias("count")], "day", ["site"], [["a", "c"]]
    )
    binary_df = counts_df.selectExpr(*(f"binary({c}) AS {c}" for c in "abc"), "count")
    assert collect_sorted(binary_df) == collect_sorted(raw_df.groupBy(*"abc").count())


@pytest.mark.parametrize(
    "name", ["sales_cy_py_combined", "sales_cy_py_union", "same_site_filtered"]
)
def test_dictionary_encoding_preserves_results_and_fits_codegen_limit(
    spark, data, name
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "500")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = JOBS[name](session, data / "sf0.001")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(result_df, "codegen")
    )
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
    assert_matches_sql(result_df, build_definition_sql(name), data / "sf0.001")


def test_same_site_filter_aggregates_in_small_partitions_without_anti_join(
    small_tasks, busy_week
):
    assert_aggregates_in_small_partitions("same_site_filtered", small_tasks, busy_week)
    assert "LeftAnti" not in get_physical_plan(
        JOBS["same_site_filtered"](small_tasks, busy_week)
    )


def test_cy_py_union_aggregates_in_small_partitions(small_tasks, busy_week):
    assert_aggregates_in_small_partitions("sales_cy_py_union", small_tasks, busy_week)


def test_weekly_fact_aggregates_in_small_partitions(small_tasks, busy_week):
    assert_aggregates_in_small_partitions(
        "sales_cy_py_combined", small_tasks, busy_week
    )


def test_weekly_fact_partitions_hold_fewer_rows_when_strings_are_long(
    small_tasks, chain
):
    # Synthetic data with unique, oversized item descriptions.
    source = chain(
        [line(product_key=key, item_desc=f"{key:500}") for key in range(800)]
    )
    fact_df = JOBS["sales_cy_py_combined"](small_tasks, source)
    string_bytes = F.sum(
        F.octet_length("item_desc") + F.octet_length("item_upc_desc")
    ).alias("bytes")
    assert (
        max(values(fact_df.groupBy(F.spark_partition_id()).agg(string_bytes), "bytes"))
        < 400 * TASK_ROWS
    )
    assert_matches_sql(fact_df, build_definition_sql("sales_cy_py_combined"), source)


def test_current_records_avoid_sorting_lines_and_break_ties_by_line_id(
    spark, chain, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "tillmarts.incremental.history.stage",
        lambda df: plans.append(get_physical_plan(df)) or stage(df),
    )
    later_load_time = line(DAY + timedelta(9))["loaded_at"]
    lines = [
        line(line_id=1, brand="First", size_desc=None),
        line(line_id=2**62, brand="Second", size_desc="Can"),
        line(line_id=2**62 + 1, brand="First", size_desc=None),
        line(
            DAY - timedelta(1),
            line_id=2**62 + 2,
            brand="Second",
            size_desc="Can",
            loaded_at=later_load_time,
        ),
        line(
            line_id=2**62 + 3,
            brand="Undated",
            business_date=None,
            loaded_at=later_load_time,
        ),
    ]
    current_df = JOBS["product_current_record"](spark, chain(lines))
    assert values(current_df, "brand", "size_desc", "last_sold") == [
        ("First", "Can", DAY)
    ]
    (variants_plan,) = plans
    assert "HashAggregate" in variants_plan and "Sort" not in variants_plan


def test_prior_year_sales_aggregate_in_small_partitions(small_tasks, busy_week):
    assert_aggregates_in_small_partitions(
        "sales_prior_year_aligned", small_tasks, busy_week
    )


def test_current_year_sales_aggregate_in_small_partitions(small_tasks, busy_week):
    assert_aggregates_in_small_partitions("sales_current_year", small_tasks, busy_week)

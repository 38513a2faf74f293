"""Tests for incremental table merges, roll-forwards and backfills."""

from __future__ import annotations
from datetime import UTC, datetime, time, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_dataframes_equal,
    rewritten_partitions,
    values,
)
from tests.rows import DAY, FIXED_SETTINGS, deliver, line
from tillmarts.definitions import build_definition_sql
from tillmarts.incremental.history import site_status_backfill
from tillmarts.incremental.latest_lines import LatestLines
from tillmarts.sources.reader import read_lines

LAST_WEEK_SETTINGS = FIXED_SETTINGS.weeks_earlier(1)


def midnight(day):
    return datetime.combine(day, time(), UTC)


def assert_matches_full_refresh(fact, source, settings):
    assert_matches_sql(
        fact.read().drop("last_batch"),
        build_definition_sql("sales_cy_py_combined", settings.run_date),
        source,
    )


@pytest.mark.parametrize(
    ("session", "order"),
    [("spark", (0, 1, 2)), ("spark", (2, 0, 1, 0)), ("strained", (1, 2, 0))],
)
def test_upsert_keeps_latest_record_regardless_of_batch_order(
    request, messy, tmp_path, session, order
):
    spark = request.getfixturevalue(session)
    lines_df = read_lines(spark, messy)
    table = LatestLines(spark, tmp_path, period="month")
    for batch_index in order:
        table.upsert(
            lines_df.filter(
                F.least(F.year("loaded_at") - 2023, F.lit(2)).between(
                    batch_index - (batch_index == 0), batch_index
                )
            )
        )
    table.upsert(lines_df.limit(0))

    line_window = Window.partitionBy("line_id")
    load_time_bounds = {
        "first_loaded_at": F.min("loaded_at").over(line_window),
        "last": F.max("loaded_at").over(line_window),
    }
    assert_dataframes_equal(
        table.read(),
        lines_df.distinct()
        .withColumns(load_time_bounds)
        .filter("loaded_at = last")
        .drop("last"),
    )


def test_upsert_overwrites_with_nulls_and_rewrites_only_affected_partitions(
    spark, chain, tmp_path
):
    original_line = line(DAY)
    unchanged_line = line(DAY - timedelta(1))
    table = LatestLines(spark, tmp_path)
    table.upsert(read_lines(spark, chain([original_line, unchanged_line])))

    new_line = line(DAY + timedelta(5))
    with rewritten_partitions(tmp_path / "table=latest_lines") as rewritten:
        table.upsert(
            read_lines(
                spark,
                chain(
                    [
                        new_line,
                        unchanged_line,
                        original_line
                        | {"sales_usd": None, "loaded_at": new_line["loaded_at"]},
                    ]
                ),
            )
        )
    assert rewritten == ["2025-05-15", "2025-05-20"]
    assert [amount for _, amount in values(table.read(), "line_id", "sales_usd")] == [
        None,
        10,
        10,
    ]

"""Streams give the same tables however the lines are cut into batches, and whenever they are stopped."""

from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    assert_matches_sql,
    assert_dataframes_equal,
    rewritten_partitions,
    values,
)
from tests.rows import (
    DAY,
    FIXED_SETTINGS,
    YEAR_AGO,
    deliver,
    line,
    liquor,
    make_dirty_tables,
    touch_button,
    write_sources,
)
from tillmarts.definitions import build_definition_sql
from tillmarts.jobs import JOBS
from tillmarts.sources.reader import read_lines
from tillmarts.sources.tables import NULL_PARTITION_NAME, PartitionedTable
from tillmarts.streaming.deliveries import (
    stream_feed_sessions,
    stream_line_dedup,
    stream_promotion_upsert,
)
from tillmarts.streaming.feed import Pace
from tillmarts.streaming.sales import (
    stream_daily_yoy,
    stream_same_site_status,
    stream_weekly_sales,
)


def make_write_then_stop(write):
    def write_and_stop(*args, **options):
        write(*args, **options)
        raise OSError("stopped before the batch was acknowledged")

    return write_and_stop


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_batches_restarts_and_replays_do_not_change_the_result(
    spark, chain, tmp_path, monkeypatch, name
):
    tables = make_dirty_tables(seed=1, lines=1500)
    lines = tables.pop("pos_lines")
    source = chain(lines[:500], **tables)

    def catch_up():
        return JOBS[name](
            spark, source, destination=tmp_path, pace=Pace(files_per_batch=1)
        )

    catch_up()
    deliver(source, lines[500:1000])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        for write in ("append", "replace"):
            patch.setattr(
                PartitionedTable,
                write,
                make_write_then_stop(getattr(PartitionedTable, write)),
            )
        catch_up()
    deliver(source, [])
    deliver(source, lines[1000:])
    assert_matches_sql(catch_up(), build_definition_sql(name), source)


def test_a_liquor_status_is_withdrawn_and_comes_back(spark, chain, tmp_path):
    source = chain([])
    arrivals = [
        (liquor(), ["CY Only"]),
        (touch_button(sales_usd=80), []),
        (liquor(YEAR_AGO), ["PY Only"]),
    ]
    for arriving, expected in arrivals:
        deliver(source, [arriving])
        assert (
            values(
                stream_same_site_status(spark, source, destination=tmp_path),
                "same_site",
            )
            == expected
        )


def test_a_new_week_starts_from_the_whole_feed(spark, chain, tmp_path):
    source = chain([line(DAY), line(FIXED_SETTINGS.cy_end)])
    assert (
        stream_weekly_sales(
            spark, source, FIXED_SETTINGS.weeks_earlier(1), tmp_path
        ).count()
        == 1
    )
    assert stream_weekly_sales(spark, source, FIXED_SETTINGS, tmp_path).count() == 2


def test_last_year_is_filled_in_when_its_lines_come_later_in_an_old_file(
    spark, chain, tmp_path
):
    source = chain([line(DAY, sales_usd=15)])
    assert values(stream_daily_yoy(spark, source, tmp_path), "growth") == [None]
    deliver(source, [line(YEAR_AGO)])
    os.utime(max((source / "pos_lines.parquet").iterdir()), (1e9, 1e9))
    report = stream_daily_yoy(spark, source, tmp_path)
    assert values(report, "business_date", "growth") == [(YEAR_AGO, None), (DAY, 0.5)]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_delivering_everything_twice_lands_each_row_once_and_whole(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    tables = make_dirty_tables(lines=300)
    source = write_sources(tmp_path / "feed (a, b)", **tables)
    stream_line_dedup(spark, source, tmp_path)
    deliver(source, tables["pos_lines"])
    stream_line_dedup(spark, source, tmp_path)
    landed = spark.read.parquet(str(tmp_path / "table=deliveries")).drop("load_month")
    assert_dataframes_equal(landed, read_lines(spark, source).distinct())


def test_a_late_delivery_joins_two_sessions(spark, chain, tmp_path):
    start = datetime(2025, 1, 1, tzinfo=UTC)
    gap = timedelta(hours=72)
    offsets = [0 * gap, 2 * gap, 3 * gap + timedelta(microseconds=1)]
    source = chain([line(loaded_at=start + offset) for offset in offsets])
    columns = ("line_count", "silence_seconds")
    assert values(stream_feed_sessions(spark, source, tmp_path), *columns) == [
        (1, None),
        (1, 259_200),
        (1, 518_400),
    ]
    deliver(source, [line(loaded_at=start + gap)])
    assert values(stream_feed_sessions(spark, source, tmp_path), *columns) == [
        (1, None),
        (3, 259_200),
    ]


@pytest.mark.parametrize(
    ("stream", "table", "expected"),
    [
        (stream_feed_sessions, "feed_sessions", ["2025-05-19", NULL_PARTITION_NAME]),
        (stream_promotion_upsert, "promotions", ["2025-05-12"]),
        (stream_line_dedup, "deliveries", ["2025-05-01"]),
    ],
)
def test_one_day_from_all_sites_leaves_the_history_alone(
    spark, chain, tmp_path, stream, table, expected
):
    def day_of_sales(day, first_promotion):
        return [
            line(day, site_number=site, promotion_key=first_promotion + site)
            for site in range(40)
        ]

    source = chain(
        [
            row
            for back in range(8)
            for row in day_of_sales(DAY - timedelta(30 * back), 100 * back)
        ]
    )
    stream(spark, source, tmp_path)
    deliver(source, day_of_sales(DAY + timedelta(7), 0))
    with rewritten_partitions(tmp_path / f"table={table}") as rewritten:
        assert_matches_sql(
            stream(spark, source, tmp_path),
            build_definition_sql(stream.__name__),
            source,
        )
    assert rewritten == expected


def test_a_catalog_table_can_be_the_feed(spark, chain):
    read_lines(spark, chain([line(), line()])).write.saveAsTable("till_feed")
    assert values(
        stream_daily_yoy(spark, {"pos_lines": "till_feed"}), "line_count"
    ) == [2]

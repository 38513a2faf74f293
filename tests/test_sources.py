"""Tests for source readers, table storage and the scratch directory."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import run_sql, values
from tests.rows import DAY, line
from tillmarts.audits.inputs import source_validation
from tillmarts.plans.steps import scoped_lines
from tillmarts.sources import footers
from tillmarts.sources.reader import SchemaError, check_schemas, read_lines, read_table
from tillmarts.sources.schemas import SCHEMAS
from tillmarts.sources.scratch import (
    CHECKPOINT_DIR,
    new_scratch_path,
    get_checkpoint_dir,
)
from tillmarts.sources.tables import PartitionedTable, open_folder
from tillmarts.streaming.sales import stream_daily_yoy


def rewrite_lines(source, sql):
    (file,) = (source / "pos_lines.parquet").iterdir()
    pq.write_table(run_sql(sql, source), file)


def add_lines(source, sql):
    pq.write_table(
        run_sql(sql, source), source / "pos_lines.parquet" / "second.parquet"
    )


@pytest.fixture(scope="module")
def frames(spark, chain):
    source = chain([line()])
    return {name: read_table(spark, source, name) for name in SCHEMAS}


def test_column_name_case_and_extra_columns_are_ignored(spark, frames):
    uppercase_frames = {
        name: df.toDF(*map(str.upper, df.columns)).withColumn("note", F.lit(1))
        for name, df in frames.items()
    }
    check_schemas(spark, uppercase_frames)
    assert (
        scoped_lines(spark, uppercase_frames).collect()
        == scoped_lines(spark, frames).collect()
    )


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, frames):
    invalid_frames = {
        "site_info": frames["site_info"].drop("region_id"),
        "pos_lines": frames["pos_lines"].withColumn(
            "sales_usd", F.col("sales_usd").cast("double")
        ),
    }
    error_pattern = r"pos_lines.sales_usd is double, expected decimal.*site_info.region_id is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        source_validation(spark, frames | invalid_frames)


def test_missing_dataframe_column_raises_instead_of_reading_nulls(spark, frames):
    with pytest.raises(SchemaError, match="pos_lines.business_unit is missing"):
        scoped_lines(
            spark, frames | {"pos_lines": frames["pos_lines"].drop("business_unit")}
        )


def test_table_missing_from_source_mapping_raises(spark, frames):
    with pytest.raises(SchemaError, match="no table is named for site_info"):
        scoped_lines(spark, {"pos_lines": frames["pos_lines"]})


def test_timezone_naive_load_timestamps_are_read_as_utc(strained, chain):
    sale = line()
    source = chain([sale])
    rewrite_lines(
        source,
        "SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM pos_lines",
    )
    check_schemas(strained, source)
    assert read_lines(strained, source).toArrow()["loaded_at"].to_pylist() == [
        sale["loaded_at"]
    ]


@pytest.mark.parametrize("files_at_once", [64, 1])
@pytest.mark.parametrize(
    "job",
    [
        lambda spark, source, destination: source_validation(spark, source),
        lambda spark, source, destination: scoped_lines(spark, source),
        stream_daily_yoy,
    ],
)
def test_column_missing_from_one_file_fails_every_job(
    spark, chain, tmp_path, monkeypatch, job, files_at_once
):
    monkeypatch.setattr(footers, "FILES_AT_ONCE", files_at_once)
    source = chain([line()])
    add_lines(source, "SELECT * EXCLUDE (single_units) FROM pos_lines")
    with pytest.raises(
        (SchemaError, StreamingQueryException),
        match="pos_lines.single_units is missing",
    ):
        job(spark, source, tmp_path)
    assert not any(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )


def test_schema_is_validated_on_spark_only_filesystem(spark, chain):
    source = chain([line()])
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.sources.link./raw", source.as_uri())
    assert read_lines(session, "viewfs://sources/raw").count() == 1
    add_lines(source, "SELECT * EXCLUDE (brand) FROM pos_lines")
    with pytest.raises(SchemaError, match="pos_lines.brand is missing"):
        read_lines(session, "viewfs://sources/raw")


def test_partition_column_is_not_reported_as_missing(spark, frames, tmp_path):
    frames["pos_lines"].write.partitionBy("business_date").parquet(
        str(tmp_path / "pos_lines.parquet")
    )
    assert values(read_lines(spark, tmp_path), "business_date") == [DAY]


def test_compatible_types_are_cast_on_read_but_fail_validation(spark, chain):
    source = chain([line()])
    add_lines(
        source,
        "SELECT * REPLACE (1::INT AS site_number, 10::DECIMAL(18, 4) AS sales_usd) FROM pos_lines",
    )
    lines_df = read_lines(spark, source)
    assert (lines_df.schema, lines_df.count(), lines_df.distinct().count()) == (
        SCHEMAS["pos_lines"],
        2,
        1,
    )
    with pytest.raises(SchemaError, match="pos_lines.site_number is int"):
        source_validation(spark, source)


def test_lossy_cast_to_declared_type_fails_the_job(spark, frames):
    high_precision_df = frames["pos_lines"].withColumn("sales_usd", F.expr("1.005"))
    with pytest.raises(Exception, match="pos_lines.sales_usd .* can't hold 1.005"):
        read_lines(spark, {"pos_lines": high_precision_df}).collect()


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    def make_df(value, *days):
        date_strings_df = spark.range(1).select(
            F.explode(F.lit(list(days))).alias("text")
        )
        return date_strings_df.selectExpr(f"{value} AS value", "date(text) AS day")

    table = PartitionedTable(
        open_folder(spark, tmp_path), "days", "day date, value int", "day"
    )
    assert table.read().count() == 0
    days = ["0001-01-01", "2025-01-01", "2025-01-02", None]
    assert table.replace(make_df(1, *days), set(days)) == set(days)

    table.replace(make_df(2, "2025-01-01"), {"2025-01-01", "0001-01-01", None})
    assert values(table.read(), "day", "value") == [
        (date(2025, 1, 1), 2),
        (date(2025, 1, 2), 1),
    ]
    assert values(table.read({"2025-01-02", None}), "value") == [1]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "tables").startswith(spark.conf.get(CHECKPOINT_DIR))
    assert new_scratch_path(spark, "tables") != new_scratch_path(spark, "tables")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(session)

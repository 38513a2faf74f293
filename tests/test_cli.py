"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.compare import values
from tests.rows import DAY, line, touch_button
from tillmarts.cli import main
from tillmarts.jobs import JOBS
from tillmarts.sources.reader import read_table
from tillmarts.sources.schemas import SCHEMAS
from tillmarts.sources.tables import open_folder


def tillmarts(command):
    main(f"{command} --run-date 2025-06-11".split())


def test_lists_all_jobs_with_summaries(capsys):
    main(["jobs"])
    summaries = dict(
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(JOBS) and all(
        summary.endswith(".") for summary in summaries.values()
    )


def test_refresh_writes_tables_and_prints_summary(spark, chain, tmp_path, capsys):
    tillmarts(f"refresh --source {chain([line()])} --destination {tmp_path}")
    assert "site_week" in capsys.readouterr().out
    assert values(open_folder(spark, tmp_path).read("site_week"), "site_week_key") == [
        "1|2025-05-18"
    ]


def test_config_maps_catalog_tables_and_overrides_rules(spark, chain, tmp_path):
    source = chain([line(), touch_button()])
    for name in SCHEMAS:
        read_table(spark, source, name).createOrReplaceTempView(f"raw_{name}")
    config = tmp_path / "marts.toml"
    rules = [
        "[rules]",
        'categories = ["Liquor"]',
        "liquor = { high_pct = 100, min_sales = 1 }",
    ]
    config.write_text(
        "\n".join([*rules, "[tables]", *(f'{name} = "raw_{name}"' for name in SCHEMAS)])
    )

    tillmarts(f"run same_site_status --config {config} --output {tmp_path}/out")
    assert values(
        spark.read.parquet(f"{tmp_path}/out"), "unified_category", "same_site"
    ) == [("Liquor", "CY Only")]


def test_filters_batches_by_load_time(spark, chain, tmp_path):
    path_args = f"--source {chain([line(DAY), line(DAY + timedelta(1), sales_usd=5)])} --destination {tmp_path}"
    tillmarts(f"merge-fact {path_args} --loaded-before 2025-05-16")
    tillmarts(f"merge-fact {path_args}")
    tillmarts(f"roll-fact {path_args}")
    tillmarts(f"close-week {path_args}")
    tillmarts(f"upsert-lines {path_args} --loaded-from 2025-05-16T02:00")
    destination = open_folder(spark, tmp_path)
    assert values(destination.read("weekly_fact"), "sales_cy", "last_batch") == [
        (15, 1)
    ]
    assert values(destination.read("latest_lines"), "sales_usd") == [5]


def test_set_option_passes_job_parameters(spark, chain, tmp_path):
    source = chain([line(product_key=key, sales_usd=key) for key in (1, 2, 3)])
    tillmarts(
        f"run top_items_by_market --source {source} --set count=2 --output {tmp_path}/out"
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "product_key") == [2, 3]


@pytest.mark.parametrize(
    "rule", ['categories = "Beer"', 'py_units_column = "sales_usd"', "colour = 1"]
)
def test_invalid_rule_error_includes_config_key(tmp_path, rule):
    (tmp_path / "marts.toml").write_text(f"[rules]\n{rule}")
    with pytest.raises(SystemExit, match=rule.split()[0]):
        tillmarts(f"run scoped_lines --source in --config {tmp_path}/marts.toml")


@pytest.mark.parametrize(
    ("command", "advice"),
    [
        ("run scoped_lines", "Give --source"),
        ("run scoped_lines --source in --destination out", "--output"),
        ("run nearby_site_benchmark --source in --set miles=3", "radius, peers"),
    ],
)
def test_invalid_arguments_exit_with_usage_hint(command, advice):
    with pytest.raises(SystemExit, match=advice):
        tillmarts(command)

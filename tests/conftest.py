from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rows import FIXED_SETTINGS, make_dirty_tables, write_sources
from tillmarts.primitives.lookups import BROADCAST_LIMIT
from tillmarts.session import build_session
from tillmarts.settings import RUN_DATE_VARIABLE
from tillmarts.sources.scratch import CHECKPOINT_DIR


@pytest.fixture(scope="session", autouse=True)
def pinned_run_date() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_VARIABLE, FIXED_SETTINGS.run_date.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.conf.set(CHECKPOINT_DIR, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that exercises large-scale code paths on small data: size-based broadcasts and
    partition coalescing are disabled, and the session time zone is far from UTC.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def chain(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., Path]:
    """Return a factory that writes ``pos_lines`` and any source tables passed by keyword to a new directory."""
    return lambda pos_lines, **tables: write_sources(
        tmp_path_factory.mktemp("chain"), pos_lines=pos_lines, **tables
    )


@pytest.fixture(scope="session")
def messy(chain: Callable[..., Path]) -> Path:
    return chain(**make_dirty_tables())

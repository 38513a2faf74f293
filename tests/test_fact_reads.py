"""Tests that updates to the weekly fact table minimize scans of the POS lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import values
from tests.rows import DAY, FIXED_SETTINGS, YEAR_AGO, deliver
from tillmarts.primitives.shuffles import (
    ROWS_PER_TASK,
    DictionaryEncoder,
    rows_per_date,
)
from tillmarts.sources.reader import read_table
from tillmarts.sources.schemas import SCHEMAS


def make_small_partition_session(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "10")
    return session


def make_counting_source(spark, source_dir):
    """Return the source tables and an accumulator that counts the POS lines passing each scan's filters."""
    rows_read = spark.sparkContext.accumulator(0)
    counting_filter = F.udf(lambda _: rows_read.add(1))("line_id").isNull()
    source = {name: read_table(spark, source_dir, name) for name in SCHEMAS}
    return (
        source | {"pos_lines": source["pos_lines"].filter(counting_filter)},
        rows_read,
    )


def test_dictionary_encoder_counts_each_row_once_for_any_date_or_text(spark):
    # The synthetic rows include an oversized string.
    rows = [
        (day, text, text)
        for day in (None, DAY, DAY, YEAR_AGO)
        for text in (None, "", "a", "x" * 500)
    ]
    df = spark.createDataFrame(rows, "day date, a string, b string")
    encoder = DictionaryEncoder(df, [["a"], ["b"]], "day")
    assert (encoder.rows_per_date, encoder.unlisted_bytes) == (
        rows_per_date(df, "day"),
        4 * 2 * 500,
    )
    empty_encoder = DictionaryEncoder(df.limit(0), [["a"], ["b"]], "day")
    assert (empty_encoder.rows_per_date, empty_encoder.unlisted_bytes) == ({}, 0)

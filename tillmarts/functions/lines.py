"""Predicates and sort keys for till lines."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmarts.functions.amounts import rounded_divide


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, (F.isnotnull(column) for column in columns))


def is_paid_sale() -> Column:
    """Check that units and sales are both positive, which excludes returns, voids and giveaways."""
    return (F.col("single_units") > 0) & (F.col("sales_usd") > 0)


def unit_price_cents() -> Column:
    """Return the unit price of a paid sale, rounded to whole cents."""
    return rounded_divide(
        (F.col("sales_usd") * 100).cast("bigint"), F.col("single_units")
    )


def delivery_order() -> Column:
    """Return a sort key that orders rows by load time, then line id. Rows with equal keys are duplicates."""
    return F.struct("loaded_at", "line_id")

"""Compute year-over-year sales from POS lines in a single pass.

*Aligned sales* are lines with current-year week labels and four measures (units and sales for each
year), where the other year's two measures are 0. The measures are only ever summed, so a job can
aggregate aligned sales directly to its target grain, reading and shuffling only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmarts.functions.labels import item_label, reporting_brand
from tillmarts.operators.calendar import WEEK_LABELS
from tillmarts.operators.franchise import Franchises
from tillmarts.operators.measures import (
    FACT_MEASURES,
    measure_sum,
    minor,
    to_minor_units,
)
from tillmarts.primitives.shuffles import TASK_COLUMN, aggregate_wide
from tillmarts.settings import UNKNOWN_UNIT, YEAR_DAYS, Settings

# Grain of the weekly fact table: site, week, item, POS system and promotion.
SITE_KEYS = [
    "site_number",
    "country",
    "state",
    "business_unit",
    "region",
    "market",
    "latitude",
    "longitude",
]
ITEM_KEYS = [
    "unified_department",
    "unified_category",
    "unified_sub_category",
    "department_desc",
    "category_desc",
    "sub_category_desc",
    "product_key",
    "item_upc_desc",
    "item_desc",
    "brand",
    "manufacturer",
    "size_desc",
    "package_qty",
]
PROMOTION_KEYS = ["promotion_key", "promotion_id", "promotion_desc", "promotion_type"]
FACT_KEYS = [
    *SITE_KEYS,
    *WEEK_LABELS,
    *ITEM_KEYS,
    "sys_environment_name",
    *PROMOTION_KEYS,
]


def filter_lines_in_scope(
    lines: DataFrame, settings: Settings, extra_weeks: int = 0
) -> DataFrame:
    """Filter lines to the reported categories and the current and prior years.

    ``extra_weeks`` extends the date range to also cover that many earlier weekly runs.
    """
    start_date = settings.weeks_earlier(extra_weeks).py_start
    is_reported_category = F.col("unified_category").isin(*settings.categories)
    return lines.filter(
        is_reported_category
        & F.col("business_date").between(start_date, settings.cy_end)
    )


def resolve_business_unit(lines: DataFrame, franchises: Franchises) -> DataFrame:
    """Resolve each line's business unit and drop lines where it remains unknown."""
    return franchises.resolve_business_unit(lines).filter(
        F.col("business_unit") != UNKNOWN_UNIT
    )


def align_years(
    lines: DataFrame, calendar: DataFrame, settings: Settings, extra_weeks: int = 0
) -> DataFrame:
    """Return aligned sales: one row per in-scope line and year it belongs to, with ``is_cy`` and the measures.

    A current-year line keeps its own week labels and needs no calendar row. A prior-year line takes
    the labels of its ``report_date``, 364 days later, and is dropped if that date is not in the calendar.
    """
    is_cy = F.col("is_cy")
    labels = {
        label: F.when(is_cy, F.col(label)).otherwise(F.col(f"_shifted.{label}"))
        for label in WEEK_LABELS
    }
    measures = {
        minor(measure): F.when(in_year, to_minor_units(measure, column)).otherwise(0)
        for measure, in_year, column in [
            ("units_cy", is_cy, "single_units"),
            ("units_py", ~is_cy, settings.py_units_column),
            ("sales_cy", is_cy, "sales_usd"),
            ("sales_py", ~is_cy, "sales_usd"),
        ]
    }
    # Safe to broadcast: at most two rows per current-year day. Joining on epoch days is faster than on dates.
    date_alignment = F.broadcast(
        _build_date_alignment(calendar, settings, extra_weeks).withColumnRenamed(
            "business_date", "_day"
        )
    )
    joined = lines.join(
        date_alignment, F.unix_date("business_date") == F.unix_date("_day")
    )
    return joined.withColumns(labels | measures).drop("_day", "_shifted")


def with_item_attributes(lines: DataFrame) -> DataFrame:
    """Add the item and POS system columns used by the weekly fact table."""
    item_columns = {
        "item_upc_desc": item_label(),
        "brand": F.trim("brand"),
        "brand_desc": reporting_brand(),
    }
    return lines.withColumns(item_columns).withColumnRenamed(
        "environment_name", "sys_environment_name"
    )


def aggregate_fact(
    sales: DataFrame,
    aggregates: Sequence[Column],
    keys: Sequence[str] = tuple(FACT_KEYS),
    spread_by: Sequence[str] = ("site_number", "product_key"),
    expect_many: bool = False,
) -> DataFrame:
    """Aggregate to the weekly fact grain and add ``TASK_COLUMN``. Each task handles a few weeks or part of one."""
    return aggregate_wide(
        sales,
        keys,
        aggregates,
        "week_end_date",
        spread_by,
        [SITE_KEYS, ITEM_KEYS],
        expect_many,
    )


def sum_fact(
    sales: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = tuple(FACT_KEYS),
    expect_many: bool = False,
) -> DataFrame:
    """Sum ``measures`` at the weekly fact grain. A sum is null if all its inputs are null."""
    return aggregate_fact(
        sales, [measure_sum(name) for name in measures], keys, expect_many=expect_many
    ).drop(TASK_COLUMN)


def current_year_fact(lines: DataFrame) -> DataFrame:
    """Build the current-year half of the weekly fact table from that year's in-scope lines. No calendar is needed."""
    sums = F.sum("single_units").alias("units_cy"), F.sum("sales_usd").alias("sales_cy")
    return aggregate_fact(with_item_attributes(lines), sums).drop(TASK_COLUMN)


def weekly_fact(sales: DataFrame, expect_many: bool = False) -> DataFrame:
    """Aggregate current- and prior-year measures by site, week, item, POS system and promotion."""
    return sum_fact(sales, FACT_MEASURES, expect_many=expect_many).withColumn(
        "brand_desc", reporting_brand()
    )


def _build_date_alignment(
    calendar: DataFrame, settings: Settings, extra_weeks: int
) -> DataFrame:
    """Map each business date to its report date, with one row for each reporting year it belongs to."""
    start_date = settings.weeks_earlier(extra_weeks).cy_start
    end_date = settings.cy_end
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    cy_dates = calendar.sparkSession.range(
        0, (end_date - start_date).days + 1, 1, 1
    ).select(
        day.alias("business_date"), day.alias("report_date"), F.lit(True).alias("is_cy")
    )
    py_dates = calendar.filter(
        F.col("business_date").between(start_date, end_date)
    ).select(
        F.date_sub("business_date", YEAR_DAYS).alias("business_date"),
        F.col("business_date").alias("report_date"),
        F.lit(False).alias("is_cy"),
        F.struct(*WEEK_LABELS).alias("_shifted"),
    )
    return py_dates.unionByName(cy_dates, allowMissingColumns=True)

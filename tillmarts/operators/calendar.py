"""Reporting windows and the fiscal calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.functions.dates import sunday_on_or_before
from tillmarts.functions.labels import year_week_label
from tillmarts.settings import RECENT_DAYS, YEAR_DAYS, Settings

WEEK_LABELS = ["week_end_date", "fiscal_year", "fiscal_week"]


def with_reporting_windows(runs: DataFrame) -> DataFrame:
    """Add the reporting window bounds for each row's ``run_date``, using the same logic as ``Settings``."""
    sunday = sunday_on_or_before("run_date")
    return runs.withColumns(
        {
            "cy_start": F.date_sub(sunday, YEAR_DAYS),
            "cy_end": sunday,
            "py_start": F.date_sub(sunday, 2 * YEAR_DAYS),
            "py_end": F.date_sub(sunday, YEAR_DAYS),
            "recent_start": F.date_sub("run_date", RECENT_DAYS),
        }
    )


def join_fiscal_labels(
    days: DataFrame, weeks: DataFrame, periods: DataFrame
) -> DataFrame:
    """Join each day to its fiscal week and period labels, dropping unmatched days.

    All three tables have unique keys, so the result has at most one row per date regardless of sales volume.
    Jobs can therefore broadcast it without a size check.
    """
    weeks_with_periods = weeks.join(periods, "fiscal_period_key")
    return days.join(weeks_with_periods, "fiscal_week_key").selectExpr(
        "calendar_date AS business_date",
        "fiscal_week_end_date AS week_end_date",
        "fiscal_year_key AS fiscal_year",
        "fiscal_period_number AS fiscal_period",
        "fiscal_week_number AS fiscal_week",
    )


def two_year_calendar(calendar: DataFrame, settings: Settings) -> DataFrame:
    """Return the days of both reporting years with their fiscal labels and equivalent prior-year dates."""
    return calendar.filter(
        F.col("business_date").between(settings.py_start, settings.cy_end)
    ).select(
        "business_date",
        *WEEK_LABELS,
        year_week_label("-").alias("fiscal_year_week"),
        F.date_sub("business_date", YEAR_DAYS).alias("same_day_ly"),
        F.date_sub("week_end_date", YEAR_DAYS).alias("same_week_end_ly"),
    )

"""Build the site table: same-site status per site and category, with fixtures and the franchise flag.

Units match the enriched sales, including the fan-out from duplicate lookup rows and multiple statuses. To
avoid materializing that fan-out, units are aggregated first and then multiplied by the match count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmarts.functions.status import is_wine, units_status
from tillmarts.operators.enrichment import FIXTURE_DEFAULTS
from tillmarts.operators.franchise import Franchises
from tillmarts.operators.measures import (
    STATUS_MEASURES,
    UNITS,
    from_minor_units,
    minor,
    minor_sums,
)
from tillmarts.operators.same_site import MATCH_KEYS, with_status_count
from tillmarts.operators.years import SITE_KEYS
from tillmarts.settings import RECENT_DAYS, YEAR_DAYS, Settings

# Composite key of the site table.
SITE_COLUMNS = [
    "site_number",
    "business_unit",
    "region",
    "market",
    "latitude",
    "longitude",
    "state",
    "country",
    "wine_fixture",
    "pb_rack",
    "fixture_group",
    "breezer_cooler",
    "standing_cooler",
    "unified_category",
]


def is_recent(settings: Settings, lookback_weeks: int = 0) -> Column:
    """Check whether a row's week ends in the last 13 weeks of this run or of a run up to ``lookback_weeks`` earlier."""
    return F.col("week_end_date").between(
        settings.weeks_earlier(lookback_weeks).recent_start, settings.run_date
    )


def site_status_keys(settings: Settings) -> Column:
    """Return a struct of the site and category keys for all wine sales and recent non-wine sales, otherwise null."""
    return F.when(
        is_wine() | is_recent(settings), F.struct(*SITE_KEYS, "unified_category")
    )


def units_by_run(
    sales: DataFrame,
    needs_status_count: Column,
    settings: Settings,
    lookback_weeks: int,
) -> DataFrame:
    """Sum the units that determine status per site, category and ``run_date``.

    Covers the current run and the previous ``lookback_weeks`` weekly runs. ``sales`` must be matchable and
    aligned across all of them. Each line belongs to a contiguous range of runs, so sums and status counts
    are computed per range and only exploded to one row per run for the final aggregation.
    """
    # Runs are indexed by weeks before the current run. Ranges are half-open: [start, stop).
    age_days = F.datediff(F.lit(settings.cy_end), "report_date")
    range_totals = sales.groupBy(
        "site_number",
        "week_end_date",
        F.when(needs_status_count, F.col("unified_sub_category")).alias(
            "unified_sub_category"
        ),
        "unified_category",
        F.struct(*SITE_KEYS).alias("site"),
        F.greatest(F.ceil((age_days - YEAR_DAYS) / 7), F.lit(0))
        .cast("int")
        .alias("start"),
        (F.least(F.floor(age_days / 7), F.lit(lookback_weeks)) + 1)
        .cast("int")
        .alias("stop"),
    ).agg(*minor_sums(STATUS_MEASURES))

    status_count = F.when(F.isnull("unified_sub_category"), 1).otherwise(
        F.col("status_count")
    )
    return (
        with_status_count(
            _split_overlapping_ranges(range_totals),
            settings.liquor,
            [*MATCH_KEYS, "start"],
        )
        .filter(status_count > 0)
        # Repartition before the explode to shuffle only a few rows per week, rather than a copy for each run.
        .repartition("site", "unified_category")
        .withColumn("weeks_back", F.explode(F.sequence("start", F.col("stop") - 1)))
        .withColumn(
            "run_date", F.date_sub(F.lit(settings.run_date), 7 * F.col("weeks_back"))
        )
        .filter(
            is_wine() | F.datediff("run_date", "week_end_date").between(0, RECENT_DAYS)
        )
        .groupBy("site", "unified_category", "run_date")
        .agg(
            *(
                F.sum(F.col(minor(name)) * status_count).alias(minor(name))
                for name in UNITS
            )
        )
        .select("run_date", "site.*", "unified_category", *map(minor, UNITS))
    )


def _split_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Split each row's range at the boundaries of all other ranges with the same match keys.

    Ranges with the same keys are then either identical or disjoint, so each has a single status count.
    """
    key_window = Window.partitionBy(*MATCH_KEYS)
    boundaries = F.sort_array(
        F.array_union(
            *(F.collect_set(bound).over(key_window) for bound in ("start", "stop"))
        )
    )
    start_pos, stop_pos = (
        F.array_position("cuts", F.col(bound)).cast("int")
        for bound in ("start", "stop")
    )
    return (
        ranges.withColumn("cuts", boundaries)
        .withColumn("piece", F.explode(F.sequence(start_pos, stop_pos - 1)))
        .withColumns(
            {"start": F.get("cuts", F.col("piece") - 1), "stop": F.get("cuts", "piece")}
        )
        .drop("cuts", "piece")
    )


def site_statuses(
    units: DataFrame, site_fixtures: DataFrame, franchises: Franchises
) -> DataFrame:
    """Build the site table for each ``run_date`` in ``units``, including the unit totals that determine each status."""
    fixture_counts = (
        site_fixtures.fillna(FIXTURE_DEFAULTS)
        .groupBy("site_number", *FIXTURE_DEFAULTS)
        .count()
    )
    enriched = units.join(fixture_counts, "site_number", "left").fillna(
        {**FIXTURE_DEFAULTS, "count": 1}
    )
    return franchises.flag(enriched).select(
        "run_date",
        *SITE_COLUMNS,
        *(
            from_minor_units(name, F.col(minor(name)) * F.col("count")).alias(name)
            for name in UNITS
        ),
        units_status(*map(minor, UNITS)).alias("same_site"),
        "franchise_flag",
    )

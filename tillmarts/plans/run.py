"""Base DataFrames shared by most jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.operators.calendar import join_fiscal_labels
from tillmarts.operators.franchise import Franchises
from tillmarts.operators.measures import SALES, total_by
from tillmarts.operators.same_site import (
    excluded_keys,
    filter_and_classify_groups,
    sum_groups,
    with_touch_button_sales,
)
from tillmarts.operators.sub_categories import SubCategoryFilter
from tillmarts.operators.years import (
    align_years,
    with_item_attributes,
    filter_lines_in_scope,
    resolve_business_unit,
)
from tillmarts.settings import LIQUOR, Settings
from tillmarts.sources.reader import Source, read_table

CALENDAR_SOURCES = ("calendar_days", "fiscal_weeks", "fiscal_periods")
# Source tables required to build aligned sales.
SALES_SOURCES = ("pos_lines", "site_info", *CALENDAR_SOURCES)


def read_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Read all dates that have fiscal labels. There is at most one row per date, so it is safe to broadcast."""
    return join_fiscal_labels(
        *(read_table(spark, source, name) for name in CALENDAR_SOURCES)
    )


@dataclass
class RunContext:
    """Source and derived DataFrames for one run date. All DataFrames are lazy; no data is cached.

    ``extra_weeks`` extends both years to also cover that many earlier weekly runs. ``lines`` defaults to
    all POS lines. Each table's files are listed once, so every DataFrame in the run reads the same files.
    ``stand_ins`` is forwarded to ``read_table``.
    """

    spark: SparkSession
    source: Source
    settings: Settings | None
    extra_weeks: int = 0
    lines: DataFrame | None = None
    stand_ins: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        self.settings = self.settings or Settings()
        self._tables: dict[str, DataFrame] = {}
        if self.lines is None:
            self.lines = self.table("pos_lines")

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(
                self.spark, self.source, name, self.stand_ins
            )
        return self._tables[name]

    @cached_property
    def franchises(self) -> Franchises:
        return Franchises(self.table("site_info"), self.settings)

    @cached_property
    def calendar(self) -> DataFrame:
        return join_fiscal_labels(*map(self.table, CALENDAR_SOURCES))

    @cached_property
    def wanted(self) -> DataFrame:
        """Lines filtered to the reported categories and the current and prior years."""
        return filter_lines_in_scope(self.lines, self.settings, self.extra_weeks)

    @cached_property
    def sub_categories(self) -> SubCategoryFilter:
        """Lookup of the categories that use each sub-category name. Computing it scans two columns."""
        return SubCategoryFilter(self.wanted)

    @cached_property
    def scoped(self) -> DataFrame:
        """In-scope lines with resolved business units."""
        return resolve_business_unit(self.wanted, self.franchises)

    @cached_property
    def current_year(self) -> DataFrame:
        """In-scope lines for the current year."""
        return self.scoped.filter(F.col("business_date") >= self.settings.cy_start)

    @cached_property
    def aligned(self) -> DataFrame:
        """In-scope lines with current-year week labels and measures for both years."""
        return align_years(self.scoped, self.calendar, self.settings, self.extra_weeks)

    @cached_property
    def sales(self) -> DataFrame:
        """Aligned sales with all weekly fact columns and the touch-button measures."""
        return with_touch_button_sales(
            with_item_attributes(self.aligned), self.settings.touch_button_marker
        )

    @cached_property
    def groups(self) -> DataFrame:
        """Measures aggregated by site, week, category and sub-category."""
        return sum_groups(self.sales)

    @cached_property
    def statuses(self) -> DataFrame:
        """Groups that have a same-site status."""
        return filter_and_classify_groups(self.groups, self.settings.liquor)

    @cached_property
    def excluded(self) -> DataFrame:
        """The (site, week, sub-category) keys whose sales have no matching same-site status."""
        return excluded_keys(
            self.sales.filter(self.sub_categories.used_by(LIQUOR)), self.settings.liquor
        )

    def sales_by(self, *keys: str) -> DataFrame:
        """Sum current- and prior-year sales by ``keys``, treating nulls as 0."""
        return total_by(self.sales, keys, SALES)

"""Build a run's five reporting tables. Lines are aggregated once, however many tables are requested."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmarts.operators.calendar import WEEK_LABELS
from tillmarts.operators.dimensions import PRODUCT_INPUT, date_table, product_table
from tillmarts.operators.enrichment import weight_by_brand_matches
from tillmarts.operators.measures import UNITS
from tillmarts.operators.same_site import filter_matchable_sales
from tillmarts.operators.sites import (
    is_recent,
    site_status_keys,
    site_statuses,
    units_by_run,
)
from tillmarts.operators.spine import site_spans, build_spine
from tillmarts.operators.summary import part, summarise
from tillmarts.operators.years import PROMOTION_KEYS, SITE_KEYS
from tillmarts.plans.run import RunContext
from tillmarts.settings import WINE
from tillmarts.sources.scratch import stage

# Maps each published table to the join key used by reports.
TABLE_KEYS = {
    "product": "product_key",
    "site": "site_number",
    "date": "week_end_date",
    "site_week": "site_week_key",
    "promotion": "promotion_key",
}
# Manually maintained lookup tables that each table requires in addition to sales.
TABLE_LOOKUPS = {
    "product": ["brand_mapping"],
    "site": ["brand_mapping", "site_fixtures"],
}
# Optional extra part of the summary: the location of each site with reportable sales.
LOCATIONS = "locations"


def build_summary(
    run: RunContext, tables: Collection[str], only: Column | None = None
) -> DataFrame:
    """Build the shared summary for ``tables``. ``only`` is an optional filter on weeks or sub-categories."""
    _validate_table_names(set(tables) - {LOCATIONS})
    sales = _sales_for_sites(run) if set(tables) == {"site"} else run.sales
    if only is not None:
        sales = sales.filter(only)

    site_groupings = {}
    week_groupings = {}
    item_groupings = {}
    unit_measures = []
    if "product" in tables:
        item_groupings["product"] = PRODUCT_INPUT
    if "site" in tables:
        site_groupings["site"] = site_status_keys(run.settings)
        sales = weight_by_brand_matches(sales, run.table("brand_mapping"))
        unit_measures = UNITS
    if "date" in tables:
        week_groupings["date"] = WEEK_LABELS
    if "site_week" in tables:
        week_groupings["site_week"] = ["site_number", "week_end_date"]
        item_groupings["category"] = ["unified_category"]
    if "promotion" in tables:
        item_groupings["promotion"] = PROMOTION_KEYS
    if LOCATIONS in tables:
        site_groupings[LOCATIONS] = F.struct(*SITE_KEYS)
    return summarise(
        sales,
        run.sub_categories.contested(),
        run.settings.liquor,
        site_groupings,
        week_groupings,
        item_groupings,
        unit_measures,
    )


@dataclass(frozen=True)
class StarSchemaBuilder:
    """Builds reporting tables from a summary computed for those tables and the run's small lookup tables."""

    run: RunContext
    summary: DataFrame

    @classmethod
    def of(
        cls, run: RunContext, tables: Collection[str] = tuple(TABLE_KEYS)
    ) -> StarSchemaBuilder:
        """Create a builder, eagerly materialising the summary for ``tables``."""
        return cls(run, stage(build_summary(run, tables)))

    def table(self, name: str) -> DataFrame:
        """Build the named table, which must be in ``TABLE_KEYS``."""
        _validate_table_names([name])
        match name:
            case "product":
                return product_table(
                    part(self.summary, name), self.run.table("brand_mapping")
                )
            case "site":
                return self.site_units().drop(*UNITS)
            case "date":
                return date_table(part(self.summary, name))
            case "site_week":
                return build_spine(self.site_spans())
            case "promotion":
                return part(self.summary, name)

    def site_units(self) -> DataFrame:
        """Return the site table with the unit totals used to derive its statuses."""
        units = part(self.summary, "site", UNITS).withColumn(
            "run_date", F.lit(self.run.settings.run_date)
        )
        return site_statuses(
            units, self.run.table("site_fixtures"), self.run.franchises
        ).drop("run_date")

    def site_spans(self) -> DataFrame:
        """Return each site's weeks and categories, used to generate the site-week table."""
        return site_spans(
            part(self.summary, "site_week"), part(self.summary, "category")
        )


def site_snapshots(run: RunContext) -> DataFrame:
    """Build a site table snapshot for each ``run_date`` the run covers, aggregating the lines only once."""
    sales = weight_by_brand_matches(
        filter_matchable_sales(_sales_for_sites(run)), run.table("brand_mapping")
    )
    units = units_by_run(
        sales, run.sub_categories.contested(), run.settings, run.extra_weeks
    )
    return site_statuses(units, run.table("site_fixtures"), run.franchises).drop(*UNITS)


def _sales_for_sites(run: RunContext) -> DataFrame:
    """Return the sales the site table needs: recent sales, plus sub-categories that share statuses with wine."""
    return run.sales.filter(
        is_recent(run.settings, run.extra_weeks) | run.sub_categories.used_by(WINE)
    )


def _validate_table_names(tables: Collection[str]) -> None:
    for name in tables:
        if name not in TABLE_KEYS:
            raise ValueError(
                f"Unknown table {name!r}; choose from {', '.join(TABLE_KEYS)}"
            )

"""Flag full-franchise sites and resolve their business units."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.primitives.lookups import fits_in_broadcast, join_lookup
from tillmarts.settings import UNKNOWN_UNIT, Settings

STORE_KEYS = ["site_number", "region"]


class Franchises:
    """Lookup of franchise sites in the site master. The broadcast size check runs once for all joins."""

    def __init__(self, site_info: DataFrame, settings: Settings) -> None:
        self._listed = site_info.filter(
            F.col("division_desc").isin(*settings.franchise_divisions)
        ).select("site_number", "region_id", "division_desc", "bu_simplified_name")

    @cached_property
    def _small(self) -> bool:
        return fits_in_broadcast(self._listed)

    @property
    def entries(self) -> DataFrame:
        """Deduplicated franchise entries. A store with multiple divisions or business unit names has multiple rows."""
        return self._listed.distinct()

    def resolve_business_unit(self, lines: DataFrame) -> DataFrame:
        """Replace an 'Unknown' business unit with the name in the store's franchise entry, even if it is null.

        All lines of a store with multiple entries fan out to one row per entry, matching the published
        tables; ``lookup_fanout_audit`` reports the resulting overstated sales.
        """
        unit_names = self.entries.selectExpr(
            "site_number",
            "region_id AS region",
            "bu_simplified_name",
            "true AS _listed",
        )
        joined = self._join_lines(lines, unit_names)
        should_replace = F.col("_listed") & (F.col("business_unit") == UNKNOWN_UNIT)
        resolved_unit = F.when(should_replace, F.col("bu_simplified_name")).otherwise(
            F.col("business_unit")
        )
        return joined.withColumn("business_unit", resolved_unit).drop(
            "bu_simplified_name", "_listed"
        )

    def mark_known_unit(self, lines: DataFrame) -> DataFrame:
        """Add ``has_unit``: whether the line resolves to a known business unit. Preserves the row count."""
        named_entries = self._listed.filter(F.col("bu_simplified_name") != UNKNOWN_UNIT)
        stores = named_entries.selectExpr(
            "site_number", "region_id AS region", "true AS _named"
        ).distinct()
        has_unit = F.isnotnull("business_unit") & (
            (F.col("business_unit") != UNKNOWN_UNIT) | F.isnotnull("_named")
        )
        return (
            self._join_lines(lines, stores)
            .withColumn("has_unit", has_unit)
            .drop("_named")
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``franchise_flag``: 'Y' if the site has an entry in any region, else 'N'. Preserves the row count."""
        sites = self._listed.selectExpr(
            "site_number", "'Y' AS franchise_flag"
        ).distinct()
        return join_lookup(df, sites, ["site_number"], small=self._small).fillna(
            {"franchise_flag": "N"}
        )

    def _join_lines(self, lines: DataFrame, stores: DataFrame) -> DataFrame:
        return join_lookup(
            lines, stores, STORE_KEYS, spread_by=["line_id"], small=self._small
        )

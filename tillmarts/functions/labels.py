"""Display labels and join keys used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmarts.settings import BEER


def reporting_brand() -> Column:
    """Return the join key for the brand mapping: the manufacturer for beer, otherwise the trimmed brand."""
    return F.when(F.col("unified_category") == BEER, F.col("manufacturer")).otherwise(
        F.trim("brand")
    )


def item_label() -> Column:
    """Concatenate the UPC and item description, e.g. ``0400||LAGER``. A null part and its separator are omitted."""
    return F.concat_ws("||", "upc", "item_desc")


def year_week_label(separator: str = "|") -> Column:
    """Concatenate the fiscal year and week without padding, e.g. ``2025|7``."""
    return F.concat_ws(separator, "fiscal_year", "fiscal_week")


def site_week_key() -> Column:
    """Build a composite key from the site number and week end date, e.g. ``12|2025-06-08``."""
    return F.concat_ws("|", "site_number", "week_end_date")

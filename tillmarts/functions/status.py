"""Rules that classify trading status across the current year (CY) and prior year (PY)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmarts.settings import LIQUOR, WINE, LiquorRule

# Status labels as they appear in the reports.
SAME_SITE = "Same Site"
CY_ONLY = "CY Only"
PY_ONLY = "PY Only"
EXCLUDED = "exclude"


def is_liquor() -> Column:
    return F.col("unified_category") == LIQUOR


def is_wine() -> Column:
    return F.col("unified_category") == WINE


def units_status(units_cy: str = "units_cy", units_py: str = "units_py") -> Column:
    """Derive the status from net units. Zero current-year units or a null in either year gives 'PY Only'."""
    is_py_only = F.isnull(units_cy) | F.isnull(units_py) | (F.col(units_cy) == 0)
    return (
        F.when(is_py_only, PY_ONLY)
        .when(F.col(units_py) == 0, CY_ONLY)
        .otherwise(SAME_SITE)
    )


def is_liquor_traded(year: str, rule: LiquorRule | Column) -> Column:
    """Check whether enough liquor sales in ``year`` ('cy' or 'py') were scanned to count as traded.

    ``rule`` may also be a struct column with the fields of ``LiquorRule``. Shares are compared by
    cross-multiplying exact amounts, so rounding cannot misclassify a share that is exactly on a threshold.
    """
    sales = F.col(f"sales_{year}")
    scaled_generic_sales = F.col(f"tb_sales_{year}") * 100
    within_tolerance = (scaled_generic_sales <= sales * rule.high_pct) & (
        sales >= rule.min_sales
    )
    return (sales > 0) & (
        (scaled_generic_sales < sales * rule.low_pct) | within_tolerance
    )


def liquor_qualifies(rule: LiquorRule) -> Column:
    """Check whether liquor counts as traded in at least one year, and so qualifies for a status."""
    return is_liquor_traded("cy", rule) | is_liquor_traded("py", rule)


def liquor_status(rule: LiquorRule | Column) -> Column:
    """Derive the status from scanned liquor sales, returning 'exclude' if neither year counts as traded."""
    traded_cy = is_liquor_traded("cy", rule)
    traded_py = is_liquor_traded("py", rule)
    return F.when(traded_py, F.when(traded_cy, SAME_SITE).otherwise(PY_ONLY)).otherwise(
        F.when(traded_cy, CY_ONLY).otherwise(EXCLUDED)
    )

"""Measure definitions and aggregation helpers for aligned sales.

At line level, each measure is stored in integer minor units (cents or thousandths) as ``<measure>_minor``.
Integer sums are as exact as decimal sums and much faster in the stage that scans every line. The millions
and the remainder are summed separately to avoid intermediate overflow for any total that fits its decimal type.
Final sums are returned as decimals, aliased to the measure name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEARS = ["cy", "py"]
UNITS = ["units_cy", "units_py"]
SALES = ["sales_cy", "sales_py"]
TOUCH_BUTTON_SALES = ["tb_sales_cy", "tb_sales_py"]

FACT_MEASURES = [*UNITS, *SALES]
LIQUOR_MEASURES = [*SALES, *TOUCH_BUTTON_SALES]
STATUS_MEASURES = [*UNITS, *LIQUOR_MEASURES]

_DECIMAL_PLACES = {
    "units_cy": 0,
    "single_units_py": 0,
    "units_py": 3,
    **dict.fromkeys(LIQUOR_MEASURES, 2),
}


def minor(measure: str) -> str:
    """Return the name of the minor-unit column for ``measure``."""
    return f"{measure}_minor"


def to_minor_units(measure: str, column: str) -> Column:
    return F.expr(f"bigint(`{column}` * {10 ** _DECIMAL_PLACES[measure]})")


def from_minor_units(measure: str, value: Column) -> Column:
    return (value * F.expr(_minor_unit(measure))).cast(_sum_type(measure))


def measure_schema_ddl(measures: Sequence[str]) -> str:
    """Return the DDL schema string for the aggregated measures."""
    return ", ".join(f"{measure} {_sum_type(measure)}" for measure in measures)


def minor_sums(measures: Sequence[str]) -> list[Column]:
    """Return sum expressions in minor units, so the results can be re-aggregated like line-level data."""
    return [F.expr(f"{_minor_sum(name)} AS {minor(name)}") for name in measures]


def measure_sum(measure: str) -> Column:
    """Return a sum expression aliased to the measure name. The sum is null if all inputs are null."""
    return _to_major_units(measure, _minor_sum(measure))


def measure_totals(measures: Sequence[str]) -> list[Column]:
    """Return sum expressions aliased to the measure names, with nulls coalesced to 0."""
    return [
        _to_major_units(name, f"coalesce({_minor_sum(name)}, 0)") for name in measures
    ]


def sum_by(sales: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the measures by ``keys``. A sum is null if all its inputs are null."""
    return sales.groupBy(*keys).agg(*map(measure_sum, measures))


def total_by(
    sales: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures by ``keys``, with nulls coalesced to 0."""
    return sales.groupBy(*keys).agg(*measure_totals(measures))


def _minor_sum(measure: str) -> str:
    column = minor(measure)
    if not _DECIMAL_PLACES[measure]:
        return f"sum({column})"
    millions = f"sum({column} div 1000000)"
    remainder = f"sum({column} % 1000000)"
    return f"CAST(if({millions} = 0, {remainder}, {millions} * 1000000BD + {remainder}) AS decimal(22,0))"


def _to_major_units(measure: str, sum_sql: str) -> Column:
    return F.expr(
        f"CAST({sum_sql} * {_minor_unit(measure)} AS {_sum_type(measure)}) AS {measure}"
    )


def _minor_unit(measure: str) -> str:
    """Return the measure's minor unit as a SQL literal: 1, 0.01 or 0.001."""
    scale = _DECIMAL_PLACES[measure]
    return f"{10**-scale:.{scale}f}"


def _sum_type(measure: str) -> str:
    scale = _DECIMAL_PLACES[measure]
    return f"decimal(22,{scale})" if scale else "bigint"

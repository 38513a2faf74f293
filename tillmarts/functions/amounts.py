"""Sums, ratios and exact division for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(22,2)"


def sum_or_zero(
    amount: Column | str, condition: Column | None = None, data_type: str = MONEY_TYPE
) -> Column:
    """Sum ``amount`` over all rows or those matching ``condition``, returning 0 if there are no non-null values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    ).cast(data_type)


def sum_money_columns(*names: str) -> list[Column]:
    """Apply ``sum_or_zero`` to each money column, preserving the column name."""
    return [sum_or_zero(name).alias(name) for name in names]


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def growth_rate(current: str = "sales_cy", previous: str = "sales_py") -> Column:
    """Return the relative change, or null if the previous amount is not positive."""
    return safe_ratio(F.col(current) - F.col(previous), previous)


def from_cents(cents: str) -> Column:
    """Convert integer cents to dollars, using the same decimal type as till line amounts."""
    return (F.col(cents) * Decimal("0.01")).cast("decimal(12,2)")


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded toward negative infinity. The divisor must be positive."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def rounded_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded half away from zero, as a bigint. The divisor must be positive.

    Decimal division would round twice, because Spark first reduces high-precision quotients to six decimal places.
    """
    remainder = F.abs(dividend % divisor)
    adjustment = (
        F.when(remainder < divisor - remainder, 0).when(dividend < 0, -1).otherwise(1)
    )
    return F.call_function("div", dividend, divisor) + adjustment

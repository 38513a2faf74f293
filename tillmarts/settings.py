"""Business rules and reporting dates for a run."""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

# A reporting year is exactly 52 weeks, so year-over-year comparisons align on the same weekday.
YEAR_DAYS = 364
# The recent window is 13 weeks.
RECENT_DAYS = 91

# Categories that the marts report on, as spelled in the POS data.
AGE_RESTRICTED_CATEGORIES = (
    "Cigarettes",
    "Instant Lottery Sales",
    "Online Lotto Sales",
    "Liquor",
    "Wine",
    "Other Tobacco Products",
    "Beer",
    "E-Cigs Pods",
    "E-Cigs Devices",
)

# Divisions in the site master whose stores are full franchises.
FRANCHISE_DIVISIONS = ("9500 - Full Franchise POS", "9600 - North Full Franchise POS")

# Categories with dedicated business rules.
BEER = "Beer"
LIQUOR = "Liquor"
WINE = "Wine"

# Placeholder sent by the POS when the business unit is unknown.
UNKNOWN_UNIT = "Unknown"

# POS line columns that can be summed as units.
UNITS_COLUMNS = ("package_qty", "single_units")

# A scheduler can pass its logical date in this environment variable, as YYYY-MM-DD.
RUN_DATE_VARIABLE = "TILLMARTS_RUN_DATE"


def default_run_date() -> date:
    """Return the run date from the environment, defaulting to today."""
    env_date = os.environ.get(RUN_DATE_VARIABLE)
    return date.fromisoformat(env_date) if env_date else date.today()


@dataclass(frozen=True)
class LiquorRule:
    """Thresholds on the touch-button (generic key) share of liquor sales for a week to qualify as trading.

    A share below ``low_pct`` always qualifies. A share up to ``high_pct`` qualifies if sales reach ``min_sales``.
    """

    low_pct: int = 20
    high_pct: int = 75
    min_sales: int = 100


@dataclass(frozen=True)
class Settings:
    """Configuration that, together with the source data, determines a run's output.

    The run date is fixed at construction, so all tables use the same date windows even if the
    run crosses midnight.

    ``py_units_column`` is the column summed for prior-year units. The published tables use package
    quantities for the prior year and single units for the current year; ``units_basis_gap`` shows
    the impact of switching to ``single_units``.
    """

    run_date: date = field(default_factory=default_run_date)
    categories: tuple[str, ...] = AGE_RESTRICTED_CATEGORIES
    franchise_divisions: tuple[str, ...] = FRANCHISE_DIVISIONS
    touch_button_marker: str = "TB LIQUOR"
    liquor: LiquorRule = LiquorRule()
    py_units_column: str = "package_qty"

    def __post_init__(self) -> None:
        if self.py_units_column not in UNITS_COLUMNS:
            raise ValueError(
                f"py_units_column must be {' or '.join(UNITS_COLUMNS)}, not {self.py_units_column!r}"
            )
        if isinstance(self.categories, str) or isinstance(
            self.franchise_divisions, str
        ):
            raise ValueError(
                "categories and franchise_divisions must be lists of names, also if there is only one"
            )

    @property
    def cy_end(self) -> date:
        """Last day of the current year: the latest Sunday on or before the run date."""
        return self.run_date - timedelta(self.run_date.isoweekday() % 7)

    @property
    def cy_start(self) -> date:
        return self.cy_end - timedelta(YEAR_DAYS)

    @property
    def py_end(self) -> date:
        """Last day of the prior year. It is also the first day of the current year and is included in both."""
        return self.cy_start

    @property
    def py_start(self) -> date:
        return self.py_end - timedelta(YEAR_DAYS)

    @property
    def recent_start(self) -> date:
        """First day of the 13-week window, which ends on the run date rather than the latest Sunday."""
        return self.run_date - timedelta(RECENT_DAYS)

    def weeks_earlier(self, weeks: int) -> Settings:
        """Return a copy with the run date moved back by the given number of weeks."""
        return replace(self, run_date=self.run_date - timedelta(weeks=weeks))

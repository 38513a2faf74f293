"""Reference SQL definitions of the job results, run in DuckDB against the seven source tables.

Each definition is a ``<name>.sql`` file next to the job's code. It computes the result step by step with
the default rules and no optimisation, and the tests compare the Spark job against it. A ``-- uses: a, b``
line declares other definitions that it reads as tables; ``a_2_weeks_back`` is ``a`` evaluated for the run
two weeks earlier. Placeholders such as ``$cy_end`` are replaced with the run's dates.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from functools import cache
from pathlib import Path
from string import Template

from tillmarts.settings import Settings, default_run_date

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
WEEKS_BACK_PATTERN = re.compile(r"(?P<name>\w+)_(?P<weeks>\d+)_weeks?_back")
DATE_PARAMETERS = (
    "run_date",
    "cy_start",
    "cy_end",
    "py_start",
    "py_end",
    "recent_start",
)


def list_definition_names() -> list[str]:
    return sorted(_texts())


def build_definition_sql(name: str, run_date: date | None = None) -> str:
    """Build a self-contained SQL statement for the named definition."""
    return complete(_texts()[name], run_date)


def complete(sql: str, run_date: date | None = None) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs and substitute its date parameters."""
    run_date = run_date or default_run_date()
    ctes = ",\n".join(
        f"{name} AS (\n{_get_sql_body(name, run_date)})"
        for name in _resolve_dependencies(sql)
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    settings = Settings(run_date)
    return Template(statement).substitute(
        {name: f"DATE '{getattr(settings, name)}'" for name in DATE_PARAMETERS}
    )


def _get_sql_body(name: str, run_date: date) -> str:
    if match := WEEKS_BACK_PATTERN.fullmatch(name):
        return build_definition_sql(
            match["name"], run_date - timedelta(weeks=int(match["weeks"]))
        )
    return _texts()[name]


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of all definitions that ``sql`` depends on, in topological order."""
    direct_deps = [
        name for names in USES_PATTERN.findall(sql) for name in names.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_texts().get(name, "")), name]
        )
    )


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

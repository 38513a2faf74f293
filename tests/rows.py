"""Source row factories for tests. All sites, brands and sales are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillmarts.settings import FRANCHISE_DIVISIONS, Settings
from tillmarts.sources.schemas import DECLARED_SCHEMAS

FRANCHISE, NORTH_FRANCHISE = FRANCHISE_DIVISIONS

# Pinned settings for all tests, including those that call a job without explicit settings.
FIXED_SETTINGS = Settings(run_date=date(2025, 6, 11))

# A Wednesday shortly before the pinned run date, its week-ending Sunday, and the same weekday in the prior year.
DAY = date(2025, 5, 14)
WEEK = date(2025, 5, 18)
YEAR_AGO = DAY - timedelta(364)

FIRST_MONDAY = date(2022, 1, 31)
CALENDAR_WEEKS = 208

_line_ids = count(1)


def get_week_labels(day: date) -> dict:
    """Return the week end date, fiscal year and fiscal week of ``day`` in the 52-week test calendar."""
    week_index = (day - FIRST_MONDAY).days // 7
    return {
        "week_end_date": FIRST_MONDAY + timedelta(7 * week_index + 6),
        "fiscal_year": FIRST_MONDAY.year + week_index // 52,
        "fiscal_week": week_index % 52 + 1,
    }


def line(day: date = DAY, **columns: object) -> dict:
    """Build a valid POS line for one beer at site 1, loaded overnight. ``columns`` overrides the defaults."""
    row = {
        "line_id": next(_line_ids),
        "site_number": 1,
        "region": 10,
        "business_unit": "North",
        "country": "Arden",
        "state": "Hills",
        "market": "Town",
        "latitude": 50.0,
        "longitude": 10.0,
        "business_date": day,
        **get_week_labels(day),
        "unified_department": "Alcohol",
        "unified_category": "Beer",
        "unified_sub_category": "Lager",
        "department_desc": "Alcohol",
        "category_desc": "Beer",
        "sub_category_desc": "Lager",
        "product_key": 100,
        "upc": "0100",
        "item_desc": "HOPS LAGER",
        "brand": "Hops",
        "manufacturer": "Hill Brewing",
        "size_desc": "Single",
        "package_qty": 1,
        "environment_name": "MAIN",
        "single_units": 1,
        "sales_usd": 10,
        "loaded_at": datetime.combine(day + timedelta(1), time(2), UTC),
        **columns,
    }
    return row | {
        name: Decimal(str(row[name]))
        for name in ("package_qty", "sales_usd")
        if row[name] is not None
    }


def liquor(day: date = DAY, **columns: object) -> dict:
    return line(
        day,
        **{
            "unified_category": "Liquor",
            "unified_sub_category": "Vodka",
            "item_desc": "VODKA",
            **columns,
        },
    )


def touch_button(day: date = DAY, **columns: object) -> dict:
    return liquor(day, **{"item_desc": "OPEN TB LIQUOR", "product_key": 999, **columns})


def wine(day: date = DAY, **columns: object) -> dict:
    return line(
        day, **{"unified_category": "Wine", "unified_sub_category": "Red", **columns}
    )


def calendar_days(without: Sequence[date] = ()) -> list[tuple]:
    days = (
        (FIRST_MONDAY + timedelta(offset), offset // 7)
        for offset in range(7 * CALENDAR_WEEKS)
    )
    return [(day, week) for day, week in days if day not in without]


def fiscal_weeks() -> list[tuple]:
    return [
        (week, week // 4, FIRST_MONDAY + timedelta(7 * week + 6), week % 52 + 1)
        for week in range(CALENDAR_WEEKS)
    ]


def fiscal_periods() -> list[tuple]:
    return [
        (period, FIRST_MONDAY.year + period // 13, period % 13 + 1)
        for period in range(CALENDAR_WEEKS // 4)
    ]


def write_sources(source_dir: Path, **tables: Sequence[dict | tuple]) -> Path:
    """Write all source tables. Omitted calendar tables are fully populated; other omitted tables are empty."""
    calendar = {
        "calendar_days": calendar_days(),
        "fiscal_weeks": fiscal_weeks(),
        "fiscal_periods": fiscal_periods(),
    }
    for table_name in DECLARED_SCHEMAS:
        deliver(source_dir, (calendar | tables).get(table_name, []), table_name)
    return source_dir


def deliver(
    source_dir: Path, rows: Sequence[dict | tuple], table_name: str = "pos_lines"
) -> None:
    """Append ``rows`` to a table in ``source_dir`` as a new Parquet file."""
    schema = to_arrow_schema(DECLARED_SCHEMAS[table_name])
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
    )


def make_dirty_tables(seed: int = 0, lines: int = 5000) -> dict[str, list]:
    """Generate source tables for a small retail chain, with data quality issues in every table.

    The data is skewed: one site has about a third of the POS lines.
    """
    rng = random.Random(seed)

    def inject_nulls(row: tuple, n_key_columns: int = 0) -> tuple:
        return (
            *row[:n_key_columns],
            *(None if rng.random() < 0.06 else value for value in row[n_key_columns:]),
        )

    def sample_row(*choices: Sequence) -> tuple:
        return inject_nulls(tuple(map(rng.choice, choices)))

    flag_values = ["Yes", "No", "", "y", " YES ", "No ", "yes\n"]
    divisions = [FRANCHISE, NORTH_FRANCHISE, FRANCHISE.upper(), "Company"]
    brands = ["Hops", "hops", "Ælfred", "Vine", "Vines", "Hill Brewing", "X", ""]
    return {
        "pos_lines": _make_dirty_lines(rng, lines),
        "site_info": [
            sample_row(
                range(1, 11), [10, 20], divisions, ["East", "West", "Unknown"], "AB"
            )
            for _ in range(40)
        ],
        "site_fixtures": [
            sample_row(range(1, 14), *[flag_values] * 4, ["Basic", ""])
            for _ in range(9)
        ]
        * 2,
        "brand_mapping": [
            sample_row(
                brands,
                ["Arden", "Brill"],
                ["Beer", "Wine", "Liquor"],
                ["Big", "Small", "Other"],
            )
            for _ in range(50)
        ],
        "calendar_days": [
            inject_nulls(day, n_key_columns=1)
            for day in calendar_days()
            if rng.random() > 0.02
        ],
        "fiscal_weeks": [
            inject_nulls(week, n_key_columns=1)
            for week in fiscal_weeks()
            if rng.random() > 0.02
        ],
        "fiscal_periods": [
            inject_nulls(period, n_key_columns=1) for period in fiscal_periods()
        ],
    }


def _make_dirty_lines(rng: random.Random, lines: int) -> list[dict]:
    boundary_dates = [
        FIXED_SETTINGS.py_start,
        FIXED_SETTINGS.cy_start,
        FIXED_SETTINGS.cy_end,
        FIXED_SETTINGS.recent_start,
        FIXED_SETTINGS.recent_start - timedelta(364),
    ]
    rows = []
    while len(rows) < lines:
        site = 1 if rng.random() < 0.33 else rng.randint(2, 12)
        day = rng.choice(boundary_dates) + timedelta(
            round(rng.gauss(0, rng.choice([4, 60])))
        )
        product = rng.randint(1, 25)
        loaded_at = datetime.combine(day, time(), UTC) + timedelta(
            hours=rng.choice([-1, 0, 24, 47, 72, 96, 900])
        )
        row = line(
            day,
            site_number=site,
            region=10 if site % 3 or rng.random() < 0.1 else 20,
            business_unit=rng.choice(["North", "North", "South", "Unknown", "UNKNOWN"]),
            country="Arden" if site < 9 else "Brill",
            market="Town" if site < 8 else "Coast",
            latitude=rng.choice([50 + site // 2 / 40] * 12 + [91.0, 0.0]),
            longitude=179.99 if site % 2 else -179.99,
            week_end_date=get_week_labels(day)["week_end_date"]
            + timedelta(rng.choice([0] * 30 + [7, 3, -700])),
            unified_category=rng.choice(
                ["Beer", "Wine", "Liquor", "Liquor", "Cigarettes", "beer", "Snacks"]
            ),
            unified_sub_category=rng.choice(["Ready To Drink", "Premium", "Value", ""]),
            product_key=product,
            upc=rng.choice([f"0{product}", f"0{product + product % 4 // 2}", ""]),
            item_desc=rng.choice(
                [
                    "PLAIN",
                    " PLAIN",
                    "TB LIQUOR",
                    "tb liquor",
                    'CRÈME "XL"\n',
                    "",
                    "LONG " * 500,
                ]
            ),
            brand=rng.choice(
                [
                    "Hops",
                    " Hops ",
                    "Hops\t",
                    "HOPS",
                    "Hpos",
                    "ÆLFRED",
                    "Alfred",
                    "Vine",
                    "Xy",
                    " ",
                    "🍷",
                ]
            ),
            manufacturer=rng.choice(
                ["Hill Brewing", "Hill Brewing ", "Hil Brewin", "Dale"]
            ),
            package_qty=rng.choice(
                [1, 1, 6, 0, "1.001", "1.002", "-1.005", "9999999.995", "999999999.999"]
            ),
            environment_name=rng.choice(["MAIN", "OLD"]),
            promotion_key=rng.choice([None] * 3 + [day.toordinal() // 20]),
            promotion_id=rng.choice([None, "P1", ""]),
            promotion_desc=rng.choice([None, "Save", "SAVE "]),
            promotion_type=rng.choice([None, "Bundle", "Price Cut"]),
            single_units=rng.choice([1, 1, 1, 2, 3, 0, -1, -1, 10**9 + 7]),
            sales_usd=rng.choice([25, 25, 75, 100, "9.99", "0.05", 0, -25, "99999.99"]),
            loaded_at=loaded_at + timedelta(microseconds=rng.choice([0, 0, 1])),
        )
        if row["unified_sub_category"] == "Value":
            row["unified_sub_category"] = f"Value {row['unified_category']}"
        if site == 2 and rng.random() < 0.6:
            row["item_desc"] = "MISC TB LIQUOR"
        row |= {
            name: None
            for name in row
            if name not in ("line_id", "loaded_at") and rng.random() < 0.04
        }
        rows += [row] * rng.choice([1] * 20 + [2, 3])
        if rng.random() < 0.05:
            correction = {
                "loaded_at": row["loaded_at"] + timedelta(rng.choice([1, 400])),
                "sales_usd": Decimal(5),
            }
            rows.append(row | correction | {"single_units": None})
    rng.shuffle(rows)
    return rows

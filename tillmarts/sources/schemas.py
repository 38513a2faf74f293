"""Declared schemas for the seven source tables used by the refresh and for the promotion plan tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "pos_lines": _table(
        line_id=LongType(),
        site_number=LongType(),
        region=LongType(),
        business_unit=StringType(),
        country=StringType(),
        state=StringType(),
        market=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        business_date=DateType(),
        week_end_date=DateType(),
        fiscal_year=IntegerType(),
        fiscal_week=IntegerType(),
        unified_department=StringType(),
        unified_category=StringType(),
        unified_sub_category=StringType(),
        department_desc=StringType(),
        category_desc=StringType(),
        sub_category_desc=StringType(),
        product_key=LongType(),
        upc=StringType(),
        item_desc=StringType(),
        brand=StringType(),
        manufacturer=StringType(),
        size_desc=StringType(),
        package_qty=DecimalType(12, 3),
        environment_name=StringType(),
        promotion_key=LongType(),
        promotion_id=StringType(),
        promotion_desc=StringType(),
        promotion_type=StringType(),
        single_units=LongType(),
        sales_usd=DecimalType(12, 2),
        loaded_at=TimestampType(),
    ),
    "site_info": _table(
        site_number=LongType(),
        region_id=LongType(),
        division_desc=StringType(),
        bu_simplified_name=StringType(),
        site_name=StringType(),
    ),
    "site_fixtures": _table(
        site_number=LongType(),
        wine_fixture=StringType(),
        pb_rack=StringType(),
        breezer_cooler=StringType(),
        standing_cooler=StringType(),
        fixture_group=StringType(),
    ),
    "brand_mapping": _table(
        brand_desc=StringType(),
        country=StringType(),
        category=StringType(),
        brand_group=StringType(),
    ),
    "calendar_days": _table(
        calendar_date=DateType(),
        fiscal_week_key=LongType(),
    ),
    "fiscal_weeks": _table(
        fiscal_week_key=LongType(),
        fiscal_period_key=LongType(),
        fiscal_week_end_date=DateType(),
        fiscal_week_number=IntegerType(),
    ),
    "fiscal_periods": _table(
        fiscal_period_key=LongType(),
        fiscal_year_key=IntegerType(),
        fiscal_period_number=IntegerType(),
    ),
}

DECLARED_SCHEMAS = SCHEMAS | {
    "promotion_plan": _table(
        promotion_key=LongType(),
        promotion_id=StringType(),
        unified_category=StringType(),
        start_date=DateType(),
        end_date=DateType(),
        discount_percent=IntegerType(),
    ),
    "promotion_items": _table(
        promotion_key=LongType(),
        product_key=LongType(),
    ),
}


def line_schema_ddl(*names: str) -> str:
    """Return a DDL schema string for the given POS line columns, or for all columns if none are given."""
    schema = SCHEMAS["pos_lines"]
    return ", ".join(
        f"{name} {schema[name].dataType.simpleString()}"
        for name in names or schema.names
    )

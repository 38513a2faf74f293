"""Build the product and date dimensions from the distinct items and weeks in reportable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.functions.labels import reporting_brand, year_week_label
from tillmarts.operators.enrichment import with_brand_group

# Output columns of the product dimension and the data type of its package size.
PRODUCT_COLUMNS = [
    "product_key",
    "unified_department",
    "unified_category",
    "unified_sub_category",
    "sub_category_desc",
    "manufacturer",
    "brand_group",
    "brand",
    "size_desc",
    "package_qty",
    "item_upc_desc",
]
PACKAGE_TYPE = "decimal(9,2)"

# Sales columns required to build the product dimension.
PRODUCT_INPUT = [
    "country",
    *(column for column in PRODUCT_COLUMNS if column != "brand_group"),
]


def product_table(items: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Return the distinct item variants with their brand groups.

    Deduplication uses the exact package size, so variants that round to the same size are all kept.
    Sizes that overflow ``PACKAGE_TYPE`` become null.
    """
    enriched = with_brand_group(
        items.withColumn("brand_desc", reporting_brand()), brand_mapping
    )
    variants = enriched.select(*PRODUCT_COLUMNS).distinct()
    return variants.withColumn(
        "package_qty", F.col("package_qty").try_cast(PACKAGE_TYPE)
    )


def date_table(weeks: DataFrame) -> DataFrame:
    """Add the fiscal year-week label. A week has multiple rows if the sales lines and the calendar disagree on it."""
    return weeks.withColumn("fiscal_year_week", year_week_label())

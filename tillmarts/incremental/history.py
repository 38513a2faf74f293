"""Site and product change history, which the weekly overwrite does not retain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.lines import delivery_order, all_not_null
from tillmarts.operators.sites import SITE_COLUMNS
from tillmarts.plans.run import RunContext
from tillmarts.plans.star import site_snapshots
from tillmarts.primitives.frames import union_all
from tillmarts.primitives.lookups import join_lookup
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage
from tillmarts.sources.tables import Location, PartitionedTable, open_folder

SITE_ATTRIBUTES = ["business_unit", "region", "market", "latitude", "longitude"]
PRODUCT_ATTRIBUTES = [
    "upc",
    "item_desc",
    "brand",
    "manufacturer",
    "size_desc",
    "unified_category",
    "unified_sub_category",
]


def site_dim_changes(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the site dimension rows inserted, deleted or updated since the previous week's run."""
    settings = settings or Settings()

    def get_status(run_settings: Settings) -> Column:
        return F.max(
            F.when(F.col("run_date") == run_settings.run_date, F.col("same_site"))
        )

    snapshots = site_snapshots(RunContext(spark, source, settings, extra_weeks=1))
    statuses = snapshots.groupBy(*SITE_COLUMNS, "franchise_flag").agg(
        get_status(settings.weeks_earlier(1)).alias("old_status"),
        get_status(settings).alias("new_status"),
    )
    change_type = (
        F.when(F.isnull("old_status"), "insert")
        .when(F.isnull("new_status"), "delete")
        .otherwise("update")
    )
    return statuses.filter(~F.equal_null("old_status", "new_status")).select(
        *SITE_COLUMNS,
        change_type.alias("change_type"),
        "old_status",
        "new_status",
        "franchise_flag",
    )


def site_status_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    destination: Location = None,
    weeks: int = 13,
) -> DataFrame:
    """Backfill ``site_history`` with weekly site snapshots up to this run, and return row and site counts.

    All snapshots are computed in one pass over the lines. Each overwrites only the partition for its run date.
    """
    settings = settings or Settings()
    snapshots = site_snapshots(
        RunContext(spark, source, settings, extra_weeks=weeks - 1)
    )
    run_dates = {
        str(settings.weeks_earlier(weeks_back).run_date) for weeks_back in range(weeks)
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in snapshots.dtypes)
    history = PartitionedTable(
        open_folder(spark, destination), "site_history", schema, "run_date"
    )
    history.replace(snapshots, run_dates)
    return (
        history.read(run_dates)
        .groupBy("run_date", "unified_category", "same_site", "franchise_flag")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("site_number").alias("site_count"),
        )
    )


def site_attribute_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of site attributes from each site's last loaded line per business date."""
    daily_attributes = (
        read_lines(spark, source)
        .filter(all_not_null("site_number", "business_date"))
        .groupBy("site_number", "business_date")
        .agg(F.max_by(F.struct(*SITE_ATTRIBUTES), delivery_order()).alias("attributes"))
    )
    # Window partitions stay small: each site now has one row per day, regardless of its line count.
    site_window = Window.partitionBy("site_number").orderBy("business_date")
    changes = daily_attributes.withColumn(
        "before", F.lag("attributes").over(site_window)
    ).filter(~F.equal_null("attributes", "before"))
    return changes.select(
        "site_number",
        F.row_number().over(site_window).alias("version_number"),
        F.col("business_date").alias("valid_from"),
        F.date_sub(F.lead("business_date").over(site_window), 1).alias("valid_to"),
        "attributes.*",
    )


def product_current_record(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest non-blank value of each product attribute, with ``product_key`` as a unique join key.

    Lines are aggregated into distinct attribute variants during the scan, without a sort. Line ids are only needed
    to break ties between variants of a product last seen at the same time, so a second scan fetches just those.
    """
    lines = (
        read_lines(spark, source)
        .filter(all_not_null("product_key"))
        .withColumn("moment", _line_sort_key())
    )
    variant_keys = ["product_key", *PRODUCT_ATTRIBUTES]
    tie_keys = ["product_key", "moment"]
    sale_date_aggs = F.min("business_date").alias("first_sold"), F.max(
        "business_date"
    ).alias("last_sold")
    variants = stage(
        lines.groupBy(*variant_keys).agg(
            *sale_date_aggs, F.max("moment").alias("moment")
        )
    )
    ties = variants.groupBy(*tie_keys).count().filter("count > 1").drop("count")
    tied_lines = join_lookup(lines, ties, tie_keys, "left_semi", spread_by=["line_id"])
    tied_variants = tied_lines.groupBy(*variant_keys, "moment").agg(
        F.max("line_id").alias("line_id")
    )

    cleaned_columns = {
        name: F.nullif(F.trim(name), F.lit("")) for name in PRODUCT_ATTRIBUTES
    }
    candidates = union_all([variants, tied_variants]).withColumns(
        cleaned_columns | {"last": F.struct("moment", "line_id")}
    )
    return candidates.groupBy("product_key").agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col("last"))).alias(name)
            for name in PRODUCT_ATTRIBUTES
        ),
        F.count_distinct("item_desc").alias("description_count"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )


def _line_sort_key() -> Column:
    """Build a numeric sort key that orders lines by business date, then load time, with nulls first.

    Spark computes the max of a number with a hash aggregate, but needs a sort aggregate for the max of a struct.
    """
    epoch_day_sql = (
        f"CAST(coalesce(unix_date(business_date), {-(2**32)}) AS decimal(10,0))"
    )
    return F.expr(
        f"{epoch_day_sql} * {10**20} + coalesce(unix_micros(loaded_at), {-(10**19)})"
    )

"""Year-over-year sales and same-site statuses, updated incrementally from the feed.

Tables that depend on the reporting windows include the window end date in their name. A new week therefore
builds a new table from the entire feed, and never adds to aggregates computed for other windows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import MONEY_TYPE, growth_rate, sum_or_zero
from tillmarts.functions.lines import all_not_null
from tillmarts.operators.calendar import WEEK_LABELS
from tillmarts.operators.measures import (
    FACT_MEASURES,
    SALES,
    STATUS_MEASURES,
    measure_schema_ddl,
    total_by,
)
from tillmarts.operators.same_site import (
    GROUP_KEYS,
    filter_and_classify_groups,
    sum_groups,
    with_touch_button_sales,
)
from tillmarts.plans.run import RunContext
from tillmarts.primitives.batches import add_batch
from tillmarts.settings import YEAR_DAYS, Settings
from tillmarts.sources.reader import Source
from tillmarts.sources.schemas import line_schema_ddl
from tillmarts.sources.tables import Location, PartitionedTable, open_folder
from tillmarts.streaming.feed import DEFAULT_TRIGGER, Pace, run_stream

WEEKLY_KEYS = ["site_number", "business_unit", "week_end_date", "unified_category"]
DAILY_SERIES = ["region", "unified_category"]
DAILY_KEYS = [*DAILY_SERIES, "business_date"]

# Columns required to filter lines to the reporting scope and align them.
ALIGNMENT_COLUMNS = [
    "line_id",
    "region",
    "business_date",
    *WEEKLY_KEYS,
    *WEEK_LABELS,
    "single_units",
    "sales_usd",
]


def stream_weekly_sales(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    destination: Location = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally aggregate current- and prior-year units and sales by site, business unit, week and category."""
    settings = settings or Settings()
    schema = f"{line_schema_ddl(*WEEKLY_KEYS)}, {measure_schema_ddl(FACT_MEASURES)}, last_batch bigint"
    table_name = f"weekly_sales_{settings.cy_end:%Y%m%d}"
    table = PartitionedTable(
        open_folder(spark, destination), table_name, schema, "week_end_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = total_by(
            RunContext(spark, source, settings, lines=batch_df).aligned,
            WEEKLY_KEYS,
            FACT_MEASURES,
        )
        table.merge(
            _with_batch_id(totals_df, batch_id),
            WEEKLY_KEYS,
            partial(add_batch, keys=WEEKLY_KEYS, measures=FACT_MEASURES),
        )

    run_stream(
        source,
        [*ALIGNMENT_COLUMNS, settings.py_units_column],
        table,
        process_batch,
        pace,
    )
    return table.read().drop("last_batch")


def stream_same_site_status(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    destination: Location = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain same-site statuses, updating or retracting them as late lines arrive.

    Totals for all groups are stored in a second table, so a retracted liquor group can qualify again.
    """
    settings = settings or Settings()
    folder = open_folder(spark, destination)
    keys_ddl = line_schema_ddl(*GROUP_KEYS)
    suffix = f"{settings.cy_end:%Y%m%d}"
    totals_schema = (
        f"{keys_ddl}, {measure_schema_ddl(STATUS_MEASURES)}, last_batch bigint"
    )
    status_schema = f"{keys_ddl}, same_site string, {measure_schema_ddl(SALES)}"
    totals_table = PartitionedTable(
        folder, f"same_site_sums_{suffix}", totals_schema, "week_end_date"
    )
    status_table = PartitionedTable(
        folder, f"same_site_status_{suffix}", status_schema, "week_end_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = with_touch_button_sales(
            RunContext(spark, source, settings, lines=batch_df).aligned,
            settings.touch_button_marker,
        )
        merge_totals = partial(add_batch, keys=GROUP_KEYS, measures=STATUS_MEASURES)
        if affected_weeks := totals_table.merge(
            _with_batch_id(sum_groups(sales_df), batch_id), GROUP_KEYS, merge_totals
        ):
            status_table.replace(
                filter_and_classify_groups(
                    totals_table.read(affected_weeks), settings.liquor
                ),
                affected_weeks,
            )

    run_stream(
        source,
        [*ALIGNMENT_COLUMNS, settings.py_units_column, *GROUP_KEYS, "item_desc"],
        totals_table,
        process_batch,
        pace,
    )
    return status_table.read()


def stream_daily_yoy(
    spark: SparkSession,
    source: Source,
    destination: Location = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a flash report comparing daily sales with the same weekday last year, by region and category.

    The table is partitioned by four-week ``season``, which is the same for corresponding days in every
    year. Late prior-year lines therefore update the current-year comparison within a single partition.
    """
    schema = (
        f"{line_schema_ddl(*DAILY_KEYS)}, line_count bigint, day_sales {MONEY_TYPE}, day_sales_ly {MONEY_TYPE}, growth double, "
        "last_batch bigint, season int"
    )
    table = PartitionedTable(
        open_folder(spark, destination), "daily_sales", schema, "season"
    )

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _with_yoy_growth(
            add_batch(existing_df, updates_df, DAILY_KEYS, ["line_count", "day_sales"])
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.filter(all_not_null("business_date"))
        daily_df = dated_df.groupBy(*DAILY_KEYS).agg(
            F.count("*").alias("line_count"),
            sum_or_zero("sales_usd").alias("day_sales"),
        )
        table.merge(
            _with_yoy_growth(_with_batch_id(daily_df, batch_id)),
            DAILY_SERIES,
            merge_totals,
        )

    run_stream(source, [*DAILY_KEYS, "sales_usd"], table, process_batch, pace)
    return table.read().drop("last_batch", "season")


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("last_batch", F.lit(batch_id))


def _with_yoy_growth(daily_df: DataFrame) -> DataFrame:
    epoch_day = F.unix_date("business_date")
    prior_year_window = (
        Window.partitionBy(*DAILY_SERIES)
        .orderBy(epoch_day)
        .rangeBetween(-YEAR_DAYS, -YEAR_DAYS)
    )
    season = (F.pmod(epoch_day, YEAR_DAYS) / 28).cast("int")
    yoy_df = daily_df.withColumns(
        {"day_sales_ly": F.max("day_sales").over(prior_year_window), "season": season}
    )
    return yoy_df.withColumn("growth", growth_rate("day_sales", "day_sales_ly"))

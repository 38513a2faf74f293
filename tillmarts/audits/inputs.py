"""Data quality checks to run on the source tables before a refresh."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    TimestampType,
)

from tillmarts.functions.amounts import sum_or_zero
from tillmarts.functions.dates import sunday_on_or_after, utc_date
from tillmarts.functions.lines import all_not_null
from tillmarts.operators.calendar import WEEK_LABELS
from tillmarts.plans.run import read_calendar
from tillmarts.primitives.frames import union_all
from tillmarts.primitives.lookups import join_lookup
from tillmarts.sources.reader import Source, check_schemas, read_lines, read_table
from tillmarts.sources.schemas import SCHEMAS, line_schema_ddl
from tillmarts.sources.tables import (
    Location,
    PartitionedTable,
    open_folder,
    overwrite_tables,
)

# Inclusive (first, last) ranges of correlated POS line columns, each with a low combined cardinality.
RELATED_COLUMNS = [
    ("site_number", "longitude"),
    ("business_date", "fiscal_week"),
    ("unified_department", "package_qty"),
    ("environment_name", "promotion_type"),
    ("single_units", "sales_usd"),
]
# The refresh runs on Wednesday, this many days after a week has ended.
REFRESH_DELAY_DAYS = 3


def source_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the source schemas, then count null, empty, padded and distinct values per column.

    Raises ``SchemaError`` with the table and column name if a column is missing or has the wrong type.
    """
    check_schemas(spark, source)
    columns = [
        (table, field.name) for table, schema in SCHEMAS.items() for field in schema
    ]

    # Seed a zero-count row per column so that empty tables are still reported.
    unpivoted_dfs = [
        spark.range(0, len(columns), 1, 1).selectExpr("int(id) AS column", "0 AS rows")
    ]
    for table, schema in SCHEMAS.items():
        for counts_df in _count_column_values(read_table(spark, source, table), table):
            names = counts_df.columns[:-1]
            stack_args = ", ".join(
                _cell_sql(columns.index((table, name)), schema[name]) for name in names
            )
            unpivoted_dfs.append(
                counts_df.selectExpr(
                    f"stack({len(names)}, {stack_args}) AS (column, whole, real, text)",
                    "rows",
                )
            )
    value_counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("column", "whole", "real", "text")
        .agg(F.sum("rows").alias("rows"))
    )

    is_null = F.isnull("whole") & F.isnull("real") & F.isnull("text")
    is_padded = F.btrim("text", F.lit(" \t")) != F.col("text")
    profile_df = value_counts_df.groupBy("column").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero("rows", is_null, "bigint").alias("null_count"),
        sum_or_zero("rows", F.col("text") == "", "bigint").alias("empty_count"),
        sum_or_zero("rows", is_padded, "bigint").alias("padded_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )
    table_name, column_name = (
        F.get(F.lit(list(names)), "column") for names in zip(*columns)
    )
    return profile_df.select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        *profile_df.columns[1:],
    )


def _count_column_values(df: DataFrame, table: str) -> list[DataFrame]:
    """Split the table into one DataFrame per column group, each ending in a ``rows`` count of source rows.

    Pre-aggregating correlated columns together costs one hash lookup per line instead of one per line and column.
    """
    names = df.columns
    column_ranges = RELATED_COLUMNS if table == "pos_lines" else []
    column_groups = [
        names[names.index(first) : names.index(last) + 1]
        for first, last in column_ranges
    ]
    ungrouped_df = df.drop(*chain.from_iterable(column_groups)).withColumn(
        "rows", F.lit(1)
    )
    return [
        ungrouped_df,
        *(
            df.groupBy(*columns).agg(F.count("*").alias("rows"))
            for columns in column_groups
        ),
    ]


def _cell_sql(column_index: int, field: StructField) -> str:
    """Build a column's ``stack`` arguments: its index, then bigint, double and string expressions.

    One expression holds the value losslessly and the other two are null.
    """
    bigint_expr = "bigint(null)"
    double_expr = "double(null)"
    string_expr = "string(null)"
    match field.dataType:
        case StringType():
            string_expr = field.name
        case DoubleType():
            double_expr = field.name
        case DateType():
            bigint_expr = f"bigint(unix_date({field.name}))"
        case TimestampType():
            bigint_expr = f"unix_micros({field.name})"
        case DecimalType(scale=scale):
            bigint_expr = f"bigint({field.name} * {10**scale})"
        case _:
            bigint_expr = f"bigint({field.name})"
    return f"{column_index}, {bigint_expr}, {double_expr}, {string_expr}"


def with_failure_reasons(
    lines: DataFrame, site_info: DataFrame, calendar_days: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column listing why the refresh would silently drop or misstate a line, or '' if it is valid."""
    sites_df = site_info.selectExpr("site_number", "true AS listed").distinct()
    dates_df = calendar_days.selectExpr(
        "calendar_date AS business_date", "true AS in_calendar"
    )
    # Safe to broadcast: the calendar has one row per date regardless of sales volume.
    with_calendar_df = lines.join(F.broadcast(dates_df), "business_date", "left")
    joined_df = join_lookup(
        with_calendar_df, sites_df, ["site_number"], spread_by=["line_id"]
    )
    failure_conditions = {
        "no_site": ~all_not_null("site_number"),
        "unlisted_site": all_not_null("site_number") & F.isnull("listed"),
        "no_date": ~all_not_null("business_date", "week_end_date"),
        "not_in_calendar": all_not_null("business_date") & F.isnull("in_calendar"),
        "future_date": F.col("business_date") > utc_date("loaded_at"),
        "no_category": ~all_not_null("unified_category", "unified_sub_category"),
        "no_measure": ~all_not_null("single_units", "package_qty", "sales_usd"),
    }
    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in failure_conditions.items()
        ),
    )
    return joined_df.select(*lines.columns, reasons.alias("reasons"))


def line_quarantine(
    spark: SparkSession, source: Source, destination: Location = None
) -> DataFrame:
    """Write each POS line to ``accepted_lines`` or ``quarantined_lines``, and return the quarantined lines.

    Both tables are written in one pass without a shuffle, and are partitioned by ``load_month``. Accepted lines
    have null ``reasons``.
    """
    folder = open_folder(spark, destination)
    accepted_name = "accepted_lines"
    quarantined_name = "quarantined_lines"
    lines_df = with_failure_reasons(
        *(
            read_table(spark, source, name)
            for name in ("pos_lines", "site_info", "calendar_days")
        )
    )
    output_columns = {
        "table": F.when(F.col("reasons") == "", accepted_name).otherwise(
            quarantined_name
        ),
        "load_month": F.trunc(utc_date("loaded_at"), "month"),
        "reasons": F.nullif("reasons", F.lit("")),
    }
    overwrite_tables(
        folder,
        [accepted_name, quarantined_name],
        lines_df.withColumns(output_columns),
        "load_month",
    )
    quarantine_table = PartitionedTable(
        folder,
        quarantined_name,
        f"{line_schema_ddl()}, reasons string, load_month date",
        "load_month",
    )
    return quarantine_table.read().select(
        "line_id", "loaded_at", "site_number", "sales_usd", "reasons"
    )


def fiscal_label_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find dates where the lines' week labels differ from the calendar, which misaligns the two years' sales."""
    line_labels_df = (
        read_lines(spark, source)
        .filter(all_not_null("business_date"))
        .groupBy("business_date", *WEEK_LABELS)
        .agg(F.count("*").alias("line_count"), sum_or_zero("sales_usd").alias("amount"))
    )
    calendar_df = read_calendar(spark, source).selectExpr(
        "business_date",
        "true AS in_calendar",
        "week_end_date AS calendar_week_end",
        "fiscal_year AS calendar_year",
        "fiscal_week AS calendar_week",
    )
    mismatch_type = (
        F.when(F.isnull("in_calendar"), "no_calendar")
        .when(~F.equal_null("week_end_date", "calendar_week_end"), "week_end")
        .when(
            ~(
                F.equal_null("fiscal_year", "calendar_year")
                & F.equal_null("fiscal_week", "calendar_week")
            ),
            "label",
        )
    )
    return (
        line_labels_df.join(F.broadcast(calendar_df), "business_date", "left")
        .select(
            "business_date",
            *WEEK_LABELS,
            mismatch_type.alias("problem"),
            *calendar_df.columns[2:],
            "line_count",
            "amount",
        )
        .filter(all_not_null("problem"))
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the lag in days from sale to first load per POS system and week, to assess when a week is complete."""
    first_deliveries_df = (
        read_lines(spark, source)
        .groupBy("line_id")
        .agg(
            F.min(F.struct("loaded_at", "business_date", "environment_name")).alias(
                "first"
            ),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select("first.*", "last_loaded_at")
        .filter(all_not_null("business_date"))
    )
    group_keys = ["environment_name", "sale_week"]
    sale_week = sunday_on_or_after("business_date")
    arrival_date = utc_date("loaded_at")
    histogram_df = first_deliveries_df.groupBy(
        "environment_name",
        sale_week.alias("sale_week"),
        F.datediff(arrival_date, "business_date").alias("lag"),
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(F.datediff(arrival_date, sale_week) >= REFRESH_DELAY_DAYS).alias(
            "missed"
        ),
        F.count_if(F.col("last_loaded_at") > F.col("loaded_at")).alias("resent"),
    )

    # Compute exact percentiles from the histogram, which has one row per day of lag.
    window = Window.partitionBy(*group_keys)
    line_count = F.sum("lines")
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": line_count.over(window.orderBy("lag")),
            "all": line_count.over(window),
        }
    )
    percentiles = {"median_lag": 50, "p99_lag": 99, "max_lag": 100}
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"),
        sum_or_zero("lines", F.col("lag") > 1, "bigint").alias("late_lines"),
        F.sum("missed").alias("missed_refresh"),
        F.sum("resent").alias("resent_lines"),
        *(
            F.min(
                F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("lag"))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )

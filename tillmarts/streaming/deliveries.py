"""Streaming tables that describe the feed: deduplicated deliveries, promotions, and sessions for outage detection."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.amounts import floor_divide
from tillmarts.functions.dates import MICROSECOND, utc_date
from tillmarts.functions.lines import delivery_order, all_not_null
from tillmarts.primitives.frames import union_all
from tillmarts.primitives.shuffles import rows_per_date
from tillmarts.sources.reader import Source
from tillmarts.sources.schemas import SCHEMAS, line_schema_ddl
from tillmarts.sources.scratch import stage
from tillmarts.sources.tables import Location, PartitionedTable, Partitions, open_folder
from tillmarts.streaming.feed import (
    DEFAULT_TRIGGER,
    Pace,
    run_stream,
    make_idempotent_writer,
)

DELIVERY_KEYS = ["line_id", "loaded_at"]
PROMOTION_TEXTS = ["promotion_id", "promotion_desc", "promotion_type"]


def stream_line_dedup(
    spark: SparkSession,
    source: Source,
    destination: Location = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest each delivery once with all its columns, dropping exact duplicates and keeping resent corrections.

    A duplicate has the same load time as its original, so however late it arrives, only the stored keys in the
    batch's load time range need checking. That lookup also makes batch replays idempotent. A single shuffle
    both clusters the lines into files and colocates the duplicates, however many there are.
    """
    schema = f"{line_schema_ddl()}, load_month date"
    table = PartitionedTable(
        open_folder(spark, destination), "deliveries", schema, "load_month"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn(
            "load_month", F.trunc(utc_date("loaded_at"), "month")
        )
        load_time = F.unix_micros("loaded_at")
        month_stats = batch_df.groupBy("load_month").agg(
            F.count("*"), F.min(load_time), F.max(load_time)
        )
        if month_stats := month_stats.withColumn(
            "load_month", F.col("load_month").cast("string")
        ).collect():
            months, row_counts, min_times, max_times = zip(*month_stats)
            time_bounds = (
                F.timestamp_micros(F.lit(bound))
                for bound in (min(min_times), max(max_times))
            )
            existing_df = table.read(set(months)).filter(
                F.col("loaded_at").between(*time_bounds)
            )
            combined_df = union_all(
                [
                    batch_df,
                    existing_df.select(
                        *DELIVERY_KEYS, "load_month", F.lit(True).alias("is_stored")
                    ),
                ]
            )
            row_counts = Counter(dict(zip(months, row_counts))) + Counter(
                rows_per_date(existing_df, "load_month")
            )
            deduplicated_df = table.one_per_key(
                combined_df, DELIVERY_KEYS, row_counts, [F.desc("is_stored")]
            )
            table.append(in_place=deduplicated_df.filter(F.isnull("is_stored")))

    run_stream(source, SCHEMAS["pos_lines"].names, table, process_batch, pace)
    output_columns = [
        "site_number",
        "business_date",
        "product_key",
        "single_units",
        "sales_usd",
    ]
    return table.read().select(*DELIVERY_KEYS, *output_columns)


def stream_promotion_upsert(
    spark: SparkSession,
    source: Source,
    destination: Location = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert one row per promotion key, with its latest ID, description and type and its first and last seen dates.

    Each attribute is versioned by its source delivery, so an older value never overwrites a newer one. A promotion
    stays in the week partition it was first written to, so partitions of ended promotions are not rewritten.
    """
    version_columns = [f"{attr}_from" for attr in PROMOTION_TEXTS]
    schema = ", ".join(
        [
            line_schema_ddl("promotion_key", *PROMOTION_TEXTS),
            "first_date date, last_date date, first_loaded_at timestamp, stored_under date",
            *(
                f"{version} struct<{line_schema_ddl('loaded_at', 'line_id')}>"
                for version in version_columns
            ),
        ]
    )
    table = PartitionedTable(
        open_folder(spark, destination), "promotions", schema, "stored_under"
    )

    def aggregate_promotions(promotions_df: DataFrame) -> DataFrame:
        return promotions_df.groupBy("promotion_key").agg(
            *(
                F.max_by(attr, version).alias(attr)
                for attr, version in zip(PROMOTION_TEXTS, version_columns)
            ),
            *(
                F.min(name).alias(name)
                for name in ["first_date", "first_loaded_at", "stored_under"]
            ),
            *(F.max(name).alias(name) for name in ["last_date", *version_columns]),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        promotions_df = batch_df.filter(all_not_null("promotion_key")).select(
            "promotion_key",
            *PROMOTION_TEXTS,
            *(
                F.when(all_not_null(attr), delivery_order()).alias(version)
                for attr, version in zip(PROMOTION_TEXTS, version_columns)
            ),
            F.col("business_date").alias("first_date"),
            F.col("business_date").alias("last_date"),
            F.col("loaded_at").alias("first_loaded_at"),
            _week_start("loaded_at").alias("stored_under"),
        )
        partition_lookup_df = table.read().select(
            "promotion_key", F.col("stored_under").alias("place")
        )
        updates_df = aggregate_promotions(promotions_df).join(
            partition_lookup_df, "promotion_key", "left"
        )
        updates_df = updates_df.withColumn(
            "stored_under", F.coalesce("place", "stored_under")
        ).drop("place")
        table.merge(
            updates_df,
            ["promotion_key"],
            lambda existing_df, new_df: aggregate_promotions(
                existing_df.unionByName(new_df)
            ),
        )

    run_stream(
        source,
        ["promotion_key", *PROMOTION_TEXTS, "business_date", *DELIVERY_KEYS],
        table,
        process_batch,
        pace,
    )
    return table.read().drop("stored_under", *version_columns)


def stream_feed_sessions(
    spark: SparkSession,
    source: Source,
    destination: Location = None,
    pace: Pace = DEFAULT_TRIGGER,
    longest_gap: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Sessionize each site's deliveries, so that a feed outage is not mistaken for lost sales.

    An out-of-order delivery may close a gap and merge two existing sessions. Sessions are partitioned by the week
    in which the next session began, with each site's latest session in the null partition. A batch therefore
    recomputes only the null partition and the weeks from its earliest delivery onwards.
    """
    schema = (
        "site_number bigint, first_load timestamp, last_load timestamp, line_count bigint, silence_seconds bigint, "
        "followed_in date"
    )
    table = PartitionedTable(
        open_folder(spark, destination), "feed_sessions", schema, "followed_in"
    )
    max_gap_micros = longest_gap // MICROSECOND

    def compute_updates(batch_df: DataFrame) -> tuple[DataFrame, Partitions]:
        # Deliveries in a time bucket as wide as the maximum gap always share a session, so pre-aggregate them.
        time_bucket = floor_divide(
            F.unix_micros("loaded_at"), F.lit(max_gap_micros)
        ).alias("stretch")
        intervals_df = stage(
            batch_df.filter(all_not_null("site_number"))
            .groupBy("site_number", time_bucket)
            .agg(
                F.min("loaded_at").alias("first_load"),
                F.max("loaded_at").alias("last_load"),
                F.count("*").alias("line_count"),
            )
        )
        ((first_week,),) = intervals_df.select(
            _week_start(F.min("first_load")).cast("string")
        ).collect()
        affected_weeks = {
            week
            for week in table.partitions()
            if first_week and (week is None or week >= first_week)
        }
        return (
            _merge_intervals(
                union_all([table.read(affected_weeks), intervals_df]), max_gap_micros
            ),
            affected_weeks,
        )

    run_stream(
        source,
        ["site_number", "loaded_at"],
        table,
        make_idempotent_writer(table, compute_updates),
        pace,
    )
    return table.read().drop("followed_in")


def _merge_intervals(intervals_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge each site's intervals that overlap or are at most ``max_gap_micros`` microseconds apart."""
    site_window = Window.partitionBy("site_number").orderBy("first_load")
    start = F.unix_micros("first_load")
    end = F.unix_micros("last_load")
    previous_gap_micros = start - F.max(end).over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions_df = (
        intervals_df.withColumn("starts_anew", previous_gap_micros > max_gap_micros)
        .withColumn("session", F.count_if("starts_anew").over(site_window))
        .groupBy("site_number", "session")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("line_count").alias("line_count"),
        )
    )
    next_gap_seconds = floor_divide(
        F.lead(start).over(site_window) - end,
        F.lit(timedelta(seconds=1) // MICROSECOND),
    )
    next_session_week = _week_start(F.lead("first_load").over(site_window))
    return sessions_df.withColumns(
        {"silence_seconds": next_gap_seconds, "followed_in": next_session_week}
    ).drop("session")


def _week_start(timestamp: Column | str) -> Column:
    return F.trunc(utc_date(timestamp), "week")

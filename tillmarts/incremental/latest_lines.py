"""A deduplicated table of till lines, where a resent or corrected line replaces its earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.dates import utc_date
from tillmarts.primitives.frames import union_all
from tillmarts.primitives.lookups import (
    fits_in_broadcast,
    join_lookup,
    split_by_candidate_keys,
)
from tillmarts.sources.schemas import line_schema_ddl
from tillmarts.sources.scratch import stage
from tillmarts.sources.tables import Location, PartitionedTable, open_folder

SCHEMA = f"{line_schema_ddl()}, first_loaded_at timestamp, stored_under date"
# Columns that identify the stored version of a line and its partition.
METADATA_COLUMNS = ["loaded_at", "first_loaded_at", "stored_under"]


class LatestLines:
    """Stores the latest full record for each ``line_id``, along with its first load time.

    A line stays in the partition of the ``period`` ('day', 'week' or 'month') in which it was first stored. A batch
    writes only the partitions with inserted or updated lines. Choose a period that matches the batch interval.
    """

    def __init__(
        self, spark: SparkSession, destination: Location = None, period: str = "day"
    ) -> None:
        self._table = PartitionedTable(
            open_folder(spark, destination), "latest_lines", SCHEMA, "stored_under"
        )
        self._period = period

    def read(self) -> DataFrame:
        return self._table.read().drop("stored_under")

    def upsert(self, lines: DataFrame) -> None:
        """Upsert a batch of lines. The operation is idempotent, and batches can be applied in any order.

        The batch is scanned twice: two columns to compute each line's ``METADATA_COLUMNS``, then all columns for the
        write. If there are too many resent lines to broadcast, it is scanned twice more so that only those lines are
        shuffled for the join.
        """
        load_date = utc_date("loaded_at")
        partition_date = (
            load_date if self._period == "day" else F.trunc(load_date, self._period)
        )
        lines = lines.withColumns(
            {"first_loaded_at": F.col("loaded_at"), "stored_under": partition_date}
        )

        id_bounds = Observation()
        metadata_aggs = F.max("loaded_at").alias("loaded_at"), *(
            F.min(name).alias(name) for name in METADATA_COLUMNS[1:]
        )
        batch_metadata = lines.groupBy("line_id").agg(*metadata_aggs)
        batch_metadata = stage(
            batch_metadata.observe(
                id_bounds,
                F.min("line_id").alias("lowest"),
                F.max("line_id").alias("highest"),
            )
        )
        existing = self._table.read()
        classified = _classify_changes(
            batch_metadata,
            existing.filter(
                F.col("line_id").between(
                    id_bounds.get["lowest"], id_bounds.get["highest"]
                )
            ),
        )

        # Most lines are new and have a single version. Only count those, to keep the lookup for the rest small.
        is_simple_insert = F.col("is_new") & (
            F.col("loaded_at") == F.col("first_loaded_at")
        )
        resent_metadata = F.when(
            ~is_simple_insert, F.struct("line_id", *METADATA_COLUMNS, "is_later")
        ).alias("final")
        change_counts = stage(
            classified.groupBy("stored_under", "changes", resent_metadata).count()
        )
        partition_counts = (
            change_counts.filter("changes")
            .groupBy(F.col("stored_under").cast("string"))
            .sum("count")
        )
        if not (partition_counts := dict(partition_counts.collect())):
            return
        resent_lookup = change_counts.filter(F.isnotnull("final")).select(
            "final.line_id", "final"
        )
        can_broadcast = fits_in_broadcast(resent_lookup.select("final.*"))

        def get_latest_records(df: DataFrame) -> DataFrame:
            candidates, *unmatched = (
                [df]
                if can_broadcast
                else split_by_candidate_keys(df, resent_lookup, ["line_id"])
            )
            joined = join_lookup(
                candidates,
                resent_lookup,
                ["line_id"],
                spread_by=["loaded_at"],
                small=can_broadcast,
            )
            combined = union_all([joined, *unmatched])
            latest = combined.filter(
                F.isnull("final") | (F.col("loaded_at") == F.col("final.loaded_at"))
            )
            return latest.withColumns(
                {name: F.coalesce(f"final.{name}", name) for name in METADATA_COLUMNS}
            )

        upserts = get_latest_records(lines).filter(
            F.isnull("final") | F.col("final.is_later")
        )
        upserts = self._table.one_per_key(
            upserts.drop("final"), ["line_id"], partition_counts
        )
        retained = get_latest_records(
            existing.filter(self._table.within(partition_counts.keys()))
        ).drop("final")
        self._table.replace(in_place=retained.unionByName(upserts))


def _classify_changes(batch_metadata: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each incoming line's merged ``METADATA_COLUMNS`` with ``is_new``, ``is_later`` and ``changes`` flags."""
    existing_metadata = existing.select(
        "line_id", F.struct(*METADATA_COLUMNS).alias("old")
    )
    is_later = F.isnull("old") | (F.col("loaded_at") > F.col("old.loaded_at"))
    return batch_metadata.join(existing_metadata, "line_id", "left").select(
        "line_id",
        F.greatest("loaded_at", "old.loaded_at").alias("loaded_at"),
        F.least("first_loaded_at", "old.first_loaded_at").alias("first_loaded_at"),
        F.coalesce("old.stored_under", "stored_under").alias("stored_under"),
        F.isnull("old").alias("is_new"),
        is_later.alias("is_later"),
        (is_later | (F.col("first_loaded_at") < F.col("old.first_loaded_at"))).alias(
            "changes"
        ),
    )

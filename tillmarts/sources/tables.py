"""Output tables and the destinations that jobs write them to.

Parquet tables are updated with Spark's dynamic partition overwrite. Spark writes the new files to a staging
directory and swaps each partition in when the job commits, so a failed job leaves the existing rows intact,
and a job may read the partitions that it overwrites.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillmarts.primitives.frames import union_all
from tillmarts.primitives.lookups import split_by_candidate_keys
from tillmarts.primitives.ranking import first_row_per_group
from tillmarts.primitives.shuffles import (
    TASK_COLUMN,
    repartition_by_date,
    pack_texts,
    text_columns,
    unpack_texts,
)
from tillmarts.sources.scratch import new_scratch_path, stage

TRANSACTIONAL_FORMATS = ("delta", "hudi", "iceberg")
# Spark's directory name for a null partition value.
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Keys that differ only in this many low-order bits are colocated, because neighbouring rows compress better.
NEIGHBOUR_BITS = 8

MAX_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_MAX_OPEN_FILES = 64
# One session entry per active write for which MAX_OPEN_FILES was set.
_active_write_sessions: list[SparkSession] = []
_active_write_sessions_lock = Lock()


@dataclass(frozen=True)
class FolderDestination:
    """A destination that stores each table as Parquet under ``<path>/table=<name>``."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path}/table={name}"

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        _empty_dataframe(self.spark, schema).write.parquet(
            self.location(name), "ignore"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema. An empty ``df`` leaves an empty table with its schema."""
        if not _overwrite_partitions(
            df.withColumn("table", F.lit(name)), self.path, "table"
        ):
            _write_empty(df, self.location(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.location(name))


@dataclass(frozen=True)
class CatalogDestination:
    """A destination that stores each table as the managed table ``<database>.<prefix><name>``.

    With a transactional ``table_format``, each overwrite is a single commit. With other formats, Spark would drop the
    table before writing it, so the name is instead a view over one of two tables, ``<name>__a`` and ``<name>__b``.
    The inactive table is written first, and only then is the view switched to it.
    """

    spark: SparkSession
    database: str
    prefix: str = ""
    table_format: str = "parquet"

    def location(self, name: str) -> str:
        return f"{self.database}.{self.prefix}{name}"

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        _empty_dataframe(self.spark, schema).write.saveAsTable(
            self.location(name), self.table_format, "ignore"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.table(self.location(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema. If the write fails, readers still see the previous data."""
        full_name = self.location(name)
        catalog = self.spark.catalog
        if self.table_format in TRANSACTIONAL_FORMATS:
            df.write.saveAsTable(
                full_name, self.table_format, "overwrite", overwriteSchema=True
            )
            return
        existing = (
            catalog.getTable(full_name) if catalog.tableExists(full_name) else None
        )
        inactive, active = (
            ("b", "a") if existing and existing.description == "Copy a" else ("a", "b")
        )
        # Create the table empty first, because a failed creation leaves a directory that blocks reuse of its name.
        df.limit(0).write.saveAsTable(
            f"{full_name}__{inactive}", self.table_format, "overwrite"
        )
        df.write.insertInto(f"{full_name}__{inactive}")
        if existing and existing.tableType != "VIEW":
            self.spark.sql(f"ALTER TABLE {full_name} RENAME TO {full_name}__{active}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {full_name} COMMENT 'Copy {inactive}' AS SELECT * FROM {full_name}__{inactive}"
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self.location(name), self.table_format, "append")


Destination = FolderDestination | CatalogDestination
Location = str | os.PathLike | None
Partitions = Set[str | None]


def open_folder(spark: SparkSession, location: Location) -> FolderDestination:
    """Return a folder destination at ``location``, or at a new path in the shared scratch space if it is ``None``."""
    return FolderDestination(
        spark,
        new_scratch_path(spark, "tables") if location is None else os.fspath(location),
    )


def open_destination(
    spark: SparkSession, destination: Destination | Location
) -> Destination:
    """Like ``open_folder``, for jobs that can also write to a catalog."""
    return (
        destination
        if isinstance(destination, Destination)
        else open_folder(spark, destination)
    )


class PartitionedTable:
    """A Parquet table that is updated incrementally by rewriting only the partitions that change.

    The table is created if it does not exist. ``partition_column`` names a column of ``schema``. Partition
    values are collected to the driver as strings or ``None``, so that column must be a date or have
    bounded cardinality.
    """

    def __init__(
        self, folder: FolderDestination, name: str, schema: str, partition_column: str
    ) -> None:
        self.spark = folder.spark
        self.path = folder.location(name)
        self.partition = partition_column
        empty_df = _empty_dataframe(self.spark, schema)
        empty_df.write.parquet(self.path, "ignore", partitionBy=partition_column)
        self.schema = empty_df.schema

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self.spark.read.schema(self.schema).parquet(self.path).to(self.schema)
        return df if partitions is None else df.filter(self.within(partitions))

    def within(self, partitions: Partitions) -> Column:
        """Return a predicate that matches rows in ``partitions`` and never evaluates to null."""
        column = F.col(self.partition)
        data_type = self.schema[self.partition].dataType.simpleString()
        is_listed = column.isin(
            [F.lit(value).cast(data_type) for value in partitions if value is not None]
        )
        return (
            column.isNull() | is_listed
            if None in partitions
            else column.isNotNull() & is_listed
        )

    def partitions(self) -> Partitions:
        """List the partitions that contain files, without opening any file."""
        pattern = re.compile(rf"/{self.partition}=([^/]+)/[^/]+$")
        values = {pattern.search(file)[1] for file in self.read().inputFiles()}
        return {None if value == NULL_PARTITION_NAME else value for value in values}

    def partitions_of(self, df: DataFrame) -> Partitions:
        values_df = (
            df.select(self.partition)
            .distinct()
            .select(F.col(self.partition).cast("string"))
        )
        return {value for (value,) in values_df.collect()}

    def one_per_key(
        self,
        df: DataFrame,
        keys: Sequence[str],
        row_counts: Mapping[str, int],
        order_by: Sequence[Column] = (),
    ) -> DataFrame:
        """Deduplicate to the first row per partition and ``keys``, in one shuffle that also clusters rows for writing.

        ``row_counts`` gives each partition's approximate size, so that large partitions are split across tasks.
        The partition column must be a date and the first key an integer. ``order_by`` cannot use string columns.
        """
        string_columns = text_columns(df.drop(*keys))
        shuffle_keys = [F.shiftright(keys[0], NEIGHBOUR_BITS), *keys[1:]]
        shuffled_df = repartition_by_date(
            pack_texts(df, string_columns), self.partition, row_counts, shuffle_keys
        )
        return unpack_texts(
            first_row_per_group(
                shuffled_df, [*keys, self.partition, TASK_COLUMN], order_by
            ),
            string_columns,
        ).select(*df.columns)

    def append(
        self, df: DataFrame | None = None, in_place: DataFrame | None = None
    ) -> None:
        """Append ``df`` and ``in_place``. The latter is not shuffled, so its tasks should each hold few partitions."""
        df = self._clustered(df, in_place)
        with _enable_concurrent_writers(df.sparkSession):
            df.write.parquet(self.path, "append", partitionBy=self.partition)

    def replace(
        self,
        df: DataFrame | None = None,
        partitions: Partitions = frozenset(),
        in_place: DataFrame | None = None,
    ) -> Partitions:
        """Overwrite the partitions present in ``df`` and ``in_place``, and truncate the rest of ``partitions``.

        Returns the partitions that received rows.
        """
        written = {
            value
            for (value,) in _overwrite_partitions(
                self._clustered(df, in_place), self.path, self.partition
            )
        }
        self.empty(partitions - written)
        return written

    def empty(self, partitions: Partitions) -> None:
        for value in partitions:
            empty_df = _empty_dataframe(self.spark, self.schema.toDDL()).drop(
                self.partition
            )
            _write_empty(
                empty_df,
                f"{self.path}/{self.partition}={NULL_PARTITION_NAME if value is None else value}",
            )

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        in_place: bool = False,
    ) -> Partitions:
        """Upsert ``updates_df``, replacing the rows that match on ``keys`` with ``merge_fn(those rows, updates_df)``.

        ``merge_fn`` may also receive unmatched rows and must return them unchanged. The remaining rows of the
        affected partitions are copied without a shuffle. ``updates_df`` must have the table's columns. If the table
        is empty, it is written as is, without a shuffle when ``in_place`` is set. Returns the affected partitions.
        """
        existing_df = self.read()
        if existing_df.isEmpty():
            return (
                self.replace(in_place=updates_df)
                if in_place
                else self.replace(updates_df)
            )
        updates_df = stage(updates_df.to(self.schema))
        affected = self.partitions_of(updates_df)
        if affected:
            candidates_df, unmatched_df = split_by_candidate_keys(
                existing_df.filter(self.within(affected)), updates_df, keys
            )
            self.replace(merge_fn(candidates_df, updates_df), in_place=unmatched_df)
        return affected

    def _clustered(self, df: DataFrame | None, in_place: DataFrame | None) -> DataFrame:
        """Union ``in_place`` with ``df``, rebalanced so small partitions get few files and large ones many writers."""
        dfs = [] if in_place is None else [in_place.to(self.schema)]
        return union_all(
            dfs
            if df is None
            else [*dfs, df.to(self.schema).hint("rebalance", self.partition)]
        )


def overwrite_tables(
    folder: FolderDestination,
    names: Sequence[str],
    df: DataFrame,
    partition_column: str,
) -> None:
    """Overwrite several partitioned tables in one pass over ``df``, routing each row by its ``table`` column."""
    written = _overwrite_partitions(df, folder.path, "table", partition_column)
    for name in names:
        table = PartitionedTable(
            folder, name, df.drop("table").schema.toNullable().toDDL(), partition_column
        )
        table.empty(
            {value for value in table.partitions() if (name, value) not in written}
        )


def _overwrite_partitions(
    df: DataFrame, path: str, *partition_columns: str
) -> set[tuple[str | None, ...]]:
    """Overwrite the partitions present in ``df`` and return their values as strings."""
    observation = Observation()
    values = F.collect_set(
        F.struct(*(F.col(column).cast("string") for column in partition_columns))
    )
    writer = df.observe(observation, values.alias("values")).write
    with _enable_concurrent_writers(df.sparkSession):
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", partitionBy=partition_columns
        )
    return set(map(tuple, observation.get["values"]))


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each write task keep one file open per partition, unless the session sets its own ``MAX_OPEN_FILES``.

    Otherwise Spark first sorts all of a task's rows by partition and spills them, as a file of POS lines grows about
    twentyfold when decoded. A task with more partitions than the open file limit falls back to sorting the rest.
    """
    with _active_write_sessions_lock:
        if (
            manages_conf := spark in _active_write_sessions
            or spark.conf.get(MAX_OPEN_FILES, None) is None
        ):
            spark.conf.set(MAX_OPEN_FILES, DEFAULT_MAX_OPEN_FILES)
            _active_write_sessions.append(spark)
    try:
        yield
    finally:
        with _active_write_sessions_lock:
            if manages_conf:
                _active_write_sessions.remove(spark)
                if spark not in _active_write_sessions:
                    spark.conf.unset(MAX_OPEN_FILES)


def _write_empty(template_df: DataFrame, path: str) -> None:
    template_df.limit(0).write.parquet(path, "overwrite")


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )

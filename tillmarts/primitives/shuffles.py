"""Shuffle wide rows once, in a compact encoding, into partitions whose size doesn't grow with the data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.primitives.lookups import broadcast_limit
from tillmarts.sources.scratch import stage

ROWS_PER_TASK = "spark.tillmarts.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
# Smaller tasks aren't worth the overhead, even if a core is idle.
MIN_ROWS_PER_TASK = 10_000
# Above this task count Spark sorts the shuffle and may spill, so tasks first grow by up to MAX_TASK_SIZE_FACTOR.
MAX_BYPASS_MERGE_TASKS = 200
MAX_TASK_SIZE_FACTOR = 6

# The row's partition ID. An aggregation or window keyed on it needs no further shuffle.
TASK_COLUMN = "_task"
PACKED_COLUMNS = ["_joined", "_apart"]
_SEPARATOR, _NULL = "\x1f", "\x1e"

# Dictionary encoding costs an extra scan, which only pays off when the rows fill more tasks than this.
MAX_UNENCODED_TASKS = 2
# Maximum size of a dictionary value and the broadcast budget per entry, both in bytes.
DICTIONARY_ENTRY_BYTES = 400
DICTIONARY_ENTRY_BUDGET = 1024
# Approximate size of a packed row during aggregation, excluding its strings.
ROW_BYTES = 256


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks for a row count, based on the session's ``spark.tillmarts.rowsPerTask``."""
    target_tasks = math.ceil(rows / _rows_per_task(spark))
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(
        min(target_tasks, MAX_BYPASS_MERGE_TASKS),
        math.ceil(target_tasks / MAX_TASK_SIZE_FACTOR),
        usable_cores,
        1,
    )


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def rows_per_date(rows: DataFrame, date: str) -> dict[str | None, int]:
    """Return the row count for each value of the ``date`` column, keyed by date string."""
    return dict(
        rows.groupBy(date).count().select(F.col(date).cast("string"), "count").collect()
    )


def repartition_by_date(
    rows: DataFrame,
    date: str,
    date_counts: Mapping[str | None, int],
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Repartition ``rows`` about evenly, so each partition holds a few adjacent dates or part of one date.

    ``date_counts`` gives approximate rows per date. Rows with equal ``date`` and ``spread_by`` share a ``TASK_COLUMN`` value.
    """
    dates = sorted(date_counts, key=str)
    counts = [max(date_counts[value], 1) for value in dates]
    num_tasks = task_count(rows.sparkSession, sum(counts))

    def lookup_by_date(numbers: Sequence[int], default: int) -> Column:
        # Hash the dates because map keys can't be null.
        keys = (
            f"xxhash64(date({'NULL' if value is None else repr(value)}))"
            for value in dates
        )
        entries = ", ".join(f"{key}, {number}L" for key, number in zip(keys, numbers))
        return (
            F.expr(f"coalesce(map({entries})[xxhash64(`{date}`)], {default})")
            if dates
            else F.lit(default)
        )

    position = lookup_by_date([0, *accumulate(counts)], 0) + F.pmod(
        F.xxhash64(*spread_by), lookup_by_date(counts, 1)
    )
    partition_id = F.call_function(
        "div", position * num_tasks, F.lit(sum(counts) or 1)
    ).cast("int")
    return rows.withColumn(TASK_COLUMN, partition_id).repartitionById(
        num_tasks, TASK_COLUMN
    )


def text_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def pack_texts(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Replace the ``texts`` columns with ``PACKED_COLUMNS``, which match if and only if all the originals match.

    One concatenated string is much smaller to shuffle than many short ones. Values that wouldn't round-trip through
    concatenation and splitting are stored in an array instead.
    """
    raw_text = F.col("_bare")
    is_packable = (
        F.is_valid_utf8("_joined")
        & ~raw_text.contains(_SEPARATOR)
        & ~raw_text.contains(_NULL)
    )
    return (
        rows.withColumns(
            {"_joined": _concat_text_columns(texts), "_bare": F.concat_ws("", *texts)}
        )
        .withColumn("_joined", F.when(is_packable, F.col("_joined")))
        .withColumn("_apart", F.when(F.isnull("_joined"), F.array(*texts)))
        .drop("_bare", *texts)
    )


def _concat_text_columns(texts: Sequence[str]) -> Column:
    return F.concat_ws(_SEPARATOR, *(F.coalesce(name, F.lit(_NULL)) for name in texts))


def unpack_texts(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Reverse ``pack_texts``, appending the restored string columns after the others."""

    def extract_text(index: int) -> Column:
        part = F.get("_parts", index)
        return F.when(F.isnull("_joined") | (part != _NULL), part)

    split_df = rows.withColumn(
        "_parts", F.coalesce("_apart", F.split("_joined", _SEPARATOR))
    )
    return split_df.withColumns(
        {name: extract_text(index) for index, name in enumerate(texts)}
    ).drop("_parts", *PACKED_COLUMNS)


class DictionaryEncoder:
    """Dictionary-encode frequent string values as integer IDs to reduce shuffle size.

    Each of ``column_groups`` lists string columns that repeat together, such as item attributes, and is encoded as one
    concatenated value. The dictionary holds as many values as can be broadcast, most frequent first. Other values are
    shuffled unencoded; ``unlisted_bytes`` is their total size across ``rows``. If a ``date`` column is given, the scan
    that counts the values also populates ``rows_per_date``.
    """

    def __init__(
        self,
        rows: DataFrame,
        column_groups: Sequence[Sequence[str]],
        date: str | None = None,
    ) -> None:
        self._texts = [name for group in column_groups for name in group]
        self._phrases = {
            f"_phrase{index}": _concat_text_columns(group)
            for index, group in enumerate(column_groups)
        }
        # Concatenated values are never null, so a null entry can serve as a marker for counting rows.
        entries = (
            [*self._phrases.values(), F.lit(None)] if date else self._phrases.values()
        )
        day = F.col(date) if date else F.lit(None).cast("date")
        exploded = rows.select(
            day.alias("day"), F.explode(F.array(*entries)).alias("phrase")
        )
        value_bytes = F.octet_length("phrase")
        is_row_marker = F.isnull("phrase")
        eligible_value = F.when(
            value_bytes <= DICTIONARY_ENTRY_BYTES, F.col("phrase")
        ).alias("phrase")
        aggregates = (
            F.count("phrase").alias("count"),
            F.sum(value_bytes).alias("bytes"),
            F.count_if(is_row_marker).alias("rows"),
        )
        counts = stage(
            exploded.groupBy(
                eligible_value, F.when(is_row_marker, F.col("day")).alias("day")
            ).agg(*aggregates)
        )
        repeated = counts.filter(F.isnotnull("phrase") & (F.col("count") > 1)).orderBy(
            F.desc("count"), "phrase"
        )
        frequent = repeated.limit(
            max(broadcast_limit(rows) // DICTIONARY_ENTRY_BUDGET, 0)
        )
        dictionary = stage(
            frequent.withColumn("number", F.monotonically_increasing_id())
        )
        self._book = dictionary.select("phrase", "number")
        unencoded_sizes = counts.select("day", "rows", "bytes").union(
            dictionary.select("day", "rows", -F.col("bytes"))
        )
        totals = (
            unencoded_sizes.groupBy(F.col("day").cast("string"))
            .sum("rows", "bytes")
            .collect()
        )
        self.unlisted_bytes = sum(num_bytes or 0 for _, _, num_bytes in totals)
        self.rows_per_date = {value: count for value, count, _ in totals if count}

    def pack(self, rows: DataFrame) -> DataFrame:
        """Replace the column groups with encoded columns, which match if and only if all the originals match."""

        def can_round_trip(text: Column) -> Column:
            return (
                F.is_valid_utf8(text)
                & ~text.contains(_SEPARATOR)
                & ~text.contains(_NULL)
            )

        # The higher-order function keeps this step out of the scan's whole-stage codegen, which would be slow to compile.
        is_packable = F.forall(F.array(F.concat_ws(" ", *self._texts)), can_round_trip)
        rows = rows.withColumns(
            {**self._phrases, "_apart": F.when(~is_packable, F.array(*self._texts))}
        ).drop(*self._texts)
        for value_col in self._phrases:
            id_col = f"{value_col}_number"
            rows = rows.join(
                F.broadcast(self._book.toDF(value_col, id_col)), value_col, "left"
            )
            rows = rows.withColumn(
                value_col,
                F.when(F.isnull(id_col) & F.isnull("_apart"), F.col(value_col)),
            )
        return rows

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Reverse ``pack``, appending the restored string columns after the others."""

        def split_value(value_col: str) -> Column:
            return F.transform(
                F.split(value_col, _SEPARATOR), lambda part: F.when(part != _NULL, part)
            )

        dictionary = self._book.select(split_value("phrase"), "number")
        parts = []
        temp_cols = ["_apart", "_parts"]
        for value_col in self._phrases:
            parts_col = f"{value_col}_parts"
            id_col = f"{value_col}_number"
            rows = rows.join(
                F.broadcast(dictionary.toDF(parts_col, id_col)), id_col, "left"
            )
            parts.append(F.coalesce(parts_col, split_value(value_col)))
            temp_cols += [value_col, parts_col, id_col]
        rows = rows.withColumn("_parts", F.coalesce("_apart", F.concat(*parts)))
        return rows.withColumns(
            {name: F.get("_parts", index) for index, name in enumerate(self._texts)}
        ).drop(*temp_cols)


def aggregate_wide(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    date: str,
    spread_by: Sequence[str],
    related_keys: Sequence[Sequence[str]] = (),
    expect_large_input: bool = False,
) -> DataFrame:
    """Compute ``aggregates`` by high-cardinality ``keys`` with few rows per group. The result includes ``TASK_COLUMN``.

    A plain groupBy would hold nearly all of a file's rows in the task that reads it. Instead, rows are counted with a
    narrow scan, repartitioned by the keys ``date`` and ``spread_by``, and only then grouped. Large inputs are packed by
    a ``DictionaryEncoder``, with one column group per list in ``related_keys`` and one for the rest. Unencoded strings
    count toward partition size, so task memory stays bounded even for long, high-cardinality strings.

    ``expect_large_input`` skips the narrow scan: the dictionary is built up front and supplies the row counts too.
    """
    texts = text_columns(rows.select(*keys))
    column_groups = [
        [name for name in texts if name in names]
        for names in [*related_keys, set(texts).difference(*related_keys)]
    ]
    build_encoder = partial(
        DictionaryEncoder, rows, [group for group in column_groups if group]
    )
    encoder = build_encoder(date) if expect_large_input else None
    date_counts = encoder.rows_per_date if encoder else rows_per_date(rows, date)
    pack = partial(pack_texts, texts=texts)
    unpack = partial(unpack_texts, texts=texts)
    if (total_rows := sum(date_counts.values())) > MAX_UNENCODED_TASKS * _rows_per_task(
        rows.sparkSession
    ):
        encoder = encoder or build_encoder()
        pack, unpack = encoder.pack, encoder.unpack
        size_factor = 1 + encoder.unlisted_bytes / (total_rows * ROW_BYTES)
        date_counts = {
            value: round(count * size_factor) for value, count in date_counts.items()
        }
    partitioned = repartition_by_date(pack(rows), date, date_counts, spread_by)
    packed_keys = [
        name for name in partitioned.columns if name in keys or name not in rows.columns
    ]
    aggregated = partitioned.groupBy(*packed_keys).agg(*aggregates)
    return unpack(aggregated).select(
        *keys, *aggregated.columns[len(packed_keys) :], TASK_COLUMN
    )

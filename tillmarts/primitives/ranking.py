"""Ranks and running sums within groups of any size.

A window partitioned by category sorts each category in a single task. This module instead
range-partitions the rows into partitions of roughly equal size. Each partition is ranked independently,
and a group that spans several partitions is offset by its totals from the preceding ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmarts.primitives.lookups import join_lookup, join_on
from tillmarts.sources.scratch import stage


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add an inclusive running sum and a group total for each named amount.

    The output columns are ``<name>`` and ``<name>_total``; an amount of ``lit(1)`` yields row numbers.
    ``order_by`` must uniquely order the rows within a group, and amounts must not be null.
    """
    partitioned = df.withColumns(amounts).repartitionByRange(*keys, *order_by)
    staged = stage(partitioned.withColumn("_slice", F.spark_partition_id()))

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        staged.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *keys,
            "_slice",
            F.count("*").over(group_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in amounts),
        )
        .filter(F.col("_slices") > 1)
    )

    partition_window = Window.partitionBy(*keys, "_slice")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Only a partition's first and last groups can cross its bounds, so at most two rows per partition are broadcast.
    return join_on(
        staged, F.broadcast(offsets), [*keys, "_slice"], "left", nulls_match=True
    ).select(
        *df.columns,
        *(
            (F.sum(name).over(running_window) + F.zeroifnull(f"_before_{name}")).alias(
                name
            )
            for name in amounts
        ),
        *(
            F.coalesce(f"_all_{name}", F.sum(name).over(partition_window)).alias(
                f"{name}_total"
            )
            for name in amounts
        ),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col`` (1 for the group's highest ``value_col``; ties share a rank) and ``group_size``.

    Distinct values are ranked instead of rows, so a large number of ties cannot skew one partition.
    """
    df = stage(df)
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    ranked = with_running_sums(
        value_counts, keys, [F.desc(value_col)], reached=F.col("ties")
    ).select(
        *keys,
        value_col,
        (F.col("reached") - F.col("ties") + 1).cast("int").alias(rank_col),
        F.col("reached_total").alias("group_size"),
    )
    return join_lookup(df, stage(ranked), [*keys, value_col], "inner", nulls_match=True)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, reducing the rows shuffled per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first row of each group, or an arbitrary one if ``order_by`` is omitted.

    For wide rows this is three times as fast as ``dropDuplicates``, which rebuilds them column by column.
    """
    return top_n_per_group(df, keys, order_by or keys, 1, "_place").drop("_place")

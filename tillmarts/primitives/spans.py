"""Sum daily time series over date ranges without a range join.

A range sum is the difference of two prefix sums, so each range costs two lookups regardless of its
length or how many other ranges overlap it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmarts.primitives.lookups import join_lookup
from tillmarts.sources.scratch import stage


def join_prefix_sums(
    df: DataFrame,
    date_ranges: Mapping[str, tuple[Column, Column]],
    daily_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return two rows of signed prefix sums per input row and ``span``, whose ``measures`` add up to the range totals.

    ``date_ranges`` gives each span's inclusive start and end dates as expressions over ``df``, which should be staged.
    ``daily_df`` holds the time series: one row per ``keys`` and ``business_date``, with non-null ``measures``.
    """
    boundaries = [
        F.struct(
            F.lit(name).alias("span"),
            day.alias("business_date"),
            F.lit(sign).alias("_sign"),
        )
        for name, (start, end) in date_ranges.items()
        for day, sign in [(F.date_sub(start, 1), -1), (end, 1)]
    ]
    probes = df.select("*", F.inline(F.array(*boundaries)))

    # Deduplicate the lookup dates so each window partition holds at most two rows per calendar day.
    join_keys = [*keys, "business_date"]
    lookup_dates = probes.select(*join_keys, F.lit(True).alias("_asked")).distinct()
    cumulative_window = Window.partitionBy(*keys).orderBy("business_date")
    prefix_sums = (
        daily_df.unionByName(lookup_dates, allowMissingColumns=True)
        .select(
            *join_keys,
            "_asked",
            *(
                F.coalesce(F.sum(name).over(cumulative_window), F.lit(0)).alias(name)
                for name in measures
            ),
        )
        .filter("_asked")
        .drop("_asked")
    )
    joined = join_lookup(
        probes, stage(prefix_sums), join_keys, "inner", nulls_match=True
    )
    return joined.select(
        *df.columns,
        "span",
        *((F.col(name) * F.col("_sign")).alias(name) for name in measures),
    )

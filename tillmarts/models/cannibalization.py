"""Decompose promotion uplift into cannibalization, pull-forward and net incremental volume."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import sub

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.amounts import safe_ratio, sum_or_zero
from tillmarts.functions.lines import all_not_null
from tillmarts.primitives.lookups import join_lookup
from tillmarts.primitives.ranking import first_row_per_group
from tillmarts.primitives.spans import join_prefix_sums
from tillmarts.reports.promotions import (
    COMPARISON_DAYS,
    SPANS,
    comparison_periods,
    promotion_runs,
)
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage

PROMOTION_RUN_COLUMNS = ["promotion_key", "start_date", "end_date", "product_count"]
ITEM_HIERARCHY = ["unified_category", "unified_sub_category", "brand", "product_key"]
# Exact types avoid precision loss, since period and comparison group totals are differences of much larger sums.
MEASURE_TYPES = {"units": "bigint", "squares": "decimal(38,0)", "promoted": "bigint"}
# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

# Aggregation levels for a promotion's items, from finest to coarsest, with their grouping columns.
AGGREGATION_LEVELS = {
    "items": ITEM_HIERARCHY,
    "brands": ITEM_HIERARCHY[:3],
    "shelves": ITEM_HIERARCHY[:2],
    "chain": [],
}
# Each comparison group is an aggregation level minus the next finer level.
COMPARISON_GROUPS = {
    "own": ("items", "nothing"),
    "sister": ("brands", "items"),
    "rival": ("shelves", "brands"),
    "other": ("chain", "shelves"),
}


def promotion_cannibalization(spark: SparkSession, source: Source) -> DataFrame:
    """Split each promotion's uplift into cannibalized and net incremental units.

    The baseline scales units from the four weeks before the promotion by the trend of a control group,
    the chain's other sub-categories. Relative to that baseline, ``extra_units`` is the promoted items'
    uplift during the run. ``from_rivals`` is the concurrent loss of competing brands in the same
    sub-categories, ``from_own_brand`` the loss of the promoted brands' other items, and ``from_later_weeks``
    the promoted items' own loss in the following four weeks (pull-forward). ``net_units`` is the remainder.

    Estimates are noisy for small promotions in large sub-categories. ``net_error`` is the standard error of
    ``net_units``. ``rival_share`` and ``later_share`` have 95% confidence intervals, which are null unless the
    uplift is statistically significant. Use the shares only when ``conclusive`` is true, meaning both intervals are
    narrower than 0.5. Values are not clipped, so sums across promotions are unbiased. ``complete`` is false if the
    data doesn't fully cover the pre- and post-promotion periods, and ``undisturbed`` is false if the items had
    another promotion in those periods.
    """
    daily_units = _aggregate_daily_item_units(read_lines(spark, source))
    period_lengths = {
        "run": F.datediff("end_date", "start_date") + 1,
        "after": F.lit(COMPARISON_DAYS),
    }
    trends = {
        f"{period}_trend": F.coalesce(
            safe_ratio(f"other_{period}_units", "other_before_units"),
            length / COMPARISON_DAYS,
        )
        for period, length in period_lengths.items()
    }
    uplift = -_estimate_shortfall("own", "run")
    cannibalized = {
        "from_rivals": _estimate_shortfall("rival", "run"),
        "from_own_brand": _estimate_shortfall("sister", "run"),
        "from_later_weeks": _estimate_shortfall("own", "after"),
    }
    net = reduce(sub, cannibalized.values(), uplift)
    shares = _ratio_with_interval("rival_share", cannibalized["from_rivals"], uplift)
    shares |= _ratio_with_interval(
        "later_share", cannibalized["from_later_weeks"], uplift
    )
    interval_widths = (
        F.col(f"{name}_share_high") - F.col(f"{name}_share_low")
        for name in ("rival", "later")
    )
    min_start_date = daily_units.select(
        F.date_add(F.min("business_date"), COMPARISON_DAYS)
    ).scalar()
    max_end_date = daily_units.select(
        F.date_sub(F.max("business_date"), COMPARISON_DAYS)
    ).scalar()
    return (
        _sum_by_comparison_group(daily_units)
        .withColumns(trends)
        .select(
            *PROMOTION_RUN_COLUMNS,
            (
                (F.col("start_date") >= min_start_date)
                & (F.col("end_date") <= max_end_date)
            ).alias("complete"),
            (F.col("own_before_promoted") + F.col("own_after_promoted") == 0).alias(
                "undisturbed"
            ),
            F.col("own_run_units").alias("run_units"),
            *(
                units.value.alias(name)
                for name, units in {
                    "extra_units": uplift,
                    **cannibalized,
                    "net_units": net,
                }.items()
            ),
            F.sqrt(net.covariance(net)).alias("net_error"),
            *(value.alias(name) for name, value in shares.items()),
        )
        .withColumn(
            "conclusive", F.coalesce(F.greatest(*interval_widths) < 0.5, F.lit(False))
        )
    )


@dataclass(frozen=True)
class _Estimate:
    """An estimate in units. ``slopes`` holds its partial derivative with respect to each ``<group>_<period>`` sum."""

    value: Column
    slopes: dict[str, Column]

    def __neg__(self) -> _Estimate:
        return _Estimate(
            -self.value, {term: -slope for term, slope in self.slopes.items()}
        )

    def __sub__(self, other: _Estimate) -> _Estimate:
        slopes = {
            term: self.slopes.get(term, 0) - other.slopes.get(term, 0)
            for term in self.slopes | other.slopes
        }
        return _Estimate(self.value - other.value, slopes)

    def covariance(self, other: _Estimate) -> Column:
        """Return the covariance, assuming lines arrive independently so a total's variance is its sum of squares."""
        shared_terms = (term for term in self.slopes if term in other.slopes)
        return sum(
            self.slopes[term] * other.slopes[term] * F.col(f"{term}_squares")
            for term in shared_terms
        )


def _estimate_shortfall(group: str, period: str) -> _Estimate:
    """Estimate a group's baseline minus actual units for a period, where the baseline follows the control trend."""
    units_before = F.col(f"{group}_before_units")
    trend = F.col(f"{period}_trend")
    ratio_to_control = F.zeroifnull(safe_ratio(units_before, "other_before_units"))
    group_slopes = {f"{group}_before": trend, f"{group}_{period}": F.lit(-1.0)}
    control_slopes = {
        f"other_{period}": ratio_to_control,
        "other_before": -ratio_to_control * trend,
    }
    return _Estimate(
        units_before * trend - F.col(f"{group}_{period}_units"),
        group_slopes | control_slopes,
    )


def _ratio_with_interval(
    name: str, part: _Estimate, whole: _Estimate
) -> dict[str, Column]:
    """Return a ratio and its Fieller confidence interval, which is null unless ``whole`` is significantly positive."""

    def compute_coefficient(left: _Estimate, other: _Estimate) -> Column:
        return left.value * other.value - Z_95**2 * left.covariance(other)

    a = compute_coefficient(whole, whole)
    b = compute_coefficient(part, whole)
    c = compute_coefficient(part, part)
    sqrt_discriminant = F.sqrt(F.greatest(b**2 - a * c, F.lit(0.0)))
    is_bounded = (whole.value > 0) & (a > 0)
    return {
        name: safe_ratio(part.value, whole.value),
        f"{name}_low": F.when(is_bounded, (b - sqrt_discriminant) / a),
        f"{name}_high": F.when(is_bounded, (b + sqrt_discriminant) / a),
    }


def _aggregate_daily_item_units(lines: DataFrame) -> DataFrame:
    """Sum units by item, day and promotion, assigning each item its most frequent sub-category and brand."""
    daily_units = stage(
        lines.filter(all_not_null("business_date", "product_key"))
        .withColumn("brand", F.lower(F.btrim("brand", F.lit(" \t"))))
        .groupBy(*ITEM_HIERARCHY, "business_date", "promotion_key")
        .agg(
            F.sum("single_units").alias("units"),
            F.sum(
                F.col("single_units").cast("decimal(19,0)") * F.col("single_units")
            ).alias("squares"),
            F.count("promotion_key").alias("promoted"),
            F.count("*").alias("lines"),
        )
    )
    hierarchy_counts = daily_units.groupBy(*ITEM_HIERARCHY).agg(
        F.sum("lines").alias("lines")
    )
    canonical_hierarchy = first_row_per_group(
        hierarchy_counts, ["product_key"], [F.desc("lines"), *ITEM_HIERARCHY]
    ).select(*ITEM_HIERARCHY)
    return stage(
        join_lookup(
            daily_units.drop(*ITEM_HIERARCHY[:-1], "lines"),
            stage(canonical_hierarchy),
            ["product_key"],
            "inner",
        )
    )


def _sum_by_comparison_group(daily_units: DataFrame) -> DataFrame:
    """Return one row per promotion, with a ``<group>_<period>_<measure>`` column for each combination."""

    def aggregate_by_level(
        df: DataFrame, keys: list[str], *aggregates: Column
    ) -> DataFrame:
        level_names = (
            F.when(F.grouping(columns[-1]) == 0, name)
            for name, columns in AGGREGATION_LEVELS.items()
            if columns
        )
        grouped = df.groupingSets(
            [[*keys, *columns] for columns in AGGREGATION_LEVELS.values()],
            *keys,
            *ITEM_HIERARCHY,
        )
        return grouped.agg(
            F.coalesce(*level_names, F.lit("chain")).alias("circle"), *aggregates
        )

    def sum_group_measure(group: str, period: str, measure: str) -> Column:
        outer_level, inner_level = COMPARISON_GROUPS[group]
        signed_measure = f"CASE circle WHEN '{outer_level}' THEN {measure} WHEN '{inner_level}' THEN -{measure} ELSE 0 END"
        return F.expr(
            f"sum({signed_measure}) FILTER (WHERE span = '{period}') AS {group}_{period}_{measure}"
        )

    sums = (
        sum_or_zero(name, data_type=data_type).alias(name)
        for name, data_type in MEASURE_TYPES.items()
    )
    daily_totals = aggregate_by_level(daily_units, ["business_date"], *sums)
    promotion_levels = stage(
        aggregate_by_level(
            promotion_runs(daily_units, ITEM_HIERARCHY), PROMOTION_RUN_COLUMNS
        )
    )
    terms = join_prefix_sums(
        promotion_levels,
        comparison_periods(),
        daily_totals,
        ["circle", *ITEM_HIERARCHY],
        MEASURE_TYPES,
    )
    return terms.groupBy(*PROMOTION_RUN_COLUMNS).agg(
        *(
            sum_group_measure(*names)
            for names in product(COMPARISON_GROUPS, SPANS, MEASURE_TYPES)
        )
    )

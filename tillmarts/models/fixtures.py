"""Estimate the wine sales uplift of store fixtures and rank sites for new installations."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.amounts import MONEY_TYPE, sum_or_zero
from tillmarts.functions.lines import all_not_null
from tillmarts.operators.enrichment import FIXTURES, with_fixture_flags
from tillmarts.primitives.ranking import with_running_sums
from tillmarts.settings import WINE, Settings
from tillmarts.sources.reader import Source, read_lines, read_table
from tillmarts.sources.scratch import stage

# Z-score for a two-sided 95% confidence interval.
INTERVAL = 1.96


def fixture_uplift_estimate(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Estimate the incremental annual wine sales from each fixture that a wine-selling site lacks.

    Store size is a confounder: large stores have more fixtures and higher sales overall. The model
    therefore compares the ratio of wine sales to other sales within each country and size band,
    controlling for the other fixtures. ``uplift`` is the fixture's relative effect, with a 95% confidence
    interval from ``uplift_low`` to ``uplift_high``, and is null if the fixture does not vary among
    comparable sites. The estimate is causal only if fixture placement is independent of local wine
    demand. ``priority`` 1 marks the site with the largest expected gain for that fixture.
    """
    settings = settings or Settings()
    sites = _wine_sites(read_lines(spark, source), settings)
    sites = stage(with_fixture_flags(sites, read_table(spark, source, "site_fixtures")))
    effects = _fit_fixture_effects(sites)

    def uplift_at(z_score: float) -> Column:
        fixture_uplifts = (
            F.when(
                F.col("fixture") == fixture, math.expm1(effect + z_score * std_error)
            )
            for fixture, (effect, std_error) in effects.items()
        )
        return F.coalesce(*fixture_uplifts, F.lit(None).cast("double"))

    missing_fixtures = (
        sites.unpivot(["site_number", "wine_sales"], FIXTURES, "fixture", "equipped")
        .filter(~F.col("equipped"))
        .select("fixture", "site_number", "wine_sales")
        .withColumns(
            {
                "uplift": uplift_at(0),
                "uplift_low": uplift_at(-INTERVAL),
                "uplift_high": uplift_at(INTERVAL),
            }
        )
        .withColumn(
            "expected_extra_sales",
            (F.col("wine_sales") * F.col("uplift")).try_cast(MONEY_TYPE),
        )
    )
    ranked = with_running_sums(
        missing_fixtures,
        ["fixture"],
        [F.desc("expected_extra_sales"), "site_number"],
        priority=F.lit(1),
    )
    return ranked.drop("priority_total")


def _wine_sites(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return sites with both wine and non-wine sales this year, bucketed into ``size_band`` by log2 of non-wine sales."""
    is_wine = F.equal_null("unified_category", F.lit(WINE))
    return (
        lines.filter(
            all_not_null("site_number")
            & F.col("business_date").between(settings.cy_start, settings.cy_end)
        )
        .groupBy("site_number", "country", is_wine.alias("is_wine"))
        .agg(F.sum("sales_usd").alias("sales"), F.count("*").alias("lines"))
        .groupBy("site_number")
        .agg(
            F.max(F.struct("lines", "country")).country.alias("country"),
            sum_or_zero("sales", F.col("is_wine")).alias("wine_sales"),
            sum_or_zero("sales", ~F.col("is_wine")).alias("other_sales"),
        )
        .filter((F.col("wine_sales") > 0) & (F.col("other_sales") > 0))
        .withColumn("size_band", F.floor(F.log2("other_sales")))
        .withColumn("outcome", F.log("wine_sales") - F.log("other_sales"))
    )


def _fit_fixture_effects(sites: DataFrame) -> dict[str, tuple[float, float]]:
    """Regress ``outcome`` on the fixtures and return the OLS coefficient and standard error of each identifiable one.

    Spark sums the cross products within each country and size band; only the 5 x 5 total is solved on the driver.
    """
    variables = [F.col(name).cast("double") for name in [*FIXTURES, "outcome"]]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    band_stats = sites.groupBy("country", "size_band").agg(
        (F.count("*") - 1).alias("freedom"),
        *(
            F.regr_sxy(variables[i], variables[j]).alias(f"s{i}{j}")
            for i, j in index_pairs
        ),
    )
    ((dof, *sums),) = band_stats.select(
        *(sum_or_zero(name, data_type="double") for name in band_stats.columns[2:])
    ).collect()
    scatter_matrix = np.zeros((len(variables), len(variables)))
    for (i, j), value in zip(index_pairs, sums):
        scatter_matrix[i, j] = scatter_matrix[j, i] = value

    xtx = scatter_matrix[:-1, :-1]
    xty = scatter_matrix[:-1, -1]
    xtx_pinv = np.linalg.pinv(xtx, rcond=1e-9, hermitian=True)
    coefficients = xtx_pinv @ xty
    identifiability = np.diag(xtx_pinv @ xtx)
    dof -= round(identifiability.sum())
    if dof < 1:
        return {}
    residual_variance = max(scatter_matrix[-1, -1] - coefficients @ xty, 0.0) / dof
    return {
        fixture: (float(coefficients[i]), math.sqrt(residual_variance * xtx_pinv[i, i]))
        for i, fixture in enumerate(FIXTURES)
        if math.isclose(identifiability[i], 1, rel_tol=1e-6)
    }

"""Test models against holdout data, synthetic data with known effects, and edge cases."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_dataframes_equal, run_sql, values
from tests.rows import DAY, line, wine
from tillmarts.definitions import complete
from tillmarts.models.assortment import assortment_recommendations
from tillmarts.models.cannibalization import promotion_cannibalization
from tillmarts.models.demand import (
    price_elasticity,
    seasonal_index_fit,
    weekly_sales_forecast,
)
from tillmarts.models.fixtures import fixture_uplift_estimate
from tillmarts.models.labels import sub_category_imputation
from tillmarts.models.lapse import category_lapse_risk
from tillmarts.models.segments import site_segments
from tillmarts.sources.reader import read_lines

FORECAST_CUTOFF = date(2025, 5, 11)
QUARTER_CUTOFF = date(2025, 3, 9)


def read_tables_up_to_cutoff(spark, source, cutoff):
    return {
        "pos_lines": read_lines(spark, source)
        .where(F.col("business_date") <= cutoff)
        .repartition(3)
    }


def test_seasonal_index_is_not_biased_by_site_opening_in_low_season(spark, chain):
    factors = [1, 3, 1, 1, 2, 4]
    lines = [
        line(DAY + timedelta(weeks=week), sales_usd=10 * factor)
        for week, factor in enumerate(factors)
    ]
    lines += [
        line(DAY + timedelta(weeks=week), site_number=2, sales_usd=10 * factors[week])
        for week in range(2, 6)
    ]
    indexes = [
        index
        for _, index in values(
            seasonal_index_fit(spark, chain(lines)), "week_end_date", "seasonal_index"
        )
    ]
    assert indexes == pytest.approx([factor / 2 for factor in factors], rel=1e-4)


def test_elasticity_ignores_price_levels_between_items(spark, chain):
    lines = [
        line(product_key=level, single_units=n * n, sales_usd=level * n)
        for level in (1, 50)
        for n in (1, 2, 3)
    ]
    fitted = dict(
        values(
            price_elasticity(spark, chain([*lines, wine(), wine()])),
            "unified_category",
            "elasticity",
        )
    )
    assert fitted == {"Beer": pytest.approx(-2), "Wine": None}


ACTUALS_SQL = f"""
    WITH weeks AS (
        SELECT site_number, unified_category, business_date + (7 - isodow(business_date))::INT AS week_end_date,
               sum(sales_usd) AS sales
        FROM pos_lines
        WHERE site_number IS NOT NULL AND unified_category IS NOT NULL AND sales_usd IS NOT NULL
        GROUP BY ALL
    ), series AS (
        SELECT site_number, unified_category, DATE '{FORECAST_CUTOFF}' + unnest([7, 14, 21, 28]) AS week_end_date,
               sum(if(w.week_end_date = '{FORECAST_CUTOFF}', sales, 0))::DOUBLE AS last_week
        FROM weeks w
        WHERE DATE '{FORECAST_CUTOFF}' - w.week_end_date BETWEEN 0 AND 90
        GROUP BY site_number, unified_category
    )
    SELECT series.*, coalesce(sales, 0)::DECIMAL(22, 2) AS actual_sales
    FROM series LEFT JOIN weeks USING (site_number, unified_category, week_end_date)"""


def test_forecasts_beat_naive_and_zero_baselines(spark, data):
    forecasts = weekly_sales_forecast(spark, data / "sf0.1")
    ((error,),) = forecasts.select(
        F.sum(F.abs(F.col("actual_sales") - F.col("forecast_sales")))
    ).collect()
    baseline_sql = f"SELECT sum(abs(actual_sales - last_week)), sum(abs(actual_sales))::DOUBLE FROM ({ACTUALS_SQL})"
    assert error < 0.9 * min(
        run_sql(baseline_sql, data / "sf0.1").to_pylist()[0].values()
    )


def test_forecasts_cover_all_active_series_without_data_leakage(spark, messy):
    forecasts = weekly_sales_forecast(spark, messy)
    assert_matches_sql(
        forecasts.drop("forecast_sales"),
        f"SELECT * EXCLUDE (last_week) FROM ({ACTUALS_SQL})",
        messy,
    )
    assert all(
        0 <= forecast < math.inf for forecast in values(forecasts, "forecast_sales")
    )
    cutoff_forecasts = weekly_sales_forecast(
        spark, read_tables_up_to_cutoff(spark, messy, FORECAST_CUTOFF)
    )
    assert_dataframes_equal(
        cutoff_forecasts.drop("actual_sales"), forecasts.drop("actual_sales")
    )


def test_forecast_is_robust_to_single_outlier_week(spark, chain):
    lines = [
        line(FORECAST_CUTOFF - timedelta(weeks=lag), sales_usd=20 if lag else 2000)
        for lag in range(30)
    ]
    assert (
        values(weekly_sales_forecast(spark, chain(lines)), "forecast_sales") == [20] * 4
    )


def test_forecast_uses_all_weeks_since_site_opened(spark, chain):
    def make_lines(lags, **columns):
        return [
            line(FORECAST_CUTOFF - timedelta(weeks=lag), sales_usd=1000, **columns)
            for lag in lags
        ]

    new_site = make_lines(range(5))
    established_site = make_lines([0, 1, 2, 3, 4, 80], site_number=2)
    reactivated_site = make_lines([0, *range(30, 110)], site_number=3)
    forecasts = weekly_sales_forecast(
        spark, chain(new_site + established_site + reactivated_site), decay=0.99
    )
    assert set(values(forecasts, "site_number", "forecast_sales")) == {
        (1, 1000),
        (2, 0),
        (3, 1000),
    }


def min_clustering_cost(profiles, n_init=300):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(profiles, 4, replace=False)
        for _ in range(30):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    profiles[labels == segment].mean(axis=0)
                    for segment in np.unique(labels)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "messy"])
def test_segments_converge_with_cost_close_to_reference_kmeans(
    spark, data, messy, name
):
    source = messy if name == "messy" else data / name
    sales_sql = complete(
        """-- uses: age_restricted_lines
        SELECT site_number, unified_category, sum(sales_usd)::DOUBLE AS sales
        FROM age_restricted_lines WHERE site_number IS NOT NULL AND sales_usd > 0 GROUP BY ALL"""
    )
    sales = (
        run_sql(sales_sql, source)
        .to_pandas()
        .pivot_table("sales", "site_number", "unified_category", fill_value=0)
    )
    profiles = sales.div(sales.sum(axis=1), axis=0).to_numpy()

    result = site_segments(spark, source).orderBy("site_number").toPandas()
    assert list(result.site_number) == list(sales.index)
    assert list(result.total_sales.astype(float)) == pytest.approx(
        list(sales.sum(axis=1))
    )
    centroids = np.array(
        [profiles[result.segment == segment].mean(axis=0) for segment in range(4)]
    )
    assert list(result.distance) == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )
    assert (result.distance**2).sum() <= 1.2 * min_clustering_cost(profiles)


@pytest.mark.parametrize("mixes", [1, 2, 4])
def test_each_distinct_sales_mix_gets_its_own_segment(spark, chain, mixes):
    lines = []
    for site, (mix, size) in enumerate(
        product([1, 100_000, 100_001, 100_002][:mixes], [1, 3, 7])
    ):
        lines.append(line(site_number=site, sales_usd=f"{mix * size}e-2"))
        lines.append(wine(site_number=site, sales_usd=f"{110 * size}e-2"))
    result = values(site_segments(spark, chain(lines)), "site_number", "segment")
    assert (
        len({(site // 3, segment) for site, segment in result})
        == len({segment for _, segment in result})
        == mixes
    )


def sales_history(source):
    """Return each site's items sold up to the cutoff, its items sold afterwards, and all items active at the cutoff."""
    sql = f"""
        SELECT DISTINCT site_number, product_key, DATE '{QUARTER_CUTOFF}' - business_date AS age
        FROM pos_lines
        WHERE site_number IS NOT NULL AND product_key IS NOT NULL AND business_date IS NOT NULL AND single_units > 0"""
    sold_before = defaultdict(set)
    sold_after = defaultdict(set)
    active_items = set()
    for site, item, age_days in zip(*run_sql(sql, source).to_pydict().values()):
        (sold_before if age_days >= 0 else sold_after)[site].add(item)
        if 0 <= age_days <= 90:
            active_items.add(item)
    return sold_before, sold_after, active_items


def assert_valid_picks(rows, sold_before, sold_after, active_items):
    picks = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row.score, row.product_key)):
        assert row.sold_later == (
            row.product_key in sold_after[row.site_number]
        ) and math.isfinite(row.score)
        picks[row.site_number].append(row)
    assert picks.keys() <= sold_before.keys()
    for site, sold in sold_before.items():
        candidates = active_items - sold
        assert [row.pick for row in picks[site]] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_key for row in picks[site]} & candidates) == len(
            picks[site]
        )


def test_recommendations_beat_popularity_baseline(spark, data):
    sold_before, sold_after, active_items = sales_history(data / "sf0.1")
    rows = assortment_recommendations(spark, data / "sf0.1").collect()
    assert_valid_picks(rows, sold_before, sold_after, active_items)
    popular = sorted(
        active_items,
        key=lambda item: (-sum(item in sold for sold in sold_before.values()), item),
    )
    best_sellers = {
        site: [item for item in popular if item not in sold][:10]
        for site, sold in sold_before.items()
    }
    baseline = sum(
        len(sold_after[site] & set(items)) for site, items in best_sellers.items()
    )
    assert sum(row.sold_later for row in rows) > 1.5 * baseline


def test_recommendations_handle_sites_with_no_peers_or_few_candidates(spark, chain):
    lines = [line(QUARTER_CUTOFF, product_key=item) for item in range(14)]
    lines += [
        line(QUARTER_CUTOFF, site_number=2, product_key=50, unified_category=None)
    ]
    lines += [
        wine(QUARTER_CUTOFF - timedelta(91), site_number=3, product_key=60),
        line(DAY, site_number=4),
    ]
    source = chain(
        [
            *lines,
            line(DAY, product_key=50),
            line(site_number=None),
            line(QUARTER_CUTOFF, product_key=None),
        ]
    )
    assert_valid_picks(
        assortment_recommendations(spark, source).collect(), *sales_history(source)
    )


def test_recommendations_match_top_of_full_ranking_without_data_leakage(spark, data):
    picks = assortment_recommendations(spark, data / "sf0.01")
    training_tables = read_tables_up_to_cutoff(spark, data / "sf0.01", QUARTER_CUTOFF)
    full_ranking = assortment_recommendations(spark, training_tables, picks=1000)
    assert_dataframes_equal(
        full_ranking.where("pick <= 10").drop("sold_later"), picks.drop("sold_later")
    )


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_lapse_risk_meets_auc_and_calibration_thresholds(spark, data, name):
    risks = category_lapse_risk(spark, data / name).toPandas()
    pairwise_diffs = (
        risks.risk[risks.lapsed].to_numpy()[:, None]
        - risks.risk[~risks.lapsed].to_numpy()
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 > 0.75
    assert risks.risk.mean() == pytest.approx(risks.lapsed.mean(), abs=0.05)


def test_lapse_risk_covers_all_active_pairs_without_data_leakage(spark, messy):
    active_pairs_sql = complete(f"""-- uses: age_restricted_lines
        SELECT site_number, unified_category, NOT bool_or(age BETWEEN -91 AND -1) AS lapsed
        FROM (SELECT *, DATE '{QUARTER_CUTOFF}' - business_date AS age FROM age_restricted_lines)
        WHERE site_number IS NOT NULL AND single_units > 0
        GROUP BY ALL
        HAVING bool_or(age BETWEEN 0 AND 90)""")
    risks = category_lapse_risk(spark, messy)
    assert_matches_sql(risks.drop("risk"), active_pairs_sql, messy)
    cutoff_risks = category_lapse_risk(
        spark, read_tables_up_to_cutoff(spark, messy, QUARTER_CUTOFF)
    )
    assert_dataframes_equal(cutoff_risks.drop("lapsed"), risks.drop("lapsed"))


def test_lapse_risk_without_training_data_is_higher_for_infrequent_sales(spark, chain):
    lines = [
        wine(QUARTER_CUTOFF),
        line(QUARTER_CUTOFF),
        line(QUARTER_CUTOFF - timedelta(1)),
    ]
    risks = category_lapse_risk(spark, chain(lines))
    assert values(risks, "unified_category", "risk") == [("Beer", 0.25), ("Wine", 0.5)]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.1"])
def test_sub_category_imputation_meets_accuracy_threshold(spark, data, name):
    labelled = sub_category_imputation(spark, data / name).where(
        "known_sub_category IS NOT NULL"
    )
    is_correct = F.equal_null("known_sub_category", "predicted_sub_category")
    assert labelled.select(F.avg(is_correct.cast("int"))).first()[0] > 0.88


def test_sub_category_imputation_has_no_label_leakage(spark, chain):
    labels = {
        "DARK ALE": ["Craft"],
        "PALE ALE": ["Craft"],
        "ICE LAGER": ["Lager", "Import", None],
        "!": [None, None],
    }
    labels["FILLER " * 2000 + "ALE"] = [None]
    lines = [
        line(item_desc=desc, unified_sub_category=label)
        for desc, known in labels.items()
        for label in known
    ]
    for own_label in ("Alone", "Import", None):
        source = chain(
            [*lines, line(item_desc="ODD ALE", unified_sub_category=own_label)]
        )
        items = {
            row.item_desc: tuple(row)[2:]
            for row in sub_category_imputation(spark, source).collect()
        }
        assert items["ODD ALE"][-1] == items["FILLER " * 2000 + "ALE"][-1] == "Craft"
    assert (items["ICE LAGER"], items["!"]) == (
        ("Import", 1, "Craft"),
        (None, 2, "Craft"),
    )


def test_fixture_uplift_recovers_true_effect_when_confounded_by_store_size(
    spark, chain
):
    rng, lines, fixtures = random.Random(5), [], []
    for site in range(600):
        size = rng.choice([1, 8])
        shelf = rng.random() < (0.8 if size == 8 else 0.2)
        rack = shelf if rng.random() < 0.7 else not shelf
        wine_sales = (
            100 * size**1.5 * (1.3 if shelf else 1) * rng.lognormvariate(0, 0.1)
        )
        lines += [
            line(site_number=site, sales_usd=1500 * size),
            wine(site_number=site, sales_usd=round(wine_sales)),
        ]
        fixtures.append(
            (site, "y" if shelf else None, "Yes" if rack else "No", "No", "Yes", None)
        )
    result = (
        fixture_uplift_estimate(spark, chain(lines, site_fixtures=fixtures * 2))
        .orderBy("priority")
        .toPandas()
    )

    shelf, rack, cooler = (
        result[result.fixture == name]
        for name in ("wine_fixture", "pb_rack", "breezer_cooler")
    )
    assert 0.25 < shelf.uplift_low.iloc[0] < 0.3 < shelf.uplift_high.iloc[0] < 0.35
    assert -0.05 < rack.uplift_low.iloc[0] < 0 < rack.uplift_high.iloc[0] < 0.05
    assert (
        len(cooler) == 600
        and cooler.uplift.isna().all()
        and "standing_cooler" not in set(result.fixture)
    )
    assert set(shelf.site_number) == {
        site for site, has_shelf, *_ in fixtures if not has_shelf
    }
    assert shelf.expected_extra_sales.is_monotonic_decreasing


def test_cannibalization_recovers_true_effects_despite_seasonality(spark, chain):
    def make_daily_lines(offset):
        """Build one day's lines. Seasonality doubles units from the promotion start; other changes are its effects."""
        promoted, same_brand, competitor = (
            (10, 10, 50)
            if offset < 0
            else (50, 18, 90) if offset < 14 else (17, 20, 100)
        )
        day = DAY + timedelta(offset)
        return [
            line(
                day,
                product_key=1,
                single_units=promoted,
                promotion_key=7 if 0 <= offset < 14 else None,
            ),
            line(day, product_key=2, single_units=same_brand, brand="HOPS\t"),
            line(
                day,
                product_key=3,
                single_units=competitor,
                brand="Malt",
                unified_sub_category="Lager" if offset else None,
            ),
            wine(day, product_key=4, single_units=100 if offset < 0 else 200),
        ]

    source = chain(
        [row for offset in range(-28, 42) for row in make_daily_lines(offset)]
    )
    (result,) = promotion_cannibalization(spark, source).collect()
    assert result.complete
    assert (
        result.extra_units,
        result.from_rivals,
        result.from_own_brand,
    ) == pytest.approx((30 * 14, 10 * 14, 2 * 14))
    assert (result.from_later_weeks, result.net_units) == pytest.approx(
        (3 * 28, 12 * 14)
    )
    assert (result.rival_share, result.later_share) == pytest.approx((1 / 3, 1 / 5))


def test_cannibalization_confidence_intervals_have_nominal_coverage(spark, chain):
    rng = np.random.default_rng(0)
    lines = []
    num_promotions = 200
    # Mean line counts for the promoted item, a competitor and a control item before, during and after the promotion.
    mean_counts = {-1: (20, 40, 60), 0: (70, 5, 30), 27: (70, 5, 30), 28: (8, 40, 60)}
    for key, (offset, counts) in product(range(num_promotions), mean_counts.items()):
        day = date(1950, 1, 1) + timedelta(100 * key + offset)
        promoted = line(
            day, product_key=1, promotion_key=key if offset in (0, 27) else None
        )
        items = (
            promoted,
            line(day, product_key=2, brand="Malt"),
            wine(day, product_key=3),
        )
        lines += [
            item
            for item, count in zip(items, rng.poisson(counts))
            for _ in range(count)
        ]
    result = promotion_cannibalization(spark, chain(lines)).toPandas()
    assert len(result) == num_promotions and result.undisturbed.all()
    for name, true_share in [("rival_share", 30 / 120), ("later_share", 12 / 120)]:
        assert (
            0.91
            < (
                (result[f"{name}_low"] < true_share)
                & (true_share < result[f"{name}_high"])
            ).mean()
            < 0.99
        )


def test_confidence_interval_is_null_when_lift_is_not_significant(spark, chain):
    lines = [line(DAY - timedelta(5), promotion_key=1), line(DAY, promotion_key=2)]
    result = promotion_cannibalization(spark, chain(lines))
    assert (
        values(result, "rival_share_low", "conclusive", "undisturbed")
        == [(None, False, False)] * 2
    )


def test_effect_estimates_handle_messy_data(strained, messy):
    expected_sql = (
        "-- uses: promotion_lift\n"
        "SELECT promotion_key, start_date, end_date, product_count, run_units FROM promotion_lift"
    )
    promotions = (
        promotion_cannibalization(strained, messy)
        .where(F.col("net_error") >= 0)
        .where(~F.isnan("net_error"))
    )
    assert_matches_sql(
        promotions.select(*promotions.columns[:4], "run_units"),
        complete(expected_sql),
        messy,
    )
    assert (
        fixture_uplift_estimate(strained, messy)
        .where("wine_sales > 0 AND priority = 1")
        .count()
        == 4
    )

"""Predict the risk that a site stops selling a category."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.functions.lines import all_not_null
from tillmarts.models.training import training_set
from tillmarts.settings import RECENT_DAYS, YEAR_DAYS, Settings
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage

# Lookback windows for the features that count days with sales.
LOOKBACK_DAYS = {"month": 28, "quarter": RECENT_DAYS, "year": YEAR_DAYS}

FEATURES = ["idle_days", *LOOKBACK_DAYS, "site_idle_days", "site_month", "site_quarter"]


def category_lapse_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    lesson_dates: int = 7,
    lesson_gap: int = 42,
) -> DataFrame:
    """Score the risk of no further sales, as of 13 weeks ago, for each site and category active at that time.

    ``lapsed`` is the observed outcome. The risk comes from a logistic regression on sales recency and
    frequency at category and site level. It is trained only on earlier quarters, using ``lesson_dates``
    snapshots of all sites and categories taken ``lesson_gap`` days apart. The latest snapshot is
    just old enough for its labels to be known on the prediction date.
    """
    settings = settings or Settings()
    training_lags = [RECENT_DAYS + i * lesson_gap for i in range(lesson_dates)]
    examples = stage(
        _build_labelled_examples(
            read_lines(spark, source), settings, [0, *training_lags]
        )
    )
    risk = _fit_risk_model(examples.filter(F.col("lag") > 0))
    return examples.filter(F.col("lag") == 0).select(
        "site_number", "unified_category", "lapsed", risk.alias("risk")
    )


def _build_labelled_examples(
    lines: DataFrame, settings: Settings, lags: list[int]
) -> DataFrame:
    """Compute ``FEATURES`` and ``lapsed`` for each site and category active ``lag`` days before the prediction date."""
    prediction_date = settings.cy_end - timedelta(RECENT_DAYS)
    start_date = prediction_date - timedelta(max(lags) + YEAR_DAYS)
    sales = lines.filter(
        all_not_null("site_number")
        & (F.col("single_units") > 0)
        & F.col("unified_category").isin(*settings.categories)
        & F.col("business_date").between(start_date, settings.cy_end)
    )
    # One element per day with sales, so each array has fewer than 1,000 elements.
    histories = sales.groupBy("site_number", "unified_category").agg(
        F.collect_set(F.datediff(F.lit(prediction_date), "business_date")).alias("ages")
    )

    def filter_sale_days(min_age: int, max_age: int) -> Column:
        return F.filter(
            "ages", lambda age: (age - F.col("lag")).between(min_age, max_age)
        )

    examples = histories.withColumn("lag", F.explode(F.lit(lags))).select(
        "site_number",
        "unified_category",
        "lag",
        (F.size(filter_sale_days(-RECENT_DAYS, -1)) == 0).alias("lapsed"),
        (F.array_min(filter_sale_days(0, RECENT_DAYS - 1)) - F.col("lag")).alias(
            "idle_days"
        ),
        *(
            F.size(filter_sale_days(0, days - 1)).alias(period)
            for period, days in LOOKBACK_DAYS.items()
        ),
    )
    site_window = Window.partitionBy("site_number", "lag")
    site_features = {
        "site_idle_days": F.min("idle_days"),
        "site_month": F.sum("month"),
        "site_quarter": F.sum("quarter"),
    }
    return examples.filter(all_not_null("idle_days")).withColumns(
        {name: agg.over(site_window) for name, agg in site_features.items()}
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return the lapse probability as a column expression over ``FEATURES``."""
    ((row_count, lapse_count),) = examples.select(
        F.count("*"), F.count_if("lapsed")
    ).collect()
    if lapse_count in (0, row_count):
        # Training needs both classes. Fall back to the probability of no sales at last
        # quarter's sales rate, allowing for uncertainty in that rate.
        return F.pow(0.5, "quarter")

    log_features = [F.log1p(feature) for feature in FEATURES]
    feature_vector = array_to_vector(F.array(*log_features))
    labelled = examples.withColumns(
        {"features": feature_vector, "label": F.col("lapsed").cast("double")}
    )
    with training_set(
        labelled, row_count, "site_number", "unified_category", "lag"
    ) as train_df:
        model = LogisticRegression(regParam=0.003).fit(train_df)
    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *weights = (
        round(float(value), 6) for value in [model.intercept, *model.coefficients]
    )
    return 1 / (
        1
        + F.exp(
            -intercept
            - sum(weight * value for weight, value in zip(weights, log_features))
        )
    )

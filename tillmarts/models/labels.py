"""Impute sub-categories for unclassified items from their descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.amounts import sum_or_zero
from tillmarts.functions.lines import all_not_null
from tillmarts.primitives.lookups import join_lookup
from tillmarts.primitives.ranking import top_n_per_group
from tillmarts.settings import Settings
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage

TOKEN_KEYS = ["unified_category", "word"]


def sub_category_imputation(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Predict each item's sub-category from its description, so unclassified sales need not be dropped.

    Each token votes for the most common sub-category among the other items that contain it, and the
    vote with the highest confidence becomes the prediction. All counts are leave-one-out, so accuracy
    on labelled items estimates the accuracy on unlabelled ones.
    """
    settings = settings or Settings()
    items = stage(
        _aggregate_item_labels(read_lines(spark, source), settings).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    # Every item gets an empty token, which acts as a prior for the category's most common sub-category.
    tokens = F.array_distinct(
        F.array_append(F.split(F.lower("item_desc"), r"[^\p{L}\p{N}]+"), "")
    )
    label = F.col("known_sub_category").alias("label")
    item_tokens = items.select(
        "item", "unified_category", label, F.explode(tokens).alias("word")
    )

    # Leaving one item out can only promote the second-ranked label, so the top two per token are enough.
    label_counts = stage(
        item_tokens.filter(all_not_null("label")).groupBy(*TOKEN_KEYS, "label").count()
    )
    top_labels = top_n_per_group(
        label_counts, TOKEN_KEYS, [F.desc("count"), "label"], 2, "place"
    ).withColumnRenamed("label", "candidate")
    token_stats = top_labels.join(
        label_counts.groupBy(*TOKEN_KEYS).agg(F.sum("count").alias("labelled")),
        TOKEN_KEYS,
    )

    def leave_one_out(count_col: str, includes_item: Column) -> Column:
        return F.col(count_col) - includes_item.cast("int")

    support = leave_one_out("count", F.equal_null("label", "candidate"))
    confidence = support / (leave_one_out("labelled", all_not_null("label")) + 1)
    votes = join_lookup(item_tokens, token_stats, TOKEN_KEYS, "inner").filter(
        support > 0
    )
    best_candidate = F.min(F.struct(-confidence, "candidate")).candidate
    predictions = votes.groupBy("item").agg(
        best_candidate.alias("predicted_sub_category")
    )
    return items.join(predictions, "item", "left").drop("item")


def _aggregate_item_labels(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the most frequent sub-category and the unclassified line count per category and item description."""
    is_labelled = all_not_null("unified_sub_category")
    most_frequent = F.min(
        F.when(is_labelled, F.struct(-F.col("count"), "unified_sub_category"))
    ).unified_sub_category
    return (
        lines.filter(
            all_not_null("item_desc")
            & F.col("unified_category").isin(*settings.categories)
        )
        .groupBy("unified_category", "item_desc", "unified_sub_category")
        .count()
        .groupBy("unified_category", "item_desc")
        .agg(
            most_frequent.alias("known_sub_category"),
            sum_or_zero("count", ~is_labelled, "bigint").alias("unclassified_lines"),
        )
    )

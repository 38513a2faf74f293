"""Score document toxicity with a neural network trained on labelled documents; see ``text_classifier``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.llm.documents import deduplicate_by_id
from tillmarts.llm.tasks import map_values
from tillmarts.llm.text_classifier import TextClassifier, TrainingConfig
from tillmarts.sources.scratch import stage

THRESHOLD = 0.5


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 2000,
    sample_bytes: int = 8 * 1024 * 1024,
    training: TrainingConfig = TrainingConfig(),
) -> TextClassifier:
    """Train a classifier on the text in ``docs`` and the ``toxic`` column (0 or 1) of ``labels``, joined on ``doc_id``.

    Training uses a hash-based sample of distinct, untruncated texts, capped per class at ``sample_documents``
    documents and ``sample_bytes`` total bytes. Null labels and texts are dropped. A document with multiple labels
    is toxic if any of them is positive. Null and duplicate document ids are handled as in ``deduplicate_by_id``.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    doc_labels = labels.groupBy("doc_id").agg(
        F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    )
    labelled = stage(
        texts.select(
            "doc_id",
            F.xxhash64("text").alias("draw"),
            F.octet_length("text").alias("bytes"),
        )
        .filter(F.col("bytes").between(1, sample_bytes))
        .join(doc_labels.dropna(), "doc_id")
        .groupBy("toxic", "draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    class_counts = labelled.select(
        F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
    ).first()
    sample_window = Window.partitionBy("toxic").orderBy("draw")
    sampled_ids = (
        # Pre-filter to roughly the target sample size so the window partitions stay small for any input size.
        labelled.filter(
            F.pmod("draw", F.get(F.lit(list(class_counts)), "toxic")) < sample_documents
        )
        .withColumns(
            {
                "documents": F.row_number().over(sample_window),
                "bytes": F.sum("bytes").over(sample_window),
            }
        )
        .filter(
            (F.col("documents") <= sample_documents) & (F.col("bytes") <= sample_bytes)
        )
    )
    sample = texts.join(F.broadcast(sampled_ids), "doc_id").select(
        "draw", F.make_valid_utf8("text").alias("text"), "toxic"
    )
    sample = sample.toArrow().sort_by([("toxic", "ascending"), ("draw", "ascending")])
    targets = sample["toxic"].to_numpy()
    sample_weights = np.array(class_counts)[targets] / np.bincount(targets)[targets]
    return TextClassifier.fit(
        sample["text"].combine_chunks(), targets, training, sample_weights
    )


def score(text: Column | str, model: TextClassifier) -> Column:
    """Score the toxicity of the full text from 0 to 1, independently of other rows. Null and empty texts score 0."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_values(
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
        F.make_valid_utf8(text),
    )

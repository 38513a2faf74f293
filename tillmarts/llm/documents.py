"""Input preparation and join helpers for cross-document operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.llm.tasks import task_count
from tillmarts.primitives.lookups import join_lookup
from tillmarts.primitives.ranking import first_row_per_group
from tillmarts.sources.scratch import stage


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the row whose text sorts last.

    The duplicate check reads only the ids, so no text is shuffled if they are already unique.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return first_row_per_group(
        _wrap_in_struct(docs), ["doc_id"], [F.desc("doc.text"), F.to_json("doc")]
    ).select("doc.*")


def join_by_doc_id(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join a staged ``lookup`` on ``doc_id``, nesting each document in a ``doc`` struct to avoid name collisions."""
    return join_lookup(
        _wrap_in_struct(docs), lookup, ["doc_id"], how, spread_by=["doc_id"]
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ids are not in ``rejected``."""
    return join_by_doc_id(docs, stage(rejected.select("doc_id")), "left_anti").select(
        "doc.*"
    )


def bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """Return the number of buckets needed to average at most ``bucket_bytes`` of text, with at least one per task."""
    ((total_bytes,),) = docs.select(F.sum(F.octet_length("text"))).collect()
    return max(
        task_count(docs.sparkSession), math.ceil((total_bytes or 0) / bucket_bytes)
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))

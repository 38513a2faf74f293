"""Turn a raw corpus into training sequences: filter toxic documents, deduplicate, and pack the rest.

Each stage takes the Spark session, the output of the previous stage, and the source table directory.
All stages except the last preserve their input columns. Every stage drops rows with a null ``doc_id`` and
deduplicates by ``doc_id``, keeping the row whose text sorts last. Null and empty texts are treated as non-toxic
and as duplicates of each other, and are packed as just the end token. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.llm import (
    exact_dedup,
    jaccard,
    packing,
    queries,
    substring_dedup,
    toxicity,
)
from tillmarts.llm.documents import deduplicate_by_id, exclude_documents
from tillmarts.sources.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    docs = deduplicate_by_id(docs)
    return docs.filter(queries.build_toxicity_score(docs, sf_dir) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest ``doc_id``."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, exact_dedup.mark_duplicates(docs).filter(~F.col("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingle similarity and keep the smallest ``doc_id`` per cluster."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, jaccard.find_similarity_components(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words and update ``n_chars``. No document is dropped."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("doc.n_chars")),
        )
    return (
        substring_dedup.remove_repeated_substrings(nested_df)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token IDs and sequence position; see ``packing.assemble_sequences``."""
    return packing.pack(
        packing.split_into_pieces(deduplicate_by_id(docs), queries.END_ID)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

"""Jobs that run each operator on a directory of Parquet tables, reporting texts and token ids as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.llm import (
    bpe,
    exact_dedup,
    jaccard,
    line_dedup,
    packing,
    search,
    substring_dedup,
    token_files,
    toxicity,
    warc,
)
from tillmarts.llm.vocabulary import TOKEN_DTYPE
from tillmarts.sources.scratch import new_scratch_path

# End-of-document token id used in packed sequences and token files.
END_ID = 1


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_tripped = read_table(spark, source, "documents").select(
        "doc_id", bpe.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        (F.octet_length("coded.ids") / TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity. ``held_out`` flags the 20% split excluded from training."""
    docs = read_table(spark, source, "documents")
    scored = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        build_toxicity_score(docs, source).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def build_toxicity_score(docs: DataFrame, source: str) -> Column:
    """Train a model on the labelled ``docs`` outside the holdout set and return an expression that scores ``text``."""
    train_labels = read_table(docs.sparkSession, source, "labels").filter(
        ~_is_held_out()
    )
    return toxicity.score("text", toxicity.train(docs, train_labels))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read back the record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, source, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", search.quantize("embedding").alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document any runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_chunks(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep in each group."""
    return exact_dedup.mark_duplicates(read_table(spark, source, "documents"))


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 75% over 5-word shingles."""
    return jaccard.find_similarity_components(read_table(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in previously seen 20-word spans, and compute a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeated_substrings(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece with its sequence id and offset."""
    pieces = packing.split_into_pieces(read_table(spark, source, "documents"), END_ID)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's location and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, source, "documents"), output_dir, END_ID
    )
    return (
        token_files.read_documents(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )

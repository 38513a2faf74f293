"""Test exact deduplication with the extendible hash index against a dictionary-based reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tillmarts.llm.exact_dedup import (
    KEY_BITS,
    Bucket,
    Directory,
    HashIndex,
    mark_duplicates,
)


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id, digest = (
            min(set(ids) - {None}, default=None),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    return expected


def marks(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [prose(rng, 20) for _ in range(300)]
    return [
        (doc_id, rng.choice(texts) if doc_id % 3 else "hot")
        for doc_id in rng.sample(range(5000), 900)
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_groups_edge_case_rows_by_whitespace_normalized_text(request, rows, session):
    whitespace_variants = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        " a b",
        "\na  b",
        "a b ",
        "A b",
        "a b",
        "x " * 2**21,
        "x\n" * 2**21,
    ]
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, *whitespace_variants], -100),
        (None, "a b"),
        (None, "no id"),
        (None, "no id"),
        (-97, "one"),
    ]
    docs = with_conflicting_columns(
        documents(request.getfixturevalue(session), rows + edge_cases)
    )
    assert marks(mark_duplicates(docs)) == brute_force(rows + edge_cases)


@pytest.mark.parametrize("key_bits", [KEY_BITS, 5])
def test_adding_batches_splits_buckets_and_chains_collisions(
    spark, rows, tmp_path, key_bits
):
    index = HashIndex(str(tmp_path), bucket_bytes=4000, key_bits=key_bits)
    index.add(documents(spark, rows[:20]))
    initial_depth = index.directory().depth
    index.add(documents(spark, rows[20:]))
    assert marks(index.look_up(documents(spark, rows))) == brute_force(rows)

    directory = index.directory()
    assert initial_depth < directory.depth <= key_bits
    assert sum(2**-bucket.depth for bucket in directory.buckets) == 1
    entries = (
        index.entries(spark).withColumn("file", F.col("_metadata.file_name")).toPandas()
    )
    assert entries.text.is_unique and entries.key.is_unique == (key_bits == KEY_BITS)
    for bucket_number, file_name in zip(
        directory.bucket_numbers(entries.key.to_numpy()), entries.file
    ):
        assert directory.buckets[bucket_number].file.endswith(file_name)
    for _, bucket in entries.groupby("file"):
        assert bucket.text.map(len).sum() <= 4000 or bucket.key.nunique() == 1


def test_failed_batch_leaves_index_unchanged_and_small_batch_rewrites_one_bucket(
    spark, rows, tmp_path
):
    index = HashIndex(str(tmp_path))
    index.add(documents(spark, rows))
    buckets_before = index.directory().buckets
    with pytest.raises(Exception, match="lost executor"):
        index.add(
            documents(spark, rows).where(
                F.assert_true(F.col("doc_id") < 4000, "lost executor").isNull()
            )
        )
    assert index.directory().buckets == buckets_before
    index.add(documents(spark, [(-1, "hot")]))
    assert len(set(index.directory().buckets) - set(buckets_before)) == 1


def test_directory_doubles_for_deeper_bucket():
    directory = Directory(
        [Bucket(0, 1), Bucket(1, 1, "old"), Bucket(2, 2), Bucket(6, 3), Bucket(7, 3)]
    )
    bucket_numbers = directory.bucket_numbers(np.arange(8) << (KEY_BITS - 3))
    assert [
        directory.buckets[bucket_number].prefix for bucket_number in bucket_numbers
    ] == [0, 0, 0, 0, 2, 2, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(documents(spark, [])).collect() == []

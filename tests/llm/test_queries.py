"""Test the jobs on the sample tables against their SQL definitions or reference libraries."""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal, values
from tests.llm.corpus import collect_by_id, library, reference_token_ids
from tillmarts.definitions import build_definition_sql
from tillmarts.llm import queries


@pytest.fixture(scope="module")
def source(data):
    return str(data / "sf0.01")


def read_column_by_key(source, table, key_column, value_column):
    return dict(
        sorted(
            zip(
                *pq.read_table(
                    f"{source}/{table}.parquet", columns=[key_column, value_column]
                )
                .to_pydict()
                .values()
            )
        )
    )


@pytest.fixture(scope="module")
def ids(source):
    return {
        doc_id: reference_token_ids(text)
        for doc_id, text in read_column_by_key(
            source, "documents", "doc_id", "text"
        ).items()
    }


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "near_copies", "exact_copies", "repeated_passages"]
)
def test_job_matches_sql_definition(spark, source, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        expected = connection.sql(build_definition_sql(name)).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, source).toArrow(), expected)


def test_bpe_round_trip_matches_reference(spark, source, ids):
    def build_expected_row(token_ids):
        decoded = library().decode(token_ids, skip_special_tokens=False)
        return (
            len(token_ids),
            hashlib.sha256(pack_ids(token_ids)).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    actual = collect_by_id(
        queries.bpe_round_trip(spark, source),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: build_expected_row(token_ids) for doc_id, token_ids in ids.items()
    }


def test_token_file_round_trip_matches_reference(spark, source, ids):
    starts = accumulate((len(token_ids) + 1 for token_ids in ids.values()), initial=0)
    actual = collect_by_id(
        queries.token_file_round_trip(spark, source), "start", "n_tokens", "ids_crc32"
    )
    assert actual == {
        doc_id: (start, len(token_ids) + 1, zlib.crc32(pack_ids([*token_ids, 1])))
        for (doc_id, token_ids), start in zip(ids.items(), starts)
    }


def test_packing_preserves_tokens_and_minimizes_sequence_count(spark, source, ids):
    pieces_df = queries.packed_pieces(spark, source)
    assert values(pieces_df, "doc_id", "start", "ids_crc32") == [
        (doc_id, start, zlib.crc32(pack_ids([*token_ids, 1][start : start + 4096])))
        for doc_id, token_ids in ids.items()
        for start in range(0, len(token_ids) + 1, 4096)
    ]
    assert len(set(values(pieces_df, "sequence_id"))) == math.ceil(
        sum(values(pieces_df, "length")) / 4096
    )


def test_warc_round_trip_preserves_payloads(spark, source):
    payloads = {
        page_id: html.encode()
        for page_id, html in read_column_by_key(
            source, "pages", "page_id", "html"
        ).items()
    }
    assert values(
        queries.warc_round_trip(spark, source),
        "page_id",
        "payload_bytes",
        "payload_digest",
    ) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    ]


def test_toxicity_precision_and_recall_on_held_out_set(spark, data):
    scores = queries.toxicity_scores(spark, str(data / "sf0.1")).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    labeled = scores[scores.held_out].merge(
        pq.read_table(data / "sf0.1" / "labels.parquet").to_pandas()
    )
    true_positives = (labeled.predicted & labeled.toxic).sum()
    assert (
        true_positives > 0.9 * labeled.toxic.sum()
        and true_positives > 0.9 * labeled.predicted.sum()
    )

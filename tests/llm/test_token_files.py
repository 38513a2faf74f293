"""Tests that token files store all token IDs in order as standard Arrow streams with random access."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    unpack_ids,
    with_conflicting_columns,
)
from tillmarts.llm.token_files import (
    BATCH_SEQUENCES,
    TokenFile,
    read_documents,
    write_token_files,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(200)) for _ in range(80)),
        prose(rng, 20_000),
    ]
    edge_case_rows = [(None, "no id"), (600, "twice"), (600, "twice"), (600, "another")]
    return [*zip(rng.sample(range(-500, 500), len(texts)), texts), *edge_case_rows]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    write_token_files(
        with_conflicting_columns(documents(session, rows)),
        str(output_dir),
        1,
        7,
        file_tokens=2000,
    )
    return output_dir


def test_documents_round_trip_in_order_with_contiguous_offsets(spark, rows, folder):
    actual = sorted(
        read_documents(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *unpack_ids(row.ids)) for row in actual) == Counter(
        (doc_id, *reference_token_ids(text), 1) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]


def test_standard_arrow_reader_returns_same_ids_after_masking(spark, folder):
    paths = sorted(folder.glob("tokens-*.arrows"))
    ids = []
    assert any(path.stem.endswith("-00001") for path in paths)
    for path in paths:
        table = pa.ipc.open_stream(path).read_all()
        assert table.schema.types == [pa.list_(pa.uint16(), 7), pa.list_(pa.bool_(), 7)]
        values, masks = (
            list(chain.from_iterable(column.to_pylist())) for column in table.columns
        )
        assert all(masks[:-6])
        ids += [value for value, mask in zip(values, masks) if mask]
    ordered_rows = read_documents(spark, str(folder)).orderBy("start").collect()
    assert ids == unpack_ids(b"".join(row.ids for row in ordered_rows))


def test_supports_zero_copy_random_access(folder):
    path = max(folder.glob("tokens-*.arrows"), key=lambda path: path.stat().st_size)
    expected = pa.ipc.open_stream(path).read_all().to_pylist()
    token_file = TokenFile(str(path))
    assert len(token_file) == len(expected) > 2 * BATCH_SEQUENCES
    for index in (len(token_file) - 1, 0, BATCH_SEQUENCES, BATCH_SEQUENCES - 1):
        (ids, mask), (reread_ids, _) = token_file[index], token_file[index]
        assert {
            "input_ids": ids.tolist(),
            "attention_mask": mask.to_pylist(),
        } == expected[index]
        assert ids.ctypes.data == reread_ids.ctypes.data
    with pytest.raises(IndexError):
        token_file[len(token_file)]


def test_handles_id_above_uint16_and_exact_multiple_of_batch_size(spark, tmp_path):
    text = "a " * (2 * BATCH_SEQUENCES - 1)
    write_token_files(
        documents(spark, [(1, text)]), str(tmp_path), end_id=70_000, sequence_length=1
    )
    (row,) = read_documents(spark, str(tmp_path)).collect()
    assert unpack_ids(row.ids) == [*reference_token_ids(text), 70_000]
    assert [len(TokenFile(str(path))) for path in tmp_path.glob("tokens-*")] == [
        2 * BATCH_SEQUENCES
    ]


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 1)
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), 1)

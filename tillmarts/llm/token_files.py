"""Store token ids in Arrow stream files as fixed-length sequences for zero-copy reads during training.

A directory holds the token ids of all documents in ascending ``doc_id`` order, each document followed by an end id:

- ``tokens-*.arrows``: record batches of ``input_ids`` and ``attention_mask``, both fixed-size lists. Ids use 16
  bits if the vocabulary fits and 32 otherwise. Only a file's last sequence is padded; the mask is false for padding.
- ``documents-*.arrows``: the ``doc_id`` and ``n_tokens`` of each document in the matching token file.
- ``manifest``: a Parquet table listing the files, written last. A directory without it is incomplete.

All batches in a file except the last have the same byte size, so a sequence's offset can be computed directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmarts.llm import files
from tillmarts.llm.arrays import to_binary_array, counts_to_offsets, iter_row_slices
from tillmarts.llm.tasks import BLOCK_BYTES, Batches, blocks, map_batches, task_count
from tillmarts.llm.tokens import TOKENIZE_BATCH_BYTES, document_tokenizer
from tillmarts.llm.vocabulary import TOKEN_DTYPE, broadcast_tokenizer

BATCH_SEQUENCES = 256
DOCUMENTS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


class _EncodedBatch(NamedTuple):
    file_number: int
    documents: pa.RecordBatch
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    end_id: int,
    sequence_length: int = 2048,
    tokenizer: str | None = None,
    file_tokens: int = 256 * 1024 * 1024,
) -> None:
    """Tokenize documents into files of up to roughly ``file_tokens`` tokens in the empty, shared ``output_dir``.

    A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort first, and duplicate
    ids are ordered by a hash of their text. Columns other than ``doc_id`` and ``text`` are ignored.
    Writes are idempotent: a retried task rewrites the same files.
    """
    files.require_empty(output_dir)
    definition = broadcast_tokenizer(tokenizer)

    def encode(batches: Batches) -> Iterator[_EncodedBatch]:
        num_tokens = 0
        for block in blocks(batches, block_bytes=TOKENIZE_BATCH_BYTES):
            encoder = document_tokenizer(definition.value)
            ids, offsets = encoder.encode(block["text"], end_id)
            dtype = np.promote_types(
                np.uint16, np.min_scalar_type(max(encoder.largest_id, end_id))
            )
            documents = pa.record_batch(
                [block["doc_id"], np.diff(offsets)], DOCUMENTS_SCHEMA
            )
            yield _EncodedBatch(num_tokens // file_tokens, documents, ids.astype(dtype))
            num_tokens += len(ids)

    def write_partition(batches: Batches) -> Batches:
        for file_number, encoded_batches in groupby(
            encode(batches), lambda encoded: encoded.file_number
        ):
            name = f"{TaskContext.get().partitionId():07d}-{file_number:05d}"
            yield pa.record_batch(
                {
                    "name": [name],
                    "n_tokens": [
                        _write_file(output_dir, name, encoded_batches, sequence_length)
                    ],
                }
            )

    sort_cols = ["doc_id", F.xxhash64("text")]
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sorted_df = texts.repartitionByRange(
        task_count(docs.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    manifest = map_batches(sorted_df, write_partition, "name string, n_tokens long")
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("name")) - F.col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{output_dir}/manifest")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and packed ``ids``."""

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            token_file = TokenFile(f"{input_dir}/tokens-{entry['name']}.arrows")
            position = 0
            for documents in pa.ipc.open_stream(
                files.open_file(f"{input_dir}/documents-{entry['name']}.arrows")
            ):
                offsets = position + counts_to_offsets(documents["n_tokens"].to_numpy())
                for row_slice in iter_row_slices(offsets, BLOCK_BYTES):
                    bounds = offsets[row_slice.start : row_slice.stop + 1]
                    ids = to_binary_array(
                        token_file.span(bounds[0], bounds[-1]).astype(TOKEN_DTYPE),
                        bounds - bounds[0],
                    )
                    docs_with_start = documents[row_slice].add_column(
                        1, "start", pa.array(entry["start"] + bounds[:-1])
                    )
                    yield docs_with_start.append_column("ids", ids)
                position = offsets[-1]

    manifest = spark.read.parquet(f"{input_dir}/manifest").repartition(
        task_count(spark)
    )
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file. On a mounted file system, results are views of the memory-mapped file."""

    def __init__(self, path: str) -> None:
        self._file = files.open_file(path)
        self.schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self.sequence_length = self.schema.field("input_ids").type.list_size
        self._first_batch = self._file.tell()
        self._batch_rows = pa.ipc.read_record_batch(
            pa.ipc.read_message(self._file), self.schema
        ).num_rows
        self._batch_bytes = self._file.tell() - self._first_batch

    def __len__(self) -> int:
        # Exclude the 8-byte end-of-stream marker.
        last_batch_index = (
            self._file.size() - 8 - 1 - self._first_batch
        ) // self._batch_bytes
        return (
            last_batch_index * self._batch_rows + self._batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index, row = divmod(index, self._batch_rows)
        batch = self._batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def span(self, start: int, stop: int) -> np.ndarray:
        """Return a copy of the token ids in ``[start, stop)``, which may cross sequence boundaries."""
        batch_tokens = self._batch_rows * self.sequence_length
        chunks = [
            self._batch(batch_index)["input_ids"].values.to_numpy()[
                max(start - batch_index * batch_tokens, 0) : stop
                - batch_index * batch_tokens
            ]
            for batch_index in range(
                start // batch_tokens, (stop - 1) // batch_tokens + 1
            )
        ]
        return np.concatenate(chunks)

    def _batch(self, batch_index: int) -> pa.RecordBatch:
        self._file.seek(self._first_batch + batch_index * self._batch_bytes)
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self.schema)


def _write_file(
    output_dir: str,
    name: str,
    encoded_batches: Iterable[_EncodedBatch],
    sequence_length: int,
) -> int:
    """Write one token file and its documents file, and return the number of tokens."""
    token_counts = []
    with (
        files.create(f"{output_dir}/tokens-{name}.arrows") as token_file,
        files.create(f"{output_dir}/documents-{name}.arrows") as document_file,
        pa.ipc.new_stream(document_file, DOCUMENTS_SCHEMA) as document_writer,
    ):

        def write_documents_and_yield_ids() -> Iterator[np.ndarray]:
            for encoded in encoded_batches:
                document_writer.write_batch(encoded.documents)
                token_counts.append(len(encoded.ids))
                yield encoded.ids

        batches = (
            _to_sequence_batch(chunk, sequence_length)
            for chunk in _rechunk(
                write_documents_and_yield_ids(), BATCH_SEQUENCES * sequence_length
            )
        )
        first_batch = next(batches)
        with pa.ipc.new_stream(token_file, first_batch.schema) as token_writer:
            token_writer.write_batch(first_batch)
            for batch in batches:
                token_writer.write_batch(batch)
    return sum(token_counts)


def _rechunk(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup token ids into chunks of ``size``; the last may be shorter."""
    buffer = np.zeros(0, np.uint16)
    for chunk in chunks:
        buffer = np.concatenate([buffer, chunk])
        while len(buffer) > size:
            yield buffer[:size]
            buffer = buffer[size:]
    yield buffer


def _to_sequence_batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    flat_columns = {
        "input_ids": np.pad(ids, padding),
        "attention_mask": np.pad(np.ones(len(ids), bool), padding),
    }
    return pa.record_batch(
        {
            name: pa.FixedSizeListArray.from_arrays(values, length)
            for name, values in flat_columns.items()
        }
    )

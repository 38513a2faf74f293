"""Exact deduplication using an extendible hash index on shared storage.

Based on Fagin et al., "Extendible Hashing" (1979). A directory of 2**depth slots maps the leading bits of a text's
hash key to a bucket, stored as a Parquet file of distinct texts. New texts are shuffled to the task responsible for
their bucket's key range. That task resolves hash collisions by chaining and byte comparison, and splits any bucket
that overflows. The directory doubles when a bucket's local depth exceeds the global depth.

Files are immutable. Each ``add`` writes new files for the affected buckets and then commits a new directory version,
so a failed run leaves the index unchanged and task retries are idempotent.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillmarts.llm import files
from tillmarts.llm.tasks import (
    Batches,
    blocks,
    distribute_groups,
    groups,
    map_batches,
    map_values,
    task_count,
)
from tillmarts.llm.words import collapse_whitespace
from tillmarts.primitives.lookups import join_lookup
from tillmarts.sources.scratch import new_scratch_path, stage

KEY_BITS = 48
BUCKET_SCHEMA = pa.schema(
    {"prefix": pa.int64(), "depth": pa.int64(), "file": pa.string()}
)
ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.binary(),
        "sha256": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row. See ``HashIndex``."""
    index = HashIndex(new_scratch_path(docs.sparkSession, "hash-index"))
    index.add(docs)
    return index.look_up(docs)


class Entry(NamedTuple):
    """A distinct text, with the minimum id and row count of its duplicate group."""

    key: int
    text: bytes
    sha256: bytes
    keep_id: int | None
    group_size: int


class Bucket(NamedTuple):
    """A hash bucket for the keys whose leading ``depth`` bits equal ``prefix``. An empty bucket has no file."""

    prefix: int
    depth: int
    file: str | None = None

    def holds(self, key: int) -> bool:
        return key >> (KEY_BITS - self.depth) == self.prefix


class Directory:
    """Maps keys to buckets. A bucket whose local depth is less than the global depth spans several adjacent slots."""

    def __init__(self, buckets: Iterable[Bucket]) -> None:
        """Build the slot table. Where key ranges overlap, later buckets overwrite earlier ones."""
        all_buckets = list(buckets)
        slots = np.zeros(1, np.int32)
        self.depth = 0
        for bucket_idx, bucket in enumerate(all_buckets):
            while self.depth < bucket.depth:
                slots = np.repeat(slots, 2)
                self.depth = self.depth + 1
            shift = self.depth - bucket.depth
            slots[bucket.prefix << shift : (bucket.prefix + 1) << shift] = bucket_idx
        used_indices, self._slots = np.unique(slots, return_inverse=True)
        self.buckets = [all_buckets[bucket_idx] for bucket_idx in used_indices]

    def bucket_numbers(self, keys: np.ndarray) -> np.ndarray:
        return self._slots[keys >> (KEY_BITS - self.depth)]


@dataclass(frozen=True)
class HashIndex:
    """An index of the distinct texts added so far, stored in a shared ``folder``. Supports one writer at a time.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Each duplicate group keeps its smallest id, and every row counts toward ``group_size``. All rows tied for the
    smallest id are ``kept``; rows with a null id are kept only if every id in the group is null. Other columns
    are ignored.

    A bucket is split when it exceeds ``bucket_bytes``. Lowering ``key_bits`` lengthens the collision chains but
    does not change the result.
    """

    folder: str
    bucket_bytes: int = 32 * 1024 * 1024
    key_bits: int = KEY_BITS

    def add(self, docs: DataFrame) -> None:
        """Add documents to the index. Duplicates within an input block are combined map-side to limit skew."""
        spark = docs.sparkSession
        version = len(self._versions())
        directory = (
            self.directory()
            if version
            else _create_uniform_directory(task_count(spark))
        )
        directory_bc = spark.sparkContext.broadcast(directory)
        generation = uuid.uuid4().hex

        def assign_buckets(batches: Batches) -> Batches:
            for block in blocks(batches):
                entries = _entries_to_batch(
                    _merge_duplicate_entries(
                        sorted(self._entries(block), key=attrgetter("key"))
                    )
                )
                yield entries.append_column(
                    "bucket",
                    pa.array(
                        directory_bc.value.bucket_numbers(entries["key"].to_numpy())
                    ),
                )

        def upsert_entries(batches: Batches) -> Batches:
            for (bucket_idx,), bucket_batches in groups(batches, "bucket"):
                bucket = directory_bc.value.buckets[bucket_idx]
                entries = heapq.merge(
                    _iter_entries(bucket_batches),
                    self._stored(bucket),
                    key=attrgetter("key"),
                )
                written = [
                    self._write(*split, generation)
                    for split in self._fill(bucket, _merge_duplicate_entries(entries))
                ]
                yield pa.record_batch([*zip(*written)], BUCKET_SCHEMA)

        entries_df = map_batches(
            _texts(docs),
            assign_buckets,
            f"{from_arrow_schema(ENTRY_SCHEMA).toDDL()}, bucket long",
        )
        written_df = map_batches(
            distribute_groups(entries_df, "bucket", "key"),
            upsert_entries,
            from_arrow_schema(BUCKET_SCHEMA).toDDL(),
        )
        buckets = Directory(
            [*directory.buckets, *(Bucket(*row) for row in written_df.collect())]
        ).buckets
        with files.create(f"{self.folder}/directory/{version:09d}.parquet") as file:
            pq.write_table(
                pa.Table.from_pylist([bucket._asdict() for bucket in buckets]), file
            )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each row's duplicate group, joining on the SHA-256 of its text. Rows must already be indexed."""

        def hash_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    hashlib.sha256(text).digest()
                    for text in collapse_whitespace(texts).to_pylist()
                ],
                pa.binary(),
            )

        hashed_df = stage(
            _texts(docs).select(
                "doc_id", map_values(hash_texts, "binary", "text").alias("sha256")
            )
        )
        duplicates_df = (
            self.entries(docs.sparkSession)
            .where("group_size > 1")
            .select("sha256", "keep_id", "group_size")
        )
        keep_id = F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(
            F.col("keep_id")
        )
        return join_lookup(hashed_df, duplicates_df, ["sha256"]).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one row per distinct text, with the fields of ``Entry``."""
        paths = [
            f"{self.folder}/{bucket.file}"
            for bucket in self.directory().buckets
            if bucket.file
        ]
        return spark.read.schema(from_arrow_schema(ENTRY_SCHEMA)).parquet(*paths)

    def directory(self) -> Directory:
        with files.open_file(f"{self.folder}/directory/{self._versions()[-1]}") as file:
            return Directory(Bucket(**row) for row in pq.read_table(file).to_pylist())

    def _versions(self) -> list[str]:
        return files.list_folder(f"{self.folder}/directory")

    def _entries(self, block: pa.RecordBatch) -> Iterator[Entry]:
        for doc_id, text in zip(
            block["doc_id"].to_pylist(), collapse_whitespace(block["text"]).to_pylist()
        ):
            sha256 = hashlib.sha256(text).digest()
            key = (
                int.from_bytes(sha256)
                >> (256 - self.key_bits)
                << (KEY_BITS - self.key_bits)
            )
            yield Entry(key, text, sha256, doc_id, 1)

    def _stored(self, bucket: Bucket) -> Iterator[Entry]:
        if bucket.file:
            with files.open_file(f"{self.folder}/{bucket.file}") as file:
                yield from _iter_entries(pq.ParquetFile(file).iter_batches())

    def _fill(
        self, bucket: Bucket, entries: Iterable[Entry]
    ) -> Iterator[tuple[Bucket, list[Entry]]]:
        """Assign key-sorted entries to ``bucket``, splitting on overflow. Buffers one bucket in memory at a time."""
        stack, buffer, buffer_bytes = [bucket], [], 0
        for entry in entries:
            buffer.append(entry)
            buffer_bytes += _bytes_of(entry)
            while True:
                if not stack[-1].holds(entry.key):
                    completed_bucket = stack.pop()
                    count = sum(
                        completed_bucket.holds(buffered.key) for buffered in buffer
                    )
                    yield completed_bucket, buffer[:count]
                    buffer = buffer[count:]
                    buffer_bytes = sum(map(_bytes_of, buffer))
                elif buffer_bytes > self.bucket_bytes and buffer[0].key != entry.key:
                    prefix, depth, _ = stack.pop()
                    stack += [
                        Bucket(2 * prefix + 1, depth + 1),
                        Bucket(2 * prefix, depth + 1),
                    ]
                else:
                    break
        yield stack.pop(), buffer
        yield from ((empty_bucket, []) for empty_bucket in stack)

    def _write(self, bucket: Bucket, entries: list[Entry], generation: str) -> Bucket:
        if not entries:
            return bucket
        relative_path = f"buckets/{generation}/{bucket.depth}-{bucket.prefix}.parquet"
        with files.create(f"{self.folder}/{relative_path}") as file:
            table = pa.table(_entries_to_batch(entries))
            pq.write_table(
                table,
                file,
                compression="zstd",
                use_dictionary=False,
                write_statistics=["group_size"],
            )
        return bucket._replace(file=relative_path)


def _create_uniform_directory(num_tasks: int) -> Directory:
    """Create a directory with enough empty buckets to give every task a key range."""
    depth = (num_tasks - 1).bit_length()
    return Directory(Bucket(prefix, depth) for prefix in range(2**depth))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def _merge_duplicate_entries(entries: Iterable[Entry]) -> Iterator[Entry]:
    """Merge key-sorted entries with byte-identical text. Different texts with colliding keys remain separate."""
    for _, key_group in groupby(entries, attrgetter("key")):
        chain: list[Entry] = []
        for entry in key_group:
            for i, existing in enumerate(chain):
                if existing.text == entry.text:
                    ids = {existing.keep_id, entry.keep_id} - {None}
                    group_size = existing.group_size + entry.group_size
                    chain[i] = existing._replace(
                        keep_id=min(ids, default=None), group_size=group_size
                    )
                    break
            else:
                chain.append(entry)
        yield from chain


def _bytes_of(entry: Entry) -> int:
    """Estimate the in-memory size of an entry in bytes."""
    return len(entry.text) + 256


def _entries_to_batch(entries: Iterable[Entry]) -> pa.RecordBatch:
    return pa.record_batch([*zip(*entries)], ENTRY_SCHEMA)


def _iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for block in blocks(batches):
        yield from map(Entry, *(block[name].to_pylist() for name in Entry._fields))

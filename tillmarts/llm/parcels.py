"""Shuffle large numbers of small records as parcels: compressed batches, one per input block and bucket.

Using one Spark row per word costs several times as much space and time as the corpus itself. Parcels are
delta-encoded and compressed, so each record takes little more than its entropy given the previous record.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.llm.arrays import mix64, find_runs
from tillmarts.llm.tasks import Batches, blocks, distribute_groups, groups, map_batches

PARCEL_SCHEMA = "bucket long, parcel binary"

# Maximum number of parcels per block. A higher fan-out would leave only a few records in each parcel.
FAN_OUT = 16_384


class BucketRouter:
    """Hash-partitions records by key into ``num_buckets`` buckets. ``kind`` is a structured dtype of integer fields.

    With more than ``FAN_OUT`` buckets, the shuffle has two stages: records go first to a group of adjacent buckets,
    where parcels from many blocks are decoded and repacked, and then to their target bucket.
    """

    def __init__(self, kind: np.dtype, num_buckets: int) -> None:
        self._kind, self._buckets = kind, num_buckets
        self._group = 1 if num_buckets <= FAN_OUT else math.isqrt(num_buckets) + 1
        self._relayed = np.dtype([("member", "<u2"), *kind.descr])

    def send(self, keys: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        """Bucket one block of records by key and encode them as parcels. Runs on the executors."""
        bucket_ids = assign_buckets(keys, self._buckets)
        if self._group == 1:
            return pack(self._kind, bucket_ids, *fields)
        return pack(self._relayed, *np.divmod(bucket_ids, self._group), *fields)

    def deliver(
        self, parcels: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Shuffle the parcels produced by ``send`` and call ``func`` with each bucket's field arrays."""

        def process_buckets(batches: Batches) -> Batches:
            return (
                func(*unpack(self._kind, bucket_batches))
                for _, bucket_batches in groups(batches, "bucket")
            )

        if self._group > 1:
            salted_parcels = parcels.repartition(
                "bucket", F.pmod(F.xxhash64("parcel"), F.lit(self._group))
            )
            parcels = map_batches(
                salted_parcels.sortWithinPartitions("bucket"),
                self._relay,
                PARCEL_SCHEMA,
            )
        return map_batches(
            distribute_groups(parcels, "bucket"), process_buckets, schema
        )

    def _relay(self, batches: Batches) -> Batches:
        for (group_id,), group_batches in groups(batches, "bucket"):
            for block in blocks(group_batches, "parcel"):
                bucket_offsets, *fields = unpack(self._relayed, [block])
                yield pack(
                    self._kind,
                    group_id * self._group + bucket_offsets.astype(np.int64),
                    *fields,
                )


def assign_buckets(values: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash 64-bit values to uniformly distributed bucket ids."""
    return (mix64(values.view(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )


def pack(kind: np.dtype, bucket_ids: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Delta-encode and compress records with the integer fields of ``kind`` into one parcel per bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    starts, sizes = find_runs(bucket_ids[order])
    byte_planes = []
    for name, field in zip(kind.names, fields, strict=True):
        values = field.astype(kind[name], copy=False)[order]
        deltas = values - np.roll(values, 1)
        deltas[starts] = values[starts]
        byte_planes.extend(deltas.view(np.uint8).reshape(-1, deltas.itemsize).T)
    byte_planes, compress = (
        np.array(byte_planes),
        zstandard.ZstdCompressor(level=1).compress,
    )
    parcels = [
        compress(byte_planes[:, start : start + size].tobytes())
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def unpack(kind: np.dtype, batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """Decode all parcels in ``batches`` and return one array per field."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks_by_field = {name: [] for name in kind.names}
    for parcel in (
        parcel for batch in batches for parcel in batch["parcel"].to_pylist()
    ):
        byte_planes = np.frombuffer(decompress(parcel), np.uint8).reshape(
            kind.itemsize, -1
        )
        deltas = np.ascontiguousarray(byte_planes.T).view(kind).ravel()
        for name, chunks in chunks_by_field.items():
            chunks.append(np.cumsum(deltas[name], dtype=kind[name]))
    return [np.concatenate(chunks) for chunks in chunks_by_field.values()]

"""Pack documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006): if N(g) is the number of open
sequences with room for exactly g more tokens, each piece is placed to minimize the sum of N(g)**2. This keeps many
different gap sizes available, so later pieces can find an exact fit. Since all lengths are known up front, pieces
are placed in descending length order, and a new sequence is opened only when a piece fits in no existing one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.llm.arrays import to_binary_array, counts_to_offsets, concat_ranges
from tillmarts.llm.tasks import (
    Batches,
    distribute_groups,
    groups,
    map_batches,
    map_values,
)
from tillmarts.llm.tokens import TOKENIZE_BATCH_BYTES, document_tokenizer
from tillmarts.llm.vocabulary import TOKEN_DTYPE, broadcast_tokenizer
from tillmarts.primitives.lookups import join_lookup
from tillmarts.sources.scratch import stage

CAPACITY = 4096


def split_into_pieces(
    docs: DataFrame, end_id: int, capacity: int = CAPACITY, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the packed ``ids``; other columns are ignored.
    Null or empty text yields only ``end_id``. Every row is tokenized, including duplicates and rows with a null id.
    """
    tokenizer_broadcast = broadcast_tokenizer(tokenizer)

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = document_tokenizer(tokenizer_broadcast.value).encode(
            texts, end_id
        )
        piece_counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], piece_counts) + capacity * concat_ranges(
            0, piece_counts
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(piece_counts),
            to_binary_array(ids, np.append(starts, len(ids))),
        )

    pieces = map_values(
        tokenize_and_split,
        "array<binary>",
        F.make_valid_utf8("text"),
        block_bytes=TOKENIZE_BATCH_BYTES,
    )
    return (
        docs.select("doc_id", pieces.alias("pieces"))
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.octet_length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("length"),
            "ids",
        )
    )


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, overwriting those columns if present.

    A ``length`` outside 1 to ``capacity`` raises an error. Pieces are hash-partitioned on all columns into shards
    of about ``shard_pieces`` rows. Shards are packed independently, which wastes less than one sequence per shard
    when lengths vary. The same hash breaks ties between equal lengths, so the result does not depend on the input
    partitioning. Duplicate rows are preserved. Only the lengths are shuffled to the shards, not the payloads.
    """
    indexed_pieces = stage(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("*").alias("key"),
            F.struct("*").alias("piece"),
        )
    )
    num_shards = max(1, math.ceil(indexed_pieces.count() / shard_pieces))
    lengths = indexed_pieces.select(
        "row", "key", "piece.length", F.pmod("key", F.lit(num_shards)).alias("shard")
    )

    def pack_shards(batches: Batches) -> Batches:
        for (shard,), shard_batches in groups(batches, "shard"):
            packer = SumOfSquaresPacker(capacity)
            for batch in shard_batches:
                sequence_ids, offsets = np.array(
                    [packer.place(length) for length in batch["length"].to_pylist()]
                ).T
                yield pa.record_batch(
                    [batch["row"], sequence_ids * num_shards + shard, offsets],
                    ["row", "sequence", "offset"],
                )

    assignments = map_batches(
        distribute_groups(lengths, "shard", F.desc("length"), "key"),
        pack_shards,
        "row long, sequence long, offset long",
    )
    assigned_pieces = join_lookup(
        indexed_pieces, stage(assignments), ["row"], "inner", spread_by=["row"]
    )
    return assigned_pieces.select(
        "piece.*", F.col("sequence").alias("sequence_id"), "offset"
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and its pieces' ``doc_ids`` and ``offsets``, in order."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class SumOfSquaresPacker:
    """Packs a single shard, indexing its open sequences by remaining capacity (gap)."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._opened = 0
        self._counts = np.zeros(capacity + 1, np.int32)
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int | None) -> tuple[int, int]:
        """Place the next piece and return its sequence id and offset. Ties go to the smallest gap."""
        if not 1 <= (length or 0) <= self._capacity:
            raise ValueError(
                f"A piece of length {length} can't be packed into sequences of {self._capacity}"
            )
        gaps = length + np.flatnonzero(self._counts[length:] > 0)
        if len(gaps):
            # The sum of squares drops by 2 N(gap) - 1 and, unless the fit is exact, grows by 2 N(gap - length) + 1.
            cost_deltas = (
                2 * (self._counts[gaps - length] - self._counts[gaps])
                + 1
                + (gaps > length)
            )
            gap = int(gaps[cost_deltas.argmin()])
            self._counts[gap] -= 1
            sequence_id = self._by_gap[gap].pop()
        else:
            gap, sequence_id = self._capacity, self._opened
            self._opened += 1
        if gap > length:
            self._counts[gap - length] += 1
            self._by_gap[gap - length].append(sequence_id)
        return sequence_id, self._capacity - gap

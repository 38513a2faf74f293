"""Deduplicate repeated substrings across a corpus using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one task, so it is partitioned by variable-length prefixes, as in
Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011):

1. Most suffixes are unique within far fewer words than a window. A suffix whose first window has a unique fingerprint
   cannot be a duplicate and is filtered out. The remaining suffixes are the candidates (``suspects``).
2. Hot prefixes, those shared by too many candidates, are extended word by word until every subtree fits in memory.
3. Each subtree is built from the actual words. Under each internal node at window depth, the earliest leaf is the
   original and the others are duplicates. Consecutive duplicates are merged into maximal repeated passages.

Each input block is deduplicated locally first, so a passage that appears in every document does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmarts.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    run_start_mask,
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    find_runs,
)
from tillmarts.llm.documents import join_by_doc_id, bucket_count, deduplicate_by_id
from tillmarts.llm.parcels import (
    PARCEL_SCHEMA,
    BucketRouter,
    assign_buckets,
    pack,
    unpack,
)
from tillmarts.llm.suffix_tree import first_occurrences, assign_subtrees
from tillmarts.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    blocks,
    distribute_groups,
    groups,
    map_batches,
    map_values,
    stage_and_release,
    task_count,
)
from tillmarts.llm.words import Words

FINGERPRINT_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("doc_id", "<i8"), ("place", "<i4")]
)
POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("place", "<i4")])
SUFFIX_DTYPE = np.dtype([("doc_id", "<i8"), ("place", "<i4"), ("bytes", "<i4")])

# Sentinel fingerprint for a window that is already known to repeat.
KNOWN = 0

# Bytes of text per bucket. A single task sorts each bucket's fingerprints.
BUCKET_BYTES = 8 * 1024 * 1024

# Samples per subtree used to detect hot prefixes, and the cap on hot prefixes (a 32 MB broadcast).
PROBES = 32
MAX_HOT_PREFIXES = 2**22

DEDUP_RESULT_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 20, subtree_suffixes: int = 25_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower position in the same text. Words are compared
    bytewise, ignoring the ASCII whitespace between them. ``text`` is replaced, preserving formatting outside the
    removed spans. ``n_words``, ``n_removed`` and ``removed`` (maximal repeats as word index ranges) are added or
    replaced; other columns are unchanged. A null text stays null and has no words. Null and duplicate ids are handled
    as in ``deduplicate_by_id``. ``subtree_suffixes`` bounds task memory and does not affect the result.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    num_buckets = bucket_count(texts, BUCKET_BYTES)
    doc_router = BucketRouter(POSITION_DTYPE, num_buckets)
    suspects = _find_candidates(
        texts, window, BucketRouter(FINGERPRINT_DTYPE, num_buckets), doc_router
    )
    suspects = stage_and_release(_ranges_by_document(suspects, doc_router, "suspects"))
    passages = stage_and_release(_distinct_passages(texts, suspects, window))
    originals = _find_originals(passages, window, subtree_suffixes, doc_router)
    originals = _ranges_by_document(originals, doc_router, "originals")

    joined_df = join_by_doc_id(
        docs, stage_and_release(suspects.join(originals, "doc_id", "left"))
    )
    dedup_result = map_values(
        partial(_remove_duplicate_windows, window=window),
        DEDUP_RESULT_SCHEMA,
        "doc.text",
        "suspects",
        "originals",
    )
    doc = F.col("doc")
    for name in ("text", "n_words", "n_removed", "removed"):
        doc = doc.withField(name, F.col(f"cut.{name}"))
    return (
        joined_df.select("doc", dedup_result.alias("cut"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _find_candidates(
    texts: DataFrame,
    window: int,
    fingerprint_router: BucketRouter,
    doc_router: BucketRouter,
) -> DataFrame:
    """Return the packed positions of all repeated windows, plus a few false positives from fingerprint collisions."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for block in blocks(batches):
            words = Words(block["text"])
            text_indices, window_starts = words.windows(window)
            doc_ids = block["doc_id"].to_numpy()[text_indices]
            positions = window_starts - words.offsets[text_indices]
            hashes = words.phrase_hashes(window_starts, window)
            # Emit each fingerprint once per block. Repeats within the block are partitioned by document to avoid skew.
            is_first, is_duplicate = _first_and_duplicate_masks(hashes)
            yield fingerprint_router.send(
                hashes[is_first],
                hashes[is_first],
                doc_ids[is_first],
                positions[is_first],
            )
            doc_ids = doc_ids[is_duplicate]
            positions = positions[is_duplicate]
            yield fingerprint_router.send(
                doc_ids, np.full_like(positions, KNOWN), doc_ids, positions
            )

    def filter_candidates(
        fingerprints: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
    ) -> pa.RecordBatch:
        is_candidate = _first_and_duplicate_masks(fingerprints)[1] | (
            fingerprints == KNOWN
        )
        return doc_router.send(
            doc_ids[is_candidate], doc_ids[is_candidate], positions[is_candidate]
        )

    # Sort so that a retried task builds the same blocks and routes every position to the same bucket.
    packed_df = map_batches(
        texts.sortWithinPartitions("doc_id"), compute_fingerprints, PARCEL_SCHEMA
    )
    return fingerprint_router.deliver(packed_df, filter_candidates, PARCEL_SCHEMA)


def _first_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value, and all occurrences of duplicated values."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_first = np.ones(len(values), bool)
    is_duplicate = np.zeros(len(values), bool)
    is_first[order[~is_run_start]] = False
    is_duplicate[order[~(is_run_start & np.roll(is_run_start, -1))]] = True
    return is_first, is_duplicate


def _ranges_by_document(
    positions_df: DataFrame, doc_router: BucketRouter, output_col: str
) -> DataFrame:
    """Merge each document's consecutive positions into ranges, packed in ``output_col`` as 32-bit (start, end) pairs."""

    def build_ranges(doc_ids: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((positions, doc_ids))
        order = order[run_start_mask(doc_ids[order], positions[order])]
        doc_ids = doc_ids[order]
        positions = positions[order]
        starts, sizes = find_runs(doc_ids, positions - np.arange(len(positions)))
        doc_starts, counts = find_runs(doc_ids[starts])
        bounds = (
            np.column_stack([positions[starts], positions[starts] + sizes])
            .astype("<i4")
            .ravel()
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids[starts[doc_starts]],
                output_col: to_binary_array(bounds, 2 * counts_to_offsets(counts)),
            }
        )

    return doc_router.deliver(
        positions_df, build_ranges, f"doc_id long, {output_col} binary"
    )


def _unpack_word_ranges(
    packed: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each packed range's text index, and its start and end as indices into the block's ``words``."""
    data, offsets = get_binary_buffers(packed)
    text_indices = counts_to_row_indices(np.diff(offsets) // 8)
    return text_indices, *(
        data.view("<i4").reshape(-1, 2).T + words.offsets[text_indices]
    )


def _distinct_passages(texts: DataFrame, suspects: DataFrame, window: int) -> DataFrame:
    """Extract and deduplicate the text of each candidate range. Only the earliest copy can contain an original."""

    def extract_passages(batches: Batches) -> Batches:
        for block in blocks(batches):
            words = Words(block["text"])
            text_indices, starts, ends = _unpack_word_ranges(block["suspects"], words)
            passages = words.phrases(starts, ends - starts + window - 1)
            columns = [
                block["doc_id"].take(text_indices),
                starts - words.offsets[text_indices],
                ends - starts,
                passages,
            ]
            yield pa.record_batch(columns, ["doc_id", "place", "suffixes", "text"])

    joined_df = join_by_doc_id(texts, suspects, "inner").select(
        "doc_id", "doc.text", "suspects"
    )
    passages = map_batches(
        joined_df,
        extract_passages,
        "doc_id long, place long, suffixes long, text binary",
    )
    earliest = F.min(F.struct("doc_id", "place")).alias("earliest")
    return (
        passages.groupBy("suffixes", "text")
        .agg(earliest)
        .select("earliest.*", "suffixes", "text")
    )


def _find_originals(
    passages: DataFrame, window: int, subtree_suffixes: int, doc_router: BucketRouter
) -> DataFrame:
    """Return the packed positions of the earliest occurrence of each distinct candidate window."""
    spark = passages.sparkSession
    ((total_suffixes,),) = passages.select(F.zeroifnull(F.sum("suffixes"))).collect()
    num_buckets = max(task_count(spark), math.ceil(total_suffixes / subtree_suffixes))
    hot_prefixes = spark.sparkContext.broadcast(
        _find_hot_prefixes(passages, window, total_suffixes // num_buckets)
    )

    def partition_suffixes(batches: Batches) -> Batches:
        compress = zstandard.ZstdCompressor(level=1).compress
        # Materializing one window per suffix expands a block by a factor of the window size.
        for block in blocks(batches, block_bytes=8 * BLOCK_BYTES // max(window, 8)):
            words, suffixes, doc_ids, positions = _extract_suffixes(block, window)
            first_indices = np.flatnonzero(first_occurrences(words, suffixes, window))
            bucket_ids = assign_buckets(
                assign_subtrees(
                    words, suffixes[first_indices], hot_prefixes.value, window
                ),
                num_buckets,
            )
            order = np.argsort(bucket_ids, kind="stable")
            first_indices, bucket_ids = first_indices[order], bucket_ids[order]
            data, offsets = get_binary_buffers(
                words.phrases(suffixes[first_indices], window)
            )
            texts = pa.array(
                [
                    compress(part)
                    for part in np.split(data, offsets[find_runs(bucket_ids)[0][1:]])
                ]
            )
            yield pack(
                SUFFIX_DTYPE,
                bucket_ids,
                doc_ids[first_indices],
                positions[first_indices],
                np.diff(offsets),
            ).append_column("text", texts)

    def deduplicate_buckets(batches: Batches) -> Batches:
        for _, bucket_batches in groups(batches, "bucket"):
            doc_ids, positions, _ = _earliest_leaves(
                bucket_batches, window, 4 * subtree_suffixes
            )
            yield doc_router.send(doc_ids, doc_ids, positions)

    packed_df = map_batches(
        passages.sortWithinPartitions("doc_id", "place"),
        partition_suffixes,
        f"{PARCEL_SCHEMA}, text binary",
    )
    return map_batches(
        distribute_groups(packed_df, "bucket"), deduplicate_buckets, PARCEL_SCHEMA
    )


def _extract_suffixes(
    passages: pa.RecordBatch, window: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the passages' words, and each candidate's start index, document id and position in that document."""
    words = Words(passages["text"])
    text_indices, suffixes = words.windows(window)
    positions = (
        passages["place"].to_numpy()[text_indices]
        + suffixes
        - words.offsets[text_indices]
    )
    return words, suffixes, passages["doc_id"].to_numpy()[text_indices], positions


def _find_hot_prefixes(passages: DataFrame, window: int, capacity: int) -> np.ndarray:
    """Return the sorted hashes of prefixes shared by more than roughly ``capacity`` candidates.

    Like range partition bounds, they are estimated from a sample because they only affect how work is distributed.
    """

    def sample_prefixes(batches: Batches) -> Batches:
        for block in blocks(batches):
            words, suffixes, doc_ids, positions = _extract_suffixes(block, window)
            position_hashes = mix64(
                mix64(doc_ids.view(np.uint64)) + positions.view(np.uint64)
            )
            sampled_suffixes = suffixes[
                position_hashes % max(1, capacity // PROBES) == 0
            ]
            prefixes = words.phrase_hashes(
                sampled_suffixes[:, None], np.arange(1, window)
            )
            yield pa.record_batch({"prefix": prefixes.ravel().view(np.int64)})

    prefix_counts = (
        map_batches(passages, sample_prefixes, "prefix long").groupBy("prefix").count()
    )
    hot_prefixes = (
        prefix_counts.filter(F.col("count") > min(PROBES, capacity))
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_PREFIXES)
    )
    return np.sort(
        hot_prefixes.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
    )


class _Leaves(NamedTuple):
    doc_ids: np.ndarray
    places: np.ndarray
    texts: pa.Array


def _earliest_leaves(
    batches: Iterable[pa.RecordBatch], window: int, buffer_limit: int
) -> _Leaves:
    """Return each window's earliest occurrence in a bucket, compacting once new suffixes exceed ``buffer_limit``."""

    def deduplicate(chunks: list[_Leaves]) -> _Leaves:
        doc_ids, positions, texts = zip(*chunks)
        doc_ids = np.concatenate(doc_ids)
        positions = np.concatenate(positions)
        texts = pa.concat_arrays(texts)
        order = np.lexsort((positions, doc_ids))
        first_indices = order[first_occurrences(Words(texts), order * window, window)]
        return _Leaves(
            doc_ids[first_indices], positions[first_indices], texts.take(first_indices)
        )

    buffer = []
    num_pending = 0
    decompress = zstandard.ZstdDecompressor().decompress
    for block in blocks(batches):
        if num_pending > buffer_limit:
            buffer, num_pending = [deduplicate(buffer)], 0
        doc_ids, positions, sizes = unpack(SUFFIX_DTYPE, [block])
        data = np.frombuffer(
            b"".join(map(decompress, block["text"].to_pylist())), np.uint8
        )
        buffer.append(
            _Leaves(doc_ids, positions, to_binary_array(data, counts_to_offsets(sizes)))
        )
        num_pending += len(sizes)
    return deduplicate(buffer)


def _remove_duplicate_windows(
    texts: pa.Array, suspects: pa.Array, originals: pa.Array, window: int
) -> pa.Array:
    """Remove the windows that are in ``suspects`` but not in ``originals``."""
    words = Words(texts)
    num_words = len(words.starts)
    is_candidate, is_original = (
        _ranges_to_mask(*_unpack_word_ranges(packed, words)[1:], num_words)
        for packed in (suspects, originals)
    )
    duplicate_starts = np.flatnonzero(is_candidate & ~is_original)
    text_indices = np.searchsorted(words.offsets, duplicate_starts, "right") - 1
    is_span_start = run_start_mask(text_indices) | (
        np.diff(duplicate_starts, prepend=0) > window
    )
    starts = duplicate_starts[is_span_start]
    ends = duplicate_starts[np.roll(is_span_start, -1)] + window
    text_indices = text_indices[is_span_start]

    # Each removed span includes the whitespace after its last word.
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(next_word_starts, words.text_offsets[text_indices + 1])
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    offsets = (
        words.text_offsets - counts_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    deduplicated_texts = to_binary_array(
        words.data[~_ranges_to_mask(byte_starts, byte_ends, len(words.data))], offsets
    ).view(pa.string())
    removed = pa.StructArray.from_arrays(
        [starts - words.offsets[text_indices], ends - words.offsets[text_indices]],
        ["start", "end"],
    )
    columns = {
        "text": deduplicated_texts.take(
            pa.array(np.arange(len(texts)), mask=np.asarray(texts.is_null()))
        ),
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        "removed": pa.ListArray.from_arrays(span_offsets, removed),
    }
    return pa.record_batch(columns).to_struct_array()


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is true inside the given ranges, which must be sorted and non-overlapping."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

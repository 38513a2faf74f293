"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

A corpus is too large for a single tree, so documents are first assigned to overlapping blocks such that every
similar pair shares a block:

1. The most frequent shingles are counted and broadcast, so that each set can emit a prefix of its rarest shingles.
2. Each shingle that occurs in at least two prefixes maps to a block, keyed by the smallest id of the documents that
   contain it. Similar texts therefore share a few blocks rather than one per shingle. Frequent shingles get their
   block id from the broadcast and are never shuffled.
3. Blocks are split into tiles that fit in memory, and pairs of tiles are joined by a dual traversal of their
   signature trees. Each document pair is assigned to the first block it shares. Tasks emit no pairs, only each
   document's link count and the root of its local connected component.
4. Most blocks fit in one tile. A larger block is first joined with just one of its tiles, which connects nearly all
   of a near-duplicate cluster. Unless links are counted, only the members left unconnected are then compared with
   all the others.

Documents with identical shingle sets are deduplicated to one representative for the last two steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmarts.llm.arrays import lookup_sorted, find_runs
from tillmarts.llm.documents import join_by_doc_id, bucket_count, deduplicate_by_id
from tillmarts.llm.parcels import PARCEL_SCHEMA, BucketRouter
from tillmarts.llm.shingles import Similarity
from tillmarts.llm.signature_tree import (
    Signatures,
    build_signature_tree,
    find_similar_pairs,
)
from tillmarts.llm.tasks import Batches, blocks, groups, map_batches, map_to_tables
from tillmarts.primitives.components import with_component
from tillmarts.primitives.lookups import join_lookup
from tillmarts.sources.scratch import stage

PREFIX_ENTRY_DTYPE = np.dtype([("shingle", "<u4"), ("doc_id", "<i8")])
BLOCK_ASSIGNMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("block", "<i8")])

# Bytes of input text per shuffle bucket. A single task sorts each bucket's prefixes.
BUCKET_BYTES = 24 * 1024 * 1024

# Per-set overhead, in shingles, added when sizing tiles. Bounds the number of small sets in a tile.
SET_WEIGHT = 200


def find_similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = False,
    tile_shingles: int = 300_000,
    frequent_limit: int = 2**19,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    Two documents are linked if they are similar. ``count_links`` adds ``n_links``, each document's degree. This
    requires comparing all distinct texts in a component, rather than just enough of them to connect it.

    Texts that are null or contain no words have no links. Null and duplicate ids are handled as in
    ``deduplicate_by_id``, and other columns are ignored. Shingles are compared by 64-bit hashes. ``tile_shingles``
    bounds task memory and ``frequent_limit`` bounds the broadcast size; neither changes the result.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    num_buckets = bucket_count(docs, BUCKET_BYTES)
    sets_df, prefixes_df, assignments_df = _emit_prefixes(
        docs,
        similarity,
        _find_frequent_shingles(docs, similarity, frequent_limit),
        num_buckets,
    )
    distinct_sets_df = stage(
        sets_df.filter("size > 0")
        .groupBy("digest", "size", "spare")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    members = _assign_block_members(
        distinct_sets_df,
        _count_shared_shingles(prefixes_df, assignments_df, num_buckets),
        tile_shingles,
    )
    links_df = _find_links(
        members, partial(_join_blocks, docs, similarity=similarity), count_links
    )

    duplicate_sets_df = distinct_sets_df.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("original"), "copies"
    )
    result_df = join_lookup(sets_df, duplicate_sets_df, ["digest"]).withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    result_df = with_component(
        result_df, "original", links_df.select("doc_id", "root"), "component_id"
    )
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id"]
    if count_links:
        link_counts_df = stage(
            links_df.groupBy(F.col("doc_id").alias("original")).agg(
                F.sum("links").alias("links")
            )
        )
        result_df = join_lookup(result_df, link_counts_df, ["original"])
        columns.append(
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links")
        )
    return result_df.select(columns)


@dataclass(frozen=True)
class _FrequentShingles:
    """A sorted lookup table of frequent shingles, with the log2 count and block id of each."""

    shingles: np.ndarray
    levels: np.ndarray
    blocks: np.ndarray

    def split_prefix(
        self, shingles: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split a set's ``size`` rarest shingles into the infrequent shingles and the frequent ones' block ids."""
        is_frequent, indices = lookup_sorted(self.shingles, shingles)
        rare_shingles = shingles[~is_frequent][:size]
        rarest_first = indices[np.argsort(self.levels[indices], kind="stable")]
        return rare_shingles, self.blocks[rarest_first[: size - len(rare_shingles)]]


def _find_frequent_shingles(
    docs: DataFrame, similarity: Similarity, limit: int
) -> _FrequentShingles:
    """Return up to ``limit`` top shingles by document frequency. Singletons within an input block are not counted."""

    def count_shingles(batches: Batches) -> Batches:
        for batch in blocks(batches):
            shingles, doc_ids = _flatten_with_doc_ids(
                similarity.sets(batch["text"]), batch["doc_id"].to_numpy()
            )
            order = np.argsort(shingles)
            starts, counts = find_runs(shingles[order])
            min_doc_ids = np.minimum.reduceat(doc_ids[order], starts)
            columns = {
                "shingle": shingles[order[starts]].view(np.int64),
                "documents": counts,
                "block": min_doc_ids,
            }
            yield pa.record_batch(columns).filter(counts > 1)

    frequencies_df = stage(
        map_batches(docs, count_shingles, "shingle long, documents long, block long")
        .groupBy("shingle")
        .agg(
            F.log2(F.sum("documents")).cast("byte").alias("level"),
            F.min("block").alias("block"),
        )
    )
    level_counts = sorted(
        frequencies_df.groupBy("level").count().collect(), reverse=True
    )
    levels = [
        row.level
        for row, total in zip(
            level_counts, accumulate(row["count"] for row in level_counts)
        )
        if total <= limit
    ]
    shingles, *other_columns = (
        column.to_numpy()
        for column in frequencies_df.filter(F.col("level").isin(levels))
        .toArrow()
        .columns
    )
    order = np.argsort(shingles.view(np.uint64))
    return _FrequentShingles(
        shingles.view(np.uint64)[order], *(column[order] for column in other_columns)
    )


def _emit_prefixes(
    docs: DataFrame,
    similarity: Similarity,
    frequent: _FrequentShingles,
    num_buckets: int,
) -> list[DataFrame]:
    """Return per-set metadata, bucketed rare prefix shingles, and bucketed block assignments for the frequent ones."""
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent)

    def extract_prefixes(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        sets = similarity.sets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        sizes = np.array([len(shingles) for shingles in sets])
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        rare_shingles, frequent_blocks = zip(
            *map(frequent_bc.value.split_prefix, sets, similarity.prefix_size(sizes))
        )
        shingles, shingle_doc_ids = _flatten_with_doc_ids(rare_shingles, doc_ids)
        block_ids, member_ids = _flatten_with_doc_ids(frequent_blocks, doc_ids)
        return [
            pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "size": sizes,
                    "spare": similarity.spare(sizes),
                    "digest": digests,
                }
            ),
            BucketRouter(PREFIX_ENTRY_DTYPE, num_buckets).send(
                shingles, shingles, shingle_doc_ids
            ),
            BucketRouter(BLOCK_ASSIGNMENT_DTYPE, num_buckets).send(
                member_ids, member_ids, block_ids
            ),
        ]

    return map_to_tables(
        docs,
        extract_prefixes,
        "doc_id long, size long, spare long, digest binary",
        PARCEL_SCHEMA,
        PARCEL_SCHEMA,
    )


def _count_shared_shingles(
    prefixes_df: DataFrame, assignments_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Count the ``shingles`` in each document's prefix that map to each block.

    Prefix entries store only 32 bits of the shingle hash. A collision adds a document to a block, so it cannot
    cause a missed pair.
    """
    doc_router = BucketRouter(BLOCK_ASSIGNMENT_DTYPE, num_buckets)

    def assign_blocks(shingles: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(shingles)
        starts, counts = find_runs(shingles[order])
        is_shared = np.repeat(counts > 1, counts)
        block_ids = np.repeat(np.minimum.reduceat(doc_ids[order], starts), counts)[
            is_shared
        ]
        member_ids = doc_ids[order][is_shared]
        order = np.argsort(member_ids)
        return doc_router.send(member_ids[order], member_ids[order], block_ids[order])

    def count_assignments(doc_ids: np.ndarray, block_ids: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((block_ids, doc_ids))
        starts, counts = find_runs(doc_ids[order], block_ids[order])
        return pa.record_batch(
            {
                "doc_id": doc_ids[order[starts]],
                "block": block_ids[order[starts]],
                "shingles": counts,
            }
        )

    matched_df = BucketRouter(PREFIX_ENTRY_DTYPE, num_buckets).deliver(
        prefixes_df, assign_blocks, PARCEL_SCHEMA
    )
    return doc_router.deliver(
        matched_df.union(assignments_df),
        count_assignments,
        "doc_id long, block long, shingles long",
    )


def _assign_block_members(
    distinct_sets_df: DataFrame, shared_counts_df: DataFrame, tile_shingles: int
) -> DataFrame:
    """Return one row per set and candidate ``block``, with the set's ``weight`` and the block's number of ``tiles``."""
    by_shingle_count = Window.partitionBy("doc_id").orderBy("shingles", "block")
    weight = F.least((F.col("size") + SET_WEIGHT) / tile_shingles, F.lit(1))
    members = stage(
        shared_counts_df.join(distinct_sets_df, "doc_id")
        .withColumn("given_up", F.sum("shingles").over(by_shingle_count))
        .filter(F.col("given_up") > F.col("spare"))
        .withColumn(
            "all_blocks", F.collect_list("block").over(Window.partitionBy("doc_id"))
        )
        .withColumn(
            "earlier_blocks",
            F.filter("all_blocks", lambda block: block < F.col("block")),
        )
        .select("doc_id", "block", "earlier_blocks", "copies", weight.alias("weight"))
    )
    block_sizes_df = members.groupBy("block").agg(
        F.count("*").alias("members"), F.ceil(F.sum("weight")).alias("tiles")
    )
    return join_lookup(
        members,
        stage(block_sizes_df.filter("members > 1").drop("members")),
        ["block"],
        "inner",
    )


def _find_links(
    members: DataFrame, join_fn: Callable[[DataFrame], DataFrame], count_links: bool
) -> DataFrame:
    """Join each block with its first tile, then join the remaining unresolved members with all remaining members."""
    members = members.withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
    links_df = join_fn(members.withColumn("open_tiles", F.lit(1)))
    remaining_df = members.filter("tile > 0").drop("tile", "tiles")
    if remaining_df.isEmpty():
        return links_df
    if count_links:
        remaining_df = remaining_df.withColumn("is_open", F.lit(True))
    else:
        remaining_df = stage(
            with_component(
                remaining_df, "doc_id", links_df.select("doc_id", "root"), "component"
            )
        )
        component_sizes_df = remaining_df.groupBy("block", "component").count()
        largest_df = stage(
            component_sizes_df.groupBy("block").agg(
                F.max_by("component", "count").alias("largest")
            )
        )
        remaining_df = join_lookup(remaining_df, largest_df, ["block"]).withColumn(
            "is_open", F.col("component") != F.col("largest")
        )

    is_open = F.col("is_open")
    doc_hash = F.hash("doc_id")
    tile_aggs = (
        F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)))
        for condition in (is_open, ~is_open)
    )
    tile_counts_df = (
        remaining_df.groupBy("block")
        .agg(*tile_aggs)
        .toDF("block", "open_tiles", "closed_tiles")
        .filter("open_tiles > 0")
    )
    tile = F.when(is_open, F.pmod(doc_hash, "open_tiles")).otherwise(
        F.col("open_tiles") + F.pmod(doc_hash, "closed_tiles")
    )
    remaining_df = join_lookup(remaining_df, stage(tile_counts_df), ["block"], "inner")
    return links_df.union(
        join_fn(
            remaining_df.withColumns(
                {"tile": tile, "tiles": F.col("open_tiles") + F.col("closed_tiles")}
            )
        )
    )


def _join_blocks(
    docs: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Join each block's first ``open_tiles`` with all its ``tiles``. Return staged link counts and component roots."""
    num_partners = F.when(
        F.col("tile") < F.col("open_tiles"), F.col("tiles")
    ).otherwise(F.col("open_tiles"))
    assignment = F.struct(
        "block", "earlier_blocks", "copies", "tile", num_partners.alias("partners")
    )
    partition_cols = ["block", "low", "high"]
    tile_pairs_df = (
        join_by_doc_id(
            docs,
            stage(
                members.groupBy("doc_id").agg(F.collect_list(assignment).alias("seats"))
            ),
            "inner",
        )
        .select("doc_id", "doc.text", F.inline("seats"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("partner", "partners")
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "doc_id")
    )
    return stage(
        map_batches(
            tile_pairs_df,
            partial(_join_tiles, similarity=similarity),
            "doc_id long, root long, links long",
        )
    )


def _join_tiles(batches: Batches, similarity: Similarity) -> Batches:
    for (_, low, high), group_batches in groups(batches, "block", "low", "high"):
        rows = pa.concat_batches(list(group_batches))
        doc_ids, copies, tiles = (
            rows[name].to_numpy() for name in ("doc_id", "copies", "tile")
        )
        if low not in tiles or high not in tiles:
            continue
        earlier_blocks = [
            np.array(block_ids, np.int64)
            for block_ids in rows["earlier_blocks"].to_pylist()
        ]
        signatures = Signatures(
            [
                shingles
                for batch in blocks([rows])
                for shingles in similarity.sets(batch["text"])
            ],
            earlier_blocks,
        )
        trees = {
            tile: build_signature_tree(signatures, np.flatnonzero(tiles == tile))
            for tile in {low, high}
        }

        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right in find_similar_pairs(
            trees[low], trees[high], similarity.percent
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            _union_components(roots, left, right)
        yield pa.record_batch(
            {"doc_id": doc_ids, "root": doc_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _union_components(roots: np.ndarray, rows: np.ndarray, other: np.ndarray) -> None:
    """Union the components of linked rows in place, compressing every path to its component's smallest row index."""
    while (roots[rows] != roots[other]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[rows], roots[other]),
            np.minimum(roots[rows], roots[other]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _flatten_with_doc_ids(
    arrays: list[np.ndarray], doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate per-document arrays and return the elements with their document ids."""
    return np.concatenate(arrays), np.repeat(doc_ids, [len(array) for array in arrays])

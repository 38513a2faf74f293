"""Find all pairs of similar sets within a task, using a dual-tree traversal of signature trees.

A set's signature is a bitmap of its tokens. Each node stores the bitwise OR of the signatures in its subtree and
the range of their set sizes, which give an upper bound on the overlap between sets from any two nodes. Node pairs
that cannot reach the threshold are pruned, and the sets in the remaining leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from tillmarts.llm.arrays import lookup_sorted, counts_to_offsets, counts_to_row_indices

LEAF_SIZE = 32
BITMAP_BITS = 4096


class Signatures:
    """Sets of distinct tokens and their bitmaps. Pairs of sets that share a value in ``marks`` are excluded."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        marks: Sequence[np.ndarray],
        max_bits: int = BITMAP_BITS,
    ) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.marks = marks
        _, token_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Tokens that occur in only one set cannot contribute to an overlap, so they get no id or bit.
        is_shared = (counts > 1)[token_ids]
        token_ids = (np.cumsum(counts > 1) - 1)[token_ids[is_shared]]
        set_indices = counts_to_row_indices(self.sizes)[is_shared]
        shared_counts = np.bincount(set_indices, minlength=len(sets))
        self.tokens = np.split(token_ids, counts_to_offsets(shared_counts)[1:-1])

        width = min(max_bits, 64 * (int(token_ids.max(initial=0)) // 64 + 1))
        bit_matrix = np.zeros((len(sets), width), bool)
        bit_matrix[set_indices, token_ids % width] = True
        self.bitmaps = np.packbits(bit_matrix, axis=1).view(np.uint64)
        # Bit collisions per set: the most by which its bitmap can underestimate an overlap.
        self.hidden = shared_counts - _popcount(self.bitmaps)


class Node:
    """A signature tree node over ``members``, an array of set indices sorted by set size."""

    def __init__(
        self, signatures: Signatures, members: np.ndarray, leaf_size: int
    ) -> None:
        self.signatures = signatures
        self.members = members
        self.smallest, self.largest = signatures.sizes[members[[0, -1]]]
        self.hidden = signatures.hidden[members].max()
        halves = np.array_split(members, 2) if len(members) > leaf_size else []
        self.children = [Node(signatures, half, leaf_size) for half in halves]
        bitmaps = [child.bitmap for child in self.children] or signatures.bitmaps[
            members
        ]
        self.bitmap = np.bitwise_or.reduce(bitmaps)

    @cached_property
    def tokens(self) -> _IncidenceMatrix:
        return _IncidenceMatrix(
            [self.signatures.tokens[member] for member in self.members]
        )

    @cached_property
    def marks(self) -> _IncidenceMatrix:
        return _IncidenceMatrix(
            [self.signatures.marks[member] for member in self.members]
        )


def build_signature_tree(
    signatures: Signatures, members: np.ndarray, leaf_size: int = LEAF_SIZE
) -> Node:
    return Node(signatures, members[np.argsort(signatures.sizes[members])], leaf_size)


def find_similar_pairs(
    node_a: Node, node_b: Node, threshold_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of set index pairs with a Jaccard similarity of at least ``threshold_percent``.

    Each pair is yielded once, and pairs that share a mark are excluded. Pass the same tree twice for a self-join.
    """
    stack = [(node_a, node_b)]
    while stack:
        node_a, node_b = stack.pop()
        max_overlap = min(
            _popcount(node_a.bitmap & node_b.bitmap)
            + min(node_a.hidden, node_b.hidden),
            node_a.largest,
            node_b.largest,
        )
        if not _meets_threshold(
            max_overlap, node_a.smallest + node_b.smallest, threshold_percent
        ):
            continue
        if len(node_a.members) < len(node_b.members):
            node_a, node_b = node_b, node_a
        if not node_a.children:
            yield _leaf_pairs(node_a, node_b, threshold_percent)
        elif node_a is node_b:
            left, right = node_a.children
            stack += [(left, left), (left, right), (right, right)]
        else:
            stack += [(child, node_b) for child in node_a.children]


def _leaf_pairs(
    leaf_a: Node, leaf_b: Node, threshold_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    signatures = leaf_a.signatures
    rows = leaf_a.members
    columns = leaf_b.members
    sum_of_sizes = signatures.sizes[rows, None] + signatures.sizes[columns]
    pair_mask = leaf_a.marks.overlaps(leaf_b.marks) == 0
    if leaf_a is leaf_b:
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        collisions = np.minimum.outer(
            signatures.hidden[rows], signatures.hidden[columns]
        )
        max_overlap = (
            _popcount(signatures.bitmaps[rows, None] & signatures.bitmaps[columns])
            + collisions
        )
        pair_mask &= _meets_threshold(max_overlap, sum_of_sizes, threshold_percent)
    if pair_mask.any():
        pair_mask &= _meets_threshold(
            leaf_a.tokens.overlaps(leaf_b.tokens), sum_of_sizes, threshold_percent
        )
    row_indices, column_indices = np.nonzero(pair_mask)
    return rows[row_indices], columns[column_indices]


def _meets_threshold(
    overlap: np.ndarray, sum_of_sizes: np.ndarray, threshold_percent: int
) -> np.ndarray:
    return 100 * overlap >= threshold_percent * (sum_of_sizes - overlap)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(-1, dtype=np.int64)


class _IncidenceMatrix:
    """Boolean membership matrix for a small number of sets, with one row per value and one column per set."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._values, value_indices = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._matrix = np.zeros((len(self._values), len(sets)), bool)
        self._matrix[
            value_indices, counts_to_row_indices([len(values) for values in sets])
        ] = True

    def overlaps(self, other: _IncidenceMatrix) -> np.ndarray:
        self_rows, other_rows = lookup_sorted(other._values, self._values)
        return self._matrix[self_rows].T.astype(float) @ other._matrix[
            other_rows
        ].astype(float)

"""Build word-level suffix trees top-down to a fixed depth, and partition them by prefix."""

from __future__ import annotations

import numpy as np

from tillmarts.llm.arrays import (
    run_start_mask,
    lookup_sorted,
    counts_to_row_indices,
    find_runs,
)
from tillmarts.llm.words import Words


def find_nodes_at_depth(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves under the internal nodes at ``depth`` symbols, and the node id of each leaf.

    The tree contains the suffixes of ``symbols`` that start at ``suffixes``. Leaves are indices into ``suffixes``,
    ascending within a node. Each iteration splits all nodes of a level by the next symbol. A branch with one suffix
    is a leaf and is not expanded further (Giegerich, Kurtz and Stoye, "Efficient implementation of lazy suffix
    trees", 2003). The path to a node at ``depth`` is a repeated phrase, and its leaves are all its occurrences.
    """
    alphabet_size = int(symbols.max(initial=0)) + 1
    leaves = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        branch_keys = nodes * alphabet_size + symbols[suffixes[leaves] + level]
        order = np.argsort(branch_keys, kind="stable")
        _, sizes = find_runs(branch_keys[order])
        leaves = leaves[order[np.repeat(sizes > 1, sizes)]]
        nodes = counts_to_row_indices(sizes[sizes > 1])
    return leaves, nodes


def first_occurrences(words: Words, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the first entry in ``suffixes`` for each distinct prefix of ``depth`` words."""
    leaves, nodes = find_nodes_at_depth(words.dictionary()[0], suffixes, depth)
    is_first = np.ones(len(suffixes), bool)
    is_first[leaves[~run_start_mask(nodes)]] = False
    return is_first


def assign_subtrees(
    words: Words, suffixes: np.ndarray, crowded: np.ndarray, depth: int
) -> np.ndarray:
    """Return the hash of each suffix's shortest prefix that is not in ``crowded``, the sorted hot prefix hashes."""
    prefix_hashes = np.zeros(len(suffixes), np.uint64)
    active_indices = np.arange(len(suffixes))
    for length in range(1, depth + 1):
        prefix_hashes[active_indices] = words.phrase_hashes(
            suffixes[active_indices], length
        )
        active_indices = active_indices[
            lookup_sorted(crowded, prefix_hashes[active_indices])[0]
        ]
    return prefix_hashes

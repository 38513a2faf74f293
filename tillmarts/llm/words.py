"""Split a block of texts into words on ASCII whitespace, representing each word by its byte offsets."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from tillmarts.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
)

# Base of the polynomial rolling hash for n-grams. It is odd, so it is invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` words starting at word ``offsets[t]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = get_binary_buffers(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = ~is_space(self.data)
        continues_word = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word[1:] ^ continues_word)
        self.ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``length`` words within a single text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return counts_to_row_indices(counts), concat_ranges(self.offsets[:-1], counts)

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return the bytes of the n-grams of ``lengths`` words at ``start_indices``, including inner whitespace."""
        byte_starts = self.starts[start_indices]
        sizes = self.ends[start_indices + lengths - 1] - byte_starts
        view = pa.LargeListViewArray.from_arrays(
            byte_starts, sizes, pa.array(self.data)
        )
        return to_binary_array(view.flatten().to_numpy(), counts_to_offsets(sizes))

    def phrase_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return 64-bit hashes of the n-grams of ``lengths`` words at ``start_indices``, ignoring separators."""
        prefix_sums, inverse_powers = self._hash_sums
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words by exact byte match, returning each word's index and the distinct words."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        dict_array = (
            to_binary_array(self.data, bounds)
            .take(np.arange(0, len(bounds) - 1, 2))
            .dictionary_encode()
        )
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (ends - starts).view(np.uint64)
            return mix64(
                mix64(uint64_view[starts] << (64 - 8 * np.minimum(remaining_bytes, 8)))
                + remaining_bytes
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + 8 * concat_ranges(1, extra_chunks),
            self.ends[word_indices],
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    @cached_property
    def _hash_sums(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.starts), base, np.uint64))

        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes() * compute_powers(HASH_BASE), out=prefix_sums[1:])
        return prefix_sums, compute_powers(pow(HASH_BASE, -1, 2**64))


def collapse_whitespace(texts: pa.Array) -> pa.Array:
    """Replace each run of whitespace with a single space and return the texts as a binary array."""
    data, offsets = get_binary_buffers(texts)
    space_mask = is_space(data)
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = space_mask[1:] & space_mask[:-1]
    is_repeated_space[offsets] = False
    dropped_indices = np.flatnonzero(is_repeated_space)
    normalized = data.copy()
    normalized[space_mask & (data != 0x20)] = 0x20
    return to_binary_array(
        normalized[~is_repeated_space[:-1]],
        offsets - np.searchsorted(dropped_indices, offsets),
    )

"""Word shingling and prefix-filter bounds for set similarity joins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmarts.llm.arrays import run_start_mask, counts_to_offsets, concat_ranges
from tillmarts.llm.words import Words


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the similarity must be from 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than the shingle size yields a single shingle, and a text with no words yields none.
        """
        words = Words(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        hashes = words.phrase_hashes(
            concat_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
        )
        sorted_hashes = map(np.sort, np.split(hashes, counts_to_offsets(counts)[1:-1]))
        return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]

    def prefix_size(self, size: int) -> int:
        """Return the prefix-filter length for a set of ``size`` shingles, under any global shingle ordering.

        The prefixes of two similar sets share more shingles than the sum of their ``spare`` values.
        """
        min_overlap = -(-size * self.percent // 100)
        max_candidate_size = size * 100 // self.percent
        return (
            size - min_overlap + 1 + self.spare(size) + self.spare(max_candidate_size)
        )

    def spare(self, size: int) -> int:
        """Return the number of prefix shingles a set may skip to filter out spurious matches."""
        return size * self.percent // 5000

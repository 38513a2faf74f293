"""Load tokenizer files and split texts at boundaries that do not affect tokenization."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillmarts.llm import files
from tillmarts.llm.arrays import to_binary_array, get_binary_buffers, iter_row_slices
from tillmarts.llm.words import is_space

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# The dtype of token ids packed into binary columns.
TOKEN_DTYPE = np.dtype("<u4")

# Batch size in bytes for encoding uncached segments.
ENCODE_BATCH_SIZE = 128 * 1024

# The two common BPE pre-tokenization patterns: the first drops whitespace, the second preserves it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

NFC_NORMALIZER = {"type": "NFC"}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
LOWERCASE_NORMALIZER = {"type": "Lowercase"}
WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def broadcast_tokenizer(path: str | None) -> Broadcast[str]:
    """Send a tokenizer file to the executors; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with files.open_file(
        path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    ) as file:
        return SparkSession.active().sparkContext.broadcast(file.read().decode())


class Vocabulary:
    """A tokenizer definition parsed from the JSON format of the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self.model = spec["model"]
        self.decoder = spec["decoder"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.normalizers = _steps(spec["normalizer"], "normalizers")
        self.pattern = self._known_pattern(spec)

    def _known_pattern(self, spec: dict) -> str | None:
        """Return the split pattern if the tokenizer uses one of the two known preprocessing pipelines, else None."""
        for token in spec["added_tokens"]:
            has_match_flags = any(
                token[flag]
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            if has_match_flags or re.search(r"[\s.,]", token["content"]):
                return None
        *split_steps, last_step = _steps(spec["pre_tokenizer"], "pretokenizers") or [{}]
        if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
            return None
        if last_step.get("use_regex", True):
            return None if split_steps or self.normalizers else SPACED_PATTERN
        expected_normalizers = [
            step
            for step in (NFC_NORMALIZER, WHITESPACE_NORMALIZER, LOWERCASE_NORMALIZER)
            if step in self.normalizers
        ]
        return (
            WORD_PATTERN
            if split_steps == [WORD_PRE_TOKENIZER]
            and self.normalizers == expected_normalizers
            else None
        )


def compile_split_pattern(pattern: str) -> re.Pattern[str]:
    """Compile a split pattern with character classes from ``tokenizers``, whose Unicode version is not Python's."""
    # All letters, numbers and whitespace are in the first four Unicode planes. Surrogates are replaced with NUL.
    characters = "".join(
        chr(0 if 0xD800 <= codepoint < 0xE000 else codepoint)
        for codepoint in range(0x40000)
    )
    for char_class in (r"\s", r"\p{L}", r"\p{N}"):
        runs = Split(Regex(f"{char_class}+"), "removed", invert=True).pre_tokenize_str(
            characters
        )
        pattern = pattern.replace(
            char_class, "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)
        )
    return re.compile(pattern)


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


class SegmentCache:
    """Cache token ids per distinct segment (roughly a word with its leading whitespace) to avoid re-encoding.

    With either known pattern, no token, normalisation or special token crosses a segment boundary.
    At most ``capacity`` bytes are cached between blocks. Above that limit the newer half is evicted, because the
    segments seen first tend to be the most frequent.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], capacity: int = 32 * 1024 * 1024
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._segments = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = get_binary_buffers(texts)
        if not len(data):
            return to_binary_array(data, offsets)
        boundaries = _find_segment_boundaries(data, offsets)
        dict_array = (
            pa.chunked_array([self._segments, to_binary_array(data, boundaries)])
            .dictionary_encode()
            .chunks[-1]
        )
        uncached = dict_array.dictionary[len(self._segments) :].cast(pa.string())
        new_ids = (
            self._encode(uncached[rows].to_pylist())
            for rows in iter_row_slices(
                get_binary_buffers(uncached)[1], ENCODE_BATCH_SIZE
            )
        )
        self._segments, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids, id_offsets = get_binary_buffers(self._ids.take(dict_array.indices))
        while self._segments.nbytes + self._ids.nbytes > self._capacity and len(
            self._ids
        ):
            half = len(self._ids) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, ASCII whitespace after definite non-whitespace, and '.' or ',' after a-z."""
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

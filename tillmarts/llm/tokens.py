"""Tokenize documents with the ``tokenizers`` library, for the operators that pack and store token ids."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillmarts.llm.arrays import to_binary_array, get_binary_buffers, counts_to_offsets
from tillmarts.llm.vocabulary import TOKEN_DTYPE, WORD_PATTERN, SegmentCache, Vocabulary

# Bytes of text per block. Each block scans the whole segment cache once, so large blocks amortize that cost.
TOKENIZE_BATCH_BYTES = 4 * 1024 * 1024

# Number of words joined into one tokenizer input, and the single-token delimiter between them.
WORDS_PER_TEXT = 64
DELIMITER = " \x00 "


class DocumentTokenizer:
    """Encodes whole texts, without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        pattern = Vocabulary(definition).pattern
        can_join_words = (
            pattern == WORD_PATTERN
            and len(self._tokenizer.encode(DELIMITER, add_special_tokens=False)) == 1
        )
        self._memo = (
            SegmentCache(self._encode_joined if can_join_words else self._encode)
            if pattern
            else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` after each text, and per-text offsets. Nulls are treated as empty."""
        packed = (
            self._memo.encode(texts)
            if self._memo
            else self._encode(texts.fill_null("").to_pylist())
        )
        data, offsets = get_binary_buffers(packed)
        offsets //= TOKEN_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode(self, texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
            counts_to_offsets(list(map(len, ids))),
        )

    def _encode_joined(self, segments: list[str]) -> pa.Array:
        """Encode words in joined groups to amortize per-text overhead. Requires a tokenizer that drops whitespace."""
        groups = (
            segments[start : start + WORDS_PER_TEXT]
            for start in range(0, len(segments), WORDS_PER_TEXT)
        )
        ids = get_binary_buffers(
            self._encode([DELIMITER.join(group) + DELIMITER for group in groups])
        )[0].view(TOKEN_DTYPE)
        delimiter_positions = np.flatnonzero(ids == ids[-1])
        if len(delimiter_positions) != len(segments):
            return self._encode(segments)
        return to_binary_array(
            np.delete(ids, delimiter_positions),
            np.append(0, delimiter_positions - np.arange(len(delimiter_positions))),
        )


@lru_cache(maxsize=1)
def document_tokenizer(definition: str) -> DocumentTokenizer:
    """Return the per-process tokenizer, cached across tasks. Parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return DocumentTokenizer(definition)

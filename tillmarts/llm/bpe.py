"""Streaming BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Token ids are packed into binary columns as little-endian unsigned 32-bit integers. These are column functions,
so they return one result per row and leave other columns unchanged. Null text is treated as empty and has no ids,
null ids decode to an empty string, and invalid UTF-8 is replaced with U+FFFD. ``tokenizer`` is the path
to a byte-level BPE file, with or without an end-of-word suffix.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC, Lowercase, Sequence

from tillmarts.llm.arrays import to_binary_array, get_binary_buffers, counts_to_offsets
from tillmarts.llm.merges import Merger, byte_alphabet
from tillmarts.llm.tasks import BLOCK_BYTES, map_values
from tillmarts.llm.vocabulary import (
    NFC_NORMALIZER,
    LOWERCASE_NORMALIZER,
    TOKEN_DTYPE,
    SegmentCache,
    Vocabulary,
    broadcast_tokenizer,
    compile_split_pattern,
)

# Chunk size for streaming long texts to the encoder and token ids to the decoder.
CHUNK_BYTES = 64 * 1024

# Matches the last character that neither combines with preceding characters nor is reordered by normalisation.
LAST_STARTER = regex.compile(r"(?rV1)[\p{ccc=0}&&\p{NFC_QC=Y}]")


def encode(text: Column | str, tokenizer: str | None = None) -> Column:
    """Encode the full text as packed token ids. Special tokens in the text are recognised, but none are added."""
    definition = broadcast_tokenizer(tokenizer)
    return map_values(
        lambda texts: _get_encoder(definition.value).encode(texts),
        "binary",
        F.make_valid_utf8(text),
    )


def decode(
    ids: Column | str, tokenizer: str | None = None, *, readable: bool = False
) -> Column:
    """Decode packed token ids to text. See ``Decoder`` for ``readable``."""
    definition = broadcast_tokenizer(tokenizer)
    return map_values(
        lambda packed_ids: _get_decoder(definition.value, readable).decode(packed_ids),
        "string",
        ids,
    )


def round_trip(text: Column | str, tokenizer: str | None = None) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text in one pass, to show where a tokenizer is lossy."""
    definition = broadcast_tokenizer(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(definition.value).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_decoder(definition.value, False).decode(ids)], ["ids", "decoded"]
        )

    return map_values(
        encode_and_decode,
        "struct<ids: binary, decoded: string>",
        F.make_valid_utf8(text),
    )


class Encoder:
    """Finds special tokens, normalises and splits the text between them, and passes the pieces to a ``Merger``."""

    def __init__(self, definition: str) -> None:
        vocabulary = Vocabulary(definition)
        if vocabulary.pattern is None:
            raise ValueError(
                "The tokenizer normalises or splits texts in a way that is not supported"
            )
        self.merger = Merger(vocabulary.model)
        self._split = compile_split_pattern(vocabulary.pattern)
        self._lowers = LOWERCASE_NORMALIZER in vocabulary.normalizers
        self._unicode_steps = Sequence(
            [NFC()] * (NFC_NORMALIZER in vocabulary.normalizers)
            + [Lowercase()] * self._lowers
        )
        self._special_ids = vocabulary.special
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(*FAIL)'})"
        )
        self._special_length = max(map(len, vocabulary.special), default=0)
        self._memo = SegmentCache(self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a block of texts as packed ids. Memory use beyond the input and output is independent of text length."""
        data, offsets = get_binary_buffers(texts)
        if len(data) <= BLOCK_BYTES:
            return self._memo.encode(texts)
        streams = (
            codecs.iterdecode(_iter_chunks(text), "utf-8")
            for text in np.split(data, offsets[1:-1])
        )
        return pa.array(
            [b"".join(self.stream(chunks)) for chunks in streams], pa.binary()
        )

    def stream(self, chunks: Iterable[str]) -> Iterator[np.ndarray]:
        """Encode chunked text incrementally, yielding each token id once further input cannot change it.

        Little more than the merger's lookahead is buffered between chunks. Only a run of combining marks is
        buffered in full, because normalisation reorders it.
        """
        buffer, emitted_bytes = "", 0
        for text, terminator_ids in self._normalised(chunks):
            buffer += text
            matches = list(self._split.finditer(buffer))
            # Further input can extend the last piece, or turn the last two characters into a contraction.
            num_complete = sum(
                terminator_ids is not None or match.end() < len(buffer) - 1
                for match in matches
            )
            pieces = [match[0].encode() for match in matches[:num_complete]]
            if pieces:
                pieces[0], emitted_bytes = pieces[0][emitted_bytes:], 0
                yield self.merger.transduce(pieces)[0]
            buffer = (
                buffer[matches[num_complete].start() :]
                if num_complete < len(matches)
                else ""
            )
            if terminator_ids is not None:
                yield np.array(terminator_ids, TOKEN_DTYPE)
            elif buffer:
                # The last character in a run of spaces may belong to the next word.
                partial_piece = matches[num_complete][0][:-1].encode()
                ids, _, (consumed_bytes,) = self.merger.transduce(
                    [partial_piece[emitted_bytes:]], ended=False
                )
                yield ids
                # Keep two already emitted characters as context, so the remainder splits as it would in the full text.
                dropped_prefix = partial_piece[: emitted_bytes + consumed_bytes].decode(
                    errors="ignore"
                )[:-2]
                buffer, emitted_bytes = buffer[
                    len(dropped_prefix) :
                ], emitted_bytes + consumed_bytes - len(dropped_prefix.encode())

    def _normalised(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, list[int] | None]]:
        """Yield spans of normalised text, each with its terminating special token ids, or None if it continues."""
        buffer = ""
        for chunk in chunks:
            buffer += chunk
            while (
                special := self._special.search(buffer)
            ) and special.start() + self._special_length <= len(buffer):
                yield self._normalise(buffer[: special.start()]), [
                    self._special_ids[special[0]]
                ]
                buffer = buffer[special.end() :]
            if starter := LAST_STARTER.search(
                buffer, 0, max(0, len(buffer) - self._special_length)
            ):
                yield self._normalise(buffer[: starter.start()]), None
                buffer = buffer[starter.start() :]
        *parts, remainder = self._special.split(buffer)
        for text, special in zip(parts[::2], parts[1::2]):
            yield self._normalise(text), [self._special_ids[special]]
        yield self._normalise(remainder), []

    def _normalise(self, text: str) -> str:
        """Normalise text. Non-ASCII input uses the ``tokenizers`` Unicode tables, which can differ from Python's."""
        if not text.isascii():
            return self._unicode_steps.normalize_str(text)
        return text.lower() if self._lowers else text

    def _encode_segments(self, segments: list[str]) -> pa.Array:
        """Encode many short segments by passing them to the merger as one batch."""
        pieces = list(map(self._split.findall, map(self._normalise, segments)))
        ids, offsets, _ = self.merger.transduce(
            list(map(str.encode, chain.from_iterable(pieces)))
        )
        encoded = to_binary_array(
            ids, offsets[counts_to_offsets(list(map(len, pieces)))]
        )
        if not self._special.search(" ".join(segments)):
            return encoded
        pairs = zip(segments, encoded.to_pylist())
        return pa.array(
            [
                b"".join(self.stream([text])) if self._special.search(text) else ids
                for text, ids in pairs
            ]
        )


class Decoder:
    """Maps token ids to bytes and decodes them incrementally as UTF-8, buffering incomplete characters.

    If the tokenizer file specifies no decoder, the raw token strings are joined with spaces, as in the ``tokenizers``
    library. ``readable`` decodes their underlying bytes instead, replacing each end-of-word suffix with a space.
    Special tokens are kept, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, definition: str, readable: bool = False) -> None:
        vocabulary = Vocabulary(definition)
        if vocabulary.decoder and vocabulary.decoder["type"] != "ByteLevel":
            raise ValueError(
                f"The decoder {vocabulary.decoder['type']} is not supported"
            )
        self._spelled = not (readable or vocabulary.decoder)
        self._word_end = (
            vocabulary.model.get("end_of_word_suffix") if readable else None
        )
        self._bytes = {ord(symbol): byte for byte, symbol in enumerate(byte_alphabet())}
        id_to_token = {
            token_id: token
            for token, token_id in (
                vocabulary.model["vocab"] | vocabulary.special
            ).items()
        }
        id_to_bytes = [b""] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            id_to_bytes[token_id] = self._bytes_of(token, token in vocabulary.special)
        self._table = pa.array(id_to_bytes, pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(packed_ids)
        streams = (
            (np.frombuffer(chunk, TOKEN_DTYPE) for chunk in _iter_chunks(ids))
            for ids in np.split(data, offsets[1:-1])
        )
        return pa.array(
            ["".join(self.stream(chunks)) for chunks in streams], pa.string()
        )

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the complete characters decoded from each chunk of ids, buffering at most three bytes between chunks."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        strip_leading_space = self._spelled
        for ids in chunks:
            data, _ = get_binary_buffers(
                self._table.take(np.minimum(ids, len(self._table) - 1))
            )
            yield utf8_decoder.decode(data[int(strip_leading_space) :].tobytes())
            strip_leading_space = strip_leading_space and not len(data)
        yield utf8_decoder.decode(b"", final=True)

    def _bytes_of(self, token: str, is_special: bool) -> bytes:
        if self._spelled:
            return f" {token}".encode()
        if is_special:
            return token.encode()
        if self._word_end and token.endswith(self._word_end):
            token = f"{token.removesuffix(self._word_end)} "
        return token.translate(self._bytes).encode("latin-1")


def _iter_chunks(data: np.ndarray) -> Iterator[bytes]:
    return (
        data[start : start + CHUNK_BYTES].tobytes()
        for start in range(0, len(data), CHUNK_BYTES)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(maxsize=1)
def _get_decoder(definition: str, readable: bool) -> Decoder:
    return Decoder(definition, readable)

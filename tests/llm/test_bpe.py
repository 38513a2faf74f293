"""Test the streaming BPE encoder and decoder against the reference ``tokenizers`` library."""

from __future__ import annotations

import random
import tracemalloc
from functools import cache
from itertools import islice, product, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    library,
    reference_token_ids,
    tokenizer_path,
    unpack_ids,
    with_conflicting_columns,
)
from tillmarts.llm import bpe
from tillmarts.llm.merges import Merger, byte_alphabet, sufficient_lookahead
from tillmarts.llm.vocabulary import SegmentCache

parametrize_tokenizers = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])

FRAGMENTS = [*"aersl'!.,1Σİé中🍷 \n  ̣́가", "<|endoftext|>", "<|end", "the", "  "]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@cache
def coders(name: str) -> tuple[bpe.Encoder, bpe.Decoder]:
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return bpe.Encoder(tokenizer_json), bpe.Decoder(tokenizer_json)


def encode_streaming(name: str, text: str, chunk_size: int) -> list[int]:
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return unpack_ids(b"".join(coders(name)[0].stream(chunks)))


@parametrize_tokenizers
@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(text=text_strategy, chunk=st.integers(1, 20))
def test_encoding_matches_reference_for_any_text_and_chunk_size(name, text, chunk):
    assert encode_streaming(name, text, chunk) == reference_token_ids(text, name)
    assert unpack_ids(
        coders(name)[0].encode(pa.array([text]))[0].as_py()
    ) == reference_token_ids(text, name)


@parametrize_tokenizers
@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "äß中", "!-.'", " \n", "0123"])
def test_word_longer_than_lookahead_matches_reference(name, alphabet):
    text = (
        "x "
        + "".join(
            random.Random(1).choices(alphabet, k=5 * coders(name)[0].merger.lookahead)
        )
        + "s end"
    )
    assert encode_streaming(name, text, 701) == reference_token_ids(text, name)
    assert unpack_ids(
        coders(name)[0].encode(pa.array([text]))[0].as_py()
    ) == reference_token_ids(text, name)


@parametrize_tokenizers
def test_recent_unicode_characters_match_reference(name):
    code_points = [
        *range(0x550, 0x900),
        *range(0xA7C0, 0xA7E0),
        *range(0x10D40, 0x10D90),
    ]
    text = " ".join(f"á{chr(code)}\u0323{chr(code)}!" for code in code_points)
    assert encode_streaming(name, text, 50) == reference_token_ids(text, name)


def test_streams_unbounded_word_in_constant_memory():
    ids = coders(WORD_BPE)[0].stream(repeat("thequickbrownfox" * 40))
    assert sum(map(len, islice(ids, 5))) > 0
    tracemalloc.start()
    memory_usage = []
    for _ in range(2):
        assert sum(map(len, islice(ids, 20))) > 2000
        memory_usage.append(tracemalloc.get_traced_memory()[0])
    tracemalloc.stop()
    assert memory_usage[1] - memory_usage[0] < 20 * 640 / 4


def test_lookahead_covers_merge_cascade_triggered_by_last_symbol():
    letters = "abcdefgh"
    merges = [list(pair) for pair in zip(letters, letters[1:])][::-1]
    tokens = [*byte_alphabet(), *map("".join, merges)]
    merger = Merger(
        {
            "type": "BPE",
            "vocab": {token: token_id for token_id, token in enumerate(tokens)},
            "merges": merges,
        }
    )

    def tokenize(text, ended=True):
        return [
            tokens[token_id] for token_id in merger.transduce([text.encode()], ended)[0]
        ]

    assert (tokenize(letters)[0], tokenize(letters[:-1])[0]) == ("ab", "a")
    assert merger.lookahead == len(letters)
    for text, prefix_length in product([letters * 3, letters[:-1] * 3], range(22)):
        stable_tokens = tokenize(text[:prefix_length], ended=False)
        assert stable_tokens == tokenize(text)[: len(stable_tokens)]


def test_rejects_merge_list_without_lookahead_bound():
    with pytest.raises(ValueError, match="before it makes it"):
        sufficient_lookahead([["ab", "a"], ["a", "b"]])


@parametrize_tokenizers
def test_token_by_token_decoding_matches_reference(name):
    rng = random.Random(2)
    ids = [rng.randrange(rng.choice([256, 60_000])) for _ in range(2000)]
    decoded = "".join(
        coders(name)[1].stream(np.array([token_id], np.uint32) for token_id in ids)
    )
    assert decoded == library(name).decode(ids, skip_special_tokens=False)


def test_cache_eviction_does_not_change_token_ids():
    segment_cache = SegmentCache(
        lambda segments: pa.array([segment.encode() for segment in segments]),
        capacity=100,
    )
    for batch in (EDGE_CASE_TEXTS, ["one two one", None], EDGE_CASE_TEXTS[::-1]):
        assert segment_cache.encode(pa.array(batch)).to_pylist() == [
            (text or "").encode() for text in batch
        ]


@parametrize_tokenizers
def test_round_trips_edge_case_duplicate_and_long_rows(spark, name):
    long_text = "Tëxt of a long document, again. " * 70_000
    docs = with_conflicting_columns(
        documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one"), (99, long_text)],
        )
    )
    path = tokenizer_path(name)
    rows = (
        docs.withColumn("ids", bpe.encode("text", path))
        .withColumn("back", bpe.decode("ids", path))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        assert unpack_ids(row.ids) == reference_token_ids(row.text, name)
        assert row.back == library(name).decode(
            unpack_ids(row.ids), skip_special_tokens=False
        )
        assert name == WORD_BPE or row.back == (row.text or "")


def test_readable_round_trip_renders_word_ends_as_spaces_and_replaces_invalid_bytes(
    spark,
):
    # Deliberately invalid UTF-8.
    text = F.lit("Café, Bar".encode() + b"\xff").cast("string")
    assert (
        spark.range(1).select(bpe.decode(bpe.encode(text), readable=True)).first()[0]
        == "café , bar � "
    )


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(bpe.round_trip("text")).collect() == []

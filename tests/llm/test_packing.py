"""Test that packing preserves all tokens, leaves no gaps, and uses a near-minimal number of sequences."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_dataframes_equal
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    reference_token_ids,
    prose,
    tokenizer_path,
    unpack_ids,
    with_conflicting_columns,
)
from tillmarts.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    split_into_pieces,
    pack,
)


def assert_packed_without_gaps(pieces, capacity):
    """Assert that each sequence is contiguous and within ``capacity``, and return the number of sequences."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    gaps = {}
    for length in rng.choices(range(1, 21), k=500):
        costs = [
            sum_of_squares(gaps | {sequence_id: gap - length})
            for sequence_id, gap in gaps.items()
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert offset == 20 - gaps.get(sequence_id, 20) and (
            sequence_id in gaps
        ) == bool(costs)
        gaps[sequence_id] = 20 - offset - length
        assert not costs or sum_of_squares(gaps) == min(costs)


@pytest.mark.parametrize("length", [0, 21, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="can't be packed"):
        SumOfSquaresPacker(20).place(length)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_documents_can_be_reconstructed_from_sequences(spark, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a" + " a" * count for count in (61, 62, 63, 126)),
        prose(rng, 5000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)), 1, 64, tokenizer_path(name)
    )
    packed_df = pack(pieces_df, 64)
    assert_packed_without_gaps(packed_df.collect(), 64)

    sequences = {
        row.sequence_id: unpack_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text, name), 1]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(strained):
    lengths = F.least(
        F.ceil(F.exp(F.pmod(F.xxhash64("id"), F.lit(6500)) / 1000)), F.lit(512)
    )
    pieces_df = with_conflicting_columns(
        strained.range(6000).withColumns({"length": lengths, "offset": F.lit(-1)})
    )
    packed_df = pack(pieces_df, 512, shard_pieces=1000)
    rows = packed_df.collect()
    assert len(rows) == 6000 and {row.shard for row in rows} == {"shard"}
    assert (
        assert_packed_without_gaps(rows, 512)
        <= math.ceil(sum(row.length for row in rows) / 512) + 6
    )
    columns = ("id", "sequence_id", "offset")
    assert_dataframes_equal(
        pack(pieces_df.repartition(3), 512, shard_pieces=1000).select(*columns),
        packed_df.select(*columns),
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack(split_into_pieces(documents(spark, []), 1))).collect()
        == []
    )

"""Tests for substring deduplication against a brute-force, set-based reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillmarts.llm.substring_dedup import remove_repeated_substrings
from tillmarts.llm.suffix_tree import find_nodes_at_depth, assign_subtrees
from tillmarts.llm.words import Words


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            [word for index, word in enumerate(words) if index not in removed],
            len(words),
            removed,
        )
    return results


def assert_matches_brute_force(deduplicated_df, rows, window):
    actual = {}
    for doc_id, (text, n_words, n_removed, spans) in collect_by_id(
        deduplicated_df, "text", "n_words", "n_removed", "removed"
    ).items():
        assert n_removed == sum(end - start for start, end in spans)
        assert all(
            earlier.end < later.start for earlier, later in zip(spans, spans[1:])
        )
        actual[doc_id] = (
            split_words(text),
            n_words,
            {index for span in spans for index in range(*span)},
        )
    assert actual == brute_force(rows, window)


def make_overlapping_corpus(seed):
    """Generate documents that mix random words with excerpts from a shared source.

    About a third contain the same passage. Exact duplicates and highly repetitive texts are also included.
    """
    rng = random.Random(seed)
    source_words = prose(rng, 600).split()
    common_passage = prose(rng, 45)

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randrange(15, 40)]
        )

    texts = [
        f"{sample_excerpt()} {prose(rng, rng.randrange(9))} {sample_excerpt()} {common_passage * (rng.random() < 0.33)}"
        for _ in range(200)
    ]
    texts += [
        *texts[:20],
        *(prose(rng, 300, vocabulary=2) for _ in range(10)),
        "la " * 500,
    ]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    ("session", "window", "subtree"),
    [("spark", 20, 25_000), ("strained", 20, 8), ("spark", 3, 40)],
)
def test_removes_only_later_occurrences_of_each_window(
    request, session, window, subtree
):
    rows = make_overlapping_corpus(seed=subtree)
    assert_matches_brute_force(
        remove_repeated_substrings(
            documents(request.getfixturevalue(session), rows), window, subtree
        ),
        rows,
        window,
    )


def test_preserves_whitespace_and_extra_columns_for_edge_case_and_long_texts(spark):
    long_text = prose(random.Random(0), 400_000, vocabulary=10**6)
    texts = [
        "a b c d",
        " x\n\na  b\tc\ny\n",
        "A b c",
        "b c",
        "d b c d",
        *EDGE_CASE_TEXTS,
        f"{long_text} a b c {long_text[:1000]}",
    ]
    rows = list(enumerate(texts))
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (1, None), (None, "a b c")])
    )
    deduplicated_df = remove_repeated_substrings(docs_df, window=3)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_removed",
        "removed",
    ]
    assert_matches_brute_force(deduplicated_df, rows, 3)
    text_by_id = collect_by_id(deduplicated_df, "text")
    assert [text_by_id[doc_id] for doc_id, _ in rows[:-1]] == [
        "a b c d",
        " x\n\ny\n",
        "A b c",
        "b c",
        "d ",
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_is_unchanged(spark, rows):
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, rows)), rows, 20
    )


def test_nodes_at_depth_group_all_occurrences_of_each_repeat():
    symbols = np.frombuffer(b"mississippi", np.uint8)
    leaves, nodes = find_nodes_at_depth(symbols, np.arange(9), depth=3)
    assert [leaves[nodes == node].tolist() for node in np.unique(nodes)] == [
        [1, 4],
        [2, 5],
    ]


def test_extends_only_skewed_prefixes():
    words = Words(
        pa.array(
            ["the cat sat", "the cat ran", "the dog sat", "a cat sat", "a dog ran"]
        )
    )
    suffixes = words.offsets[:-1]
    subtrees = assign_subtrees(
        words, suffixes, crowded=words.phrase_hashes(suffixes[:1], 1), depth=3
    ).tolist()
    assert [subtrees.index(subtree) for subtree in subtrees] == [0, 0, 2, 3, 3]

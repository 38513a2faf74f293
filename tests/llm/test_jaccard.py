"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillmarts.llm import jaccard, signature_tree
from tillmarts.llm.jaccard import find_similarity_components
from tillmarts.llm.shingles import Similarity
from tillmarts.llm.signature_tree import Signatures, find_similar_pairs

COLUMNS = ("n_shingles", "component_id", "n_links")


def is_similar(left: set, right: set, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def brute_force(rows, similarity):
    shingles, shingle_size = {}, similarity.words
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    link_counts, component_ids = dict.fromkeys(shingles, 0), {
        doc_id: doc_id for doc_id in shingles
    }
    for left, right in combinations(shingles, 2):
        if is_similar(shingles[left], shingles[right], similarity.percent):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            min_root, max_root = sorted([component_ids[left], component_ids[right]])
            if min_root != max_root:
                component_ids = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in component_ids.items()
                }
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


def mutate_text(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = prose(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def make_near_duplicate_corpus(seed):
    """Generate a large cluster (a third of the rows), chains of edits, short texts, and texts sharing a passage."""
    rng = random.Random(seed)
    template = prose(rng, 120)
    passage = prose(rng, 60)
    texts = [mutate_text(rng, template, rng.randrange(5)) for _ in range(150)]
    for _ in range(25):
        texts.append(prose(rng, rng.choice([6, 30, 100, 400])))
        for _ in range(5):
            texts.append(mutate_text(rng, texts[-1], 1 + len(texts[-1]) // 200))
    texts += [f"{prose(rng, rng.randrange(25))} {passage}" for _ in range(80)]
    texts += [prose(rng, rng.randrange(9), vocabulary=2) for _ in range(70)]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    ("session", "similarity", "options"),
    [
        ("spark", Similarity(), {}),
        ("strained", Similarity(), {"tile_shingles": 12_000, "frequent_limit": 0}),
        (
            "spark",
            Similarity(words=2, percent=50),
            {"tile_shingles": 20_000, "frequent_limit": 200},
        ),
    ],
)
def test_counts_each_similar_pair_exactly_once(request, session, similarity, options):
    rows = make_near_duplicate_corpus(seed=len(options))
    docs = documents(request.getfixturevalue(session), rows)
    components_df = find_similarity_components(
        docs, similarity, count_links=True, **options
    )
    assert collect_by_id(components_df, *COLUMNS) == brute_force(rows, similarity)


def test_components_are_complete_when_connected_pairs_are_skipped(spark):
    rows = make_near_duplicate_corpus(seed=3)
    actual = collect_by_id(
        find_similarity_components(documents(spark, rows), tile_shingles=2000),
        "component_id",
    )
    assert actual == {
        doc_id: component_id
        for doc_id, (_, component_id, _) in brute_force(rows, Similarity()).items()
    }


def test_connects_large_near_duplicate_cluster_with_linear_work(spark, monkeypatch):
    rows_processed = spark.sparkContext.accumulator(0)
    original_join_tiles = jaccard._join_tiles

    def join_tiles_spy(batches, similarity):
        return original_join_tiles(
            (rows_processed.add(len(batch)) or batch for batch in batches), similarity
        )

    monkeypatch.setattr(jaccard, "_join_tiles", join_tiles_spy)
    template = prose(random.Random(4), 200)
    docs = documents(
        spark, ((doc_id, f"{template} page {doc_id}") for doc_id in range(3000))
    )
    assert set(
        collect_by_id(
            find_similarity_components(docs, tile_shingles=20_000), "component_id"
        ).values()
    ) == {0}
    assert rows_processed.value < 3 * 3000


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    long_text = prose(random.Random(1), 400_000)
    texts = [
        "a b c d e f g",
        "A\tB  c d e f g h",
        "a b c d e f",
        "É x",
        "é x",
        "ONE",
        long_text,
        f"{long_text} end",
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts))
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (1, None), (None, texts[0])])
    )
    actual = collect_by_id(find_similarity_components(docs, count_links=True), *COLUMNS)
    assert [actual[doc_id] for doc_id in range(6)] == [
        (3, 0, 1),
        (4, 0, 1),
        (2, 2, 0),
        (1, 3, 0),
        (1, 4, 0),
        (1, 5, 1),
    ]
    assert [actual[doc_id] for doc_id in (7, 8, 9, 10)] == [
        (399_997, 6, 1),
        (0, 8, 0),
        (0, 9, 0),
        (0, 10, 0),
    ]
    assert len(actual) == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [1, 50, 75, 100])
def test_prefix_overlap_of_similar_sets_exceeds_combined_slack(percent):
    similarity = Similarity(percent=percent)
    for small_size, large_size in product(range(1, 700, 7), repeat=2):
        min_overlap = -(-percent * (small_size + large_size) // (100 + percent))
        if min_overlap <= small_size <= large_size:
            prefix_overlap = min(
                min(similarity.prefix_size(size), size) - (size - min_overlap)
                for size in (small_size, large_size)
            )
            assert prefix_overlap > similarity.spare(small_size) + similarity.spare(
                large_size
            )


@pytest.mark.parametrize(("bits", "share_compared"), [(64, 0.4), (4096, 0.15)])
def test_signature_tree_finds_all_pairs_and_prunes_by_size_even_with_saturated_bitmaps(
    bits, share_compared
):
    rng = random.Random(bits)
    sets = [
        set(rng.sample(range(100 * size, 101 * size), size - 2))
        for size in range(10, 60, 2)
        for _ in range(6)
    ]
    signatures = Signatures(
        [np.array(list(tokens)) for tokens in sets],
        [np.zeros(0, int)] * len(sets),
        bits,
    )
    tree = signature_tree.build_signature_tree(
        signatures, np.arange(len(sets)), leaf_size=5
    )
    pair_batches = list(find_similar_pairs(tree, tree, 75))
    actual = sorted(
        tuple(sorted(pair)) for pairs in pair_batches for pair in zip(*pairs)
    )
    assert actual == [
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_similar(*(sets[i] for i in pair), 75)
    ]
    num_leaf_pairs = 32 * 33 / 2
    assert len(pair_batches) < share_compared * num_leaf_pairs

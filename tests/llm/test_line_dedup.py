"""Test content-defined chunking of lines and removal of duplicate chunks."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tillmarts.llm.line_dedup import split_into_chunks, remove_repeated_chunks


def lines(rng, count):
    return [prose(rng, 4) for _ in range(count)]


@pytest.fixture(scope="module")
def shared():
    return lines(random.Random(0), 60)


@pytest.fixture(scope="module")
def rows(shared):
    """Return documents sharing a block of lines at different offsets, then one that repeats its own block."""
    rng = random.Random(1)
    texts = [
        [
            *lines(rng, offset),
            *shared,
            *lines(rng, 3),
            "Single line",
            *lines(rng, 3),
            "",
        ]
        for offset in range(12)
    ]
    return list(enumerate("\n".join(text) for text in [*texts, lines(rng, 30) * 2]))


def brute_force(docs):
    """Deduplicate chunks sequentially, keeping first occurrences and chunks with under two non-blank lines."""
    seen, chunks_by_doc = set(), {}
    for chunk in sorted(split_into_chunks(docs).collect()):
        if (
            chunk.text not in seen
            or sum(map(bool, map(str.strip, chunk.text.split("\n")))) < 2
        ):
            chunks_by_doc.setdefault(chunk.doc_id, []).append(chunk.text)
        seen.add(chunk.text)
    return {doc_id: "\n".join(chunks) for doc_id, chunks in chunks_by_doc.items()}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_deduplicates_shifted_block_keeping_first_occurrence(
    request, rows, shared, session
):
    docs = documents(request.getfixturevalue(session), rows)
    actual = collect_by_id(
        remove_repeated_chunks(docs), "text", "n_lines", "n_removed_lines"
    )
    assert {doc_id: text for doc_id, (text, *_) in actual.items()} == brute_force(docs)
    assert actual[0] == (rows[0][1], 68, 0)
    for doc_id, text in rows[1:-1]:
        cleaned_text, num_lines, num_removed = actual[doc_id]
        assert num_removed >= 40 and num_lines - num_removed == len(
            cleaned_text.split("\n")
        )
        assert [line for line in cleaned_text.split("\n") if line not in shared] == [
            line for line in text.split("\n") if line not in shared
        ]
    assert 15 <= actual[12][2] <= 30


def test_chunks_reconstruct_original_text(spark, rows):
    chunks = sorted(
        split_into_chunks(documents(spark, rows), window=3, mean_lines=5).collect()
    )
    assert [
        "\n".join(chunk.text for chunk in chunks if chunk.doc_id == doc_id)
        for doc_id, _ in rows
    ] == [text for _, text in rows]


def test_removes_all_lines_from_exact_multiline_duplicates(spark):
    rng = random.Random(2)
    texts = [
        sep.join(lines(rng, count)) + suffix
        for count in range(2, 20)
        for sep in ("\n", "\n\n")
        for suffix in ("", sep)
    ]
    actual = collect_by_id(
        remove_repeated_chunks(documents(spark, enumerate(texts * 2))),
        "text",
        "n_removed_lines",
    )
    assert actual == dict(
        enumerate(
            [(text, 0) for text in texts]
            + [("", text.count("\n") + 1) for text in texts]
        )
    )


def test_removes_long_run_of_identical_lines_except_at_boundaries(spark):
    docs = documents(
        spark,
        enumerate("\n".join([line] * 1000) for line in lines(random.Random(3), 20)),
    )
    assert all(
        975 <= num_removed < 1000
        for num_removed in collect_by_id(
            remove_repeated_chunks(docs), "n_removed_lines"
        ).values()
    )


@pytest.mark.parametrize(("least", "greatest"), [(1, 1), (2, 2), (2, 11), (3, 5)])
def test_chunks_end_at_first_boundary_within_size_limits(spark, least, greatest):
    rng = random.Random(4)
    line_pool = [*lines(rng, 20), *(" " * width for width in range(10))]
    is_boundary = dict(
        zip(
            line_pool,
            spark.range(1)
            .select(*(F.xxhash64(F.lit(line)) % 3 == 0 for line in line_pool))
            .first(),
        )
    )
    texts = [rng.choices(line_pool, k=rng.randrange(1, 60)) for _ in range(200)]
    expected = []
    for doc_id, text in enumerate(texts):
        start = 0
        non_blank = [bool(line.strip()) for line in text]
        for end, line in enumerate(text[:-1], 1):
            size = sum(non_blank[start:end])
            if min(size, sum(non_blank[end:])) >= least and (
                is_boundary[line] or size + non_blank[end] > greatest
            ):
                expected.append((doc_id, start, end, size))
                start = end
        expected.append((doc_id, start, len(text), sum(non_blank[start:])))
    docs = documents(spark, enumerate(map("\n".join, texts)))
    chunks_df = split_into_chunks(docs, window=1, min_lines=least, max_lines=greatest)
    assert sorted(map(tuple, chunks_df.drop("text").collect())) == expected


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1).cast("long"))
    docs = documents(spark, enumerate(["a\nb", "c\nd", "a\nb"]))
    assert collect_by_id(remove_repeated_chunks(docs), "text") == {
        0: "a\nb",
        1: "c\nd",
        2: "",
    }


def test_preserves_edge_case_texts_long_texts_and_extra_columns(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "\n" * 50, "\n".join(map(str, range(100_000)))])
    )
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[-1], (None, "lost")])
    ).withColumn("n_lines", F.lit("x"))
    cleaned_df = remove_repeated_chunks(docs)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_removed_lines",
    ]
    assert collect_by_id(cleaned_df, "text", "n_lines", "n_removed_lines", "lines") == {
        doc_id: (text, 0 if text is None else text.count("\n") + 1, 0, "lines")
        for doc_id, text in rows
    }


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(spark):
    cleaned_df = remove_repeated_chunks(documents(spark, []))
    assert cleaned_df.collect() == []
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(split_into_chunks(documents(spark, [(1, "a")])))
        + get_physical_plan(cleaned_df),
    )

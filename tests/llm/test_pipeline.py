"""Test the pipeline on a corpus with one case injected for each stage. All texts and toxic words are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    reference_token_ids,
    prose,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "n_chars": "int64",
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})


def write_tables(source_dir, rows, labels):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "doc": "mine"}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA),
        source_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table([list(labels), list(labels.values())], LABELS_SCHEMA),
        source_dir / "labels.parquet",
    )
    return str(source_dir)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: prose(rng, 100) for doc_id in range(120)}
    toxic = {
        doc_id: " grumbok ".join(prose(rng, 20) for _ in range(5))
        for doc_id in range(200, 250)
    }
    passage = " ".join(clean[3].split()[10:70])
    unique_text = prose(rng, 80)
    injected = {
        301: clean[1].replace(" ", "\n"),
        302: f"{clean[2]} again",
        303: f"{passage} {unique_text}",
        304: None,
        305: "",
    }
    rows = [*(clean | toxic | injected).items(), (0, clean[0]), (None, "no id")]
    source_dir = write_tables(
        tmp_path, rows, dict.fromkeys(range(100), 0) | dict.fromkeys(range(200, 240), 1)
    )

    docs, expected = (
        spark.read.parquet(f"{source_dir}/documents.parquet"),
        clean | toxic | injected,
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, {301, 305}, {302}, ()]
    ):
        stage(spark, docs, source_dir).write.parquet(f"{source_dir}/{name}")
        docs = spark.read.parquet(f"{source_dir}/{name}")
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | ({} if dropped_ids else {303: unique_text})
        assert docs.columns == DOCUMENTS_SCHEMA.names
        assert collect_by_id(docs, "text", "n_chars", "doc") == {
            doc_id: (text, len(text or ""), "mine") for doc_id, text in expected.items()
        }
    lengths = collect_by_id(
        corpus_pipeline.STAGES[-1][1](spark, docs, source_dir), "length"
    )
    assert lengths == {
        doc_id: len(reference_token_ids(text)) + 1 for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("rows", "lengths"), [([], {}), ([(1, None), (2, "")], {1: 1})]
)
def test_handles_corpus_without_words_or_labels(spark, tmp_path, rows, lengths):
    assert (
        collect_by_id(
            corpus_pipeline.run(spark, write_tables(tmp_path, rows, {})), "length"
        )
        == lengths
    )

"""Tests for shared task utilities: batch splitting, grouping, atomic writes and input prefetching."""

from __future__ import annotations

import threading

import pyarrow as pa
import pytest

from tillmarts.llm import files, tasks


def test_blocks_limit_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    assert [
        len(block) for block in tasks.blocks([batch, batch[:0]], block_bytes=4)
    ] == [3, 1, 1]


def test_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 5])]
    assert [
        (key, sum(map(len, parts))) for (key,), parts in tasks.groups(batches, "key")
    ] == [(1, 1), (2, 3), (5, 1)]


def test_prefetches_input_in_order_while_consumer_is_stalled(monkeypatch):
    monkeypatch.setattr(tasks, "STALL_SECONDS", 0.01)
    third_input_requested = threading.Event()

    def generate_inputs():
        yield from (0, 1)
        third_input_requested.set()
        yield from range(2, 50)

    results = tasks._run_with_prefetch(
        lambda inputs: (-number for number in inputs), generate_inputs()
    )
    assert next(results) == 0 and third_input_requested.wait(10)
    assert list(results) == list(range(-1, -50, -1))


def test_file_creation_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(OSError, match="lost executor"), files.create(
        f"file:{tmp_path}/part"
    ) as file:
        file.write(b"half")
        raise OSError("lost executor")
    assert files.list_folder(str(tmp_path)) == []
    for _ in range(2):
        with files.create(f"file://{tmp_path}/part") as file:
            file.write(b"whole")
    assert (
        files.list_folder(str(tmp_path)) == ["part"]
        and (tmp_path / "part").read_bytes() == b"whole"
    )

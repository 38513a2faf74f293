"""Run Python functions over Arrow batches on the executors, in blocks of bounded size."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.llm import files
from tillmarts.llm.arrays import get_binary_buffers, find_runs, iter_row_slices
from tillmarts.sources.scratch import new_scratch_path, stage

Batches = Iterator[pa.RecordBatch]

# Bytes of text per block. The arrays derived from a block are roughly twenty times this size.
BLOCK_BYTES = 2 * 1024 * 1024
STALL_SECONDS = 2

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: _run_with_prefetch(func, batches), schema)


def map_to_tables(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], list[pa.RecordBatch]],
    *schemas: str,
) -> list[DataFrame]:
    """Build several DataFrames in one pass. ``func`` returns one batch per schema for each block of ``docs``."""
    names = [f"table_{index}" for index in range(len(schemas))]

    def apply(batches: Batches) -> Batches:
        for block in blocks(batches):
            nested = [
                pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())
                for batch in func(block)
            ]
            yield pa.record_batch(nested, names)

    columns = (
        f"{name} array<struct<{schema}>>" for name, schema in zip(names, schemas)
    )
    staged_df = stage(map_batches(docs, apply, ", ".join(columns)))
    return [staged_df.select(F.inline(name)) for name in names]


def map_values(
    func: Callable[..., pa.Array],
    kind: str,
    *columns: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF of return type ``kind``, in blocks sized by the first column's bytes."""

    def map_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_row_slices(
                get_binary_buffers(arrays[0])[1], block_bytes
            ):
                yield func(*(array[row_slice] for array in arrays))

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _run_with_prefetch(map_blocks, batches)

    _ship_package(SparkSession.active())
    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in every filter and field access.
    return F.arrow_udf(apply, kind).asNondeterministic()(*columns)


def blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Batches:
    """Split batches into blocks with at most ``block_bytes`` of ``column``. An oversized row gets its own block."""
    for batch in batches:
        for row_slice in iter_row_slices(
            get_binary_buffers(batch[column])[1], block_bytes
        ):
            yield batch[row_slice]


def groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[list[int], Batches]]:
    """Group rows by the integer columns ``keys`` into (key values, batches) pairs. Input must be sorted by ``keys``."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(*(batch[key].to_numpy() for key in keys)))
    )
    return groupby(chunks, lambda chunk: [chunk[key][0].as_py() for key in keys])


def distribute_groups(df: DataFrame, key: str, *sort_cols: Column | str) -> DataFrame:
    """Assign groups to partitions round-robin by their zero-based id in ``key``, and sort the rows for ``groups``."""
    num_partitions = task_count(df.sparkSession)
    return df.repartitionById(
        num_partitions, F.pmod(key, F.lit(num_partitions)).cast("int")
    ).sortWithinPartitions(key, *sort_cols)


def stage_and_release(df: DataFrame) -> DataFrame:
    """Stage ``df`` and clean up its upstream shuffle files, which would otherwise remain until garbage collection."""
    staged_df = stage(df)
    df.rdd.cleanShuffleDependencies()
    return staged_df


def task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _run_with_prefetch(
    func: Callable[[Iterator], Iterator], batches: Iterator
) -> Iterator:
    """Yield from ``func(batches)``, prefetching another input batch whenever writing a result stalls.

    Input and output share a socket. On some Linux kernels a full input buffer also blocks output, so a task that
    only waited to write would deadlock.
    """
    prefetched = deque()

    def iter_inputs() -> Iterator:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            yield batch

    def prefetch(result_consumed: threading.Event) -> None:
        while not result_consumed.wait(STALL_SECONDS):
            prefetched.extend(islice(batches, 1))

    with ThreadPoolExecutor(1) as pool:
        for result in func(iter_inputs()):
            future = pool.submit(prefetch, result_consumed := threading.Event())
            try:
                yield result
            finally:
                result_consumed.set()
                future.result()
    # The worker process is reused, and its next task may need the memory for NumPy rather than Arrow.
    pa.default_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not have to be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}/{package.name}-modules.zip"
        with files.create(path) as file:
            file.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)

"""Read per-file schemas from Parquet footers.

Spark infers a table's schema from one file or by merging all of them, and reads a file's missing columns as nulls.
Inspecting each footer is the only way to distinguish a missing column from actual nulls.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import PySparkTypeError
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_type

# Pairs of lowercase column name and type, as in ``DataFrame.dtypes``.
FileSchema = tuple[tuple[str, str], ...]

# Maximum number of footers read on the driver, and the target number per task for larger tables.
FILES_AT_ONCE = 64

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> dict[FileSchema, list[str]]:
    """Group files by schema. ``files`` are URIs as returned by ``DataFrame.inputFiles``."""
    paths = [unquote(file) for file in files]
    if len(paths) <= FILES_AT_ONCE:
        groups = _group_paths_by_schema(paths)
    else:
        paths_df = spark.createDataFrame(pa.table({"path": paths})).repartition(
            len(paths) // FILES_AT_ONCE
        )
        groups = paths_df.mapInArrow(
            _group_batches, "layout array<array<string>>, paths array<string>"
        ).collect()
    paths_by_schema = defaultdict(list)
    for schema, group_paths in groups:
        for path in group_paths:
            paths_by_schema[
                (
                    tuple(map(tuple, schema))
                    if schema
                    else _read_schema_with_spark(spark, path)
                )
            ].append(path)
    return dict(paths_by_schema)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Spark-style URI to an Arrow filesystem and the path within it."""
    path = re.sub(r"^file:/+", "/", path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    output_schema = pa.schema(
        {"layout": pa.list_(pa.list_(pa.string())), "paths": pa.list_(pa.string())}
    )
    return (
        pa.record_batch(
            [*zip(*_group_paths_by_schema(batch["path"].to_pylist()))], output_schema
        )
        for batch in batches
    )


def _group_paths_by_schema(
    paths: Sequence[str],
) -> list[tuple[FileSchema | None, list[str]]]:
    paths_by_schema = defaultdict(list)
    for path in paths:
        paths_by_schema[_read_schema_with_arrow(path)].append(path)
    return list(paths_by_schema.items())


def _read_schema_with_arrow(path: str) -> FileSchema | None:
    """Read a file's schema with Arrow, or return None if its filesystem or a column type requires Spark."""
    try:
        filesystem, resolved_path = resolve_filesystem(path)
        schema = pq.read_schema(resolved_path, filesystem=filesystem)
        return tuple(
            (field.name.lower(), from_arrow_type(field.type).simpleString())
            for field in schema
        )
    except (OSError, pa.ArrowException, PySparkTypeError):
        return None


def _read_schema_with_spark(spark: SparkSession, path: str) -> FileSchema:
    # Many writers store timestamps without a time zone. These are read as UTC.
    return tuple(
        (name.lower(), dtype.removesuffix("_ntz"))
        for name, dtype in spark.read.parquet(path).dtypes
    )

"""Read source tables from a directory, a catalog or existing DataFrames.

A *source* is either a directory containing ``<table>.parquet`` (a file or a directory of files) for each
table, or a mapping from table name to a catalog table name or DataFrame.
"""

from __future__ import annotations

import os
import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.primitives.frames import union_all
from tillmarts.sources.footers import FileSchema, group_files_by_schema
from tillmarts.sources.schemas import DECLARED_SCHEMAS, SCHEMAS

Source = str | os.PathLike | Mapping[str, str | DataFrame]

# Each pattern matches a group of mutually compatible types.
COMPATIBLE_TYPES = [
    r"(tiny|small|big)?int|decimal.*",
    r"float|double",
    r"string.*|(var)?char.*",
    r"timestamp(_ntz)?",
]


class SchemaError(ValueError):
    """A source table is missing from the mapping, lacks a declared column or has a column type mismatch."""


def read_table(
    spark: SparkSession,
    source: Source,
    name: str,
    fallback_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a source table and conform it to its declared schema, ignoring column name case and extra columns.

    Compatible types are cast, and the job fails if a cast would change a value. An incompatible type, or a column
    missing from any file, raises ``SchemaError`` immediately unless ``fallback_exprs`` has a SQL expression for it.
    """
    if isinstance(source, Mapping):
        df = _read_mapped_table(spark, source, name)
        return _conform_to_schema(df, _get_schema(df), name, fallback_exprs)
    df = spark.read.schema(DECLARED_SCHEMAS[name]).parquet(_table_path(source, name))
    paths_by_schema = _read_file_schemas(spark, df.inputFiles(), name)
    if not any(_find_schema_errors(schema, name) for schema in paths_by_schema):
        return df

    def read_file_group(schema: FileSchema, paths: list[str]) -> DataFrame:
        schema_ddl = ", ".join(
            f"{column} {dtype}"
            for column, dtype in schema
            if column in DECLARED_SCHEMAS[name].names
        )
        reader = spark.read.schema(schema_ddl or DECLARED_SCHEMAS[name])
        base_path = _table_path(source, name)
        group_df = (
            reader.parquet(base_path)
            if len(paths_by_schema) == 1
            else reader.option("basePath", base_path).parquet(*paths)
        )
        return _conform_to_schema(group_df, schema, name, fallback_exprs)

    return union_all(read_file_group(*group) for group in paths_by_schema.items())


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read all POS lines."""
    return read_table(spark, source, "pos_lines")


def check_schemas(spark: SparkSession, source: Source) -> None:
    """Validate the seven source tables, raising ``SchemaError`` with every missing column and inexact type match."""

    def read_schemas(name: str) -> Collection[FileSchema]:
        if isinstance(source, Mapping):
            return [_get_schema(_read_mapped_table(spark, source, name))]
        return _read_file_schemas(spark, _list_files(spark, source, name), name)

    _raise_schema_errors(
        [
            error
            for name in SCHEMAS
            for schema in read_schemas(name)
            for error in _find_schema_errors(schema, name).values()
        ]
    )


class LineStream:
    """Streaming reader for POS lines. A mapping source may provide a table name or a streaming DataFrame."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark, self._source = spark, source
        self._checked: set[str] = set()

    def lines(self, **options: object) -> DataFrame:
        reader = self._spark.readStream.options(**options)
        if isinstance(self._source, Mapping):
            lines = self._source.get("pos_lines")
            lines = (
                reader.table(lines)
                if isinstance(lines, str)
                else _read_mapped_table(self._spark, self._source, "pos_lines")
            )
            return _conform_to_schema(lines, _get_schema(lines), "pos_lines")
        # By default Spark skips files more than a week older than the newest one, which would drop late arrivals.
        reader = reader.option("maxFileAge", "36500d")
        # The file stream source rejects a single-file path, but accepts a glob matching a file or directory.
        return reader.schema(SCHEMAS["pos_lines"]).parquet(
            f"{os.fspath(self._source)}/{{pos_lines.parquet}}"
        )

    def check_new_files(self) -> None:
        """Raise ``SchemaError`` if any file added since the last call does not match the declared schema."""
        if not isinstance(self._source, Mapping):
            new_files = sorted(
                set(_list_files(self._spark, self._source, "pos_lines")) - self._checked
            )
            for schema in _read_file_schemas(self._spark, new_files, "pos_lines"):
                _raise_schema_errors(_find_schema_errors(schema, "pos_lines").values())
            self._checked.update(new_files)


def _conform_to_schema(
    df: DataFrame,
    actual_schema: FileSchema,
    name: str,
    fallback_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    actual_types = dict(actual_schema)
    errors = _find_schema_errors(actual_schema, name)
    columns = []
    for column, declared_type in _declared_types(name).items():
        if column not in errors:
            columns.append(column)
        elif _is_compatible(actual_types.get(column, ""), declared_type):
            columns.append(
                _cast_or_raise(
                    column, actual_types[column], declared_type, errors.pop(column)
                ).alias(column)
            )
        elif column in (fallback_exprs or {}):
            columns.append(
                F.expr(fallback_exprs[column]).cast(declared_type).alias(column)
            )
            del errors[column]
    _raise_schema_errors(errors.values())
    return df.select(columns)


def _cast_or_raise(
    column: str, actual_type: str, declared_type: str, error: str
) -> Column:
    if actual_type == "timestamp_ntz":
        return F.timestamp_micros(
            F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {column})")
        )
    if (
        not re.search("int|decimal", actual_type)
        or actual_type.endswith("int")
        and declared_type == "bigint"
    ):
        return F.col(column).cast(declared_type)
    cast_value = F.col(column).try_cast(declared_type)
    message = F.concat(
        F.lit(f"{error}, which can't hold "), F.col(column).cast("string")
    )
    return F.when(cast_value.eqNullSafe(F.col(column)), cast_value).otherwise(
        F.raise_error(message)
    )


def _is_compatible(actual_type: str, declared_type: str) -> bool:
    return any(
        re.fullmatch(pattern, actual_type) and re.fullmatch(pattern, declared_type)
        for pattern in COMPATIBLE_TYPES
    )


def _find_schema_errors(actual_schema: FileSchema, name: str) -> dict[str, str]:
    """Return an error message for each declared column that is missing or has a different type."""
    actual_types = dict(actual_schema)
    return {
        column: f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {declared_type}"
        for column, declared_type in _declared_types(name).items()
        if actual_types.get(column) != declared_type
    }


def _raise_schema_errors(errors: Collection[str]) -> None:
    if errors:
        raise SchemaError("; ".join(dict.fromkeys(errors)))


def _read_file_schemas(
    spark: SparkSession, files: list[str], name: str
) -> dict[FileSchema, list[str]]:
    """Group files by schema. Partition columns come from directory names and use their declared types."""
    declared_fields = _declared_types(name).items()
    return {
        (
            *(
                (column, dtype)
                for column, dtype in declared_fields
                if f"/{column}=" in paths[0].lower()
            ),
            *schema,
        ): paths
        for schema, paths in group_files_by_schema(spark, files).items()
    }


def _declared_types(name: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString() for field in DECLARED_SCHEMAS[name]
    }


def _get_schema(df: DataFrame) -> FileSchema:
    return tuple((column.lower(), dtype) for column, dtype in df.dtypes)


def _list_files(
    spark: SparkSession, source_dir: str | os.PathLike, name: str
) -> list[str]:
    return (
        spark.read.schema(DECLARED_SCHEMAS[name])
        .parquet(_table_path(source_dir, name))
        .inputFiles()
    )


def _read_mapped_table(
    spark: SparkSession, source: Mapping[str, str | DataFrame], name: str
) -> DataFrame:
    if name not in source:
        raise SchemaError(f"no table is named for {name}")
    return (
        spark.read.table(source[name])
        if isinstance(source[name], str)
        else source[name]
    )


def _table_path(source_dir: str | os.PathLike, name: str) -> str:
    return f"{os.fspath(source_dir)}/{name}.parquet"

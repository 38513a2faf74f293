"""File I/O helpers that let tasks read and write directly on any shared file system supported by Arrow."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a failed task can be retried safely."""
    filesystem, resolved_path = _resolve_path(path)
    parent_dir = posixpath.dirname(resolved_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as file:
        yield file
    filesystem.move(temp_path, resolved_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Local and mounted files are memory-mapped for zero-copy reads."""
    filesystem, resolved_path = _resolve_path(path)
    return (
        pa.memory_map(resolved_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(resolved_path)
    )


def list_folder(folder: str) -> list[str]:
    """Return sorted entry names, excluding hidden and in-progress files. A missing folder is treated as empty."""
    filesystem, resolved_path = _resolve_path(folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(resolved_path, allow_not_found=True)
    )
    return sorted(
        entry.base_name for entry in entries if not entry.base_name.startswith(".")
    )


def require_empty(folder: str) -> None:
    """Raise ``FileExistsError`` if the folder is not empty, to avoid mixing output from different runs."""
    if list_folder(folder):
        raise FileExistsError(f"{folder} is not empty")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a plain path or Spark-style URI to an Arrow file system and path."""
    path = re.sub(r"^file:/+", "/", path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))

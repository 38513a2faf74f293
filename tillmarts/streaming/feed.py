"""Process the till feed in micro-batches with ``foreachBatch``."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillmarts.sources.journal import Journal
from tillmarts.sources.reader import LineStream, Source
from tillmarts.sources.tables import FolderDestination, PartitionedTable, Partitions


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings. The default processes all available files, ``bytes_per_batch`` at a time, then stops.

    ``files_per_batch`` replaces the byte limit with a file limit. If ``every`` is set to an interval such as
    '5 minutes', the stream polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None
    bytes_per_batch: int = 64 * 1024**3


DEFAULT_TRIGGER = Pace()


def run_stream(
    source: Source,
    columns: Sequence[str],
    table: PartitionedTable,
    process_batch: Callable[[DataFrame, int], object],
    config: Pace,
) -> None:
    """Call ``process_batch`` with the selected ``columns`` and ID of each micro-batch not yet applied to ``table``.

    The checkpoint is stored inside the table's directory, so the two are always moved or reset together.
    After a restart, the last batch may be replayed with the same ID. A file with a missing column fails
    the stream before its batch is processed.
    """
    feed = LineStream(table.spark, source)

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        feed.check_new_files()
        process_batch(batch_df, batch_id)

    file_limit = {"maxFilesPerTrigger": config.files_per_batch}
    byte_limit = {"maxBytesPerTrigger": config.bytes_per_batch}
    stream_df = feed.lines(
        **file_limit if config.files_per_batch else byte_limit
    ).select(*dict.fromkeys(columns))
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(validate_and_process).option(
        "checkpointLocation", f"{table.path}/_progress"
    )
    writer.trigger(**trigger).start().awaitTermination()


class _PendingCommit(NamedTuple):
    """The ID of a staged batch and a JSON list of the partitions that it overwrites."""

    sequence: int
    partitions: str


def make_idempotent_writer(
    table: PartitionedTable,
    compute_updates: Callable[[DataFrame], tuple[DataFrame, Partitions]],
) -> Callable[[DataFrame, int], None]:
    """Build a ``run_stream`` callback from a function that returns a batch's new rows and the partitions to overwrite.

    Rows that move between partitions cannot be committed atomically. The output is therefore staged first, so a
    replayed batch rewrites the same rows instead of recomputing them from a partially updated table.
    """
    staging = FolderDestination(table.spark, f"{table.path}/_revision")
    journal = Journal(staging, "batches", _PendingCommit)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_commit = next(
            (entry for entry in journal.last_attempt() if entry.sequence == batch_id),
            None,
        )
        if pending_commit is None:
            updates_df, partitions = compute_updates(batch_df)
            staging.replace("rows", updates_df)
            journal.record(
                pending_commit := _PendingCommit(batch_id, json.dumps(list(partitions)))
            )
        table.replace(staging.read("rows"), set(json.loads(pending_commit.partitions)))

    return process_batch

"""Write web pages to WARC archives, and read archives of any size in parallel.

A gzipped archive can't be split at arbitrary offsets, so each task scans its byte range for the gzip magic bytes,
validates the candidates by decoding them, and reads the records that start in its range; see ``warc_records``.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillmarts.llm import files
from tillmarts.llm.tasks import BLOCK_BYTES, Batches, blocks, map_batches
from tillmarts.llm.warc_records import BLANK_LINE, Record, gzip_member, iter_records
from tillmarts.primitives.lookups import join_lookup
from tillmarts.sources.scratch import stage

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 3,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to the empty shared ``folder`` and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits that refer to it. Rows tied for that id are all responses, as are duplicates
    whose ids are all null. Null html becomes an empty payload, a null url becomes ``about:blank``, spaces and
    control characters in urls are percent-encoded, and other columns are ignored. Each partition is written to one
    file, which is overwritten on task retry.
    """
    files.require_empty(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        payloads.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row for block in blocks(batches, "payload") for row in block.to_pylist()
        )
        if first_row := next(rows, None):
            with files.create(
                f"{folder}/part-{TaskContext.get().partitionId():07d}.warc.gz"
            ) as file:
                sizes = (
                    file.write(_build_page_record(date, gzip_level, **row))
                    for row in chain([first_row], rows)
                )
                count = sum(1 for _ in sizes)
            yield pa.record_batch({"records": [count]})

    with_originals = join_lookup(
        payloads, stage(originals), ["content"], spread_by=["page_id", "url"]
    ).drop("content")
    ((count,),) = (
        map_batches(with_originals, write_partition, "records long")
        .select(F.sum("records"))
        .collect()
    )
    return count or 0


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files in ``folder``, in splits of ``split_bytes``; see ``RECORD_SCHEMA``.

    The payload of an HTTP message is its body, and ``payload_digest`` is its base32-encoded SHA-1. A revisit has no
    payload; its digest and size come from its headers and describe the original payload. ``page_id``, ``refers_to``
    and a revisit's size are null in archives from other writers. A corrupt file raises an error.
    """

    def read_splits(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            path = unquote(split["path"])
            with files.open_file(path) as file:
                for record in iter_records(
                    file, split["start"], min(split["start"] + split_bytes, file.size())
                ):
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.block) + 100 * len(record.headers)
                    if buffered_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    if not files.list_folder(folder):
        return spark.createDataFrame([], from_arrow_schema(RECORD_SCHEMA))
    archive_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz"
    ).where("length > 0")
    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = stage(
        archive_files.select(
            F.col("_metadata.file_path").alias("path"), split_offsets.alias("start")
        )
    )
    return map_batches(
        splits.repartition(max(1, splits.count())),
        read_splits,
        from_arrow_schema(RECORD_SCHEMA).toDDL(),
    )


def with_full_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a response with the same digest, leaving it null if there is no match."""
    records = stage(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    responses = records.where("record_type = 'response'").select(
        "payload_digest", "payload"
    )
    join_keys = ["payload_digest"]
    referenced_responses = join_lookup(
        responses, stage(revisits.select(join_keys).distinct()), join_keys, "left_semi"
    )
    resolved_revisits = join_lookup(
        revisits, stage(referenced_responses.dropDuplicates(join_keys)), join_keys
    )
    return records.where(~is_revisit).unionByName(resolved_revisits)


def _build_page_record(
    date: str,
    level: int,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = _digest(payload)
    url = re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original in (None, page_id):
        return gzip_member(headers, http_headers + BLANK_LINE + payload, level)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original,
        "Full-Payload-Length": len(payload),
    }
    return gzip_member(headers, http_headers + BLANK_LINE, level)


def _record_to_row(path: str, record: Record) -> dict[str, object]:
    headers = record.headers

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    if headers.get("warc-type") == "revisit":
        declared_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        payload_fields = {
            "payload_digest": declared_digest or None,
            "payload_bytes": get_int_header("full-payload-length"),
        }
    else:
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = record.block.partition(BLANK_LINE)[2] if is_http else record.block
        payload_fields = {
            "payload_digest": _digest(payload),
            "payload_bytes": len(payload),
            "payload": payload,
        }
    return payload_fields | {
        "path": path,
        "offset": record.start,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": get_int_header("page-id"),
        "refers_to": get_int_header("refers-to-page-id"),
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_key: int | str, digest: str, date: str) -> str:
    """Build a deterministic record id so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{digest}/{page_key}').urn}>"

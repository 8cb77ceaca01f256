"""Write WARC 1.1 (ISO 28500) records and read directories of WARC archives into a DataFrame."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom.llm.archive_files import (
    READ_BYTES,
    list_archives,
    open_archive,
    read_up_to,
)
from cartloom.staging import checkpoint, lookup

HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
ROWS_PER_BATCH = 4096

# Maps `read_warc` output columns to WARC header fields.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

_HTTP_HEADERS_END_RE = re.compile(rb"\r?\n\r?\n|\Z")


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:`` followed by 32 Base32 characters."""
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def find_payload_offset(block: bytes, content_type: str) -> int:
    """Return the payload offset within a record block: the end of the headers for an HTTP message, otherwise 0."""
    return (
        _HTTP_HEADERS_END_RE.search(block).end()
        if content_type.startswith("application/http")
        else 0
    )


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding the block digest and content length."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def parse_records(
    stream: BinaryIO, file: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record, with header names lowercased."""
    for line in filter(bytes.strip, stream):
        headers, name = {}, ""
        while field := stream.readline().decode(errors="replace").rstrip():
            if field[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {field.strip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip()
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(
                f"{file} has no WARC record where one is due: {line[:40]!r}"
            )
        yield headers, read_up_to(stream, int(headers["content-length"]))


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by row count and by total ``payload`` size, if present."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"")
        if len(buffer) == ROWS_PER_BATCH or n_bytes >= READ_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_warc(
    spark: SparkSession, directory: str, *, payloads: bool = True
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files into one row per record. Each file is streamed by one task.

    The columns are ``file``, those in ``HEADER_COLUMNS`` (null if absent), ``payload_bytes``, ``payload`` (only if
    ``payloads`` is true) and ``is_intact``, which is true if the length and SHA-1 digests match the headers. Revisit
    records have no payload of their own; see :func:`resolve_revisits`. The result is empty if no files match.
    """
    string_ddl = "".join(f"{name} string, " for name in ("file", *HEADER_COLUMNS))
    schema = StructType.fromDDL(
        f"{string_ddl}is_intact boolean, payload_bytes bigint"
        + ", payload binary" * payloads
    )
    arrow_schema = to_arrow_schema(schema)

    def read_rows(file: str) -> Iterator[dict]:
        with open_archive(file) as stream:
            for headers, block in parse_records(stream, file):
                payload = block[
                    find_payload_offset(block, headers.get("content-type", "")) :
                ]
                row = {
                    name: headers.get(field) for name, field in HEADER_COLUMNS.items()
                }
                row |= {
                    "file": file,
                    "is_intact": _verify_record(headers, block, payload),
                    "payload_bytes": len(payload),
                }
                yield (row | {"payload": payload}) if payloads else row

    def read_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (
            file for batch in file_batches for file in batch["file"].to_pylist()
        ):
            yield from to_record_batches(read_rows(file), arrow_schema)

    return list_archives(spark, directory, ".warc").mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit record with the payload and ``original_uri`` of the record it refers to.

    Both are null if the referenced record is not in ``records``. ``original_uri`` is null for other record types.
    """
    records = checkpoint(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    originals = (
        non_revisits.select(
            col("record_id").alias("refers_to"),
            col("target_uri").alias("original_uri"),
            *payload_cols,
        )
        .join(lookup(revisits.select("refers_to").distinct()), "refers_to", "semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = revisits.drop(*payload_cols).join(lookup(originals), "refers_to", "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _verify_record(headers: dict[str, str], block: bytes, payload: bytes) -> bool:
    digest_inputs = {"warc-block-digest": block}
    if headers.get("warc-type") != "revisit":
        digest_inputs["warc-payload-digest"] = payload
    checks = [
        (headers[name], data)
        for name, data in digest_inputs.items()
        if headers.get(name, "").startswith("sha1:")
    ]
    return len(block) == int(headers["content-length"]) and all(
        sha1_digest(data) == digest for digest, data in checks
    )

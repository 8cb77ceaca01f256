"""Convert a folder of legacy ARC files to WARC, deduplicating payloads across all files.

Each file is streamed twice, by a single task per pass: first to compute payload digests, then to write the WARC
file. Between passes, Spark groups by digest to find each file's duplicate records. Payloads are never shuffled.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom.llm.arc import ArcReader, ArcRecord
from cartloom.llm.archive_files import list_archives, open_archive, write_archive
from cartloom.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    format_record,
    to_record_batches,
    find_payload_offset,
    sha1_digest,
)
from cartloom.sources import folders
from cartloom.staging import checkpoint, lookup

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES_SCHEMA = (
    "file_no int, offset bigint, record_id string, target_uri string, date string, "
    "payload_digest string, payload_bytes bigint"
)
METRIC_COLUMNS = ["n_records", "n_revisits", "n_truncated", "skipped_bytes"]


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    *,
    min_revisit_bytes: int = 0,
    first_by: Column | str = "date",
) -> DataFrame:
    """Convert each ``.arc`` to ``.warc`` and each ``.arc.gz`` to ``.warc.gz``, in a folder with no WARC files yet.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first stays a response
    and the rest become revisit records that refer to it. ``first_by`` orders them by ``date`` or ``target_uri``;
    ties, such as duplicate records, are broken by file and offset. Empty payloads are deduplicated like any other.

    Record IDs are derived from the file name, offset and content, so reruns produce byte-identical output. Records
    cut off by the end of a file, compressed or not, are kept and marked as truncated. Returns one row per
    ``arc_file`` (none for an empty folder) with its ``warc_file``, ``n_records``, ``n_revisits``, ``n_truncated``
    and ``skipped_bytes`` (bytes that belong to no record).
    """
    if not list_archives(spark, warc_folder, ".warc").isEmpty():
        raise FileExistsError(f"{warc_folder} holds archives already")
    files_df = list_archives(spark, arc_folder, ".arc")
    schema = StructType.fromDDL(CAPTURES_SCHEMA)
    captures_df = files_df.mapInArrow(
        partial(_list_captures, schema=to_arrow_schema(schema)), schema
    )
    captures_df = checkpoint(
        captures_df.where(col("payload_bytes") >= min_revisit_bytes)
    )

    first_capture = F.min(
        struct(
            struct(first_by).alias("rank"),
            "file_no",
            "offset",
            "record_id",
            "target_uri",
            "date",
        )
    )
    duplicates_df = (
        captures_df.groupBy("payload_digest")
        .agg(first_capture.alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    revisits_df = (
        captures_df.join(lookup(duplicates_df), "payload_digest")
        .where(col("record_id") != col("first.record_id"))
        .select(
            "file_no", "offset", "first.record_id", "first.target_uri", "first.date"
        )
    )
    n_partitions = max(files_df.count(), 1)
    grouped_by_file = [
        df.repartitionById(n_partitions, "file_no").groupBy("file_no")
        for df in (files_df, revisits_df)
    ]
    output_folder = folders.qualify_path(spark, warc_folder)
    report_schema = ", ".join(
        [
            "arc_file string",
            "warc_file string",
            *(f"{name} bigint" for name in METRIC_COLUMNS),
        ]
    )
    return checkpoint(
        grouped_by_file[0]
        .cogroup(grouped_by_file[1])
        .applyInArrow(
            lambda listing, revisits: _convert_file(listing, revisits, output_folder),
            report_schema,
        )
    )


def build_warc_headers(
    record: ArcRecord, arc_file: str
) -> tuple[dict[str, str | None], int]:
    """Map an ARC record's header to WARC headers, and return them with the payload offset.

    A ``filedesc:`` record becomes ``warcinfo``, an HTTP or DNS response becomes ``response``, and anything else
    becomes ``resource``. Fields specific to ARC version 2 are preserved as ``ARC-`` headers.
    """
    fields = {
        name: quote(value, punctuation + " " * (name != "url"))
        for name, value in record.fields.items()
    }
    scheme = fields["url"].partition(":")[0].lower()
    media_type = fields.get("media_type", "")
    if record.describes_file:
        record_type = "warcinfo"
        content_type = "text/plain"
    elif scheme in ("http", "https") and record.content.startswith(b"HTTP/"):
        record_type = "response"
        content_type = HTTP_RESPONSE_CONTENT_TYPE
    elif scheme == "dns":
        record_type, content_type = "response", "text/dns"
    else:
        record_type = "resource"
        content_type = media_type if "/" in media_type else "application/octet-stream"

    payload_offset = find_payload_offset(record.content, content_type)
    digest = sha1_digest(record.content[payload_offset:])
    date = f"{record.time.isoformat()}Z"
    record_key = (
        f"{arc_file.rpartition('/')[2]} {record.offset} {fields['url']} {date} {digest}"
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": date,
        "Content-Type": content_type,
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
    }
    capture_headers = {
        "WARC-Target-URI": fields["url"],
        "WARC-IP-Address": fields.get("ip"),
        "WARC-Payload-Digest": digest,
        "ARC-Result-Code": fields.get("status"),
        "ARC-Checksum": fields.get("checksum"),
        "ARC-Location": fields.get("location"),
    }
    return (
        headers if record.describes_file else headers | capture_headers
    ), payload_offset


def _list_captures(
    listings: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def read_captures(file_no: int, file: str) -> Iterator[dict]:
        with open_archive(file) as stream:
            for record in ArcReader(stream):
                headers, payload_offset = build_warc_headers(record, file)
                if headers["WARC-Type"] == "response" and not record.is_truncated:
                    header_values = [
                        headers[f"WARC-{name}"]
                        for name in (
                            "Record-ID",
                            "Target-URI",
                            "Date",
                            "Payload-Digest",
                        )
                    ]
                    yield dict(
                        zip(
                            schema.names,
                            (
                                file_no,
                                record.offset,
                                *header_values,
                                len(record.content) - payload_offset,
                            ),
                        )
                    )

    for row in (row for listing in listings for row in listing.to_pylist()):
        yield from to_record_batches(read_captures(**row), schema)


def _convert_file(listing: pa.Table, revisits: pa.Table, warc_folder: str) -> pa.Table:
    """Convert one ARC file to WARC. ``revisits`` maps the offset of each duplicate record to its original."""
    arc_file = listing["file"][0].as_py()
    warc_name = ".warc".join(arc_file.rpartition("/")[2].rsplit(".arc", 1))
    revisit_index_by_offset = {
        offset: index for index, offset in enumerate(revisits["offset"].to_pylist())
    }
    metrics = Counter()

    def convert_records(reader: ArcReader) -> Iterator[bytes]:
        warcinfo_id = None
        for record in reader:
            (headers, payload_offset), block = (
                build_warc_headers(record, arc_file),
                record.content,
            )
            if record.describes_file:
                headers["WARC-Filename"], warcinfo_id = (
                    warc_name,
                    headers["WARC-Record-ID"],
                )
            else:
                headers["WARC-Warcinfo-ID"] = warcinfo_id
            if record.offset in revisit_index_by_offset:
                (original,) = revisits.slice(
                    revisit_index_by_offset[record.offset], 1
                ).to_pylist()
                headers |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": original["record_id"],
                    "WARC-Refers-To-Target-URI": original["target_uri"],
                    "WARC-Refers-To-Date": original["date"],
                }
                block = block[:payload_offset]
            metrics.update(
                n_records=1,
                n_revisits=int(record.offset in revisit_index_by_offset),
                n_truncated=int(record.is_truncated),
            )
            yield format_record(headers, block)
        metrics["skipped_bytes"] = reader.skipped_bytes

    warc_file = f"{warc_folder}/{warc_name}"
    with open_archive(arc_file) as stream:
        write_archive(warc_file, convert_records(ArcReader(stream)))
    return pa.table(
        {
            "arc_file": [arc_file],
            "warc_file": [warc_file],
            **{name: [metrics[name]] for name in METRIC_COLUMNS},
        }
    )

"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

Each record is a header line ending in a content length, followed by that many bytes. A file begins with a
``filedesc:`` record whose content starts with the format version, which determines the fields in later headers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from cartloom.llm.archive_files import read_up_to

MAX_HEADER_BYTES = 2**24

# Legacy crawlers left spaces in URLs and media types, and wrote timestamps with 8 to 17 digits.
_COMMON_FIELDS_PATTERN = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>[\da-fA-F.:]+|-) (?P<time>\d{8,17}) (?P<media_type>.*)"
_V2_FIELDS_PATTERN = (
    rb" (?P<status>-?\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}


class ArcRecord(NamedTuple):
    """An ARC record with its byte offset in the decompressed file. Empty and ``-`` header fields are omitted."""

    offset: int
    fields: dict[str, bytes]
    time: datetime
    content: bytes
    is_truncated: bool

    @property
    def describes_file(self) -> bool:
        return self.fields["url"].startswith(b"filedesc:")


class ArcReader:
    """Iterate over the ARC records in a stream. Malformed header lines are skipped and counted in ``skipped_bytes``."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, offset = 1, 0
        while line := self.stream.readline(MAX_HEADER_BYTES):
            # Try both versions for a filedesc header: files may be concatenated, and it precedes the version number.
            header = _parse_header(
                line, (2, 1) if line.startswith(b"filedesc:") else (version,)
            )
            if header is None:
                self.skipped_bytes += len(line) if line.strip() else 0
                offset += len(line)
                continue
            fields, timestamp = header
            content = read_up_to(self.stream, int(fields["length"]))
            record = ArcRecord(
                offset, fields, timestamp, content, len(content) < int(fields["length"])
            )
            if record.describes_file:
                version = 2 if content.startswith(b"2 ") else 1
            offset += len(line) + len(content)
            yield record


def _parse_header(
    line: bytes, versions: tuple[int, ...]
) -> tuple[dict[str, bytes], datetime] | None:
    match = next(
        filter(
            None, (HEADER_PATTERNS[version].fullmatch(line) for version in versions)
        ),
        None,
    )
    if match is None:
        return None
    digits = match["time"].ljust(14, b"0")
    try:
        timestamp = datetime(
            int(digits[:4]),
            *(int(digits[start : start + 2]) for start in range(4, 14, 2)),
        )
    except ValueError:
        return None
    return {
        name: value
        for name, value in match.groupdict().items()
        if value not in (b"", b"-")
    }, timestamp

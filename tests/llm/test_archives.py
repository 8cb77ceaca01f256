"""Round-trip tests for ARC-to-WARC conversion. The captures are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from cartloom.llm.arc_conversion import METRIC_COLUMNS, convert_archives
from cartloom.llm.archive_files import open_archive
from cartloom.llm.warc import read_warc, resolve_revisits
from tests.helpers import collect_as_dict

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\x00\xff\r\n\r\nWARC/1.1\r\nhttp://fake.test/ 192.0.2.9 19990101000000 text/html 5\n\n"
LARGE_PAYLOAD = bytes(range(256)) * 70_000


def make_arc_record(header, content):
    return b"%b %d\n%b\n" % (header.encode(), len(content), content)


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Tests\nURL IP-address Archive-date\n",
    ),
    make_arc_record(
        "http://a.test/late 192.0.2.1 19990101000000 text/html",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "http://a.test/with spacé 192.0.2.1 199611041421 text/html; charset=latin-1",
        b"HTTP/1.0 200 OK\n\nbare",
    ),
    make_arc_record(
        "http://a.test/empty 192.0.2.1 19961104142103 no-type", HTTP_HEADER
    ),
    make_arc_record(
        "dns:a.test 192.0.2.53 19961104142103 text/dns", b"a.test. 60 IN A 192.0.2.1"
    ),
    make_arc_record("ftp://a.test/large - 19961104142103123 no-type", LARGE_PAYLOAD),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Tests\nURL\n\n",
    ),
    make_arc_record(
        "http://b.test/early 192.0.2.2 19970101000000 text/html 302 fac0 http://b.test/ 9 two.arc",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "http://b.test/empty 192.0.2.2 19961104142104 text/html 200 - - 99 two.arc",
        HTTP_HEADER,
    ),
]


@pytest.fixture
def arc_folder(tmp_path):
    directory = tmp_path / "old [1] %20"
    directory.mkdir()
    (directory / "_one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (directory / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    (directory / "notes.txt").write_text("no archive")
    return str(directory)


def test_round_trips_arc_v1_and_v2(spark, arc_folder, tmp_path):
    report_df = convert_archives(spark, arc_folder, str(tmp_path / "new"))
    assert sorted(report_df.select(METRIC_COLUMNS).collect()) == [
        (3, 1, 0, 0),
        (6, 1, 0, 0),
    ]
    records_df = resolve_revisits(read_warc(spark, str(tmp_path / "new")))
    assert (
        collect_as_dict(records_df, "record_id", "is_intact").keys()
        == collect_as_dict(records_df.filter("is_intact"), "record_id").keys()
    )
    captures_df = records_df.filter("record_type != 'warcinfo'")
    assert collect_as_dict(
        captures_df, "target_uri", "record_type", "date", "original_uri", "payload"
    ) == {
        "http://a.test/late": (
            "revisit",
            "1999-01-01T00:00:00Z",
            "http://b.test/early",
            HEADER_LIKE_PAYLOAD,
        ),
        "http://a.test/with%20spac%C3%A9": (
            "response",
            "1996-11-04T14:21:00Z",
            None,
            b"bare",
        ),
        "http://a.test/empty": ("response", "1996-11-04T14:21:03Z", None, b""),
        "dns:a.test": (
            "response",
            "1996-11-04T14:21:03Z",
            None,
            b"a.test. 60 IN A 192.0.2.1",
        ),
        "ftp://a.test/large": ("resource", "1996-11-04T14:21:03Z", None, LARGE_PAYLOAD),
        "http://b.test/early": (
            "response",
            "1997-01-01T00:00:00Z",
            None,
            HEADER_LIKE_PAYLOAD,
        ),
        "http://b.test/empty": (
            "revisit",
            "1996-11-04T14:21:04Z",
            "http://a.test/empty",
            b"",
        ),
    }
    for payload, size, digest in captures_df.select(
        "payload", "payload_bytes", "payload_digest"
    ).collect():
        assert (size, digest) == (
            len(payload),
            "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )

    compressed = (tmp_path / "new/two.warc.gz").read_bytes()
    assert zlib.decompressobj(31).decompress(compressed).count(b"WARC-Type") == 1
    preserved_headers = b"\r\nARC-Result-Code: 302\r\nARC-Checksum: fac0\r\nARC-Location: http://b.test/\r\n"
    assert preserved_headers in gzip.decompress(compressed)
    assert HEADER_LIKE_PAYLOAD not in (tmp_path / "new/_one.warc").read_bytes()


def test_conversion_is_deterministic_and_does_not_overwrite(
    spark, arc_folder, tmp_path
):
    for name in ("first", "second"):
        report_df = convert_archives(
            spark,
            arc_folder,
            str(tmp_path / name),
            min_revisit_bytes=1,
            first_by="target_uri",
        )
    assert sorted(report_df.select("n_records", "n_revisits").collect()) == [
        (3, 1),
        (6, 0),
    ]
    first, second = (
        {file.name: file.read_bytes() for file in (tmp_path / x).iterdir()}
        for x in ("first", "second")
    )
    assert first == second and len(first) == 2
    with pytest.raises(FileExistsError):
        convert_archives(spark, arc_folder, str(tmp_path / "first"))


def test_handles_corrupt_duplicate_concatenated_and_empty_input(spark, tmp_path):
    malformed = b"no header\nhttp://a.test/ 192.0.2.1 19991399000000 text/html 0\n"
    (tmp_path / "a.arc").write_bytes(
        b"".join(
            [*ARC_V1_RECORDS[:2], malformed, ARC_V1_RECORDS[1], *ARC_V2_RECORDS[:2]]
        )[:-9]
    )
    (tmp_path / "b.arc").write_bytes(b"")
    report_df = convert_archives(spark, str(tmp_path), str(tmp_path / "new"))
    assert sorted(report_df.select(METRIC_COLUMNS).collect()) == [
        (0, 0, 0, 0),
        (5, 1, 1, len(malformed)),
    ]

    warc_path = tmp_path / "new/a.warc"
    assert warc_path.read_bytes().count(b"WARC-Truncated") == 1
    warc_path.write_bytes(warc_path.read_bytes().replace(b"\x00\xff", b"\x00\xfe", 1))
    assert read_warc(spark, str(tmp_path / "new")).filter("NOT is_intact").count() == 1


def test_converts_readable_prefix_of_truncated_gzip_file(spark, tmp_path):
    random_payload = random.Random(0).randbytes(100_000)
    last_record = make_arc_record(
        "http://a.test/cut 192.0.2.1 19990101000000 image/gif",
        HTTP_HEADER + random_payload,
    )
    (tmp_path / "a.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [*ARC_V1_RECORDS[:2], last_record]))[:-40_000]
    )
    report_df = convert_archives(spark, str(tmp_path), str(tmp_path / "new"))
    assert report_df.select(METRIC_COLUMNS).collect() == [(3, 0, 1, 0)]
    payloads = collect_as_dict(
        read_warc(spark, str(tmp_path / "new")).filter("is_intact"),
        "target_uri",
        "payload",
    )
    assert payloads["http://a.test/late"] == HEADER_LIKE_PAYLOAD
    assert len(payloads["http://a.test/cut"]) > 59_000 and random_payload.startswith(
        payloads["http://a.test/cut"]
    )


def test_open_archive_handles_truncated_padded_and_corrupt_gzip_members(tmp_path):
    def decompress(compressed):
        (tmp_path / "a.gz").write_bytes(compressed)
        with open_archive(f"file:{tmp_path}/a.gz") as stream:
            return stream.read()

    members = [gzip.compress(record) for record in ARC_V2_RECORDS]
    uncompressed = b"".join(ARC_V2_RECORDS)
    compressed = b"".join(members)
    prefixes = [
        decompress(compressed[:length]) for length in range(len(compressed) + 1)
    ]
    assert (
        all(map(uncompressed.startswith, prefixes))
        and prefixes == sorted(prefixes)
        and prefixes[-1] == uncompressed
    )
    assert (
        decompress(
            bytes(40_000).join(
                [*members, gzip.compress(b""), gzip.compress(LARGE_PAYLOAD), b""]
            )
        )
        == uncompressed + LARGE_PAYLOAD
    )
    with pytest.raises(ValueError, match="a.gz is damaged"):
        decompress(members[0][:-8] + bytes(8) + members[1])

"""Streaming archive I/O on any Arrow-supported file system. Files ending in ``.gz`` are gzip-compressed."""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from cartloom.sources import folders
from cartloom.sources.tables import create_small_table

READ_BYTES = 2**24
BUFFER_BYTES = 2**20
# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to at most roughly READ_BYTES.
DECOMPRESS_CHUNK_BYTES = 2**14
COMPRESSION_LEVEL = 3
GZIP_WBITS = 16 + zlib.MAX_WBITS


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List a folder's plain and gzipped archives as ``file_no`` and ``file``, in name order, one per partition."""
    folder, names = folders.qualify_path(spark, folder), folders.list_names(
        spark, folder, hidden=True
    )
    files = [
        f"{folder}/{name}"
        for name in names
        if name.removesuffix(".gz").endswith(extension)
    ]
    files_df = create_small_table(
        spark, "file_no int, file string", list(enumerate(files))
    )
    return files_df.repartitionById(max(len(files), 1), "file_no")


@contextmanager
def open_archive(file: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing it on the fly.

    A truncated gzip file yields whatever data remains, like a truncated plain file. Any other corruption raises
    an error that includes the file name.
    """
    file_system, path = folders.get_arrow_path(file)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield io.BufferedReader(
            _ChunkedStream(_decompress_gzip(stream, file))
            if file.endswith(".gz")
            else stream
        )


def _decompress_gzip(stream: BinaryIO, file: str) -> Iterator[bytes]:
    """Yield decompressed chunks from a multi-member gzip stream, skipping zero padding between members."""
    decompressor = None
    while compressed := stream.read(DECOMPRESS_CHUNK_BYTES):
        while compressed := compressed if decompressor else compressed.lstrip(b"\0"):
            decompressor = decompressor or zlib.decompressobj(GZIP_WBITS)
            try:
                yield decompressor.decompress(compressed)
            except zlib.error as error:
                raise ValueError(f"{file} is damaged: {error}") from error
            compressed = decompressor.unused_data
            if decompressor.eof:
                decompressor = None


class _ChunkedStream(io.RawIOBase):
    """A readable stream backed by an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self.pieces = filter(None, chunks)
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self.rest or memoryview(next(self.pieces, b""))
        n_bytes = min(len(buffer), len(chunk))
        buffer[:n_bytes], self.rest = chunk[:n_bytes], chunk[n_bytes:]
        return n_bytes


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes or until EOF. Reads in chunks so that a corrupt length cannot over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def write_archive(file: str, records: Iterable[bytes]) -> None:
    """Write an archive atomically, so a task can safely fail or be retried at any point.

    Each record is compressed separately, which lets other tools start reading at any record.
    """
    file_system, path = folders.get_arrow_path(file)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(
                gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
                if file.endswith(".gz")
                else record
            )
    file_system.move(temp_path, path)

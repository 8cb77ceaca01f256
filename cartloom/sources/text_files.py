"""Batch and streaming readers that read text files byte for byte, in splits.

Spark's built-in text reader silently skips files whose names start with ``_`` or ``.`` and strips byte order
marks. To avoid both, tasks read the raw bytes directly from any file system that Arrow supports.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from cartloom.settings import SPLIT_BYTES
from cartloom.sources.folders import get_arrow_path, glob_paths, qualify_path
from cartloom.sources.tables import create_small_table
from cartloom.staging import choose_parallelism

LINES_SCHEMA = (
    "file_name string, file_key bigint, split_start bigint, place bigint, line binary"
)
BLOCK_BYTES = 2**20

# Marker, checksum and temporary files that Spark and Hadoop write alongside data files.
_IGNORED_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|\.[^/]*\.crc|[^/]*\._COPYING_|_temporary/.*)$"
)
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")


class FileSplit(NamedTuple):
    """An input split covering the lines that begin in byte range ``[start, stop)``, or a whole compressed file."""

    file: str
    start: int
    stop: int


def find_files(spark: SparkSession, paths: str | Iterable[str]) -> dict[str, int]:
    """Expand file paths, glob patterns and directories (recursively) into a mapping of file path to size."""
    matched_paths = (
        match
        for path in ([paths] if isinstance(paths, str) else paths)
        for match in glob_paths(spark, path)
    )
    return {
        file: size for path in matched_paths for file, size in _list_files(path).items()
    }


def read_files(spark: SparkSession, file_sizes: Mapping[str, int]) -> DataFrame:
    """Read the files as one row per line, without line feeds. ``place`` is the line's 0-based index in its split.

    ``file_key`` distinguishes files with the same name in different directories.
    """
    target_task_bytes = max(
        BLOCK_BYTES, sum(file_sizes.values()) // choose_parallelism(spark) + 1
    )
    tasks = _pack_splits(file_sizes, min(SPLIT_BYTES.of(spark), target_task_bytes))
    rows = [
        (task_id, *split) for task_id, splits in enumerate(tasks) for split in splits
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_splits(
            FileSplit(**row)
            for batch in batches
            for row in batch.drop_columns("task").to_pylist()
        )

    splits_df = create_small_table(
        spark, "task int, file string, start bigint, stop bigint", rows
    )
    return splits_df.repartitionById(len(tasks), "task").mapInArrow(
        read_partition, LINES_SCHEMA
    )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new files in a directory like :func:`read_files`. Each file is read once and must arrive atomically."""
    spark.dataSource.register(_FolderSource)
    reader = spark.readStream.format(_FolderSource.name())
    return reader.load(
        folder=qualify_path(spark, folder), split_bytes=SPLIT_BYTES.of(spark)
    )


def _list_files(path: str) -> dict[str, int]:
    file_system, root = get_arrow_path(path)
    if (info := file_system.get_file_info(root)).is_file:
        return {path: info.size}
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    file_sizes = {info.path[len(root) :]: info.size for info in entries if info.is_file}
    return {
        path + name: size
        for name, size in sorted(file_sizes.items())
        if not _IGNORED_FILE_PATTERN.search(name)
    }


def _pack_splits(
    file_sizes: Mapping[str, int], task_bytes: int
) -> list[list[FileSplit]]:
    """Bin-pack files into tasks of about ``task_bytes``, splitting large files and combining small ones."""
    tasks, remaining_bytes = [[]], task_bytes
    for file, size in file_sizes.items():
        start = 0
        while start < size:
            if remaining_bytes <= 0:
                tasks.append([])
                remaining_bytes = task_bytes
            stop = (
                size
                if file.endswith(_COMPRESSED_SUFFIXES)
                else min(size, start + remaining_bytes)
            )
            tasks[-1].append(FileSplit(file, start, stop))
            start, remaining_bytes = stop, remaining_bytes - (stop - start)
    return tasks


def _read_splits(splits: Iterable[FileSplit]) -> Iterator[pa.RecordBatch]:
    for split in splits:
        file_key = int.from_bytes(
            hashlib.sha256(split.file.encode()).digest()[:8], "big", signed=True
        )
        split_metadata = {
            "file_name": split.file.rpartition("/")[2],
            "file_key": file_key,
            "split_start": split.start,
        }
        lines_read = 0
        for block in _blocks(split):
            lines = pc.split_pattern(
                pa.array([block.removesuffix(b"\n")]), b"\n"
            ).flatten()
            columns = {
                name: pa.repeat(value, len(lines))
                for name, value in split_metadata.items()
            }
            yield pa.record_batch(
                {
                    **columns,
                    "place": np.arange(lines_read, lines_read + len(lines)),
                    "line": lines,
                }
            )
            lines_read += len(lines)


def _blocks(split: FileSplit) -> Iterator[bytes]:
    """Yield the contents of a split in blocks aligned to line boundaries."""
    file_system, path = get_arrow_path(split.file)
    is_compressed = path.endswith(_COMPRESSED_SUFFIXES)
    raw_stream = (
        file_system.open_input_stream(path)
        if is_compressed
        else file_system.open_input_file(path)
    )
    with io.BufferedReader(raw_stream) as stream:
        remaining_bytes = np.inf if is_compressed else split.stop - split.start
        if split.start:
            stream.seek(split.start - 1)
            remaining_bytes -= len(stream.readline()) - 1
        while remaining_bytes > 0 and (
            block := stream.read(min(BLOCK_BYTES, remaining_bytes))
        ):
            block += b"" if block.endswith(b"\n") else stream.readline()
            remaining_bytes -= len(block)
            yield block


class _FolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "cartloom_text_files"

    def schema(self) -> str:
        return LINES_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FolderStreamReader(
            self.options["folder"], int(self.options["split_bytes"])
        )


class _FolderStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets are directory listings. A micro-batch reads the files added between two offsets."""

    def __init__(self, folder: str, split_bytes: int):
        self.folder = folder
        self.split_bytes = split_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {
            file.removeprefix(self.folder): size
            for file, size in _list_files(self.folder).items()
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        new_files = {
            self.folder + name: size for name, size in end.items() if name not in start
        }
        return [
            InputPartition(splits)
            for splits in _pack_splits(new_files, self.split_bytes)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read_splits(partition.value)

"""Directory listing and small-file I/O through the Hadoop FileSystem API, for any file system the session supports."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a path from :func:`qualify_path` to an Arrow file system and path that Python tasks can access."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths matching a path or glob pattern. Raises ``FileNotFoundError`` if none match."""
    file_system, hadoop_path = get_hadoop_path(spark, pattern)
    if not (matches := file_system.globStatus(hadoop_path)):
        raise FileNotFoundError(pattern)
    return [status.getPath().toString() for status in matches]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, *, hidden: bool = False) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist.

    Names starting with ``_`` or ``.``, which Spark's readers skip, are excluded unless ``hidden`` is true.
    """
    file_system, hadoop_path = get_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if hidden or not name.startswith(("_", ".")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    file_system, temp_path = get_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if exists(spark, path) or not file_system.rename(
        temp_path, get_hadoop_path(spark, path)[1]
    ):
        raise FileExistsError(f"another writer has created {path}")

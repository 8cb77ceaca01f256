"""Performance tuning settings, read from the Spark session config. None of them affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer-valued Spark config entry with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Setting("spark.cartloom.broadcastBytes", 64 * 2**20)
"""Broadcast threshold: the maximum measured size, in bytes, of a lookup table to broadcast."""

ITEMSET_CHUNK_BYTES = Setting("spark.cartloom.itemsetChunkBytes", 64 * 2**20)
"""Size, in bytes, of the chunk of itemsets matched in each pass of the containment join."""

SPLIT_BYTES = Setting("spark.cartloom.splitBytes", 128 * 2**20)
"""Maximum number of bytes that a single task reads from uncompressed order files."""

TASK_CELLS = Setting("spark.cartloom.taskCells", 8_000_000)
"""Maximum number of basket items in a search branch mined by a Python task. Each task's total is under twice this.

Set to 0 to mine with built-in Spark operators only.
"""


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

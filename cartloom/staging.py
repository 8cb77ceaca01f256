"""Checkpointing and caching of intermediate results, with size estimates for choosing broadcast joins."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from cartloom.session import is_local
from cartloom.settings import BROADCAST_BYTES
from cartloom.sources import folders

OBSERVATION_WAIT_SECONDS = 30
ROWS_PER_TASK = 10_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            folders.qualify_path(spark, configured_dir)
        ):
            context.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cartloom-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def choose_parallelism(spark: SparkSession, n_rows: float = 0) -> int:
    """Return the task count for ``n_rows`` output rows: at least one per core, scaling up with the row count."""
    return max(
        2, spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Unlike a checkpoint, this preserves its partitioning."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@dataclass(frozen=True)
class StagedFrame:
    """A checkpointed DataFrame with its row count, estimated size and requested aggregates."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def lookup(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return this DataFrame, or a similarly sized one derived from it, hinted as the lookup side of a join.

        It is broadcast if the estimated size is within the broadcast threshold. Otherwise it is hinted for a
        sort-merge join, where adaptive query execution handles skewed keys.
        """
        lookup_df = self.frame if derived_df is None else derived_df
        return broadcast(lookup_df) if self.is_small else lookup_df.hint("merge")


def stage(frame: DataFrame, **totals: Column) -> StagedFrame:
    """Checkpoint a DataFrame, computing its size and the given aggregates in the same pass."""
    row_bytes = sum(
        (_estimate_bytes(col(field.name), field.dataType) for field in frame.schema),
        lit(8),
    )
    metrics = {"n_rows": count("*"), "n_bytes": F.sum(row_bytes), **totals}
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    checkpointed_df = checkpoint(frame.observe(observation, *aggregates))
    stats = _await(observation) or checkpointed_df.agg(*aggregates).first().asDict()
    return StagedFrame(
        checkpointed_df,
        stats["n_rows"],
        stats["n_bytes"] or 0,
        {name: stats[name] for name in totals},
    )


def lookup(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame and hint it as the lookup side of a join; see :meth:`StagedFrame.lookup`."""
    return stage(frame).lookup()


def _await(observation: Observation) -> dict | None:
    """Return the observed metrics, or None on timeout, since a busy cluster may drop the listener event."""
    results = []
    thread = threading.Thread(
        target=lambda: results.append(observation.get), daemon=True
    )
    thread.start()
    thread.join(OBSERVATION_WAIT_SECONDS)
    return results[0] if results else None


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's internal row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)).cast("long") + 16
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(16),
        )
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, NumericType):
            data_bytes = array_size(value).cast("long") * 8
        else:
            data_bytes = aggregate(
                value,
                lit(0).cast("long"),
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            )
        return coalesce(data_bytes, lit(0)) + 24
    return lit(8)

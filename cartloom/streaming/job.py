"""Base class for streaming jobs that commit each micro-batch exactly once as a table version."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartloom.session import ROCKSDB_STATE_SETTINGS, is_local
from cartloom.settings import configured
from cartloom.sources import folders
from cartloom.sources.tables import create_empty_table
from cartloom.sources.versions import VersionedTable
from cartloom.staging import checkpoint

RETAINED_VERSIONS = 10
MERGE_FAN_IN = 8

# No job emits rows on state expiry, so eviction can wait for the next non-empty batch.
STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class BatchResult(NamedTuple):
    """The table parts a micro-batch writes and the commit metadata (``notes``) passed to the next batch."""

    parts: Mapping[str, DataFrame]
    notes: Mapping = {}


class StreamJob(ABC):
    """A streaming query that commits each micro-batch as one version of the table at ``<path>/table``.

    A batch's output is committed atomically with its batch ID. When Spark replays a batch after a restart,
    it is skipped if already committed, so no rows are lost or duplicated.

    Each version stores a manifest of the versions that contain its parts, so a restart does not scan the history.
    Appended parts use tiered compaction with a fan-in of eight, which keeps the number of segments logarithmic
    in the number of batches.

    On a cluster, query state is stored in RocksDB. A local session uses its configured state store.
    """

    output_mode: ClassVar[str] = "append"

    replaced_parts: ClassVar[Mapping[str, str]] = {}
    """Schemas of the parts that each batch overwrites."""

    appended_parts: ClassVar[Mapping[str, str]] = {}
    """Schemas of the parts that each batch appends to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = VersionedTable(spark, f"{path}/table")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        """Compute the next version from a micro-batch of the prepared stream. The batch must be read exactly once."""

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. Trigger options are passed to ``DataStreamWriter.trigger``.

        ``state_partitions`` overrides the session's shuffle partition count for the streaming transformations.
        Spark fixes this count on the first start, and each partition writes files in every batch.
        """
        if self.notes().get("finished"):
            raise ValueError(f"the stream of {self.path} was finished and cannot go on")
        checkpoint_path = f"{self.path}/checkpoint"
        if "batch_id" in self.notes() and not folders.exists(
            self.spark, checkpoint_path
        ):
            raise FileNotFoundError(
                f"{checkpoint_path} is missing, so the feed would be counted a second time"
            )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write)
        )
        writer = writer.option("checkpointLocation", checkpoint_path)
        partition_conf = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        state_store_conf = {} if is_local(self.spark) else ROCKSDB_STATE_SETTINGS
        # A query copies the session configuration when it starts.
        with configured(
            self.spark, STREAM_SETTINGS | state_store_conf | partition_conf
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available data, then stop."""
        offsets, commits = (
            folders.list_names(self.spark, f"{self.path}/checkpoint/{x}")
            for x in ("offsets", "commits")
        )
        # With a Python data source, a run that replays an uncommitted batch ends after that batch, so run twice.
        has_uncommitted_batch = max(map(int, offsets), default=-1) > max(
            map(int, commits), default=-1
        )
        for _ in range(1 + has_uncommitted_batch):
            self.start(
                *streams, state_partitions=state_partitions, availableNow=True
            ).awaitTermination()

    def notes(self) -> dict:
        """Return the commit metadata of the latest version."""
        latest = self.table.latest()
        return latest.notes if latest else {}

    def stored(self, part: str) -> DataFrame:
        """Return the current contents of a part, or an empty DataFrame if no batch has written it."""
        if segments := self.notes().get("holders", {}).get(part):
            return self._read(part, segments)
        return create_empty_table(
            self.spark, {**self.replaced_parts, **self.appended_parts}[part]
        )

    def superseded(self) -> list[str]:
        """List obsolete directories of overwritten parts left by earlier runs, which the caller can safely delete."""
        manifest = self.notes().get("holders", {})
        return [
            folder
            for part in self.replaced_parts.keys() & manifest.keys()
            for version in self.table.versions(
                up_to=max(manifest[part][-1][0] - RETAINED_VERSIONS, 0)
            )
            if folders.exists(self.spark, folder := self.table.folder(version, part))
        ]

    def _read(self, part: str, segments: list[list[int]]) -> DataFrame:
        """Read a part from its segments, given as ``[version number, compaction tier]`` pairs."""
        raw, compacted = (
            [
                self.table.version(n)
                for n, tier in segments
                if bool(tier) == is_compacted
            ]
            for is_compacted in (False, True)
        )
        dfs = [
            self.table.read_all(name, versions)
            for name, versions in ((part, raw), (f"{part}_merged", compacted))
            if versions
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _commit(self, result: BatchResult, **metadata) -> None:
        version_number = self.table.next_number()
        parts = dict(result.parts)
        manifest = dict(self.notes().get("holders", {}))
        for part, df in result.parts.items():
            segments = manifest.get(part, []) if part in self.appended_parts else []
            retained, tier = segments, 0
            while (
                sum(segment_tier == tier for _, segment_tier in retained)
                == MERGE_FAN_IN - 1
            ):
                retained, tier = retained[: 1 - MERGE_FAN_IN], tier + 1
            if tier:
                parts[part] = checkpoint(df)
                parts[f"{part}_merged"] = self._read(
                    part, segments[len(retained) :]
                ).unionByName(parts[part])
            manifest[part] = [*retained, [version_number, tier]]
        self.table.commit(parts, **result.notes, **metadata, holders=manifest)

    def _finish_with(self, result: BatchResult) -> None:
        self._commit(result, finished=True)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.notes().get("batch_id", -1):
            # Already committed, but Spark only rebuilds its state for a replayed batch when the batch is read.
            batch.write.format("noop").mode("append").save()
            return
        self._commit(
            self.process(self._in_own_session(batch), batch_id), batch_id=batch_id
        )
        for part in self.replaced_parts:
            self.table.expire(part, RETAINED_VERSIONS)

    def _in_own_session(self, batch: DataFrame) -> DataFrame:
        """Rebind the batch to the job's session, since the stream's cloned session disables adaptive execution."""
        view_name = f"batch_{uuid.uuid4().hex}"
        batch.createGlobalTempView(view_name)
        try:
            return self.spark.table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)

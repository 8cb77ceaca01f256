"""Versioned Parquet tables with atomic commits, for jobs that must recover from interruptions.

Each write attempt goes to its own directory and is committed only once its manifest exists.
Nothing is overwritten, so readers see the previous version until the next one is committed. A table
supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartloom.sources import folders

COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class Version:
    """A committed version: its directory within the table, the schema of each part, and commit metadata (``notes``)."""

    number: int
    folder: str
    schemas: dict
    notes: dict


class VersionedTable:
    """A directory of versions, numbered from 1, each consisting of named Parquet datasets (parts)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._seen: dict[int, Version] = {}
        self._n_finished = 0
        self._written: dict[str, list[str]] = defaultdict(list)

    def version(self, number: int) -> Version:
        """Return a committed version, reading only its own manifest."""
        if number not in self._seen:
            self._seen[number] = Version(
                **json.loads(folders.read_text(self.spark, self._manifest(number)))
            )
        return self._seen[number]

    def versions(self, after: int = 0, up_to: int | None = None) -> list[Version]:
        """Return the committed versions in the range ``(after, up_to]``, oldest first. Defaults to all versions."""
        numbers = range(1, self.next_number())[after:up_to]
        for number in reversed(numbers):
            may_be_compacted = (
                number % COMPACTION_FAN_IN == 0 and number - 1 not in self._seen
            )
            if may_be_compacted and folders.exists(self.spark, self._fold(number)):
                manifests = json.loads(
                    folders.read_text(self.spark, self._fold(number))
                )
                self._seen |= {
                    manifest["number"]: Version(**manifest) for manifest in manifests
                }
        return [self.version(number) for number in numbers]

    def fold_manifests(self) -> None:
        """Compact the latest manifests into one file when due, in tiers with a fan-in of ``COMPACTION_FAN_IN``.

        Writers that need the full history call this after each commit, so that :meth:`versions` reads O(log n)
        files for n versions. A compaction missed because of an interruption only causes extra reads.
        """
        number, span = self.next_number() - 1, 1
        while number and number % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        if span > 1 and not folders.exists(self.spark, self._fold(number)):
            manifests = [
                asdict(version) for version in self.versions(after=number - span)
            ]
            folders.create_text_atomically(
                self.spark, self._fold(number), json.dumps(manifests)
            )

    def since(self, part: str, up_to: int | None = None) -> list[Version]:
        """Return the latest version containing ``part`` and all later versions, without reading older ones.

        Returns all versions if none contains the part.
        """
        newest_first = reversed(range(1, self.next_number())[:up_to])
        start = next(
            (number for number in newest_first if part in self.version(number).schemas),
            1,
        )
        return self.versions(start - 1, up_to)

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        number = self.next_number() - 1
        return self.version(number) if number else None

    def find(self, batch: str) -> Version | None:
        """Return the version committed by a batch, if any. Checks only the version numbers the batch attempted."""
        attempts = map(
            int,
            filter(str.isdigit, folders.list_names(self.spark, self._attempts(batch))),
        )
        committed = (
            self.version(number)
            for number in sorted(attempts)
            if number < self.next_number()
        )
        return next(
            (version for version in committed if version.notes.get("batch") == batch),
            None,
        )

    def next_number(self) -> int:
        """Return the version number of the next commit, found by exponential search over the manifests."""
        step = 1
        while step:
            if folders.exists(self.spark, self._manifest(self._n_finished + step)):
                self._n_finished, step = self._n_finished + step, step * 2
            else:
                step //= 2
        return self._n_finished + 1

    def read(self, part: str, version: Version | None = None) -> DataFrame:
        """Read a part from the given version, defaulting to the latest."""
        return self.read_all(part, filter(None, [version or self.latest()]))

    def read_all(
        self, part: str, versions: Iterable[Version] | None = None
    ) -> DataFrame:
        """Read a part across the given versions (all by default) as an append-only table."""
        versions = self.versions() if versions is None else versions
        matching_versions = [version for version in versions if part in version.schemas]
        if not matching_versions:
            raise FileNotFoundError(f"no finished version of {self.path} has {part!r}")
        reader = self.spark.read.schema(
            StructType.fromJson(matching_versions[-1].schemas[part])
        )
        return reader.parquet(
            *(
                folders.escape_glob(self.folder(version, part))
                for version in matching_versions
            )
        )

    def commit(self, parts: Mapping[str, DataFrame], **notes) -> Version:
        """Write and commit the next version.

        ``notes`` is commit metadata and must be JSON-serializable. Pass ``batch`` to look up the version
        later with :meth:`find`.
        """
        number = self.next_number()
        schemas = {part: df.schema.jsonValue() for part, df in parts.items()}
        version = Version(number, f"v{number}-{uuid.uuid4().hex}", schemas, notes)
        for part, df in parts.items():
            df.write.parquet(self.folder(version, part))
        if "batch" in notes and not folders.exists(
            self.spark, marker := f"{self._attempts(notes['batch'])}/{number}"
        ):
            folders.create_text_atomically(self.spark, marker, "")
        self.seal(version)
        for part in parts:
            self._written[part].append(self.folder(version, part))
        return version

    def seal(self, version: Version) -> None:
        """Write a version's manifest atomically, making the version visible to readers."""
        folders.create_text_atomically(
            self.spark, self._manifest(version.number), json.dumps(asdict(version))
        )

    def expire(self, part: str, keep: int) -> None:
        """Delete superseded copies of a part written by this instance, retaining the latest ``keep``."""
        written_paths = self._written[part]
        while len(written_paths) > keep:
            file_system, hadoop_path = folders.get_hadoop_path(
                self.spark, written_paths.pop(0)
            )
            file_system.delete(hadoop_path, True)

    def folder(self, version: Version, part: str) -> str:
        """Return the directory path of a part within a version."""
        return f"{self.path}/{version.folder}/{part}"

    def _manifest(self, number: int) -> str:
        return f"{self.path}/_versions/{number}.json"

    def _fold(self, number: int) -> str:
        return f"{self.path}/_folds/{number}.json"

    def _attempts(self, batch: str) -> str:
        return f"{self.path}/_batches/{hashlib.sha256(json.dumps(batch).encode()).hexdigest()}"

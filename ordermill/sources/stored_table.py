"""Versioned Parquet tables that are safe to rewrite during concurrent reads and after a crash.

Every write goes to a new numbered directory and is committed once Spark writes its success marker.
Nothing is modified in place or deleted, so a failed write leaves the table unchanged. Each table
supports a single writer at a time.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from ordermill.operators.keys import null_safe_join, union_all
from ordermill.operators.windows import top_per_group
from ordermill.sources import files
from ordermill.sources.tables import MissingRelations

FULL, CHANGES = "full", "changes"
# Kind prefix for compacted changes, followed by the number of the first version included.
MERGED = "since"


class Version(NamedTuple):
    """A committed write. ``label`` is a writer-supplied tag for the work it covers, such as a batch ID."""

    number: int
    kind: str
    label: str
    path: str


class StoredTable:
    """A versioned table that supports overwrites, appends and upserts.

    With ``keys``, added rows are upserted using merge-on-read, so the cost of an update is proportional
    to the rows it changes. Once a read needs more than ``compact_after`` versions, the newest are compacted.
    An older version is included only if it is no larger than all later ones combined, so a row is rewritten
    roughly each time its version doubles in size, and small updates never rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if schema else None
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.compact_after = compact_after

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first, deduplicating repeated attempts at the same write."""
        committed = {}
        for folder in files.list_completed_folders(self.spark, self.path):
            number, kind, _, label = folder.split("-", 3)
            committed[int(number), kind] = Version(
                int(number), kind, label, f"{self.path}/{folder}"
            )
        return sorted(committed.values())

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    def replace(self, df: DataFrame, label: str = "") -> Version:
        """Overwrite the table with ``df``."""
        return self._write(df, _next_number(self.versions()), FULL, label)

    def add(self, df: DataFrame, label: str = "") -> Version:
        """Append ``df``, or upsert it if the table has ``keys``. An upsert must have at most one row per key."""
        active = self._current()
        version = self._write(df, _next_number(active), CHANGES, label)
        if len(active) >= self.compact_after:
            self._compact([*active, version])
        return version

    def read(self) -> DataFrame:
        """Read the current snapshot. A table with a declared schema is empty before its first write."""
        active = self._current()
        if not active:
            if self.schema is None:
                raise MissingRelations([self.path])
            return self._conform(self.spark.range(0).select().limit(0))
        return self._combined(active)

    def read_versions(self, *versions: Version) -> DataFrame:
        """Read the given versions in a single scan."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        # Each version is a separate root path, which partition discovery would otherwise reject.
        return reader.option("ignoreInvalidPartitionPaths", "true").parquet(
            *(version.path for version in versions)
        )

    def superseded(self) -> list[Version]:
        """Return the versions that reads no longer need, which a retention job may delete."""
        active = self._current()
        return [
            version
            for version in self.versions()
            if version < active[-1] and version not in active
        ]

    def _current(self) -> list[Version]:
        active = []
        for version in self.versions():
            if version.kind != CHANGES:
                start_number = (
                    0
                    if version.kind == FULL
                    else int(version.kind.removeprefix(MERGED))
                )
                active = [
                    earlier for earlier in active if earlier.number < start_number
                ]
            active.append(version)
        return active

    def _combined(self, versions: Sequence[Version]) -> DataFrame:
        """Merge consecutive versions, dropping rows that are superseded by a later version."""
        if not self.keys or len(versions) == 1:
            return self.read_versions(*versions)
        base, *deltas = versions
        changes = union_all(
            self.read_versions(delta).withColumn("_number", lit(delta.number))
            for delta in deltas
        )
        unchanged = null_safe_join(
            self.read_versions(base), changes.select(*self.keys), self.keys, "left_anti"
        )
        if len(deltas) > 1:
            changes = top_per_group(changes, self.keys, [desc("_number")], 1, "_age")
        return unchanged.unionByName(changes.drop("_number", "_age"))

    def _compact(self, versions: Sequence[Version]) -> None:
        sizes = [files.size(self.spark, version.path) for version in versions]
        start = min(
            [
                len(versions) - 2,
                *(i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            ]
        )
        kind = f"{MERGED}{versions[start].number}" if start else FULL
        self._write(
            self._combined(versions[start:]),
            versions[-1].number,
            kind,
            versions[-1].label,
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema, if any, filling missing columns with nulls."""
        return df.to(self.schema) if self.schema else df

    def _write(self, df: DataFrame, number: int, kind: str, label: str) -> Version:
        path = f"{self.path}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}-{label}"
        writer = self._conform(df).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            path,
            partitionBy=self.partition_by or None,
            compression=files.HIGH_COMPRESSION_CODEC,
        )
        return Version(number, kind, label, path)


def _next_number(versions: Sequence[Version]) -> int:
    return versions[-1].number + 1 if versions else 0

"""Versioned directories with atomic commits, so readers never see a partial write."""

import json
import time
from collections.abc import Collection
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from hearthlog.storage.files import FileSystem

# Number of recent versions each writer retains for in-flight readers.
_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class Version:
    """Manifest for one version, listing its data directories (``parts``) and commit metadata (``notes``)."""

    number: int
    parts: list[str]
    committed_at: float
    notes: dict


class VersionedFolder:
    """A directory where data is written to new subdirectories, which become visible once a manifest lists them.

    Concurrent writers are not supported. Each writer expires only the versions it committed itself.
    """

    def __init__(self, spark: SparkSession, root: str, remove_old_parts: bool = True):
        self.root = root
        self._files = FileSystem(spark, root)
        self._remove_old_parts = remove_old_parts
        self._own_parts: set[str] = set()
        self._own_versions: list[Version] = []

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        manifests = [
            name
            for name in self._files.names(self.path("_versions"))
            if name.endswith(".json")
        ]
        if not manifests:
            return None
        return Version(
            **json.loads(self._files.read_text(self.path(f"_versions/{manifests[-1]}")))
        )

    def path(self, part: str) -> str:
        """Return the path of ``part`` under the root directory."""
        return f"{self.root}/{part}"

    def new_part(self) -> str:
        """Generate a unique name for a new data directory."""
        part = f"data-{uuid4().hex}"
        self._own_parts.add(part)
        return part

    def commit(
        self, base_version: Version | None, parts: list[str], **metadata
    ) -> None:
        """Commit the version after ``base_version``. Fails if another writer has already committed it."""
        version = Version(
            base_version.number + 1 if base_version else 1, parts, time.time(), metadata
        )
        temp_path = self.path(f"_versions/{uuid4().hex}.draft")
        self._files.write_text(temp_path, json.dumps(asdict(version)))
        self._files.rename(temp_path, self._version_path(version))
        self._own_versions.append(version)
        if len(self._own_versions) > _RETAINED_VERSIONS:
            self._retire(self._own_versions.pop(0))

    def _version_path(self, version: Version) -> str:
        return self.path(f"_versions/{version.number:012d}.json")

    def _retire(self, version: Version) -> None:
        self._files.delete(self._version_path(version))
        if self._remove_old_parts:
            in_use = {
                part.partition("/")[0]
                for retained in self._own_versions
                for part in retained.parts
            }
            for part in (
                self._own_parts.intersection(
                    part.partition("/")[0] for part in version.parts
                )
                - in_use
            ):
                self._files.delete(self.path(part))
                self._own_parts.remove(part)


class Snapshot:
    """A Parquet table that supports atomic overwrites of the whole table or of selected partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self._versions = VersionedFolder(spark, folder)

    def version(self) -> Version | None:
        """Return the current version, or None if nothing has been written yet."""
        return self._versions.current()

    def location(self) -> str:
        """Return a glob pattern matching the current version's data directories."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(
                f"No snapshot was written to {self._versions.root} yet."
            )
        return (
            f"{self._files.absolute(self._versions.root)}/{{{','.join(version.parts)}}}"
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``. The result is isolated from later writes."""
        if partitions is None:
            return self.spark.read.parquet(self.location())
        parts = self._folders_of(partitions)
        return (
            self.spark.read.parquet(*map(self._versions.path, parts))
            if parts
            else self.read().limit(0)
        )

    def write(
        self,
        rows: DataFrame,
        partition_expr: Column | None = None,
        only: Collection[int] | None = None,
        **metadata,
    ) -> None:
        """Overwrite the table, optionally partitioned by the integer expression ``partition_expr``.

        If ``only`` is also given, just those partitions are overwritten and the others keep their existing files.
        """
        base_version = self.version()
        new_part = self._versions.new_part()
        folder = self._versions.path(new_part)
        parts = [new_part]
        if partition_expr is None:
            rows.write.parquet(folder)
        else:
            rows.withColumn("part", partition_expr).hint(
                "rebalance", "part"
            ).write.partitionBy("part").parquet(folder)
            parts = [
                f"{new_part}/{name}"
                for name in self._files.names(folder)
                if name.startswith("part=")
            ]
            if only is not None:
                parts += sorted(set(base_version.parts) - set(self._folders_of(only)))
            if not parts:
                # Readers infer the schema from a data file, so an empty table needs an empty file.
                rows.limit(0).write.parquet(f"{folder}/empty")
                parts = [f"{new_part}/empty"]
        self._versions.commit(base_version, parts, **metadata)

    def _folders_of(self, partitions: Collection[int]) -> list[str]:
        suffixes = tuple(f"/part={partition_id}" for partition_id in partitions)
        return [part for part in self.version().parts if part.endswith(suffixes)]

"""Merge-on-read tables that streaming jobs maintain through upserts and deletes.

A micro-batch writes only its changes, and readers resolve the latest change for each key. Each write records its batch
label as an idempotency key, so replaying a batch after a restart is a no-op.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.session import empty_dataframe
from hearthlog.storage.appends import DailyTable, Touched
from hearthlog.storage.versions import Version, VersionedFolder

_CHANGE_METADATA_SCHEMA = "_exists boolean, _revision bigint"


class UpsertTable(ABC):
    """Base class for Parquet-backed tables with one current row per key."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.columns = empty_dataframe(spark, schema).columns
        self.keys = keys
        self._versions = VersionedFolder(spark, folder)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current row for each key."""

    def has(self, label: str) -> bool:
        """Return whether the latest commit has the given label."""
        version = self._versions.current()
        return version is not None and version.notes["label"] == label

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or update rows by key. Keys in ``df`` must be unique."""
        self._write(df.select(*self.columns, F.lit(True).alias("_exists")), label)

    def replace(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Replace ``old_df``, a subset of the current rows, with ``new_df``. Unchanged rows are not rewritten."""
        union_df = old_df.select(
            *self.columns, F.lit(False).alias("_exists")
        ).unionByName(new_df.select(*self.columns, F.lit(True).alias("_exists")))
        diff_df = union_df.groupBy(*self.columns).agg(
            F.max("_exists").alias("_exists"), F.count("*").alias("_sides")
        )
        self._write(diff_df.filter("_sides = 1").drop("_sides"), label)

    def _write(self, changes_df: DataFrame, label: str) -> None:
        if not self.has(label):
            version = self._versions.current()
            changes_df = changes_df.withColumn(
                "_revision", F.lit(version.number if version else 0).cast("long")
            )
            self._versions.commit(
                version, self._store(changes_df, version, label), label=label
            )

    @abstractmethod
    def _store(
        self, changes_df: DataFrame, base_version: Version | None, label: str
    ) -> list[str]:
        """Write the changes and return the parts (data directories) of the next version."""

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        latest = F.max_by(F.struct(*value_columns), F.struct("_revision", "_exists"))
        return (
            df.groupBy(*self.keys)
            .agg(latest.alias("_latest"))
            .select(*self.keys, "_latest.*")
            .filter("_exists")
        )


class KeyedTable(UpsertTable):
    """Upsert table for active state, which grows with fleet size, not time. Compacts beyond ``max_parts`` parts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 12,
    ):
        super().__init__(spark, folder, schema, keys)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        version = self._versions.current()
        if version is None:
            return empty_dataframe(self.spark, self.schema)
        changes_df = self._changes(version)
        return (
            self._latest(changes_df) if len(version.parts) > 1 else changes_df
        ).select(*self.columns)

    def _store(
        self, changes_df: DataFrame, base_version: Version | None, label: str
    ) -> list[str]:
        retained_parts = base_version.parts if base_version else []
        new_part = self._versions.new_part()
        if len(retained_parts) >= self.max_parts:
            changes_df = self._latest(
                self._changes(base_version).unionByName(changes_df)
            )
            retained_parts = []
        changes_df.write.parquet(self._versions.path(new_part))
        return [*retained_parts, new_part]

    def _changes(self, version: Version) -> DataFrame:
        return self.spark.read.schema(
            f"{self.schema}, {_CHANGE_METADATA_SCHEMA}"
        ).parquet(*map(self._versions.path, version.parts))


class HistoryTable(UpsertTable):
    """Upsert table for data that grows over time, backed by an append-only change log partitioned by date of ``time``.

    ``keys`` must start with the appliance or feed column and include ``time``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ):
        super().__init__(spark, folder, schema, keys)
        self._changes = DailyTable(
            spark, folder, f"{schema}, {_CHANGE_METADATA_SCHEMA}", keys[0], time
        )

    def read(self) -> DataFrame:
        return self._current(self._changes.read())

    def read_since(self, affected: Touched, margin: int = 0) -> DataFrame:
        """Read the current rows for the keys and time ranges selected by ``DailyTable.read_since``."""
        return self._current(self._changes.read_since(affected, margin), "since")

    def _current(self, changes_df: DataFrame, *extra_columns: str) -> DataFrame:
        version = self._versions.current()
        committed_df = changes_df.filter(
            F.col("_revision") < (version.number if version else 0)
        )
        return self._latest(committed_df).select(*self.columns, *extra_columns)

    def _store(
        self, changes_df: DataFrame, base_version: Version | None, label: str
    ) -> list[str]:
        self._changes.append(changes_df, label)
        return []

"""The event table: one row per appliance, event type and timestamp."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthlog.operators.payloads import deduplicate_events
from hearthlog.schemas import EVENT_KEY, EVENT_KEY_BY_TIME, EVENTS_SCHEMA
from hearthlog.storage.appends import DailyTable
from hearthlog.storage.versions import Version, VersionedFolder


class EventTable:
    """A date-partitioned Parquet table of events. Concurrent writers are not supported.

    Parquet does not enforce primary keys, so appends deduplicate against existing keys. Each row's ``load_no`` is the
    table version that inserted it, which lets downstream jobs read incrementally.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._versions = VersionedFolder(spark, folder, remove_old_parts=False)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._versions.current() is not None

    def version(self) -> Version:
        """Return the current version, creating an empty table if none exists."""
        if self._versions.current() is None:
            self._versions.commit(None, [self._versions.new_part()])
        return self._versions.current()

    def read(self) -> DataFrame:
        """Read all events currently in the table."""
        return self.read_loads().drop("load_no")

    def read_loads(self) -> DataFrame:
        """Read all events, including the ``load_no`` column."""
        return self._content(self.version().parts[0]).read()

    def added_since(self, version_number: int) -> DataFrame:
        """Read the events inserted after the given version, which a reader of that version may not have seen."""
        return (
            self.read_loads().filter(F.col("load_no") > version_number).drop("load_no")
        )

    def sql_query(self) -> str:
        """Return SQL that selects the events stored at query time. It is valid until the table is replaced."""
        return f"SELECT appliance_id, event, ts, data FROM {self._content(self.version().parts[0]).sql_relation()}"

    def append(self, events_df: DataFrame, order_col: str) -> int:
        """Insert events with new keys, regardless of their age, and return the number of rows inserted.

        Duplicate keys are resolved by keeping the row with the lowest ``order_col``. ``events_df`` is evaluated twice.
        """
        version = self.version()
        existing_df = self._content(version.parts[0]).read_near(events_df)
        deduplicated_df = deduplicate_events(
            events_df.select(*EVENT_KEY, "data", order_col), order_col
        )
        return self._write(
            deduplicated_df.join(existing_df, list(EVENT_KEY_BY_TIME), "anti"),
            version,
            version.parts[0],
        )

    def replace(self, events_df: DataFrame) -> int:
        """Atomically overwrite the table and return the number of rows written. Event keys must be unique.

        The previous data files are not deleted, but are no longer part of the table.
        """
        return self._write(
            events_df, self._versions.current(), self._versions.new_part()
        )

    def _content(self, part: str) -> DailyTable:
        return DailyTable(
            self.spark, self._versions.path(part), f"{EVENTS_SCHEMA}, load_no bigint"
        )

    def _write(
        self, events_df: DataFrame, base_version: Version | None, part: str
    ) -> int:
        table = self._content(part)
        observation = Observation()
        output_df = events_df.withColumn(
            "load_no",
            F.lit(base_version.number + 1 if base_version else 1).cast("long"),
        )
        table.append_arranged(
            table.arrange(output_df).observe(observation, F.count("*").alias("n"))
        )
        self._versions.commit(base_version, [part])
        return observation.get["n"]

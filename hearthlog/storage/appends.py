"""Idempotent appends and date-partitioned tables with data skipping for micro-batch reads."""

from collections import defaultdict, deque
from collections.abc import Callable
from statistics import median_low
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hearthlog.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    add_micros,
    utc_date,
)
from hearthlog.plans.joins import Lookup
from hearthlog.session import materialize, empty_dataframe
from hearthlog.storage.files import FileSystem

_DATE_PARTITION_PREFIX = "event_date="
_KEY_BUCKETS = 1 << 14

# Only the latest micro-batch can be replayed, but several sinks may each have appended part of it.
_RETAINED_COMMIT_MARKERS = 8


class Appender:
    """Appends files to ``folder`` using a staged commit.

    Files are written to a hidden staging directory, marked as committed, and then moved into place. A retry that finds
    the commit marker only completes the move. Spark's append mode would duplicate the rows, and can even pick up
    partial output from a failed job. Each instance deletes its own markers once they expire.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files = FileSystem(spark, folder)
        self._own_marks: deque[str] = deque()

    def append(self, writer: DataFrameWriter, label: str | None = None) -> None:
        """Append the output of ``writer``. Retrying with a recent ``label`` is idempotent."""
        fs = self._files
        staging_dir = f"{self.folder}/_staging/{label or uuid4().hex}"
        previous_attempts = fs.names(staging_dir)
        for attempt in previous_attempts:
            if fs.exists(f"{staging_dir}/{attempt}/complete"):
                fs.merge(f"{staging_dir}/{attempt}/files", self.folder)
                return

        attempt_dir = f"{staging_dir}/{uuid4().hex}"
        writer.save(f"{attempt_dir}/files")
        fs.make_folder(f"{attempt_dir}/complete")
        fs.merge(f"{attempt_dir}/files", self.folder)
        fs.delete(f"{attempt_dir}/files" if label else staging_dir)
        if label:
            self._own_marks.append(attempt_dir if previous_attempts else staging_dir)
            if len(self._own_marks) > _RETAINED_COMMIT_MARKERS:
                fs.delete(self._own_marks.popleft())


def daily_spans(df: DataFrame) -> list[tuple[int, int]]:
    """Return the sorted (min, max) ``ts`` of each UTC day in epoch microseconds. Collects only one row per day."""
    micros = F.unix_micros("ts")
    spans_df = (
        df.filter(micros.isNotNull())
        .groupBy(period_index("ts", DAY))
        .agg(F.min(micros), F.max(micros))
    )
    return sorted((start, end) for _, start, end in spans_df.collect())


def _key_bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(_KEY_BUCKETS))


class Touched:
    """The distinct keys in a micro-batch. ``starts`` holds each key with its earliest timestamp as ``since``."""

    def __init__(
        self, batch: DataFrame, key: str = "appliance_id", time: Column | str = "ts"
    ):
        self.starts = materialize(
            batch.groupBy(key)
            .agg(F.min(time).alias("since"))
            .filter("since IS NOT NULL")
        )
        self._since_by_bucket = dict(
            self.starts.groupBy(_key_bucket(key))
            .agg(F.unix_micros(F.min("since")))
            .collect()
        )
        self.earliest = min(self._since_by_bucket.values(), default=None)
        self.lookup = Lookup(self.starts, key)

    def __bool__(self) -> bool:
        return self.earliest is not None

    def scan_filter(self, margin: int) -> str:
        """Build a Parquet pushdown predicate that covers each key's rows from ``since - margin`` onward.

        Most keys are on time and share one lower bound. Keys with late data are selected by hash bucket and grouped
        into tiers whose lookback doubles each time, so they do not widen the scan for the other keys.
        """
        median_since = median_low(self._since_by_bucket.values())
        tiers = defaultdict(dict)
        for bucket, since in self._since_by_bucket.items():
            tiers[(max(median_since - since, 0) // HOUR).bit_length()][bucket] = since
        return " OR ".join(
            f"epoch_minute >= {(min(since_by_bucket.values()) - margin) // MINUTE}"
            + (
                f" AND key_bucket IN ({', '.join(map(str, since_by_bucket))})"
                if tier
                else ""
            )
            for tier, since_by_bucket in tiers.items()
        )


class DailyTable:
    """An append-only Parquet table partitioned by the UTC date of its ``time`` column.

    Spark writes no Parquet statistics for timestamps, so an ``epoch_minute`` column is added for file skipping. If
    ``key`` is set, each file is sorted by that column's hash bucket to enable page skipping as well.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str | None = None,
        time: str = "ts",
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self.time = time
        self._appender = Appender(spark, folder)

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        return self._read(lambda day: True, "true")

    def read_since(self, affected: Touched, margin: int = 0) -> DataFrame:
        """Read each affected key's rows starting ``margin`` microseconds before its ``since``, adding that column."""
        first_day = (affected.earliest - margin) // DAY
        pruned_df = self._read(
            lambda day: day >= first_day, affected.scan_filter(margin)
        )
        return affected.lookup.join(pruned_df, spread_by=[self.time]).filter(
            F.col(self.time) >= add_micros("since", -margin)
        )

    def read_near(self, df: DataFrame, margin: int = 0) -> DataFrame:
        """Read a superset of the stored rows within ``margin`` microseconds of any ``ts`` in ``df``.

        A micro-batch is mostly recent rows plus a few late arrivals. Excluding the gap between them lets the scan use
        Parquet statistics to skip files that earlier batches wrote on the same day.
        """
        spans = [(start - margin, end + margin) for start, end in daily_spans(df)]
        days = {
            day for start, end in spans for day in range(start // DAY, end // DAY + 1)
        }
        if len(spans) > 2:
            spans = [(spans[0][0], spans[-2][1]), spans[-1]]
        predicates = (
            f"epoch_minute BETWEEN {start // MINUTE} AND {end // MINUTE}"
            for start, end in spans
        )
        return self._read(
            days.__contains__, " OR ".join(("epoch_minute IS NULL", *predicates))
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, using ``label`` as the idempotency key."""
        self.append_arranged(self.arrange(df), label)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by date to produce well-sized files, coalescing small partitions and splitting large ones."""
        columns = empty_dataframe(self.spark, self.schema).columns
        output_df = df.select(*columns, utc_date(self.time).alias("event_date")).hint(
            "rebalance", "event_date"
        )
        output_df = output_df.withColumn(
            "epoch_minute", period_index(self.time, MINUTE)
        )
        if self.key is None:
            return output_df
        return output_df.withColumn(
            "key_bucket", _key_bucket(self.key)
        ).sortWithinPartitions("event_date", "key_bucket")

    def append_arranged(self, arranged_df: DataFrame, label: str | None = None) -> None:
        """Append a DataFrame returned by ``arrange``."""
        self._appender.append(
            arranged_df.write.format("parquet").partitionBy("event_date"), label
        )

    def sql_relation(self) -> str:
        """Return a SQL table reference that resolves to the rows stored at query time."""
        if not self._day_folders():
            # Spark SQL infers the schema from a data file, so an empty table needs an empty file.
            empty_writer = empty_dataframe(self.spark, self.schema).write.format(
                "parquet"
            )
            Appender(
                self.spark, f"{self.folder}/{_DATE_PARTITION_PREFIX}1970-01-01"
            ).append(empty_writer)
        return f"parquet.`{FileSystem(self.spark, self.folder).absolute(self.folder)}`"

    def _day_folders(self) -> dict[int, str]:
        """Map epoch days to partition paths. Uses NumPy because ``datetime`` does not cover Spark's date range."""
        return {
            int(
                np.datetime64(
                    name.removeprefix(_DATE_PARTITION_PREFIX).lstrip("+"), "D"
                ).astype(int)
            ): f"{self.folder}/{name}"
            for name in FileSystem(self.spark, self.folder).names(self.folder)
            if name.startswith(_DATE_PARTITION_PREFIX)
        }

    def _read(self, day_filter: Callable[[int], bool], predicate: str) -> DataFrame:
        """Read rows matching ``predicate``. Partitions are pruned by ``day_filter`` before their files are listed."""
        if not (
            partition_paths := [
                folder for day, folder in self._day_folders().items() if day_filter(day)
            ]
        ):
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(
            f"{self.schema}, epoch_minute bigint, key_bucket int"
        ).parquet(*partition_paths)
        return df.filter(predicate).drop("epoch_minute", "key_bucket")

"""Streaming job that decodes pushed frames and poll responses, then logs, stores and counts the envelopes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlog.jobs.publish import publish_views
from hearthlog.operators.decoding import POLL, merge_feeds
from hearthlog.operators.health import count_events
from hearthlog.session import materialize
from hearthlog.storage.appends import DailyTable
from hearthlog.storage.keyed_table import KeyedTable
from hearthlog.storage.quarantine import Quarantine, as_record
from hearthlog.storage.store import Store
from hearthlog.streaming.export import TableSink, fan_out
from hearthlog.streaming.runner import Sink, start_batches
from hearthlog.vocabulary import FLUSH_SECONDS, REFRESH_SECONDS

MERGED_ENVELOPES_SCHEMA = (
    "source string, source_id bigint, feed_id bigint, appliance_id string, event string, ts timestamp,"
    " has_data boolean, has_error boolean, error_key string, data string, error string"
)


class _SeenKeys:
    """Tracks keys to deduplicate across micro-batches. Keys include ``ts``, so lookups read only a few days of data."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._seen = DailyTable(spark, folder, f"{schema}, batch string")

    def keep_new(self, df: DataFrame, label: str) -> DataFrame:
        seen_keys_df = (
            self._seen.read_near(df).filter(F.col("batch") != label).drop("batch")
        )
        self._seen.append(df.withColumn("batch", F.lit(label)), label)
        return df.join(seen_keys_df, seen_keys_df.columns, "anti")


class CountSink:
    """Maintains running envelope counts per appliance and event type in ``table``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            folder,
            "appliance_id string, event string, n bigint",
            ("appliance_id", "event"),
        )

    def __call__(self, envelopes: DataFrame, label: str) -> None:
        batch_counts_df = count_events(envelopes).withColumn("changed", F.lit(True))
        totals_df = (
            batch_counts_df.unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy(*self.table.keys)
            .agg(F.sum("n").alias("n"), F.max("changed").alias("changed"))
        )
        self.table.upsert(totals_df.filter("changed"), label)


def stream_events(
    frames: DataFrame,
    responses: DataFrame,
    sinks: Sequence[Sink],
    folder: str,
    appliance_id: str | None = None,
    flush_seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Start a query that merges both streams into envelopes for ``sinks``, optionally filtered to one appliance.

    Responses are deduplicated no matter how far apart the duplicates arrive. Envelopes have the columns of
    ``MERGED_ENVELOPES_SCHEMA``, ``received_at``, and a ``seq`` sort key that orders frames before responses. Job state
    is stored under ``folder``, and rows that cannot be decoded are written to ``<folder>/quarantine``.
    """
    write_to_sinks = fan_out(sinks)
    quarantine = Quarantine(frames.sparkSession, f"{folder}/quarantine")
    seen_responses = _SeenKeys(
        frames.sparkSession, f"{folder}/answered", "source_id bigint, ts timestamp"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        quarantine.add(
            batch_df.select(
                "problem",
                as_record("source", "source_id", "feed_id", "received_at", "raw"),
            ),
            label,
        )
        decoded_df = batch_df.filter("problem IS NULL").drop("problem", "raw")
        is_polled = F.col("source") == POLL
        # Caching would retain every shuffle partition, however small, and each sink would run one task per partition.
        new_responses_df = materialize(
            seen_responses.keep_new(decoded_df.filter(is_polled), label).distinct()
        )
        envelopes_df = decoded_df.filter(~is_polled).unionByName(new_responses_df)
        write_to_sinks(
            envelopes_df.withColumn(
                "seq", F.struct(is_polled.alias("polled"), "source_id")
            ),
            label,
        )

    return start_batches(
        merge_feeds(frames, responses, appliance_id),
        process_batch,
        f"{folder}/checkpoint",
        flush_seconds,
    )


def watch_feeds(
    frames: DataFrame,
    responses: DataFrame,
    folder: str,
    store: Store | None = None,
    sinks: Sequence[Sink] = (),
    appliance_id: str | None = None,
    flush_seconds: float | None = FLUSH_SECONDS,
    refresh_seconds: float | None = REFRESH_SECONDS,
) -> StreamingQuery:
    """Start the streaming job, writing ``stream_events`` output to a store, other sinks (e.g. ``LogSink``), or both.

    The store's table and views are created if they do not exist, and its sessions are refreshed every
    ``refresh_seconds``. A ``CountSink`` at ``<folder>/counts`` maintains running counts per appliance and event type.
    Stored events are immutable: if a frame and a response share a key, the one from the earlier micro-batch is kept.
    """
    output_sinks = list(sinks)
    if store is not None:
        publish_views(store)
        output_sinks.append(TableSink(store, refresh_seconds))
    count_sink = CountSink(frames.sparkSession, f"{folder}/counts")
    return stream_events(
        frames,
        responses,
        [fan_out(output_sinks), count_sink],
        folder,
        appliance_id,
        flush_seconds,
    )

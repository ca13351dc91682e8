"""Detect gaps in feed activity, including gaps that are still ongoing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlog.functions.time import micros_between, to_micros
from hearthlog.operators.decoding import decode_valid_frames
from hearthlog.operators.health import heartbeat_spans
from hearthlog.plans.timeline import before_here
from hearthlog.storage.appends import Touched
from hearthlog.storage.keyed_table import KeyedTable
from hearthlog.streaming.runner import LiveTable
from hearthlog.vocabulary import IDLE_TIMEOUT_SECONDS


class FeedSilences(LiveTable):
    """Tracks each feed's activity gaps (silences) in a stream of frames. An ongoing gap has a null ``silence_end``.

    The current time is the latest frame timestamp across all feeds. A small state table records when each feed was
    first and last seen, and whether it is currently silent. Closed gaps are partitioned by end date. A late frame can
    shorten, split or retract a gap, and only requires reading that feed's gaps that ended after it.
    """

    schema = "feed_id bigint, silence_start timestamp, silence_end timestamp"
    keys = ("feed_id", "silence_end")
    time = "silence_end"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_seconds: float = IDLE_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, folder)
        self.timeout_seconds = timeout_seconds
        feeds_schema = "feed_id bigint, heard_from timestamp, heard_until timestamp, is_silent boolean"
        self._feeds = KeyedTable(spark, f"{folder}/feeds", feeds_schema, ("feed_id",))

    def read(self) -> DataFrame:
        ongoing = (
            self._feeds.read()
            .filter("is_silent")
            .selectExpr("feed_id", "heard_until AS silence_start")
        )
        return self.table.read().unionByName(ongoing, allowMissingColumns=True)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_valid_frames(stream).select("feed_id", "ts")

    def apply(self, batch: DataFrame, label: str) -> None:
        if not (affected := Touched(batch, "feed_id")):
            return
        timeout = to_micros(self.timeout_seconds)
        feeds = self._feeds.read().drop("is_silent")
        new_spans = heartbeat_spans(batch, self.timeout_seconds)

        # Reconstruct active spans as the complement of the stored gaps between a feed's first and last frame.
        stored_gaps = self.table.read_since(affected)
        bounds = affected.lookup.join(feeds, "semi", ["heard_from"]).toDF(
            "feed_id", "silence_end", "silence_start"
        )
        edges = stored_gaps.drop("since").unionByName(bounds)
        edges = edges.selectExpr(
            "feed_id",
            "stack(2, silence_end, false, silence_start, true) AS (heard_from, stops)",
        )
        next_edge = F.lead("heard_from").over(
            Window.partitionBy("feed_id").orderBy("heard_from", "stops")
        )
        old_spans = (
            edges.withColumn("heard_until", next_edge).filter("NOT stops").drop("stops")
        )

        gap_start = F.max("heard_until").over(
            before_here(Window.partitionBy("feed_id").orderBy("heard_from"))
        )
        gaps = (
            old_spans.unionByName(new_spans)
            .select("feed_id", gap_start, "heard_from")
            .toDF(*self.table.columns)
        )
        self.table.replace(
            stored_gaps,
            gaps.filter(micros_between("silence_start", "silence_end") > timeout),
            label,
        )

        all_spans = feeds.unionByName(new_spans)
        max_event_time = all_spans.agg(F.max("heard_until")).scalar()
        new_bounds = (
            all_spans.groupBy("feed_id")
            .agg(F.min("heard_from"), F.max("heard_until"))
            .toDF(*feeds.columns)
        )
        updated_feeds = new_bounds.withColumn(
            "is_silent", micros_between("heard_until", max_event_time) > timeout
        )
        self._feeds.replace(self._feeds.read(), updated_feeds, label)

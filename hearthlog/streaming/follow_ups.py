"""Streaming jobs that compute, but do not send, the follow-up requests triggered by start-ups and pushed frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.functions.time import to_micros
from hearthlog.operators.payloads import deduplicate_events
from hearthlog.operators.requests import (
    as_triggers,
    frame_causes,
    request_candidates,
    request_targets,
    start_up_causes,
)
from hearthlog.operators.throttle import throttle_requests
from hearthlog.schemas import EVENT_KEY
from hearthlog.session import materialize
from hearthlog.sources.landing import read_landing
from hearthlog.storage.appends import DailyTable, Touched
from hearthlog.streaming.runner import LiveTable
from hearthlog.vocabulary import THROTTLE_SECONDS


class ThrottledRequests(LiveTable):
    """Throttles a stream of candidate requests.

    The stored requests also serve as throttle state. A micro-batch reprocesses each appliance from its earliest new
    row, so a late row is applied at its event time and may retract requests that are now throttled.
    """

    schema = (
        "appliance_id string, kind string, ts timestamp, event string, forced boolean"
    )
    keys = ("appliance_id", "kind", "ts", "event")
    time = "ts"
    input_schema = schema

    def __init__(
        self, spark: SparkSession, folder: str, min_seconds: float = THROTTLE_SECONDS
    ):
        super().__init__(spark, folder)
        self.min_seconds = min_seconds
        self._inputs = DailyTable(
            spark, f"{folder}/inputs", self.input_schema, "appliance_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.table.columns)

    def candidates(self, inputs: DataFrame, affected: Touched) -> DataFrame:
        """Return candidate requests for the stored input rows. The inputs may contain duplicates."""
        return inputs.distinct()

    def apply(self, batch: DataFrame, label: str) -> None:
        if self.table.has(label) or not (affected := Touched(batch)):
            return
        self._inputs.append(batch, label)
        existing = materialize(
            self.table.read_since(affected, margin=to_micros(self.min_seconds))
        )
        # Seed the throttle by forcing through requests still in cooldown. An empty event type marks these seed rows.
        seeds = existing.filter("ts < since").selectExpr(
            "appliance_id", "kind", "ts", "'' AS event", "true AS forced"
        )
        candidates = self.candidates(
            self._inputs.read_since(affected).drop("since"), affected
        )
        recomputed = throttle_requests(candidates.unionByName(seeds), self.min_seconds)
        self.table.replace(
            existing.filter("ts >= since"), recomputed.filter("event != ''"), label
        )


class FollowUpRequests(ThrottledRequests):
    """Tracks the throttled requests that are due for a fixed fleet, based on a stream of frames.

    Every appliance in ``registry`` starts with all requests allowed by the program ``catalog``, even if it never sends
    a frame. Frames from other appliances are ignored. Use ``FleetRequests`` for a fleet that changes over time.
    """

    input_schema = (
        "appliance_id string, event string, ts timestamp, frame_id bigint, cause string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: DataFrame,
        catalog: DataFrame,
        min_seconds: float = THROTTLE_SECONDS,
    ):
        super().__init__(spark, folder, min_seconds)
        self._targets = materialize(request_targets(registry, catalog))
        self._start_ups = DailyTable(spark, f"{folder}/start_ups", self.input_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the stream with start-ups staged in the job's own folder, so they trigger a batch without frames."""
        new_start_ups = start_up_causes(self._targets).join(
            self._start_ups.read(), list(EVENT_KEY), "anti"
        )
        self._start_ups.append(
            new_start_ups.filter("ts IS NOT NULL").withColumn(
                "frame_id", F.lit(0).cast("long")
            )
        )
        start_ups = read_landing(
            stream.sparkSession, self._start_ups.folder, self.input_schema
        )
        return frame_causes(stream).unionByName(start_ups)

    def candidates(self, inputs: DataFrame, affected: Touched) -> DataFrame:
        return request_candidates(
            as_triggers(deduplicate_events(inputs, "frame_id")), self._targets
        )

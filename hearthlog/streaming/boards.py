"""Live tables derived from appliance events: event counts, latest state, open alerts and event floods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions.time import MINUTE, period_start
from hearthlog.operators.alerts import alert_reports_sql
from hearthlog.operators.health import count_events
from hearthlog.operators.items import filter_appliance_events
from hearthlog.operators.state import latest_state
from hearthlog.plans.evaluation import apply_sql_steps
from hearthlog.plans.joins import salted_join
from hearthlog.session import materialize
from hearthlog.storage.appends import DailyTable, Touched
from hearthlog.storage.keyed_table import KeyedTable
from hearthlog.streaming.runner import LiveTable


class LiveAggregate(LiveTable):
    """A streaming aggregation that upserts changed groups. State grows with fleet size, not over time."""

    output_mode = "update"

    def apply(self, batch: DataFrame, label: str) -> None:
        if self.table.has(label):
            # Spark only commits aggregation state when the batch is evaluated, so force evaluation even on replay.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch, label)


class EventCounters(LiveAggregate):
    """Counts streamed envelopes by appliance and event type."""

    schema = "appliance_id string, event string, n bigint"
    keys = ("appliance_id", "event")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_events(stream)


class LatestState(LiveAggregate):
    """Rebuilds each appliance's current state from a stream of events. A late row never replaces a newer value."""

    schema = """
        appliance_id string, item_key string, item_value string, value_type string,
        updated_at timestamp, event string"""
    keys = ("appliance_id", "item_key")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return latest_state(stream)


class OpenAlerts(LiveTable):
    """Tracks alerts in an event stream that were reported since they were last cleared or the appliance disconnected.

    A small state table holds each alert's latest clear time and an aggregate of its uncleared reports. Individual
    reports are partitioned by day, and a micro-batch reads only those at or after each appliance's earliest new row.
    """

    schema = "appliance_id string, alert_key string, open_since timestamp, last_reported timestamp, n_reports bigint"
    keys = ("appliance_id", "alert_key")

    # Wildcard alert key for disconnects, which clear all of an appliance's alerts.
    _EVERY_ALERT = "*"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        marks_schema = "appliance_id string, alert_key string, ts timestamp, present boolean, batch string"
        self._marks = DailyTable(spark, f"{folder}/marks", marks_schema, "appliance_id")
        self._states = KeyedTable(
            spark, f"{folder}/states", f"{self.schema}, cleared_at timestamp", self.keys
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_appliance_events(stream).filter(
            F.col("event").isin(v.EVENT, v.DISCONNECTED)
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        if self._states.has(label) or not (affected := Touched(batch)):
            return
        self._marks.append(
            self._marks_in(batch).withColumn("batch", F.lit(label)), label
        )
        recent_reports = self._marks.read_since(affected).groupBy(
            *self.keys, "ts", "present"
        )
        recent_reports = materialize(
            recent_reports.agg(F.bool_and(F.col("batch") == label).alias("is_new"))
        )
        old_states = materialize(
            affected.lookup.join(self._states.read(), "semi", ["alert_key"])
        )
        new_states = materialize(self._advanced(old_states, recent_reports))
        self.table.replace(
            old_states.filter("n_reports > 0"),
            new_states.filter("n_reports > 0"),
            label,
        )
        self._states.upsert(new_states, label)

    def _marks_in(self, events: DataFrame) -> DataFrame:
        reports = (
            apply_sql_steps(events, alert_reports_sql)
            .filter("present IS NOT NULL")
            .drop("source")
        )
        disconnects = events.filter(F.col("event") == v.DISCONNECTED).selectExpr(
            "appliance_id",
            f"'{self._EVERY_ALERT}' AS alert_key",
            "ts",
            "false AS present",
        )
        return reports.unionByName(disconnects)

    def _advanced(self, states: DataFrame, recent_reports: DataFrame) -> DataFrame:
        """Return the alert states after applying recent reports, including clears and disconnects.

        A stored aggregate stays valid if its first report is still uncleared, so only new reports are added to it.
        Otherwise the clear is recent, which means all uncleared reports are also recent and are aggregated again.
        """
        disconnected_at = f"max(IF(alert_key = '{self._EVERY_ALERT}', own, NULL)) OVER (PARTITION BY appliance_id)"
        clear_times = (
            states.unionByName(recent_reports, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                F.expr("max(IF(NOT present, ts, cleared_at)) AS own"),
                F.max("open_since").alias("summed_from"),
            )
            .selectExpr(
                *self.keys,
                "summed_from",
                f"greatest(own, {disconnected_at}) AS cleared_at",
            )
        )
        increments = recent_reports.selectExpr(
            *self.keys,
            "ts AS open_since",
            "ts AS last_reported",
            "bigint(present) AS n_reports",
            "is_new",
        )
        is_open = "n_reports > 0 AND (open_since <= cleared_at) IS NOT TRUE"
        already_counted = "is_new <=> false AND summed_from IS NOT NULL AND (summed_from <= cleared_at) IS NOT TRUE"
        partials = states.drop("cleared_at").unionByName(
            increments, allowMissingColumns=True
        )
        return (
            salted_join(
                partials, clear_times, list(self.keys), spread_by=["open_since"]
            )
            .withColumn("counts", F.expr(f"{is_open} AND NOT ({already_counted})"))
            .groupBy(*self.keys, "cleared_at")
            .agg(
                F.expr("min(IF(counts, open_since, NULL)) AS open_since"),
                F.expr("max(IF(counts, last_reported, NULL)) AS last_reported"),
                F.expr("sum(IF(counts, n_reports, 0)) AS n_reports"),
            )
        )


class EventFloods(LiveTable):
    """Flags ten-minute windows of an event stream in which an appliance pushed at least ``min_events`` events.

    Windows slide every five minutes. Each micro-batch stores its partial counts and re-aggregates the affected windows.
    """

    schema = (
        "appliance_id string, period_start timestamp, n_events bigint, n_alerts bigint"
    )
    keys = ("appliance_id", "period_start")
    time = "period_start"

    def __init__(self, spark: SparkSession, folder: str, min_events: int = 20):
        super().__init__(spark, folder)
        self.min_events = min_events
        counts_schema = "appliance_id string, ts timestamp, n_events bigint, n_alerts bigint, batch string"
        self._tallies = DailyTable(spark, f"{folder}/tallies", counts_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        pushed_events = filter_appliance_events(stream).filter(
            ~F.col("event").endswith(v.REQUEST_SUFFIX)
        )
        return pushed_events.select(
            "appliance_id", "event", period_start("ts", 5 * MINUTE).alias("ts")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        batch_counts = batch.groupBy("appliance_id", "ts").agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("event") == v.EVENT).alias("n_alerts"),
        )
        self._tallies.append(batch_counts.withColumn("batch", F.lit(label)), label)
        window_counts = (
            self._tallies.read_near(batch, margin=5 * MINUTE)
            .groupBy(
                "appliance_id",
                F.window("ts", "10 minutes", "5 minutes")["start"].alias(
                    "period_start"
                ),
            )
            .agg(
                F.sum("n_events").alias("n_events"),
                F.sum("n_alerts").alias("n_alerts"),
                F.bool_or(F.col("batch") == label).alias("touched"),
            )
        )
        self.table.upsert(
            window_counts.filter(
                F.col("touched") & (F.col("n_events") >= self.min_events)
            ),
            label,
        )

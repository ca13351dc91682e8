"""Live tables of active and completed program runs."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlog.functions.time import DAY, period_start
from hearthlog.operators.activity import sessionize
from hearthlog.operators.numbering import add_counts
from hearthlog.operators.sessions import (
    BOUND_AGGREGATES,
    SESSION_KEY,
    closing_status,
    merged_bounds,
    session_signals,
    aggregate_sessions,
    with_bounds,
    with_closing_rows,
)
from hearthlog.plans.joins import Lookup
from hearthlog.plans.slices import adaptive_slice_width
from hearthlog.plans.timeline import up_to_here
from hearthlog.session import materialize
from hearthlog.storage.appends import DailyTable, Touched
from hearthlog.storage.keyed_table import HistoryTable, KeyedTable
from hearthlog.streaming.runner import LiveTable

_SIGNALS_SCHEMA = """
    appliance_id string, event string, ts timestamp,
    label boolean, reported_program string, has_items boolean, says_run boolean"""

# Everything needed to resume sessionization for an appliance: its state and its current session's running aggregates.
_BOOKMARK_SCHEMA = """struct<
    state: struct<ts: timestamp, event: string, is_active: boolean, active_program: string, run_unknown: boolean>,
    session_id: bigint, trigger_time: timestamp, run_time: timestamp, end_time: timestamp, program: string,
    last_word: struct<ts: timestamp, event: string, closes: boolean>, changed_at: timestamp>"""


class SessionTracker(LiveTable):
    """Incrementally sessionizes an event stream whose rows can arrive arbitrarily late.

    The job stores event signals partitioned by day, a start-of-day state snapshot (*bookmark*) for each day on which an
    appliance has signals, and each appliance's latest bookmark. A micro-batch resumes each appliance from the day of
    its earliest new event. In-order rows therefore reprocess at most one day of history, and a late row reprocesses
    only its own appliance from that day onward.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"appliance_id string, bookmark {_BOOKMARK_SCHEMA}"
        key = "appliance_id"
        self._signals = DailyTable(spark, f"{folder}/signals", _SIGNALS_SCHEMA, key)
        self._mornings = HistoryTable(
            spark, f"{folder}/mornings", f"{schema}, day timestamp", (key, "day"), "day"
        )
        self._latest = KeyedTable(spark, f"{folder}/latest", schema, (key,))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return session_signals(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        if self._latest.has(label) or not (
            affected := Touched(batch, time=period_start("ts", DAY))
        ):
            return
        self._signals.append(batch, label)
        start_of_day = self._mornings.read_since(affected)

        # No signals were stored between the resume day and the next bookmark, so it is valid for the resume day too.
        candidates = start_of_day.unionByName(
            affected.lookup.join(self._latest.read(), spread_by=["bookmark"]), True
        )
        sort_key = F.struct(F.isnull("day"), "day")
        bookmarks = materialize(
            candidates.groupBy("appliance_id").agg(
                F.min_by("bookmark", sort_key).alias("bookmark")
            )
        )
        restored = bookmarks.filter("bookmark IS NOT NULL").select(
            "appliance_id", "bookmark.*"
        )
        partials = materialize(
            _aggregate_from_bookmarks(
                self._signals.read_since(affected), restored
            ).unionByName(restored, True)
        )

        day_window = Window.partitionBy("appliance_id").orderBy("day")
        end_of_day = materialize(
            _end_of_day_bookmarks(partials).withColumns(
                {
                    "morning": F.lag("bookmark").over(day_window),
                    "is_latest": F.lead("day").over(day_window).isNull(),
                }
            )
        )
        self.publish(partials, end_of_day.filter("is_latest"), affected, label)
        new_start_of_day = end_of_day.filter("day IS NOT NULL").withColumn(
            "bookmark", F.col("morning")
        )
        self._mornings.replace(start_of_day, new_start_of_day, label)
        self._latest.upsert(end_of_day.filter("is_latest"), label)

    @abstractmethod
    def publish(
        self, partials: DataFrame, latest: DataFrame, affected: Touched, label: str
    ) -> None:
        """Update the table for the affected appliances.

        ``partials`` has one partial aggregate per session and reprocessed ``day``. A row with a null day covers the
        session's history before the resume point. ``latest`` has each appliance's new ``bookmark``.
        """


def _aggregate_from_bookmarks(signals: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Aggregate signals by session and day, resuming from ``bookmarks`` for appliances with earlier signals."""
    offsets = Lookup(
        bookmarks.select("appliance_id", F.col("session_id").alias("sessions_before"))
    )
    recent_signals = offsets.join(signals.drop("since"), "left")
    # Restore the state without starting a session by injecting two synthetic events at the same timestamp: an idle
    # event, then one carrying the state. Omit the idle event if the real history began with the state-carrying event.
    seed_events = (
        bookmarks.select("appliance_id", "state.*")
        .selectExpr(
            "appliance_id",
            "ts",
            "run_unknown",
            "stack(2, '1', false, NULL, '2', is_active, active_program) AS (event, label, reported_program)",
        )
        .filter("event = '2' OR NOT run_unknown")
        .drop("run_unknown")
    )
    sessionized = (
        sessionize(
            recent_signals.unionByName(seed_events, allowMissingColumns=True),
            adaptive_slice_width(signals),
        )
        .filter("has_items IS NOT NULL")
        .withColumns(
            {
                name: F.expr(add_counts("sessions_before", name))
                for name in ("session_id", "previous_session_id")
            }
        )
    )
    state_sql = (
        "struct(ts, event, is_active, active_program, run_id IS NULL AS run_unknown)"
    )
    return (
        with_bounds(with_closing_rows(sessionized))
        .groupBy(*SESSION_KEY, period_start("ts", DAY).alias("day"))
        .agg(
            *merged_bounds(),
            F.max(closing_status()).alias("last_word"),
            F.expr(f"max(IF(closes, NULL, {state_sql})) AS state"),
            F.expr(
                "max(IF(closes OR is_active <=> was_active, NULL, ts)) AS changed_at"
            ),
        )
    )


def _end_of_day_bookmarks(partials: DataFrame) -> DataFrame:
    """Return each appliance's ``bookmark`` at the end of each ``day``."""
    running_window = up_to_here(Window.partitionBy(*SESSION_KEY).orderBy("day"))
    agg_funcs = BOUND_AGGREGATES | {"last_word": F.max}
    daily = (
        partials.withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .groupBy("appliance_id", "day")
        .agg(
            F.max(F.struct("state", "session_id", *agg_funcs)).alias("last"),
            F.max("changed_at").alias("changed_at"),
        )
    )
    changed_at = F.max("changed_at").over(
        up_to_here(Window.partitionBy("appliance_id").orderBy("day"))
    )
    return daily.select(
        "appliance_id",
        "day",
        F.col("last").withField("changed_at", changed_at).alias("bookmark"),
    )


class RunningNow(SessionTracker):
    """Tracks each appliance's activity state, when it last changed, and the running program, if any."""

    schema = "appliance_id string, is_active boolean, state_since timestamp, active_program string, last_seen timestamp"
    keys = ("appliance_id",)

    def publish(
        self, partials: DataFrame, latest: DataFrame, affected: Touched, label: str
    ) -> None:
        statuses = latest.select(
            "appliance_id", "bookmark.state.*", "bookmark.changed_at"
        ).selectExpr(
            "appliance_id",
            "is_active",
            "changed_at AS state_since",
            "IF(is_active, active_program, NULL) AS active_program",
            "ts AS last_seen",
        )
        self.table.upsert(statuses, label)


class ClosedSessions(SessionTracker):
    """Tracks sessions closed by a subsequent event from the same appliance. Late rows correct published results."""

    schema = """
        appliance_id string, session_id bigint, trigger_time timestamp, start_time timestamp, end_time timestamp,
        program string, closed_at timestamp"""
    keys = (*SESSION_KEY, "closed_at")
    time = "closed_at"

    def publish(
        self, partials: DataFrame, latest: DataFrame, affected: Touched, label: str
    ) -> None:
        def get_closed(df: DataFrame) -> DataFrame:
            closed = aggregate_sessions(df, F.max("last_word").alias("last")).filter(
                "last.closes"
            )
            return closed.withColumn("closed_at", F.col("last.ts")).select(
                *self.table.columns
            )

        # A bookmarked session may be resumed even though it closed long before the resume day.
        published = (
            self.table.read_since(affected)
            .drop("since")
            .unionByName(get_closed(partials.filter("day IS NULL")))
        )
        self.table.replace(published, get_closed(partials), label)

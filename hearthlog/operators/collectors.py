"""Connectivity, uptime and session coverage metrics derived from the collector log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions.time import (
    DAY,
    SECOND,
    epoch_day_to_date,
    micros_between,
    micros_in_period,
    period_index,
)
from hearthlog.operators.sessions import SESSION_KEY
from hearthlog.plans.histories import tasks_for_rows
from hearthlog.plans.joins import Lookup, explode_range, nearest_join
from hearthlog.plans.timeline import Timeline, following, running_sum, up_to_here
from hearthlog.session import materialize

# Actions that end the previous connection, and actions that are counted per day.
_CONNECTION_END_EVENTS = ("opened", "ended", "closed", "timeout", "stopped", "started")
_COUNTER_EVENTS = {
    "n_timeouts": "timeout",
    "n_closed": "closed",
    "n_token_refreshes": "token_refreshed",
    "n_starts": "started",
}


def connection_intervals(log: DataFrame, cutoff_ts: Column) -> DataFrame:
    """Return each feed's connected intervals, from ``ts`` to ``until``. A still-open interval ends at ``cutoff_ts``."""
    transitions = log.filter(F.col("action").isin(*_CONNECTION_END_EVENTS)).select(
        "feed_id", "ts", "entry_id", "action"
    )
    n_tasks = tasks_for_rows(log.sparkSession, transitions.count())
    intervals = Timeline(["feed_id"], ("ts", "entry_id"), n_tasks=n_tasks).scan(
        transitions, until=following("ts")
    )
    # Duplicate entries sort next to each other, so they only add zero-length intervals.
    connections = intervals.filter("action = 'opened'").select(
        "feed_id", "ts", F.coalesce("until", cutoff_ts).alias("until")
    )
    return connections.filter("until > ts")


def daily_collector_health(log: DataFrame) -> DataFrame:
    """Aggregate disconnects by reason, token refreshes, starts, connected time and uptime per feed and day.

    A feed is observed from its first entry to the latest entry of any feed, and has a row for each of those days.
    ``uptime_seconds`` is how long the process had been running at the end of the day, or null if it was not known to
    be running. Duplicate entries are counted once.
    """
    cutoff_ts = _latest_timestamp(log)
    day = F.col("day")

    def split_by_day(intervals: DataFrame, duration_col: str) -> DataFrame:
        with_day_bounds = intervals.withColumns(
            {"first": period_index("ts", DAY), "last": period_index("until", DAY)}
        )
        daily_intervals = explode_range(with_day_bounds, "first", "last", "day")
        return daily_intervals.select(
            "feed_id",
            day,
            micros_in_period("ts", "until", day, DAY).alias(duration_col),
        )

    entries = (
        log.select("feed_id", "ts", "entry_id", "action")
        .distinct()
        .withColumn("day", period_index("ts", DAY))
    )
    lifecycle_event = F.when(
        F.col("action").isin("started", "stopped"), F.struct("ts", "entry_id", "action")
    )
    daily_stats = (
        entries.unionByName(
            split_by_day(_observation_intervals(log, cutoff_ts), "observed"),
            allowMissingColumns=True,
        )
        .unionByName(
            split_by_day(connection_intervals(log, cutoff_ts), "connected"),
            allowMissingColumns=True,
        )
        .groupBy("feed_id", "day")
        .agg(
            *(
                F.count_if(F.col("action") == action).alias(name)
                for name, action in _COUNTER_EVENTS.items()
            ),
            (F.sum("observed") / SECOND).alias("observed_seconds"),
            (F.coalesce(F.sum("connected"), F.lit(0)) / SECOND).alias(
                "connected_seconds"
            ),
            F.max(lifecycle_event).alias("switch"),
        )
        .withColumn(
            "switch",
            F.max("switch").over(
                up_to_here(Window.partitionBy("feed_id").orderBy(day))
            ),
        )
    )
    uptime_micros = F.least((day + 1) * DAY, F.unix_micros(cutoff_ts)) - F.unix_micros(
        "switch.ts"
    )
    uptime = F.when(F.col("switch.action") == "started", uptime_micros / SECOND).alias(
        "uptime_seconds"
    )
    log_date = epoch_day_to_date(day).alias("log_date")
    return daily_stats.select(
        "feed_id",
        log_date,
        *_COUNTER_EVENTS,
        "observed_seconds",
        "connected_seconds",
        uptime,
    )


def session_coverage_gaps(
    outcomes: DataFrame, registry: DataFrame, log: DataFrame
) -> DataFrame:
    """Compute feed downtime, during which events may have been missed, for each row of ``session_outcomes``.

    A session spans from ``trigger_time`` to ``closed_at``, or to ``end_time`` if it is open. ``coverage`` is full,
    interrupted, or unknown if the appliance is unregistered or the log does not cover the whole session. To avoid a
    range join with connections, an as-of join looks up the feed's cumulative connected time at both session endpoints.
    """
    cutoff_ts = _latest_timestamp(log)
    output_cols = [*SESSION_KEY, "program", "outcome", "feed_id"]
    feeds = registry.select("appliance_id", "feed_id").join(
        _observation_intervals(log, cutoff_ts), "feed_id", "left"
    )
    sessions = Lookup(materialize(feeds)).join(
        outcomes, "left", spread_by=["trigger_time"]
    )
    sessions = sessions.withColumn("span_end", F.coalesce("closed_at", "end_time"))
    is_observed = F.expr(
        "(ts <= trigger_time AND span_end <= until) <=> true AS is_observed"
    )
    sessions = materialize(
        sessions.select(*output_cols, "trigger_time", "span_end", is_observed)
    )

    connections = materialize(connection_intervals(log, cutoff_ts))
    n_tasks = tasks_for_rows(
        log.sparkSession, connections.count() + 2 * sessions.count()
    )
    timeline = Timeline(["feed_id"], ["ts"], n_tasks=n_tasks)
    running_totals = timeline.scan(
        connections, total=running_sum(micros_between("ts", "until"))
    )
    endpoints = sessions.filter("is_observed").selectExpr(
        *output_cols, "stack(2, -1, trigger_time, 1, span_end) AS (sign, moment)"
    )
    endpoints = nearest_join(
        endpoints,
        running_totals,
        ["feed_id"],
        "moment",
        ["ts"],
        ahead=False,
        n_tasks=n_tasks,
    )
    connected_micros = F.col("match.total") - F.greatest(
        micros_between("moment", "match.until"), F.lit(0)
    )
    disconnected_micros = F.unix_micros("moment") - F.coalesce(
        connected_micros, F.lit(0)
    )
    by_session = endpoints.repartition(n_tasks, *SESSION_KEY).groupBy(*output_cols)
    downtime = by_session.agg(
        (F.sum(F.col("sign") * disconnected_micros) / SECOND).alias("blind_seconds")
    )
    return downtime.unionByName(
        sessions.filter("NOT is_observed").select(*output_cols),
        allowMissingColumns=True,
    ).selectExpr(
        "*",
        "CASE sign(blind_seconds) WHEN 0 THEN 'full' WHEN 1 THEN 'interrupted' ELSE 'unknown' END AS coverage",
    )


def _latest_timestamp(log: DataFrame) -> Column:
    return F.timestamp_micros(
        F.lit(log.agg(F.unix_micros(F.max("ts"))).first()[0]).cast("long")
    )


def _observation_intervals(log: DataFrame, cutoff_ts: Column) -> DataFrame:
    return (
        log.groupBy("feed_id")
        .agg(F.min("ts").alias("ts"))
        .withColumn("until", cutoff_ts)
    )

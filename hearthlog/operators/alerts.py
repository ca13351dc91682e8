"""Alert intervals and fleet-wide alert metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions.time import (
    micros_between,
    period_index,
    seconds_between,
    to_micros,
)
from hearthlog.operators.items import ITEMS
from hearthlog.operators.numbering import add_counts
from hearthlog.plans.evaluation import SqlStep, apply_sql_steps
from hearthlog.plans.joins import SALT_BUCKETS, explode_range, nearest_join
from hearthlog.plans.quantiles import exact_quantiles
from hearthlog.plans.slices import adaptive_slice_width, sliced_sql
from hearthlog.plans.timeline import ROWS_BEFORE_CURRENT, ROWS_THROUGH_CURRENT
from hearthlog.session import materialize

# Number of consecutive sessions per appliance that share a join key in the alert-to-session range join.
_SESSIONS_PER_BLOCK = 16


def alert_reports_sql(events: str) -> str:
    """Return SQL for one row per alert reported in an EVENT. ``present`` is null if the reported value is null."""
    return f"""
        SELECT appliance_id, key AS alert_key, ts, event AS source, CAST(value AS string) = '{v.PRESENT}' AS present
        FROM (SELECT appliance_id, event, ts, explode({ITEMS}) FROM {events} WHERE event = '{v.EVENT}')
        WHERE contains(key, '{v.ALERT_KEY_FRAGMENT}')"""


def _observations_sql(events: str) -> str:
    reports = alert_reports_sql(events)
    # Salt the join to handle skew: one flapping appliance can account for most of the disconnects.
    return f"""
        {reports}
        UNION ALL
        SELECT appliance_id, alert_key, ts, event, false
        FROM (SELECT *, pmod(hash(ts), {SALT_BUCKETS}) AS salt FROM {events} WHERE event = '{v.DISCONNECTED}')
        LEFT JOIN (
            SELECT *, explode(sequence(0, {SALT_BUCKETS - 1})) AS salt
            FROM (SELECT DISTINCT appliance_id, alert_key FROM ({reports}))
        ) USING (appliance_id, salt)"""


def alert_interval_steps(slice_micros: int) -> list[SqlStep]:
    """Return the SQL steps for ``alert_intervals``.

    Alert activations are counted per time slice, so only slice boundary rows are shuffled to a single task.
    """
    slice_partition = "PARTITION BY slice, appliance_id, alert"
    slice_window = f"{slice_partition} ORDER BY ts, source DESC"
    history_window = "PARTITION BY appliance_id, alert ORDER BY ts"

    def count_within_slices(observations: str) -> str:
        with_previous = f"""(
            SELECT
                *,
                row_number() OVER ({slice_window}) AS row_no,
                lag(present) OVER ({slice_window}) AS present_before,
                first(present) OVER ({slice_window} {ROWS_THROUGH_CURRENT}) AS first_present,
                lead(false, 1, true) OVER ({slice_window}) AS ends_slice
            FROM (
                SELECT *, coalesce(alert_key, '') AS alert
                FROM {sliced_sql(observations, slice_micros, "appliance_id", "alert_key")}
            ))"""
        activation_flag = "IF(row_no = 1, NULL, int(present AND NOT present_before))"
        return f"SELECT *, sum({activation_flag}) OVER ({slice_partition} ORDER BY ts) AS in_slice FROM {with_previous}"

    def add_offsets(counted: str) -> str:
        slice_ends = f"""(
            SELECT *, lag(present, 1, false) OVER ({history_window}) AS entry_present FROM {counted} WHERE ends_slice)"""
        offsets = f"""(
            SELECT
                slice, appliance_id, alert,
                sum(int(first_present AND NOT entry_present)) OVER ({history_window} {ROWS_THROUGH_CURRENT}) AS at_borders,
                sum(in_slice) OVER ({history_window} {ROWS_BEFORE_CURRENT}) AS in_earlier_slices
            FROM {slice_ends})"""
        return f"""
            SELECT /*+ MERGE(offsets) */
                *, {add_counts("in_slice", add_counts("at_borders", "in_earlier_slices"))} AS times_raised
            FROM {counted} JOIN {offsets} AS offsets USING (slice, appliance_id, alert)"""

    def aggregate_intervals(numbered: str) -> str:
        return f"""
            SELECT
                appliance_id,
                nullif(alert, '') AS alert_key,
                substring_index(nullif(alert, ''), '.', -1) AS event,
                min(ts) AS start_time,
                min(IF(NOT present, ts, NULL)) AS end_time,
                coalesce(times_raised, 0) > 0 AS raised
            FROM {numbered}
            GROUP BY appliance_id, alert, times_raised"""

    return [_observations_sql, count_within_slices, add_offsets, aggregate_intervals]


def alert_observations(events: DataFrame) -> DataFrame:
    """Return all alert reports, plus a clearing row per disconnect for every alert the appliance ever reports.

    An appliance that never reports an alert gets one row with a null key per disconnect.
    """
    return apply_sql_steps(events, _observations_sql)


def alert_intervals(events: DataFrame) -> DataFrame:
    """Aggregate observations into intervals, from the report that raises an alert to the first that clears it.

    ``end_time`` is null while the alert is open. Observations before an alert is first raised form one row with
    ``raised`` set to false. On equal timestamps, disconnects sort after reports. A report that directly follows a null
    value does not raise the alert, since it may already have been present.
    """
    return apply_sql_steps(events, *alert_interval_steps(adaptive_slice_width(events)))


def faults(intervals: DataFrame) -> DataFrame:
    """Return raised alert intervals, excluding program-finished notifications."""
    return intervals.filter(
        F.col("raised") & (F.col("alert_key") != v.PROGRAM_FINISHED)
    )


def alert_resolution_times(intervals: DataFrame) -> DataFrame:
    """Compute fleet-wide activation counts and exact resolution time quantiles for each alert key."""
    resolution_seconds = seconds_between("start_time", "end_time").alias("seconds")
    raised = materialize(
        intervals.filter("raised").select(
            "appliance_id", "alert_key", resolution_seconds
        )
    )
    counts = raised.groupBy("alert_key").agg(
        F.count("*").alias("n_raised"),
        F.count_distinct("appliance_id").alias("n_appliances"),
        F.count_if(F.isnull("seconds")).alias("n_open"),
    )
    quantiles = exact_quantiles(
        raised,
        ["alert_key"],
        "seconds",
        median_seconds=0.5,
        p90_seconds=0.9,
        max_seconds=1.0,
    )
    return counts.join(quantiles.drop("n_values"), "alert_key", "left")


def alert_follow_ups(intervals: DataFrame, within_seconds: float = 3600) -> DataFrame:
    """Count how often one fault follows another on the same appliance within ``within_seconds``, per ordered pair.

    Timestamps are bucketed into periods as long as the look-ahead. Whether a key follows an alert then depends only on
    its last activation in the alert's period and its first in the next, which avoids a pairwise self-join of alerts.
    """
    period_micros = to_micros(within_seconds)
    period = period_index("start_time", period_micros).alias("period")
    alerts = materialize(
        faults(intervals).select("appliance_id", "alert_key", "start_time", period)
    )
    successors = (
        alerts.selectExpr("*", "explode(array(period, period - 1)) AS seen_from")
        .groupBy("appliance_id", F.col("alert_key").alias("next_key"), "seen_from")
        .agg(
            F.expr("max(IF(period = seen_from, start_time, NULL)) AS last_in_period"),
            F.expr("min(IF(period > seen_from, start_time, NULL)) AS first_in_next"),
        )
        .withColumnRenamed("seen_from", "period")
    )
    predecessors = alerts.withColumnRenamed("alert_key", "first_key")
    is_follow_up = (F.col("last_in_period") > F.col("start_time")) | (
        micros_between("start_time", "first_in_next") <= period_micros
    )
    follow_up_counts = (
        predecessors.join(successors, ["appliance_id", "period"])
        .filter(is_follow_up & (F.col("first_key") != F.col("next_key")))
        .groupBy("first_key", "next_key")
        .agg(F.count("*").alias("n_followed"))
    )
    return follow_up_counts.join(
        predecessors.groupBy("first_key").agg(F.count("*").alias("n_first")),
        "first_key",
    ).selectExpr(
        "first_key",
        "next_key",
        "n_first",
        "n_followed",
        "n_followed / n_first AS confidence",
    )


def alerts_during_sessions(intervals: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per overlapping session and fault on the same appliance, with inclusive bounds.

    An appliance's sessions are sequential and ordered by ID, so each fault overlaps a contiguous ID range. Two
    as-of joins find the bounds of that range, and the remaining work is proportional to the output size.
    """
    ranked_sessions = materialize(
        sessions.selectExpr(
            "appliance_id",
            "session_id",
            "coalesce(session_id, -1) + 1 AS rank",
            "trigger_time",
            "end_time",
        )
    )
    last_trigger = ranked_sessions.groupBy().agg(F.max("trigger_time")).scalar()
    alerts = faults(intervals).select(
        "appliance_id",
        "alert_key",
        F.col("start_time").alias("alert_start"),
        F.col("end_time").alias("alert_end"),
        F.coalesce("end_time", last_trigger).alias("reach"),
    )
    ends, triggers = (
        ranked_sessions.select("appliance_id", time_col, "rank")
        for time_col in ("end_time", "trigger_time")
    )
    join_keys = ["appliance_id"]
    alerts = nearest_join(
        materialize(alerts),
        ends,
        join_keys,
        "alert_start",
        ["end_time", "rank"],
        ahead=True,
        name="low",
    )
    alerts = nearest_join(
        alerts,
        triggers,
        join_keys,
        "reach",
        ["trigger_time", "rank"],
        ahead=False,
        name="high",
    )
    low_block, high_block, block = (
        f"{rank} DIV {_SESSIONS_PER_BLOCK}"
        for rank in ("low.rank", "high.rank", "rank")
    )
    alert_blocks = explode_range(
        alerts.filter("low.rank <= high.rank"), low_block, high_block, "block"
    )
    overlap_seconds = seconds_between(
        F.greatest("alert_start", "trigger_time"), F.least("alert_end", "end_time")
    )
    return (
        alert_blocks.join(
            ranked_sessions.withColumn("block", F.expr(block)),
            ["appliance_id", "block"],
        )
        .filter("rank >= low.rank AND rank <= high.rank")
        .select(
            "appliance_id",
            "session_id",
            "alert_key",
            "alert_start",
            overlap_seconds.alias("overlap_seconds"),
            (F.col("alert_start") >= F.col("trigger_time")).alias("raised_during"),
        )
    )

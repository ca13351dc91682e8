"""Fleet usage reports. Most take sessions, which can be freshly computed or read from the snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions import json
from hearthlog.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    epoch_day_to_date,
    micros_between,
    micros_in_period,
    period_index,
    overlapping_periods,
    seconds_between,
    to_micros,
)
from hearthlog.operators.items import explode_matching_items, filter_appliance_events
from hearthlog.operators.sessions import (
    SESSION_KEY,
    ending_signals,
    last_values,
    apply_per_appliance,
    session_endings,
)
from hearthlog.operators.state import transitions_by_type
from hearthlog.plans.joins import nearest_join, salted_join
from hearthlog.plans.quantiles import exact_quantiles
from hearthlog.plans.timeline import Timeline, previous, running_sum
from hearthlog.session import materialize

# Chronological session order per appliance. Session IDs increase with trigger time.
SESSION_ORDER = Timeline(["appliance_id"], ("trigger_time", "session_id"))

_IS_READING = "is_active AND remaining_seconds > 0"


def program_usage(
    sessions: DataFrame, registry: DataFrame, delay_threshold_seconds: float = 60
) -> DataFrame:
    """Aggregate session counts, durations and delayed starts per appliance type and program."""
    types = registry.select("appliance_id", "appliance_type")
    runs = materialize(
        salted_join(
            sessions, types, "appliance_id", "left", spread_by=["session_id"]
        ).select(
            F.struct("appliance_type", "program").alias("usage"),
            "appliance_id",
            seconds_between("start_time", "end_time").alias("seconds"),
            (
                micros_between("trigger_time", "start_time")
                > to_micros(delay_threshold_seconds)
            ).alias("delayed"),
        )
    )
    totals = runs.groupBy("usage").agg(
        F.count("*").alias("n_sessions"),
        F.count_distinct("appliance_id").alias("n_appliances"),
        F.sum("seconds").alias("total_seconds"),
        F.count_if("delayed").alias("n_delayed"),
    )
    return totals.join(
        exact_quantiles(runs, ["usage"], "seconds", median_seconds=0.5), "usage"
    ).select(
        "usage.*",
        "n_sessions",
        "n_appliances",
        "total_seconds",
        "median_seconds",
        "n_delayed",
    )


def daily_runtime(sessions: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day runtime per appliance, splitting sessions at midnight."""
    days = sessions.select(
        "*",
        F.posexplode(overlapping_periods("start_time", "end_time", DAY)).alias(
            "nth_day", "day"
        ),
    )
    week_window = Window.partitionBy("appliance_id").orderBy("day").rangeBetween(-6, 0)
    return (
        days.groupBy("appliance_id", "day")
        .agg(
            F.sum(micros_in_period("start_time", "end_time", F.col("day"), DAY)).alias(
                "micros"
            ),
            F.count_if(F.col("nth_day") == 0).alias("n_started"),
        )
        .select(
            "appliance_id",
            epoch_day_to_date(F.col("day")).alias("run_date"),
            (F.col("micros") / SECOND).alias("run_seconds"),
            "n_started",
            (F.sum("micros").over(week_window) / SECOND).alias("week_seconds"),
        )
    )


def fleet_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute the hourly peak and mean number of concurrent sessions across the fleet, including idle hours.

    Sessions are split at hour boundaries, so each hour can be computed independently.
    """
    hour = F.col("hour")
    segments = (
        sessions.filter("end_time > start_time")
        .select(
            "*",
            F.posexplode(overlapping_periods("start_time", "end_time", HOUR)).alias(
                "nth_hour", "hour"
            ),
        )
        .select(
            hour,
            (F.col("nth_hour") == 0).cast("long").alias("started"),
            F.greatest(F.unix_micros("start_time"), hour * HOUR).alias("entry"),
            micros_in_period("start_time", "end_time", hour, HOUR).alias("length"),
        )
    )
    deltas = (
        segments.selectExpr(
            "hour",
            "stack(2, entry, 1, started, length, entry + length, -1, 0L, 0L) AS (at, step, n, t)",
        )
        .groupBy("hour", "at")
        .agg(
            F.sum("step").alias("step"),
            F.sum("n").alias("n"),
            F.sum(F.col("t").cast("double")).alias("micros"),
        )
    )
    active_hours = materialize(
        Timeline(["hour"], ["at"], f"at DIV {MINUTE}")
        .scan(deltas, running=running_sum("step"))
        .groupBy("hour")
        .agg(
            F.max("running").alias("peak_running"),
            (F.sum("micros") / HOUR).alias("mean_running"),
            F.sum("n").alias("n_started"),
        )
    )
    all_hours = active_hours.agg(
        F.sequence(F.min(hour), F.max(hour)).alias("all")
    ).select(F.explode("all").alias("hour"))
    return (
        all_hours.join(active_hours, "hour", "left")
        .fillna(0)
        .select(
            F.timestamp_micros(hour * HOUR).alias("hour_start"),
            "peak_running",
            "mean_running",
            "n_started",
        )
    )


def option_preferences(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` values per program and option, ranked by the number of sessions that ended with them."""
    group_cols = ["program", "item_key"]
    key = F.col("item_key")
    counts = materialize(
        last_values(events)
        .select(
            F.min("program").over(Window.partitionBy(*SESSION_KEY)).alias("program"),
            key,
            F.expr(json.text("value")).alias("item_value"),
        )
        .filter(key.contains(v.OPTION_KEY_FRAGMENT) & ~key.isin(*v.COUNTER_OPTIONS))
        .dropna()
        .groupBy(*group_cols, "item_value")
        .agg(F.count("*").alias("n_sessions"))
    )
    # Totals use an aggregate rather than a second window, so that Spark can apply the top-N limit before the shuffle.
    totals = counts.groupBy(*group_cols).agg(F.sum("n_sessions").alias("n_all"))
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("n_sessions"), "item_value"
    )
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(totals, group_cols)
        .selectExpr(
            *group_cols,
            "bigint(place) AS place",
            "item_value",
            "n_sessions",
            "n_sessions / n_all AS share",
        )
    )


def program_transitions(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate transitions and gaps between an appliance's consecutive programs. Skips sessions without a program."""
    with_program = sessions.filter("program IS NOT NULL").select(
        *SESSION_KEY, "trigger_time", "end_time", "program"
    )
    transitions = (
        SESSION_ORDER.scan(
            materialize(with_program), before=previous(F.struct("program", "end_time"))
        )
        .filter("before IS NOT NULL")
        .select(
            "appliance_id",
            F.col("before.program").alias("from_program"),
            F.col("program").alias("to_program"),
            seconds_between("before.end_time", "trigger_time").alias("seconds"),
        )
    )
    return transitions_by_type(
        transitions, registry, "from_program", "to_program", "mean_pause_seconds"
    )


def washer_dryer_handoffs(
    sessions: DataFrame, registry: DataFrame, within_seconds: float = 6 * 3600
) -> DataFrame:
    """Left join each washer run to the first dryer run in its feed triggered up to ``within_seconds`` after it ends."""
    laundry_appliances = registry.filter("appliance_type IN ('Washer', 'Dryer')").drop(
        "listed_at"
    )
    runs = materialize(
        salted_join(
            sessions, laundry_appliances, "appliance_id", spread_by=["session_id"]
        )
    )
    washer_runs = runs.filter("appliance_type = 'Washer'").selectExpr(
        "appliance_id AS washer_id",
        "session_id AS washer_session_id",
        "feed_id",
        "end_time AS wash_end",
    )
    dryer_runs = runs.filter("appliance_type = 'Dryer'").select(
        "feed_id", "trigger_time", *SESSION_KEY, "program"
    )
    joined = nearest_join(
        washer_runs,
        dryer_runs,
        ["feed_id"],
        "wash_end",
        ["trigger_time", *SESSION_KEY],
        ahead=True,
    )
    dryer_match = F.when(
        micros_between("wash_end", "match.trigger_time") <= to_micros(within_seconds),
        F.col("match"),
    )
    return joined.select(
        *washer_runs.columns,
        dryer_match["appliance_id"].alias("dryer_id"),
        dryer_match["session_id"].alias("dryer_session_id"),
        dryer_match["program"].alias("dryer_program"),
        seconds_between("wash_end", dryer_match["trigger_time"]).alias("wait_seconds"),
    )


def remaining_time_accuracy(
    events: DataFrame, near_seconds: float = 900, mid_seconds: float = 3600
) -> DataFrame:
    """Compute the error of remaining-time estimates in finished sessions, by program and forecast horizon.

    Errors are positive where appliances overestimate.
    """
    actual_seconds = seconds_between("ts", "closed_at")
    error = F.col("remaining_seconds") - actual_seconds
    horizon = (
        F.when(actual_seconds < near_seconds, "near")
        .when(actual_seconds < mid_seconds, "mid")
        .otherwise("far")
    )

    def aggregate_errors(readings: DataFrame) -> DataFrame:
        return (
            readings.filter("ts >= start_time")
            .groupBy(*SESSION_KEY, "program", horizon.alias("horizon"))
            .agg(
                F.count("*").alias("n"),
                F.sum(error).alias("errors"),
                F.sum(F.abs(error)).alias("abs_errors"),
            )
        )

    per_session = apply_per_appliance(
        events,
        lambda sessionized: aggregate_errors(_readings_by_join(sessionized)),
        "remaining_seconds",
        *ending_signals(),
        work_if_short=lambda sessionized: aggregate_errors(
            _readings_by_collect(sessionized)
        ),
    )
    return per_session.groupBy("program", "horizon").agg(
        F.sum("n").alias("n_readings"),
        F.count("*").alias("n_sessions"),
        (F.sum("errors") / F.sum("n")).alias("mean_error_seconds"),
        (F.sum("abs_errors") / F.sum("n")).alias("mean_abs_error_seconds"),
    )


def _readings_by_collect(sessionized: DataFrame) -> DataFrame:
    """Return finished sessions' readings with program, start and close time. Each session must fit in memory."""
    reading = F.when(F.expr(_IS_READING), F.struct("ts", "remaining_seconds"))
    finished = session_endings(sessionized, readings=F.collect_list(reading)).filter(
        "outcome = 'finished'"
    )
    return finished.select(
        *SESSION_KEY, "program", "start_time", "closed_at", F.inline("readings")
    )


def _readings_by_join(sessionized: DataFrame) -> DataFrame:
    """Join-based variant of ``_readings_by_collect`` for sessions of any length."""
    session = F.struct(*SESSION_KEY).alias("session")
    # Include the hour in the join key to avoid skew from very long sessions.
    finished = (
        session_endings(sessionized)
        .filter("outcome = 'finished'")
        .select(
            session,
            F.explode(overlapping_periods("start_time", "end_time", HOUR)).alias(
                "hour"
            ),
            "program",
            "start_time",
            "closed_at",
        )
    )
    readings = sessionized.filter(_IS_READING).select(
        session, period_index("ts", HOUR).alias("hour"), "ts", "remaining_seconds"
    )
    return readings.join(finished, ["hour", "session"]).select("*", "session.*")


def catalog_usage(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the appliances that offer, select and run each program, to find unused and unlisted programs."""
    keys = (v.SELECTED_PROGRAM, v.ACTIVE_PROGRAM)
    program_items = explode_matching_items(events, *keys).filter(
        F.col("item_key").isin(*keys)
    )
    program_refs = program_items.select(
        "appliance_id", F.col("item_value").alias("program"), "item_key"
    ).unionByName(catalog.select("appliance_id", "program"), allowMissingColumns=True)
    usage_flags = (
        filter_appliance_events(program_refs)
        .filter("program IS NOT NULL")
        .groupBy("program", "appliance_id")
        .agg(
            F.bool_or(F.isnull("item_key")).alias("offers"),
            F.bool_or(F.col("item_key").eqNullSafe(v.SELECTED_PROGRAM)).alias(
                "selects"
            ),
            F.bool_or(F.col("item_key").eqNullSafe(v.ACTIVE_PROGRAM)).alias("runs"),
        )
    )
    return usage_flags.groupBy("program").agg(
        F.count_if("offers").alias("n_offering"),
        F.count_if("selects").alias("n_selecting"),
        F.count_if("runs").alias("n_running"),
        F.count_if(F.col("offers") & ~F.col("runs")).alias("n_never_run"),
        F.count_if(F.col("runs") & ~F.col("offers")).alias("n_unlisted"),
    )

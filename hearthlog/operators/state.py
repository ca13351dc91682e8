"""Reconstruct appliance state over time from change events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions import json
from hearthlog.functions.text import last_segment
from hearthlog.functions.time import (
    DAY,
    HOUR,
    SECOND,
    epoch_day_to_date,
    micros_in_period,
    period_start,
    overlapping_periods,
    seconds_between,
)
from hearthlog.operators.items import (
    explode_items,
    explode_matching_items,
    filter_appliance_events,
)
from hearthlog.operators.registry import with_appliance_type
from hearthlog.plans.joins import nearest_join, salted_join
from hearthlog.plans.slices import adaptive_slice_width
from hearthlog.plans.timeline import Timeline, following, previous, run_end, run_number
from hearthlog.session import materialize

_SIGNAL_KEY = ("appliance_id", "item_key")


def latest_state(events: DataFrame) -> DataFrame:
    """Return the latest value per appliance and item key, including JSON nulls. Supports streaming input."""
    latest = F.max(F.struct("ts", "event", "item_value", "value_type"))
    return (
        explode_items(filter_appliance_events(events))
        .groupBy(*_SIGNAL_KEY)
        .agg(latest.alias("newest"))
        .selectExpr(
            *_SIGNAL_KEY,
            "newest.item_value",
            "newest.value_type",
            "newest.ts AS updated_at",
            "newest.event"
        )
    )


def state_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per appliance and item key. The current version has a null ``valid_to``."""
    items = explode_items(filter_appliance_events(events)).select(
        *_SIGNAL_KEY, "ts", "event", "item_value"
    )
    return (
        Timeline.of_events(events, "item_key")
        .scan(items, version_no=run_number("item_value"), next_ts=following("ts"))
        .groupBy(*_SIGNAL_KEY, "version_no", "item_value")
        .agg(
            F.min("ts").alias("valid_from"),
            run_end("next_ts").alias("valid_to"),
            F.count("*").alias("n_reports"),
        )
    )


def state_at_session_start(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the options and settings as of each session's start, with unbounded lookback."""
    config_items = explode_matching_items(
        filter_appliance_events(events), v.OPTION_KEY_FRAGMENT, v.SETTING_KEY_FRAGMENT
    )
    reports = materialize(
        config_items.select(*_SIGNAL_KEY, "ts", "event", "item_value")
    )
    keys = reports.groupBy(*_SIGNAL_KEY).agg(F.min("ts").alias("first_reported"))
    starts = materialize(sessions.select("appliance_id", "session_id", "start_time"))
    probes = (
        salted_join(starts, keys, "appliance_id", spread_by=["start_time"])
        .filter("first_reported <= start_time")
        .select("appliance_id", "session_id", "item_key", "start_time")
    )
    width = adaptive_slice_width(events)
    matched = nearest_join(
        probes,
        reports,
        _SIGNAL_KEY,
        "start_time",
        ["ts", "event"],
        ahead=False,
        slice_micros=width,
    )
    return matched.selectExpr(
        *probes.columns, "match.item_value", "match.ts AS reported_at"
    )


def hourly_readings(events: DataFrame) -> DataFrame:
    """Aggregate items with numeric JSON values, such as temperature and progress, by hour."""
    numeric_items = explode_items(filter_appliance_events(events)).filter(
        "value_type = 'number'"
    )
    return (
        numeric_items.withColumn("reading", F.expr(json.number("value")))
        .groupBy(*_SIGNAL_KEY, period_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            F.avg("reading").alias("mean_value"),
            F.max_by("reading", F.struct("ts", "event")).alias("last_reading"),
        )
    )


def transitions_by_type(
    transitions: DataFrame,
    registry: DataFrame,
    from_col: str,
    to_col: str,
    mean_col: str,
) -> DataFrame:
    """Aggregate transitions from ``from_col`` to ``to_col`` by appliance type.

    The result has the transition count, the mean of ``seconds`` as ``mean_col``, and the share of all transitions
    with the same ``from_col`` value. Appliances missing from the registry have a null type.
    """
    per_appliance = transitions.groupBy("appliance_id", from_col, to_col).agg(
        F.count("*").alias("n"), F.sum("seconds").alias("seconds")
    )
    origin_window = Window.partitionBy("appliance_type", from_col)
    return (
        with_appliance_type(per_appliance, registry)
        .groupBy("appliance_type", from_col, to_col)
        .agg(
            F.sum("n").alias("n_transitions"),
            (F.sum("seconds") / F.sum("n")).alias(mean_col),
        )
        .withColumn(
            "share", F.col("n_transitions") / F.sum("n_transitions").over(origin_window)
        )
    )


def operation_state_transitions(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate operation state transitions by appliance type, with the mean time spent in the prior state."""
    states = (
        explode_matching_items(filter_appliance_events(events), v.OPERATION_STATE)
        .filter((F.col("item_key") == v.OPERATION_STATE) & F.isnotnull("item_value"))
        .select(
            "appliance_id", "ts", "event", last_segment("item_value").alias("state")
        )
    )
    state_periods = (
        Timeline.of_events(events)
        .scan(states, stay=run_number("state"), next=following(F.struct("ts", "state")))
        .groupBy("appliance_id", "stay", "state")
        .agg(
            F.min("ts").alias("entered_at"),
            F.expr("max(IF(next.state != state, next, NULL)) AS exit"),
        )
    )
    transitions = state_periods.filter("exit IS NOT NULL").select(
        "appliance_id",
        F.col("state").alias("from_state"),
        F.col("exit.state").alias("to_state"),
        seconds_between("entered_at", "exit.ts").alias("seconds"),
    )
    return transitions_by_type(
        transitions, registry, "from_state", "to_state", "mean_stay_seconds"
    )


def daily_availability(events: DataFrame) -> DataFrame:
    """Compute observed and offline time per appliance and day.

    An appliance is observed from its first event until the fleet's latest event. An outage lasts from a disconnect
    to the next connect, or to the end of the observation period if the appliance never reconnects.
    """
    events = filter_appliance_events(events)
    max_ts = events.agg(F.max("ts")).scalar()
    connection_events = events.filter(
        F.col("event").isin(v.CONNECTED, v.DISCONNECTED)
    ).select("appliance_id", "ts", "event")
    offline = (
        Timeline.of_events(events)
        .scan(
            connection_events, event_before=previous("event"), next_ts=following("ts")
        )
        .filter(F.col("event") == v.DISCONNECTED)
        .select(
            "appliance_id",
            F.col("ts").alias("start"),
            "next_ts",
            F.lit(True).alias("offline"),
            (~F.col("event_before").eqNullSafe(v.DISCONNECTED)).alias("opens_outage"),
        )
    )
    observed = (
        events.groupBy("appliance_id")
        .agg(F.min("ts").alias("start"))
        .withColumn("offline", F.lit(False))
    )
    days = (
        offline.unionByName(observed, allowMissingColumns=True)
        .withColumn("end", F.coalesce("next_ts", max_ts))
        .select(
            "*",
            F.posexplode(overlapping_periods("start", "end", DAY)).alias(
                "nth_day", "day"
            ),
        )
        .withColumn("micros", micros_in_period("start", "end", F.col("day"), DAY))
    )
    return days.groupBy(
        "appliance_id", epoch_day_to_date(F.col("day")).alias("event_date")
    ).agg(
        (F.expr("sum(IF(offline, 0, micros))") / SECOND).alias("observed_seconds"),
        (F.expr("sum(IF(offline, micros, 0))") / SECOND).alias("offline_seconds"),
        F.expr("count_if(opens_outage AND nth_day = 0)").alias("n_outages"),
    )

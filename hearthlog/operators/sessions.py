"""Aggregate appliance events into sessions (program runs), with their timing, reported values and outcomes."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions import json
from hearthlog.functions.text import last_segment
from hearthlog.functions.time import SECOND, micros_between, to_micros
from hearthlog.operators.activity import (
    sessionize,
    sessionize_short_histories,
    extract_signals,
)
from hearthlog.operators.items import explode_items, filter_appliance_events
from hearthlog.operators.numbering import SIGNAL_COLUMNS
from hearthlog.plans.histories import HistorySplit, split_histories
from hearthlog.plans.slices import adaptive_slice_width
from hearthlog.plans.timeline import Timeline, running_sum
from hearthlog.session import configure

SESSION_KEY = ("appliance_id", "session_id")
SESSION_COLUMNS = (*SESSION_KEY, "trigger_time", "start_time", "end_time", "program")

# A session's summary is built from these bounds. The same aggregate functions apply to individual events and to
# partial aggregates of a session.
BOUND_AGGREGATES = {
    "trigger_time": F.min,
    "run_time": F.min,
    "end_time": F.max,
    "program": F.min,
}


def session_signals(events: DataFrame, *carried: Column | str) -> DataFrame:
    """Select the columns needed for sessionization, plus any ``carried`` columns from ``extract_signals``."""
    is_run_state = F.col("operation_state").eqNullSafe(v.RUN).alias("says_run")
    return extract_signals(filter_appliance_events(events)).select(
        *SIGNAL_COLUMNS, "has_items", is_run_state, *carried
    )


def with_bounds(numbered: DataFrame) -> DataFrame:
    """Add each event's contribution to its session's bounds. Only active events with items contribute."""
    is_eligible = F.col("is_active") & F.col("has_items")
    ts = F.when(is_eligible, F.col("ts"))
    return numbered.withColumns(
        {
            "trigger_time": ts,
            "run_time": F.when(F.col("says_run"), ts),
            "end_time": ts,
            "program": F.when(is_eligible, last_segment("reported_program")),
        }
    )


def merged_bounds() -> list[Column]:
    """Return the aggregate expressions that merge the bounds of events or of partial aggregates."""
    return [agg_func(name).alias(name) for name, agg_func in BOUND_AGGREGATES.items()]


def aggregate_sessions(
    bounds: DataFrame, *extras: Column, keys: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Aggregate bounds into one row per session, with ``start_time`` and the ``extras`` aggregates."""
    # Unsliced histories are already ordered by this hash, which makes the aggregation's sort cheap.
    grouped = bounds.groupBy(F.xxhash64("appliance_id").alias("_hash"), *keys)
    aggregated = (
        grouped.agg(*merged_bounds(), *extras)
        .drop("_hash")
        .filter("trigger_time IS NOT NULL")
    )
    return aggregated.withColumn("start_time", F.coalesce("run_time", "trigger_time"))


def apply_per_appliance(
    events: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *carried: Column | str,
    gap_seconds: float | None = v.SESSION_GAP_SECONDS,
    work_if_short: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sessionize appliance events and apply ``transform``, which must process each appliance independently.

    Short histories are sessionized and transformed in the same task, using ``work_if_short`` if provided. Long
    histories are sessionized in time slices. In both cases, more events increase the task count, not the task size.
    """
    histories = split_histories(filter_appliance_events(events))
    results = []
    if histories.short is not None:
        numbered = sessionize_short_histories(
            _signals_by_appliance(histories, carried), gap_seconds
        )
        results.append((work_if_short or transform)(numbered))
    if histories.long is not None:
        signals = session_signals(histories.long, *carried)
        slice_width = adaptive_slice_width(histories.long, histories.slice_rows)
        results.append(
            transform(
                sessionize(signals, slice_width, gap_seconds, histories.n_long_tasks)
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df), results)


def _signals_by_appliance(
    histories: HistorySplit, carried: Sequence[Column | str]
) -> DataFrame:
    """Extract the signals of short histories, partitioned by appliance.

    If ``data`` must be shuffled anyway, it is parsed after the shuffle, where tasks are balanced regardless of file size.
    """
    if "data" in (name for name in carried if isinstance(name, str)):
        return session_signals(
            histories.short.repartition(histories.n_tasks, "appliance_id"), *carried
        )
    return session_signals(histories.short, *carried).repartition(
        histories.n_tasks, "appliance_id"
    )


def session_events(
    events: DataFrame,
    *carried: Column | str,
    gap_seconds: float | None = v.SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return all appliance events with their session ids and bounds."""
    return apply_per_appliance(events, with_bounds, *carried, gap_seconds=gap_seconds)


def sessions(
    events: DataFrame, gap_seconds: float = v.SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per program run.

    ``trigger_time`` and ``end_time`` are the timestamps of the session's first and last active events. ``start_time``
    is that of the first to report Run, which is later for a delayed start, and falls back to ``trigger_time``.
    ``program`` is the last segment of the reported program: the minimum if there are several, or null if there is none.
    """
    return aggregate_sessions(
        session_events(events, gap_seconds=gap_seconds).filter("is_active")
    ).select(*SESSION_COLUMNS)


def last_values(
    events: DataFrame, gap_seconds: float = v.SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the latest ``value`` per session and item key, with the bounds of the events that report the key."""
    return apply_per_appliance(events, _last_values, "data", gap_seconds=gap_seconds)


def _last_values(numbered: DataFrame) -> DataFrame:
    return (
        explode_items(with_bounds(numbered).filter("is_active"))
        .groupBy(*SESSION_KEY, "item_key")
        .agg(
            F.max_by("value", F.struct("ts", "event")).alias("value"), *merged_bounds()
        )
    )


def session_details(
    events: DataFrame, gap_seconds: float = v.SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the latest value of every key reported in each session. A JSON null also overwrites earlier values."""
    return last_values(events, gap_seconds).selectExpr(
        *SESSION_KEY,
        "item_key",
        f"{json.text('value')} AS item_value",
        f"{json.type_name('value')} AS value_type",
    )


def sessions_with_details(
    events: DataFrame, gap_seconds: float = v.SESSION_GAP_SECONDS
) -> DataFrame:
    """Return ``sessions`` with each session's ``session_details`` as a JSON object with one field per key."""
    configure(events.sparkSession)
    return apply_per_appliance(
        events,
        _details_by_key,
        "data",
        gap_seconds=gap_seconds,
        work_if_short=_details_by_text,
    )


def _details_by_text(numbered: DataFrame) -> DataFrame:
    """Concatenate each session's items in time order and parse them as one object. The session must fit in memory."""
    payloads = F.collect_list(
        F.struct("ts", "event", F.expr(json.strip_braces("data")).alias("items"))
    )
    summary = aggregate_sessions(
        with_bounds(numbered).filter("is_active AND has_items"),
        payloads.alias("reports"),
    )
    details = F.expr(json.write(json.merge_objects("sort_array(reports).items")))
    return summary.select(*SESSION_COLUMNS, details.alias("session_details"))


def _details_by_key(numbered: DataFrame) -> DataFrame:
    details = F.expr(
        json.write(
            "to_variant_object(map_from_entries(collect_list(struct(item_key, value))))"
        )
    )
    summary = aggregate_sessions(
        _last_values(numbered), details.alias("session_details")
    )
    return summary.select(*SESSION_COLUMNS, "session_details")


def with_closing_rows(numbered: DataFrame) -> DataFrame:
    """Copy each event that follows an active event without continuing its session into that session as a closing row.

    The added row has ``closes`` set to true and is inactive, so it does not affect the session's bounds.
    """
    closes_session = (
        "was_active AND NOT (is_active AND session_id <=> previous_session_id)"
    )
    return numbered.selectExpr(
        "*",
        f"explode(IF({closes_session}, array(false, true), array(false))) AS closes",
    ).withColumns(
        {
            "session_id": F.expr("IF(closes, previous_session_id, session_id)"),
            "is_active": F.expr("is_active AND NOT closes"),
        }
    )


def closing_status(*extras: str) -> Column:
    """Build a struct whose maximum over ``with_closing_rows`` output indicates whether and when a session closed.

    A closing row is not necessarily final: an appliance that goes idle and active at the same timestamp resumes its
    session.
    """
    return F.when(
        F.col("is_active") | F.col("closes"), F.struct("ts", "event", "closes", *extras)
    )


def ending_signals() -> list[Column]:
    """Return the columns that must be carried through sessionization for ``session_endings``."""
    state = F.col("operation_state")
    end_reason = (
        F.when(F.col("event").isin(v.CONNECTED, v.DISCONNECTED), "connection")
        .when(F.col("finished") | (state == v.FINISHED), "finished")
        .when(state == v.ERROR, "error")
    )
    return [
        end_reason.alias("ending"),
        state.eqNullSafe(v.ABORTING).alias("says_aborting"),
    ]


def session_endings(numbered: DataFrame, **extras: Column) -> DataFrame:
    """Aggregate sessionized events that carry ``ending_signals`` into sessions with ``closed_at`` and ``outcome``.

    ``extras`` are additional aggregates over each session's rows from ``with_closing_rows``.
    """
    classified = numbered.withColumn(
        "ending", F.expr("IF(is_active, 'split', coalesce(ending, 'stopped'))")
    )
    summary = aggregate_sessions(
        with_bounds(with_closing_rows(classified)),
        F.max(closing_status("ending")).alias("last"),
        F.bool_or(F.col("is_active") & F.col("says_aborting")).alias("aborted"),
        *(agg_expr.alias(name) for name, agg_expr in extras.items()),
    )
    return summary.selectExpr(
        *SESSION_COLUMNS,
        "IF(last.closes, last.ts, NULL) AS closed_at",
        "CASE WHEN aborted THEN 'aborted' WHEN last.closes THEN last.ending ELSE 'open' END AS outcome",
        *extras,
    )


def session_outcomes(
    events: DataFrame, gap_seconds: float = v.SESSION_GAP_SECONDS
) -> DataFrame:
    """Return ``sessions`` with the timestamp of each session's closing event and its ``outcome``.

    ``outcome`` is aborted, open (no subsequent event yet), split (superseded by another session), connection,
    finished, error or stopped.
    """
    return apply_per_appliance(
        events, session_endings, *ending_signals(), gap_seconds=gap_seconds
    )


def session_gap_sensitivity(
    events: DataFrame, gaps: Sequence[int] = (900, 1800, 3600, 5400, 10800)
) -> DataFrame:
    """Compute session counts and total duration for each inactivity gap threshold, in seconds.

    Events are sessionized once with the gap rule disabled. Each threshold then adds only a running count of the gaps
    that exceed it, and a session is a run of events with the same session id and gap count.
    """
    active_events = session_events(events, gap_seconds=None).filter("is_active")
    event_gaps = active_events.select(
        "appliance_id",
        "ts",
        "event",
        "session_id",
        *BOUND_AGGREGATES,
        micros_between("previous_ts", "ts").alias("silence"),
    )
    gap_counters = {
        f"silences_{gap}": running_sum(
            (F.col("silence") > to_micros(gap)).eqNullSafe(True).cast("long")
        )
        for gap in gaps
    }
    segments = (
        Timeline.of_events(events)
        .scan(event_gaps, **gap_counters)
        .groupBy(*SESSION_KEY, *gap_counters)
        .agg(*merged_bounds())
    )
    counts_by_gap = F.create_map(
        *(
            column
            for gap in gaps
            for column in (F.lit(gap).cast("long"), f"silences_{gap}")
        )
    )
    # Once a gap has started a session, the transition from a null session id to 0 no longer starts a new one.
    segments_per_gap = segments.select(
        "*", F.explode(counts_by_gap).alias("gap_seconds", "silences")
    ).withColumn(
        "session_id", F.expr("IF(silences > 0, coalesce(session_id, 0), session_id)")
    )
    sessions_per_gap = aggregate_sessions(
        segments_per_gap, keys=("gap_seconds", *SESSION_KEY, "silences")
    )
    thresholds = events.sparkSession.range(1).select(
        F.explode(F.lit(list(gaps))).alias("gap_seconds")
    )
    duration_micros = micros_between("trigger_time", "end_time")
    return (
        sessions_per_gap.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("gap_seconds")
        .agg(
            F.count("trigger_time").alias("n_sessions"),
            (F.count("trigger_time") - F.count("program")).alias("n_without_program"),
            F.count_if(duration_micros == 0).alias("n_instant"),
            (
                F.coalesce(F.sum(duration_micros.cast("double")), F.lit(0.0)) / SECOND
            ).alias("total_seconds"),
        )
    )


def session_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two session snapshots, returning the inserts, updates and deletes with their ``change_type``."""
    values = F.struct(*(name for name in SESSION_COLUMNS if name not in SESSION_KEY))
    combined = old.select(*SESSION_KEY, values.alias("old")).unionByName(
        new.select(*SESSION_KEY, values.alias("new")), allowMissingColumns=True
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        combined.groupBy(*SESSION_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *SESSION_KEY,
            F.coalesce("new", "old").alias("shown"),
            change_type.alias("change_type"),
        )
        .select(*SESSION_KEY, "shown.*", "change_type")
    )

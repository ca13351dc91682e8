"""Derive the appliance's activity state, active program and session for each event.

Appliances report only changes, so state is reconstructed from each appliance's history in (ts, event) order.
The logic is written as SQL strings so that the catalog views can share it. It operates on time slices, as described in
``hearthlog.plans.timeline``, to mitigate skew by spreading a high-volume appliance across many tasks.
"""

from pyspark.sql import DataFrame

from hearthlog import vocabulary as v
from hearthlog.functions import json
from hearthlog.functions.text import to_sql_literals
from hearthlog.operators.items import ITEMS, item
from hearthlog.operators.numbering import (
    SIGNAL_COLUMNS,
    numbering_steps,
    whole_numbering_sql,
)
from hearthlog.plans.evaluation import SqlStep, apply_sql_steps
from hearthlog.plans.histories import APPLIANCE_WINDOW, tasks_for_rows
from hearthlog.plans.slices import adaptive_slice_width, sliced_sql
from hearthlog.plans.timeline import ROWS_BEFORE_CURRENT, ROWS_THROUGH_CURRENT
from hearthlog.schemas import EVENT_KEY


def signals_sql(events: str) -> str:
    """Build SQL that adds the activity signals derived from each individual event.

    ``label`` is true if the event indicates a running program, false if it indicates an idle appliance, and null
    otherwise. Most events contain none of the relevant keys, so their JSON is not parsed to compute the label.
    """
    remaining = item(v.REMAINING_TIME)
    program = item(v.ACTIVE_PROGRAM)
    may_have_label_keys = json.may_contain(
        "data", v.ACTIVE_PROGRAM, v.OPERATION_STATE, v.PROGRAM_FINISHED
    )
    seconds = f"transform(array(coalesce(items, {ITEMS})['{v.REMAINING_TIME}']), _left -> {json.number('_left')})[0]"
    return f"""
        SELECT
            * EXCEPT (items, time_left),
            CASE
                WHEN finished OR event IN ({to_sql_literals(v.CONNECTED, v.DISCONNECTED)}) THEN false
                WHEN time_left AND reported_program IS NOT NULL THEN true
                ELSE operation_state IN ({to_sql_literals(*v.ACTIVE_STATES)})
            END AS label
        FROM (
            SELECT
                *,
                coalesce(size(coalesce(items, {ITEMS})) > 0, false) AS has_items,
                IF({program} IS NULL, NULL, {json.text(program)}) AS reported_program,
                CAST({item(v.OPERATION_STATE)} AS string) AS operation_state,
                CAST({item(v.PROGRAM_FINISHED)} AS string) <=> '{v.PRESENT}' AS finished,
                IF({json.may_contain("data", v.REMAINING_TIME)}, {seconds}, NULL) AS remaining_seconds,
                {remaining} IS NULL OR {json.text(remaining)} != '0' AS time_left
            FROM (SELECT *, explode(array(IF({may_have_label_keys}, {ITEMS}, NULL))) AS items FROM {events})
        )"""


def activity_steps(slice_micros: int) -> list[SqlStep]:
    """Return SQL steps that add ``is_active`` by forward-filling ``label``, using false before the first label."""
    slice_window = "PARTITION BY slice, appliance_id ORDER BY ts, event"

    def fill_within_slices(signal_rows: str) -> str:
        return f"""
            SELECT
                *,
                last(label, true) OVER ({slice_window} {ROWS_THROUGH_CURRENT}) AS state,
                lead(false, 1, true) OVER ({slice_window}) AS ends_slice
            FROM {sliced_sql(signal_rows, slice_micros, "appliance_id")}"""

    def fill_across_slices(filled: str) -> str:
        previous_state_sql = f"""(
            SELECT
                slice,
                appliance_id,
                last(state, true) OVER (PARTITION BY appliance_id ORDER BY ts {ROWS_BEFORE_CURRENT}) AS earlier_state
            FROM {filled}
            WHERE ends_slice)"""
        return f"""
            SELECT /*+ MERGE(inherited) */
                * EXCEPT (slice, state, ends_slice, earlier_state),
                coalesce(state, earlier_state, false) AS is_active
            FROM {filled} JOIN {previous_state_sql} AS inherited USING (slice, appliance_id)"""

    return [fill_within_slices, fill_across_slices]


def whole_activity_sql(signal_rows: str) -> str:
    """Build the single-pass equivalent of ``activity_steps``, for when each appliance's history fits in one task."""
    state = f"last(label, true) OVER ({APPLIANCE_WINDOW} ORDER BY ts, event {ROWS_THROUGH_CURRENT})"
    return f"SELECT *, coalesce({state}, false) AS is_active FROM {signal_rows} WHERE appliance_id IS NOT NULL"


def extract_signals(events: DataFrame) -> DataFrame:
    """Add ``label`` and the underlying signal columns.

    These are ``has_items``, ``reported_program``, ``operation_state``, ``finished`` and ``remaining_seconds``.
    """
    return apply_sql_steps(events, signals_sql)


def sessionize(
    signal_rows: DataFrame,
    slice_micros: int,
    gap_seconds: float | None = v.SESSION_GAP_SECONDS,
    n_tasks: int | None = None,
) -> DataFrame:
    """Sessionize the output of ``extract_signals`` per appliance.

    All input columns are shuffled, so select only those you need first. Get ``slice_micros`` from
    ``adaptive_slice_width``. Without ``n_tasks``, Spark sizes partitions by compressed shuffle size, so a task can
    receive millions of rows. The added columns are:

    - ``is_active``: the latest non-null label, or false before the first one.
    - ``run_id``: the running count of idle-to-active transitions. If an appliance's first event is active, that event
      forms its own run with a null id.
    - ``active_program``: the latest program reported in the run, forward-filled into the idle events that follow.
    - ``session_id``: the running count of session starts. A session starts when the appliance becomes active at a
      later timestamp than its previous event, when the active program changes, or when an active event follows a gap
      of more than ``gap_seconds`` (None disables this rule). The id is null until a session starts or two consecutive
      events have the same known program, because the history may have begun mid-session.
    - ``previous_ts``, ``was_active`` and ``previous_session_id``: the values from the previous event.
    """
    passthrough_cols = [
        name for name in signal_rows.columns if name not in SIGNAL_COLUMNS
    ]
    return apply_sql_steps(
        signal_rows,
        *numbering_steps(passthrough_cols, gap_seconds, slice_micros, n_tasks),
    )


def sessionize_short_histories(
    signal_rows: DataFrame, gap_seconds: float | None = v.SESSION_GAP_SECONDS
) -> DataFrame:
    """Apply the ``sessionize`` logic without time slicing. Input already partitioned by appliance is not shuffled."""
    # Including the passthrough columns in the sort order lets multiple consumers of the result reuse one shuffle.
    passthrough_cols = [
        name for name in signal_rows.columns if name not in SIGNAL_COLUMNS
    ]
    return apply_sql_steps(
        signal_rows,
        lambda source: whole_numbering_sql(source, gap_seconds, passthrough_cols),
    )


def label_activity(events: DataFrame) -> DataFrame:
    """Label each event as indicating a running program (true), an idle appliance (false) or neither (null)."""
    return extract_signals(events).select(*EVENT_KEY, "label")


def activity_state(events: DataFrame) -> DataFrame:
    """Flag whether the appliance was running a program at the time of each event."""
    slice_micros = adaptive_slice_width(events)
    return apply_sql_steps(
        label_activity(events), *activity_steps(slice_micros)
    ).select(*EVENT_KEY, "is_active")


def _sessionize_events(events: DataFrame, gap_seconds: float | None) -> DataFrame:
    n_tasks = tasks_for_rows(events.sparkSession, events.count())
    return sessionize(
        extract_signals(events).select(*SIGNAL_COLUMNS),
        adaptive_slice_width(events),
        gap_seconds,
        n_tasks,
    )


def active_programs(events: DataFrame) -> DataFrame:
    """Assign run ids to each appliance's active periods and forward-fill the active program within each run."""
    return _sessionize_events(events, gap_seconds=None).select(
        *EVENT_KEY, "is_active", "run_id", "active_program"
    )


def session_ids(
    events: DataFrame, gap_seconds: float = v.SESSION_GAP_SECONDS
) -> DataFrame:
    """Assign every event to a session. Late-arriving events can renumber sessions, so the id is not a stable key."""
    return _sessionize_events(events, gap_seconds).select(
        *EVENT_KEY, "is_active", "session_id"
    )

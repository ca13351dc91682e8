"""Assign run and session IDs without shuffling a long appliance history into a single task.

``hearthlog.operators.activity.sessionize`` defines the rules. Each depends on the previous: the state determines the
run, the run determines the program, and all three determine the session. To propagate them across time slices in a
single step, each slice is split into a few *parts* in which only the first event, the *head*, can depend on earlier
slices. Each slice counts the starts within its parts independently. A per-appliance window over one row per part then
evaluates the heads, and the resulting offsets are joined back. Short histories do not need slicing.
"""

from collections.abc import Sequence
from functools import partial

from hearthlog.functions.time import to_micros
from hearthlog.plans.evaluation import SqlStep
from hearthlog.plans.histories import APPLIANCE_WINDOW
from hearthlog.plans.slices import sliced_sql
from hearthlog.plans.timeline import ROWS_BEFORE_CURRENT, ROWS_THROUGH_CURRENT
from hearthlog.schemas import EVENT_KEY

# Input columns required to assign run and session IDs.
SIGNAL_COLUMNS = (*EVENT_KEY, "label", "reported_program")

_PRECEDING_PARTS_WINDOW = (
    f"PARTITION BY appliance_id ORDER BY last_ts, part_no {ROWS_BEFORE_CURRENT}"
)


def numbering_steps(
    carried: Sequence[str],
    gap_seconds: float | None,
    slice_micros: int,
    n_tasks: int | None = None,
) -> list[SqlStep]:
    """Return the SQL steps that assign run and session IDs to signals, passing through the ``carried`` columns.

    If ``n_tasks`` is None, Spark chooses the number of tasks.
    """
    gap = "NULL" if gap_seconds is None else str(to_micros(gap_seconds))
    return [
        partial(
            _count_within_parts,
            carried=carried,
            gap=gap,
            slice_micros=slice_micros,
            n_tasks=n_tasks,
        ),
        partial(_add_offsets, carried=carried, gap=gap),
    ]


def whole_numbering_sql(
    signals: str, gap_seconds: float | None, tie_breakers: Sequence[str] = ()
) -> str:
    """Return single-pass SQL adding the same columns as ``numbering_steps``, for histories that each fit in a task."""
    gap = "NULL" if gap_seconds is None else str(to_micros(gap_seconds))
    history_window = (
        f"{APPLIANCE_WINDOW} ORDER BY {', '.join(('ts', 'event', *tie_breakers))}"
    )
    preceding_window = f"{history_window} {ROWS_BEFORE_CURRENT}"
    with_previous = f"""(
        SELECT
            *,
            count(*) OVER ({preceding_window}) AS n_before,
            last(ts) OVER ({preceding_window}) AS previous_ts,
            last(label, true) OVER ({preceding_window}) AS state_before
        FROM {signals}
        WHERE appliance_id IS NOT NULL)"""

    # An active first event forms its own run, so the next event does not inherit its program.
    with_state = f"""(
        SELECT
            *,
            coalesce(label, state_before, false) AS is_active,
            IF(n_before = 0, NULL, coalesce(state_before, false)) AS was_active,
            is_active AND NOT was_active AS activates,
            IF(activates OR n_before = 1 AND was_active OR reported_program IS NOT NULL, struct(reported_program), NULL)
                AS news
        FROM {with_previous})"""

    with_session_starts = f"""(
        SELECT
            *,
            coalesce(news, news_before).reported_program AS active_program,
            int(
                activates AND previous_ts < ts
                OR active_program != news_before.reported_program
                OR is_active AND {_exceeds_gap("previous_ts", "ts", gap)}
            ) AS starts
        FROM (SELECT *, last(news, true) OVER ({preceding_window}) AS news_before FROM {with_state}))"""

    return f"""
        SELECT
            * EXCEPT (n_before, state_before, activates, news, news_before, starts),
            sum(int(activates)) OVER ({history_window} {ROWS_THROUGH_CURRENT}) AS run_id,
            sum(starts) OVER ({history_window} {ROWS_THROUGH_CURRENT}) AS session_id,
            sum(starts) OVER ({preceding_window}) AS previous_session_id
        FROM {with_session_starts}"""


def add_counts(left: str, right: str) -> str:
    """Return SQL that adds two nullable counts. The result is null only if both are null."""
    return f"coalesce({left} + {right}, {left}, {right})"


def _exceeds_gap(start: str, end: str, gap: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}) > {gap}) <=> true"


def _count_within_parts(
    signals: str,
    carried: Sequence[str],
    gap: str,
    slice_micros: int,
    n_tasks: int | None,
) -> str:
    # Include the ``carried`` columns in the sort order so both consumers of the slices reuse a single shuffle.
    slice_window = f"PARTITION BY slice, appliance_id ORDER BY {', '.join(('ts', 'event', *carried))}"
    preceding_window = f"{slice_window} {ROWS_BEFORE_CURRENT}"
    with_previous = f"""(
        SELECT
            slice, {", ".join((*SIGNAL_COLUMNS, *carried))},
            count(*) OVER ({preceding_window}) + 1 AS row_no,
            last(ts) OVER ({preceding_window}) AS ts_before,
            last(label, true) OVER ({preceding_window}) AS state_before
        FROM {sliced_sql(signals, slice_micros, "appliance_id", n_tasks=n_tasks)})"""

    # ``settled`` is true once a slice is past its first event and has a label; later run starts are detected locally.
    # ``news`` holds a program update: either a reported program or a reset caused by a new run.
    with_state = f"""(
        SELECT
            *,
            coalesce(label, state_before) AS state,
            row_no > 1 AND coalesce(label, state_before) IS NOT NULL AS settled,
            (label AND NOT state_before) <=> true AS activates,
            IF(activates OR reported_program IS NOT NULL, struct(reported_program, settled), NULL) AS news
        FROM {with_previous})"""

    # A run may have started where ``settled`` became true, so only use program updates with the same ``settled`` value.
    with_part_boundaries = f"""(
        SELECT
            *,
            news IS NOT NULL OR news_before.settled <=> settled AS knows_program,
            IF(knows_program, coalesce(news, news_before).reported_program, NULL) AS own_program,
            row_no = 1
                OR settled AND (row_no = 2 OR state_before IS NULL)
                OR news IS NOT NULL AND NOT news_before.settled <=> settled
                OR {_exceeds_gap("ts_before", "ts", gap)} AS opens_part,
            IF(opens_part, NULL, int(activates AND ts_before < ts OR own_program != news_before.reported_program))
                AS starts_inside
        FROM (SELECT *, last(news, true) OVER ({preceding_window}) AS news_before FROM {with_state}))"""

    return f"""
        SELECT
            * EXCEPT (row_no, settled, activates, news, news_before, starts_inside),
            sum(int(opens_part)) OVER ({slice_window} {ROWS_THROUGH_CURRENT}) AS part,
            sum(int(activates AND NOT opens_part)) OVER ({slice_window} {ROWS_THROUGH_CURRENT}) AS runs_inside,
            sum(starts_inside) OVER ({slice_window} {ROWS_THROUGH_CURRENT}) AS sessions_inside,
            sum(starts_inside) OVER ({slice_window} {ROWS_BEFORE_CURRENT}) AS sessions_inside_before,
            last(IF(opens_part, struct(ts, state, own_program), NULL), true) OVER ({slice_window} {ROWS_THROUGH_CURRENT}) AS head,
            lead(opens_part) OVER ({slice_window}) AS next_opens_part
        FROM {with_part_boundaries}"""


def _part_offsets(counted: str, gap: str) -> str:
    parts = f"""(
        SELECT
            slice, appliance_id, part AS part_no, head, knows_program,
            ts AS last_ts, state AS last_state, own_program AS last_program,
            IF(next_opens_part IS NULL, runs_inside, 0) AS slice_runs,
            IF(next_opens_part IS NULL, sessions_inside, NULL) AS slice_sessions
        FROM {counted}
        WHERE next_opens_part IS NOT FALSE)"""

    # ``bequest`` is the program to forward-fill into later parts, wrapped in an array because it may be null. An active
    # first event (``head_activates`` is null) forms its own run, so it propagates a null program.
    with_entry_state = f"""(
        SELECT
            *,
            IF(entry_ts IS NULL, NULL, coalesce(entry_label, false)) AS entry_state,
            coalesce(head.state, entry_label, false) AS head_active,
            head_active AND NOT entry_state AS head_activates,
            CASE
                WHEN head_activates IS NULL THEN array(NULL)
                WHEN head_activates OR knows_program THEN array(last_program)
            END AS bequest
        FROM (
            SELECT
                *,
                last(last_ts) OVER ({_PRECEDING_PARTS_WINDOW}) AS entry_ts,
                last(last_state, true) OVER ({_PRECEDING_PARTS_WINDOW}) AS entry_label,
                last(last_program) OVER ({_PRECEDING_PARTS_WINDOW}) AS entry_program
            FROM {parts}
        ))"""

    with_session_starts = f"""(
        SELECT
            slice, appliance_id, part_no, last_ts, slice_runs, slice_sessions,
            entry_ts, entry_state, head_active, head_activates,
            CASE WHEN knows_program THEN head.own_program WHEN NOT head_activates THEN inherited[0] END AS head_program,
            int(
                head_activates AND entry_ts < head.ts
                OR head_program != coalesce(entry_program, inherited[0])
                OR head_active AND {_exceeds_gap("entry_ts", "head.ts", gap)}
            ) AS head_starts
        FROM (SELECT *, last(bequest, true) OVER ({_PRECEDING_PARTS_WINDOW}) AS inherited FROM {with_entry_state}))"""

    return f"""(
        SELECT
            slice, appliance_id, part_no, entry_ts, entry_state, head_active, head_program, head_starts,
            int(head_activates) + coalesce(sum(int(head_activates) + slice_runs) OVER ({_PRECEDING_PARTS_WINDOW}), 0)
                AS runs_outside,
            sum({add_counts("head_starts", "slice_sessions")}) OVER ({_PRECEDING_PARTS_WINDOW}) AS earlier_sessions
        FROM {with_session_starts})"""


def _add_offsets(counted: str, carried: Sequence[str], gap: str) -> str:
    def session_id_sql(head_count: str, slice_count: str) -> str:
        return add_counts("earlier_sessions", add_counts(head_count, slice_count))

    # Match parts by subtraction: an equality predicate would become a join key and force another shuffle of the events.
    return f"""
        SELECT /*+ MERGE(offsets) */
            {", ".join((*SIGNAL_COLUMNS, *carried))},
            coalesce(state, head_active) AS is_active,
            runs_outside + runs_inside AS run_id,
            IF(knows_program, own_program, head_program) AS active_program,
            {session_id_sql("head_starts", "sessions_inside")} AS session_id,
            coalesce(ts_before, entry_ts) AS previous_ts,
            IF(opens_part, entry_state, coalesce(state_before, head_active)) AS was_active,
            {session_id_sql("IF(opens_part, NULL, head_starts)", "sessions_inside_before")} AS previous_session_id
        FROM {counted} JOIN {_part_offsets(counted, gap)} AS offsets USING (slice, appliance_id)
        WHERE part - part_no = 0"""

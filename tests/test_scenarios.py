"""Single-appliance scenario tests with hand-computed expected results."""

import pytest

from hearthlog import vocabulary as v
from hearthlog.operators.alerts import alert_intervals
from hearthlog.operators.registry import appliance_types
from hearthlog.operators.requests import (
    derive_triggers,
    initial_triggers,
    request_candidates,
    request_pacing,
)
from hearthlog.operators.sessions import session_outcomes, sessions_with_details
from hearthlog.operators.throttle import throttle_requests
from tests.brute_force.basics import column_values, indexed, order_by
from tests.builders import at, make_event, events, collect_rows, table

CONNECT = (v.CONNECTED,)
DISCONNECT = (v.DISCONNECTED,)
PROGRESS = (v.NOTIFY, {"Unit.Option.Progress": 50})


def state(value):
    return v.STATUS, {v.OPERATION_STATE: value}


def program(name, remaining=...):
    items = {v.ACTIVE_PROGRAM: name and f"Laundry.Washer.Program.{name}"}
    return v.NOTIFY, (
        items if remaining is ... else items | {v.REMAINING_TIME: remaining}
    )


def make_alert(value, key=v.PROGRAM_FINISHED):
    return v.EVENT, {key: value}


def run_scenarios(spark, scenarios, operator, *sort_columns):
    rows = [
        make_event(name, seconds, *event_args)
        for name, (timeline, _) in scenarios.items()
        for seconds, event_args in timeline
    ]
    return indexed(
        order_by(collect_rows(operator(events(spark, rows))), *sort_columns),
        "appliance_id",
    )


# Expected sessions are (id, trigger, start, end, program, outcome).
SESSION_SCENARIOS = {
    "a plain wash": (
        [
            (0, CONNECT),
            (2, state(v.RUN)),
            (5, program("Cotton")),
            (4000, PROGRESS),
            (7604, PROGRESS),
        ]
        + [
            (7605, state(v.FINISHED)),
            (7605, make_alert(v.PRESENT)),
            (7606, PROGRESS),
            (20000, DISCONNECT),
        ],
        [(1, 2, 2, 7604, "Cotton", "finished")],
    ),
    "a delayed wash whose finish sorts before a report of the same instant": (
        [(0, CONNECT), (10, state(v.DELAYED_START)), (12, program("Cotton.Eco"))]
        + [(seconds, PROGRESS) for seconds in range(2000, 83001, 2000)]
        + [
            (71001, state(v.RUN)),
            (83403, PROGRESS),
            (83405, PROGRESS),
            (83405, make_alert(v.PRESENT)),
        ],
        [(1, 10, 71001, 83403, "Eco", "finished")],
    ),
    "only a silence of more than ninety minutes splits": (
        [(0, CONNECT), (10, state(v.RUN)), (5410, PROGRESS), (10810.000001, PROGRESS)],
        [
            (1, 10, 10, 5410, None, "split"),
            (2, 10810.000001, 10810.000001, 10810.000001, None, "open"),
        ],
    ),
    "another program splits": (
        [
            (0, CONNECT),
            (10, program("Cotton")),
            (20, program("Wool")),
            (30, DISCONNECT),
        ],
        [(1, 10, 10, 10, "Cotton", "split"), (2, 20, 20, 20, "Wool", "connection")],
    ),
    "a history that begins mid-run": (
        [
            (0, program("Cotton")),
            (10, program("Cotton")),
            (20, program("Cotton")),
            (30, state(v.ERROR)),
        ],
        [(None, 0, 0, 0, "Cotton", "split"), (0, 10, 10, 20, "Cotton", "error")],
    ),
    "going idle and active in one instant resumes": (
        [
            (0, CONNECT),
            (10, state(v.RUN)),
            (20, CONNECT),
            (20, state(v.RUN)),
            (30, PROGRESS),
        ],
        [(1, 10, 10, 30, None, "open")],
    ),
    "an event without items does not prolong": (
        [
            (0, CONNECT),
            (10, state(v.RUN)),
            (20, (v.STATUS_REQUEST,)),
            (30, state("State.Ready")),
        ],
        [(1, 10, 10, 10, None, "stopped")],
    ),
    "a program with no time left is not running": (
        [
            (0, CONNECT),
            (10, program("Cotton", 0)),
            (20, program("Cotton", "0")),
            (30, program("Cotton", None)),
        ],
        [],
    ),
    "a null program ends nothing": (
        [
            (0, CONNECT),
            (10, program("Cotton")),
            (20, program(None)),
            (30, state(v.ABORTING)),
        ],
        [(1, 10, 10, 30, "Cotton", "aborted")],
    ),
}


@pytest.fixture(scope="module")
def found_sessions(spark):
    return run_scenarios(spark, SESSION_SCENARIOS, session_outcomes, "session_id")


@pytest.mark.parametrize("name", SESSION_SCENARIOS)
def test_sessions(name, found_sessions):
    columns = (
        "session_id",
        "trigger_time",
        "start_time",
        "end_time",
        "program",
        "outcome",
    )
    expected_rows = [
        (session_id, *map(at, times), program_name, outcome)
        for session_id, *times, program_name, outcome in SESSION_SCENARIOS[name][1]
    ]
    assert [
        tuple(row[column] for column in columns) for row in found_sessions[name,]
    ] == expected_rows


def test_session_details_keep_latest_value_and_type_per_key(spark):
    timeline = [
        (0, CONNECT),
        (1, (v.STATUS, {v.OPERATION_STATE: v.RUN, "a": 1, "b": 1, "c": False})),
        (2, (v.STATUS, {"a": None, "d": "false"})),
        (2, (v.NOTIFY, {"a": 2, "b": [1.50]})),
        (3, (v.DISCONNECTED, {"c": True})),
    ]
    (session,) = collect_rows(
        sessions_with_details(
            events(
                spark,
                [
                    make_event("oven", seconds, *event_args)
                    for seconds, event_args in timeline
                ],
            )
        )
    )
    assert (
        session["session_details"]
        == f'{{"{v.OPERATION_STATE}":"{v.RUN}","a":null,"b":[1.5],"c":false,"d":"false"}}'
    )


# Expected intervals are (event, start, end, raised).
ALERT_SCENARIOS = {
    "stays open": (
        [(0.1, make_alert(v.PRESENT))],
        [("ProgramFinished", 0.1, None, True)],
    ),
    "repeats collapse, and it can be raised again": (
        [
            (0, make_alert(v.PRESENT)),
            (5, make_alert(v.PRESENT)),
            (9, make_alert("Off")),
            (12, make_alert("Off")),
            (9000, make_alert(v.PRESENT)),
        ],
        [("ProgramFinished", 0, 9, True), ("ProgramFinished", 9000, None, True)],
    ),
    "a disconnect clears it, even in the same instant": (
        [
            (0, make_alert(v.PRESENT)),
            (24000, DISCONNECT),
            (30000, DISCONNECT),
            (30000, make_alert(v.PRESENT)),
        ],
        [("ProgramFinished", 0, 24000, True), ("ProgramFinished", 30000, 30000, True)],
    ),
    "keys that share a last segment stay apart": (
        [
            (0, make_alert(v.PRESENT, "A.Event.Hot")),
            (1, make_alert(v.PRESENT, "B.Event.Hot")),
            (2, make_alert("Off", "A.Event.Hot")),
        ],
        [("Hot", 0, 2, True), ("Hot", 1, None, True)],
    ),
    "disconnects without any alert": (
        [(5, DISCONNECT), (9, DISCONNECT)],
        [(None, 5, 5, False)],
    ),
    "a clearing before the first report": (
        [(5, DISCONNECT), (10, make_alert(v.PRESENT)), (20, make_alert("Off"))],
        [("ProgramFinished", 5, 5, False), ("ProgramFinished", 10, 20, True)],
    ),
    "a report straight after a null raises nothing": (
        [(0, make_alert("Off")), (5, make_alert(None)), (10, make_alert(v.PRESENT))],
        [("ProgramFinished", 0, 0, False)],
    ),
}


@pytest.fixture(scope="module")
def found_alerts(spark):
    return run_scenarios(spark, ALERT_SCENARIOS, alert_intervals, "start_time")


@pytest.mark.parametrize("name", ALERT_SCENARIOS)
def test_alerts(name, found_alerts):
    actual_rows = [
        (row["event"], row["start_time"], row["end_time"], row["raised"])
        for row in found_alerts[name,]
    ]
    assert actual_rows == [
        (key, at(start), at(end), raised)
        for key, start, end, raised in ALERT_SCENARIOS[name][1]
    ]


def test_appliance_types_use_only_pushed_program_selections(spark):
    rows = [
        make_event("hob", 0, v.NOTIFY, {v.SELECTED_PROGRAM: None}),
        make_event(
            "hob", 1, v.NOTIFY, {v.SELECTED_PROGRAM: "Kitchen.Hob.Program.Sear"}
        ),
        make_event(
            "hob", 2, v.NOTIFY, {v.SELECTED_PROGRAM: "Kitchen.Hob.Program.Simmer"}
        ),
        make_event("odd", 0, v.NOTIFY, {v.SELECTED_PROGRAM: 7}),
        make_event("unset", 0, v.NOTIFY, {v.SELECTED_PROGRAM: None}),
        make_event(
            "polled",
            0,
            v.SELECTED_PROGRAM_REQUEST,
            {v.SELECTED_PROGRAM: "Kitchen.Oven.Program.Grill"},
        ),
    ]
    assert sorted(appliance_types(events(spark, rows)).collect()) == [
        ("hob", "Hob"),
        ("odd", ""),
    ]


def test_initial_triggers_can_be_filtered_to_one_appliance(spark):
    registry_rows = [
        {"appliance_id": appliance_id, "listed_at": at(0)}
        for appliance_id in ("hob", "oven")
    ]
    registry_df = table(
        spark, "appliance_id string, listed_at timestamp", registry_rows
    )
    assert column_values(
        collect_rows(initial_triggers(registry_df, "oven")), "appliance_id"
    ) == ["oven"]


def test_forced_request_resets_throttle_and_requests_are_queued(spark):
    rows = [
        make_event("hob", seconds, v.NOTIFY) for seconds in (0, 200, 300, 450, 700, 800)
    ]
    rows += [make_event("hob", 500, v.CONNECTED), make_event("unknown", 0, v.CONNECTED)]
    target_row = {"appliance_id": "hob", "feed_id": 1, "has_programs": False}
    targets_df = table(
        spark, "appliance_id string, feed_id bigint, has_programs boolean", [target_row]
    )
    throttled_df = throttle_requests(
        request_candidates(derive_triggers(events(spark, rows)), targets_df)
    )
    sent_requests = order_by(
        collect_rows(request_pacing(throttled_df, targets_df)), "sent_at"
    )
    assert column_values(sent_requests, "kind") == [
        "status",
        "status",
        "status",
        "settings",
        "status",
    ]
    assert column_values(sent_requests, "sent_at") == [
        at(1.5),
        at(301.5),
        at(501.5),
        at(503),
        at(801.5),
    ]

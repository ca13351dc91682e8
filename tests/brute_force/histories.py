"""Reference implementations of queries over appliance and feed event histories."""

from collections import Counter
from copy import copy
from functools import cached_property
from itertools import groupby, pairwise

from hearthlog import vocabulary as v
from tests.brute_force.basics import (
    SECOND,
    sql_and,
    sql_or,
    column_values,
    update_running_count,
    group_by,
    indexed,
    seconds_to_micros,
    last_segment,
    count_distinct,
    sql_not,
    order_by,
    select_columns,
    text,
    json_type_name,
)
from tests.brute_force.ingest import KEY, Ingest, deduplicate_events, extract_items

SESSION_KEY = ("appliance_id", "session_id")
REQUEST_KINDS = ("status", "settings", "active_program", "selected_program")


def get_activity_label(event):
    items = event["items"]
    if (
        event["event"] in (v.CONNECTED, v.DISCONNECTED)
        or items.get(v.PROGRAM_FINISHED) == v.PRESENT
    ):
        return False
    if items.get(v.ACTIVE_PROGRAM) is not None and text(
        items.get(v.REMAINING_TIME, "any")
    ) not in (None, "0"):
        return True
    state = text(items.get(v.OPERATION_STATE))
    return None if state is None else state in v.ACTIVE_STATES


def number(events, gap_seconds=5400):
    """Return each appliance's events in time order, adding activity state, run and session IDs and the ``next`` event."""
    annotated = []
    for _, history in group_by(order_by(events, "ts", "event"), "appliance_id"):
        prev = dict.fromkeys(
            ("ts", "is_active", "run_id", "active_program", "session_id")
        )
        for event in history:
            label = get_activity_label(event)
            is_active = bool(prev["is_active"]) if label is None else label
            is_run_start = sql_and(is_active, sql_not(prev["is_active"]))
            run_id = update_running_count(prev["run_id"], is_run_start)
            program = text(event["items"].get(v.ACTIVE_PROGRAM))
            if program is None and run_id == prev["run_id"]:
                program = prev["active_program"]
            gap_micros = None if prev["ts"] is None else event["ts"] - prev["ts"]
            is_session_start = sql_or(
                sql_and(is_run_start, None if gap_micros is None else gap_micros > 0),
                (
                    None
                    if None in (program, prev["active_program"])
                    else program != prev["active_program"]
                ),
                sql_and(
                    is_active,
                    None if gap_micros is None else gap_micros > gap_seconds * SECOND,
                ),
            )
            state = {
                "label": label,
                "is_active": is_active,
                "run_id": run_id,
                "active_program": program,
                "next": None,
            }
            row = (
                event
                | state
                | {
                    "session_id": update_running_count(
                        prev["session_id"], is_session_start
                    )
                }
            )
            prev["next"] = row
            annotated.append(prev := row)
    return annotated


def sessionize_events(events, gap_seconds=5400):
    sessions = []
    active_rows = [
        row
        for row in number(events, gap_seconds)
        if row["is_active"] and row["appliance_id"]
    ]
    for key, rows in group_by(active_rows, *SESSION_KEY):
        if nonempty := [row for row in rows if row["items"]]:
            running = [
                row for row in nonempty if row["items"].get(v.OPERATION_STATE) == v.RUN
            ]
            programs = {
                last_segment(text(row["items"].get(v.ACTIVE_PROGRAM)))
                for row in nonempty
            } - {None}
            details = {
                name: value for row in nonempty for name, value in row["items"].items()
            }
            closing_event = rows[-1]["next"]
            times = {
                "trigger_time": nonempty[0]["ts"],
                "start_time": (running or nonempty)[0]["ts"],
                "end_time": nonempty[-1]["ts"],
            }
            content = {
                "program": min(programs, default=None),
                "details": details,
                "n_details": len(details),
            }
            end_state = {
                "rows": rows,
                "closed_at": closing_event and closing_event["ts"],
                "outcome": get_session_outcome(rows, closing_event),
            }
            sessions.append(key | times | content | end_state)
    return sessions


def get_session_outcome(rows, closing_event):
    if any(row["items"].get(v.OPERATION_STATE) == v.ABORTING for row in rows):
        return "aborted"
    if closing_event is None:
        return "open"
    if closing_event["is_active"]:
        return "split"
    if closing_event["event"] in (v.CONNECTED, v.DISCONNECTED):
        return "connection"
    state = closing_event["items"].get(v.OPERATION_STATE)
    if (
        state == v.FINISHED
        or closing_event["items"].get(v.PROGRAM_FINISHED) == v.PRESENT
    ):
        return "finished"
    return "error" if state == v.ERROR else "stopped"


def item_rows(rows, items_column="items"):
    return [
        row
        | {
            "item_key": key,
            "value": value,
            "item_value": text(value),
            "value_type": json_type_name(value),
        }
        for row in rows
        for key, value in row[items_column].items()
    ]


def triggers_of(events):
    triggers = []
    for event in events:
        event_type, items, flags = event["event"], event["items"], ()
        if event_type in (v.CONNECTED, v.PAIRED):
            flags = REQUEST_KINDS
        elif event_type in (v.NOTIFY, v.EVENT):
            flags = ("status", "throttled")
        elif event_type == v.STATUS and items.get(v.OPERATION_STATE) == v.RUN:
            flags = ("active_program", "settings")
        elif event_type == v.STATUS and items.get(v.LOCAL_CONTROL) is False:
            flags = ("active_program", "selected_program", "throttled")
        if flags and event["appliance_id"]:
            triggers.append(
                select_columns(event, *KEY)
                | {name: name in flags for name in (*REQUEST_KINDS, "throttled")}
            )
    return triggers


def throttle(candidates, min_interval_seconds=300):
    allowed, last_allowed_ts = [], {}
    for row in order_by(candidates, "ts", "event"):
        last_ts = last_allowed_ts.get((row["appliance_id"], row["kind"]))
        if (
            last_ts is None
            or row["forced"]
            or row["ts"] - last_ts >= min_interval_seconds * SECOND
        ):
            last_allowed_ts[row["appliance_id"], row["kind"]] = row["ts"]
            allowed.append(row)
    return allowed


class Histories(Ingest):
    @cached_property
    def session_ids(self):
        return number(self.events)

    label_activity = activity_state = active_programs = property(
        lambda self: self.session_ids
    )

    @cached_property
    def heard(self):
        return [row for row in self.session_ids if row["appliance_id"]]

    @cached_property
    def heard_items(self):
        return item_rows([select_columns(row, *KEY, "items") for row in self.heard])

    @cached_property
    def sessions(self):
        return sessionize_events(self.events)

    session_outcomes = property(lambda self: self.sessions)

    @cached_property
    def session_details(self):
        return item_rows(self.sessions, "details")

    @cached_property
    def stream_closed_sessions(self):
        return [row for row in self.sessions if row["closed_at"] is not None]

    @cached_property
    def archive_to_sessions(self):
        return sessionize_events(self.archived)

    @cached_property
    def stream_refresh_sessions(self):
        return sessionize_events(self.enlarged_table)

    @cached_property
    def refresh_sessions(self):
        stages = {"before": self.sessions, "after": self.stream_refresh_sessions}
        return [
            row | {"stage": stage} for stage, rows in stages.items() for row in rows
        ]

    @cached_property
    def incremental_session_refresh(self):
        output_columns = (
            *SESSION_KEY,
            "trigger_time",
            "start_time",
            "end_time",
            "program",
        )
        old, new = (
            {
                (row["appliance_id"], row["session_id"]): select_columns(
                    row, *output_columns
                )
                for row in rows
            }
            for rows in (self.sessions, self.stream_refresh_sessions)
        )
        return [
            (new.get(key) or old[key])
            | {
                "change_type": (
                    "insert"
                    if key not in old
                    else "delete" if key not in new else "update"
                )
            }
            for key in old.keys() | new.keys()
            if old.get(key) != new.get(key)
        ]

    @cached_property
    def stream_running_now(self):
        current_states = []
        for _, rows in group_by(self.heard, "appliance_id"):
            latest = rows[-1]
            state_start = [
                next(run) for _, run in groupby(rows, lambda row: row["is_active"])
            ][-1]
            program = latest["active_program"] if latest["is_active"] else None
            current_states.append(
                latest
                | {
                    "last_seen": latest["ts"],
                    "state_since": state_start["ts"],
                    "active_program": program,
                }
            )
        return current_states

    @cached_property
    def stream_latest_state(self):
        item_histories = group_by(self.heard_items, "appliance_id", "item_key")
        return [rows[-1] | {"updated_at": rows[-1]["ts"]} for _, rows in item_histories]

    @cached_property
    def state_history(self):
        versions = []
        for key, rows in group_by(self.heard_items, "appliance_id", "item_key"):
            runs = [
                list(run) for _, run in groupby(rows, lambda row: row["item_value"])
            ]
            for version_no, (run, next_run) in enumerate(
                zip(runs, [*runs[1:], None]), 1
            ):
                validity = {
                    "valid_from": run[0]["ts"],
                    "valid_to": next_run and next_run[0]["ts"],
                }
                versions.append(
                    key
                    | validity
                    | {
                        "version_no": version_no,
                        "item_value": run[0]["item_value"],
                        "n_reports": len(run),
                    }
                )
        return versions

    @cached_property
    def missed_pushes(self):
        report = []
        for key, rows in group_by(self.heard_items, "appliance_id", "item_key"):
            if checks := [
                (prev, row)
                for prev, row in pairwise(rows)
                if row["event"] == v.STATUS_REQUEST
            ]:
                misses = [
                    row["ts"]
                    for prev, row in checks
                    if prev["item_value"] != row["item_value"]
                ]
                report.append(
                    key
                    | {
                        "n_checks": len(checks),
                        "n_misses": len(misses),
                        "last_miss": max(misses, default=None),
                    }
                )
        return report

    @cached_property
    def appliance_types(self):
        selections = [
            {
                "appliance_id": row["appliance_id"],
                "appliance_type": (program + ".").split(".")[1],
            }
            for row in self.events
            if row["event"] == v.NOTIFY
            and (program := text(row["items"].get(v.SELECTED_PROGRAM))) is not None
        ]
        return [
            key for key, _ in group_by(selections, "appliance_id", "appliance_type")
        ]

    @cached_property
    def alert_observations(self):
        observations = [
            row
            | {
                "alert_key": key,
                "source": v.EVENT,
                "present": None if value is None else value == v.PRESENT,
            }
            for row in self.events
            for key, value in row["items"].items()
            if row["event"] == v.EVENT and ".Event." in key
        ]
        alert_keys = {
            key["appliance_id"]: set(column_values(rows, "alert_key"))
            for key, rows in group_by(observations, "appliance_id")
        }
        return observations + [
            row | {"alert_key": key, "source": v.DISCONNECTED, "present": False}
            for row in self.events
            if row["event"] == v.DISCONNECTED
            for key in alert_keys.get(row["appliance_id"], [None])
        ]

    @cached_property
    def alert_intervals(self):
        intervals = []
        for key, rows in group_by(
            order_by(self.alert_observations, "ts"), "appliance_id", "alert_key"
        ):
            interval_no_by_ts, interval_no, was_present = {}, None, False
            for row in rows:
                interval_no_by_ts[row["ts"]] = interval_no = update_running_count(
                    interval_no, sql_and(row["present"], sql_not(was_present))
                )
                was_present = row["present"]
            for interval_no, run in groupby(
                rows, lambda row, lookup=interval_no_by_ts: lookup[row["ts"]]
            ):
                run = list(run)
                end = min(
                    (row["ts"] for row in run if row["present"] is False), default=None
                )
                interval = {
                    "start_time": run[0]["ts"],
                    "end_time": end,
                    "raised": bool(interval_no),
                }
                intervals.append(
                    key | interval | {"event": last_segment(key["alert_key"])}
                )
        return intervals

    @cached_property
    def faults(self):
        return [
            row
            for row in self.alert_intervals
            if row["raised"] and row["alert_key"] != v.PROGRAM_FINISHED
        ]

    @cached_property
    def stream_open_alerts(self):
        alerts = []
        for key, rows in group_by(self.alert_observations, "appliance_id", "alert_key"):
            last_cleared_ts = max(
                (row["ts"] for row in rows if row["present"] is False),
                default=float("-inf"),
            )
            open_times = [
                row["ts"]
                for row in rows
                if row["present"] and row["ts"] > last_cleared_ts
            ]
            if open_times and key["appliance_id"]:
                alerts.append(
                    key
                    | {
                        "open_since": min(open_times),
                        "last_reported": max(open_times),
                        "n_reports": len(open_times),
                    }
                )
        return alerts

    @cached_property
    def publish_views(self):
        views = {
            "v_appliances": self.appliance_types,
            "v_events": self.alert_intervals,
            "v_raw_events_active": self.events,
            "v_raw_events_session_id": self.events,
            "v_sessions": self.sessions,
        }
        return [
            key | {"view_name": name, "n_rows": len(group_rows)}
            for name, rows in views.items()
            for key, group_rows in group_by(rows, "appliance_id")
        ]

    @cached_property
    def derive_triggers(self):
        return triggers_of(self.events)

    @cached_property
    def initial_triggers(self):
        flags = dict.fromkeys(REQUEST_KINDS, True) | {"throttled": False}
        return [
            row | flags | {"event": v.START_UP, "ts": row["listed_at"]}
            for row in self.appliance_registry
        ]

    def candidates(self, triggers):
        supported_ids = {
            row["appliance_id"]
            for row in self.program_catalog
            if row["support"] == "supported"
        }
        return [
            select_columns(row, *KEY) | {"kind": kind, "forced": not row["throttled"]}
            for row in triggers + self.initial_triggers
            if row["appliance_id"] in self.registry
            for kind in REQUEST_KINDS
            if row[kind]
            and (row["appliance_id"] in supported_ids or not kind.endswith("program"))
        ]

    @cached_property
    def request_candidates(self):
        return self.candidates(self.derive_triggers)

    @cached_property
    def throttle_requests(self):
        return throttle(self.request_candidates)

    stream_throttle_requests = property(lambda self: self.throttle_requests)

    @cached_property
    def watch_follow_up_requests(self):
        events = [
            row | {"items": extract_items(row) or {}}
            for row in deduplicate_events(self.pushed)
        ]
        return throttle(self.candidates(triggers_of(events)))

    def with_tables(self, **tables):
        """Return a shallow copy with the given tables replaced and cached results cleared."""
        clone = copy(self)
        clone.__dict__ = {
            name: rows
            for name, rows in vars(self).items()
            if not hasattr(type(self), name)
        } | tables
        return clone

    @cached_property
    def watch_changing_fleet(self):
        added = {
            (row["appliance_id"], row["changed_at"])
            for row in self.registry_changes
            if row["old_type"] is None
        }
        startup_trigger = dict.fromkeys(REQUEST_KINDS, True) | {
            "event": v.START_UP,
            "throttled": False,
        }
        triggers = self.derive_triggers + [
            startup_trigger | {"appliance_id": appliance_id, "ts": ts}
            for appliance_id, ts in added
        ]
        update_times = sorted(
            {
                seconds_to_micros(row["received_at"])
                for row in self.listings + self.answers
            }
        )
        candidates = []
        for start, end in pairwise([*update_times, float("inf")]):
            listings, program_listings = (
                [row for row in rows if seconds_to_micros(row["received_at"]) <= start]
                for rows in (self.listings, self.answers)
            )
            snapshot = self.with_tables(
                listings=listings, answers=program_listings, initial_triggers=[]
            )
            candidates += snapshot.candidates(
                [row for row in triggers if start <= row["ts"] < end]
            )
        return throttle(candidates)

    @cached_property
    def query_stored_views(self):
        updated = self.with_tables(events=self.enlarged_table)
        summary = []
        types, alerts, sessions = (
            indexed(view_rows, "appliance_id")
            for view_rows in (
                updated.appliance_types,
                updated.alert_intervals,
                self.sessions,
            )
        )
        for key, rows in indexed(updated.session_ids, "appliance_id").items():
            summary.append(
                {
                    "appliance_id": key[0],
                    "n_events": len(rows),
                    "n_active": sum(column_values(rows, "is_active")),
                    "n_types": len(types[key]),
                    "n_open_alerts": sum(
                        row["raised"] and row["end_time"] is None for row in alerts[key]
                    ),
                    "last_session_id": max(
                        set(column_values(rows, "session_id")) - {None}, default=None
                    ),
                    "n_sessions": len(sessions[key]),
                    "n_details": sum(column_values(sessions[key], "n_details")),
                    "last_run_end": max(
                        column_values(sessions[key], "end_time"), default=None
                    ),
                }
            )
        return summary

    @cached_property
    def request_pacing(self):
        scheduled, busy_until = [], {}
        queue = [
            row | {"turn": REQUEST_KINDS.index(row["kind"])}
            for row in self.throttle_requests
        ]
        for row in order_by(queue, "ts", "appliance_id", "event", "turn"):
            feed_id = self.registry[row["appliance_id"]]["feed_id"]
            busy_until[feed_id] = sent_at = (
                max(row["ts"], busy_until.get(feed_id, row["ts"])) + 1_500_000
            )
            scheduled.append(
                row
                | {
                    "feed_id": feed_id,
                    "sent_at": sent_at,
                    "wait_seconds": (sent_at - row["ts"]) / SECOND,
                }
            )
        return scheduled

    @cached_property
    def request_fulfilment(self):
        responses = indexed(
            order_by(self.wrap_responses, "ts", "response_id"),
            "appliance_id",
            "request",
        )
        report = []
        for row in self.watch_follow_up_requests:
            result = {
                "response_id": None,
                "outcome": "missing",
                "latency_seconds": None,
            }
            for response in reversed(
                responses[row["appliance_id"], row["kind"].upper().replace("_", "-")]
            ):
                if 0 <= (latency := (response["ts"] - row["ts"]) / SECOND) <= 120:
                    result = {
                        "response_id": response["response_id"],
                        "outcome": response["status"],
                        "latency_seconds": latency,
                    }
            report.append(row | result)
        return report

    @cached_property
    def stream_event_counts(self):
        return [
            key | {"n": len(rows)}
            for key, rows in group_by(self.envelopes, "appliance_id", "event")
        ]

    @cached_property
    def event_counts(self):
        counts = Counter((row["appliance_id"], row["event"]) for row in self.envelopes)
        expected_keys = {(None, v.KEEP_ALIVE)} | {
            (appliance_id, event_type)
            for appliance_id in self.registry
            for event_type in v.APPLIANCE_KINDS
        }
        return [
            {
                "appliance_id": appliance_id,
                "event": event_type,
                "n": counts[appliance_id, event_type],
            }
            for appliance_id, event_type in expected_keys | counts.keys()
        ]

    @cached_property
    def feed_times(self):
        return {
            key["feed_id"]: sorted(set(column_values(rows, "ts")))
            for key, rows in group_by(self.pushed, "feed_id")
        }

    @cached_property
    def feed_status(self):
        now = max(
            (seconds_to_micros(row["received_at"]) for row in self.frames), default=None
        )
        idle_seconds = {
            feed_id: (now - times[-1]) / SECOND
            for feed_id, times in self.feed_times.items()
        }
        appliance_counts = {
            row["feed_id"]: row["size"] for row in self.current_listings
        }
        return [
            {
                "feed_id": feed_id,
                "seconds_since_last_event": idle_seconds.get(feed_id, -1.0),
                "n_appliances": appliance_counts.get(feed_id, 0),
            }
            for feed_id in set(column_values(self.frames + self.listings, "feed_id"))
        ]

    @cached_property
    def feed_silences(self):
        return [
            {
                "feed_id": feed_id,
                "silence_start": start,
                "silence_end": end,
                "silence_seconds": (end - start) / SECOND,
            }
            for feed_id, times in self.feed_times.items()
            for start, end in pairwise(times)
            if end - start > 120 * SECOND
        ]

    @cached_property
    def stream_feed_silences(self):
        now = max(column_values(self.pushed, "ts"), default=None)
        return self.feed_silences + [
            {"feed_id": feed_id, "silence_start": times[-1], "silence_end": None}
            for feed_id, times in self.feed_times.items()
            if now - times[-1] > 120 * SECOND
        ]

    @cached_property
    def rate_limit_episodes(self):
        episodes = []
        valid_responses = [
            row for row in self.wrap_responses if row["status"] != "malformed"
        ]
        for key, rows in group_by(
            order_by(valid_responses, "ts", "response_id"), "feed_id"
        ):
            runs = [
                list(run)
                for _, run in groupby(rows, lambda row: row["error_key"] == "429")
            ]
            rate_limited = [
                (run, next_run)
                for run, next_run in zip(runs, [*runs[1:], None])
                if run[0]["error_key"] == "429"
            ]
            for episode_no, (run, next_run) in enumerate(rate_limited, 1):
                interval = {
                    "first_ts": run[0]["ts"],
                    "last_ts": run[-1]["ts"],
                    "recovered_at": next_run and next_run[0]["ts"],
                }
                counts = {
                    "n_responses": len(run),
                    "n_appliances": count_distinct(run, "appliance_id"),
                }
                episodes.append(key | interval | counts | {"episode_no": episode_no})
        return episodes

    @cached_property
    def late_arrivals(self):
        report = []
        for key, rows in group_by(self.timed_envelopes, "feed_id"):
            max_ts, lags = rows[0]["ts"], []
            for row in rows:
                max_ts = max(max_ts, row["ts"])
                lags.append((max_ts - row["ts"]) / SECOND)
            late_counts = {
                "n_late": sum(lag > 0 for lag in lags),
                "n_past_refresh": sum(lag > 21600 for lag in lags),
            }
            report.append(
                key
                | late_counts
                | {"n_envelopes": len(lags), "max_late_seconds": max(lags)}
            )
        return report

    @cached_property
    def stream_event_floods(self):
        slide_micros = 300 * SECOND
        windowed_rows = [
            select_columns(row, *KEY)
            | {"period_start": (row["ts"] // slide_micros - offset) * slide_micros}
            for row in self.heard
            if not row["event"].endswith("-REQUEST")
            for offset in (0, 1)
        ]
        return [
            key
            | {
                "n_events": len(rows),
                "n_alerts": column_values(rows, "event").count(v.EVENT),
            }
            for key, rows in group_by(windowed_rows, "appliance_id", "period_start")
            if len(rows) >= 20
        ]

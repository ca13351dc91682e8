"""Brute-force reference implementations of the fleet-wide reports."""

from collections import Counter, defaultdict
from decimal import Decimal
from functools import cached_property
from itertools import groupby, pairwise, takewhile
from statistics import fmean

from hearthlog import vocabulary as v
from tests.brute_force.basics import (
    DAY,
    HOUR,
    SECOND,
    column_values,
    micros_to_date,
    field,
    group_by,
    indexed,
    last_segment,
    count_distinct,
    order_by,
    parse_json,
    select_columns,
    quantile,
)
from tests.brute_force.histories import (
    SESSION_KEY,
    Histories,
    item_rows,
    sessionize_events,
)


def overlap_seconds(intervals, bucket, width):
    return (
        sum(
            max(0, min(end, (bucket + 1) * width) - max(start, bucket * width))
            for start, end in intervals
        )
        / SECOND
    )


def summarize_transitions(transitions, from_col, to_col, mean_col):
    totals = Counter((row["appliance_type"], row[from_col]) for row in transitions)
    return [
        key
        | {"n_transitions": len(rows), mean_col: fmean(column_values(rows, "seconds"))}
        | {"share": len(rows) / totals[key["appliance_type"], key[from_col]]}
        for key, rows in group_by(transitions, "appliance_type", from_col, to_col)
    ]


def group_outages(events):
    disconnects = order_by(
        (
            row
            for row in events
            if row["event"] == v.DISCONNECTED and row["appliance_id"]
        ),
        "ts",
    )
    days_by_pair = defaultdict(set)
    adjacency = defaultdict(set)
    for i, event in enumerate(disconnects):
        for other in takewhile(
            lambda row, event=event: row["ts"] - event["ts"] <= 3 * SECOND,
            disconnects[i:],
        ):
            days_by_pair[frozenset((event["appliance_id"], other["appliance_id"]))].add(
                event["ts"] // DAY
            )
    for pair, shared_days in days_by_pair.items():
        for appliance in pair if len(pair) == 2 and len(shared_days) >= 3 else ():
            adjacency[appliance] |= pair - {appliance}
    report = []
    for appliance, neighbors in adjacency.items():
        component = {appliance}
        while (
            frontier := {other for member in component for other in adjacency[member]}
            - component
        ):
            component |= frontier
        report.append(
            {
                "appliance_id": appliance,
                "group_id": min(component),
                "group_size": len(component),
                "n_links": len(neighbors),
            }
        )
    return report


class Reports(Histories):
    @cached_property
    def request_error_rates(self):
        totals = Counter((row["feed_id"], row["event"]) for row in self.wrap_responses)
        return [
            key
            | {
                "n_responses": len(rows),
                "n_appliances": count_distinct(rows, "appliance_id"),
            }
            | {"share": len(rows) / totals[key["feed_id"], key["event"]]}
            for key, rows in group_by(
                self.wrap_responses, "feed_id", "event", "status", "error_key"
            )
        ]

    @cached_property
    def daily_feed_uptime(self):
        max_ts = max(column_values(self.pushed, "ts"), default=None)
        silences = indexed(self.stream_feed_silences, "feed_id")
        report = []
        for feed, (first_ts, *_) in self.feed_times.items():
            intervals = [
                (row["silence_start"], row["silence_end"] or max_ts)
                for row in silences[feed,]
            ]
            for day in range(first_ts // DAY, max_ts // DAY + 1):
                observed = overlap_seconds([(first_ts, max_ts)], day, DAY)
                silent = overlap_seconds(intervals, day, DAY)
                report.append(
                    {
                        "feed_id": feed,
                        "event_date": micros_to_date(day * DAY),
                        "uptime": 1 - silent / (observed or 1),
                    }
                    | {"observed_seconds": observed, "silent_seconds": silent}
                    | {"n_timeouts": sum(start // DAY == day for start, _ in intervals)}
                )
        return report

    @cached_property
    def payload_key_profile(self):
        return [
            key
            | {
                "n_items": len(rows),
                "n_appliances": count_distinct(rows, "appliance_id"),
            }
            | {"n_values": count_distinct(rows, "item_value")}
            | {
                "max_length": (
                    None
                    if key["value_type"] == "null"
                    else max(map(len, column_values(rows, "item_value")))
                )
            }
            | {
                "first_seen": min(column_values(rows, "ts")),
                "last_seen": max(column_values(rows, "ts")),
            }
            for key, rows in group_by(
                item_rows(self.events), "event", "item_key", "value_type"
            )
        ]

    @cached_property
    def device_clock_skew(self):
        skews = defaultdict(list)
        for row in self.timed_envelopes:
            entries = field(parse_json(row["data"]), "items")
            for entry in (
                entries if row["appliance_id"] and isinstance(entries, list) else ()
            ):
                if isinstance(field(entry, "timestamp"), Decimal):
                    skews[row["appliance_id"]].append(
                        float(entry["timestamp"]) - row["received_at"]
                    )
        return [
            {"appliance_id": appliance, "n_readings": len(values)}
            | {
                "min_skew": min(values),
                "median_skew": quantile(values, 0.5),
                "max_skew": max(values),
            }
            for appliance, values in skews.items()
        ]

    @cached_property
    def registry_audit(self):
        events = indexed(self.heard, "appliance_id")
        inferred = indexed(self.appliance_types, "appliance_id")
        audit = []
        for appliance in (
            self.registry.keys() | set(column_values(self.heard, "appliance_id"))
        ) - {""}:
            listed_type = self.listed_type(appliance)
            timestamps = column_values(events[appliance,], "ts")
            inferred_types = column_values(inferred[appliance,], "appliance_type")
            findings = {
                "unlisted": listed_type is None,
                "silent": not timestamps,
                "untyped": not inferred_types,
            }
            findings |= {
                "match": inferred_types == [listed_type],
                "mixed": listed_type in inferred_types,
                "mismatch": True,
            }
            audit.append(
                {
                    "appliance_id": appliance,
                    "listed_type": listed_type,
                    "n_inferred_types": len(inferred_types),
                }
                | {
                    "n_events": len(timestamps),
                    "last_seen": max(timestamps, default=None),
                }
                | {
                    "finding": next(
                        name for name, applies in findings.items() if applies
                    )
                }
            )
        return audit

    @cached_property
    def state_at_session_start(self):
        config_items = [
            row
            for row in self.heard_items
            if ".Option." in row["item_key"] or ".Setting." in row["item_key"]
        ]
        items_by_appliance = indexed(config_items, "appliance_id")
        state = []
        for session in self.sessions:
            latest = {
                row["item_key"]: row
                for row in items_by_appliance[session["appliance_id"],]
                if row["ts"] <= session["start_time"]
            }
            state += [
                row
                | select_columns(session, *SESSION_KEY, "start_time")
                | {"reported_at": row["ts"]}
                for row in latest.values()
            ]
        return state

    @cached_property
    def operation_state_transitions(self):
        states = [
            row
            for row in self.heard_items
            if row["item_key"] == v.OPERATION_STATE and row["value"] is not None
        ]
        transitions = []
        for key, rows in group_by(states, "appliance_id"):
            state_changes = [
                (state, next(group)["ts"])
                for state, group in groupby(
                    rows, lambda row: last_segment(row["item_value"])
                )
            ]
            transitions += [
                {
                    "from_state": from_state,
                    "to_state": to_state,
                    "seconds": (end - start) / SECOND,
                }
                | {"appliance_type": self.listed_type(key["appliance_id"])}
                for (from_state, start), (to_state, end) in pairwise(state_changes)
            ]
        return summarize_transitions(
            transitions, "from_state", "to_state", "mean_stay_seconds"
        )

    @cached_property
    def daily_availability(self):
        max_ts = max(column_values(self.heard, "ts"), default=None)
        report = []
        for key, rows in group_by(self.heard, "appliance_id"):
            connection_events = [
                row for row in rows if row["event"] in (v.CONNECTED, v.DISCONNECTED)
            ]
            state_changes = [
                next(group)
                for _, group in groupby(connection_events, lambda row: row["event"])
            ] + [{"ts": max_ts}]
            outages = [
                (down["ts"], up["ts"])
                for down, up in pairwise(state_changes)
                if down["event"] == v.DISCONNECTED
            ]
            report += [
                key
                | {
                    "event_date": micros_to_date(day * DAY),
                    "n_outages": sum(start // DAY == day for start, _ in outages),
                }
                | {
                    "observed_seconds": overlap_seconds(
                        [(rows[0]["ts"], max_ts)], day, DAY
                    )
                }
                | {"offline_seconds": overlap_seconds(outages, day, DAY)}
                for day in range(rows[0]["ts"] // DAY, max_ts // DAY + 1)
            ]
        return report

    @cached_property
    def hourly_readings(self):
        numeric_items = [
            row | {"hour_start": row["ts"] // HOUR * HOUR}
            for row in self.heard_items
            if row["value_type"] == "number"
        ]
        report = []
        for key, rows in group_by(
            numeric_items, "appliance_id", "item_key", "hour_start"
        ):
            values = [float(row["value"]) for row in rows]
            stats = {
                "min_value": min(values),
                "max_value": max(values),
                "mean_value": fmean(values),
            }
            report.append(
                key | stats | {"n_readings": len(values), "last_reading": values[-1]}
            )
        return report

    @cached_property
    def alerts_during_sessions(self):
        faults = indexed(self.faults, "appliance_id")
        pairs = []
        for session in self.sessions:
            for alert in faults[session["appliance_id"],]:
                end = (
                    session["end_time"]
                    if alert["end_time"] is None
                    else min(session["end_time"], alert["end_time"])
                )
                if (
                    overlap := end - max(session["trigger_time"], alert["start_time"])
                ) >= 0:
                    pairs.append(
                        select_columns(session, *SESSION_KEY)
                        | {
                            "alert_key": alert["alert_key"],
                            "alert_start": alert["start_time"],
                        }
                        | {
                            "overlap_seconds": overlap / SECOND,
                            "raised_during": alert["start_time"]
                            >= session["trigger_time"],
                        }
                    )
        return pairs

    @cached_property
    def alert_resolution_times(self):
        report = []
        for key, rows in group_by(
            (row for row in self.alert_intervals if row["raised"]), "alert_key"
        ):
            durations = [
                (row["end_time"] - row["start_time"]) / SECOND
                for row in rows
                if row["end_time"] is not None
            ]
            counts = {
                "n_raised": len(rows),
                "n_appliances": count_distinct(rows, "appliance_id"),
                "n_open": len(rows) - len(durations),
            }
            quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9, "max_seconds": 1}
            report.append(
                key
                | counts
                | {name: quantile(durations, q) for name, q in quantiles.items()}
            )
        return report

    @cached_property
    def alert_follow_ups(self):
        totals = Counter(column_values(self.faults, "alert_key"))
        pair_counts = Counter()
        for _, alerts in group_by(self.faults, "appliance_id"):
            for alert in alerts:
                next_keys = {
                    other["alert_key"]
                    for other in alerts
                    if 0 < other["start_time"] - alert["start_time"] <= HOUR
                }
                pair_counts.update(
                    (alert["alert_key"], key)
                    for key in next_keys - {alert["alert_key"]}
                )
        return [
            {
                "first_key": first_key,
                "next_key": next_key,
                "n_first": totals[first_key],
                "n_followed": n,
                "confidence": n / totals[first_key],
            }
            for (first_key, next_key), n in pair_counts.items()
        ]

    @cached_property
    def typed_sessions(self):
        return [
            session
            | {"appliance_type": self.listed_type(session["appliance_id"])}
            | {"feed_id": self.registry.get(session["appliance_id"], {}).get("feed_id")}
            | {"seconds": (session["end_time"] - session["start_time"]) / SECOND}
            for session in self.sessions
        ]

    @cached_property
    def program_usage(self):
        return [
            key
            | {
                "n_sessions": len(sessions),
                "n_appliances": count_distinct(sessions, "appliance_id"),
            }
            | {
                "total_seconds": sum(column_values(sessions, "seconds")),
                "median_seconds": quantile(column_values(sessions, "seconds"), 0.5),
            }
            | {
                "n_delayed": sum(
                    session["start_time"] - session["trigger_time"] > 60 * SECOND
                    for session in sessions
                )
            }
            for key, sessions in group_by(
                self.typed_sessions, "appliance_type", "program"
            )
        ]

    @cached_property
    def daily_runtime(self):
        report = []
        for key, sessions in group_by(self.sessions, "appliance_id"):
            intervals = [
                (session["start_time"], session["end_time"]) for session in sessions
            ]
            report += [
                key
                | {
                    "run_date": micros_to_date(day * DAY),
                    "run_seconds": overlap_seconds(intervals, day, DAY),
                }
                | {"n_started": sum(start // DAY == day for start, _ in intervals)}
                | {
                    "week_seconds": sum(
                        overlap_seconds(intervals, day - lag, DAY) for lag in range(7)
                    )
                }
                for day in {
                    day
                    for start, end in intervals
                    for day in range(start // DAY, end // DAY + 1)
                }
            ]
        return report

    @cached_property
    def fleet_concurrency(self):
        intervals = [
            (session["start_time"], session["end_time"])
            for session in self.sessions
            if session["end_time"] > session["start_time"]
        ]
        report = []
        for hour in (
            range(
                min(intervals)[0] // HOUR, max(end for _, end in intervals) // HOUR + 1
            )
            if intervals
            else ()
        ):
            overlapping = [
                (start, end)
                for start, end in intervals
                if start // HOUR <= hour <= end // HOUR
            ]
            starts = [start for start, _ in overlapping if start // HOUR == hour]
            peak = max(
                sum(start <= ts < end for start, end in overlapping)
                for ts in (hour * HOUR, *starts)
            )
            concurrency = {
                "peak_running": peak,
                "mean_running": overlap_seconds(overlapping, hour, HOUR) / 3600,
            }
            report.append(
                concurrency | {"hour_start": hour * HOUR, "n_started": len(starts)}
            )
        return report

    @cached_property
    def option_preferences(self):
        options = [
            row
            for row in self.session_details
            if ".Option." in row["item_key"]
            and row["item_key"] not in v.COUNTER_OPTIONS
            if row["program"] is not None and row["item_value"] is not None
        ]
        report = []
        for key, rows in group_by(options, "program", "item_key"):
            top_values = Counter(sorted(column_values(rows, "item_value"))).most_common(
                3
            )
            report += [
                key
                | {
                    "place": rank,
                    "item_value": value,
                    "n_sessions": n,
                    "share": n / len(rows),
                }
                for rank, (value, n) in enumerate(top_values, 1)
            ]
        return report

    @cached_property
    def program_moves(self):
        sessions_with_program = [
            session for session in self.typed_sessions if session["program"] is not None
        ]
        return [
            current
            | {"from_program": previous["program"], "to_program": current["program"]}
            | {"seconds": (current["trigger_time"] - previous["end_time"]) / SECOND}
            for _, sessions in group_by(
                order_by(sessions_with_program, "session_id"), "appliance_id"
            )
            for previous, current in pairwise(sessions)
        ]

    @cached_property
    def program_transitions(self):
        return summarize_transitions(
            self.program_moves, "from_program", "to_program", "mean_pause_seconds"
        )

    @cached_property
    def washer_dryer_handoffs(self):
        session_index = indexed(
            order_by(self.typed_sessions, "trigger_time", *SESSION_KEY),
            "appliance_type",
            "feed_id",
        )
        report = []
        for washer_session in (
            session
            for session in self.typed_sessions
            if session["appliance_type"] == "Washer"
        ):
            dryer_fields = dict.fromkeys(
                ("dryer_id", "dryer_session_id", "dryer_program", "wait_seconds")
            )
            for dryer_session in reversed(
                session_index["Dryer", washer_session["feed_id"]]
            ):
                if (
                    0
                    <= (
                        wait := dryer_session["trigger_time"]
                        - washer_session["end_time"]
                    )
                    <= 6 * HOUR
                ):
                    dryer_fields = dict(
                        zip(
                            dryer_fields,
                            (
                                dryer_session["appliance_id"],
                                dryer_session["session_id"],
                                dryer_session["program"],
                                wait / SECOND,
                            ),
                        )
                    )
            washer_fields = {
                "washer_id": washer_session["appliance_id"],
                "washer_session_id": washer_session["session_id"],
                "wash_end": washer_session["end_time"],
            }
            report.append(
                washer_fields | dryer_fields | select_columns(washer_session, "feed_id")
            )
        return report

    @cached_property
    def remaining_time_accuracy(self):
        readings = []
        for i, session in enumerate(
            session for session in self.sessions if session["outcome"] == "finished"
        ):
            for row in session["rows"]:
                reported = row["items"].get(v.REMAINING_TIME)
                actual = (session["closed_at"] - row["ts"]) / SECOND
                if (
                    row["ts"] >= session["start_time"]
                    and isinstance(reported, Decimal)
                    and reported > 0
                ):
                    horizon = (
                        "near" if actual < 900 else "mid" if actual < 3600 else "far"
                    )
                    readings.append(
                        {
                            "program": session["program"],
                            "horizon": horizon,
                            "run": i,
                            "error": float(reported) - actual,
                        }
                    )
        return [
            key
            | {"n_readings": len(rows), "n_sessions": count_distinct(rows, "run")}
            | {"mean_error_seconds": fmean(column_values(rows, "error"))}
            | {"mean_abs_error_seconds": fmean(map(abs, column_values(rows, "error")))}
            for key, rows in group_by(readings, "program", "horizon")
        ]

    @cached_property
    def session_gap_sensitivity(self):
        report = []
        for gap in (900, 1800, 3600, 5400, 10800):
            sessions = sessionize_events(self.events, gap)
            durations = [
                session["end_time"] - session["trigger_time"] for session in sessions
            ]
            counts = {
                "n_sessions": len(sessions),
                "n_without_program": column_values(sessions, "program").count(None),
            }
            report.append(
                counts
                | {
                    "gap_seconds": gap,
                    "n_instant": durations.count(0),
                    "total_seconds": sum(durations) / SECOND,
                }
            )
        return report

    @cached_property
    def catalog_usage(self):
        appliances_by_program = defaultdict(lambda: defaultdict(set))
        for row in self.program_catalog:
            if row["program"] is not None and row["appliance_id"]:
                appliances_by_program[row["program"]]["offered"].add(
                    row["appliance_id"]
                )
        for row in self.heard_items:
            if (
                row["item_key"] in (v.SELECTED_PROGRAM, v.ACTIVE_PROGRAM)
                and row["item_value"] is not None
            ):
                appliances_by_program[row["item_value"]][row["item_key"]].add(
                    row["appliance_id"]
                )
        report = []
        for program, by_usage in appliances_by_program.items():
            offering = by_usage["offered"]
            running = by_usage[v.ACTIVE_PROGRAM]
            counts = {
                "n_offering": len(offering),
                "n_selecting": len(by_usage[v.SELECTED_PROGRAM]),
                "n_running": len(running),
            }
            report.append(
                counts
                | {
                    "program": program,
                    "n_never_run": len(offering - running),
                    "n_unlisted": len(running - offering),
                }
            )
        return report

    @cached_property
    def outage_groups(self):
        return group_outages(self.events)

    @cached_property
    def collectors(self):
        """Map each feed ID to its deduplicated log entries and connected intervals."""
        by_feed = {}
        for key, rows in group_by(
            (rows[0] for _, rows in group_by(self.log, "entry_id")), "feed_id"
        ):
            state_changes = [
                row
                for row in rows
                if row["action"]
                in "opened ended closed timeout stopped started".split()
            ]
            pairs = pairwise([*state_changes, self.log[-1]])
            by_feed[key["feed_id"]] = rows, [
                (entry["ts"], next_entry["ts"])
                for entry, next_entry in pairs
                if entry["action"] == "opened"
            ]
        return by_feed

    @cached_property
    def daily_collector_health(self):
        max_ts, report = self.log[-1]["ts"], []
        for feed, (rows, intervals) in self.collectors.items():
            for day in range(rows[0]["ts"] // DAY, max_ts // DAY + 1):
                action_counts = Counter(
                    row["action"] for row in rows if row["ts"] // DAY == day
                )
                lifecycle_events = [
                    row
                    for row in rows
                    if row["action"] in ("started", "stopped")
                    and row["ts"] // DAY <= day
                ]
                is_up = lifecycle_events and lifecycle_events[-1]["action"] == "started"
                end = min((day + 1) * DAY, max_ts)
                report.append(
                    {
                        "feed_id": feed,
                        "log_date": micros_to_date(day * DAY),
                        "n_timeouts": action_counts["timeout"],
                        "n_closed": action_counts["closed"],
                        "n_token_refreshes": action_counts["token_refreshed"],
                        "n_starts": action_counts["started"],
                        "observed_seconds": overlap_seconds(
                            [(rows[0]["ts"], max_ts)], day, DAY
                        ),
                        "connected_seconds": overlap_seconds(intervals, day, DAY),
                        "uptime_seconds": (
                            (end - lifecycle_events[-1]["ts"]) / SECOND
                            if is_up
                            else None
                        ),
                    }
                )
        return report

    @cached_property
    def session_blind_spots(self):
        report = []
        for session in self.sessions:
            feed = self.registry.get(session["appliance_id"], {}).get("feed_id")
            start, end, gap_seconds = (
                session["trigger_time"],
                session["closed_at"] or session["end_time"],
                None,
            )
            rows, intervals = self.collectors.get(feed, (None, None))
            if rows and rows[0]["ts"] <= start and end <= self.log[-1]["ts"]:
                gap_seconds = (
                    end
                    - start
                    - sum(max(0, min(end, b) - max(start, a)) for a, b in intervals)
                ) / SECOND
            coverage = {None: "unknown", 0: "full"}.get(gap_seconds, "interrupted")
            report.append(
                session
                | {"feed_id": feed, "blind_seconds": gap_seconds, "coverage": coverage}
            )
        return report

"""Reference implementations of decoding, flattening and loading."""

from collections import Counter
from decimal import Decimal
from functools import cached_property

from hearthlog import vocabulary as v
from tests.brute_force.basics import (
    INVALID,
    as_object,
    column_values,
    compact,
    micros_to_date,
    field,
    group_by,
    seconds_to_micros,
    order_by,
    parse_json,
    select_columns,
    read_table,
    text,
    json_type_name,
)

KEY = ("appliance_id", "event", "ts")


def get_event_key(event):
    return tuple(event[column] for column in KEY)


def flatten(event_type, data, error):
    """Flatten an envelope's payload into a dict of items, or return None if the envelope is rejected."""
    if event_type == v.KEEP_ALIVE:
        return {}
    error_key = field(error, "key")
    if error and not isinstance(error_key, str):
        return None
    program_requests = {
        v.ACTIVE_PROGRAM_REQUEST: (v.ACTIVE_PROGRAM, v.NO_PROGRAM_ACTIVE),
        v.SELECTED_PROGRAM_REQUEST: (v.SELECTED_PROGRAM, v.NO_PROGRAM_SELECTED),
    }
    if error_key is not None and len(error_key) == 3:
        entries = []
    elif event_type in program_requests:
        program_key, no_program_error = program_requests[event_type]
        if error_key in (no_program_error, v.OFFLINE):
            return {program_key: None}
        if not isinstance(field(data, "options"), list) or "key" not in data:
            return None
        entries = [*data["options"], {"key": program_key, "value": data["key"]}]
    elif error is not None:
        entries = []
    elif event_type in (v.CONNECTED, v.DISCONNECTED):
        entries = [data] if data and "key" in data else []
    else:
        entries = field(
            data,
            {v.STATUS_REQUEST: "status", v.SETTINGS_REQUEST: "settings"}.get(
                event_type, "items"
            ),
        )
    if isinstance(entries, list) and all(
        isinstance(field(e, "key"), str) and "value" in e for e in entries
    ):
        return {entry["key"]: entry["value"] for entry in entries}
    return None


def payload_columns(data, error):
    data, error = as_object(data), as_object(error)
    return {
        "has_data": data is not None,
        "has_error": error is not None,
        "error_key": text(field(error, "key")),
        "data": None if data is None else compact(data),
        "error": None if error is None else compact(error),
    }


def extract_items(envelope):
    return flatten(
        envelope["event"],
        as_object(parse_json(envelope["data"])),
        as_object(parse_json(envelope.get("error"))),
    )


def as_events(envelopes):
    """Convert envelopes to events, dropping rejected envelopes and preserving order."""
    events = [
        row | {"appliance_id": row["appliance_id"] or "", "items": extract_items(row)}
        for row in envelopes
    ]
    return [row for row in events if row["items"] is not None]


def deduplicate_events(events):
    return [group_rows[0] for _, group_rows in group_by(events, *KEY)]


def explode_event_items(events):
    return [
        event | {"item_key": key, "item_value": text(value)}
        for event in events
        for key, value in event["items"].items() or [(None, None)]
    ]


def stringify_values(items):
    return {key: text(value) for key, value in items.items()}


def decode_line(line):
    null_columns = dict.fromkeys((*KEY, *payload_columns(None, None)))
    record = as_object(parse_json(line))
    timestamp = field(record, "timestamp")
    if not line.strip(" \t\r"):
        return null_columns | {"status": "blank"}
    if not (
        isinstance(field(record, "event"), str)
        and isinstance(field(record, "appliance_id"), str | None)
        and (
            timestamp is None
            or isinstance(timestamp, Decimal)
            and 0 <= timestamp <= 10**11
        )
    ):
        return null_columns | {"status": "malformed"}
    if timestamp is None:
        return null_columns | {"status": "no_timestamp"}
    metadata = {
        "status": "ok",
        "appliance_id": record.get("appliance_id"),
        "event": record["event"],
        "ts": seconds_to_micros(timestamp),
    }
    return metadata | payload_columns(record.get("data"), record.get("error"))


def decode_frame(frame):
    fields = {"event": [], "id": [], "data": []}
    for line in frame.split("\n"):
        name, colon, raw_value = line.partition(":")
        if colon and name in fields:
            fields[name].append(raw_value.strip(" \t\r"))
    payloads = [parse_json(value) for value in fields["data"] if value]
    if not fields["event"] or INVALID in payloads:
        null_columns = dict.fromkeys(("event", "appliance_id", "has_data", "data"))
        return null_columns | {"status": "malformed" if frame else "empty"}
    metadata = {
        "status": "ok",
        "event": fields["event"][-1],
        "appliance_id": [None, *fields["id"]][-1],
    }
    return metadata | payload_columns([None, *payloads][-1], None)


class Ingest:
    def __init__(self, folder):
        self.events = [
            row | {"items": as_object(parse_json(row["data"])) or {}}
            for row in read_table(folder, "appliance_events")
        ]
        self.envelopes = order_by(read_table(folder, "event_envelopes"), "seq")
        self.lines = order_by(read_table(folder, "archive_lines"), "line_id")
        self.frames = order_by(read_table(folder, "wire_frames"), "frame_id")
        self.responses = order_by(read_table(folder, "poll_responses"), "response_id")
        self.listings = order_by(
            read_table(folder, "appliance_listings"), "received_at", "listing_id"
        )
        self.answers = order_by(
            read_table(folder, "program_listings"), "received_at", "answer_id"
        )
        self.log = order_by(read_table(folder, "collector_log"), "ts", "entry_id")

    @cached_property
    def timed_envelopes(self):
        return [
            row | {"ts": seconds_to_micros(row["received_at"])}
            for row in self.envelopes
            if row["received_at"] is not None
        ]

    @cached_property
    def read_event_log(self):
        return [row | decode_line(row["line_text"]) for row in self.lines]

    @cached_property
    def parse_stream_frames(self):
        return [
            row
            | decode_frame(row["frame"])
            | {"ts": seconds_to_micros(row["received_at"])}
            for row in self.frames
        ]

    @cached_property
    def pushed(self):
        return [row for row in self.parse_stream_frames if row["status"] == "ok"]

    @cached_property
    def wrap_responses(self):
        envelopes = []
        for _, (row, *_) in group_by(self.responses, "response_id"):
            body = as_object(parse_json(row["body"])) or {}
            status = (
                "error"
                if "error" in body
                else "data" if "data" in body else "malformed"
            )
            payload = payload_columns(
                body["data"] if status == "data" else None, body.get("error")
            )
            metadata = {
                "event": row["request"] + "-REQUEST",
                "ts": seconds_to_micros(row["received_at"]),
                "status": status,
            }
            envelopes.append(row | metadata | payload)
        return envelopes

    @cached_property
    def flatten_payloads(self):
        return [
            row
            | {
                "value_type": (
                    None
                    if row["item_key"] is None
                    else json_type_name(row["items"][row["item_key"]])
                )
            }
            for row in explode_event_items(as_events(self.envelopes))
        ]

    @cached_property
    def rejected_events(self):
        return [row for row in self.envelopes if extract_items(row) is None]

    @cached_property
    def normalize_events(self):
        events = as_events(self.timed_envelopes)
        return [
            row | {"n_items": len(row["items"]), "data": compact(row["items"])}
            for row in events
        ]

    @cached_property
    def enlarged_table(self):
        return deduplicate_events(self.events + self.normalize_events)

    @cached_property
    def append_events(self):
        return explode_event_items(self.enlarged_table[len(self.events) :])

    @cached_property
    def export_database(self):
        return explode_event_items(deduplicate_events(self.normalize_events))

    @cached_property
    def write_event_log(self):
        return [
            row
            | {"log_date": micros_to_date(row["ts"])}
            | {
                f"has_{name}": bool(as_object(parse_json(row[name])))
                for name in ("data", "error")
            }
            for row in self.timed_envelopes
        ]

    @cached_property
    def archived(self):
        return deduplicate_events(
            as_events(row for row in self.read_event_log if row["status"] == "ok")
        )

    @cached_property
    def load_archive(self):
        return explode_event_items(
            row | {"added": "line_id" in row}
            for row in deduplicate_events(self.events + self.archived)
        )

    @cached_property
    def load_archive_clean(self):
        loaded_line_ids = set(column_values(self.archived, "line_id"))
        report = []
        for key, lines in group_by(self.read_event_log, "feed_id", "file_name"):
            status_counts = Counter(column_values(lines, "status"))
            accepted = as_events(line for line in lines if line["status"] == "ok")
            n_added = len(loaded_line_ids.intersection(column_values(lines, "line_id")))
            counts = {
                "n_lines": len(lines),
                "n_skipped": status_counts["blank"] + status_counts["no_timestamp"],
                "n_malformed": status_counts["malformed"],
                "n_read": status_counts["ok"],
                "n_rejected": status_counts["ok"] - len(accepted),
                "n_duplicate": len(accepted) - n_added,
                "n_added": n_added,
            }
            report.append(key | counts)
        return report

    @cached_property
    def stream_events(self):
        valid_responses = [
            row for row in self.wrap_responses if row["status"] != "malformed"
        ]
        return [
            row | {"source": "push", "source_id": row["frame_id"]}
            for row in self.pushed
        ] + [
            row | {"source": "poll", "source_id": row["response_id"]}
            for row in valid_responses
        ]

    def watched(self, stored_rows):
        """Return the expected item rows after the streaming job runs.

        If both streams contain a key, the first event from either is accepted, provided its items match the stored
        items exactly.
        """
        stored_items = {
            get_event_key(key): {
                row["item_key"]: row["item_value"] for row in group_rows
            }
            for key, group_rows in group_by(stored_rows, *KEY)
        }
        candidates = [
            rows[0]
            for _, rows in group_by(as_events(self.stream_events), "source", *KEY)
        ]
        matched = [
            row
            for row in candidates
            if stored_items.get(get_event_key(row))
            == (stringify_values(row["items"]) or {None: None})
        ]
        return explode_event_items(deduplicate_events(matched + candidates))

    watch_feeds = property(lambda self: self.watched([]))

    @cached_property
    def watch_to_daily_logs(self):
        lines = [
            row | {"log_date": micros_to_date(row["ts"])} for row in self.stream_events
        ]
        return [
            key
            | {
                "n_lines": len(rows),
                "first_ts": min(column_values(rows, "ts")),
                "last_ts": max(column_values(rows, "ts")),
            }
            | {
                f"n_with_{name}": sum(row[name] not in (None, "{}") for row in rows)
                for name in ("data", "error")
            }
            for key, rows in group_by(
                lines, "feed_id", "log_date", "appliance_id", "event"
            )
        ]

    @cached_property
    def stream_export(self):
        rows_by_sink = {
            "log": self.timed_envelopes,
            "table": deduplicate_events(self.normalize_events),
        }
        written_rows = [
            row
            | {
                "sink": sink,
                "event_date": micros_to_date(row["ts"]),
                "appliance_id": row["appliance_id"] or "",
            }
            for sink, rows in rows_by_sink.items()
            for row in rows
        ]
        return [
            key | {"n_rows": len(rows), "last_ts": max(column_values(rows, "ts"))}
            for key, rows in group_by(
                written_rows, "sink", "event_date", "appliance_id", "event"
            )
        ]

    @cached_property
    def reconcile_archive(self):
        archive, table = (
            {get_event_key(row): stringify_values(row["items"]) for row in rows}
            for rows in (self.archived, self.events)
        )
        comparisons = []
        for key in archive.keys() | table.keys():
            status = "n_equal" if archive.get(key) == table.get(key) else "n_different"
            status = (
                "n_archive_only"
                if key not in table
                else "n_table_only" if key not in archive else status
            )
            comparisons.append(
                {
                    "appliance_id": key[0],
                    "event_date": micros_to_date(key[2]),
                    "verdict": status,
                }
            )
        zero_counts = dict.fromkeys(
            ("n_equal", "n_different", "n_archive_only", "n_table_only"), 0
        )
        return [
            key | zero_counts | Counter(column_values(rows, "verdict"))
            for key, rows in group_by(comparisons, "appliance_id", "event_date")
        ]

    @cached_property
    def duplicate_conflicts(self):
        return [
            key
            | {
                "n_envelopes": len(rows),
                "kept_seq": rows[0]["seq"],
                "last_seq": rows[-1]["seq"],
            }
            | {
                "n_conflicting": sum(
                    stringify_values(row["items"]) != stringify_values(rows[0]["items"])
                    for row in rows
                )
            }
            for key, rows in group_by(self.normalize_events, *KEY)
            if len(rows) > 1
        ]

    @cached_property
    def valid_listings(self):
        valid = []
        for row in self.listings:
            body = parse_json(row["body"])
            entries = field(body, "data", "homeappliances")
            if not isinstance(entries, list) or "error" in body:
                continue
            if all(
                isinstance(field(entry, name), str)
                for entry in entries
                for name in ("haId", "type")
            ):
                types = {entry["haId"]: entry["type"] for entry in reversed(entries)}
                valid.append(
                    row
                    | {
                        "types": types,
                        "size": len(entries),
                        "listed_at": seconds_to_micros(row["received_at"]),
                    }
                )
        return valid

    @cached_property
    def current_listings(self):
        return order_by(
            (rows[-1] for _, rows in group_by(self.valid_listings, "feed_id")),
            "received_at",
            "listing_id",
        )

    @cached_property
    def registry(self):
        return {
            appliance_id: {
                "appliance_id": appliance_id,
                "appliance_type": appliance_type,
            }
            | select_columns(listing, "feed_id", "listed_at")
            for listing in self.current_listings
            for appliance_id, appliance_type in listing["types"].items()
        }

    def listed_type(self, appliance_id):
        return self.registry.get(appliance_id, {}).get("appliance_type")

    @cached_property
    def appliance_registry(self):
        return list(self.registry.values())

    @cached_property
    def registry_changes(self):
        changes, types_by_feed = [], {}
        for listing in self.valid_listings:
            prev_types, types_by_feed[listing["feed_id"]] = (
                types_by_feed.get(listing["feed_id"], {}),
                listing["types"],
            )
            for appliance_id in prev_types.keys() | listing["types"].keys():
                old = prev_types.get(appliance_id)
                new = listing["types"].get(appliance_id)
                change_type = (
                    "added" if old is None else "removed" if new is None else "retyped"
                )
                if old != new:
                    change = {
                        "appliance_id": appliance_id,
                        "change_type": change_type,
                        "old_type": old,
                        "new_type": new,
                    }
                    changes.append(
                        listing | change | {"changed_at": listing["listed_at"]}
                    )
        return changes

    @cached_property
    def program_catalog(self):
        support_by_error = {
            v.UNSUPPORTED_OPERATION: "unsupported",
            v.OFFLINE: "unknown",
            v.WRONG_OPERATION_STATE: "unknown",
        }
        catalog = []
        for key, responses in group_by(self.answers, "appliance_id"):
            for response in responses:
                body, support, programs = (
                    as_object(parse_json(response["body"])) or {},
                    "error",
                    set(),
                )
                entries = field(body, "data", "programs")
                if "error" in body:
                    support = support_by_error.get(
                        text(field(body, "error", "key")), "error"
                    )
                elif isinstance(entries, list) and all(
                    isinstance(field(entry, "key"), str) for entry in entries
                ):
                    support, programs = "supported" if entries else "unsupported", set(
                        column_values(entries, "key")
                    )
                if support.endswith("supported"):
                    break
            base_row = key | {
                "support": support,
                "answered_at": seconds_to_micros(response["received_at"]),
            }
            catalog += [
                base_row | {"program": program} for program in programs or [None]
            ]
        return catalog

"""A small capture in which every kind of dirt and every boundary is common. All of it is made up for the tests."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthlog import schemas
from hearthlog import vocabulary as v

START_EPOCH_SECONDS = 1_741_996_800

TABLE_SCHEMAS = {
    "appliance_events": schemas.EVENTS_SCHEMA,
    "event_envelopes": schemas.ENVELOPES_SCHEMA,
    "archive_lines": schemas.ARCHIVE_LINES_SCHEMA,
    "wire_frames": schemas.FRAMES_SCHEMA,
    "poll_responses": schemas.RESPONSES_SCHEMA,
    "appliance_listings": schemas.APPLIANCE_LISTINGS_SCHEMA,
    "program_listings": schemas.PROGRAM_LISTINGS_SCHEMA,
    "collector_log": schemas.COLLECTOR_LOG_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

APPLIANCES = [
    "washer",
    "Washer",
    "dryer-1",
    "dryer-2",
    "007",
    "7",
    "öfen 🔥",
    "it's",
    "fridge",
    "hob",
    "hood",
    "",
]
PROGRAMS = [
    "Laundry.Washer.Program.Wool",
    "Laundry.Washer.Program.Mix.Eco",
    "Laundry.Dryer.Program.Wool",
    "Dotless",
    "crème.",
]
ALERTS = [
    v.PROGRAM_FINISHED,
    "Laundry.Washer.Event.Blocked",
    "Laundry.Dryer.Event.Blocked",
    "Oven.Event.Hot",
    "Oven.event.Hot",
]
STATES = [
    *v.ACTIVE_STATES,
    v.RUN,
    v.RUN,
    v.FINISHED,
    v.FINISHED,
    v.ERROR,
    "State.Ready",
    "Other.Run",
    v.RUN.lower(),
    None,
    3,
]
EVENT_KINDS = [
    *v.APPLIANCE_KINDS,
    *[v.NOTIFY, v.STATUS, v.EVENT] * 4,
    v.KEEP_ALIVE,
    "notify",
    "MYSTERY",
]
TIME_STEPS_SECONDS = [
    0,
    0,
    0.000001,
    1,
    2.5,
    10,
    30,
    60,
    120,
    299.999999,
    300,
    900,
    1800,
    3600,
    5400,
    5400.000001,
    20000,
]
ERROR_KEYS = [
    "429",
    "429",
    "429",
    "503",
    "éöü",
    v.OFFLINE,
    v.NO_PROGRAM_ACTIVE,
    v.NO_PROGRAM_SELECTED,
    v.WRONG_OPERATION_STATE,
]
EDGE_CASE_SSE_LINES = [
    ": ping",
    "data:",
    "data:7",
    "data:{",
    "event:",
    "Event:X",
    " id:x",
    "x\rid:y",
    "id:a\u2028",
]

# Numeric literals that are inserted into the JSON verbatim.
NUMERIC_LITERALS = [
    "0.0",
    "-0.0",
    "0e0",
    "1.50",
    "15e-1",
    "1E3",
    "1e-7",
    "-2.5e21",
    "12345678901234567890123",
]
JSON_VALUES = [
    True,
    False,
    "false",
    0,
    "0",
    1.5,
    -3,
    None,
    "null",
    "",
    "é",
    "é",
    'a"}\\\n😀',
    [],
    [1, None],
    {"b": 1, "a": {}},
]
JSON_VALUES += [f"<{literal}>" for literal in NUMERIC_LITERALS]


def write_capture(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a capture as Parquet files. Timestamps are epoch microseconds; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        fields = [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(","))
        ]
        columns = list(zip(*tables.get(name, []))) or [[] for _ in fields]
        pq.write_table(
            pa.table(list(map(list, columns)), schema=pa.schema(fields)),
            folder / f"{name}.parquet",
        )
    return str(folder)


class EdgeCaseFleetGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        events = self.events()
        event_keys = [
            (appliance, kind, micros / 1e6)
            for appliance, kind, micros, _ in self.sample(events, 150)
        ]
        responses = self.responses()
        tables = {
            "appliance_events": events,
            "event_envelopes": self.envelopes(event_keys),
            "archive_lines": self.archive_lines(event_keys),
            "wire_frames": self.frames(responses),
            "poll_responses": responses,
            "appliance_listings": self.appliance_listings(),
            "program_listings": self.program_listings(),
            "collector_log": self.collector_log(),
        }
        return {name: self.sample(rows, len(rows)) for name, rows in tables.items()}

    def chance(self, probability):
        return self.random() < probability

    def times(self, count, steps=TIME_STEPS_SECONDS):
        now = START_EPOCH_SECONDS + self.choice([0, 3599, 80000])
        return [now := round(now + self.choice(steps), 6) for _ in range(count)]

    def dumps(self, value):
        text = json.dumps(
            value,
            ensure_ascii=self.chance(0.5),
            separators=self.choice([(",", ":"), (", ", ": ")]),
        )
        for literal in NUMERIC_LITERALS:
            text = text.replace(f'"<{literal}>"', literal)
        return (
            text.replace(".O", "\\u002eO").replace(".R", "\\u002ER")
            if self.chance(0.05)
            else text
        )

    def damaged(self, text, probability=0.06):
        if not self.chance(probability):
            return text
        mutations = [
            text + text,
            text + " x",
            text + "]",
            text + ",1",
            f" {text}\r",
            text.replace('"', "'"),
        ]
        return self.choice(
            [
                *mutations,
                text[:-1],
                text[1:],
                "",
                " \t\r",
                "null",
                "[]",
                "7",
                "{}",
                "<html>",
                '{"a":NaN}',
            ]
        )

    def items(self, kind):
        specs = {
            v.OPERATION_STATE: (0.45, STATES),
            v.ACTIVE_PROGRAM: (
                0.3,
                [*PROGRAMS, PROGRAMS[0], PROGRAMS[0], None, 12, "<1E3>"],
            ),
            v.SELECTED_PROGRAM: (0.04, [*PROGRAMS, None, 1.5]),
            v.REMAINING_TIME: (
                0.35,
                [0, 0, "0", "<0.0>", "<0e0>", "0.0", None, 60, 900, 4000.5, -1, "600"],
            ),
            v.LOCAL_CONTROL: (0.3, [False, False, True, "false", 0, None]),
            "Unit.Option.Spin": (0.3, JSON_VALUES),
            "Unit.Setting.Label": (0.1, JSON_VALUES),
            "Unit.Status.Heat": (0.2, [20, 20, 21.5, 180, "20"]),
            "": (0.02, JSON_VALUES),
            "Unit.Status.Trace": (0.002, ["x" * 40_000]),
        }
        specs |= {
            key: (
                0.3 if kind == v.EVENT else 0.02,
                [v.PRESENT] * 3 + ["State.Off", None, 1],
            )
            for key in ALERTS
        }
        return {
            key: self.choice(values)
            for key, (probability, values) in specs.items()
            if self.chance(probability)
        }

    def events(self):
        event_keys = [
            (APPLIANCES[0], self.choice(EVENT_KINDS), ts)
            for ts in self.times(500, [0, 1, 5, 20, 45, 100])
        ]
        event_keys += [
            (APPLIANCES[2], v.NOTIFY, ts) for ts in self.times(500, [30, 75, 140, 299])
        ]
        for appliance in APPLIANCES[:-2] + [""]:
            event_keys += [
                (appliance, self.choice(EVENT_KINDS), ts) for ts in self.times(140)
            ]
        for i in range(120):
            event_keys += [
                (f"brief-{i}", self.choice(EVENT_KINDS), ts)
                for ts in self.times(self.randint(1, 7))
            ]
        for day in range(1, 8):
            for _ in range(4):
                outage_start = (
                    START_EPOCH_SECONDS + day * 86400 + self.choice([-2, 40000])
                )
                event_keys += [
                    (
                        appliance,
                        v.DISCONNECTED,
                        outage_start + self.choice([0, 1, 3, 3.5, 6]),
                    )
                    for appliance in self.sample(APPLIANCES, 3)
                ]
        unique_keys = dict.fromkeys(
            (appliance, kind, round(ts * 1e6)) for appliance, kind, ts in event_keys
        )
        return [
            (*key, self.damaged(self.dumps(self.items(key[1])))) for key in unique_keys
        ]

    def entries(self, kind, ts):
        entries = [
            {"key": key, "value": value} for key, value in self.items(kind).items()
        ]
        for entry in entries:
            entry["timestamp"] = self.choice(
                [int(ts), int(ts) + 3600, ts - 0.25, str(ts), None]
            )
        if entries and self.chance(0.15):
            entries.append({"key": entries[0]["key"], "value": "again"})
        if self.chance(0.06):
            entries.append(
                self.choice(
                    [
                        {"key": "k"},
                        {"value": 1},
                        {"key": 1, "value": 1},
                        {"Key": "k", "value": 1},
                        None,
                        5,
                    ]
                )
            )
        return self.choice([None, {}, "[]"]) if self.chance(0.04) else entries

    def payload(self, kind, ts):
        if self.chance(0.08):
            return self.choice(
                [
                    None,
                    {},
                    [],
                    "text",
                    {"key": None, "value": 1},
                    {"key": "Link"},
                    {"options": []},
                ]
            )
        if kind in (v.CONNECTED, v.DISCONNECTED):
            return {"key": "Unit.Link", "value": self.choice(JSON_VALUES)}
        if kind.endswith("PROGRAM-REQUEST"):
            return {
                "key": self.choice([*PROGRAMS, None]),
                "options": self.entries(kind, ts),
            }
        field_name = {v.STATUS_REQUEST: "status", v.SETTINGS_REQUEST: "settings"}.get(
            kind, "items"
        )
        return {field_name: self.entries(kind, ts)}

    def failure(self):
        if self.chance(0.25):
            return self.choice(
                [{}, {"description": "?"}, {"key": 429}, {"key": None}, "429", None]
            )
        return {"key": self.choice(ERROR_KEYS)}

    def traffic(self, count, existing_keys=(), steps=TIME_STEPS_SECONDS):
        """Return roughly time-ordered (appliance, kind, ts) keys, including duplicates and late arrivals."""
        event_keys = [*existing_keys]
        for appliance in [*APPLIANCES[:4], APPLIANCES[6], "", None]:
            event_keys += [
                (appliance, self.choice(EVENT_KINDS), ts)
                for ts in self.times(count, steps)
            ]
        event_keys += [
            (APPLIANCES[1], v.NOTIFY, START_EPOCH_SECONDS + i / 128) for i in (1, 3, 5)
        ]
        event_keys += self.sample(event_keys, len(event_keys) // 6)
        return sorted(
            event_keys,
            key=lambda key: key[2]
            + (self.choice([500, 1e5]) if self.chance(0.15) else 0),
        )

    def envelopes(self, existing_keys):
        rows = []
        for i, (appliance, kind, ts) in enumerate(self.traffic(70, existing_keys)):
            data = (
                None
                if self.chance(0.05)
                else self.damaged(self.dumps(self.payload(kind, ts)))
            )
            error = self.dumps(self.failure()) if self.chance(0.2) else None
            data = data and data.replace("{", "{\r\n", self.chance(0.1))
            rows.append(
                (
                    3 * i,
                    self.randint(1, 2),
                    appliance,
                    kind,
                    None if self.chance(0.04) else ts,
                    data,
                    error,
                )
            )
            if self.chance(0.1):
                rows.append((3 * i + 1, *rows[-1][1:]))
        return rows

    def archive_lines(self, existing_keys):
        lines = []
        for appliance, kind, ts in self.traffic(70, existing_keys):
            record = {
                "appliance_id": appliance,
                "event": kind,
                "timestamp": ts,
                "data": self.payload(kind, ts),
            }
            record |= {"error": self.failure()} if self.chance(0.2) else {"Event": 1}
            if self.chance(0.08):
                record[self.choice(["appliance_id", "event", "timestamp"])] = (
                    self.choice([None, -1, 2e11, True, str(ts)])
                )
            if self.chance(0.05):
                del record[self.choice(list(record))]
            feed = self.choice([2, 10])
            name = self.choice(["a", "b+%", "ç"])
            lines.append(
                (feed, f"log {name}.jsonl", self.damaged(self.dumps(record), 0.1))
            )
        # Interleave the log files in chunks, starting each chunk with a line that has a byte-order mark.
        chunks = [
            sorted(lines[start : start + 100], key=lambda line: line[1])
            for start in range(0, len(lines), 100)
        ]
        lines_with_bom = [
            line
            for chunk in chunks
            for line in [(7, "", f"\ufeff{chunk[0][2]}"), *chunk]
        ]
        return [(7 * i - 50, *line) for i, line in enumerate(lines_with_bom)]

    def frames(self, responses):
        request_keys = [
            (appliance, f"{request}-REQUEST", ts)
            for _, _, appliance, request, ts, _ in responses[:12]
        ]
        rows = []
        for i, (appliance, kind, ts) in enumerate(
            self.traffic(70, steps=TIME_STEPS_SECONDS[:12])
            + request_keys
            + request_keys
        ):
            data = (
                ""
                if kind == v.KEEP_ALIVE
                else self.damaged(self.dumps(self.payload(kind, ts)))
            )
            lines = [f"event:{kind}", f"data:{data}"] + (
                [] if appliance is None else [f"id: {appliance}\t"]
            )
            if self.chance(0.2):
                lines.append(self.choice(EDGE_CASE_SSE_LINES))
            if self.chance(0.1):
                lines = self.sample(lines, self.randint(0, len(lines)))
            newline = self.choice(["\n", "\r\n"])
            frame = "".join(line + newline for line in lines) + (
                newline if lines else ""
            )
            rows.append((i, 9 if i < 5 else self.randint(1, 3), ts, frame))
        return rows

    def responses(self):
        rows = []
        for i, (appliance, _, ts) in enumerate(
            self.traffic(70, steps=TIME_STEPS_SECONDS[:12])
        ):
            request = self.choice(
                [
                    "STATUS",
                    "STATUS",
                    "SETTINGS",
                    "ACTIVE-PROGRAM",
                    "SELECTED-PROGRAM",
                    "status",
                ]
            )
            body = (
                {"data": self.payload(f"{request}-REQUEST", ts)}
                if self.chance(0.6)
                else {}
            )
            body |= (
                {"error": self.failure()} if self.chance(0.1 if body else 0.9) else {}
            )
            raw_body = None if self.chance(0.03) else self.damaged(self.dumps(body))
            rows.append((i, self.randint(1, 2), appliance or "", request, ts, raw_body))
        return rows + self.sample(rows, 40)

    def answer(self, field_name, entries):
        if self.chance(0.1):
            entries.append(
                self.choice([None, {"haId": "x"}, {"haId": 7, "type": "Hob", "key": 7}])
            )
        body = {"data": {field_name: entries}}
        if self.chance(0.25):
            body["error"] = self.choice(
                [self.failure(), {"key": v.UNSUPPORTED_OPERATION}]
            )
        return None if self.chance(0.03) else self.damaged(self.dumps(body))

    def appliance_listings(self):
        rows = []
        for i in range(40):
            names = self.choices(
                [*APPLIANCES, "brief-1", "brief-2"], k=self.randint(0, 6)
            )
            entries = [
                {"haId": name, "type": self.choice(["Washer", "Dryer", "Oven"])}
                for name in names
            ]
            feed = self.randint(2, 6)
            ts = START_EPOCH_SECONDS + self.choice([-9e4, -9e4, 0.5, 400])
            rows.append((i, feed, ts, self.answer("homeappliances", entries)))
        laundry_entries = [
            {"haId": name, "type": kind}
            for name, kind in zip(APPLIANCES, ["Washer", "Washer", "Dryer", "Dryer"])
        ]
        return [
            *rows,
            (
                40,
                1,
                START_EPOCH_SECONDS + 500.0,
                self.dumps({"data": {"homeappliances": laundry_entries}}),
            ),
            (41, 8, START_EPOCH_SECONDS, None),
        ]

    def program_listings(self):
        rows = [
            (
                0,
                1,
                APPLIANCES[0],
                START_EPOCH_SECONDS - 1.0,
                self.dumps({"data": {"programs": [{"key": PROGRAMS[0]}]}}),
            )
        ]
        for i in range(1, 40):
            entries = [
                {"key": program}
                for program in self.choices(PROGRAMS, k=self.randint(0, 4))
            ]
            appliance = self.choice([*APPLIANCES, *"abcdefg"])
            ts = START_EPOCH_SECONDS + self.randint(0, 3)
            rows.append((i, 1, appliance, ts, self.answer("programs", entries)))
        return rows + self.sample(rows, 5)

    def collector_log(self):
        actions = ["opened"] * 8 + [
            "ended",
            "closed",
            "timeout",
            "stopped",
            "started",
            "token_refreshed",
            "OPENED",
            "",
        ]
        feed_times = [
            (feed, ts)
            for feed in (1, 2, 3, 4, 9)
            for ts in self.times(20 * feed, [0, 0, 0.5, 900, 20000])
        ]
        feed_times += [
            (1, START_EPOCH_SECONDS - 86_400),
            (5, START_EPOCH_SECONDS + 30 * 86_400),
        ]
        rows = [
            (i, feed, round(ts * 1e6), self.choice(actions), None)
            for i, (feed, ts) in enumerate(feed_times)
        ]
        return rows + self.sample(rows, 40)

"""Tests for scalar JSON and time expressions."""

import random

from hearthlog.functions import json
from hearthlog.functions.time import epoch_seconds_to_timestamp, utc_date
from hearthlog.operators.items import flatten_items
from hearthlog.operators.payloads import flatten_payloads, normalize_events
from tests.brute_force import basics
from tests.builders import make_envelope, envelopes, collect_rows, table

# Synthetic inputs covering both deliberately malformed and valid JSON.
JSON_EDGE_CASES = [
    "",
    " ",
    "{",
    '{"a":1}{"a":2}',
    '{"a":1} x',
    '{"a":1}]',
    '{"a":1},1',
    '{"a":1}}',
    "{'a':1}",
    "NaN",
    "01",
    "1 2",
]
JSON_EDGE_CASES += [
    '{"a":1,"a":2}',
    ' {"b":"}","a":{"d":1.50,"c":[]}}\r',
    '"é\\n"',
    "null",
    "false",
    "[]",
    "{}",
    '{"é":"😀"}',
]
JSON_EDGE_CASES += [
    "0.0",
    "-0.0",
    "-0e0",
    "100",
    "1E3",
    "15e-1",
    "1e-7",
    "2.5e21",
    "0.000000010",
    "12345678901234567890123",
]
JSON_EDGE_CASES += [
    "1e400",
    "-1.50E-400",
    "7" * 42,
    "0." + "3" * 50 + "0",
    "[1e2,1e-7, 100 ,-12.5e+1]",
    "1234567890123456789e-2",
]
JSON_EDGE_CASES += [
    '{"a":"1e2,","b\\"":[{"c":1e2}],"d":"\\\\","e":2E0}',
    '"1e2"',
    "{1e2:1}",
    "[01e2]",
    "[1.e2]",
    "1e",
    "1e2e3",
]


def test_json_parsing_validates_entire_input_and_renders_plain_text(spark):
    parsed_df = table(
        spark,
        "source string",
        [{"source": source} for source in [*JSON_EDGE_CASES, None]],
    ).selectExpr(
        "source",
        f"{json.parse('source')} AS value",
        f"size({json.parse_flat_object('source')}) AS n_fields",
    )
    text_df = parsed_df.selectExpr(
        "source",
        "n_fields",
        f"{json.text('value')} text",
        f"{json.type_name('value')} type",
    )
    for row in collect_rows(text_df):
        value = basics.parse_json(row["source"])
        expected = (
            (None, None)
            if value is basics.INVALID
            else (basics.text(value), basics.json_type_name(value))
        )
        assert (row["text"], row["type"]) == expected, row
        assert row["n_fields"] == (len(value) if isinstance(value, dict) else None), row


def test_timestamp_conversion_rounds_exact_double_half_to_even(spark):
    rng = random.Random(0)
    seconds = [1.7e9 + rng.random() * 1e6 for _ in range(3000)]
    seconds += [1.7e9 + i / 128 for i in range(128)]
    seconds += [
        sign * (base + (micros + 0.5) / 1e6)
        for sign in (1, -1)
        for base in (0, 1, 70)
        for micros in range(200)
    ]
    df = table(
        spark,
        "seconds double",
        [{"seconds": value} for value in [*seconds, 0.0, 0.9999996, 1e11]],
    )
    for row in collect_rows(
        df.withColumn("ts", epoch_seconds_to_timestamp("seconds")).withColumn(
            "day", utc_date("ts")
        )
    ):
        assert row["ts"] == basics.seconds_to_micros(row["seconds"])
        assert row["day"] == basics.micros_to_date(row["ts"])


def test_flattening_and_normalization_preserve_large_number_precision(spark):
    data = '{"items":[{"key":"a","value":1e400},{"key":"b","value":[1e2,%s]}]}' % (
        "7" * 42
    )
    envelopes_df = envelopes(
        spark, make_envelope(1, "hob", 0, "NOTIFY", None) | {"data": data}
    )
    for df in (
        flatten_payloads(envelopes_df),
        flatten_items(normalize_events(envelopes_df)),
    ):
        assert dict(df.select("item_key", "item_value").collect()) == {
            "a": str(10**400),
            "b": f"[100,{'7' * 42}]",
        }

"""Flatten the various raw payload formats into items, and normalize envelopes to the event table schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions import json
from hearthlog.functions.text import to_sql_literals
from hearthlog.functions.time import epoch_seconds_to_timestamp
from hearthlog.plans.evaluation import evaluate_once
from hearthlog.schemas import EVENT_KEY, EVENT_KEY_BY_TIME

# The key under which the response to a program poll is stored.
_PROGRAM_KEY = f"""
    CASE event
        WHEN '{v.ACTIVE_PROGRAM_REQUEST}' THEN '{v.ACTIVE_PROGRAM}'
        WHEN '{v.SELECTED_PROGRAM_REQUEST}' THEN '{v.SELECTED_PROGRAM}'
    END"""

# Determines where to read an envelope's entries. Options, status, settings and items are list fields in the payload.
# A three-character error key is an HTTP status code, which carries no information about the appliance.
_SHAPE = f"""
    CASE
        WHEN event = '{v.KEEP_ALIVE}' OR length(failure_key) = 3 THEN 'nothing'
        WHEN size(failure) > 0 AND failure_key IS NULL THEN 'unreadable'
        WHEN event = '{v.ACTIVE_PROGRAM_REQUEST}'
            THEN IF(failure_key IN ({to_sql_literals(v.NO_PROGRAM_ACTIVE, v.OFFLINE)}), 'no program', 'options')
        WHEN event = '{v.SELECTED_PROGRAM_REQUEST}'
            THEN IF(failure_key IN ({to_sql_literals(v.NO_PROGRAM_SELECTED, v.OFFLINE)}), 'no program', 'options')
        WHEN failure IS NOT NULL THEN 'nothing'
        WHEN event = '{v.STATUS_REQUEST}' THEN 'status'
        WHEN event = '{v.SETTINGS_REQUEST}' THEN 'settings'
        WHEN event IN ({to_sql_literals(v.CONNECTED, v.DISCONNECTED)}) THEN IF(payload['key'] IS NULL, 'nothing', 'one entry')
        ELSE 'items'
    END"""


def _entry(key: str, value: str) -> str:
    return f"array(named_struct('key', CAST({key} AS variant), 'value', {value}))"


_PAYLOAD_RECORDS = json.extract_records("payload[shape]", "key", "value")

_ENTRIES = f"""
    CASE shape
        WHEN 'unreadable' THEN NULL
        WHEN 'nothing' THEN array()
        WHEN 'one entry' THEN {_entry("payload['key']", "payload['value']")}
        WHEN 'no program' THEN {_entry(_PROGRAM_KEY, "parse_json('null')")}
        WHEN 'options' THEN concat({_PAYLOAD_RECORDS}, {_entry(_PROGRAM_KEY, "payload['key']")})
        ELSE {_PAYLOAD_RECORDS}
    END"""

_REJECT_REASON = f"""
    CASE
        WHEN shape = 'unreadable' THEN 'the error has no string key'
        WHEN entries IS NULL THEN IF(payload IS NULL, 'there is no data', concat('data.', shape, ' is not a list'))
        WHEN shape = 'options' AND payload['key'] IS NULL THEN 'the data names no program'
        WHEN exists(entries, entry -> entry.value IS NULL OR NOT {json.is_string("entry.key")})
            THEN 'an entry lacks a string key or a value'
    END"""

_REVERSED_PAIRS = """
    IF(reject_reason IS NULL,
       reverse(transform(entries, entry -> named_struct('key', CAST(entry.key AS string), 'value', entry.value))),
       NULL)"""

_ITEMS = """
    map_from_entries(
        IF(size(array_distinct(pairs.key)) = size(pairs),
           pairs,
           filter(pairs, (pair, index) -> array_position(pairs.key, pair.key) = index + 1)))"""


def with_items(
    envelopes: DataFrame,
    strict: bool = False,
    fields_of: Callable[[str], str] = json.parse_object,
) -> DataFrame:
    """Add ``items``, a map from key to JSON value, or a ``reject_reason`` if the payload is invalid.

    For duplicate keys, the last entry is kept. With ``strict``, a rejected envelope fails the query instead.
    ``fields_of`` returns the SQL for the fields of ``data`` and ``error``, for callers that have already parsed them.
    """
    parsed = evaluate_once(
        envelopes, payload=fields_of("data"), failure=fields_of("error")
    )
    key = "failure['key']"
    with_failure_key = parsed.selectExpr(
        "*", f"IF({json.is_string(key)}, CAST({key} AS string), NULL) AS failure_key"
    )
    with_entries = with_failure_key.selectExpr("*", f"{_SHAPE} AS shape").selectExpr(
        "*", f"{_ENTRIES} AS entries"
    )
    validated = evaluate_once(with_entries, reject_reason=_REJECT_REASON)
    if strict:
        validated = validated.filter(
            "assert_true(reject_reason IS NULL, concat('Refused a ', event, ' envelope: ', reject_reason)) IS NULL"
        )
    with_pairs = validated.selectExpr("*", f"{_REVERSED_PAIRS} AS pairs")
    return with_pairs.selectExpr(
        *envelopes.columns, "reject_reason", f"{_ITEMS} AS items"
    )


def flatten_payloads(envelopes: DataFrame) -> DataFrame:
    """Explode each valid envelope into one row per item, or one row with null item columns if it has none.

    The item columns are ``item_key``, ``item_value`` (the value as text) and ``value_type``.
    """
    return (
        with_items(envelopes)
        .filter("reject_reason IS NULL")
        .selectExpr(*envelopes.columns, "explode_outer(items) AS (item_key, value)")
        .selectExpr(
            "*",
            f"{json.text('value')} AS item_value",
            f"{json.type_name('value')} AS value_type",
        )
        .drop("value")
    )


def rejected_events(envelopes: DataFrame, strict: bool = False) -> DataFrame:
    """Return the envelopes whose payload cannot be flattened, with all original columns and a ``reject_reason``."""
    return (
        with_items(envelopes, strict).filter("reject_reason IS NOT NULL").drop("items")
    )


def event_columns() -> dict[str, Column]:
    """Return the expressions that derive the event table columns from a valid row of ``with_items``."""
    return {
        "appliance_id": F.coalesce("appliance_id", F.lit(v.NO_APPLIANCE)),
        "event": F.col("event"),
        "ts": epoch_seconds_to_timestamp("received_at"),
        "data": F.expr(json.write("items")),
    }


def normalize_events(envelopes: DataFrame, strict: bool = False) -> DataFrame:
    """Convert valid envelopes that have a timestamp to event table rows, adding ``n_items``.

    Duplicates are retained, along with columns such as ``seq`` that distinguish them.
    """
    valid = with_items(envelopes, strict).filter("reject_reason IS NULL")
    normalized = valid.withColumns(
        event_columns() | {"n_items": F.size("items").cast("long")}
    )
    return normalized.filter("ts IS NOT NULL").drop(
        "received_at", "error", "items", "reject_reason"
    )


def deduplicate_events(events: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate by appliance, event type and timestamp, keeping the row with the smallest ``order_col`` value."""
    value_cols = [name for name in events.columns if name not in EVENT_KEY]
    deduplicated = events.groupBy(*EVENT_KEY_BY_TIME).agg(
        F.min_by(F.struct(*value_cols), order_col).alias("first")
    )
    return deduplicated.select(*EVENT_KEY, "first.*")

"""Helpers for extracting event items, which are stored as a flat JSON object in the ``data`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json
from hearthlog.functions.text import to_sql_literals
from hearthlog.vocabulary import NO_APPLIANCE

# SQL expression that parses an event's items into a key-value map. Null if ``data`` is not a JSON object.
ITEMS = json.parse_flat_object("data")


def item(key: str) -> str:
    """Return SQL that looks up ``key`` in the ``items`` column, yielding SQL null if the key is missing."""
    return f"items['{key}']"


def filter_appliance_events(events: DataFrame) -> DataFrame:
    """Filter out keep-alives and other events without an appliance ID."""
    return events.filter(F.col("appliance_id") != NO_APPLIANCE)


def explode_items(events: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode events into one row per item, keeping all event columns except ``data``.

    Adds ``item_key``, ``value`` (a VARIANT), ``item_value`` (the value as a string) and ``value_type``. With
    ``keep_empty``, an event without items produces one row in which all four are null.
    """
    passthrough_cols = [f"`{name}`" for name in events.columns if name != "data"]
    generator = "explode_outer" if keep_empty else "explode"
    return events.selectExpr(
        *passthrough_cols, f"{generator}({ITEMS}) AS (item_key, value)"
    ).selectExpr(
        "*",
        f"{json.text('value')} AS item_value",
        f"{json.type_name('value')} AS value_type",
    )


def explode_matching_items(events: DataFrame, *substrings: str) -> DataFrame:
    """Explode items whose keys contain any of ``substrings``, prefiltering to skip parsing events that cannot match."""
    candidates = events.filter(json.may_contain("data", *substrings))
    return explode_items(candidates).filter(
        " OR ".join(
            f"contains(item_key, {to_sql_literals(substring)})"
            for substring in substrings
        )
    )


def flatten_items(events: DataFrame) -> DataFrame:
    """Flatten events into one row per item key and string value. Events without items get one row with both null."""
    return explode_items(events, keep_empty=True).drop("value", "value_type")


def item_digest(column: str) -> Column:
    """Return a SHA-256 digest of a column's item keys and string values, ignoring JSON formatting and key order."""
    entries = f"map_entries({json.parse_flat_object(column)})"
    key_value_pairs = (
        f"transform({entries}, entry -> array(entry.key, {json.text('entry.value')}))"
    )
    return F.expr(
        f"unhex(sha2(coalesce(to_json(sort_array({key_value_pairs})), '[]'), 256))"
    )

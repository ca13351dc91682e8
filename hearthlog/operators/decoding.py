"""Decode log lines, server-sent event (SSE) frames and poll responses into envelopes.

The decoders are stateless, so they support both streaming and batch DataFrames. They never fail on bad input: every
row gets a ``status``. ``data`` and ``error`` are returned as JSON strings if they are JSON objects, and null otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions import json
from hearthlog.functions.time import epoch_seconds_to_timestamp
from hearthlog.plans.evaluation import evaluate_once
from hearthlog.vocabulary import REQUEST_SUFFIX

OK = "ok"
MALFORMED = "malformed"

PUSH = "push"
POLL = "poll"

# Upper bound for valid epoch seconds; larger values are most likely milliseconds.
_MAX_TIMESTAMP = 1e11


def _trim_whitespace(text: str) -> str:
    return f"trim(BOTH ' \\t\\r' FROM {text})"


def _object_to_json(value: str) -> str:
    return f"IF({json.is_object(value)}, {json.write(value)}, NULL)"


def _error_key(error: str) -> str:
    return json.text(f"try_variant_get({error}, '$.key')")


def _null_unless_status(status: str, **expressions: str) -> list[str]:
    return [
        f"IF(status = '{status}', {expression}, NULL) AS {name}"
        for name, expression in expressions.items()
    ]


def _derived_columns() -> dict[str, Column]:
    return {
        "ts": epoch_seconds_to_timestamp("received_at"),
        "has_data": F.isnotnull("data"),
        "has_error": F.isnotnull("error"),
    }


def missing_timestamp_error() -> Column:
    """Return an error message for rows whose ``received_at`` is null or invalid, and null otherwise."""
    return F.when(
        epoch_seconds_to_timestamp("received_at").isNull(), "there is no time"
    )


def decode_log_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into envelope columns and a ``line`` map of all its fields.

    ``status`` is blank, malformed, no_timestamp or ok, and only ok lines have an envelope. A well-formed line is a
    single JSON object with a string ``event``. If present, ``appliance_id`` must be a string and ``timestamp`` must be
    valid epoch seconds. Unknown fields are ignored.
    """
    appliance = "line['appliance_id']"
    event = "line['event']"
    timestamp = "line['timestamp']"
    status = f"""
        CASE
            WHEN {json.is_string(event)} AND ({json.is_null_or_missing(appliance)} OR {json.is_string(appliance)}) THEN
                CASE
                    WHEN {json.is_null_or_missing(timestamp)} THEN 'no_timestamp'
                    WHEN seconds >= 0 AND seconds <= {_MAX_TIMESTAMP} THEN '{OK}'
                    ELSE '{MALFORMED}'
                END
            WHEN {_trim_whitespace("line_text")} = '' THEN 'blank'
            ELSE '{MALFORMED}'
        END"""
    parsed = evaluate_once(lines, line=json.parse_object("line_text"))
    with_status = evaluate_once(
        parsed.selectExpr("*", f"{json.number(timestamp)} AS seconds"), status=status
    )
    return with_status.selectExpr(
        *lines.columns,
        "line",
        "status",
        *_null_unless_status(
            OK,
            appliance_id=f"CAST({appliance} AS string)",
            event=f"CAST({event} AS string)",
            received_at="seconds",
            data=_object_to_json("line['data']"),
            error=_object_to_json("line['error']"),
            error_key=_error_key("line['error']"),
            has_data=json.is_object("line['data']"),
            has_error=json.is_object("line['error']"),
        ),
    ).withColumn("ts", epoch_seconds_to_timestamp("received_at"))


def parse_stream_frames(frames: DataFrame) -> DataFrame:
    """Parse each SSE ``frame`` into envelope columns.

    Only lines starting with ``event:``, ``id:`` or ``data:`` are read, and a repeated field keeps its last value.
    ``status`` is empty, malformed (missing event or invalid JSON data) or ok, and only ok frames have an envelope.
    """

    def extract_field_values(field: str) -> str:
        # A regex with a literal prefix matches much faster than one that starts with an anchor.
        matches = rf"regexp_extract_all(concat('\n', frame), '\n{field}:(?d)(.*)')"
        return f"transform({matches}, value -> {_trim_whitespace('value')})"

    data_values = f"filter({extract_field_values('data')}, value -> value != '')"
    parsed = evaluate_once(
        frames,
        kind=f"try_element_at({extract_field_values('event')}, -1)",
        sender=f"try_element_at({extract_field_values('id')}, -1)",
        payloads=f"transform({data_values}, value -> named_struct('text', value, 'parsed', {json.parse('value')}))",
    )
    with_status = parsed.selectExpr(
        "*",
        "try_element_at(payloads, -1) AS payload",
        f"""CASE
            WHEN frame = '' THEN 'empty'
            WHEN kind IS NULL OR exists(payloads, payload -> payload.parsed IS NULL) THEN '{MALFORMED}'
            ELSE '{OK}'
        END AS status""",
    )
    has_data = json.is_object("payload.parsed")
    envelope_cols = _null_unless_status(
        OK,
        event="kind",
        appliance_id="sender",
        has_data=has_data,
        data=f"IF({has_data}, payload.text, NULL)",
    )
    return with_status.selectExpr(*frames.columns, "status", *envelope_cols).withColumn(
        "ts", epoch_seconds_to_timestamp("received_at")
    )


def wrap_responses(responses: DataFrame) -> DataFrame:
    """Parse each response ``body`` into a ``<request>-REQUEST`` envelope.

    ``status`` is error if the body has an error field, else data if it has a data field, else malformed.
    """
    with_status = evaluate_once(responses, answer=json.parse_object("body")).selectExpr(
        "*",
        f"""CASE
            WHEN answer['error'] IS NOT NULL THEN 'error'
            WHEN answer['data'] IS NOT NULL THEN 'data'
            ELSE '{MALFORMED}'
        END AS status""",
    )
    return with_status.selectExpr(
        *responses.columns,
        "status",
        f"concat(request, '{REQUEST_SUFFIX}') AS event",
        *_null_unless_status("data", data=_object_to_json("answer['data']")),
        *_null_unless_status(
            "error",
            error=_object_to_json("answer['error']"),
            error_key=_error_key("answer['error']"),
        ),
    ).withColumns(_derived_columns())


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate responses, then apply ``wrap_responses``."""
    return wrap_responses(responses.distinct())


def decode_valid_frames(frames: DataFrame) -> DataFrame:
    """Return envelopes for the frames that have a valid timestamp and parse successfully."""
    timestamped = frames.filter(missing_timestamp_error().isNull())
    return (
        parse_stream_frames(timestamped)
        .filter(F.col("status") == OK)
        .withColumn("error", F.lit(None).cast("string"))
    )


def merge_feeds(
    frames: DataFrame, responses: DataFrame, appliance_id: str | None = None
) -> DataFrame:
    """Decode and union pushed frames and poll responses into envelopes identified by ``source`` and ``source_id``.

    Rows that fail to decode have ``problem`` set and keep their ``raw`` text. If ``appliance_id`` is given, valid
    envelopes are filtered to that appliance; failed rows are always kept.
    """
    common_cols = ("feed_id", "appliance_id", "event", "received_at", "data")
    pushed = parse_stream_frames(frames).selectExpr(
        f"'{PUSH}' AS source",
        "frame_id AS source_id",
        *common_cols,
        f"IF(status = '{OK}', NULL, concat(status, ' frame')) AS problem",
        "frame AS raw",
    )
    polled = wrap_responses(responses).selectExpr(
        f"'{POLL}' AS source",
        "response_id AS source_id",
        *common_cols,
        "error",
        "error_key",
        *_null_unless_status(MALFORMED, problem=f"'{MALFORMED} response'"),
        "body AS raw",
    )
    merged = (
        pushed.unionByName(polled, allowMissingColumns=True)
        .withColumns(
            _derived_columns()
            | {"problem": F.coalesce("problem", missing_timestamp_error())}
        )
        .withColumn("raw", F.when(F.isnotnull("problem"), F.col("raw")))
    )
    if appliance_id is None:
        return merged
    return merged.filter(
        (F.col("appliance_id") == appliance_id) | F.isnotnull("problem")
    )

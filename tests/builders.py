"""Builders for small, hand-written test inputs. Times are offsets in seconds from ``START_EPOCH_SECONDS``."""

import json
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlog import schemas
from tests.brute_force.basics import table_to_rows
from tests.odd_fleet import START_EPOCH_SECONDS


def at(seconds: float | None) -> int | None:
    """Convert an offset in seconds from ``START_EPOCH_SECONDS`` to epoch microseconds."""
    return (
        None
        if seconds is None
        else START_EPOCH_SECONDS * 10**6 + round(seconds * 10**6)
    )


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows with timestamps in epoch microseconds. Missing columns default to null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def make_event(
    appliance_id: str, seconds: float, event_type: str, items: dict | None = None
) -> dict:
    items = items or {}
    return {
        "appliance_id": appliance_id,
        "event": event_type,
        "ts": at(seconds),
        "data": json.dumps(items),
        "items": items,
    }


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.EVENTS_SCHEMA, rows)


def make_envelope(
    seq: int,
    appliance_id: str | None,
    seconds: float | None,
    event_type: str,
    items: dict | None,
) -> dict:
    """Build an envelope row containing pushed items. The payload is null if ``items`` is None."""
    entries = [{"key": key, "value": value} for key, value in (items or {}).items()]
    return {
        "seq": seq,
        "feed_id": 1,
        "appliance_id": appliance_id,
        "event": event_type,
        "received_at": None if seconds is None else START_EPOCH_SECONDS + seconds,
        "data": None if items is None else json.dumps({"items": entries}),
    }


def envelopes(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.ENVELOPES_SCHEMA, list(rows))


def collect_rows(df: DataFrame) -> list[dict]:
    return table_to_rows(df.toArrow())


def create_session(spark: SparkSession, settings: dict) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def run_concurrently(func: Callable, names) -> dict[str, Future]:
    """Run ``func`` for each name in a thread pool. Jobs on tiny data are latency-bound, so this is much faster."""
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(func, name) for name in names}


def check_concurrently(check: Callable, cases) -> None:
    """Run ``check`` on all cases concurrently and re-raise the first failure in input order."""
    for future in run_concurrently(check, cases).values():
        future.result()

"""Ingest envelopes, archives and listings. Every job here is safe to rerun after an interruption."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hearthlog.functions import json
from hearthlog.functions.time import epoch_seconds_to_timestamp
from hearthlog.operators.decoding import (
    MALFORMED,
    OK,
    decode_log_lines,
    missing_timestamp_error,
)
from hearthlog.operators.payloads import (
    event_columns,
    deduplicate_events,
    rejected_events,
    with_items,
)
from hearthlog.operators.registry import appliance_registry, decode_listings
from hearthlog.schemas import EVENT_KEY
from hearthlog.session import materialize
from hearthlog.sources.archive import read_archive_lines
from hearthlog.storage.database import DatabaseTable
from hearthlog.storage.event_table import EventTable
from hearthlog.storage.quarantine import Quarantine, as_record
from hearthlog.storage.store import Store

logger = logging.getLogger(__name__)

_FILE_KEY = ("feed_id", "file_name")


def _aliased_event_columns() -> list[Column]:
    return [column.alias(name) for name, column in event_columns().items()]


def _malformed_line_error() -> Column:
    return F.when(F.col("status") == MALFORMED, "the line is not an envelope")


def append_events(
    envelopes: DataFrame,
    table: EventTable | DatabaseTable,
    quarantine: Quarantine,
    label: str | None = None,
) -> None:
    """Append envelopes to a table, keeping the lowest ``seq`` for each new key. Existing rows are never updated.

    Envelopes are quarantined if the timestamp is missing or out of the table's range, or the payload cannot be
    flattened.
    """
    error = F.coalesce("reject_reason", missing_timestamp_error())
    if isinstance(table, DatabaseTable):
        error = F.coalesce(
            error, table.refusal(epoch_seconds_to_timestamp("received_at"))
        )
    classified = with_items(envelopes).withColumn("problem", error)
    # Within a merged micro-batch a cache of these rows is not used, so each consumer would parse them again.
    events = materialize(
        classified.select(
            *_aliased_event_columns(), "seq", "problem", as_record(*envelopes.columns)
        )
    )
    quarantine.add(events, label)
    table.append(events.filter("problem IS NULL"), "seq")


def export_database(
    envelopes: DataFrame, url: str, quarantine: Quarantine, table_name: str = "events"
) -> DatabaseTable:
    """Run ``append_events`` against a database table at the JDBC ``url``, creating the table if needed."""
    table = DatabaseTable(envelopes.sparkSession, url, table_name)
    append_events(envelopes, table, quarantine)
    return table


def quarantine_rejected(
    envelopes: DataFrame, quarantine: Quarantine, strict: bool = False
) -> DataFrame:
    """Quarantine and return the envelopes whose payload cannot be flattened. With ``strict``, fail on the first."""
    rejected = materialize(rejected_events(envelopes, strict))
    quarantine.add(
        rejected.withColumnRenamed("reject_reason", "problem").select(
            "problem", as_record(*envelopes.columns)
        )
    )
    return rejected


def read_event_log(lines: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Decode archive lines and quarantine the malformed ones with their raw text."""
    decoded = decode_log_lines(lines.select(*_FILE_KEY, "line_text")).withColumn(
        "problem", _malformed_line_error()
    )
    records = materialize(
        decoded.select("*", as_record(*_FILE_KEY, "line_text")).drop(
            "line_text", "line"
        )
    )
    quarantine.add(records)
    return records.drop("problem", "record")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return one row per line with its ``status``, its event if ``accepted``, and any error in ``problem``."""
    is_parsed = F.col("status") == OK
    error = _malformed_line_error().when(is_parsed, F.col("reject_reason"))
    return (
        with_items(
            decode_log_lines(lines),
            fields_of=lambda name: json.object_to_map(f"line['{name}']"),
        )
        .withColumn("problem", error)
        .select(
            *_aliased_event_columns(),
            "line_id",
            *_FILE_KEY,
            "status",
            (is_parsed & F.isnull("problem")).alias("accepted"),
            "problem",
            as_record(*_FILE_KEY, "line_text"),
        )
    )


def extract_archived_events(classified: DataFrame) -> DataFrame:
    """Return the event from the first accepted line for each event key, along with its source file."""
    return deduplicate_events(
        classified.filter("accepted").select(*EVENT_KEY, "data", *_FILE_KEY, "line_id"),
        "line_id",
    )


def summarize_line_statuses(classified: DataFrame) -> DataFrame:
    """Count each file's classified lines by load outcome, assuming an empty target table."""
    deduplicated = deduplicate_events(
        classified.filter("accepted").select(*EVENT_KEY, *_FILE_KEY, "line_id"),
        "line_id",
    )
    return (
        classified.select(*_FILE_KEY, "status", "accepted")
        .unionByName(
            deduplicated.select(*_FILE_KEY, F.lit(True).alias("added")),
            allowMissingColumns=True,
        )
        .groupBy(*_FILE_KEY)
        .agg(
            F.count("status").alias("n_lines"),
            F.count_if(~F.col("status").isin(OK, MALFORMED)).alias("n_skipped"),
            F.count_if(F.col("status") == MALFORMED).alias("n_malformed"),
            F.count_if(F.col("status") == OK).alias("n_read"),
            F.count_if((F.col("status") == OK) & ~F.col("accepted")).alias(
                "n_rejected"
            ),
            (F.count_if("accepted") - F.count("added")).alias("n_duplicate"),
            F.count("added").alias("n_added"),
        )
    )


@dataclass(frozen=True)
class LoadReport:
    """Summary of an archive load. ``lines`` holds the output of ``classify_lines`` for further inspection."""

    n_added: int
    n_read: int
    lines: DataFrame


def load_archive(archive_dir: str, store: Store, clean: bool = False) -> LoadReport:
    """Backfill the event table from the logs under ``archive_dir``, creating the table if needed.

    Only new events are inserted, keeping the first line for each key. With ``clean``, the archive overwrites the
    table. Malformed lines and rejected envelopes are quarantined. Sessions are not refreshed.
    """
    if not archive_dir:
        raise ValueError("The folder of the archive is required.")
    metrics = Observation()
    classified = classify_lines(read_archive_lines(store.spark, archive_dir))
    classified = materialize(
        classified.observe(metrics, F.count_if(F.col("status") == OK).alias("n_read"))
    )
    store.quarantine.add(classified)
    if clean:
        n_added = store.events.replace(extract_archived_events(classified))
        store.update_views()
    else:
        n_added = store.events.append(classified.filter("accepted"), "line_id")
    logger.info(
        "Read %d events, of which %d were new to %s.",
        metrics.get["n_read"],
        n_added,
        store.folder,
    )
    return LoadReport(n_added, metrics.get["n_read"], classified)


def compact_events(store: Store) -> None:
    """Compact the event table's files. Every streaming micro-batch adds one small file for each day it covers."""
    store.events.replace(store.events.read())
    store.update_views()


def load_registry(listings: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Build the appliance registry, and quarantine error responses and malformed listings."""
    quarantine.add(
        decode_listings(listings).select("problem", as_record(*listings.columns))
    )
    return appliance_registry(listings)

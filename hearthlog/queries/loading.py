"""Decoding queries and end-to-end batch jobs. Each job writes to a scratch store and returns the stored output."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.jobs import ingest, publish
from hearthlog.operators import decoding, payloads
from hearthlog.operators.items import flatten_items
from hearthlog.operators.sessions import SESSION_COLUMNS
from hearthlog.queries.workspace import copy_of_events, empty_store
from hearthlog.session import scratch_folder
from hearthlog.sources.archive import read_archive_lines, unpack_archive
from hearthlog.sources.capture import Capture
from hearthlog.storage import event_log
from hearthlog.storage.views import VIEW_NAMES

DATABASE_SETTING = "spark.hearthlog.database"

_PAYLOAD_COLUMNS = ("has_data", "has_error", "error_key", "data", "error")

_APPLIANCE_OVERVIEW_SQL = """
    SELECT
        appliance_id, n_events, n_active, coalesce(n_types, 0) AS n_types, coalesce(n_open, 0) AS n_open_alerts,
        last_session_id, coalesce(n_sessions, 0) AS n_sessions, coalesce(n_details, 0) AS n_details, last_run_end
    FROM (
        SELECT appliance_id, count(*) AS n_events, count_if(is_active) AS n_active FROM v_raw_events_active GROUP BY 1
    )
    LEFT JOIN (SELECT appliance_id, count(*) AS n_types FROM v_appliances GROUP BY 1) USING (appliance_id)
    LEFT JOIN (
        SELECT appliance_id, count_if(raised AND end_time IS NULL) AS n_open FROM v_events GROUP BY 1
    ) USING (appliance_id)
    LEFT JOIN (
        SELECT appliance_id, max(session_id) AS last_session_id FROM v_raw_events_session_id GROUP BY 1
    ) USING (appliance_id)
    LEFT JOIN (
        SELECT
            appliance_id, count(*) AS n_sessions, sum(size(json_object_keys(session_details))) AS n_details,
            max(end_time) AS last_run_end
        FROM v_sessions GROUP BY 1
    ) USING (appliance_id)"""


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's log files into envelopes, with a status for each line."""
    archive_dir = scratch_folder(spark)
    unpack_archive(Capture(spark, folder).archive_lines, archive_dir)
    decoded = ingest.read_event_log(
        read_archive_lines(spark, archive_dir), empty_store(spark).quarantine
    )
    return decoded.select(
        "feed_id",
        "file_name",
        "status",
        "appliance_id",
        "event",
        "ts",
        *_PAYLOAD_COLUMNS,
    )


def parse_stream_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the captured frames, with a status for each."""
    decoded = decoding.parse_stream_frames(Capture(spark, folder).frames)
    return decoded.select(
        "frame_id",
        "feed_id",
        "ts",
        "status",
        "event",
        "appliance_id",
        "has_data",
        "data",
    )


def wrap_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the captured responses and convert them to request envelopes."""
    responses = decoding.deduplicate_responses(Capture(spark, folder).responses)
    return responses.select(
        "response_id",
        "feed_id",
        "appliance_id",
        "event",
        "ts",
        "status",
        *_PAYLOAD_COLUMNS,
    )


def flatten_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each valid envelope's payload into one row per item."""
    items = payloads.flatten_payloads(Capture(spark, folder).envelopes)
    return items.select("seq", "item_key", "item_value", "value_type")


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the envelopes that cannot be flattened, and return them with the rejection reason."""
    rejected = ingest.quarantine_rejected(
        Capture(spark, folder).envelopes, empty_store(spark).quarantine
    )
    return rejected.select("seq", "appliance_id", "event", "reject_reason")


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the envelopes into event table rows without deduplicating."""
    events = payloads.normalize_events(Capture(spark, folder).envelopes)
    return events.select("seq", "appliance_id", "event", "ts", "n_items", "data")


def append_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the envelopes into a copy of the event table, and return the items of the inserted events."""
    capture = Capture(spark, folder)
    store = copy_of_events(capture)
    base_version = store.events.version().number
    ingest.append_events(capture.envelopes, store.events, store.quarantine)
    return flatten_items(store.events.added_since(base_version))


def write_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the envelopes to daily logs, then read them back and return each line's metadata."""
    log_dir = scratch_folder(spark)
    event_log.write_event_log(Capture(spark, folder).envelopes, log_dir)
    lines = decoding.decode_log_lines(read_archive_lines(spark, log_dir))
    return lines.select(
        "feed_id", "log_date", "appliance_id", "event", "ts", "has_data", "has_error"
    )


def load_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the event table from the archive, and return all its items with the new ones flagged."""
    capture = Capture(spark, folder)
    archive_dir = scratch_folder(spark)
    unpack_archive(capture.archive_lines, archive_dir)
    store = copy_of_events(capture)
    base_version = store.events.version().number
    ingest.load_archive(archive_dir, store)
    return (
        flatten_items(store.events.read_loads())
        .withColumn("added", F.col("load_no") > base_version)
        .drop("load_no")
    )


def load_archive_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of the event table with the archive, and summarize line statuses per file."""
    capture = Capture(spark, folder)
    archive_dir = scratch_folder(spark)
    unpack_archive(capture.archive_lines, archive_dir)
    return ingest.summarize_line_statuses(
        ingest.load_archive(archive_dir, copy_of_events(capture), clean=True).lines
    )


def archive_to_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archive into a new table, create its views, and return the stored sessions."""
    store = empty_store(spark)
    archive_dir = scratch_folder(spark)
    unpack_archive(Capture(spark, folder).archive_lines, archive_dir)
    ingest.load_archive(archive_dir, store)
    publish.refresh_sessions(store)
    n_details = F.size(F.json_object_keys("session_details")).cast("long")
    return spark.table("v_sessions").select(
        *SESSION_COLUMNS, n_details.alias("n_details")
    )


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create, drop and recreate the views, then count rows per view and appliance."""
    store = copy_of_events(Capture(spark, folder))
    publish.publish_views(store)
    publish.publish_views(store, drop=True)
    count_queries = (
        f"SELECT '{view}' AS view_name, appliance_id, count(*) AS n_rows FROM {view} GROUP BY appliance_id"
        for view in VIEW_NAMES
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def query_stored_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a store, append the envelopes without a refresh, then reopen it and summarize its five views."""
    capture = Capture(spark, folder)
    store = copy_of_events(capture)
    publish.publish_views(store)
    ingest.append_events(capture.envelopes, store.events, store.quarantine)
    store.views.drop()
    return publish.query_store(spark, store.folder, _APPLIANCE_OVERVIEW_SQL)


def refresh_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Append the envelopes to a copy of the event table, and return its snapshot before and after a refresh."""
    capture = Capture(spark, folder)
    store = copy_of_events(capture)

    def read_snapshot(stage: str) -> DataFrame:
        return spark.table("v_sessions").select(
            F.lit(stage).alias("stage"), *SESSION_COLUMNS
        )

    publish.publish_views(store)
    ingest.append_events(capture.envelopes, store.events, store.quarantine)
    stale_snapshot = read_snapshot("before")
    publish.refresh_sessions(store)
    return stale_snapshot.unionByName(read_snapshot("after"))


def incremental_session_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Append the envelopes to a copy of the event table, update its snapshot, and return the changed sessions."""
    capture = Capture(spark, folder)
    store = copy_of_events(capture)
    publish.rebuild_snapshot(store)
    ingest.append_events(capture.envelopes, store.events, store.quarantine)
    return publish.update_snapshot(store)


def export_database(spark: SparkSession, folder: str) -> DataFrame:
    """Export the envelopes twice to a new database table, and return the table's flattened items.

    The JDBC URL is read from ``spark.hearthlog.database``. It defaults to an in-memory Derby database,
    which only works in local mode.
    """
    jdbc_url = spark.conf.get(
        DATABASE_SETTING, "jdbc:derby:memory:hearthlog;create=true"
    )
    table_name = f"events_{uuid4().hex}"
    envelopes = Capture(spark, folder).envelopes
    quarantine = empty_store(spark).quarantine
    ingest.export_database(envelopes, jdbc_url, quarantine, table_name)
    return flatten_items(
        ingest.export_database(envelopes, jdbc_url, quarantine, table_name).read()
    )

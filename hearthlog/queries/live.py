"""Replay the capture through each streaming job, restarting between micro-batches, and return the stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.functions.time import utc_date
from hearthlog.operators.decoding import decode_log_lines
from hearthlog.operators.items import flatten_items
from hearthlog.operators.registry import appliance_registry, program_catalog
from hearthlog.operators.sessions import SESSION_COLUMNS
from hearthlog.queries.follow_ups import request_candidates
from hearthlog.queries.workspace import copy_of_events, empty_store
from hearthlog.session import materialize, scratch_folder
from hearthlog.sources.archive import read_archive_lines
from hearthlog.sources.capture import Capture
from hearthlog.storage.appends import DailyTable
from hearthlog.streaming import export, watch
from hearthlog.streaming.boards import (
    EventCounters,
    EventFloods,
    LatestState,
    OpenAlerts,
)
from hearthlog.streaming.fleet import FleetRequests
from hearthlog.streaming.follow_ups import FollowUpRequests, ThrottledRequests
from hearthlog.streaming.replay import replay
from hearthlog.streaming.runner import LiveTable
from hearthlog.streaming.sessions import ClosedSessions, RunningNow
from hearthlog.streaming.silences import FeedSilences
from hearthlog.vocabulary import NO_APPLIANCE


def _feeds(capture: Capture) -> list[tuple[DataFrame, str]]:
    return [(capture.frames, "frame_id"), (capture.responses, "response_id")]


def _replay_and_read(job: LiveTable, rows: DataFrame, order: str) -> DataFrame:
    replay(job.start, (rows, order))
    return job.read()


def stream_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pushed frames and poll responses into a single persisted stream of envelopes."""
    work_dir = scratch_folder(spark)
    merged_table = DailyTable(
        spark, f"{work_dir}/envelopes", watch.MERGED_ENVELOPES_SCHEMA
    )
    replay(
        partial(watch.stream_events, sinks=[merged_table.append], folder=work_dir),
        *_feeds(Capture(spark, folder)),
    )
    return merged_table.read()


def watch_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feeds to logs and a new event table, and return the table's flattened items."""
    store = empty_store(spark)
    work_dir = scratch_folder(spark)
    job = partial(
        watch.watch_feeds,
        folder=work_dir,
        store=store,
        sinks=[export.LogSink(f"{work_dir}/logs")],
    )
    replay(job, *_feeds(Capture(spark, folder)))
    return flatten_items(store.events.read())


def watch_to_daily_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feeds to logs only, and count log lines per feed, day, appliance and event type."""
    work_dir = scratch_folder(spark)
    job = partial(
        watch.watch_feeds, folder=work_dir, sinks=[export.LogSink(f"{work_dir}/logs")]
    )
    replay(job, *_feeds(Capture(spark, folder)))
    return (
        decode_log_lines(read_archive_lines(spark, f"{work_dir}/logs"))
        .groupBy("feed_id", "log_date", "appliance_id", "event")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("has_data").alias("n_with_data"),
            F.count_if("has_error").alias("n_with_error"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def watch_follow_up_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Generate throttled follow-up requests from collector startups and streamed frames."""
    capture = Capture(spark, folder)
    registry = appliance_registry(capture.appliance_listings)
    catalog = program_catalog(capture.program_listings)
    return _replay_and_read(
        FollowUpRequests(spark, scratch_folder(spark), registry, catalog),
        capture.frames,
        "frame_id",
    )


def watch_changing_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the due requests as appliance and program listings update the request targets."""
    capture = Capture(spark, folder)
    job = FleetRequests(spark, scratch_folder(spark))
    appliance_source = (capture.appliance_listings, "listing_id")
    program_source = (capture.program_listings, "answer_id")
    replay(job.watch, (capture.events, "ts"), appliance_source, program_source)
    return job.read()


def stream_throttle_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle a stream of request candidates derived from the stored events."""
    candidates = materialize(request_candidates(spark, folder))
    return _replay_and_read(
        ThrottledRequests(spark, scratch_folder(spark)), candidates, "ts"
    )


def stream_export(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the envelopes to logs and a new event table, and count rows per sink, day, appliance and event type."""
    store = empty_store(spark)
    work_dir = scratch_folder(spark)
    sinks = [export.LogSink(f"{work_dir}/logs"), export.TableSink(store)]
    job = partial(
        export.stream_export, sinks=sinks, checkpoint=f"{work_dir}/checkpoint"
    )
    replay(job, (Capture(spark, folder).envelopes, "seq"))
    log_events = decode_log_lines(read_archive_lines(spark, f"{work_dir}/logs")).select(
        F.lit("log").alias("sink"),
        F.col("log_date").alias("event_date"),
        "appliance_id",
        "event",
        "ts",
    )
    table_events = store.events.read().select(
        F.lit("table"), utc_date("ts"), "appliance_id", "event", "ts"
    )
    return (
        log_events.fillna(NO_APPLIANCE, "appliance_id")
        .union(table_events)
        .groupBy("sink", "event_date", "appliance_id", "event")
        .agg(F.count("*").alias("n_rows"), F.max("ts").alias("last_ts"))
    )


def stream_refresh_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the envelopes into a copy of the event table, and return its sessions after a final refresh."""
    capture = Capture(spark, folder)
    sink = export.TableSink(copy_of_events(capture))
    replay(
        partial(export.stream_export, sinks=[sink], checkpoint=scratch_folder(spark)),
        (capture.envelopes, "seq"),
    )
    sink.finish()
    return sink.store.sessions.read().select(*SESSION_COLUMNS)


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of the streamed envelopes per appliance and event type."""
    return _replay_and_read(
        EventCounters(spark, scratch_folder(spark)),
        Capture(spark, folder).envelopes,
        "seq",
    )


def stream_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect idle periods per feed from the streamed frames, including ongoing ones."""
    return _replay_and_read(
        FeedSilences(spark, scratch_folder(spark)),
        Capture(spark, folder).frames,
        "frame_id",
    )


def stream_open_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the table of unresolved alerts."""
    return _replay_and_read(
        OpenAlerts(spark, scratch_folder(spark)), Capture(spark, folder).events, "ts"
    )


def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest value per appliance and key."""
    return _replay_and_read(
        LatestState(spark, scratch_folder(spark)), Capture(spark, folder).events, "ts"
    )


def stream_running_now(spark: SparkSession, folder: str) -> DataFrame:
    """Track which appliances are running, with their current program and start time."""
    return _replay_and_read(
        RunningNow(spark, scratch_folder(spark)), Capture(spark, folder).events, "ts"
    )


def stream_closed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each session as soon as it closes."""
    return _replay_and_read(
        ClosedSessions(spark, scratch_folder(spark)),
        Capture(spark, folder).events,
        "ts",
    )


def stream_event_floods(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the periods in which an appliance emits events at an excessive rate."""
    return _replay_and_read(
        EventFloods(spark, scratch_folder(spark)), Capture(spark, folder).events, "ts"
    )

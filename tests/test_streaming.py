"""Tests for streaming jobs with late data, restarts and mid-batch failures."""

import json
import threading
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hearthlog import schemas
from hearthlog import vocabulary as v
from hearthlog.cli import main
from hearthlog.operators.items import flatten_items
from hearthlog.operators.registry import appliance_registry, program_catalog
from hearthlog.queries.follow_ups import request_candidates
from hearthlog.sources.archive import read_archive_lines
from hearthlog.sources.capture import Capture
from hearthlog.sources.landing import read_landing
from hearthlog.storage.quarantine import Quarantine
from hearthlog.storage.store import Store
from hearthlog.storage.versions import VersionedFolder
from hearthlog.streaming.boards import (
    EventCounters,
    EventFloods,
    LatestState,
    OpenAlerts,
)
from hearthlog.streaming.export import LogSink, TableSink, stream_export
from hearthlog.streaming.fleet import FleetRequests
from hearthlog.streaming.follow_ups import FollowUpRequests, ThrottledRequests
from hearthlog.streaming.replay import WAVES_SETTING, replay
from hearthlog.streaming.sessions import ClosedSessions, RunningNow
from hearthlog.streaming.silences import FeedSilences
from hearthlog.streaming.watch import CountSink, watch_feeds
from tests.brute_force.basics import column_values, group_by
from tests.builders import (
    at,
    make_envelope,
    envelopes,
    collect_rows,
    run_concurrently,
    table,
)
from tests.compare import assert_same_rows
from tests.odd_fleet import START_EPOCH_SECONDS


@pytest.fixture(scope="module")
def stops():
    """Make jobs with ``unlucky`` in their path fail once before and once after committing their second version."""
    original_commit = VersionedFolder.commit
    injected_failures = set()
    lock = threading.Lock()

    def fail_once(folder, phase):
        with lock:
            if (folder.root, phase) not in injected_failures:
                injected_failures.add((folder.root, phase))
                raise OSError("stopped on purpose")

    def commit_with_failures(folder, base, parts, **metadata):
        should_fail = "unlucky" in folder.root and base is not None and base.number == 1
        if should_fail:
            fail_once(folder, "before")
        original_commit(folder, base, parts, **metadata)
        if should_fail:
            fail_once(folder, "after")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "commit", commit_with_failures)
        yield injected_failures


def run_with_restarts(start_query):
    """Start a job again for as long as it is stopped on purpose."""

    def run_until_complete(*streams, flush_seconds):
        while True:
            query = start_query(*streams, flush_seconds=flush_seconds)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                assert "stopped on purpose" in str(exc)

    return run_until_complete


LIVE_TABLES = {
    "watch_follow_up_requests": (FollowUpRequests, "frames"),
    "watch_changing_fleet": (
        FleetRequests,
        "events appliance_listings program_listings",
    ),
    "stream_throttle_requests": (ThrottledRequests, ""),
    "stream_closed_sessions": (ClosedSessions, "events"),
    "stream_running_now": (RunningNow, "events"),
    "stream_open_alerts": (OpenAlerts, "events"),
    "stream_feed_silences": (FeedSilences, "frames"),
    "stream_event_floods": (EventFloods, "events"),
    "stream_latest_state": (LatestState, "events"),
    "stream_event_counts": (EventCounters, "envelopes"),
}


def track_shuffled(name, capture, folder):
    capture.spark.conf.set(WAVES_SETTING, "3")
    job_factory, sources = LIVE_TABLES[name]
    job_factory = partial(job_factory, capture.spark, folder)
    if name == "watch_follow_up_requests":
        job_factory = partial(
            job_factory,
            appliance_registry(capture.appliance_listings),
            program_catalog(capture.program_listings),
        )
    input_dfs = [getattr(capture, source) for source in sources.split()]
    input_dfs = input_dfs or [request_candidates(capture.spark, capture.folder)]

    def start_query(*streams, flush_seconds):
        return (job_factory().watch if len(streams) > 1 else job_factory().start)(
            *streams, flush_seconds
        )

    # Hash rows into a pseudo-random arrival order, with a few late rows arriving after all others.
    replay(
        run_with_restarts(start_query),
        *(
            (df, F.floor(F.pmod(F.hash(*df.columns), F.lit(210)) / 100))
            for df in input_dfs
        ),
    )
    return job_factory()


def watch_with_repeats(capture, folder):
    store = Store(capture.spark, f"{folder}/store")
    start_query = partial(
        watch_feeds, folder=folder, store=store, sinks=[LogSink(f"{folder}/logs")]
    )
    # Deliver every response in both the first and second waves, so some arrive before frames that supersede them on the same key.
    duplicated_responses_df = capture.responses.withColumn(
        "wave", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    replay(
        run_with_restarts(start_query),
        (capture.frames, "frame_id"),
        (duplicated_responses_df, "wave"),
    )
    return store


@pytest.fixture(scope="module")
def unlucky_runs(spark, odd_capture, stops, tmp_path_factory):
    """Run all jobs with injected commit failures and return futures of ``(folder, result)`` keyed by job name."""
    root = tmp_path_factory.mktemp("unlucky")
    runners = {"watch_feeds": watch_with_repeats} | {
        name: partial(track_shuffled, name) for name in LIVE_TABLES
    }

    def run_job(name):
        folder = str(root / name)
        return folder, runners[name](Capture(spark.newSession(), odd_capture), folder)

    return run_concurrently(run_job, runners)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_is_unaffected_by_arrival_order_and_restarts(
    name, unlucky_runs, stops, expected
):
    folder, job = unlucky_runs[name].result()
    assert (f"{folder}/table", "after") in stops
    assert_same_rows(job.read(), getattr(expected, name))


def test_watch_feeds_stores_logs_and_counts_rows_exactly_once_across_restarts(
    spark, unlucky_runs, stops, expected
):
    folder, store = unlucky_runs["watch_feeds"].result()
    assert (f"{folder}/counts", "after") in stops
    stored_df = flatten_items(store.events.read())
    assert_same_rows(stored_df, expected.watched(collect_rows(stored_df)))
    assert len(list(Path(folder).glob("store/events/data-*"))) == 1
    assert (
        store.spark.table("v_raw_events_active").count() == store.events.read().count()
    )
    assert read_archive_lines(spark, f"{folder}/logs").count() == len(
        expected.stream_events
    )
    expected_counts = [
        key | {"n": len(rows)}
        for key, rows in group_by(expected.stream_events, "appliance_id", "event")
    ]
    assert_same_rows(CountSink(spark, f"{folder}/counts").table.read(), expected_counts)
    n_undecodable = (
        len(expected.frames)
        + len(expected.wrap_responses)
        - len(expected.stream_events)
    )
    assert Quarantine(spark, f"{folder}/quarantine").read().count() == n_undecodable


def test_feed_silence_is_emitted_while_open_then_closed_then_retracted(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    state_dir = str(tmp_path / "state")

    def process_heartbeats(*heartbeats):
        frames = [
            {
                "frame_id": 0,
                "feed_id": feed_id,
                "received_at": START_EPOCH_SECONDS + offset_seconds,
                "frame": "event:KEEP-ALIVE\n\n",
            }
            for feed_id, offset_seconds in heartbeats
        ]
        table(spark, schemas.FRAMES_SCHEMA, frames).write.parquet(landing_dir, "append")
        main(
            [
                "track",
                "feed-silences",
                "--landing",
                landing_dir,
                "--state",
                state_dir,
                "--once",
            ]
        )
        return [
            tuple(row.values())
            for row in collect_rows(FeedSilences(spark, state_dir).read())
        ]

    assert process_heartbeats((1, 0), (2, 121)) == [(1, at(0), None)]
    assert process_heartbeats((1, 200)) == [(1, at(0), at(200))]
    assert process_heartbeats((1, 80)) == []


def test_custom_sinks_receive_every_batch_and_sessions_respect_refresh_interval(
    spark, tmp_path
):
    session = spark.newSession()
    landing_dir = str(tmp_path / "landing")
    store = Store(session, str(tmp_path / "store"))
    batch_counts = {}

    def record_batch_count(batch_df, label):
        batch_counts[label] = batch_df.count()

    def export_batch(seq, refresh_seconds):
        running_envelope = make_envelope(
            seq, f"hob-{seq}", 0, v.STATUS, {v.OPERATION_STATE: v.RUN}
        )
        envelopes(
            session, running_envelope, make_envelope(-seq, "hob", None, v.NOTIFY, {})
        ).write.parquet(landing_dir, "append")
        stream_df = read_landing(session, landing_dir, schemas.ENVELOPES_SCHEMA)
        sinks = [TableSink(store, refresh_seconds), record_batch_count]
        stream_export(
            stream_df, sinks, str(tmp_path / "checkpoint"), flush_seconds=None
        ).awaitTermination()
        return store.sessions.read().count()

    assert [
        export_batch(1, refresh_seconds=0),
        export_batch(2, refresh_seconds=3600),
        export_batch(3, refresh_seconds=0.001),
    ] == [1, 1, 3]
    assert list(batch_counts.values()) == [2, 2, 2]
    assert [row.problem for row in store.quarantine.read().collect()] == [
        "there is no time"
    ] * 3


def test_millisecond_timestamps_are_stored_and_invalid_timestamps_are_quarantined(
    spark, tmp_path
):
    timestamps = [
        START_EPOCH_SECONDS,
        float("nan"),
        float("inf"),
        START_EPOCH_SECONDS * 1000.0,
        -1e18,
    ]
    base_heartbeat = {"feed_id": 1, "frame": "event:KEEP-ALIVE"}
    heartbeats = [
        base_heartbeat | {"frame_id": frame_id, "received_at": ts}
        for frame_id, ts in enumerate(timestamps)
    ]
    store = Store(spark, str(tmp_path / "store"))
    start_query = partial(
        watch_feeds,
        folder=str(tmp_path),
        store=store,
        sinks=[LogSink(str(tmp_path / "logs"))],
    )
    replay(
        start_query,
        (table(spark, schemas.FRAMES_SCHEMA, heartbeats), "frame_id"),
        (table(spark, schemas.RESPONSES_SCHEMA, []), "response_id"),
    )
    years_df = read_archive_lines(spark, str(tmp_path / "logs")).selectExpr(
        "year(log_date) AS year"
    )
    assert sorted(column_values(collect_rows(years_df), "year")) == [2025, 57171]
    assert sorted(column_values(collect_rows(store.events.read()), "ts")) == [
        at(0),
        1000 * at(0),
    ]
    problems = [
        row.problem
        for row in Quarantine(spark, str(tmp_path / "quarantine")).read().collect()
    ]
    assert problems == ["there is no time"] * 3


def test_stream_requires_at_least_one_sink(spark, tmp_path):
    frames_df, responses_df = (
        read_landing(spark, str(tmp_path), schema)
        for schema in (schemas.FRAMES_SCHEMA, schemas.RESPONSES_SCHEMA)
    )
    with pytest.raises(ValueError, match="sink"):
        stream_export(frames_df, [], str(tmp_path / "checkpoint"))
    with pytest.raises(ValueError, match="sink"):
        watch_feeds(frames_df, responses_df, str(tmp_path / "state"))


def test_logs_filtered_by_appliance_round_trip_through_load(
    spark, odd_capture, expected, tmp_path
):
    capture = Capture(spark, odd_capture)
    capture.frames.write.parquet(str(tmp_path / "frames"))
    capture.responses.write.parquet(str(tmp_path / "responses"))
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("frames", "responses", "state", "logs")
    ]
    main(["watch", *path_args, "--appliance", "washer", "--once"])
    main(["load", f"--archive={tmp_path / 'logs'}", f"--store={tmp_path / 'store'}"])

    log_records = [
        json.loads(line)
        for file in (tmp_path / "logs").rglob("*.jsonl")
        for line in file.open()
    ]
    assert len(log_records) == sum(
        row["appliance_id"] == "washer" for row in expected.stream_events
    )
    expected_keys = [
        key
        for key, _ in group_by(expected.watch_feeds, *schemas.EVENT_KEY)
        if key["appliance_id"] == "washer"
    ]
    assert_same_rows(
        Store(spark, str(tmp_path / "store")).events.read().drop("data"), expected_keys
    )


def test_known_appliances_get_startup_requests_once_without_frames(
    spark, odd_capture, expected, tmp_path
):
    (tmp_path / "frames").mkdir()
    for _ in range(2):
        path_args = (
            f"--frames={tmp_path / 'frames'}",
            f"--listings={odd_capture}",
            f"--state={tmp_path / 'state'}",
        )
        main(["follow-up", *path_args, "--once"])
        assert_same_rows(
            ThrottledRequests(spark, str(tmp_path / "state")).read(),
            expected.candidates([]),
        )


def test_newly_listed_appliance_gets_requests_without_restart(spark, tmp_path):
    source_schemas = {
        "events": schemas.EVENTS_SCHEMA,
        "listings": schemas.APPLIANCE_LISTINGS_SCHEMA,
        "answers": schemas.PROGRAM_LISTINGS_SCHEMA,
    }
    for name in source_schemas:
        (tmp_path / name).mkdir()
    job = FleetRequests(spark, str(tmp_path / "state"))
    query = job.watch(
        *(
            read_landing(spark, str(tmp_path / name), schema)
            for name, schema in source_schemas.items()
        ),
        0.2,
    )

    def process_listing(listing_id, body):
        row = {
            "listing_id": listing_id,
            "feed_id": 1,
            "received_at": START_EPOCH_SECONDS + listing_id,
            "body": json.dumps(body),
        }
        table(spark, schemas.APPLIANCE_LISTINGS_SCHEMA, [row]).write.parquet(
            str(tmp_path / "listings"), "append"
        )
        query.processAllAvailable()
        return sorted(column_values(collect_rows(job.read()), "appliance_id"))

    try:
        assert (
            process_listing(
                1, {"data": {"homeappliances": [{"haId": "hob", "type": "Hob"}]}}
            )
            == ["hob"] * 2
        )
        assert process_listing(2, {"error": {"key": "429"}}) == ["hob"] * 2
        assert (
            process_listing(
                3, {"data": {"homeappliances": [{"haId": "oven", "type": "Oven"}]}}
            )
            == ["hob"] * 2 + ["oven"] * 2
        )
    finally:
        query.stop()
    assert job.quarantine.read().count() == 1


def test_max_files_splits_backlog_into_micro_batches(spark, tmp_path):
    for seq in range(3):
        envelopes(spark, make_envelope(seq, "hob", seq, v.NOTIFY, {})).write.parquet(
            str(tmp_path / "landing"), "append"
        )
    main(
        [
            "track",
            "event-counts",
            f"--landing={tmp_path}/landing",
            f"--state={tmp_path}",
            "--once",
            "--max-files=1",
        ]
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3

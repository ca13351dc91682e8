"""Test table storage, including consistency and recovery after interrupted writes."""

import json
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from hearthlog import schemas
from hearthlog import vocabulary as v
from hearthlog.sources.archive import read_archive_lines, unpack_archive
from hearthlog.storage.appends import Appender, DailyTable
from hearthlog.storage.event_log import EventLog, write_event_log
from hearthlog.storage.files import FileSystem
from hearthlog.storage.keyed_table import KeyedTable
from hearthlog.storage.versions import Snapshot, VersionedFolder
from tests.builders import make_envelope, envelopes, make_event, events
from tests.odd_fleet import START_EPOCH_SECONDS


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.write(spark.range(3))
    previous_df = snapshot.read()
    with pytest.raises(PySparkException):
        snapshot.write(spark.range(0, 100, 1, 4).filter("assert_true(id < 99) IS NULL"))
    assert snapshot.read().count() == 3
    snapshot.write(spark.range(5))
    assert (previous_df.count(), snapshot.read().count()) == (3, 5)


def test_writer_removes_only_its_own_outdated_versions(spark, tmp_path):
    Snapshot(spark, str(tmp_path)).write(spark.range(1))
    (other_writer_path,) = tmp_path.glob("data-*")
    snapshot = Snapshot(spark, str(tmp_path))
    for n_rows in range(2, 7):
        snapshot.write(spark.range(n_rows))
    assert other_writer_path.exists()
    assert len(list(tmp_path.glob("data-*"))) == 4
    assert snapshot.read().count() == 6


def test_conflicting_commit_from_second_writer_fails(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).commit(None, ["mine"])
    with pytest.raises(OSError):
        VersionedFolder(spark, str(tmp_path)).commit(None, ["yours"])


def test_keyed_table_handles_upserts_deletes_replays_and_compaction(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "name string, n int")

    keyed_table = KeyedTable(
        spark, str(tmp_path), "name string, n int", ["name"], max_parts=2
    )
    keyed_table.upsert(make_df(("a", 1), ("b", 1), (None, 1)), "first")
    keyed_table.upsert(make_df(("a", 99)), "first")
    keyed_table.replace(keyed_table.read(), make_df(("a", 1), (None, 2)), "second")
    assert set(keyed_table.read().collect()) == {("a", 1), (None, 2)}
    keyed_table.replace(
        keyed_table.read().filter("name = 'a'"), make_df(("c", 3)), "third"
    )
    assert set(keyed_table.read().collect()) == {(None, 2), ("c", 3)}
    keyed_table.upsert(make_df(("b", 4)), "fourth")
    assert set(keyed_table.read().collect()) == {(None, 2), ("b", 4), ("c", 3)}


def read_log_records(folder):
    files = folder.glob("feed_id=*/log_date=*/*.jsonl")
    return sorted(
        (json.loads(line) for file in files for line in file.open()),
        key=lambda record: record["timestamp"],
    )


def test_event_log_preserves_null_ids_and_exact_timestamps_and_omits_empty_payloads(
    spark, tmp_path
):
    heartbeat = make_envelope(1, None, 0.1234567, v.KEEP_ALIVE, None) | {
        "data": "{}",
        "error": "[1]",
    }
    notification = make_envelope(2, "hob}", 5, v.NOTIFY, {"é": ' "x"\n'})
    write_event_log(
        envelopes(spark, heartbeat, make_envelope(3, "hob", None, v.NOTIFY, {})),
        str(tmp_path),
    )
    write_event_log(envelopes(spark, notification), str(tmp_path))
    assert read_log_records(tmp_path) == [
        {
            "appliance_id": None,
            "event": v.KEEP_ALIVE,
            "timestamp": START_EPOCH_SECONDS + 0.1234567,
        },
        {
            "appliance_id": "hob}",
            "event": v.NOTIFY,
            "timestamp": START_EPOCH_SECONDS + 5,
            "data": json.loads(notification["data"]),
        },
    ]


def test_retry_of_partial_append_is_idempotent(spark, tmp_path, monkeypatch):
    batch_df = events(
        spark, [make_event("hob", day * 86_400, v.NOTIFY) for day in range(3)]
    )
    daily_table = DailyTable(spark, str(tmp_path), schemas.EVENTS_SCHEMA)
    daily_table.append(batch_df, "first")
    original_rename = FileSystem.rename
    completed_renames = []

    def fail_after_first_rename(fs, source, target):
        if completed_renames:
            raise OSError("stopped")
        completed_renames.append(original_rename(fs, source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "rename", fail_after_first_rename)
        daily_table.append(batch_df, "second")
    assert daily_table.read().count() == 4
    for _ in range(2):
        daily_table.append(batch_df, "second")
        assert daily_table.read().count() == 6


def test_old_batch_markers_are_cleaned_up(spark, tmp_path):
    appender = Appender(spark, str(tmp_path))
    for batch_id in range(10):
        appender.append(
            spark.range(1, numPartitions=1).write.format("parquet"), f"batch-{batch_id}"
        )
    assert sorted(marker.name for marker in tmp_path.glob("_staging/*")) == [
        f"batch-{n}" for n in range(2, 10)
    ]


def test_retry_of_partial_log_write_is_idempotent(spark, tmp_path):
    batch_df = envelopes(
        spark,
        *(make_envelope(day, "hob", day * 86_400, v.NOTIFY, {}) for day in range(3)),
    )
    (tmp_path / "feed_id=1").mkdir()
    (blocking_file := tmp_path / "feed_id=1" / "log_date=2025-03-17").touch()
    with pytest.raises(PySparkException):
        write_event_log(batch_df, str(tmp_path), "first")
    assert len(read_log_records(tmp_path)) == 2
    blocking_file.unlink()
    for label, n_lines in (("first", 3), ("first", 3), ("second", 6)):
        write_event_log(batch_df, str(tmp_path), label)
        assert (
            read_archive_lines(spark, str(tmp_path)).count()
            == len(read_log_records(tmp_path))
            == n_lines
        )


def test_event_log_driver_filesystem_calls_are_independent_of_feed_count(
    spark, tmp_path, monkeypatch
):
    call_counts = Counter()
    original_getattribute = FileSystem.__getattribute__
    for n_feeds in (10, 1000):
        monkeypatch.setattr(
            FileSystem,
            "__getattribute__",
            lambda *args, n=n_feeds: call_counts.update([n])
            or original_getattribute(*args),
        )
        heartbeats = (
            make_envelope(feed_id, None, 0, v.KEEP_ALIVE, None) | {"feed_id": feed_id}
            for feed_id in range(n_feeds)
        )
        write_event_log(envelopes(spark, *heartbeats), f"{tmp_path}/{n_feeds}", "batch")
        assert len(read_log_records(tmp_path / str(n_feeds))) == n_feeds
    assert call_counts[10] == call_counts[1000] > 0


def test_event_log_splits_large_batches_and_quarantines_invalid_records(
    spark, tmp_path
):
    rows = [make_envelope(n, "oven", n, v.NOTIFY, {}) for n in range(100)] + [
        make_envelope(100, "oven", 1e30, v.NOTIFY, {})
    ]
    event_log = EventLog(spark, str(tmp_path), lines_per_file=25)
    event_log.append(envelopes(spark, *rows))
    assert (
        len(list(tmp_path.rglob("*.jsonl"))),
        read_archive_lines(spark, str(tmp_path)).count(),
    ) == (4, 100)
    assert json.loads(event_log.quarantine.read().first().record)["seq"] == 100


def test_archive_lines_are_ordered_by_feed_file_and_position_across_splits(
    spark, tmp_path
):
    lines_by_file = {
        "feed_id=10/a.jsonl": ["last"],
        "feed_id=9/b.jsonl": range(3000),
        "old.jsonl": ["x\ry"],
    }
    for file_name, lines in lines_by_file.items():
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_bytes("\n".join(map(str, lines)).encode())
    (tmp_path / "notes.txt").write_text("not a log")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = read_archive_lines(session, str(tmp_path)).orderBy("line_id").collect()
    assert [line.line_text for line in lines] == [
        "x\ry",
        *map(str, range(3000)),
        "last",
    ]
    assert {(line.feed_id, line.file_name) for line in lines} == {
        (None, "old.jsonl"),
        (9, "b.jsonl"),
        (10, "a.jsonl"),
    }


def test_archive_round_trip_preserves_line_content_and_order(spark, tmp_path):
    file_names = ["b.jsonl", "b.jsonl", "a %+/.jsonl", "b.jsonl", "_hidden", ""]
    lines = [
        (90 + 3 * n, 2 - n // 3, file_name, "\ufeff" * (n % 3) + f"line {n}\r")
        for n, file_name in enumerate(file_names)
    ]
    unpack_archive(
        spark.createDataFrame(lines[::-1], schemas.ARCHIVE_LINES_SCHEMA), str(tmp_path)
    )
    actual_df = (
        read_archive_lines(spark, str(tmp_path))
        .orderBy("line_id")
        .select("feed_id", "file_name", "line_text")
    )
    assert actual_df.collect() == [line[1:] for line in lines]

"""Tests for the batch jobs and their CLI."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from hearthlog import vocabulary as v
from hearthlog.cli import main
from hearthlog.jobs import ingest, publish
from hearthlog.operators.payloads import normalize_events, rejected_events
from hearthlog.sources.capture import Capture
from hearthlog.storage.store import Store
from hearthlog.storage.views import VIEW_NAMES
from tests.builders import at, make_envelope, envelopes, collect_rows, run_concurrently

RUNNING_ITEMS = {v.OPERATION_STATE: v.RUN}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark.newSession(), str(tmp_path / "store"))


def add(store, *rows):
    ingest.append_events(envelopes(store.spark, *rows), store.events, store.quarantine)


def make_log_line(appliance, seconds, items):
    row = make_envelope(0, appliance, seconds, v.STATUS, items)
    data = row["data"] and json.loads(row["data"])
    return json.dumps(
        {
            "appliance_id": appliance,
            "event": v.STATUS,
            "timestamp": row["received_at"],
            "data": data,
        }
    )


def test_load_reports_counts_quarantines_invalid_lines_and_is_idempotent(
    store, tmp_path, capsys
):
    archive = tmp_path / "archive"
    archive.mkdir()
    # The truncated line is intentional test data.
    (archive / "a.jsonl").write_text(
        "\n".join(
            [
                make_log_line("hob", 1, {"n": 1}),
                '{"torn',
                "",
                make_log_line("hob", 2, None),
            ]
        )
    )
    (archive / "b.jsonl").write_text(
        "\n".join(
            [make_log_line("hob", 1, {"n": 2}), make_log_line("hob", 3, {"n": 3})]
        )
    )
    add(
        store,
        make_envelope(1, "hob", 3, v.STATUS, {"n": 0}),
        make_envelope(2, "oven", 3, v.STATUS, {"n": 9}),
    )

    def run_load(*options):
        main(["load", "--archive", str(archive), "--store", store.folder, *options])
        return capsys.readouterr().out, sorted(
            json.loads(row.data)["n"] for row in store.events.read().collect()
        )

    assert run_load() == ("Read 4 events, of which 1 were new.\n", [0, 1, 9])
    assert run_load() == ("Read 4 events, of which 0 were new.\n", [0, 1, 9])
    assert run_load("--clean") == ("Read 4 events, of which 2 were new.\n", [1, 3])
    quarantined = sorted(
        (row.problem, json.loads(row.record)["line_text"])
        for row in store.quarantine.read().collect()
    )
    assert quarantined == [
        ("the line is not an envelope", '{"torn'),
        ("there is no data", make_log_line("hob", 2, None)),
    ]


@pytest.mark.parametrize(
    "arguments",
    [["load", "--store", "s"], ["load", "--archive", "a"], ["views"], ["refresh"]],
)
def test_commands_require_path_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


@pytest.mark.parametrize("operator", [rejected_events, normalize_events])
def test_strict_mode_raises_on_invalid_envelope(spark, operator):
    valid = make_envelope(1, "hob", 0, v.NOTIFY, {})
    invalid = make_envelope(2, "hob", 0, v.PAIRED, None)
    operator(envelopes(spark, valid), strict=True).collect()
    with pytest.raises(
        PySparkException, match="Refused a PAIRED envelope: there is no data"
    ):
        operator(envelopes(spark, valid, invalid), strict=True).collect()


def test_invalid_listings_are_quarantined(store, odd_capture, expected):
    ingest.load_registry(
        Capture(store.spark, odd_capture).appliance_listings, store.quarantine
    )
    assert store.quarantine.read().count() == len(expected.listings) - len(
        expected.valid_listings
    )


def test_permanent_views_reflect_new_events_but_snapshot_requires_refresh(spark, store):
    def run_cli(*arguments):
        main([*arguments, "--store", store.folder, "--database", "kitchen"])

    def count_rows(view):
        return spark.newSession().table(f"kitchen.{view}").count()

    def count_rows_per_view():
        return [
            future.result()
            for future in run_concurrently(count_rows, VIEW_NAMES).values()
        ]

    run_cli("views")
    assert count_rows_per_view() == [0] * 5
    program_items = {v.SELECTED_PROGRAM: "Kitchen.Hob.Program.Sear"}
    add(
        store,
        make_envelope(1, "hob", 0, v.NOTIFY, RUNNING_ITEMS | program_items),
        make_envelope(2, "hob", 9, v.DISCONNECTED, None),
    )
    assert count_rows_per_view() == [1, 1, 2, 2, 0]
    run_cli("views")
    assert count_rows("v_sessions") == 0
    run_cli("views", "--drop")
    assert count_rows("v_sessions") == 1
    add(store, make_envelope(3, "oven", 0, v.STATUS, RUNNING_ITEMS))
    run_cli("refresh", "--incremental")
    assert count_rows("v_sessions") == 2


def test_temporary_views_reflect_clean_load(store, tmp_path):
    (tmp_path / "only.jsonl").write_text(make_log_line("oven", 1, {}))
    add(store, make_envelope(1, "hob", 0, v.STATUS, RUNNING_ITEMS))
    publish.publish_views(store)
    ingest.load_archive(str(tmp_path), store, clean=True)
    assert store.spark.table("v_raw_events_active").select(
        "appliance_id", "is_active"
    ).collect() == [("oven", False)]


def test_view_creation_is_atomic(store, tmp_path):
    with pytest.raises(PySparkException):
        store.views.define(store.events.sql_query(), str(tmp_path / "no snapshot here"))
    assert store.views.existing() == set()


def test_incremental_update_recomputes_only_appliances_changed_by_earlier_run(
    store, monkeypatch
):
    add(
        store,
        make_envelope(1, "hob", 100, v.STATUS, RUNNING_ITEMS),
        make_envelope(2, "oven", 100, v.STATUS, RUNNING_ITEMS),
    )
    publish.rebuild_snapshot(store)
    add(store, make_envelope(3, "hob", 0, v.CONNECTED, None))
    original_fn = publish.sessions_with_details
    recomputed_ids = set()

    def spy(events_df):
        recomputed_ids.update(row.appliance_id for row in events_df.collect())
        return original_fn(events_df)

    monkeypatch.setattr(publish, "sessions_with_details", spy)
    reopened = Store(store.spark, store.folder)
    changes = (
        publish.update_snapshot(reopened).select("session_id", "change_type").collect()
    )
    assert set(changes) == {(None, "delete"), (1, "insert")}
    assert recomputed_ids == {"hob"}
    assert publish.update_snapshot(reopened).isEmpty()
    assert set(
        reopened.sessions.read().select("appliance_id", "session_id").collect()
    ) == {("hob", 1), ("oven", None)}


def test_incremental_update_does_not_rewrite_unaffected_partitions(store):
    add(
        store,
        *(make_envelope(n, f"hob-{n}", 0, v.STATUS, RUNNING_ITEMS) for n in range(40)),
    )
    publish.rebuild_snapshot(store)
    original_files = set(store.sessions.read().inputFiles())
    for step in range(1, 5):
        add(store, make_envelope(step, "hob-0", step, v.STATUS, RUNNING_ITEMS))
        publish.update_snapshot(store)
    updated_df = store.sessions.read()
    assert (
        len(original_files),
        len(original_files - set(updated_df.inputFiles())),
        updated_df.count(),
    ) == (4, 1, 40)


def test_another_process_can_query_views(store, tmp_path):
    add(store, make_envelope(1, "hob", 0, v.STATUS, RUNNING_ITEMS))
    publish.publish_views(store)
    command = [
        "--master=local[1]",
        "sql",
        f"--store={store.folder}",
        "SELECT upper(appliance_id) FROM v_sessions",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    command = [sys.executable, "-m", "hearthlog", *command]
    assert b"|HOB " in subprocess.check_output(
        command, cwd=tmp_path, env=env, timeout=300
    )
    with pytest.raises(SystemExit, match="no store"):
        main(["sql", f"--store={tmp_path}/nowhere", "SELECT 1"])
    assert not (tmp_path / "nowhere").exists()


def test_epoch_millis_timestamp_is_normalized_but_quarantined_on_jdbc_export(store):
    millis_df = envelopes(
        store.spark, make_envelope(1, "hob", 0, v.NOTIFY, {}) | {"received_at": 1.7e12}
    )
    assert collect_rows(normalize_events(millis_df))[0]["ts"] == 17 * 10**17
    assert (
        ingest.export_database(
            millis_df, "jdbc:derby:memory:far;create=true", store.quarantine
        )
        .read()
        .isEmpty()
    )
    assert (
        store.quarantine.read().first().problem == "the database cannot hold the time"
    )

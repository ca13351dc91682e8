"""Test that payloads are not parsed unnecessarily."""

from functools import partial

from hearthlog import vocabulary as v
from hearthlog.jobs.ingest import append_events
from hearthlog.operators import activity
from hearthlog.sources.capture import Capture
from hearthlog.storage.store import Store
from hearthlog.streaming.replay import WAVES_SETTING, replay
from hearthlog.streaming.watch import stream_events
from tests.builders import make_event, events, get_executed_plan, create_session


def test_label_activity_skips_parsing_events_without_activity_keys(spark, monkeypatch):
    guarded_expr = (
        f"IF(contains(data, 'Temperature'), raise_error('parsed'), {activity.ITEMS})"
    )
    monkeypatch.setattr(activity, "ITEMS", guarded_expr)
    running_event = make_event("hob", 1, v.STATUS, {v.OPERATION_STATE: v.RUN})
    escaped_event = running_event | {
        "data": running_event["data"].replace("Operation", "\\u004fperation")
    }
    labelled_df = activity.label_activity(
        events(
            spark, [make_event("hob", 0, v.NOTIFY, {"Temperature": 20}), escaped_event]
        )
    )
    assert [row.label for row in labelled_df.orderBy("ts").collect()] == [None, True]


def test_micro_batch_is_parsed_and_has_few_partitions_before_append(
    spark, odd_capture, tmp_path, monkeypatch, capsys
):
    session = create_session(
        spark, {WAVES_SETTING: 1, "spark.sql.shuffle.partitions": 200}
    )
    store = Store(session, str(tmp_path / "store"))
    observations = []

    def spy_on_append(df, order):
        observations.append(
            (
                "Generate" in get_executed_plan(df, capsys),
                df.rdd.getNumPartitions() >= 200,
            )
        )

    def sink(envelopes_df, label):
        append_events(envelopes_df, store.events, store.quarantine, label)

    monkeypatch.setattr(store.events, "append", spy_on_append)
    capture = Capture(session, odd_capture)
    job = partial(stream_events, sinks=[sink], folder=str(tmp_path / "job"))
    replay(job, (capture.frames, "frame_id"), (capture.responses, "response_id"))
    assert observations == [(False, False)]

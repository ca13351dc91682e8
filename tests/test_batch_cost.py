"""Micro-batch read cost depends on batch size, not on history length or late data for other keys."""

import pytest
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.storage.appends import DailyTable, Touched
from hearthlog.streaming.boards import OpenAlerts
from hearthlog.streaming.follow_ups import ThrottledRequests
from hearthlog.streaming.sessions import ClosedSessions
from hearthlog.streaming.silences import FeedSilences
from tests.builders import run_concurrently

JOBS = (ThrottledRequests, ClosedSessions, FeedSilences, OpenAlerts)


def make_hourly_rows(spark, start_hour, end_hour):
    """Build one row per hour for each of ten appliances, with event, candidate and frame columns."""
    state_expr = f"IF(id DIV 10 % 2 = 0, '{v.RUN}', '{v.FINISHED}')"
    return spark.range(10 * start_hour, 10 * end_hour, numPartitions=1).selectExpr(
        "string(id % 10) AS appliance_id",
        f"'{v.EVENT}' AS event",
        "timestamp_seconds(id DIV 10 * 3600) AS ts",
        f"to_json(map('{v.OPERATION_STATE}', {state_expr}, 'Oven.Event.Hot', '{v.PRESENT}')) AS data",
        "'status' AS kind",
        "false AS forced",
        "id % 10 AS feed_id",
        "double(id DIV 10 * 3600) AS received_at",
        "'event:KEEP-ALIVE' AS frame",
    )


def count_input_records(spark, job_group, action):
    """Run ``action`` and return the total number of input records across its stages."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group, job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def apply_batch(job, batch_df, label):
    frames_df = batch_df.select("feed_id", "received_at", "frame")
    job.apply(
        job.prepare(frames_df if isinstance(job, FeedSilences) else batch_df), label
    )


@pytest.fixture(scope="module")
def aged(spark, tmp_path_factory):
    """Preload two instances of each job, with 3.5 and 30.5 days of history."""
    root = tmp_path_factory.mktemp("aged")

    def preload_job(case):
        job = case[0](spark, f"{root}/{case[0].__name__}-{case[1]}")
        apply_batch(job, make_hourly_rows(spark, 0, 24 * case[1] + 12), "history")
        return job

    return run_concurrently(
        preload_job, [(job_class, days) for job_class in JOBS for days in (3, 30)]
    )


@pytest.mark.parametrize("kind", JOBS)
def test_in_order_batch_read_cost_does_not_grow_with_history(spark, aged, kind):
    def count_records_read(days):
        job = aged[kind, days].result()
        batch_df = make_hourly_rows(spark, 24 * days + 12, 24 * days + 14)
        return count_input_records(
            spark, job.folder, lambda: apply_batch(job, batch_df, "news")
        )

    assert 0 < count_records_read(30) <= 1.1 * count_records_read(3)


def test_late_row_does_not_widen_scan_for_other_appliances(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "100")
    df = session.range(100_000).selectExpr(
        "string(id % 1000) AS appliance_id", "timestamp_seconds(id * 5) AS ts"
    )
    table = DailyTable(
        session, str(tmp_path), "appliance_id string, ts timestamp", key="appliance_id"
    )
    table.append(df)
    affected_keys = Touched(
        df.filter((F.unix_seconds("ts") >= 495_000) | (F.unix_seconds("ts") == 0))
    )
    rows = []
    assert (
        count_input_records(
            session,
            str(tmp_path),
            lambda: rows.extend(table.read_since(affected_keys).collect()),
        )
        < 15_000
    )
    assert len(rows) == 999 + 100

"""Tests that short (unsliced) and long (sliced) histories give the same results with bounded task sizes."""

import json
import re

import pytest
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.jobs import publish
from hearthlog.operators.activity import active_programs, session_ids
from hearthlog.operators.collectors import connection_intervals, session_coverage_gaps
from hearthlog.operators.sessions import session_events, sessions_with_details
from hearthlog.plans.histories import (
    HISTORY_BYTES_SETTING,
    TASK_BYTES_SETTING,
    split_histories,
)
from hearthlog.queries.index import all_queries
from hearthlog.queries.workspace import copy_of_events
from hearthlog.session import materialize
from hearthlog.sources.capture import Capture
from tests.brute_force.basics import column_values, group_by
from tests.builders import (
    check_concurrently,
    make_event,
    events,
    collect_rows,
    get_executed_plan,
    create_session,
)
from tests.compare import assert_same_rows


def test_short_histories_are_sessionized_without_join(spark, odd_capture, capsys):
    plan = get_executed_plan(
        sessions_with_details(Capture(spark, odd_capture).events), capsys
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_sessionization_is_consistent_across_short_and_long_histories(
    spark, odd_capture, expected
):
    histories = group_by(
        collect_rows(Capture(spark, odd_capture).events), "appliance_id"
    )
    sizes = sorted(sum(128 + len(row["data"]) for row in rows) for _, rows in histories)
    mixed_df, sliced_df = (
        Capture(
            create_session(spark, {HISTORY_BYTES_SETTING: threshold}), odd_capture
        ).events
        for threshold in (sizes[len(sizes) * 3 // 4], 0)
    )
    split = split_histories(mixed_df)
    assert not split.short.isEmpty() and not split.long.isEmpty()
    columns = (
        "appliance_id",
        "event",
        "ts",
        "is_active",
        "run_id",
        "active_program",
        "session_id",
    )
    assert_same_rows(
        session_events(mixed_df).select(*columns),
        [row for row in expected.session_ids if row["appliance_id"]],
    )
    assert_same_rows(sessions_with_details(mixed_df), sessions_with_details(sliced_df))


def test_session_details_are_merged_without_exploding_items(spark, capsys):
    # Synthetic payloads with unusual formatting or deliberately malformed JSON.
    payloads = [' {"a":1,"b":{"x":"}"},"é":1e2}\n', '{"c":[1', "{ }", '{"a":9}{"d":2}']
    payloads += ['{"a":null,"\\u0062":{"y":"😀"}}']
    rows = [make_event("hob", 0, v.STATUS, {v.OPERATION_STATE: v.RUN})]
    rows += [
        make_event("hob", seconds, v.NOTIFY) | {"data": payload}
        for seconds, payload in enumerate(payloads, 1)
    ]
    sessions_df = sessions_with_details(events(spark.newSession(), rows[::-1]))
    assert "item_key" not in get_executed_plan(sessions_df, capsys)
    details = json.loads(sessions_df.first().session_details)
    assert details == {v.OPERATION_STATE: v.RUN, "a": None, "b": {"y": "😀"}, "é": 100}


def test_views_slice_only_long_histories(spark, odd_capture, expected, capsys):
    lengths = sorted(
        len(rows) for _, rows in group_by(expected.session_ids, "appliance_id")
    )
    session = create_session(
        spark, {HISTORY_BYTES_SETTING: 128 * lengths[len(lengths) * 3 // 4]}
    )
    publish.publish_views(copy_of_events(Capture(session, odd_capture)))
    for view in ("v_raw_events_active", "v_raw_events_session_id"):
        view_df = session.table(view).drop("data")
        assert_same_rows(view_df, expected.session_ids)
        assert "LeftAnti" in get_executed_plan(view_df, capsys)


def test_task_size_stays_bounded_for_many_events(spark):
    session = create_session(spark, {TASK_BYTES_SETTING: 130 * 1000})
    events_df = session.range(6000 * spark.sparkContext.defaultParallelism).selectExpr(
        "string(id DIV 10) AS appliance_id",
        "'NOTIFY' AS event",
        "timestamp_seconds(id) AS ts",
        "'{}' AS data",
    )
    sizes_df = (
        session_events(events_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max("session_id"))
    )
    assert max(column_values(collect_rows(sizes_df), "n")) < 1500


def check_task_sizes(query_name, spark, odd_capture, expected, capsys):
    result_df = all_queries()[query_name](
        create_session(spark, {TASK_BYTES_SETTING: 40_000}), odd_capture
    )
    assert_same_rows(result_df, getattr(expected, query_name))
    plan = get_executed_plan(result_df, capsys)
    n_tasks = int(
        re.search(
            r"hashpartitioning\(appliance_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
        )[1]
    )
    assert (
        n_tasks
        >= 128 * sum(bool(row["appliance_id"]) for row in expected.session_ids) / 40_000
    )
    assert plan.count("FileScan") == 1


def test_remaining_time_accuracy_uses_single_scan_and_bounded_tasks(
    spark, odd_capture, expected, capsys
):
    check_task_sizes("remaining_time_accuracy", spark, odd_capture, expected, capsys)


def test_session_outcomes_uses_single_scan_and_bounded_tasks(
    spark, odd_capture, expected, capsys
):
    check_task_sizes("session_outcomes", spark, odd_capture, expected, capsys)


def get_max_task_size(df, required_column):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max(required_column)
    )
    return max(column_values(collect_rows(sizes_df), "n"))


@pytest.mark.parametrize(
    "number, step", [(session_events, 1), (session_ids, 600), (active_programs, 600)]
)
def test_task_size_stays_bounded_for_long_history(spark, number, step):
    session = create_session(
        spark, {TASK_BYTES_SETTING: 130 * 1000, HISTORY_BYTES_SETTING: 130 * 250}
    )
    skewed_df = session.range(4000 * spark.sparkContext.defaultParallelism).selectExpr(
        "'oven' AS appliance_id",
        "'NOTIFY' AS event",
        f"timestamp_seconds(id * {step}) AS ts",
        "'{}' AS data",
    )
    assert get_max_task_size(number(materialize(skewed_df)), "is_active") < 2000


def test_task_size_stays_bounded_for_large_collector_log(spark, capsys):
    session = create_session(spark, {TASK_BYTES_SETTING: 128 * 1000})
    n_feeds = 400 * spark.sparkContext.defaultParallelism
    # Every feed is connected in the even hours, and has one session from 00:30 to 02:30.
    log_df = session.range(10 * n_feeds).selectExpr(
        "id AS entry_id",
        "id DIV 10 AS feed_id",
        "timestamp_seconds(id % 10 * 3600) AS ts",
        "IF(id % 2 = 0, 'opened', 'closed') AS action",
    )
    registry_df = session.range(n_feeds).selectExpr(
        "string(id) AS appliance_id", "id AS feed_id"
    )
    outcomes_df = registry_df.selectExpr(
        "appliance_id",
        "1L AS session_id",
        "'Eco' AS program",
        "'finished' AS outcome",
        "timestamp_seconds(1800) AS trigger_time",
        "timestamp_seconds(8000) AS end_time",
        "timestamp_seconds(9000) AS closed_at",
    )
    assert (
        get_max_task_size(
            connection_intervals(log_df, F.timestamp_seconds(F.lit(9 * 3600))), "until"
        )
        < 1000
    )
    gaps_df = session_coverage_gaps(outcomes_df, registry_df, log_df)
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)",
        get_executed_plan(gaps_df, capsys),
    )
    assert shuffles[0][1] == "REPARTITION_BY_NUM"
    assert min(int(n_tasks) for n_tasks, _ in shuffles) >= 7 * n_feeds / 1000
    assert column_values(collect_rows(gaps_df), "blind_seconds") == [3600] * n_feeds


def test_remaining_time_accuracy_reuses_session_partitioning_for_short_histories(
    spark, odd_capture, capsys
):
    plan = get_executed_plan(
        all_queries()["remaining_time_accuracy"](spark, odd_capture), capsys
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (2, 0)


def test_remaining_time_accuracy_is_consistent_across_short_and_long_histories(
    spark, odd_capture, expected
):
    histories = group_by(
        collect_rows(Capture(spark, odd_capture).events), "appliance_id"
    )
    sizes = sorted(sum(128 + len(row["data"]) for row in rows) for _, rows in histories)

    def check_with_threshold(threshold):
        session = create_session(spark, {HISTORY_BYTES_SETTING: threshold})
        result_df = all_queries()["remaining_time_accuracy"](session, odd_capture)
        assert_same_rows(result_df, expected.remaining_time_accuracy)

    check_concurrently(check_with_threshold, [sizes[len(sizes) * 3 // 4], 0])

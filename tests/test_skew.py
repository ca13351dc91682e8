"""Test that results are independent of partitioning and that hot keys are split across tasks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions.time import to_micros
from hearthlog.operators.activity import sessionize, extract_signals
from hearthlog.operators.alerts import alert_intervals
from hearthlog.operators.numbering import SIGNAL_COLUMNS
from hearthlog.operators.outages import outage_groups
from hearthlog.operators.state import state_history
from hearthlog.operators.throttle import throttle_within_slices, throttle_requests
from hearthlog.plans import slices
from hearthlog.plans.components import connected_components
from hearthlog.plans.joins import BROADCAST_SETTING, Lookup, explode_range
from hearthlog.plans.quantiles import exact_quantiles
from hearthlog.plans.slices import (
    SLICE_ROWS_SETTING,
    SLICE_SETTING,
    adaptive_slice_width,
)
from hearthlog.queries.index import all_queries
from hearthlog.sources.capture import Capture
from hearthlog.streaming.follow_ups import ThrottledRequests
from tests.brute_force import histories, reports
from tests.brute_force.basics import column_values, group_by, quantile
from tests.builders import (
    at,
    check_concurrently,
    make_event,
    events,
    collect_rows,
    table,
)
from tests.compare import assert_same_rows


def test_results_are_independent_of_slice_width(spark, odd_capture, expected):
    def check(slice_seconds):
        session = spark.newSession()
        session.conf.set(SLICE_SETTING, str(slice_seconds))
        events_df = Capture(session, odd_capture).events
        sessionized_df = sessionize(
            extract_signals(events_df).select(*SIGNAL_COLUMNS),
            adaptive_slice_width(events_df),
        )
        columns = (
            "appliance_id",
            "event",
            "ts",
            "is_active",
            "run_id",
            "active_program",
            "session_id",
        )
        assert_same_rows(sessionized_df.select(*columns), expected.session_ids)
        assert_same_rows(alert_intervals(events_df), expected.alert_intervals)
        assert_same_rows(state_history(events_df), expected.state_history)

    check_concurrently(check, [0.5, 20_000, 1e9])


@pytest.mark.parametrize("seconds_apart", [30, 0.01])
def test_sessionize_splits_hot_key_across_partitions_at_any_event_rate(
    spark, seconds_apart
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "500")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(40_000).selectExpr(
        "'oven' AS appliance_id",
        "'NOTIFY' AS event",
        f"timestamp_seconds(id * {seconds_apart}) AS ts",
        "id % 3 > 0 AS label",
        "string(id % 2) AS reported_program",
    )
    sessionized_df = sessionize(skewed_df, adaptive_slice_width(skewed_df))
    partition_counts_df = sessionized_df.groupBy(F.spark_partition_id()).agg(
        F.count("session_id").alias("n")
    )
    assert max(column_values(collect_rows(partition_counts_df), "n")) < 40_000 / 5


@pytest.mark.parametrize(
    "name", ["sessions", "session_details", "activity_state", "missed_pushes"]
)
def test_events_are_scanned_once_and_processed_in_jvm(spark, odd_capture, name, capsys):
    result_df = all_queries()[name](spark, odd_capture)
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_throttle_is_exact_for_continuous_candidates(spark):
    def check(case):
        min_seconds, arrow_batch_size = case
        rng, candidates = random.Random(min_seconds), []
        patterns = {
            "regular": ([7], 0),
            "ragged": ([1, 3, 50, 299], 0),
            "forced": ([1, 6, 100, 300, 50_000], 0.05),
        }
        for appliance_id, (steps, forced_fraction) in patterns.items():
            seconds = 0
            for _ in range(9000):
                seconds += rng.choice(steps)
                for event_type in rng.sample(
                    [v.EVENT, v.NOTIFY, v.PAIRED], rng.choice([1, 1, 3])
                ):
                    row = {
                        "appliance_id": appliance_id,
                        "kind": "status",
                        "ts": at(seconds),
                        "event": event_type,
                    }
                    candidates.append(row | {"forced": rng.random() < forced_fraction})
        session = spark.newSession()
        session.conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", str(arrow_batch_size)
        )
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        throttled_df = throttle_requests(
            table(session, ThrottledRequests.schema, candidates), min_seconds
        )
        assert_same_rows(throttled_df, histories.throttle(candidates, min_seconds))

    check_concurrently(
        check, [(0, 10_000), (7, 10_000), (300, 10_000), (300, 200), (300, 17)]
    )


def test_throttle_splits_one_hour_burst_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(360_000).selectExpr(
        "'oven' AS appliance_id",
        "'status' AS kind",
        "timestamp_millis(id * 10) AS ts",
        "'X' AS event",
        "false forced",
    )
    partition_counts_df = (
        throttle_within_slices(skewed_df, to_micros(300))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(column_values(collect_rows(partition_counts_df), "count")) < 360_000 / 4
    assert sorted(column_values(collect_rows(throttle_requests(skewed_df)), "ts")) == [
        to_micros(300 * n) for n in range(12)
    ]


def test_slice_width_is_measured_once_for_operators_sharing_events(
    spark, odd_capture, monkeypatch
):
    measured_dfs = []
    monkeypatch.setattr(
        slices,
        "_measure",
        lambda events_df, limit: measured_dfs.append(events_df) or to_micros(3600),
    )
    for name in (
        "session_gap_sensitivity",
        "state_at_session_start",
        "alerts_during_sessions",
    ):
        all_queries()[name](spark, odd_capture)
    assert len(measured_dfs) == 3


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, capsys, n_rows, is_broadcast
):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "1000")
    facts_df = session.range(500).selectExpr("id % 5 AS id", "id AS ts")
    joined_df = Lookup(session.range(n_rows), "id").join(facts_df)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert ("BroadcastHashJoin [id" in plan) is is_broadcast
    assert ("_salt" in plan) is ("bit_or" in plan) is not is_broadcast
    assert joined_df.count() == 500


def test_explode_range_returns_every_value_of_long_range(spark):
    exploded_df = explode_range(spark.range(5, 6), "id", "id + 10000", "number")
    assert sorted(column_values(collect_rows(exploded_df), "number")) == list(
        range(5, 10_006)
    )


def test_quantiles_are_exact_with_ties_nulls_and_null_groups(spark):
    rng = random.Random(0)
    rows = [
        {
            "name": rng.choice(["hot", "hot", "cold", None]),
            "value": rng.choice([None, 0.0, 3600.0, rng.gauss(0, 99)]),
        }
        for _ in range(999)
    ] + [{"name": "one", "value": -1.0}, {"name": "none", "value": None}]
    levels = {"least": 0.0, "low": 0.1, "median": 0.5, "high": 0.62, "greatest": 1.0}
    expected_rows = [
        key
        | {"n_values": len(members)}
        | {
            name: quantile(column_values(members, "value"), q)
            for name, q in levels.items()
        }
        for key, members in group_by(
            (row for row in rows if row["value"] is not None), "name"
        )
    ]
    assert_same_rows(
        exact_quantiles(
            table(spark, "name string, value double", rows), ["name"], "value", **levels
        ),
        expected_rows,
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(500, node) for node in range(501, 600)]
        + [(900, 901)]
    )
    labels = collect_rows(
        connected_components(
            table(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
        )
    )
    components = sorted(
        sorted(column_values(members, "node"))
        for _, members in group_by(labels, "component")
    )
    assert components == [list(range(151)), list(range(500, 600)), [900, 901]]


def test_outage_groups_are_independent_of_block_size(spark):
    def check(case):
        rng, disconnects, block_size = random.Random(case[0]), set(), case[1]
        for day in range(7):
            for size, spread in [(14, 2), (14, 9), (5, 5), (3, 4), (3, 4), (2, 6)]:
                start = day * 86_400 + rng.choice([-2, rng.randint(0, 80_000)])
                disconnects |= {
                    (name, start + rng.randint(0, 2 * spread) / 2)
                    for name in rng.choices(range(50), k=size)
                }
        times = sorted(seconds for _, seconds in disconnects)
        disconnects |= {
            (name, time + rng.randint(-4, 4))
            for name in ("flapper", "twitcher")
            for time in rng.sample(times, 6)
        }
        disconnects |= {
            (name, 5000 * i + 7) for name in ("flapper", "twitcher") for i in range(60)
        }
        rows = [
            make_event(f"unit-{name}", seconds, v.DISCONNECTED)
            for name, seconds in disconnects
        ]
        assert 10 < len(reports.group_outages(rows)) < 50
        assert_same_rows(
            outage_groups(events(spark, rows), block_size=block_size),
            reports.group_outages(rows),
        )

    check_concurrently(check, [(0, 1024), (4, 5)])


def test_outage_groups_handle_jittered_outages_and_flapping_appliance(spark):
    rng = random.Random(1)
    disconnects = [
        (f"unit-{n}", day * 86_400 - 2 + rng.uniform(0, 6))
        for day in (1, 3, 5)
        for n in range(500)
    ]
    disconnects += [
        ("flapper", day * 86_400 + step * 1.3)
        for day in (1, 3, 5)
        for step in range(-1000, 1000)
    ]
    rows = [
        make_event(appliance_id, seconds, v.DISCONNECTED)
        for appliance_id, seconds in disconnects
    ]
    assert_same_rows(
        outage_groups(events(spark, rows), block_size=100), reports.group_outages(rows)
    )


def test_fleet_wide_outages_are_not_expanded_into_pairs(spark):
    outages_df = spark.range(30_000).selectExpr("id", "explode(sequence(1, 3)) AS day")
    disconnects_df = outages_df.selectExpr(
        "string(id) AS appliance_id",
        "'DISCONNECTED' AS event",
        "timestamp_seconds(day * 90002 + id / 15000) AS ts",
    )
    groups_df = (
        outage_groups(disconnects_df)
        .groupBy("group_id", "group_size", "n_links")
        .count()
    )
    assert groups_df.collect() == [("0", 30_000, 29_999, 30_000)]

"""Tests that approximate aggregations stay within their error bounds."""

from collections import Counter

import pytest

from hearthlog import vocabulary as v
from hearthlog.operators.estimates import approx_active_appliances
from hearthlog.queries import appliances, feeds
from tests.brute_force.basics import (
    SECOND,
    column_values,
    micros_to_date,
    group_by,
    count_distinct,
)
from tests.builders import collect_rows


def test_approx_active_appliances_on_dirty_data(spark, odd_capture, expected):
    run_events = [
        row | {"day": micros_to_date(row["ts"])}
        for row in expected.heard
        if row["items"].get(v.OPERATION_STATE) == v.RUN
    ]
    actual = collect_rows(appliances.approx_active_appliances(spark, odd_capture))
    assert sorted(column_values(actual, "event_date")) == sorted(
        set(column_values(run_events, "day"))
    )
    for row in actual:
        for column, n_days in (("daily_active", 1), ("weekly_active", 7)):
            window_events = [
                event
                for event in run_events
                if 0 <= (row["event_date"] - event["day"]).days < n_days
            ]
            assert row[column] == pytest.approx(
                count_distinct(window_events, "appliance_id"), rel=0.05, abs=2
            )


def test_approx_active_appliances_at_high_cardinality(spark):
    run_events_df = spark.range(400_000).selectExpr(
        "string(id - id DIV 200000 * 50000) AS appliance_id",
        "timestamp_seconds(id DIV 200000 * 86400) AS ts",
        f"to_json(map('{v.OPERATION_STATE}', '{v.RUN}')) AS data",
    )
    last_day = (
        approx_active_appliances(run_events_df).orderBy("event_date").collect()[-1]
    )
    assert (last_day.daily_active, last_day.weekly_active) == pytest.approx(
        (200_000, 350_000), rel=0.02
    )


def test_approx_gap_quantiles_within_rank_error(spark, odd_capture, expected):
    gaps = [
        {
            "type": expected.listed_type(row["appliance_id"]),
            "seconds": (row["next"]["ts"] - row["ts"]) / SECOND,
        }
        for row in expected.heard
        if row["is_active"] and row["next"] and row["next"]["is_active"]
    ]
    gaps_by_type = {
        key["type"]: column_values(rows, "seconds")
        for key, rows in group_by(gaps, "type")
    }
    actual = collect_rows(appliances.approx_gap_quantiles(spark, odd_capture))
    assert set(column_values(actual, "appliance_type")) == set(gaps_by_type)
    for row in actual:
        gap_seconds = gaps_by_type[row["appliance_type"]]
        assert (row["n_gaps"], row["max_seconds"]) == (
            len(gap_seconds),
            max(gap_seconds),
        )
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert estimate in gap_seconds
            assert sum(gap <= estimate for gap in gap_seconds) >= (
                percentile - 0.5
            ) / 100 * len(gap_seconds)
            assert sum(gap < estimate for gap in gap_seconds) <= (
                percentile + 0.5
            ) / 100 * len(gap_seconds)


def test_approx_noisy_signals_finds_heavy_hitters(spark, odd_capture, expected):
    counts = Counter(
        (row["appliance_id"], key) for row in expected.events for key in row["items"]
    )
    actual = {
        (appliance, key): n
        for appliance, key, n in feeds.approx_noisy_signals(
            spark, odd_capture
        ).collect()
    }
    assert {
        signal for signal, n in counts.items() if n >= 0.002 * counts.total()
    } <= actual.keys()
    assert all(
        n == counts[signal] >= 0.001 * counts.total() for signal, n in actual.items()
    )

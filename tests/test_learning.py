"""Test that the models beat simple baselines on held-out data and are free of data leakage."""

import random
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.learning.alert_risk import predict_alert_risk
from hearthlog.learning.anomalies import unusual_sessions
from hearthlog.learning.appliance_types import classify_appliance_type
from hearthlog.learning.load_forecast import forecast_fleet_load
from hearthlog.operators.sessions import sessions
from hearthlog.queries import models
from hearthlog.queries.index import all_queries
from hearthlog.sources.capture import Capture
from tests.brute_force import BruteForce
from tests.brute_force.basics import (
    DAY,
    HOUR,
    SECOND,
    column_values,
    group_by,
    order_by,
    table_to_rows,
)
from tests.builders import at, make_event, events, collect_rows, run_concurrently, table
from tests.compare import assert_same_rows

MODEL_QUERIES = [
    name for name, query in all_queries().items() if query.__module__ == models.__name__
]


class HoldoutDataset:
    """A capture with its last week held out. Accuracy thresholds apply only when ``realistic`` is true."""

    def __init__(self, spark, folder, realistic):
        self.folder = folder
        self.realistic = realistic
        self.truth = BruteForce(folder)
        self.cutoff = max(column_values(self.truth.events, "ts")) - 7 * DAY
        self.results = run_concurrently(
            lambda name: getattr(models, name)(spark, folder).toArrow(), MODEL_QUERIES
        )


@pytest.fixture(scope="module", params=["dirty", "sample"])
def trial(request, spark, odd_capture, samples):
    return (
        HoldoutDataset(spark, odd_capture, False)
        if request.param == "dirty"
        else HoldoutDataset(spark, samples / "sf0.1", True)
    )


def test_usage_segments_have_lower_inertia_than_peak_hour_baseline(trial):
    result = trial.results["usage_segments"].result()
    profiles, baseline_rows = {}, []
    for key, session_rows in group_by(trial.truth.sessions, "appliance_id"):
        if len(session_rows) >= 5:
            counts = np.bincount(
                [row["trigger_time"] // HOUR % 24 for row in session_rows], minlength=24
            )
            profiles[key["appliance_id"]] = counts / len(session_rows)
            baseline_rows.append(
                key
                | {
                    "n_sessions": len(session_rows),
                    "peak_hour": counts.argmax(),
                    "segment": counts.argmax() // 6,
                }
            )
    assert_same_rows(result.drop_columns("segment"), baseline_rows)

    def compute_inertia(rows):
        clusters = [
            np.array([profiles[row["appliance_id"]] for row in members])
            for _, members in group_by(rows, "segment")
        ]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    actual_rows = table_to_rows(result)
    assert set(column_values(actual_rows, "segment")) <= {0, 1, 2, 3}
    assert compute_inertia(actual_rows) <= compute_inertia(baseline_rows) * (
        0.99 if trial.realistic else 1 + 1e-9
    )


def test_duration_predictions_beat_median_baseline(trial):
    result = trial.results["predict_session_duration"].result()
    session_rows = [
        row | {"actual_seconds": row["seconds"]}
        for row in trial.truth.typed_sessions
        if row["program"] is not None
    ]
    assert_same_rows(
        result.drop_columns("predicted_seconds"),
        [row for row in session_rows if row["trigger_time"] >= trial.cutoff],
    )
    predictions = table_to_rows(result)
    assert all(0 <= row["predicted_seconds"] < float("inf") for row in predictions)
    if trial.realistic:
        median_seconds = median(
            row["seconds"] for row in session_rows if row["end_time"] < trial.cutoff
        )
        mae = fmean(
            abs(row["actual_seconds"] - row["predicted_seconds"]) for row in predictions
        )
        assert mae <= 0.5 * fmean(
            abs(row["actual_seconds"] - median_seconds) for row in predictions
        )


def test_next_program_predictions_beat_previous_program_baseline(trial):
    result = trial.results["predict_next_program"].result()
    expected_rows = [
        transition
        | {
            "previous_program": transition["from_program"],
            "actual_program": transition["to_program"],
        }
        for transition in trial.truth.program_moves
        if transition["trigger_time"] >= trial.cutoff
    ]
    assert_same_rows(result.drop_columns("predicted_program"), expected_rows)
    predictions = table_to_rows(result)
    assert None not in column_values(predictions, "predicted_program")
    if trial.realistic:
        match_counts = Counter(
            column
            for row in predictions
            for column in row
            if row[column] == row["actual_program"]
        )
        assert (
            match_counts["predicted_program"] >= 1.3 * match_counts["previous_program"]
        )


def test_predicted_types_match_registry(trial):
    predictions = table_to_rows(trial.results["classify_appliance_type"].result())
    assert sorted(column_values(predictions, "appliance_id")) == sorted(
        set(column_values(trial.truth.heard, "appliance_id"))
    )
    assert all(
        row["listed_type"] == trial.truth.listed_type(row["appliance_id"])
        for row in predictions
    )
    assert set(column_values(predictions, "predicted_type")) <= set(
        column_values(trial.truth.appliance_registry, "appliance_type")
    )
    assert all(0 <= row["confidence"] <= 1 for row in predictions)
    if trial.realistic:
        assert (
            fmean(
                row["predicted_type"] == row["listed_type"]
                for row in predictions
                if row["listed_type"]
            )
            >= 0.9
        )


def test_appliance_label_does_not_leak_into_its_prediction(spark):
    events_df = events(
        spark,
        [
            make_event(f"unit-{n}", 0, v.NOTIFY, {f"key-{n % 2}": 1, "shared": 1})
            for n in range(12)
        ],
    )

    def predict_with_label(label):
        registry_rows = [
            {
                "appliance_id": f"unit-{n}",
                "appliance_type": ("Hob", "Oven")[n % 2] if n else label,
            }
            for n in range(12)
        ]
        registry_df = table(
            spark, "appliance_id string, appliance_type string", registry_rows
        )
        row = (
            classify_appliance_type(events_df, registry_df)
            .filter("appliance_id = 'unit-0'")
            .first()
        )
        return row.predicted_type, round(row.confidence, 9)

    assert predict_with_label("Oven") == predict_with_label("One of a kind")
    assert predict_with_label("Oven")[0] == "Hob"


def test_risk_scores_rank_alerted_appliances_higher(trial):
    result = trial.results["predict_alert_risk"].result()
    alert_counts = Counter(
        (row["appliance_id"], row["start_time"] >= trial.cutoff)
        for row in trial.truth.faults
    )
    known_ids = {
        row["appliance_id"] for row in trial.truth.heard if row["ts"] < trial.cutoff
    }
    expected_rows = [
        {
            "appliance_id": appliance_id,
            "n_past_alerts": alert_counts[appliance_id, False],
            "alerted": alert_counts[appliance_id, True] > 0,
        }
        for appliance_id in known_ids
    ]
    assert_same_rows(result.drop_columns("risk"), expected_rows)
    predictions = table_to_rows(result)
    assert all(0 <= row["risk"] <= 1 for row in predictions)
    if trial.realistic:
        positive_scores, negative_scores = (
            [row["risk"] for row in predictions if row["alerted"] is alerted]
            for alerted in (True, False)
        )
        assert (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2 >= 0.65


def test_load_forecast_beats_constant_baseline(trial):
    result = trial.results["forecast_fleet_load"].result()
    hourly_starts = Counter(row["start_time"] // HOUR for row in trial.truth.sessions)
    first_hour = trial.cutoff // HOUR
    expected_rows = [
        {"hour_start": hour * HOUR, "actual_starts": hourly_starts[hour]}
        for hour in range(first_hour, first_hour + 168)
    ]
    assert_same_rows(result.drop_columns("predicted_starts"), expected_rows)
    predictions = table_to_rows(result)
    assert all(0 <= row["predicted_starts"] < float("inf") for row in predictions)
    if trial.realistic:
        baseline = fmean(
            hourly_starts[hour] for hour in range(first_hour - 168, first_hour)
        )
        mae = fmean(
            abs(row["actual_starts"] - row["predicted_starts"]) for row in predictions
        )
        assert mae <= 0.6 * fmean(
            abs(row["actual_starts"] - baseline) for row in predictions
        )


def test_predictions_ignore_events_after_cutoff(spark, odd_capture):
    events_df = Capture(spark, odd_capture).events
    cutoff = F.timestamp_micros(F.lit(at(2 * DAY / SECOND)))
    train_df = events_df.filter(F.col("ts") < cutoff)
    forecast_df = forecast_fleet_load(sessions(events_df), cutoff).drop("actual_starts")
    assert_same_rows(forecast_df, forecast_fleet_load(sessions(train_df), cutoff))
    assert_same_rows(
        predict_alert_risk(events_df, cutoff).drop("alerted"),
        predict_alert_risk(train_df, cutoff),
    )


def test_every_session_is_ranked_and_anomaly_rate_is_low(trial):
    result = trial.results["unusual_sessions"].result()
    assert_same_rows(
        result.select(["appliance_id", "session_id", "program", "start_time"]),
        trial.truth.sessions,
    )
    if trial.realistic:
        assert 0 < fmean(column_values(table_to_rows(result), "is_unusual")) < 0.05


def test_injected_anomalies_rank_first_with_correct_cause(spark):
    rng, rows = random.Random(0), []

    def add_bake_session(appliance_id, minutes=40, heat=180, pauses=0, step=2):
        end_minute = minutes + rng.randint(-3, 3)
        rows.append(make_event(appliance_id, -1, v.CONNECTED))
        rows.append(
            make_event(
                appliance_id,
                0,
                v.STATUS,
                {v.OPERATION_STATE: v.RUN, v.ACTIVE_PROGRAM: "Oven.Program.Bake"},
            )
        )
        rows.extend(
            make_event(
                appliance_id, 60 * n, v.NOTIFY, {"Heat": heat + rng.randint(-9, 9)}
            )
            for n in [*range(1, end_minute, step), end_minute]
        )
        rows.extend(
            make_event(appliance_id, 90 + n, v.STATUS, {v.OPERATION_STATE: v.PAUSE})
            for n in range(pauses)
        )

    for i in range(60):
        add_bake_session(f"oven-{i}")
    add_bake_session("duration_seconds", minutes=400)
    add_bake_session("mean Heat", heat=30)
    rows.append(make_event("mean Heat", 100, v.NOTIFY, {"Heat": 185}))
    add_bake_session("peak Heat")
    rows.append(make_event("peak Heat", 100, v.NOTIFY, {"Heat": 320}))
    add_bake_session("n_pauses", pauses=6)
    add_bake_session("longest_silence_seconds", step=30)

    ranked_rows = order_by(collect_rows(unusual_sessions(events(spark, rows))), "rank")
    scores = column_values(ranked_rows, "score")
    assert column_values(ranked_rows, "rank") == [
        1 + sum(other > score for other in scores) for score in scores
    ]
    assert column_values(ranked_rows, "is_unusual") == [True] * 5 + [False] * 60
    assert column_values(ranked_rows[:5], "main_cause") == column_values(
        ranked_rows[:5], "appliance_id"
    )


@pytest.mark.parametrize("rare_minutes", [[25, 27, 300], [900]])
def test_anomalous_session_of_rare_program_ranks_first(spark, rare_minutes):
    normal_sessions = [
        (program, minutes + n % 5)
        for program, minutes in (("Bake", 40), ("Warm", 15))
        for n in range(20)
    ]
    rows = [
        make_event(f"oven-{i}", 60 * minute, v.STATUS, {v.ACTIVE_PROGRAM: program})
        for i, (program, minutes) in enumerate(
            normal_sessions + [("Rare", minutes) for minutes in rare_minutes]
        )
        for minute in range(minutes + 1)
    ]
    rows += [
        make_event(appliance_id, -1, v.CONNECTED)
        for appliance_id in set(column_values(rows, "appliance_id"))
    ]
    top_row, *other_rows = order_by(
        collect_rows(unusual_sessions(events(spark, rows))), "rank"
    )
    assert (top_row["observed"], top_row["is_unusual"]) == (60 * rare_minutes[-1], True)
    assert not any(column_values(other_rows, "is_unusual"))

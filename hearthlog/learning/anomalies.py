"""Detect anomalous sessions by scoring them against per-program baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions import json
from hearthlog.functions.time import seconds_between
from hearthlog.operators.items import ITEMS
from hearthlog.operators.sessions import (
    SESSION_KEY,
    merged_bounds,
    session_events,
    aggregate_sessions,
)
from hearthlog.plans.joins import salted_join
from hearthlog.plans.timeline import Timeline, running_sum
from hearthlog.session import materialize

_SESSION_COLUMNS = (*SESSION_KEY, "program", "start_time")

# Session-level metrics and the minimum spread of each. The floor keeps a near-constant metric from dominating the
# score. Sensor metrics use a floor of 1.0.
_MIN_SPREADS = {
    "duration_seconds": 30.0,
    "longest_silence_seconds": 300.0,
    "n_pauses": 0.5,
}
_MIN_RELATIVE_SPREAD = 0.05

# Metrics for which only high values are anomalous.
_UPPER_TAIL_METRICS = ("longest_silence_seconds", "n_pauses")

# Distance of p10 and p90 from the median of a normal distribution, in standard deviations.
_P90_Z_SCORE = 1.2816


def unusual_sessions(events: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score and rank each session by its deviation from other sessions of the same program.

    The metrics are duration, longest gap between events, pause count, and the mean and peak of each sensor. Each
    metric gets an outlier-robust z-score based on the program's median and the spread on that side of the median.
    ``score`` is the L2 norm of the z-scores. ``main_cause`` is the metric with the largest z-score, reported with its
    ``observed`` and ``typical`` values, and ``is_unusual`` is true if that z-score is at least ``threshold``. Program
    baselines are shrunk towards the fleet baseline, more strongly for small samples, so that a program with a single
    session can still be scored.
    """
    metrics = materialize(_compute_session_metrics(events))
    cause_expr = "struct(deviation, peers.measure AS main_cause, observed, deciles[1] AS typical)"
    scored = materialize(
        salted_join(
            metrics, _compute_peer_deciles(metrics), "peers", "left", SESSION_KEY
        )
        .withColumn("deviation", _robust_z_score())
        .groupBy(*_SESSION_COLUMNS)
        .agg(
            F.expr("round(sqrt(coalesce(sum(deviation * deviation), 0)), 6) AS score"),
            F.expr(f"max(IF(deviation > 0, {cause_expr}, NULL)) AS worst"),
        )
    )
    # Compute the global rank over narrow score buckets to avoid a single-partition window.
    score_counts = (
        scored.groupBy("score").count().withColumn("fleet", F.isnotnull("score"))
    )
    score_order = Timeline(
        ["fleet"], ["score"], "floor(log1p(score) * 4096)", backwards=True
    )
    ranks = score_order.scan(score_counts, through=running_sum("count")).selectExpr(
        "score", "through - count + 1 AS rank"
    )
    ranked = salted_join(scored, ranks, "score", spread_by=SESSION_KEY)
    is_unusual = (
        (F.col("worst.deviation") >= threshold).eqNullSafe(True).alias("is_unusual")
    )
    return ranked.select(
        "rank",
        *_SESSION_COLUMNS,
        "score",
        is_unusual,
        "worst.main_cause",
        "worst.observed",
        "worst.typical",
    )


def _compute_peer_deciles(metrics: DataFrame) -> DataFrame:
    """Compute ``deciles`` (p10, p50 and p90) for each ``peers`` group.

    With ten sessions or fewer, the outer deciles fall on the extremes and an outlier would mask itself, so deciles
    closer to the median are used instead. Blending in the fleet deciles compensates for small samples. The fleet
    weight is 1 / n^2 for n sessions, because variance between programs far exceeds variance within a program.
    """
    deciles = F.percentile_approx("observed", [decile / 10 for decile in range(1, 10)])
    peer_deciles = metrics.groupBy("peers").agg(
        deciles.alias("own"), F.count("*").alias("n")
    )
    fleet_deciles = metrics.groupBy("peers.measure").agg(deciles.alias("fleet"))
    index_exprs = {
        1: "least(5, 10 DIV n + 1)",
        5: "5",
        9: "greatest(5, 10 * (n - 1) DIV n)",
    }
    blend_exprs = (
        f"element_at(own, int({index_expr})) * (1 - pow(n, -2)) + element_at(fleet, {decile}) * pow(n, -2)"
        for decile, index_expr in index_exprs.items()
    )
    joined = salted_join(
        peer_deciles.withColumn("measure", F.col("peers.measure")),
        fleet_deciles,
        "measure",
        spread_by=["peers"],
    )
    return joined.selectExpr("peers", f"array({', '.join(blend_exprs)}) AS deciles")


def _robust_z_score() -> Column:
    """Return the absolute z-score of ``observed``, with location and scale estimated from the peer ``deciles``."""
    metric = F.col("peers.measure")
    p10, median, p90 = (F.col("deciles")[i] for i in range(3))
    residual = F.col("observed") - median
    min_spreads = F.create_map(
        *(F.lit(item) for entry in _MIN_SPREADS.items() for item in entry)
    )
    spread = F.greatest(
        F.when(residual < 0, median - p10).otherwise(p90 - median) / _P90_Z_SCORE,
        F.abs(median) * _MIN_RELATIVE_SPREAD,
        F.coalesce(F.try_element_at(min_spreads, metric), F.lit(1.0)),
    )
    return F.when(metric.isin(*_UPPER_TAIL_METRICS) & (residual < 0), 0.0).otherwise(
        F.abs(residual) / spread
    )


def _compute_session_metrics(events: DataFrame) -> DataFrame:
    """Return one row per session and metric, with the ``observed`` value and its ``peers`` group key."""
    is_pause = (
        F.col("operation_state").eqNullSafe(v.PAUSE) & (F.col("event") == v.STATUS)
    ).alias("pauses")
    active_events = session_events(events, "data", is_pause).filter("is_active")
    continues_session = F.col("was_active") & F.col("session_id").eqNullSafe(
        F.col("previous_session_id")
    )
    gap_seconds = F.when(
        continues_session, seconds_between("previous_ts", "ts")
    ).otherwise(0.0)
    # Exclude options and settings, which are user input rather than sensor readings.
    is_reading = f"NOT contains(key, '{v.OPTION_KEY_FRAGMENT}') AND NOT contains(key, '{v.SETTING_KEY_FRAGMENT}')"
    sensor_stats = (
        active_events.select(
            "*",
            gap_seconds.alias("silence"),
            F.expr(f"explode({ITEMS}) AS (key, value)"),
        )
        .withColumn(
            "reading", F.expr(f"IF({is_reading}, {json.number('value')}, NULL)")
        )
        .groupBy(*SESSION_KEY, F.expr("IF(reading IS NULL, NULL, key) AS sensor"))
        .agg(
            *merged_bounds(),
            F.avg("reading").alias("mean"),
            F.max("reading").alias("peak"),
            F.max("silence").alias("silence"),
            F.count_if(F.col("pauses") & (F.col("key") == v.OPERATION_STATE)).alias(
                "n_pauses"
            ),
        )
    )
    sensor_structs = ", ".join(
        f"struct('{name} ' || sensor AS measure, {name} AS observed)"
        for name in ("mean", "peak")
    )
    session_structs = ", ".join(
        f"struct('{name}' AS measure, double({name}) AS observed)"
        for name in _MIN_SPREADS
    )
    session_stats = aggregate_sessions(
        sensor_stats,
        F.expr(
            f"flatten(collect_list(IF(sensor IS NULL, NULL, array({sensor_structs})))) AS readings"
        ),
        F.max("silence").alias("longest_silence_seconds"),
        F.sum("n_pauses").alias("n_pauses"),
    )
    return (
        session_stats.withColumn(
            "duration_seconds", seconds_between("start_time", "end_time")
        )
        .selectExpr(
            *_SESSION_COLUMNS, f"inline(concat(array({session_structs}), readings))"
        )
        .select(
            *_SESSION_COLUMNS, F.struct("program", "measure").alias("peers"), "observed"
        )
    )

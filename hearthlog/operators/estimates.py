"""Approximate fleet-wide dashboard metrics that accept a bounded error in exchange for small, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions.time import seconds_between, utc_date
from hearthlog.operators.activity import label_activity
from hearthlog.operators.items import (
    ITEMS,
    explode_matching_items,
    filter_appliance_events,
)
from hearthlog.plans.joins import salted_join
from hearthlog.plans.timeline import Timeline, last_non_null, previous

# 2^16 HyperLogLog registers give a standard error of 0.4% in 32 kB.
_SKETCH_BITS = 16

# The relative rank error of an approximate quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def approx_active_appliances(events: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day active appliance counts from one HyperLogLog sketch per day."""
    running = explode_matching_items(
        filter_appliance_events(events), v.OPERATION_STATE
    ).filter((F.col("item_key") == v.OPERATION_STATE) & (F.col("item_value") == v.RUN))
    daily_sketches = running.groupBy(utc_date("ts").alias("day")).agg(
        F.hll_sketch_agg("appliance_id", _SKETCH_BITS).alias("ids")
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.date_add("day", "age").alias("event_date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("ids"))).alias(
                "daily_active"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("weekly_active"),
        )
        .filter("daily_active IS NOT NULL")
    )


def approx_gap_quantiles(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimate inter-event gap quantiles for running appliances by type, to validate the session gap threshold."""
    history = Timeline.of_events(events).scan(
        label_activity(filter_appliance_events(events)),
        was_active=last_non_null("label", inclusive=False),
        since=previous("ts"),
    )
    gaps = history.filter("was_active AND label IS NOT FALSE").select(
        "appliance_id", "ts", seconds_between("since", "ts").alias("seconds")
    )
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        salted_join(
            gaps,
            registry.select("appliance_id", "appliance_type"),
            "appliance_id",
            "left",
        )
        .groupBy("appliance_type")
        .agg(
            F.count("*").alias("n_gaps"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
            quantiles[2].alias("p99_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def approx_noisy_signals(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the (appliance, key) pairs that account for at least ``min_share`` of all items.

    Partial aggregation reduces the items to one counter per pair before the shuffle, much as a sketch would, so the
    estimates are in fact exact.
    """
    counts = (
        events.selectExpr("appliance_id", f"explode(map_keys({ITEMS})) AS item_key")
        .groupBy("appliance_id", "item_key")
        .agg(F.count("*").alias("estimated_items"))
    )
    return counts.filter(
        F.col("estimated_items")
        >= counts.agg(F.sum("estimated_items")).scalar() * min_share
    )

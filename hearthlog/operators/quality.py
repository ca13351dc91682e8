"""Data quality checks: duplicates, archive reconciliation, payload key profiling and missed pushes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.time import utc_date
from hearthlog.operators.items import (
    explode_items,
    item_digest,
    filter_appliance_events,
)
from hearthlog.operators.payloads import normalize_events
from hearthlog.plans.timeline import Timeline, previous
from hearthlog.schemas import EVENT_KEY
from hearthlog.vocabulary import STATUS_REQUEST


def duplicate_conflicts(envelopes: DataFrame) -> DataFrame:
    """Find duplicated events and count how many of their envelopes differ from the one that is kept."""
    variants = (
        normalize_events(envelopes)
        .groupBy(*EVENT_KEY, item_digest("data"))
        .agg(
            F.count("*").alias("n"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return (
        variants.groupBy(*EVENT_KEY)
        .agg(
            F.sum("n").alias("n_envelopes"),
            F.min("first_seq").alias("kept_seq"),
            F.max("last_seq").alias("last_seq"),
            (F.sum("n") - F.min_by("n", "first_seq")).alias("n_conflicting"),
        )
        .filter("n_envelopes > 1")
    )


def reconcile_archive(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the events per appliance and day that match, differ, or exist in only one of the two datasets."""
    joined = archived.select(*EVENT_KEY, F.col("data").alias("archived")).join(
        stored.select(*EVENT_KEY, F.col("data").alias("stored")),
        list(EVENT_KEY),
        "full",
    )
    match_status = (
        F.when(F.isnull("stored"), "archive_only")
        .when(F.isnull("archived"), "table_only")
        .when(item_digest("archived") == item_digest("stored"), "equal")
        .otherwise("different")
    )
    statuses = ("equal", "different", "archive_only", "table_only")
    return (
        joined.select(
            "appliance_id",
            utc_date("ts").alias("event_date"),
            match_status.alias("verdict"),
        )
        .groupBy("appliance_id", "event_date")
        .agg(
            *(
                F.count_if(F.col("verdict") == name).alias(f"n_{name}")
                for name in statuses
            )
        )
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Profile payload keys and value types per event type, to detect new, rare and mistyped keys."""
    return (
        explode_items(events)
        .groupBy("event", "item_key", "value_type")
        .agg(
            F.count("*").alias("n_items"),
            F.count_distinct("appliance_id").alias("n_appliances"),
            F.count_distinct("item_value").alias("n_values"),
            F.max(F.length("item_value")).cast("long").alias("max_length"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def missed_pushes(events: DataFrame) -> DataFrame:
    """Count the status polls per appliance and key that differ from the last known value.

    Every change should have been pushed, so each mismatch indicates a missed push.
    """
    items = explode_items(filter_appliance_events(events)).select(
        "appliance_id", "item_key", "ts", "event", "item_value"
    )
    history = Timeline.of_events(events, "item_key").scan(
        items, known=previous(F.struct("item_value"))
    )
    is_mismatch = ~F.col("item_value").eqNullSafe(F.col("known.item_value"))
    return (
        history.filter((F.col("event") == STATUS_REQUEST) & F.isnotnull("known"))
        .groupBy("appliance_id", "item_key")
        .agg(
            F.count("*").alias("n_checks"),
            F.count_if(is_mismatch).alias("n_misses"),
            F.max(F.when(is_mismatch, F.col("ts"))).alias("last_miss"),
        )
    )

"""Feed health metrics: event counts, idle timeouts, poll errors, late arrivals and clock skew."""

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions import json
from hearthlog.functions.time import (
    DAY,
    SECOND,
    timestamp_literal,
    epoch_day_to_date,
    epoch_seconds_to_timestamp,
    micros_between,
    micros_in_period,
    period_index,
    overlapping_periods,
    seconds_between,
    to_micros,
)
from hearthlog.operators.decoding import OK, parse_stream_frames, decode_valid_frames
from hearthlog.operators.registry import current_listings
from hearthlog.plans.quantiles import exact_quantiles
from hearthlog.plans.timeline import (
    Timeline,
    following,
    run_end,
    run_number,
    running_max,
)

# Slices per core across the interquartile range of ``seq``. The same slice width applies outside that range.
_ARRIVAL_SLICES_PER_CORE = 8


def count_events(envelopes: DataFrame) -> DataFrame:
    """Count envelopes as ``n`` per appliance and event type, including duplicates and invalid payloads.

    Supports streaming DataFrames.
    """
    return envelopes.groupBy("appliance_id", "event").agg(F.count("*").alias("n"))


def event_counts(envelopes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``count_events`` zero-filled for keep-alives and for event types a registered appliance has not sent."""
    per_appliance = registry.select(
        "appliance_id", F.explode(F.lit(list(v.APPLIANCE_KINDS))).alias("event")
    )
    per_feed = registry.sparkSession.range(1).select(F.lit(v.KEEP_ALIVE).alias("event"))
    return (
        envelopes.select("appliance_id", "event", F.lit(True).alias("received"))
        .unionByName(per_appliance, allowMissingColumns=True)
        .unionByName(per_feed, allowMissingColumns=True)
        .groupBy("appliance_id", "event")
        .agg(F.count("received").alias("n"))
    )


def feed_status(
    frames: DataFrame, listings: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Return the age of each feed's last pushed event (-1 if none) and the size of its current appliance listing.

    Ages are measured against ``as_of``, which defaults to the latest frame timestamp so the report is reproducible.
    """
    reference_ts = (
        frames.agg(F.max(epoch_seconds_to_timestamp("received_at"))).scalar()
        if as_of is None
        else as_of
    )
    event_times = parse_stream_frames(frames).select(
        "feed_id", F.when(F.col("status") == OK, F.col("ts")).alias("ts")
    )
    appliance_counts = current_listings(listings).select(
        "feed_id", F.size("entries").cast("long").alias("n_appliances")
    )
    return (
        event_times.unionByName(appliance_counts, allowMissingColumns=True)
        .unionByName(listings.select("feed_id"), allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(
            F.max("ts").alias("last_event"), F.max("n_appliances").alias("n_appliances")
        )
        .select(
            "feed_id",
            seconds_between("last_event", reference_ts).alias(
                "seconds_since_last_event"
            ),
            "n_appliances",
        )
        .fillna({"seconds_since_last_event": -1, "n_appliances": 0})
    )


def heartbeat_spans(
    pushed_events: DataFrame, timeout_seconds: float = v.IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate pushed events into spans, ``heard_from`` to ``heard_until``, too short to contain an idle timeout.

    Each feed has at most one span per timeout-length bucket, regardless of event volume.
    """
    return (
        pushed_events.groupBy(
            "feed_id", period_index("ts", to_micros(timeout_seconds)).alias("period")
        )
        .agg(F.min("ts").alias("heard_from"), F.max("ts").alias("heard_until"))
        .drop("period")
    )


def feed_silences(
    frames: DataFrame, timeout_seconds: float = v.IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Return gaps longer than the idle timeout in which a feed pushed no events or keep-alives."""
    feed_window = Window.partitionBy("feed_id").orderBy("heard_from")
    return (
        heartbeat_spans(decode_valid_frames(frames), timeout_seconds)
        .select(
            "feed_id",
            F.lag("heard_until").over(feed_window).alias("silence_start"),
            F.col("heard_from").alias("silence_end"),
        )
        .filter(
            micros_between("silence_start", "silence_end") > to_micros(timeout_seconds)
        )
        .withColumn("silence_seconds", seconds_between("silence_start", "silence_end"))
    )


def daily_feed_uptime(
    frames: DataFrame, timeout_seconds: float = v.IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute the connection timeout count and uptime ratio per feed and day.

    A feed is observed from its first frame to the latest frame of any feed. Gaps longer than the idle timeout count as
    downtime, including an ongoing gap, and each timeout is attributed to the day its gap began. Future timestamps are
    clamped to the current time; otherwise a badly skewed clock would add a row for every day up to its timestamp.
    """
    current_ts = timestamp_literal(time.time_ns() // 1000)
    spans = heartbeat_spans(
        decode_valid_frames(frames).withColumn("ts", F.least("ts", current_ts)),
        timeout_seconds,
    )
    latest_ts = spans.agg(F.max(F.greatest("heard_from", "heard_until"))).scalar()
    next_span_start = F.lead("heard_from").over(
        Window.partitionBy("feed_id").orderBy("heard_from")
    )
    day = F.col("day")
    timed_out = micros_between("heard_until", "end") > to_micros(timeout_seconds)
    downtime_micros = F.when(
        timed_out,
        F.greatest(micros_in_period("heard_until", "end", day, DAY), F.lit(0)),
    ).otherwise(0)
    return (
        spans.withColumn("end", next_span_start)
        .withColumn("end", F.coalesce("end", latest_ts))
        .withColumn("day", F.explode(overlapping_periods("heard_from", "end", DAY)))
        .groupBy("feed_id", epoch_day_to_date(day).alias("event_date"))
        .agg(
            F.count_if(timed_out & (period_index("heard_until", DAY) == day)).alias(
                "n_timeouts"
            ),
            (F.sum(micros_in_period("heard_from", "end", day, DAY)) / SECOND).alias(
                "observed_seconds"
            ),
            (F.sum(downtime_micros) / SECOND).alias("silent_seconds"),
        )
        .withColumn(
            "uptime",
            1
            - F.coalesce(F.try_divide("silent_seconds", "observed_seconds"), F.lit(0)),
        )
    )


def request_error_rates(responses: DataFrame) -> DataFrame:
    """Compute the distribution of wrapped responses by status and error key for each feed and request type."""
    counts = responses.groupBy("feed_id", "event", "status", "error_key").agg(
        F.count("*").alias("n_responses"),
        F.count_distinct("appliance_id").alias("n_appliances"),
    )
    total_responses = F.sum("n_responses").over(Window.partitionBy("feed_id", "event"))
    return counts.withColumn("share", F.col("n_responses") / total_responses)


def rate_limit_episodes(responses: DataFrame) -> DataFrame:
    """Group consecutive rate-limit errors in each feed's wrapped responses into episodes."""
    valid_responses = responses.filter("status IN ('data', 'error')").select(
        "feed_id",
        "ts",
        "response_id",
        "appliance_id",
        F.col("error_key").eqNullSafe(v.RATE_LIMITED).alias("refused"),
    )
    timeline = Timeline(["feed_id"], ("ts", "response_id"))
    runs = timeline.scan(
        valid_responses, run=run_number("refused"), next_ts=following("ts")
    )
    # Rate-limited and non-rate-limited runs alternate, so every second run is an episode.
    return (
        runs.filter("refused")
        .groupBy("feed_id", F.expr("(run + 1) DIV 2").alias("episode_no"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_responses"),
            F.count_distinct("appliance_id").alias("n_appliances"),
            run_end("next_ts").alias("recovered_at"),
        )
    )


def late_arrivals(
    envelopes: DataFrame, refresh_seconds: float = v.REFRESH_SECONDS
) -> DataFrame:
    """Summarize envelope lateness per feed, relative to the running maximum timestamp in arrival order.

    Envelopes more than ``refresh_seconds`` late cause already published sessions to be rewritten.
    """
    seq_p25, seq_p75 = envelopes.agg(
        F.percentile_approx("seq", [0.25, 0.75], 100)
    ).first()[0] or (0, 0)
    n_slices = (
        envelopes.sparkSession.sparkContext.defaultParallelism
        * _ARRIVAL_SLICES_PER_CORE
    )
    slice_width = (seq_p75 - seq_p25) // n_slices + 1
    timestamped = envelopes.select(
        "feed_id", "seq", epoch_seconds_to_timestamp("received_at").alias("ts")
    ).filter("ts IS NOT NULL")
    arrivals = Timeline(["feed_id"], ["seq"], f"seq DIV {slice_width}").scan(
        timestamped, newest=running_max("ts")
    )
    lateness = micros_between("ts", "newest")
    return arrivals.groupBy("feed_id").agg(
        F.count("*").alias("n_envelopes"),
        F.count_if(lateness > 0).alias("n_late"),
        F.count_if(lateness > to_micros(refresh_seconds)).alias("n_past_refresh"),
        (F.max(lateness) / SECOND).alias("max_late_seconds"),
    )


def device_clock_skew(envelopes: DataFrame) -> DataFrame:
    """Summarize clock skew per appliance: pushed item timestamp minus collector receive time, in seconds."""
    entries = json.extract_records(
        f"try_variant_get({json.parse('data')}, '$.items')", "timestamp"
    )
    readings = (
        envelopes.filter(
            (F.col("appliance_id") != v.NO_APPLIANCE) & F.isnotnull("received_at")
        )
        .selectExpr("appliance_id", "received_at", f"explode({entries}) AS entry")
        .selectExpr(
            "appliance_id", f"{json.number('entry.timestamp')} - received_at AS skew"
        )
    )
    quantiles = exact_quantiles(
        readings, ["appliance_id"], "skew", min_skew=0.0, median_skew=0.5, max_skew=1.0
    )
    return quantiles.withColumnRenamed("n_values", "n_readings")

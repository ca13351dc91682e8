"""Queries for feed health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.jobs.ingest import extract_archived_events, classify_lines
from hearthlog.operators import collectors, estimates, health, quality
from hearthlog.operators.decoding import deduplicate_responses
from hearthlog.operators.registry import appliance_registry
from hearthlog.operators.sessions import session_outcomes
from hearthlog.sources.capture import Capture


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count envelopes per appliance and event type, including zero counts for registered appliances."""
    capture = Capture(spark, folder)
    return health.event_counts(
        capture.envelopes, appliance_registry(capture.appliance_listings)
    )


def feed_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's appliance count and the time since its last pushed event."""
    capture = Capture(spark, folder)
    return health.feed_status(capture.frames, capture.appliance_listings)


def feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each feed that exceed the idle timeout."""
    return health.feed_silences(Capture(spark, folder).frames)


def daily_collector_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report each collector's disconnects, token refreshes, starts, connected time and uptime per day."""
    return collectors.daily_collector_health(Capture(spark, folder).collector_log)


def session_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that overlap a gap in collector coverage."""
    capture = Capture(spark, folder)
    outcomes = session_outcomes(capture.events)
    registry = appliance_registry(capture.appliance_listings)
    return collectors.session_coverage_gaps(outcomes, registry, capture.collector_log)


def daily_feed_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the timeout count and uptime ratio per feed and day."""
    return health.daily_feed_uptime(Capture(spark, folder).frames)


def request_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report poll failure rates and errors per feed and request type."""
    return health.request_error_rates(
        deduplicate_responses(Capture(spark, folder).responses)
    )


def rate_limit_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals in which a feed's polls exceeded the rate limit."""
    return health.rate_limit_episodes(
        deduplicate_responses(Capture(spark, folder).responses)
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lateness of out-of-order envelopes per feed."""
    return health.late_arrivals(Capture(spark, folder).envelopes)


def device_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure clock skew between each appliance and the collector."""
    return health.device_clock_skew(Capture(spark, folder).envelopes)


def reconcile_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing or mismatched events between the archive and the event table."""
    capture = Capture(spark, folder)
    return quality.reconcile_archive(
        extract_archived_events(classify_lines(capture.archive_lines)), capture.events
    )


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate events and any conflicts between their payloads."""
    return quality.duplicate_conflicts(Capture(spark, folder).envelopes)


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the payload keys and value types in the stored events."""
    return quality.payload_key_profile(Capture(spark, folder).events)


def missed_pushes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the status polls that indicate a missed push event."""
    return quality.missed_pushes(Capture(spark, folder).events)


def approx_noisy_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: (appliance, key) pairs that account for a large share of all items."""
    return estimates.approx_noisy_signals(Capture(spark, folder).events)

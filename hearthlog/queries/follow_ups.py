"""Queries for the follow-up requests triggered by captured events."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.operators import requests, throttle
from hearthlog.operators.decoding import deduplicate_responses
from hearthlog.operators.registry import appliance_registry, program_catalog
from hearthlog.session import materialize
from hearthlog.sources.capture import Capture


def _targets(capture: Capture) -> DataFrame:
    registry = appliance_registry(capture.appliance_listings)
    catalog = program_catalog(capture.program_listings)
    return materialize(requests.request_targets(registry, catalog))


def _candidates(triggers: DataFrame, targets: DataFrame) -> DataFrame:
    return requests.request_candidates(
        triggers.unionByName(requests.initial_triggers(targets)), targets
    )


def derive_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Derive follow-up request triggers from the stored events."""
    return requests.derive_triggers(Capture(spark, folder).events)


def initial_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Generate triggers to fully poll every registered appliance at collector startup."""
    return requests.initial_triggers(
        appliance_registry(Capture(spark, folder).appliance_listings)
    )


def request_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Expand all triggers into the individual requests that each appliance supports."""
    capture = Capture(spark, folder)
    return _candidates(requests.derive_triggers(capture.events), _targets(capture))


def throttle_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the throttle to the full history and return the requests that were due."""
    return throttle.throttle_requests(request_candidates(spark, folder))


def request_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute when each due request can be sent."""
    capture = Capture(spark, folder)
    targets = _targets(capture)
    due_requests = throttle.throttle_requests(
        _candidates(requests.derive_triggers(capture.events), targets)
    )
    return requests.request_pacing(due_requests, targets)


def request_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each due request from the captured frames received a response, and measure the latency."""
    capture = Capture(spark, folder)
    due_requests = throttle.throttle_requests(
        _candidates(requests.frame_triggers(capture.frames), _targets(capture))
    )
    return requests.request_fulfilment(
        due_requests, deduplicate_responses(capture.responses)
    )

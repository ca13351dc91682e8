"""Queries for appliance listings, state and availability."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.jobs.ingest import load_registry
from hearthlog.jobs.publish import refresh_state_history
from hearthlog.operators import estimates, registry, state
from hearthlog.operators.sessions import sessions
from hearthlog.queries.workspace import empty_store
from hearthlog.sources.capture import Capture


def appliance_registry(spark: SparkSession, folder: str) -> DataFrame:
    """List registered appliances and their types, quarantining invalid listings."""
    return load_registry(
        Capture(spark, folder).appliance_listings, empty_store(spark).quarantine
    )


def program_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the programs available on each appliance."""
    return registry.program_catalog(Capture(spark, folder).program_listings)


def appliance_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each appliance's type from the programs selected on it."""
    return registry.appliance_types(Capture(spark, folder).events)


def registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Track appliance additions, removals and type changes."""
    return registry.registry_changes(Capture(spark, folder).appliance_listings)


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the registry against the events."""
    capture = Capture(spark, folder)
    return registry.registry_audit(
        capture.events, registry.appliance_registry(capture.appliance_listings)
    )


def state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history table of each key's values and their validity intervals."""
    store = empty_store(spark)
    refresh_state_history(store, Capture(spark, folder).events)
    return store.state_history.read()


def state_at_session_start(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the options and settings as of each program's start time."""
    events = Capture(spark, folder).events
    return state.state_at_session_start(events, sessions(events))


def operation_state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize operation state transitions by appliance type."""
    capture = Capture(spark, folder)
    return state.operation_state_transitions(
        capture.events, registry.appliance_registry(capture.appliance_listings)
    )


def daily_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute offline duration per appliance and day."""
    return state.daily_availability(Capture(spark, folder).events)


def hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate numeric readings by hour."""
    return state.hourly_readings(Capture(spark, folder).events)


def approx_active_appliances(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of daily and weekly active appliances."""
    return estimates.approx_active_appliances(Capture(spark, folder).events)


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the gap between events for running appliances, by appliance type."""
    capture = Capture(spark, folder)
    return estimates.approx_gap_quantiles(
        capture.events, registry.appliance_registry(capture.appliance_listings)
    )

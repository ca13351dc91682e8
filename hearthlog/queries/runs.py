"""Queries for activity, sessions and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.operators import activity, usage
from hearthlog.operators import sessions as runs
from hearthlog.operators.registry import appliance_registry, program_catalog
from hearthlog.sources.capture import Capture


def label_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Label each event as indicating a running program, an idle appliance, or neither."""
    return activity.label_activity(Capture(spark, folder).events)


def activity_state(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether the appliance was running a program at the time of each event."""
    return activity.activity_state(Capture(spark, folder).events)


def active_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Number the activity periods and forward-fill the running program within each."""
    return activity.active_programs(Capture(spark, folder).events)


def session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every event to a session."""
    return activity.session_ids(Capture(spark, folder).events)


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each appliance's program sessions with their start and end times."""
    return runs.sessions(Capture(spark, folder).events)


def session_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value of every key reported during each session."""
    return runs.session_details(Capture(spark, folder).events)


def session_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the outcome of each session."""
    outcomes = runs.session_outcomes(Capture(spark, folder).events)
    return outcomes.select(*runs.SESSION_KEY, "program", "closed_at", "outcome")


def session_gap_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the inactivity gap threshold affects sessionization."""
    return runs.session_gap_sensitivity(Capture(spark, folder).events)


def program_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each program's run count, duration and frequency of delayed starts."""
    capture = Capture(spark, folder)
    return usage.program_usage(
        runs.sessions(capture.events), appliance_registry(capture.appliance_listings)
    )


def daily_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each appliance's daily and rolling 7-day runtime."""
    return usage.daily_runtime(sessions(spark, folder))


def fleet_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of concurrently running programs per hour."""
    return usage.fleet_concurrency(sessions(spark, folder))


def option_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """List the three most frequent values per program and option."""
    return usage.option_preferences(Capture(spark, folder).events)


def program_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transitions between consecutive programs and the time between them."""
    capture = Capture(spark, folder)
    return usage.program_transitions(
        runs.sessions(capture.events), appliance_registry(capture.appliance_listings)
    )


def washer_dryer_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each washer session to the dryer session that followed it in the same household."""
    capture = Capture(spark, folder)
    return usage.washer_dryer_handoffs(
        runs.sessions(capture.events), appliance_registry(capture.appliance_listings)
    )


def remaining_time_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy of the remaining-time estimates reported by appliances."""
    return usage.remaining_time_accuracy(Capture(spark, folder).events)


def catalog_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the program catalog with the programs actually selected and run."""
    capture = Capture(spark, folder)
    return usage.catalog_usage(
        capture.events, program_catalog(capture.program_listings)
    )

"""Queries for alerts and correlated outages."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.operators import alerts, outages
from hearthlog.operators.sessions import sessions
from hearthlog.sources.capture import Capture


def alert_observations(spark: SparkSession, folder: str) -> DataFrame:
    """List alert observations, treating each disconnect as clearing all of the appliance's alerts."""
    return alerts.alert_observations(Capture(spark, folder).events)


def alert_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse repeated alert observations into intervals."""
    return alerts.alert_intervals(Capture(spark, folder).events)


def alerts_during_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that overlap an open fault, with the overlap duration."""
    events = Capture(spark, folder).events
    return alerts.alerts_during_sessions(
        alerts.alert_intervals(events), sessions(events)
    )


def alert_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and resolution time of each alert."""
    return alerts.alert_resolution_times(alert_intervals(spark, folder))


def alert_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    """Find faults that tend to be followed by another on the same appliance."""
    return alerts.alert_follow_ups(alert_intervals(spark, folder))


def outage_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group appliances that repeatedly disconnect at the same time."""
    return outages.outage_groups(Capture(spark, folder).events)

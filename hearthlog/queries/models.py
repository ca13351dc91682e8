"""Machine learning queries. Forecasting models hold out the capture's last week for testing and train on the rest."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.learning import (
    alert_risk,
    anomalies,
    appliance_types,
    load_forecast,
    programs,
    segments,
)
from hearthlog.learning.holdout import last_week_cutoff
from hearthlog.operators.registry import appliance_registry
from hearthlog.operators.sessions import sessions
from hearthlog.sources.capture import Capture


def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster appliances by time-of-day usage."""
    return segments.usage_segments(sessions(Capture(spark, folder).events))


def predict_session_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each session's duration at program start."""
    events = Capture(spark, folder).events
    return programs.predict_session_duration(events, last_week_cutoff(events))


def predict_next_program(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the program that an appliance will run next."""
    events = Capture(spark, folder).events
    return programs.predict_next_program(sessions(events), last_week_cutoff(events))


def classify_appliance_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each appliance's type from its events."""
    capture = Capture(spark, folder)
    return appliance_types.classify_appliance_type(
        capture.events, appliance_registry(capture.appliance_listings)
    )


def predict_alert_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which appliances will raise a fault in the next week."""
    events = Capture(spark, folder).events
    return alert_risk.predict_alert_risk(events, last_week_cutoff(events))


def forecast_fleet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast a week of hourly program starts."""
    events = Capture(spark, folder).events
    return load_forecast.forecast_fleet_load(sessions(events), last_week_cutoff(events))


def unusual_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sessions by an anomaly score based on their duration, readings and pauses."""
    return anomalies.unusual_sessions(Capture(spark, folder).events)

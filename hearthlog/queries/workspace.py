"""Scratch stores that let queries run jobs without modifying the capture."""

from pyspark.sql import SparkSession

from hearthlog.session import scratch_folder
from hearthlog.sources.capture import Capture
from hearthlog.storage.store import Store


def empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, scratch_folder(spark))


def copy_of_events(capture: Capture) -> Store:
    """Create a store whose event table is seeded with the capture's events."""
    store = empty_store(capture.spark)
    store.events.replace(capture.events)
    return store

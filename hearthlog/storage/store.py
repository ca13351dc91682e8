"""A fleet's data store: the event table, derived snapshots, quarantine and views."""

from pyspark.sql import SparkSession

from hearthlog.storage.event_table import EventTable
from hearthlog.storage.quarantine import Quarantine
from hearthlog.storage.versions import Snapshot
from hearthlog.storage.views import Views


class Store:
    """The tables under one root directory. Views are temporary unless a catalog ``database`` is specified."""

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        if not folder:
            raise ValueError("The folder of the event table is required.")
        self.spark = spark
        self.folder = folder
        self.events = EventTable(spark, f"{folder}/events")
        self.sessions = Snapshot(spark, f"{folder}/sessions")
        self.state_history = Snapshot(spark, f"{folder}/state_history")
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self.views = Views(spark, database)

    def define_views(self) -> None:
        """Define the views over the event table and the current sessions snapshot, which must exist."""
        self.views.define(self.events.sql_query(), self.sessions.location())

    def update_views(self) -> None:
        """Refresh any published views after a table or snapshot is replaced."""
        if self.views.are_published():
            self.define_views()

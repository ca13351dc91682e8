"""The five SQL views over the event table."""

from functools import partial

from pyspark.sql import SparkSession

from hearthlog.operators.activity import activity_steps, signals_sql, whole_activity_sql
from hearthlog.operators.alerts import alert_interval_steps
from hearthlog.operators.numbering import numbering_steps, whole_numbering_sql
from hearthlog.operators.registry import appliance_types_sql
from hearthlog.plans.evaluation import SqlStep, compose_query
from hearthlog.plans.histories import split_histories_sql
from hearthlog.plans.slices import slice_width
from hearthlog.vocabulary import SESSION_GAP_SECONDS

VIEW_NAMES = (
    "v_appliances",
    "v_events",
    "v_raw_events_active",
    "v_raw_events_session_id",
    "v_sessions",
)


class Views:
    """Manages the SQL views, which are temporary by default and permanent if a catalog ``database`` is given.

    Four views query the table's files directly, so they are always up to date. ``v_sessions`` reads the stored
    snapshot.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database
        self._defined: dict[str, str] = {}

    def name(self, view: str) -> str:
        """Return the view name, qualified with the database if one is set."""
        return f"{self.database}.{view}" if self.database else view

    def existing(self) -> set[str]:
        """Return the subset of ``VIEW_NAMES`` that currently exists."""
        if self.database and not self.spark.catalog.databaseExists(self.database):
            return set()
        views = self.spark.sql(
            f"SHOW VIEWS IN {self.database}" if self.database else "SHOW VIEWS"
        ).collect()
        return {
            row.viewName for row in views if row.isTemporary == (not self.database)
        }.intersection(VIEW_NAMES)

    def are_published(self) -> bool:
        """Return whether there are views to maintain. Temporary views count only if this instance defined them."""
        return bool((self.database or self._defined) and self.existing())

    def define(self, events_sql: str, snapshot_folder: str) -> None:
        """Create or replace the views over an events query and a snapshot. Roll back if any view fails."""
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        existing = self.existing()
        previous_queries = {
            view: query for view, query in self._defined.items() if view in existing
        }
        queries = dict(zip(VIEW_NAMES, self._queries(events_sql, snapshot_folder)))
        try:
            for view, query in queries.items():
                if previous_queries.get(view) != query:
                    self._create(view, query)
        except Exception:
            self._drop(*(view for view in VIEW_NAMES if view not in existing))
            for view, query in previous_queries.items():
                self._create(view, query)
            raise
        self._defined = queries

    def drop(self) -> None:
        """Drop the views, leaving the underlying data intact."""
        self._drop(*self.existing())

    def _queries(self, events_sql: str, snapshot_folder: str) -> list[str]:
        width = slice_width(self.spark)
        short_histories, long_histories = split_histories_sql(self.spark, events_sql)

        def build_events_query(
            columns: str, unsliced_step: SqlStep, sliced_steps: list[SqlStep]
        ) -> str:
            def project(source: str) -> str:
                return f"SELECT appliance_id, event, ts, data, {columns} FROM {source}"

            short_query = compose_query(
                short_histories, signals_sql, unsliced_step, project
            )
            return f"({short_query}) UNION ALL ({compose_query(long_histories, signals_sql, *sliced_steps, project)})"

        unsliced_numbering = partial(
            whole_numbering_sql, gap_seconds=SESSION_GAP_SECONDS
        )
        sliced_numbering = numbering_steps(["data"], SESSION_GAP_SECONDS, width)
        return [
            compose_query(events_sql, appliance_types_sql),
            compose_query(events_sql, *alert_interval_steps(width)),
            build_events_query("is_active", whole_activity_sql, activity_steps(width)),
            build_events_query(
                "is_active, session_id", unsliced_numbering, sliced_numbering
            ),
            f"SELECT * FROM parquet.`{snapshot_folder}`",
        ]

    def _create(self, view: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE {'' if self.database else 'TEMPORARY'} VIEW {self.name(view)} AS {query}"
        )

    def _drop(self, *views: str) -> None:
        for view in views:
            if self.database:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.name(view)}")
            else:
                self.spark.catalog.dropTempView(view)

"""Write a stream of envelopes to logs, tables and custom sinks, exactly once across restarts."""

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthlog.jobs.ingest import append_events
from hearthlog.jobs.publish import rebuild_snapshot
from hearthlog.storage.database import DatabaseTable
from hearthlog.storage.event_log import EventLog
from hearthlog.storage.quarantine import Quarantine
from hearthlog.storage.store import Store
from hearthlog.streaming.runner import Sink, start_batches
from hearthlog.vocabulary import FLUSH_SECONDS, REFRESH_SECONDS


class LogSink:
    """Appends envelopes to the daily logs under ``folder``. Those without a timestamp go to the logs' quarantine."""

    def __init__(self, folder: str):
        self.folder = folder
        self._log: EventLog | None = None

    def __call__(self, envelopes: DataFrame, label: str) -> None:
        self._log = self._log or EventLog(envelopes.sparkSession, self.folder)
        self._log.append(envelopes, label)


class TableSink:
    """Appends new events to a store, then refreshes its session snapshot if ``refresh_seconds`` have elapsed.

    The interval is measured from the snapshot's commit time, so restarts do not delay a refresh. Pass None to disable
    periodic refreshes.
    """

    def __init__(self, store: Store, refresh_seconds: float | None = REFRESH_SECONDS):
        self.store = store
        self.refresh_seconds = refresh_seconds
        self._opened_at = time.time()

    def __call__(self, envelopes: DataFrame, label: str) -> None:
        append_events(
            envelopes, self.store.events, self.store.quarantine, f"{label}-table"
        )
        if self.refresh_seconds is not None:
            snapshot = self.store.sessions.version()
            if (
                time.time() - (snapshot.committed_at if snapshot else self._opened_at)
                >= self.refresh_seconds
            ):
                rebuild_snapshot(self.store)

    def finish(self) -> None:
        """Run a final refresh of the session snapshot once the stream has ended."""
        rebuild_snapshot(self.store)


class DatabaseSink:
    """Appends new events to a table in a relational database."""

    def __init__(self, table: DatabaseTable, quarantine: Quarantine):
        self.table = table
        self.quarantine = quarantine

    def __call__(self, envelopes: DataFrame, label: str) -> None:
        append_events(envelopes, self.table, self.quarantine, f"{label}-database")


def fan_out(sinks: Sequence[Sink]) -> Sink:
    """Return a sink that writes to all ``sinks`` concurrently. Raise if there are none, since events would be lost."""
    if not sinks:
        raise ValueError("At least one sink is required.")

    def write_to_sinks(envelopes: DataFrame, label: str) -> None:
        # Each thread inherits the stream's job group, so that stopping the stream also cancels its jobs.
        inherit_job_group = inheritable_thread_target(envelopes.sparkSession)
        with ThreadPoolExecutor(len(sinks)) as pool:
            futures = [
                pool.submit(inherit_job_group(sink), envelopes, label) for sink in sinks
            ]
        for future in futures:
            future.result()

    return write_to_sinks


def stream_export(
    envelopes: DataFrame,
    sinks: Sequence[Sink],
    checkpoint: str,
    flush_seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch of envelopes to every sink.

    A sink is any callable that takes a batch and its label. After a restart, the last batch may be replayed with the
    same label. The sinks in this module are idempotent, so a replay writes no duplicates.
    """
    return start_batches(envelopes, fan_out(sinks), checkpoint, flush_seconds)

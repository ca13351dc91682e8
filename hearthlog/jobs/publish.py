"""Derive the session snapshot, the views and the state history from a store's event table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.operators.sessions import session_changes, sessions_with_details
from hearthlog.operators.state import state_history
from hearthlog.plans.joins import Lookup
from hearthlog.session import estimated_bytes, materialize
from hearthlog.storage.store import Store
from hearthlog.storage.versions import Version

logger = logging.getLogger(__name__)

# The snapshot is hash-partitioned by appliance id. A rebuild derives the partition count from the event table's size.
_EVENT_BYTES_PER_PARTITION = 256 << 20
_FEWEST_PARTITIONS, _MOST_PARTITIONS = 4, 4096


def _partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("appliance_id"), F.lit(n_partitions))


def _store_sessions(
    store: Store,
    sessions: DataFrame,
    source: Version,
    n_partitions: int,
    only: list[int] | None = None,
) -> None:
    metadata = {
        "source_parts": source.parts,
        "source_number": source.number,
        "n_partitions": n_partitions,
    }
    store.sessions.write(sessions, _partition_id(n_partitions), only, **metadata)
    store.update_views()
    logger.info(
        "Stored the sessions of version %d of the events in %s.",
        source.number,
        store.folder,
    )


def rebuild_snapshot(store: Store) -> None:
    """Recompute all sessions with their details. Readers see the old snapshot until the new one is complete."""
    source = store.events.version()
    events = store.events.read()
    n_partitions = min(
        max(estimated_bytes(events) // _EVENT_BYTES_PER_PARTITION, _FEWEST_PARTITIONS),
        _MOST_PARTITIONS,
    )
    _store_sessions(store, sessions_with_details(events), source, n_partitions)


def publish_views(store: Store, drop: bool = False) -> None:
    """Define the five views, creating the event table and the snapshot if they do not exist.

    With ``drop``, the snapshot is rebuilt before the views are dropped, which minimizes their downtime. Otherwise an
    existing snapshot is kept.
    """
    if drop or store.sessions.version() is None:
        rebuild_snapshot(store)
    if drop:
        store.views.drop()
    store.define_views()


def refresh_sessions(store: Store) -> None:
    """Replace the snapshot and point ``v_sessions`` at it, creating the table and the views if they do not exist."""
    rebuild_snapshot(store)
    store.define_views()


def update_snapshot(store: Store) -> DataFrame:
    """Incrementally recompute sessions for appliances with new events since the snapshot, and return the changes.

    A late event can renumber all later sessions, so each affected appliance's full history is reprocessed. New events
    are read from the table itself, so an interruption between an append and this job loses no data. Snapshot
    partitions with no affected appliances are neither read nor written.
    """
    source = store.events.version()
    snapshot = store.sessions.version()
    events = store.events.read()
    if (
        not snapshot
        or snapshot.notes["source_parts"] != source.parts
        or "n_partitions" not in snapshot.notes
    ):
        stale = (
            store.sessions.read()
            if snapshot
            else sessions_with_details(events.limit(0))
        )
        rebuild_snapshot(store)
        return session_changes(stale, store.sessions.read())

    n_partitions = snapshot.notes["n_partitions"]
    new_events = store.events.added_since(snapshot.notes["source_number"])
    affected_ids = Lookup(materialize(new_events.select("appliance_id").distinct()))
    partitions = [
        partition
        for (partition,) in affected_ids.rows.select(_partition_id(n_partitions))
        .distinct()
        .collect()
    ]
    existing = store.sessions.read(partitions)
    stale, unaffected = (
        affected_ids.join(existing, how, ["end_time"]) for how in ("semi", "anti")
    )
    recomputed = materialize(sessions_with_details(affected_ids.join(events, "semi")))
    _store_sessions(
        store, unaffected.unionByName(recomputed), source, n_partitions, only=partitions
    )
    return session_changes(stale, recomputed)


def query_store(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run SQL over the five views of a store written by any earlier process. No stored data is modified."""
    store = Store(spark, folder)
    if not store.events.exists():
        raise FileNotFoundError(f"There is no store at {folder}.")
    if store.sessions.version() is None:
        raise FileNotFoundError(
            f"The views of the store at {folder} were never published."
        )
    store.define_views()
    return spark.sql(sql)


def refresh_state_history(store: Store, events: DataFrame | None = None) -> None:
    """Rebuild the stored history of each key's values from ``events``, which defaults to the store's event table."""
    store.state_history.write(
        state_history(store.events.read() if events is None else events)
    )

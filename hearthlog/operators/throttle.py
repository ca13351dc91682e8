"""Replay the request throttle over a full event history.

Whether a candidate is allowed depends on the last *allowed* one. That is a recurrence, and an appliance in a sustained
burst leaves no gap long enough to split it on. Candidates are therefore sorted globally and split into *slices* of one
Arrow batch each, which balances the load regardless of burst length.

1. A candidate is *guaranteed* to be allowed if it is forced, follows a gap of at least the interval, or starts a new
   throttle key. Each slice is resolved locally from its first guaranteed candidate onward. A slice without one records
   *routes*, which map each possible first request to the resulting last request.
2. For each appliance and kind, a fold over the routes, one step per slice, finds each slice's initial throttle state.
3. The candidates before each slice's first guaranteed one are replayed from that state.

All steps operate on whole arrays, and the last two process very few rows for appliances without bursts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.time import to_micros
from hearthlog.plans.folds import fold_groups
from hearthlog.session import materialize
from hearthlog.vocabulary import THROTTLE_SECONDS

_LONG_AGO, _NEVER = -(2**63), 2**63 - 1

_THROTTLE_KEY = ("appliance_id", "kind")
_SLICE_KEY = (*_THROTTLE_KEY, "slice")
_CANDIDATE_SCHEMA = (
    "appliance_id string, kind string, time bigint, event string, forced boolean"
)
_DECISION_SCHEMA = f"{_CANDIDATE_SCHEMA}, slice bigint, is_open boolean, route struct<ready_by: bigint, last_request: bigint>"


def throttle_requests(
    candidates: DataFrame, min_seconds: float = THROTTLE_SECONDS
) -> DataFrame:
    """Keep a candidate if it is forced or at least ``min_seconds`` after the last kept one of its appliance and kind.

    Candidates are processed in (ts, event) order. Every kept candidate resets the cooldown; dropped ones do not.
    """
    interval = to_micros(min_seconds)
    decisions = materialize(throttle_within_slices(candidates, interval))
    columns = [*_THROTTLE_KEY, "time", "event", "forced"]

    def propagate_state(slices: Iterator[tuple]) -> Iterator[tuple]:
        ready_at = _LONG_AGO
        for slice_id, ready_by, last_requests in slices:
            yield slice_id, ready_at
            if (route_idx := np.searchsorted(ready_by, ready_at)) < len(ready_by):
                ready_at = int(last_requests[route_idx]) + interval

    def replay_prefix(prefix: pa.Table, state: pa.Table) -> pa.Table:
        prefix = prefix.sort_by([("time", "ascending"), ("event", "ascending")])
        prefix = prefix.filter(pc.greater_equal(prefix["time"], state["ready"][0]))
        times = prefix["time"].to_numpy()
        return prefix.select(columns).filter(
            _allowed_mask(times, np.arange(len(times)) == 0, interval)
        )

    routes = decisions.filter("is_open OR route IS NOT NULL").groupBy(*_SLICE_KEY)
    routes = routes.agg(F.sort_array(F.collect_list("route")).alias("routes"))
    routes = routes.select(*_SLICE_KEY, "routes.ready_by", "routes.last_request")
    states = fold_groups(
        routes, _THROTTLE_KEY, ["slice"], propagate_state, "slice bigint, ready bigint"
    )
    unresolved = decisions.filter("is_open").select(*columns, "slice")
    replayed = (
        unresolved.groupBy(*_SLICE_KEY)
        .cogroup(states.groupBy(*_SLICE_KEY))
        .applyInArrow(replay_prefix, _CANDIDATE_SCHEMA)
    )
    allowed = decisions.filter("NOT is_open").select(columns).unionByName(replayed)
    return allowed.select(
        *_THROTTLE_KEY, F.timestamp_micros("time").alias("ts"), "event", "forced"
    )


def throttle_within_slices(candidates: DataFrame, interval: int) -> DataFrame:
    """Return the allowed and unresolved (``is_open``) candidates, with ``slice`` and any ``route`` (step 1)."""
    prepared = candidates.dropna(subset=[*_THROTTLE_KEY, "ts"]).selectExpr(
        *_THROTTLE_KEY, "unix_micros(ts) AS time", "event", "forced"
    )
    return prepared.orderBy(*_THROTTLE_KEY, "time", "event").mapInArrow(
        partial(_throttle_batches, interval=interval), _DECISION_SCHEMA
    )


def _throttle_batches(
    batches: Iterator[pa.RecordBatch], interval: int
) -> Iterator[pa.RecordBatch]:
    for slice_id, batch in enumerate(
        filter(len, batches), TaskContext.get().partitionId() << 32
    ):
        times = batch["time"].to_numpy()
        guaranteed = batch["forced"].to_numpy(zero_copy_only=False, writable=True)
        guaranteed[1:] |= times[1:] >= times[:-1] + interval
        for key in _THROTTLE_KEY:
            guaranteed[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        allowed = _allowed_mask(times, guaranteed, interval)
        is_unresolved = np.cumsum(guaranteed) == 0

        if allowed.any():
            ready_by = np.full(len(times), _NEVER)
            last_requests = times
            is_route = np.arange(len(times)) == np.flatnonzero(allowed)[-1]
        else:
            # The initial cooldown expires within one interval. Of adjacent routes with the same outcome, keep the last.
            ready_by = times
            last_requests = times[_last_allowed_indices(times, interval)]
            max_first_idx = min(
                np.searchsorted(times, times[0] + interval), len(times) - 1
            )
            is_route = np.append(np.diff(last_requests) != 0, True) & (
                np.arange(len(times)) < max_first_idx
            )
            is_route[max_first_idx] = True

        routes = pc.make_struct(
            ready_by, last_requests, field_names=["ready_by", "last_request"]
        )
        new_columns = {
            "slice": np.full(len(times), slice_id),
            "is_open": is_unresolved,
            "route": pc.if_else(is_route, routes, None),
        }
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | new_columns
        ).filter(allowed | is_unresolved)


def _next_allowed_indices(
    times: np.ndarray, guaranteed: np.ndarray, interval: int
) -> np.ndarray:
    """Return the next allowed index for each candidate, assuming it is allowed, or ``len(times)`` if there is none."""
    elapsed = np.cumsum(
        np.where(guaranteed, interval, np.diff(times, prepend=times[:1]))
    )
    return np.maximum(
        np.searchsorted(elapsed, elapsed + interval), np.arange(len(times)) + 1
    )


def _allowed_mask(
    times: np.ndarray, guaranteed: np.ndarray, interval: int
) -> np.ndarray:
    """Flag allowed candidates from the first guaranteed one onward, using pointer jumping to limit iterations."""
    jumps = np.append(_next_allowed_indices(times, guaranteed, interval), len(times))
    allowed = np.append(guaranteed, True)
    while not allowed[reached := jumps[allowed]].all():
        allowed[reached], jumps = True, jumps[jumps]
    return allowed[:-1]


def _last_allowed_indices(times: np.ndarray, interval: int) -> np.ndarray:
    """Return the last allowed index for each possible first request, assuming no candidate is guaranteed."""
    jumps = _next_allowed_indices(times, np.zeros(len(times), bool), interval)
    last = np.where(jumps < len(times), jumps, np.arange(len(times)))
    while not np.array_equal(updated := last[last], last):
        last = updated
    return last

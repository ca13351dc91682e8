"""Plan the follow-up requests triggered by events. This module does not send requests."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions.text import to_sql_literals
from hearthlog.functions.time import micros_between, seconds_between, to_micros
from hearthlog.operators.decoding import decode_valid_frames
from hearthlog.operators.items import ITEMS, item, filter_appliance_events
from hearthlog.operators.payloads import deduplicate_events, with_items
from hearthlog.operators.registry import SUPPORTED
from hearthlog.plans.evaluation import evaluate_once
from hearthlog.plans.joins import Lookup, nearest_join
from hearthlog.plans.timeline import Scan, Timeline, before_here, up_to_here
from hearthlog.schemas import EVENT_KEY

# Request kinds mapped to their response event types, in the order a collector processes them.
REQUEST_KINDS = {
    "status": v.STATUS_REQUEST,
    "settings": v.SETTINGS_REQUEST,
    "active_program": v.ACTIVE_PROGRAM_REQUEST,
    "selected_program": v.SELECTED_PROGRAM_REQUEST,
}
_PROGRAM_KINDS = ("active_program", "selected_program")

# The request kinds that each cause triggers, and whether they are subject to throttling.
_FLAGS_BY_CAUSE = {
    "appeared": tuple(REQUEST_KINDS),
    "changed": ("status", "throttled"),
    "started": ("active_program", "settings"),
    "let go": (*_PROGRAM_KINDS, "throttled"),
}

_TRIGGERING_KINDS = (v.CONNECTED, v.PAIRED, v.NOTIFY, v.EVENT, v.STATUS)

_CAUSE = f"""
    CASE
        WHEN event IN ({to_sql_literals(v.CONNECTED, v.PAIRED)}) THEN 'appeared'
        WHEN event IN ({to_sql_literals(v.NOTIFY, v.EVENT)}) THEN 'changed'
        WHEN CAST({item(v.OPERATION_STATE)} AS string) = '{v.RUN}' THEN 'started'
        WHEN to_json({item(v.LOCAL_CONTROL)}) = 'false' THEN 'let go'
    END"""


def as_triggers(causes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert events that have a ``cause`` to triggers, with one flag per request kind and a ``throttled`` flag."""
    flag_cols = [
        F.col("cause")
        .isin([cause for cause, flags in _FLAGS_BY_CAUSE.items() if flag in flags])
        .alias(flag)
        for flag in (*REQUEST_KINDS, "throttled")
    ]
    return causes.filter("cause IS NOT NULL").select(
        *EVENT_KEY, *flag_cols, *extra_cols
    )


def derive_triggers(events: DataFrame) -> DataFrame:
    """Determine which requests each event triggers.

    Connecting or pairing triggers all request kinds, and starting a run triggers active program and settings requests.
    Subject to throttling, any change triggers a status request, and the end of local control triggers both program
    requests.
    """
    return as_triggers(event_causes(events))


def event_causes(events: DataFrame) -> DataFrame:
    """Return the key and ``cause`` of every event that triggers a request."""
    candidates = filter_appliance_events(events).filter(
        F.col("event").isin(*_TRIGGERING_KINDS)
    )
    parsed = evaluate_once(candidates, items=f"IF(event = '{v.STATUS}', {ITEMS}, NULL)")
    return (
        evaluate_once(parsed, cause=_CAUSE)
        .filter("cause IS NOT NULL")
        .select(*EVENT_KEY, "cause")
    )


def frame_causes(frames: DataFrame) -> DataFrame:
    """Return the event key, ``frame_id`` and nullable ``cause`` of frames whose event type can trigger a request."""
    candidates = decode_valid_frames(frames).filter(
        F.col("event").isin(*_TRIGGERING_KINDS)
    )
    # Only STATUS events are classified by their items, so skip flattening the other payloads.
    pruned = filter_appliance_events(candidates).withColumn(
        "data", F.when(F.col("event") == v.STATUS, F.col("data"))
    )
    return evaluate_once(with_items(pruned), cause=_CAUSE).select(
        *EVENT_KEY, "frame_id", "cause"
    )


def frame_triggers(frames: DataFrame) -> DataFrame:
    """Compute ``derive_triggers`` directly from frames, deduplicating each event to the first frame received."""
    return as_triggers(deduplicate_events(frame_causes(frames), "frame_id"))


def start_up_causes(registry: DataFrame, appliance_id: str | None = None) -> DataFrame:
    """Create a START-UP event for every appliance, or only ``appliance_id``, at the time its collector listed it."""
    if appliance_id is not None:
        registry = registry.filter(F.col("appliance_id") == appliance_id)
    return registry.selectExpr(
        "appliance_id",
        f"'{v.START_UP}' AS event",
        "listed_at AS ts",
        "'appeared' AS cause",
    )


def initial_triggers(registry: DataFrame, appliance_id: str | None = None) -> DataFrame:
    """Trigger all request kinds for every appliance, or only ``appliance_id``, when its collector starts."""
    return as_triggers(start_up_causes(registry, appliance_id))


def request_targets(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the registry with a ``has_programs`` flag for appliances that support program requests."""
    supported = (
        catalog.filter(F.col("support") == SUPPORTED)
        .select("appliance_id", "support")
        .distinct()
    )
    return registry.join(supported, "appliance_id", "left").select(
        *registry.columns, F.isnotnull("support").alias("has_programs")
    )


def request_candidates(triggers: DataFrame, targets: DataFrame) -> DataFrame:
    """Expand triggers into individual requests, for the appliances and kinds that ``request_targets`` allows."""
    return explode_triggers(
        Lookup(targets.select("appliance_id", "has_programs")).join(triggers)
    )


def explode_triggers(triggers: DataFrame) -> DataFrame:
    """Explode each trigger into one candidate request per flagged kind. Program requests require ``has_programs``."""
    kinds = [
        F.when(
            (
                F.col(kind) & F.col("has_programs")
                if kind in _PROGRAM_KINDS
                else F.col(kind)
            ),
            kind,
        )
        for kind in REQUEST_KINDS
    ]
    kind = F.explode(F.array(*kinds)).alias("kind")
    forced = F.expr("NOT throttled AS forced")
    return triggers.select("appliance_id", kind, "ts", "event", forced).filter(
        "kind IS NOT NULL"
    )


def _send_time_scan(delay_micros: int) -> Scan:
    """Build a scan of send times for a FIFO queue that sends each request ``delay_micros`` after it reaches the head.

    The n-th request is sent at the maximum of ``ts[j] + (n - j + 1) * delay_micros`` over all j <= n. This decomposes
    into a running maximum and a running count, both of which can be carried across time slices.
    """

    def scan_slice(row_window: WindowSpec) -> Column:
        position = F.row_number().over(row_window).cast("long")
        base = F.max(F.unix_micros("ts") - (position - 1) * delay_micros).over(
            up_to_here(row_window)
        )
        return F.struct(position.alias("place"), base.alias("base"))

    def compute_busy_until(summary: Column, slice_window: WindowSpec) -> Column:
        prior_delay = (
            F.sum(summary["place"]).over(up_to_here(slice_window)) - summary["place"]
        ) * delay_micros
        return (
            F.max(summary["base"] - prior_delay).over(before_here(slice_window))
            + prior_delay
        )

    def compute_send_time(local: Column, inherited: Column) -> Column:
        return F.timestamp_micros(
            F.greatest(local["base"], inherited) + local["place"] * delay_micros
        )

    return Scan(local=scan_slice, inherit=compute_busy_until, merge=compute_send_time)


def request_pacing(
    requests: DataFrame,
    registry: DataFrame,
    delay_seconds: float = v.REQUEST_DELAY_SECONDS,
) -> DataFrame:
    """Compute each due request's send time, given that a feed sends requests sequentially with a delay before each."""
    feeds = Lookup(registry.select("appliance_id", "feed_id"))
    queued = feeds.join(requests).select(
        "appliance_id",
        "kind",
        "ts",
        "event",
        "feed_id",
        F.array_position(F.lit(list(REQUEST_KINDS)), F.col("kind")).alias("turn"),
    )
    timeline = Timeline(["feed_id"], ("ts", "appliance_id", "event", "turn"))
    scheduled = timeline.scan(queued, sent_at=_send_time_scan(to_micros(delay_seconds)))
    return scheduled.drop("turn").withColumn(
        "wait_seconds", seconds_between("ts", "sent_at")
    )


def request_fulfilment(
    requests: DataFrame, responses: DataFrame, within_seconds: float = 120
) -> DataFrame:
    """Match each due request to the next wrapped response for its appliance and kind, up to ``within_seconds`` later.

    ``outcome`` is that response's status, or missing. One response may match several requests.
    """
    kind_by_event = F.create_map(
        *(
            F.lit(name)
            for kind, event in REQUEST_KINDS.items()
            for name in (event, kind)
        )
    )
    keyed_responses = responses.select(
        "appliance_id",
        F.try_element_at(kind_by_event, "event").alias("kind"),
        "ts",
        "response_id",
        "status",
    )
    request_keys = requests.select("appliance_id", "kind", "ts", "event")
    matched = nearest_join(
        request_keys,
        keyed_responses,
        ["appliance_id", "kind"],
        "ts",
        ["ts", "response_id"],
        ahead=True,
    )
    response = F.when(
        micros_between("ts", "match.ts") <= to_micros(within_seconds), F.col("match")
    )
    return matched.select(
        *request_keys.columns,
        response["response_id"].alias("response_id"),
        F.coalesce(response["status"], F.lit("missing")).alias("outcome"),
        seconds_between("ts", response["ts"]).alias("latency_seconds"),
    )

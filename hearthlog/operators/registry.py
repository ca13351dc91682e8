"""Build the registry of appliances and their types, and the catalog of programs they support."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog import vocabulary as v
from hearthlog.functions import json
from hearthlog.functions.text import to_sql_literals
from hearthlog.functions.time import epoch_seconds_to_timestamp
from hearthlog.operators.items import ITEMS, item, filter_appliance_events
from hearthlog.plans.evaluation import evaluate_once, apply_sql_steps
from hearthlog.plans.timeline import Timeline, previous

SUPPORTED = "supported"
UNSUPPORTED = "unsupported"


def _with_parsed_list(responses: DataFrame, list_name: str, *fields: str) -> DataFrame:
    """Parse each response body, adding its error as ``failure`` and the records in ``data.<list_name>`` as ``listed``."""
    return evaluate_once(
        responses.selectExpr("*", f"{json.parse_object('body')} AS answer"),
        failure="answer['error']",
        listed=json.extract_records(
            f"try_variant_get(answer['data'], '$.{list_name}')", *fields
        ),
    )


def decode_listings(listings: DataFrame) -> DataFrame:
    """Add ``listed_at`` and the ``entries`` of each appliance listing, or a ``problem`` if it is invalid.

    One invalid entry invalidates the whole listing, because a partial list would make appliances appear removed.
    """
    problem_sql = f"""
        CASE
            WHEN failure IS NOT NULL THEN 'the answer is an error'
            WHEN listed IS NULL THEN 'there is no list of appliances'
            WHEN NOT forall(listed, entry -> {json.is_string("entry.haId")} AND {json.is_string("entry.type")})
                THEN 'an entry lacks a string id or type'
        END"""
    entries_sql = """
        transform(listed, entry -> named_struct(
            'appliance_id', CAST(entry.haId AS string), 'appliance_type', CAST(entry.type AS string)))"""
    return (
        _with_parsed_list(listings, "homeappliances", "haId", "type")
        .selectExpr(
            *listings.columns, f"{problem_sql} AS problem", f"{entries_sql} AS entries"
        )
        .withColumn("listed_at", epoch_seconds_to_timestamp("received_at"))
    )


def _valid_listings(listings: DataFrame) -> DataFrame:
    return decode_listings(listings).filter("problem IS NULL").drop("problem", "body")


def current_listings(listings: DataFrame) -> DataFrame:
    """Return each feed's latest valid listing, which supersedes all earlier ones."""
    latest = F.max(F.struct("received_at", "listing_id", "listed_at", "entries"))
    return (
        _valid_listings(listings)
        .groupBy("feed_id")
        .agg(latest.alias("latest"))
        .select("feed_id", "latest.*")
    )


def appliance_registry(listings: DataFrame) -> DataFrame:
    """Return one row per currently listed appliance, using its first entry in the latest listing that contains it."""
    entries = current_listings(listings).select(
        "*", F.posexplode("entries").alias("position", "entry")
    )
    latest_entry = F.max_by(
        F.struct("entry.appliance_type", "feed_id", "listed_at"),
        F.struct("received_at", "listing_id", -F.col("position")),
    )
    return (
        entries.groupBy("entry.appliance_id")
        .agg(latest_entry.alias("best"))
        .select("appliance_id", "best.*")
    )


def registry_changes(listings: DataFrame) -> DataFrame:
    """Return the appliances that were added, removed or changed type in each valid listing of a feed."""
    return listing_changes(_valid_listings(listings))


def listing_changes(valid_listings: DataFrame) -> DataFrame:
    """Compute ``registry_changes`` from listings that are already decoded and validated."""
    timeline = Timeline(["feed_id"], ("listed_at", "received_at", "listing_id"))
    changed_listings = timeline.scan(
        valid_listings, earlier=previous("entries")
    ).filter("NOT entries <=> earlier")
    entries = changed_listings.selectExpr(
        "listing_id",
        "feed_id",
        "listed_at AS changed_at",
        "stack(2, false, earlier, true, entries) AS (is_new, side)",
    ).selectExpr("*", "posexplode(side) AS (position, entry)")
    return (
        entries.groupBy("listing_id", "entry.appliance_id", "feed_id", "changed_at")
        .agg(
            F.expr(
                "min_by(entry.appliance_type, position) FILTER (WHERE NOT is_new) AS old_type"
            ),
            F.expr(
                "min_by(entry.appliance_type, position) FILTER (WHERE is_new) AS new_type"
            ),
        )
        .filter("NOT old_type <=> new_type")
        .selectExpr(
            "listing_id",
            "appliance_id",
            "feed_id",
            "changed_at",
            "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END"
            " AS change_type",
            "old_type",
            "new_type",
        )
    )


def classify_program_support(responses: DataFrame) -> DataFrame:
    """Add ``answered_at``, the ``listed`` programs and the ``support`` status described in ``program_catalog``."""
    failure_key_sql = "try_variant_get(failure, '$.key', 'string')"
    support_sql = f"""
        CASE
            WHEN {failure_key_sql} = '{v.UNSUPPORTED_OPERATION}' THEN '{UNSUPPORTED}'
            WHEN {failure_key_sql} IN ({to_sql_literals(v.OFFLINE, v.WRONG_OPERATION_STATE)}) THEN 'unknown'
            WHEN failure IS NULL AND forall(listed, entry -> {json.is_string("entry.key")})
                THEN IF(size(listed) > 0, '{SUPPORTED}', '{UNSUPPORTED}')
            ELSE 'error'
        END"""
    classified = _with_parsed_list(responses, "programs", "key").selectExpr(
        "*", f"{support_sql} AS support"
    )
    return classified.withColumn(
        "answered_at", epoch_seconds_to_timestamp("received_at")
    )


def program_catalog(responses: DataFrame) -> DataFrame:
    """Return one row per appliance and supported program, or one row with a null program if it has none.

    ``support`` is supported, unsupported, unknown (the appliance was offline or busy) or error. The first definitive
    response is final, since an appliance's programs do not change. If there is none, the latest response is used.
    """
    programs_sql = (
        "array_distinct(transform(listed, entry -> CAST(entry.key AS string)))"
    )
    response = F.expr(
        f"struct(received_at, answer_id, support, IF(support = '{SUPPORTED}', {programs_sql}, NULL) AS programs)"
    )
    is_definitive = F.col("support").isin(SUPPORTED, UNSUPPORTED)
    return (
        classify_program_support(responses)
        .groupBy("appliance_id")
        .agg(
            F.coalesce(F.min(F.when(is_definitive, response)), F.max(response)).alias(
                "answer"
            )
        )
        .select(
            "appliance_id",
            F.explode_outer("answer.programs").alias("program"),
            "answer.support",
            epoch_seconds_to_timestamp("answer.received_at").alias("answered_at"),
        )
    )


def appliance_types_sql(events: str) -> str:
    """Build the SQL query for ``appliance_types``."""
    return f"""
        SELECT DISTINCT appliance_id, split_part(program, '.', 2) AS appliance_type
        FROM (
            SELECT appliance_id, {json.text(item(v.SELECTED_PROGRAM))} AS program
            FROM (
                SELECT appliance_id, explode(array({ITEMS})) AS items
                FROM {events}
                WHERE event = '{v.NOTIFY}' AND {json.may_contain("data", v.SELECTED_PROGRAM)}
            )
        )
        WHERE program IS NOT NULL"""


def appliance_types(events: DataFrame) -> DataFrame:
    """Infer appliance types from selected programs, which are named ``<group>.<type>.Program...``.

    An appliance can have zero or more types, and a program name without dots yields the type ''.
    """
    return apply_sql_steps(events, appliance_types_sql)


def with_appliance_type(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``appliance_type``, null for unlisted appliances, to rows that are already aggregated by appliance."""
    return df.join(
        registry.select("appliance_id", "appliance_type"), "appliance_id", "left"
    )


def registry_audit(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Check the registry against the events.

    ``finding`` is unlisted, silent (no events), untyped (no program was ever selected), match, mixed (one of several
    inferred types is the listed one) or mismatch.
    """
    events = filter_appliance_events(events)
    listed_types = filter_appliance_events(registry).select(
        "appliance_id", F.col("appliance_type").alias("listed_type")
    )
    event_stats = events.groupBy("appliance_id").agg(
        F.count("*").alias("n_events"), F.max("ts").alias("last_seen")
    )
    return (
        listed_types.join(event_stats, "appliance_id", "full")
        .join(appliance_types(events), "appliance_id", "left")
        .groupBy("appliance_id", "listed_type", "n_events", "last_seen")
        .agg(
            F.count("appliance_type").alias("n_inferred_types"),
            F.bool_or(F.col("appliance_type") == F.col("listed_type")).alias(
                "confirmed"
            ),
        )
        .withColumn(
            "finding",
            F.when(F.isnull("listed_type"), "unlisted")
            .when(F.isnull("n_events"), "silent")
            .when(F.col("n_inferred_types") == 0, "untyped")
            .when(~F.col("confirmed"), "mismatch")
            .when(F.col("n_inferred_types") == 1, "match")
            .otherwise("mixed"),
        )
        .fillna(0, "n_events")
        .drop("confirmed")
    )

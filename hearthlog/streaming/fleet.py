"""Compute, without sending, follow-up requests for a fleet whose appliances may join, leave or respond late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlog.operators.decoding import missing_timestamp_error
from hearthlog.operators.registry import (
    SUPPORTED,
    UNSUPPORTED,
    decode_listings,
    classify_program_support,
    listing_changes,
)
from hearthlog.operators.requests import as_triggers, event_causes, explode_triggers
from hearthlog.plans.joins import Lookup
from hearthlog.plans.timeline import Timeline, following, running_sum
from hearthlog.schemas import EVENT_KEY
from hearthlog.session import materialize, empty_dataframe
from hearthlog.storage.appends import Touched
from hearthlog.storage.keyed_table import HistoryTable, KeyedTable
from hearthlog.storage.quarantine import Quarantine, as_record
from hearthlog.streaming.follow_ups import ThrottledRequests
from hearthlog.vocabulary import FLUSH_SECONDS, START_UP, THROTTLE_SECONDS

_LISTING_SCHEMA = """
    feed_id bigint, listing_id bigint, received_at double, listed_at timestamp,
    entries array<struct<appliance_id: string, appliance_type: string>>"""
_APPLIANCE_SCHEMA = """
    appliance_id string, n_listings bigint,
    answer struct<received_at: double, answer_id: bigint, answered_at: timestamp, support: string>"""


class FleetRequests(ThrottledRequests):
    """Tracks the throttled requests that are due, evaluating each trigger against the fleet as of its event time.

    An appliance starts up whenever a feed adds it. It is eligible for requests only while at least one feed lists it,
    and for program requests only after it reports program support. Late events, listings and answers may add or retract
    requests.

    Listings are stored in the job's inputs as deltas per appliance and timestamp: ``added`` is the number of feeds that
    added the appliance, and ``listed`` is the net change in feeds listing it. A late listing appends compensating
    deltas. Subtracting deltas from the current listing count reconstructs the registry at any point in time without
    reading earlier history.
    """

    input_schema = "appliance_id string, event string, ts timestamp, cause string, added bigint, listed bigint"

    def __init__(
        self, spark: SparkSession, folder: str, min_seconds: float = THROTTLE_SECONDS
    ):
        super().__init__(spark, folder, min_seconds)
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self._appliances = KeyedTable(
            spark, f"{folder}/appliances", _APPLIANCE_SCHEMA, ("appliance_id",)
        )
        self._current = KeyedTable(
            spark, f"{folder}/listings", _LISTING_SCHEMA, ("feed_id",)
        )
        schema = f"{_LISTING_SCHEMA}, replaced_at timestamp"
        keys = ("feed_id", "listing_id", "replaced_at")
        self._replaced = HistoryTable(
            spark, f"{folder}/replaced_listings", schema, keys, "replaced_at"
        )

    def watch(
        self,
        events: DataFrame,
        listings: DataFrame,
        answers: DataFrame,
        flush_seconds: float | None = FLUSH_SECONDS,
    ) -> StreamingQuery:
        """Start or resume the job on streams of events, appliance listings and program answers."""
        error = F.coalesce("problem", missing_timestamp_error())
        decoded = decode_listings(listings).withColumn("problem", error)
        listing = F.struct(*self._current.columns).alias("listing")
        classified = classify_program_support(answers).withColumn(
            "problem", F.expr("IF(support = 'error', 'no programs', NULL)")
        )
        is_definitive = F.col("support").isin(SUPPORTED, UNSUPPORTED)
        answer = F.when(
            is_definitive,
            F.struct("received_at", "answer_id", "answered_at", "support"),
        ).alias("answer")
        classified = classified.withColumn("problem", error)
        merged = (
            event_causes(events)
            .unionByName(
                decoded.select(listing, "problem", as_record(*listings.columns)), True
            )
            .unionByName(
                classified.select(
                    "appliance_id", answer, "problem", as_record(*answers.columns)
                ),
                True,
            )
        )
        return self.start(merged, flush_seconds)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, label: str) -> None:
        self.quarantine.add(batch, label)
        valid_rows = batch.filter("problem IS NULL")
        new_listings = valid_rows.filter("listing IS NOT NULL").select("listing.*")
        deltas = empty_dataframe(batch.sparkSession, self.input_schema)
        if affected_feeds := Touched(new_listings, "feed_id", "listed_at"):
            replaced = self._replaced.read_since(affected_feeds)
            current = affected_feeds.lookup.join(
                self._current.read(), "semi", ["listing_id"]
            )
            old_listings = materialize(
                current.unionByName(replaced.select(*new_listings.columns))
            )
            merged = materialize(old_listings.unionByName(new_listings).distinct())
            deltas = materialize(
                deltas.unionByName(
                    _listing_deltas(old_listings, merged), allowMissingColumns=True
                )
            )

        answers = valid_rows.filter("answer IS NOT NULL").select(
            "appliance_id", "answer"
        )
        self._note(
            deltas.selectExpr("appliance_id", "listed AS n_listings").unionByName(
                answers, True
            ),
            label,
        )
        causes = valid_rows.filter("cause IS NOT NULL").select(*EVENT_KEY, "cause")
        answer_times = answers.selectExpr("appliance_id", "answer.answered_at AS ts")
        super().apply(
            deltas.unionByName(causes, True).unionByName(answer_times, True), label
        )

        # Write the listings last, so a replayed batch computes the same deltas until all dependent writes commit.
        if affected_feeds:
            feed_timeline = Timeline(
                ["feed_id"], ("listed_at", "received_at", "listing_id")
            )
            versions = materialize(
                feed_timeline.scan(merged, replaced_at=following("listed_at"))
            )
            self._replaced.replace(
                replaced, versions.filter("replaced_at IS NOT NULL"), label
            )
            self._current.upsert(versions.filter("replaced_at IS NULL"), label)

    def candidates(self, inputs: DataFrame, affected: Touched) -> DataFrame:
        totals = inputs.filter("event IS NOT NULL").groupBy(
            *EVENT_KEY, (F.col("event") != START_UP).alias("is_event")
        )
        totals = totals.agg(
            F.expr("IF(sum(added) > 0, 'appeared', max(cause)) AS cause"),
            F.expr("coalesce(sum(listed), 0) AS listed"),
        )
        cumulative = Timeline(
            ["appliance_id"], ("ts", "is_event"), backwards=True
        ).scan(totals, ahead=running_sum("listed"))
        current_state = Lookup(
            materialize(
                affected.lookup.join(self._appliances.read(), "semi", ["n_listings"])
            )
        )
        eligible = current_state.join(cumulative).filter(
            "n_listings - (ahead - listed) > 0"
        )
        has_programs = (F.col("answer.support") == SUPPORTED) & (
            F.col("answer.answered_at") <= F.col("ts")
        )
        return explode_triggers(
            as_triggers(eligible, has_programs.alias("has_programs"))
        )

    def _note(self, updates: DataFrame, label: str) -> None:
        """Upsert each appliance's current listing count and its first definitive answer on program support."""
        merged = updates.withColumn("changed", F.lit(True)).unionByName(
            self._appliances.read(), allowMissingColumns=True
        )
        totals = merged.groupBy("appliance_id").agg(
            F.sum("n_listings").alias("n_listings"),
            F.min("answer").alias("answer"),
            F.max("changed").alias("changed"),
        )
        self._appliances.upsert(totals.filter("changed"), label)


def _listing_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the non-zero deltas between the change histories of the ``old`` and ``new`` listings."""
    before, after = (
        listing_changes(df).withColumn("sign", F.lit(sign))
        for df, sign in ((old, -1), (new, 1))
    )
    return (
        before.unionByName(after)
        .groupBy(
            "appliance_id",
            F.lit(START_UP).alias("event"),
            F.col("changed_at").alias("ts"),
        )
        .agg(
            F.expr("sum(sign * int(change_type = 'added')) AS added"),
            F.expr(
                "sum(sign * (int(change_type = 'added') - int(change_type = 'removed'))) AS listed"
            ),
        )
        .filter("added != 0 OR listed != 0")
    )

"""Write envelopes to daily JSON Lines logs, which ``hearthlog.sources.archive`` reads."""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.functions import json
from hearthlog.functions.time import epoch_seconds_to_timestamp, utc_date
from hearthlog.operators.decoding import missing_timestamp_error
from hearthlog.plans.joins import Lookup
from hearthlog.session import cached
from hearthlog.storage.quarantine import Quarantine, as_record
from hearthlog.storage.task_files import write_lines
from hearthlog.storage.versions import VersionedFolder


def _payload_field(name: str, envelopes_df: DataFrame) -> Column:
    """Build the ``,"<name>":<object>`` fragment for a non-empty JSON object, or an empty string otherwise.

    Line breaks are safe to replace because valid JSON only allows them as whitespace. Payloads that a decoder has
    already validated as objects (flagged by ``has_data`` or ``has_error``) are not parsed again.
    """
    single_line = rf"replace(replace({name}, '\r', ' '), '\n', ' ')"
    is_decoded = f"has_{name}" if f"has_{name}" in envelopes_df.columns else "false"
    has_fields = f"""IF({is_decoded}, contains({name}, '"'), size({json.parse_object(name)}) > 0)"""
    return F.expr(f"""IF({has_fields}, concat(',"{name}":', {single_line}), '')""")


def _line(envelopes_df: DataFrame) -> Column:
    header = F.to_json(F.struct("appliance_id", "event"), {"ignoreNullFields": "false"})
    return F.concat(
        F.rtrim(header, F.lit("}")),
        F.lit(',"timestamp":'),
        F.expr(json.format_plain_decimal("received_at")),
        _payload_field("data", envelopes_df),
        _payload_field("error", envelopes_df),
        F.lit("}"),
    )


class EventLog:
    """Daily event logs under ``folder``. Concurrent writers are not supported.

    Each log consists of the *.jsonl files in ``feed_id=<feed>/log_date=<day>``, whose names sort in write order.
    Envelopes without a valid timestamp go to ``quarantine``, which is hidden from log readers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lines_per_file: int = 1_000_000
    ):
        self.folder = folder
        self.lines_per_file = lines_per_file
        self.quarantine = Quarantine(spark, f"{folder}/_refused/envelopes")
        self._writes = VersionedFolder(spark, folder)

    def append(self, envelopes_df: DataFrame, label: str | None = None) -> None:
        """Append each envelope to the log for its feed and UTC date. Retrying the latest ``label`` is a no-op.

        Payloads are not validated, duplicates are kept, and timestamps round-trip exactly. Envelopes with the same
        timestamp keep their ``seq`` order.
        """
        base_version = self._writes.current()
        label = label or uuid4().hex
        if base_version and base_version.notes["label"] == label:
            return

        day = utc_date(epoch_seconds_to_timestamp("received_at")).cast("string")
        feed = F.coalesce(F.col("feed_id").cast("string"), F.lit("null"))
        routed_df = envelopes_df.withColumn(
            "log", F.concat(F.lit("feed_id="), feed, F.lit("/log_date="), day)
        )
        file_counts_df = routed_df.groupBy("log").agg(
            F.ceil(F.count("*") / self.lines_per_file).alias("n_files")
        )
        with cached(file_counts_df.filter("n_files > 1 OR log IS NULL")) as lookup_df:
            if lookup_df.filter("log IS NULL").count():
                flagged_df = envelopes_df.withColumn(
                    "problem", missing_timestamp_error()
                )
                self.quarantine.add(
                    flagged_df.select("problem", as_record(*envelopes_df.columns))
                )
            valid_df = Lookup(lookup_df, "log").join(
                routed_df.filter("log IS NOT NULL"), "left", spread_by=["received_at"]
            )
            prefix = f"{base_version.number if base_version else 0:012}-{sha256(label.encode()).hexdigest()[:8]}"
            file_index = F.pmod(F.hash("received_at"), F.coalesce("n_files", F.lit(1)))
            path = F.concat(
                "log", F.lit(f"/{prefix}-"), file_index.cast("string"), F.lit(".jsonl")
            )
            lines_df = valid_df.select(
                path.alias("path"), "seq", _line(envelopes_df).alias("line")
            )
            write_lines(
                lines_df.repartition("path").sortWithinPartitions("path", "seq"),
                self.folder,
            )
        self._writes.commit(base_version, [], label=label)


def write_event_log(
    envelopes_df: DataFrame, folder: str, label: str | None = None
) -> None:
    """Append envelopes to the logs under ``folder``. Convenience wrapper for ``EventLog.append``."""
    EventLog(envelopes_df.sparkSession, folder).append(envelopes_df, label)

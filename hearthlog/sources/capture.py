"""Read captures: directories with one Parquet table per dataset recorded by a fleet's collectors."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog import schemas
from hearthlog.session import configure, estimated_bytes

# Spark's minimum split size for a scan task. This much Parquet decompresses to about 100x as much JSON.
_MIN_BYTES_PER_TASK = 4 << 20


class Capture:
    """Reader for the capture tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def events(self) -> DataFrame:
        """Stored events: one row per appliance, event type and timestamp, with the items as a flat JSON object."""
        return self._read("appliance_events", schemas.EVENTS_SCHEMA, "ts")

    @property
    def envelopes(self) -> DataFrame:
        """Decoded events with their raw payloads, numbered in arrival order."""
        return self._read("event_envelopes", schemas.ENVELOPES_SCHEMA, "seq")

    @property
    def archive_lines(self) -> DataFrame:
        """Lines from the collectors' daily logs, numbered in read order."""
        return self._read("archive_lines", schemas.ARCHIVE_LINES_SCHEMA, "line_id")

    @property
    def frames(self) -> DataFrame:
        """Raw server-sent event (SSE) frames."""
        return self._read("wire_frames", schemas.FRAMES_SCHEMA, "frame_id")

    @property
    def responses(self) -> DataFrame:
        """Responses to the collectors' polling requests."""
        return self._read("poll_responses", schemas.RESPONSES_SCHEMA, "response_id")

    @property
    def appliance_listings(self) -> DataFrame:
        """Responses listing the appliances in each feed."""
        return self._read(
            "appliance_listings", schemas.APPLIANCE_LISTINGS_SCHEMA, "listing_id"
        )

    @property
    def program_listings(self) -> DataFrame:
        """Responses listing the programs available on each appliance."""
        return self._read(
            "program_listings", schemas.PROGRAM_LISTINGS_SCHEMA, "answer_id"
        )

    @property
    def collector_log(self) -> DataFrame:
        """Log entries about collector processes and connections."""
        return self._read("collector_log", schemas.COLLECTOR_LOG_SCHEMA, "entry_id")

    def _read(self, table: str, schema: str, repartition_col: str) -> DataFrame:
        """Read a table, repartitioning it if JSON parsing would otherwise leave most cores idle."""
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            _MIN_BYTES_PER_TASK // 8
            < estimated_bytes(df)
            < parallelism * _MIN_BYTES_PER_TASK // 2
        ):
            return df.repartition(parallelism, repartition_col)
        return df

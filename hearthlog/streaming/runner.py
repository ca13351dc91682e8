"""Shared streaming infrastructure: labelled micro-batches and a base class for incrementally updated tables.

Rows can arrive weeks late and must still be processed, so no job uses a watermark. To avoid unbounded executor state,
history is stored in tables partitioned by day, and a micro-batch reads only the rows at or after each key's earliest
new row. Only the current state, roughly one row per key, is read in full.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthlog.session import cached
from hearthlog.storage.files import FileSystem
from hearthlog.storage.keyed_table import HistoryTable, KeyedTable
from hearthlog.vocabulary import FLUSH_SECONDS

logger = logging.getLogger(__name__)

# Takes a micro-batch and its label. A batch replayed after a restart has the same rows and the same label.
Sink = Callable[[DataFrame, str], None]


def start_batches(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    flush_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``sink`` with a micro-batch every ``flush_seconds``. If None, process all available data and stop."""
    fs = FileSystem(stream.sparkSession, checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep labels unique.
        query_id = json.loads(fs.read_text(f"{checkpoint}/metadata"))["id"]
        # Aggregation updates are written once and need no caching. Other batches are read several times.
        with nullcontext() if output_mode == "update" else cached(batch):
            sink(batch, f"{query_id}-{batch_id}")
        logger.info(
            "Finished micro-batch %d of the stream at %s.", batch_id, checkpoint
        )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    if flush_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{flush_seconds} seconds").start()


class LiveTable(ABC):
    """A streaming job that incrementally updates one table. The table and all job state are stored under ``folder``.

    For tables that grow over time, set ``time`` to the timestamp key column used for daily partitioning.
    """

    schema: str
    keys: Sequence[str]
    time: str | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        table_args = spark, f"{folder}/table", self.schema, self.keys
        self.table = (
            HistoryTable(*table_args, self.time)
            if self.time
            else KeyedTable(*table_args)
        )

    def start(
        self, stream: DataFrame, flush_seconds: float | None = FLUSH_SECONDS
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        checkpoint = f"{self.folder}/checkpoint"
        return start_batches(
            self.prepare(stream),
            self.apply,
            checkpoint,
            flush_seconds,
            self.output_mode,
        )

    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""
        return self.table.read()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the table with one prepared micro-batch. Implementations must be idempotent."""

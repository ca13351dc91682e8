"""Dead-letter storage for invalid input, so bad records neither fail a job nor get lost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.session import empty_dataframe
from hearthlog.storage.appends import Appender
from hearthlog.storage.files import FileSystem

_SCHEMA = "problem string, record string"


def as_record(*columns: str) -> Column:
    """Serialize ``columns`` to a JSON ``record`` for quarantine. The result is null for rows with no ``problem``."""
    record_json = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.when(F.isnotnull("problem"), record_json).alias("record")


class Quarantine:
    """A table of invalid rows, with the full row as JSON in ``record`` and the rejection reason in ``problem``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._appender = Appender(spark, folder)

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Append the rows with a non-null ``problem``, using ``label`` as the idempotency key."""
        invalid_df = (
            rows.filter("problem IS NOT NULL")
            .select("problem", "record")
            .hint("rebalance")
        )
        self._appender.append(invalid_df.write.format("parquet"), label)

    def read(self) -> DataFrame:
        """Read the quarantined rows, deduplicated across runs."""
        if not FileSystem(self.spark, self.folder).exists(self.folder):
            return empty_dataframe(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.folder).distinct()

"""Read landing directories, where collectors write Parquet files for the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``folder``, oldest first, with at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)

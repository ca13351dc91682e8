"""Read and write archives: directory trees of daily JSON Lines logs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlog.plans.timeline import up_to_here
from hearthlog.storage.task_files import write_lines

_PATH = "_metadata.file_path"


def _partition_value(name: str, until: str = "/") -> Column:
    """Extract the value of the last ``<name>=<value>`` segment in the source file path."""
    value = F.substring_index(F.substring_index(_PATH, f"/{name}=", -1), until, 1)
    return F.when(F.col(_PATH).contains(f"/{name}="), value)


def _percent_decode(text: Column) -> Column:
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all logs under ``folder``, returning each line as ``line_text`` with its ``file_name``.

    A log is a *.jsonl file, or the part files in a directory named ``file_name=<name>`` or ``*.jsonl``. ``feed_id`` and
    ``log_date`` are parsed from ``feed_id=<feed>`` and ``log_date=<day>`` directories, and are null if those are absent.
    ``line_id`` sorts in read order: by feed, date, file name and position in the file. Part files named
    ``from_line=<number>.jsonl`` are the exception and sort by that number first.
    """
    basename, parent_dir = (
        F.substring_index(F.substring_index(_PATH, "/", -depth), "/", 1)
        for depth in (1, 2)
    )
    log_name = (
        F.when(
            parent_dir.startswith("file_name="),
            _percent_decode(_partition_value("file_name")),
        )
        .when(basename.endswith(".jsonl"), basename)
        .when(parent_dir.endswith(".jsonl"), parent_dir)
    )
    log_columns = {
        "feed_id": _partition_value("feed_id").try_cast("bigint"),
        "log_date": _partition_value("log_date").try_cast("date"),
        "file_name": _percent_decode(log_name),
    }
    from_line = _partition_value("from_line", until=".jsonl").try_cast("bigint")
    line_id = F.struct(
        from_line,
        *log_columns,
        _PATH,
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return (
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .withColumns(log_columns)
        .filter("file_name IS NOT NULL")
        .select(
            line_id.alias("line_id"), *log_columns, F.col("value").alias("line_text")
        )
    )


def unpack_archive(lines_df: DataFrame, folder: str) -> None:
    """Write captured lines as one log per feed and file name, preserving ``line_id`` order when read back.

    Each run of consecutive lines from the same log becomes a part file named after its first ``line_id``. Runs are
    detected within range partitions of ``line_id``, which also splits very large logs into multiple files.
    """
    partitioned_df = lines_df.repartitionByRange("line_id").withColumn(
        "range", F.spark_partition_id()
    )
    window = Window.partitionBy("range").orderBy("line_id")
    log_key = F.struct("feed_id", "file_name")
    flagged_df = partitioned_df.withColumn(
        "starts", ~log_key.eqNullSafe(F.lag(log_key).over(window))
    )
    encoded_name = F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20"))
    path = F.format_string(
        "feed_id=%d/file_name=%s/from_line=%d.jsonl", "feed_id", encoded_name, "line_id"
    )
    output_df = flagged_df.withColumn(
        "path", F.last(F.when(F.col("starts"), path), True).over(up_to_here(window))
    )
    write_lines(output_df.select("path", F.col("line_text").alias("line")), folder)

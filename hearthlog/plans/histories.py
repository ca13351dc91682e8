"""Separate short appliance histories, which fit in one task, from long ones that must be split into time slices.

Slicing costs a second pass and a join, so it is used only for appliances that need it. It never affects results.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.plans.slices import SLICE_SETTING

HISTORY_BYTES_SETTING = "spark.hearthlog.maxHistoryBytes"
DEFAULT_HISTORY_BYTES = 16 << 20

TASK_BYTES_SETTING = "spark.hearthlog.taskBytes"
DEFAULT_TASK_BYTES = 64 << 20

# The hash comes first so that sorts rarely have to compare IDs, which often share a prefix.
APPLIANCE_WINDOW = "PARTITION BY xxhash64(appliance_id), appliance_id"

# Approximate in-memory size of an event, excluding its items.
_ROW_BYTES = 128

# Slices are hash partitioned, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class HistorySplit:
    """Events split into ``short`` histories, sized for ``n_tasks`` tasks, and ``long`` histories, if any.

    If the long histories were measured, ``n_long_tasks`` is their task count and ``slice_rows`` the slice row limit.
    """

    short: DataFrame | None
    long: DataFrame | None
    n_tasks: int = 1
    n_long_tasks: int | None = None
    slice_rows: int | None = None


def _history_limit(spark: SparkSession) -> int:
    """Return the byte limit for short histories. Defaults to 0 (slice everything) if a slice width is configured."""
    default = (
        DEFAULT_HISTORY_BYTES if spark.conf.get(SLICE_SETTING, None) is None else 0
    )
    return int(spark.conf.get(HISTORY_BYTES_SETTING, str(default)))


def _task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _tasks_for_bytes(spark: SparkSession, n_bytes: int | None) -> int:
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil((n_bytes or 1) / (cores * _task_bytes(spark)))


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for sorting ``n_rows`` narrow rows with at most ``spark.hearthlog.taskBytes`` per task."""
    return _tasks_for_bytes(spark, n_rows * _ROW_BYTES)


def split_histories(events: DataFrame) -> HistorySplit:
    """Split histories by size, measured in one scan. Only long histories have their IDs collected to the driver.

    Tasks are sized by uncompressed bytes. Events compress so well that Spark, which uses the shuffle size, would
    assign each task ten times as much data.
    """
    spark = events.sparkSession
    if not (limit := _history_limit(spark)):
        return HistorySplit(None, events)
    size = F.sum(F.coalesce(F.octet_length("data"), F.lit(0)) + _ROW_BYTES)
    sizes = events.groupBy("appliance_id").agg(size.alias("size"))
    short_bytes, long_bytes, long_ids = sizes.selectExpr(
        f"sum(size) FILTER (WHERE size <= {limit})",
        f"sum(size) FILTER (WHERE size > {limit})",
        f"collect_list(appliance_id) FILTER (WHERE size > {limit})",
    ).first()
    n_tasks = _tasks_for_bytes(spark, short_bytes)
    if not long_ids:
        return HistorySplit(events, None, n_tasks)
    is_long = F.col("appliance_id").isin(long_ids)
    n_long_tasks = _tasks_for_bytes(spark, long_bytes)
    slice_rows = math.ceil(_task_bytes(spark) / (_SLICES_PER_TASK * _ROW_BYTES))
    return HistorySplit(
        events.filter(~is_long),
        events.filter(is_long),
        n_tasks,
        n_long_tasks,
        slice_rows,
    )


def split_histories_sql(spark: SparkSession, events_sql: str) -> tuple[str, str]:
    """Return queries for the events of short and long histories, classified by row count at query time."""
    max_rows = _history_limit(spark) // _ROW_BYTES
    long_ids_sql = f"SELECT appliance_id FROM ({events_sql}) GROUP BY appliance_id HAVING count(*) > {max_rows}"

    def build_join_sql(how: str) -> str:
        return f"SELECT /*+ BROADCAST(ids) */ * FROM ({events_sql}) {how} JOIN ({long_ids_sql}) AS ids USING (appliance_id)"

    return build_join_sql("LEFT ANTI"), build_join_sql("LEFT SEMI")

"""Partition event histories into time slices. Slice width affects how work is distributed, never the results."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.functions.time import DAY, HOUR, MINUTE, SECOND, to_micros
from hearthlog.session import estimated_bytes

SLICE_SETTING = "spark.hearthlog.sliceSeconds"
SLICE_ROWS_SETTING = "spark.hearthlog.maxSliceRows"
DEFAULT_SLICE_ROWS = 5_000_000

# Widths to try in order. One second always suffices: an appliance has at most one event per kind and microsecond.
_WIDTHS = (6 * HOUR, HOUR, 5 * MINUTE, 20 * SECOND, SECOND)

# Approximate size of an event in Parquet.
_BYTES_PER_EVENT = 12

_width_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def slice_width(spark: SparkSession) -> int:
    """Return the slice width in microseconds to use when the data is not measured.

    Unless configured, the width gives each core two slices per day, clamped between 20 seconds and one hour.
    """
    seconds = spark.conf.get(SLICE_SETTING, None)
    if seconds is not None:
        return to_micros(float(seconds))
    return min(
        max(DAY // (2 * spark.sparkContext.defaultParallelism), 20 * SECOND), HOUR
    )


def adaptive_slice_width(events: DataFrame, max_rows: int | None = None) -> int:
    """Return the configured width, or the largest that keeps every slice within the row limit, even during bursts.

    Measuring scans two columns, usually once, and the result is cached per DataFrame. Input small enough to fit in a
    single slice is not scanned. ``max_rows`` lowers the limit for this call only.
    """
    spark = events.sparkSession
    if spark.conf.get(SLICE_SETTING, None) is not None:
        return slice_width(spark)
    limit = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    if max_rows is not None:
        return _measure(events, min(limit, max_rows))
    if events not in _width_cache:
        _width_cache[events] = _measure(events, limit)
    return _width_cache[events]


def _measure(events: DataFrame, limit: int) -> int:
    width = _WIDTHS[0]
    if estimated_bytes(events) <= limit * _BYTES_PER_EVENT:
        return width
    while width > _WIDTHS[-1]:
        row_counts = events.groupBy("appliance_id", F.expr(time_slice(width))).count()
        max_count = row_counts.agg(F.max("count")).first()[0] or 0
        if max_count <= limit:
            break
        # Skip widths that would exceed the limit even if the largest slice's rows were uniformly distributed.
        width = next(
            (
                candidate
                for candidate in _WIDTHS
                if max_count * candidate <= limit * width
            ),
            _WIDTHS[-1],
        )
    return width


def time_slice(width: int, ts: str = "ts") -> str:
    """Return a SQL expression for the index of the ``width``-microsecond slice that contains ``ts``."""
    return f"unix_micros({ts}) DIV {width}"


def slice_tag(index_expr: str, *keys: str) -> str:
    """Return a SQL expression for a tag that distinguishes a key's slices, given the slice index ``index_expr``.

    The key's hash is mixed in so that sorts, which compare the first column cheaply, rarely have to compare keys.
    The tag must be non-nullable, or a join would filter only one of the shuffle's two readers and break exchange reuse.
    """
    return f"(xxhash64({', '.join(keys)}) ^ coalesce({index_expr}, 0))"


def sliced_sql(rows: str, width: int, *keys: str, n_tasks: int | None = None) -> str:
    """Return a subquery that adds each row's slice tag as ``slice`` and repartitions into ``n_tasks``, if given."""
    hint = (
        f"/*+ REPARTITION({n_tasks}, slice, {', '.join(keys)}) */ " if n_tasks else ""
    )
    return (
        f"(SELECT {hint}*, {slice_tag(time_slice(width), *keys)} AS slice FROM {rows})"
    )

"""Time-based train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.time import WEEK


def last_week_cutoff(events: DataFrame) -> Column:
    """Return a constant timestamp seven days before the latest event, or null if there are no events."""
    max_ts_micros = events.agg(F.unix_micros(F.max("ts"))).first()[0]
    return F.timestamp_micros(F.lit(max_ts_micros).cast("long") - WEEK)

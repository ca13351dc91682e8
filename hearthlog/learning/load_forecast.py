"""Forecast hourly program starts across the fleet for the coming week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions.time import HOUR, period_index
from hearthlog.session import materialize

_HOURS_PER_WEEK = 168

# Half-life of the exponential decay applied to historical counts.
_HALF_LIFE_WEEKS = 4

# Weight of the pooled weekday or weekend mean, in equivalent weeks of history for a single day of the week.
_POOLED_WEIGHT = 6


def forecast_fleet_load(sessions: DataFrame, cutoff: Column) -> DataFrame:
    """Return predicted and actual program starts for 168 hours, beginning with the hour that contains ``cutoff``.

    Each forecast is an exponentially weighted mean of the same hour in earlier weeks. A short history makes this
    noisy, so it is shrunk towards the mean for that hour of day, pooled over all weekdays or both weekend days.
    """
    cutoff_hour = period_index(cutoff, HOUR)
    start_hour, trigger_hour = (
        period_index(column, HOUR) - cutoff_hour
        for column in ("start_time", "trigger_time")
    )
    # For sessions still pending at the cutoff, use the trigger time, as the start time was not yet known.
    known_start = F.when(start_hour < 0, start_hour).when(
        trigger_hour < 0, trigger_hour
    )
    starts = sessions.select(
        F.explode(
            F.array_compact(F.array(known_start, F.when(start_hour >= 0, start_hour)))
        ).alias("hour")
    )
    hourly_counts = materialize(
        starts.groupBy("hour").agg(F.count("*").alias("starts"))
    )
    hour_range = hourly_counts.agg(
        F.sequence(F.least(F.min("hour"), F.lit(0)), F.lit(_HOURS_PER_WEEK - 1)).alias(
            "all"
        )
    )

    weight_expr = (
        f"IF(hour < 0, pow(2, hour / {_HOURS_PER_WEEK * _HALF_LIFE_WEEKS}), 0)"
    )
    epoch_hour = cutoff_hour + F.col("slot")
    # The Unix epoch was a Thursday, so adding 3 makes Monday day 0.
    is_weekend = F.pmod(F.floor(epoch_hour / 24) + 3, F.lit(7)) >= 5
    pool_window = Window.partitionBy(F.pmod(epoch_hour, F.lit(24)), is_weekend)
    pooled_mean = F.coalesce(
        F.try_divide(
            F.sum("seen").over(pool_window), F.sum("weight").over(pool_window)
        ),
        F.try_divide(
            *(
                F.sum(name).over(Window.partitionBy(F.col("slot") % 24))
                for name in ("seen", "weight")
            )
        ),
        F.lit(0.0),
    )
    return (
        hour_range.select(F.explode("all").alias("hour"))
        .join(hourly_counts, "hour", "left")
        .fillna(0)
        .groupBy(F.pmod("hour", F.lit(_HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.expr("sum(IF(hour < 0, 0, starts)) AS actual_starts"),
            F.expr(f"sum(starts * {weight_expr}) AS seen"),
            F.expr(f"sum({weight_expr}) AS weight"),
        )
        .select(
            F.timestamp_micros(epoch_hour * HOUR).alias("hour_start"),
            "actual_starts",
            (
                (F.col("seen") + pooled_mean * _POOLED_WEIGHT)
                / (F.col("weight") + _POOLED_WEIGHT)
            ).alias("predicted_starts"),
        )
        .filter("hour_start IS NOT NULL")
    )

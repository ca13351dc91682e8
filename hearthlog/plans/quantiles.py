"""Exact quantiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.plans.timeline import Timeline, running_sum, total

# Values share a slice only if their relative difference is below roughly 1 / _RESOLUTION.
_RESOLUTION = 4096


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **levels: float
) -> DataFrame:
    """Return one quantile column per level and the non-null count ``n_values`` for each group with non-null values.

    The quantile at level q is the value at position q * (n - 1) of the sorted group, interpolated linearly. Spark's
    built-in ``percentile`` collects a group into one buffer; this counts values and ranks them by value range instead.
    """
    value_col = F.col("_value")
    counts = (
        rows.select(
            F.struct(*keys).alias("_group"), F.col(value).cast("double").alias("_value")
        )
        .filter(value_col.isNotNull())
        .groupBy("_group", "_value")
        .agg(F.count("*").alias("_n"))
    )
    bucket_expr = f"floor(signum(_value) * log1p(abs(_value)) * {_RESOLUTION})"
    ranked = Timeline(["_group"], ["_value"], bucket_expr).scan(
        counts, _through=running_sum("_n"), _size=total("_n")
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, value_col))

    def quantile(level: float) -> Column:
        position = (F.col("_size") - 1) * level
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return F.when(low == high, low).otherwise(
            low + (high - low) * (position - F.floor(position))
        )

    return (
        ranked.groupBy("_group", "_size")
        .agg(*(quantile(level).alias(name) for name, level in levels.items()))
        .select("_group.*", F.col("_size").alias("n_values"), *levels)
    )

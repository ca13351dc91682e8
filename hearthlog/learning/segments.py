"""Cluster appliances by the time of day at which they are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.time import utc_hour_of_day
from hearthlog.session import materialize

_HOURS = range(24)


def usage_segments(
    sessions: DataFrame, min_sessions: int = 5, max_iterations: int = 10
) -> DataFrame:
    """Cluster appliances with at least ``min_sessions`` into four segments, using k-means on hourly session shares.

    Centroids are initialised from the appliances that peak at night, in the morning, afternoon and evening. This
    keeps segment ids stable across runs and ensures the result is never worse than that initial assignment.
    """
    share_exprs = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    profiles = materialize(
        sessions.withColumn("hour", utc_hour_of_day("trigger_time"))
        .groupBy("appliance_id")
        .agg(
            F.count("*").alias("n_sessions"), F.expr(f"array({share_exprs}) AS profile")
        )
        .filter(F.col("n_sessions") >= min_sessions)
        .withColumn(
            "peak_hour", F.expr("int(array_position(profile, array_max(profile)) - 1)")
        )
    )
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    )
    segment = F.expr("int(peak_hour DIV 6)")
    centroids = {}
    for _ in range(max_iterations):
        means = profiles.groupBy(segment.alias("segment")).agg(mean_profile).collect()
        new_centroids = {
            segment_id: [round(share, 12) for share in mean]
            for segment_id, mean in means
        }
        if new_centroids == centroids:
            break
        centroids = new_centroids
        segment = _nearest_centroid(new_centroids)
    return profiles.select(
        "appliance_id", "n_sessions", "peak_hour", segment.alias("segment")
    )


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> str:
        coordinates = ", ".join(f"{share!r}d" for share in centroid)
        return f"aggregate(zip_with(profile, array({coordinates}), (a, b) -> (a - b) * (a - b)), 0d, (a, b) -> a + b)"

    candidates = ", ".join(
        f"struct({squared_distance(centroid)} AS distance, {segment_id} AS number)"
        for segment_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates})).number")

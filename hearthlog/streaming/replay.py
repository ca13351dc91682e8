"""Replay captured tables through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthlog.session import scratch_folder
from hearthlog.sources.landing import read_landing

WAVES_SETTING = "spark.hearthlog.replayWaves"
DEFAULT_WAVES = 2


def replay(
    start_query: Callable[..., StreamingQuery], *inputs: tuple[DataFrame, Column | str]
) -> None:
    """Write the inputs to landing folders in chunks (waves), restarting the job to process each wave.

    Each input pairs a DataFrame with a numeric or timestamp column that defines arrival order. ``start_query`` is
    called with one stream per input, followed by ``flush_seconds=None``.
    """
    spark = inputs[0][0].sparkSession
    n_waves = int(spark.conf.get(WAVES_SETTING, str(DEFAULT_WAVES)))
    folder = scratch_folder(spark)
    for wave_index, wave in enumerate(
        zip(*(_split_into_waves(df, order_col, n_waves) for df, order_col in inputs))
    ):
        streams = []
        for input_index, df in enumerate(wave):
            df.write.parquet(f"{folder}/{input_index}/{wave_index}")
            streams.append(read_landing(spark, f"{folder}/{input_index}", df.schema))
        start_query(*streams, flush_seconds=None).awaitTermination()


def _split_into_waves(
    df: DataFrame, order_col: Column | str, n_waves: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_waves`` equal-width ranges of ``order_col``."""
    arrival = (F.col(order_col) if isinstance(order_col, str) else order_col).cast(
        "double"
    )
    lower, upper = (
        bound or 0.0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    wave = F.least(
        F.floor((arrival - lower) / (upper - lower + 1) * n_waves), F.lit(n_waves - 1)
    )
    return [df.filter(wave == wave_index) for wave_index in range(n_waves)]

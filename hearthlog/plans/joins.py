"""Skew-resistant joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.plans.slices import slice_width, time_slice
from hearthlog.plans.timeline import Timeline, last_non_null

SALT_BUCKETS = 16

BROADCAST_SETTING = "spark.hearthlog.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_RANGE_CHUNK = 4096
_BYTES_PER_WORD = 32


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("ts",),
) -> DataFrame:
    """Join ``facts`` to a lookup table that has few rows per key but grows with the fleet.

    Facts are salted into ``SALT_BUCKETS`` buckets by hashing the ``spread_by`` columns, and lookup rows are replicated
    to every bucket. Both sides are reshuffled, so adaptive query execution can split a skewed bucket further, or
    broadcast the lookup table if it turns out to be small. ``how`` is inner, left, semi or anti.
    """
    salted = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    join_keys = [on] if isinstance(on, str) else on
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


class Lookup:
    """A lookup table whose size determines the join strategy. It is measured eagerly, so should be cached or stored.

    A table no larger than ``spark.hearthlog.broadcastBytes`` is broadcast, which avoids shuffling the facts. Larger
    tables use a salted join. For inner and semi joins, a Bloom-style bitmap of key hashes, within the same size limit,
    filters out most unmatched facts before the shuffle.
    """

    def __init__(self, rows: DataFrame, on: str = "appliance_id"):
        self.rows = rows
        self.on = on
        self._limit = int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self._is_small = (
            rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        ) <= self._limit

    def join(
        self, facts: DataFrame, how: str = "inner", spread_by: Sequence[str] = ("ts",)
    ) -> DataFrame:
        """Join ``facts`` to this table. See ``salted_join`` for the arguments."""
        if self._is_small:
            return facts.join(F.broadcast(self.rows), self.on, how)
        if how in ("inner", "semi") and self._limit >= _BYTES_PER_WORD:
            facts = self._likely_matches(facts)
        return salted_join(facts, self.rows, self.on, how, spread_by)

    def _likely_matches(self, facts: DataFrame) -> DataFrame:
        word_idx = F.pmod(F.xxhash64(self.on), F.lit(self._limit // _BYTES_PER_WORD))
        mask = F.expr(f"shiftleft(1L, hash(`{self.on}`))")
        bitmap = self.rows.groupBy(word_idx.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return facts.join(
            F.broadcast(bitmap),
            (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
            "semi",
        )


def explode_range(
    rows: DataFrame, start_expr: str, end_expr: str, name: str
) -> DataFrame:
    """Explode the inclusive integer range between two SQL expressions into column ``name``, for use as a join key.

    Ranges are chunked and repartitioned first, so that a very long one does not create a huge array or a skewed task.
    """
    chunks = rows.selectExpr(
        "*", f"explode(sequence({start_expr}, {end_expr}, {_RANGE_CHUNK})) AS _chunk"
    )
    sequence_expr = f"sequence(_chunk, least({end_expr}, _chunk + {_RANGE_CHUNK - 1}))"
    return chunks.repartition(*chunks.columns).selectExpr(
        *rows.columns, f"explode({sequence_expr}) AS {name}"
    )


def nearest_join(
    probes: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    probe_time: str,
    target_order: Sequence[str],
    *,
    ahead: bool,
    name: str = "match",
    slice_micros: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """As-of join each probe to the nearest target with the same key, without generating all candidate pairs.

    Args:
        probes: The left side of the join. All rows are preserved.
        targets: The rows to look up.
        on: The join key columns, which must not be null.
        probe_time: The probes' time column.
        target_order: The targets' time column, followed by any tie-breaker columns.
        ahead: If true, match the first target at or after the probe; otherwise, the last one at or before it.
        name: The output struct column for the target's non-key columns; null if there is no match.
        slice_micros: The time slice width in microseconds. Defaults to ``slice_width``.
        n_tasks: The number of tasks for the combined rows of both sides. By default, Spark decides.
    """
    time_col, *tie_breakers = target_order
    value_cols = [
        column for column in targets.columns if column not in (*on, *target_order)
    ]
    # On equal timestamps, the scan must process targets before probes.
    tagged_targets = targets.select(
        *on,
        F.col(time_col).alias("_time"),
        F.lit(ahead).alias("_side"),
        F.struct(time_col, *tie_breakers, *value_cols).alias("_target"),
    )
    tagged_probes = probes.select(
        "*", F.col(probe_time).alias("_time"), F.lit(not ahead).alias("_side")
    )
    combined = tagged_probes.unionByName(tagged_targets, allowMissingColumns=True)
    slice_by = time_slice(slice_micros or slice_width(probes.sparkSession), "_time")
    timeline = Timeline(
        on, ("_time", "_side", "_target"), slice_by, backwards=ahead, n_tasks=n_tasks
    )
    matched = timeline.scan(combined, _nearest=last_non_null("_target"))
    return matched.filter(F.col("_target").isNull()).select(
        *probes.columns, F.col("_nearest").alias(name)
    )

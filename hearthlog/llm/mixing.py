"""Mix sources to target weights, fitting each source's token budget with whole documents."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    text_or_empty,
    unpack,
)
from hearthlog.session import materialize_to_parquet

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightingStrategy = Callable[[DataFrame], DataFrame]

_KNAPSACK_TOKENS = 1 << 16
_BUCKET_BITS = 8


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up each source in ``weights``, falling back to ``default``."""
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(*weights: float) -> WeightingStrategy:
    """Return a strategy that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        # Rank within sorted partitions and offset by the preceding partition sizes, so no single task gets all sources.
        position_columns = {
            "part": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        ordered = materialize_to_parquet(
            sources.orderBy(F.asc_nulls_last("source")).withColumns(position_columns)
        )
        offsets, n_preceding = [-1, 0], 0
        for partition_id, first_id, n in sorted(
            ordered.groupBy("part").agg(F.min("place"), F.count("*")).collect()
        ):
            offsets += [partition_id, (n_preceding - first_id) % len(weights)]
            n_preceding += n
        weight_index = (
            F.col("place") + F.create_map(*map(F.lit, offsets))[F.col("part")]
        ) % len(weights)
        weight = F.array(*(F.lit(float(weight)) for weight in weights))[
            weight_index.cast("int")
        ]
        return ordered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weigh: WeightingStrategy,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    size: Column | None = None,
) -> DataFrame:
    """Add ``copies``, the number of times each row is sampled, plus ``size``, ``source_size`` and the source's ``target``.

    A budget of ``budget_share`` times the total token count is split across sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed. A source is included for as many full epochs
    as fit its target. ``fit_budget`` fills the remainder from the histogram of exact document lengths, and for each
    length the documents with the lowest seeded hash get one extra copy. The result is deterministic regardless of input
    order and partitioning.

    Null is treated as a regular source. Rows of size 0, such as null or empty texts, are included only in full epochs.
    Duplicate rows count as separate documents. A source with a null, zero or negative weight is not sampled.

    Args:
        size: Token count of each row. Defaults to the number of words separated by ASCII whitespace. Null and negative
            values are treated as 0.
    """
    size = (
        F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN))
        if size is None
        else size
    )
    sample_hash = F.xxhash64(F.lit(seed), doc_id, text)
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        # Wrap the source in an array to make the join key null-safe.
        F.array(F.col(source).cast("string")).alias("key"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.shiftright(sample_hash, 64 - _BUCKET_BITS).alias("bucket"),
        sample_hash.alias("draw"),
    )

    # Split each (source, length) group into hash buckets so that heavily duplicated texts do not create a hot key.
    bucket_keys = ["key", "size", "bucket"]
    bucket_counts = materialize_to_parquet(
        sized_docs.groupBy(*bucket_keys).agg(F.count("*").alias("n"))
    )
    sources = bucket_counts.groupBy(F.col("key")[0].alias("source")).agg(
        F.sum(F.expr("size * n")).alias("source_size")
    )
    targets = allocate_budget(weigh(sources), budget_share, max_epochs)
    length_counts = bucket_counts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    quotas = _compute_quotas(
        length_counts,
        targets.select(F.array("source").alias("key"), "source_size", "target"),
        seed,
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("key", "size").orderBy("bucket")
    ) - F.col("n")
    bucket_quotas = bucket_counts.join(quotas, ["key", "size"]).withColumn(
        "quota", F.col("quota") - n_preceding
    )

    is_sampled = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw")
    ) <= F.col("quota")
    result = F.struct(
        "size",
        "source_size",
        "target",
        (F.col("epochs") + is_sampled.cast("int")).alias("copies"),
    )
    temp_column = unique_column_name()
    return unpack(
        sized_docs.join(bucket_quotas, bucket_keys, "left").select(
            "row.*", result.alias(temp_column)
        ),
        temp_column,
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a zero-based ``epoch``."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's token ``target``, computed from its ``source_size`` and ``weight`` by water-filling."""
    sources = materialize_to_parquet(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_tokens, capped_tokens, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (budget_share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-14):
            return sources.withColumn(
                "target", F.least(cap.cast("double"), level * weight)
            )
        level = next_level


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select to fill ``budget`` tokens.

    ``sizes`` must be positive and ascending, and ``counts`` gives the number of documents available for each.

    A large budget is first filled proportionally, which preserves the length distribution. The last 65,536 or more
    tokens are solved as a bounded knapsack for the nearest reachable sum. If the fit is not exact, the knapsack is
    retried with more of the budget, until it covers the whole budget or four times the longest document.
    """
    knapsack_budget = _KNAPSACK_TOKENS
    while True:
        selected = _allocate_proportionally(
            sizes, counts, max(0, budget - knapsack_budget)
        )
        selected += _solve_knapsack(
            sizes, counts - selected, budget - int(selected @ sizes), rng
        )
        if selected @ sizes == budget or knapsack_budget >= min(budget, 4 * sizes[-1]):
            return selected
        knapsack_budget *= 4


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate at most ``budget`` tokens across lengths, carrying each unused share over to the next shorter length."""
    selected = np.zeros_like(counts)
    total_tokens, carry = int(sizes @ counts), 0
    for size_index in reversed(range(len(sizes))):
        size = int(sizes[size_index])
        count = int(counts[size_index])
        carry += budget * size * count
        selected[size_index] = n = min(count, carry // (size * total_tokens))
        carry -= n * size * total_tokens
    return selected


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded subset sum by binary splitting into items of 1, 2, 4, ... documents, trying small items first."""
    items = []
    for size_index in rng.permutation(len(sizes)).tolist():
        remaining = min(int(counts[size_index]), 2 * budget // int(sizes[size_index]))
        exponent = 0
        while remaining:
            items.append((exponent, size_index, min(1 << exponent, remaining)))
            remaining = remaining - items[-1][2]
            exponent = exponent + 1
    items.sort(key=lambda item: item[0])

    reachable = np.zeros(budget + min(budget, sizes.max(initial=0)) + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    for item_index, (_, size_index, n) in enumerate(items):
        if reachable[budget]:
            break
        item_tokens = n * int(sizes[size_index])
        new_sums = item_tokens + np.flatnonzero(
            reachable[:-item_tokens] > reachable[item_tokens:]
        )
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        _, size_index, n = items[last_item[remaining]]
        selected[size_index] += n
        remaining -= n * sizes[size_index]
    return selected


def _compute_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of documents that get an extra copy, per source and length.

    A source with T tokens has at most ``sqrt(2 * T) + 1`` distinct lengths, so its histogram fits in one task at any
    corpus size.
    """

    @F.arrow_udf("array<bigint>")
    def fit_quotas(
        all_sizes: pa.Array, all_counts: pa.Array, budgets: pa.Array
    ) -> pa.Array:
        quotas = []
        for sizes, counts, budget in zip(all_sizes, all_counts, budgets.to_pylist()):
            sizes = sizes.values.to_numpy()
            counts = counts.values.to_numpy()
            rng = np.random.default_rng(seed % 2**64)
            quotas.append(np.zeros_like(counts))
            quotas[-1][sizes > 0] = fit_budget(
                sizes[sizes > 0], counts[sizes > 0], budget, rng
            )
        return pa.array(quotas, pa.list_(pa.int64()))

    histograms = length_counts.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("size", "n"))).alias("lengths")
    )
    plans = histograms.join(targets, "key").withColumn(
        "goal", F.round("target").cast("bigint")
    )
    plans = plans.withColumns(
        {
            "size": F.col("lengths.size"),
            "epochs": F.expr("goal div greatest(source_size, 1)"),
        }
    )
    plans = plans.withColumn(
        "quota", fit_quotas("size", "lengths.n", F.expr("goal - epochs * source_size"))
    )
    return plans.select(
        "key",
        "source_size",
        "target",
        "epochs",
        F.inline(F.arrays_zip("size", "quota")),
    )

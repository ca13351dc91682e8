"""Score texts by how well a context-mixing model of the corpus predicts them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.arrays import lengths_to_offsets
from hearthlog.llm.batches import (
    merge_counts,
    add_batch_columns,
    limit_arrow_batch_size,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)
from hearthlog.llm.columns import unique_column_name, unpack
from hearthlog.llm.context_mixing import (
    CONTEXT_BYTES,
    ORDERS,
    BitCode,
    BitCounts,
    Mixer,
    TextScorer,
    extract_ngrams,
    initial_parameters,
    iter_chunk_batches,
)
from hearthlog.session import materialize_to_parquet

_NGRAMS_PER_TASK = 1 << 20
_GRAMS_PER_SHARE = 1 << 18
_NGRAMS_PER_STEP = 512
_NGRAMS_PER_BATCH = 1 << 12
_TIE_GROUPS = 64


@dataclass(frozen=True)
class ContextModel:
    """A trained context-mixing model, as returned by ``fit_context_model``.

    ``grams`` is an arbitrarily large table in shared storage with the count ``n`` of each of the ``n_grams`` distinct
    n-grams. ``pairs`` holds the same counts aggregated by the last two bytes, so it has at most 65,536 entries.
    """

    byte_counts: list[int]
    pairs: tuple[np.ndarray, np.ndarray]
    grams: DataFrame
    n_grams: int
    parameters: np.ndarray


def fit_context_model(docs: DataFrame, *, text: str = "text") -> ContextModel:
    """Train a model on every byte of ``docs``. See ``hearthlog.llm.context_mixing`` for the method.

    A single pass over the texts computes exact n-gram counts. Each context's bit counts are derived from that table and
    are never shared between contexts. One mixer per hash partition is trained online on its rows in hash order, and the
    parameters are averaged. The model is therefore independent of input order and partitioning.

    Null texts are treated as empty, and duplicate rows are all counted. With no input rows, every byte costs eight bits.
    """
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(to_utf8_bytes(text).alias("text")).mapInArrow(
        _count_ngrams, "gram bigint, n bigint"
    )
    ngrams = materialize_to_parquet(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    )
    pair_stats = ngrams.groupBy(F.shiftright("gram", 8 * (CONTEXT_BYTES - 1))).agg(
        F.sum("n"), F.count("*")
    )
    pairs, counts, distinct_counts = (
        np.array(sorted(pair_stats.collect()), np.int64).reshape(-1, 3).T
    )
    byte_counts = np.zeros(256, np.int64)
    np.add.at(byte_counts, pairs >> 8, counts)
    model = ContextModel(
        byte_counts.tolist(),
        (pairs << 8 * (CONTEXT_BYTES - 1), counts),
        ngrams,
        int(distinct_counts.sum()),
        initial_parameters(),
    )
    return replace(model, parameters=_train_parameters(model))


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    *,
    text: str = "text",
    keep_text: bool = True,
    common_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``bits``, ``bits_per_byte`` and ``log10_probability`` columns, computed over each full text.

    Texts are normalized before scoring: A-Z is lowercased, words are joined by single spaces, and an end-of-text byte is
    appended. A null or empty text consists of that byte only. Every text starts from the same model state, so identical
    texts get identical scores.

    Args:
        keep_text: Whether to include the text column in the result. Intermediate rows are materialized, so dropping it
            saves a copy.
        common_bytes: Maximum broadcast size for the most frequent n-grams and their evidence. Evidence for all other
            n-grams is fetched with a join, so this affects performance but not the scores.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_scorer = broadcast_with_worker_cache(
        spark,
        TextScorer,
        model.byte_counts,
        *_load_frequent_ngram_evidence(model, common_bytes),
    )

    def score_from_broadcast(texts: pa.Array) -> tuple:
        bits, n_bytes = np.zeros((2, len(texts)))
        deferred = [[] for _ in range(len(texts))]
        for rows, chunks in iter_chunk_batches(texts):
            lengths, ngrams = extract_ngrams(chunks)
            spans = get_scorer().look_up(ngrams)
            starts = lengths_to_offsets(lengths)[:-1]
            all_found = np.minimum.reduceat(spans, starts) >= 0
            np.add.at(
                bits,
                rows[all_found],
                get_scorer().code_lengths(starts[all_found], lengths[all_found], spans),
            )
            np.add.at(n_bytes, rows, lengths)
            for i in np.flatnonzero(~all_found):
                chunk_spans = spans[starts[i] : starts[i] + lengths[i]]
                deferred[rows[i]].append(
                    (chunks[i], np.unique(~chunk_spans[chunk_spans < 0]))
                )
        return bits, n_bytes, deferred

    def score_deferred(chunks: pa.Array) -> tuple[np.ndarray]:
        ngrams, evidence = chunks.field("found").flatten().flatten()
        rare_evidence = ngrams.to_numpy(), _unpack_values(evidence, np.complex64)
        return (
            get_scorer().code_lengths_with(
                chunks.field("piece").to_pylist(), *rare_evidence
            ),
        )

    passthrough = (
        F.struct("*") if keep_text else F.struct("*").withField(text, F.lit(0))
    )
    packed = docs.select(
        passthrough.alias("carried"), to_utf8_bytes(text).alias("text")
    )
    schema = "bits double, n_bytes double, waiting array<struct<piece: binary, rare: array<bigint>>>"
    partial_scores = add_batch_columns(
        packed, F.col("text"), score_from_broadcast, schema
    )
    partial_scores = materialize_to_parquet(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    deferred = partial_scores.select(
        "row", F.posexplode("waiting.piece").alias("place", "piece")
    )
    lookups = partial_scores.select(
        "row", F.posexplode("waiting.rare").alias("place", "rare")
    )
    lookups = lookups.select("row", "place", F.explode("rare").alias("gram"))
    rare_ngrams = materialize_to_parquet(lookups.select("gram").distinct())
    chunk_evidence = lookups.join(
        _evidence(model, rare_ngrams, rare_ngrams.count()), "gram"
    ).groupBy("row", "place")
    chunk_evidence = chunk_evidence.agg(
        F.collect_list(F.struct("gram", "evidence")).alias("found")
    )
    deferred_scores = add_batch_columns(
        deferred.join(chunk_evidence, ["row", "place"]),
        F.struct("piece", "found"),
        score_deferred,
        "bits double",
    )
    deferred_scores = deferred_scores.groupBy("row").agg(
        F.sort_array(F.collect_list("bits")).alias("more")
    )

    # Sum in a fixed order so that floating-point rounding cannot give identical texts different scores.
    bits = F.coalesce(
        F.aggregate("more", F.col("bits"), lambda acc, x: acc + x), "bits"
    )
    scores = F.struct(
        bits.alias("bits"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
        (-bits * log10(2)).alias("log10_probability"),
    )
    temp_column = unique_column_name()
    scored = partial_scores.join(deferred_scores, "row", "left").select(
        "carried.*", scores.alias(temp_column)
    )
    return unpack(scored if keep_text else scored.drop(text), temp_column)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ngram_counts = empty_counts = (np.zeros(0, np.int64),) * 2
    for batch in batches:
        for _, chunks in iter_chunk_batches(batch["text"]):
            ngram_counts = merge_counts(
                ngram_counts, np.unique(extract_ngrams(chunks)[1], return_counts=True)
            )
            if len(ngram_counts[0]) >= _NGRAMS_PER_TASK:
                yield pa.record_batch(list(ngram_counts), names=["gram", "n"])
                ngram_counts = empty_counts
    yield pa.record_batch(list(ngram_counts), names=["gram", "n"])


def _repartition_ngrams(ngrams: DataFrame, n_ngrams: int, key: Column) -> DataFrame:
    n_partitions = max(1, ceil(n_ngrams / _GRAMS_PER_SHARE))
    return ngrams.repartitionById(
        n_partitions, F.pmod(F.hash(key), F.lit(n_partitions))
    )


def _lookup_ngrams(
    model: ContextModel,
    requested: DataFrame,
    n_requested: int,
    name: str,
    transform: Callable,
) -> DataFrame:
    """Return each distinct ``requested`` n-gram's training count ``n``, and ``transform(ngrams, bit_counts)`` as ``name``.

    N-grams are partitioned by the two bytes before their last, which co-locates all that share a context of order 2 or
    higher. Order-1 contexts would be hot keys, so their counts come from ``model.pairs`` instead.
    """
    code = BitCode(model.byte_counts)
    pairs = model.pairs

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            ngrams, counts = (
                column.to_numpy() for column in pa.concat_batches(all_batches).columns
            )
            lookup_keys = ngrams[counts == 0]
            ngram_counts = merge_counts((ngrams, counts))
            lookup_keys = lookup_keys[
                np.argsort(lookup_keys & (1 << 8 * CONTEXT_BYTES) - 1)
            ]
            tables = [
                BitCounts(code, order, *(pairs if order == 1 else ngram_counts))
                for order in ORDERS
            ]
            for start in range(0, len(lookup_keys), _NGRAMS_PER_BATCH):
                batch_keys = lookup_keys[start : start + _NGRAMS_PER_BATCH]
                values = transform(
                    batch_keys,
                    np.stack([table.of(batch_keys) for table in tables], axis=1),
                )
                n = ngram_counts[1][np.searchsorted(ngram_counts[0], batch_keys)]
                yield pa.record_batch(
                    {
                        "gram": batch_keys,
                        "n": n,
                        name: _pack_values(code, batch_keys, values),
                    }
                )

    combined = model.grams.unionByName(
        requested.select("gram", F.lit(0).cast("bigint").alias("n"))
    )
    partitioned = _repartition_ngrams(
        combined,
        model.n_grams + n_requested,
        F.shiftright("gram", 8 * (CONTEXT_BYTES - 2)).bitwiseAND(0xFFFF),
    )
    return partitioned.mapInArrow(
        lookup_partition, f"gram bigint, n bigint, {name} binary"
    )


def _train_parameters(model: ContextModel) -> np.ndarray:
    byte_counts = model.byte_counts
    parameters = model.parameters.copy()

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(byte_counts, parameters)
        for batch in _iter_minibatches(batches):
            mixer.learn(
                batch["gram"].to_numpy(),
                batch["n"].to_numpy(),
                _unpack_values(batch["bit_counts"], np.float32),
            )
        updated_indices = np.flatnonzero(mixer.parameters != parameters)
        yield pa.record_batch(
            {"place": updated_indices, "value": mixer.parameters[updated_indices]}
        )

    training_data = _lookup_ngrams(
        model,
        model.grams,
        model.n_grams,
        "bit_counts",
        lambda _, counts: counts.astype(np.float32),
    )
    partitioned = _repartition_ngrams(training_data, model.n_grams, F.col("gram"))
    updates = partitioned.sortWithinPartitions(F.xxhash64("gram"), "gram").mapInArrow(
        train_partition, "place bigint, value float"
    )
    means = (
        updates.groupBy("place")
        .agg(F.avg(F.col("value").cast("decimal(12, 7)")).cast("float"))
        .toArrow()
    )
    parameters[means[0].to_numpy()] = means[1].to_numpy()
    return parameters


def _iter_minibatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield minibatches of up to ``_NGRAMS_PER_STEP`` rows, regardless of input batch boundaries."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        minibatches = [
            rows.slice(start, _NGRAMS_PER_STEP)
            for start in range(0, len(rows), _NGRAMS_PER_STEP)
        ]
        yield from minibatches[:-1]
        remainder = minibatches[-1:]
    yield from remainder


def _evidence(model: ContextModel, requested: DataFrame, n_requested: int) -> DataFrame:
    """Return the training count ``n`` and the ``evidence`` for each of the distinct ``requested`` n-grams."""
    mixer = Mixer(model.byte_counts, model.parameters)
    return _lookup_ngrams(
        model,
        requested,
        n_requested,
        "evidence",
        lambda *args: mixer.evidence(*args).astype(np.complex64),
    )


def _load_frequent_ngram_evidence(
    model: ContextModel, byte_budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequent n-grams and their evidence, up to ``byte_budget`` bytes in total, by ascending count."""
    # Find the cutoff without sorting, using a log-scale histogram of counts (four bins per doubling). Hashes break ties.
    rank = _TIE_GROUPS * F.floor(4 * F.log2("n")) + F.pmod(
        F.hash("gram"), F.lit(_TIE_GROUPS)
    )
    entry_bytes = (
        8
        + 8
        * F.lit(BitCode(model.byte_counts).lengths.tolist())[
            F.shiftright("gram", 8 * CONTEXT_BYTES)
        ]
    )
    histogram = (
        model.grams.groupBy(rank).agg(F.count("*"), F.sum(entry_bytes)).collect()
    )
    n_selected, is_frequent = 0, F.lit(True)
    for bin_rank, n_distinct, n_bytes in sorted(histogram, reverse=True):
        if (byte_budget := byte_budget - n_bytes) < 0:
            is_frequent = rank > bin_rank
            break
        n_selected += n_distinct
    frequent = (
        _evidence(model, model.grams.filter(is_frequent), n_selected)
        .toArrow()
        .sort_by("n")
    )
    return frequent["gram"].to_numpy(), _unpack_values(
        frequent["evidence"].combine_chunks(), np.complex64
    )


def _pack_values(code: BitCode, ngrams: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack ``values``, which has one row per bit decision, into one binary value per n-gram."""
    offsets = (
        lengths_to_offsets(code.lengths[ngrams >> 8 * CONTEXT_BYTES])
        * values[:1].nbytes
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ngrams), buffers)


def _unpack_values(packed: pa.Array, dtype: type) -> np.ndarray:
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].view(dtype)

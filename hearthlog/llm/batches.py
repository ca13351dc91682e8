"""Arrow and NumPy helpers that keep the memory usage of a Python task bounded."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlog.functions.arrays import slice_by_size
from hearthlog.llm.columns import text_or_empty, expand_struct

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Byte translation tables for ``split_words``. Both lowercase A-Z; the second also maps non-alphanumeric ASCII to spaces.
LOWER_CASE = bytes(range(256)).lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)

Built = TypeVar("Built")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at ``BATCH_BYTES``, as text operators use many times the batch size in memory."""
    spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def add_batch_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Iterable],
    schema: str,
    parts: int = 1,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF.

    Each batch is split into at most ``parts`` chunks. ``compute`` takes a chunk and returns its columns in schema order.
    """
    limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_chunk(values: pa.Array) -> pa.Array:
        columns = [
            pa.array(column, field.type)
            for column, field in zip(compute(values), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(return_type)
    def process_batch(values: pa.Array) -> pa.Array:
        chunk_size = -(-len(values) // parts)
        return pa.concat_arrays(
            [
                process_chunk(values[i : i + chunk_size])
                for i in range(0, len(values), chunk_size)
            ]
        )

    return expand_struct(df, process_batch(input_column))


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Built], *data
) -> Callable[[], Built]:
    """Broadcast plain ``data`` of bounded size and return a getter that caches ``factory(*data)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            # Workers are reused, and Arrow's memory pool would otherwise retain the peak allocation of earlier tasks.
            pa.default_memory_pool().release_unused()
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split and concatenate batches with a ``text`` column into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes // 8
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                output_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield output_batch
    if buffer:
        yield pa.concat_batches(buffer)


def split_words(
    texts: pa.Array, translation: bytes | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split binary ``texts`` on ASCII whitespace and return the words, in order, with their row indices."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    if translation and data:
        data = pa.py_buffer(data.to_pybytes().translate(translation))
    unvalidated_strings = pa.Array.from_buffers(
        pa.string(), len(texts), [None, offsets, data], offset=texts.offset
    )
    word_lists = pc.ascii_split_whitespace(unvalidated_strings)
    words = word_lists.flatten().view(pa.binary())
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), word_lists.value_lengths().to_numpy()
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, row_indices)
        if is_nonempty.all()
        else (words.filter(is_nonempty), row_indices[is_nonempty])
    )


def merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key across ``(keys, counts)`` pairs, each with sorted, distinct keys."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def hash_slots(keys: np.ndarray, n_bits: int) -> np.ndarray:
    """Map 64-bit keys to slots in a table of size ``2**n_bits`` using Fibonacci hashing."""
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes >>= np.uint64(64 - n_bits)
    return hashes.view(np.int64)

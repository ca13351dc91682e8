"""Stateful folds over ordered groups, for the rare logic that window functions cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    fold: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group through a generator without loading the whole group into memory.

    ``fold`` receives the group's rows sorted by ``order_by``, as tuples of the non-key columns; none may be null. The
    result has the key columns, followed by the fields of the yielded tuples, which ``schema`` describes.
    """
    n_keys = len(keys)
    value_cols = [name for name in df.columns if name not in keys]
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def iter_keyed_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, tuple]]:
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ]
            yield from zip(zip(*columns[:n_keys]), zip(*columns[n_keys:]))

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_keyed_rows(batches), key=lambda pair: pair[0])
        folded = (
            key + row
            for key, pairs in groups
            for row in fold(pair[1] for pair in pairs)
        )
        while chunk := list(islice(folded, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    ordered = (
        df.select(*keys, *value_cols)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )
    return ordered.mapInArrow(fold_partition, output_schema)

"""Connected components by iterative edge contraction within partitions."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.arrays import smallest_connected
from hearthlog.plans.joins import Lookup
from hearthlog.session import materialize_to_parquet

STAR_SCHEMA = "node bigint, root bigint"

_EDGES_AT_ONCE = 1 << 20


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into star graphs with the same connectivity, using a bounded edge buffer.

    A star has one row per ``node`` except the smallest, which is the ``root``. A clique thus shrinks to linear size.
    """
    buffer, n_buffered = [], 0
    for chunk in edges:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= _EDGES_AT_ONCE:
            buffer = [_edges_to_stars(buffer)]
            n_buffered = len(buffer[0][0])
            if n_buffered >= _EDGES_AT_ONCE // 2:
                yield pa.record_batch(list(buffer.pop()), names=["node", "root"])
                n_buffered = 0
    if n_buffered:
        yield pa.record_batch(list(_edges_to_stars(buffer)), names=["node", "root"])


def merge_stars(stars: DataFrame) -> DataFrame:
    """Merge overlapping stars until each component is a single star rooted at its smallest node.

    Each iteration repartitions by node, contracts the edges within each partition, and then points each row at its
    root's root (Kiveris et al., "Connected components in MapReduce and beyond", 2014). Rows are never partitioned by
    root, so a very large component stays distributed across all tasks. The lookup covers only unresolved nodes: those
    that have a root and either are a root themselves or have a second one. Each iteration is materialized as Parquet
    in the shared directory.
    """
    while True:
        stars = materialize_to_parquet(
            stars.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_rows, STAR_SCHEMA)
        )
        parent_pointers = stars.selectExpr(
            "stack(2, node, root, root, NULL) AS (member, above)"
        ).toDF("root", "above")
        unresolved = materialize_to_parquet(
            parent_pointers.groupBy("root")
            .agg(
                F.min("above").alias("next"), (F.count("*") > 1).alias("has_other_role")
            )
            .filter("next IS NOT NULL AND has_other_role")
            .select("root", "next")
        )
        if not unresolved.count():
            return stars
        with_next_root = Lookup(unresolved, "root").join(
            stars, "left", spread_by=["node"]
        )
        stars = with_next_root.selectExpr("node", "coalesce(next, root) AS root")


def _contract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _edges_to_stars(
    edges: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    dict_encoded = pa.array(
        np.concatenate([chunk[side] for side in (0, 1) for chunk in edges])
    ).dictionary_encode()
    nodes, rank = np.unique(dict_encoded.dictionary.to_numpy(), return_inverse=True)
    root_indices = smallest_connected(
        len(nodes), *rank[dict_encoded.indices.to_numpy()].reshape(2, -1)
    )
    is_leaf = root_indices != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root_indices[is_leaf]]

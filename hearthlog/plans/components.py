"""Connected components of a graph represented as a DataFrame of edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.plans.joins import salted_join
from hearthlog.session import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node of its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then contracts the graph.
    Rehashing shrinks even a long chain by a constant factor, so the number of iterations is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for iteration in count():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        # Use each hash for two iterations, so that a hub that merged into a spoke can absorb its remaining spokes.
        priority = F.struct(F.xxhash64(F.lit(iteration // 2), "neighbour"), "neighbour")
        mapping = materialize_to_parquet(
            neighbours.groupBy("node").agg(
                F.min(priority)["neighbour"].alias("component")
            )
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, spread_by="b"),
            "b",
            mapping,
            spread_by="a",
        )
        edges = materialize_to_parquet(
            contracted.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "component", labels, spread_by="node")
    return labels


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = salted_join(df, lookup, column, "left", spread_by=[spread_by])
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")

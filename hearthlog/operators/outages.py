"""Group appliances that repeatedly disconnect together, which indicates a shared network fault.

In a blackout, millions of appliances disconnect at once, and exact link counts require comparing them pairwise.
Appliances are therefore hash-partitioned into blocks, and each pair of blocks is a *tile* that one task processes in a
small adjacency matrix. The task emits only each appliance's link count and one edge that preserves connectivity; pairs
are never stored or shuffled. A disconnect is replicated only to the tiles of blocks with a disconnect close in time,
so replication is minimal outside blackouts.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.arrays import slice_by_size, concat_ranges, smallest_connected
from hearthlog.functions.time import DAY, period_index, to_micros
from hearthlog.operators.items import filter_appliance_events
from hearthlog.plans.components import connected_components
from hearthlog.plans.joins import salted_join
from hearthlog.session import materialize
from hearthlog.vocabulary import DISCONNECTED

_MAX_PAIRS_PER_BATCH = 1 << 16


def outage_groups(
    events: DataFrame,
    tolerance_seconds: float = 3,
    min_days: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Return one row per linked appliance, with its group and its number of direct links.

    Two appliances are linked if they disconnect within ``tolerance_seconds`` of each other on at least ``min_days``
    days. A group is a connected component of these links, identified by its smallest appliance id. ``block_size`` is
    the approximate number of appliances per block; it affects partitioning but not the result.
    """
    tolerance_micros = to_micros(tolerance_seconds)
    if tolerance_micros <= 0 or DAY % tolerance_micros or min_days < 1:
        raise ValueError(
            "The tolerance must divide a day evenly, and min_days must be at least 1."
        )

    def count_links(disconnects: pa.Table) -> pa.Table:
        return _count_tile_links(disconnects, tolerance_micros, min_days)

    tiles = _tile_disconnects(events, tolerance_micros, block_size).groupBy(
        "low_block", "high_block"
    )
    edges = tiles.applyInArrow(
        count_links, "node string, anchor string, n_links bigint"
    )
    edges = materialize(
        edges.groupBy("node", "anchor").agg(F.sum("n_links").alias("n_links"))
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = materialize(
        connected_components(edges.selectExpr("node AS a", "anchor AS b")).join(
            link_counts, "node"
        )
    )
    groups = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(nodes, groups, "component", spread_by=["node"]).select(
        F.col("node").alias("appliance_id"), "group_id", "group_size", "n_links"
    )


def _tile_disconnects(
    events: DataFrame, tolerance_micros: int, block_size: int
) -> DataFrame:
    """Replicate each disconnect to every tile in which it may coincide with another.

    Timestamps are assigned to buckets (``tick``) as wide as the tolerance. Only an appliance's first and last
    disconnect per bucket matter, which limits the rows from a flapping appliance. A disconnect can only coincide with
    those in the same or an adjacent bucket.
    """
    disconnects = materialize(
        filter_appliance_events(events)
        .filter(F.col("event") == DISCONNECTED)
        .groupBy(
            F.col("appliance_id").alias("node"),
            period_index("ts", tolerance_micros).alias("tick"),
        )
        .agg(
            F.array_distinct(
                F.array(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts")))
            ).alias("times")
        )
    )
    n_blocks = max(
        1,
        ceil(disconnects.agg(F.approx_count_distinct("node")).first()[0] / block_size),
    )
    disconnects = disconnects.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks))
    )
    candidate_blocks = (
        disconnects.withColumn(
            "near", F.explode(F.sequence(F.col("tick") - 1, F.col("tick") + 1))
        )
        .groupBy("near")
        .agg(
            F.collect_set("block").alias("partners"),
            F.expr("collect_set(IF(tick = near, block, NULL)) AS present"),
            F.expr("min(node) != max(node) AS is_shared"),
        )
        .filter("is_shared")
        .select(
            F.col("near").alias("tick"), F.explode("present").alias("block"), "partners"
        )
    )
    return (
        disconnects.join(candidate_blocks, ["tick", "block"])
        .withColumn("partner", F.explode("partners"))
        .selectExpr(
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "block",
            "node",
            "explode(times) AS time",
        )
    )


def _count_tile_links(
    disconnects: pa.Table, tolerance_micros: int, min_days: int
) -> pa.Table:
    """Return a tile's linked nodes, each with its ``n_links`` in the tile and an ``anchor`` node in its component.

    The anchor is the smallest connected node in the node's own block; that node in turn uses the smallest one in the
    other block. Most tiles then emit the same anchor, so their output aggregates to about one row per node.
    """
    disconnects = disconnects.sort_by("time")
    node_ids, node_indices, times = [], [], []
    for block_col in ("low_block", "high_block"):
        block_rows = disconnects.filter(
            pc.equal(disconnects["block"], disconnects[block_col])
        )
        node_ids.append(pc.unique(block_rows["node"]).sort())
        node_indices.append(
            pc.index_in(block_rows["node"], node_ids[-1]).to_numpy().astype(np.intp)
        )
        times.append(block_rows["time"].to_numpy())
    is_diagonal = disconnects["low_block"][0] == disconnects["high_block"][0]
    height, width = map(len, node_ids)

    n_days, last_day = np.zeros((2, height * width), np.int32)
    for day, low, high in _iter_coincident_pairs(*times, tolerance_micros):
        cells = node_indices[0][low] * width + node_indices[1][high]
        cells = cells[last_day[cells] != day]
        n_days[cells] += 1
        last_day[cells] = day
    adjacency = n_days.reshape(height, width) >= min_days
    if is_diagonal:
        np.fill_diagonal(adjacency, False)

    low, high = np.nonzero(adjacency)
    root = smallest_connected(height + width, low, high + height)
    n_links = np.append(adjacency.sum(axis=1), adjacency.sum(axis=0))
    members = np.flatnonzero(n_links)
    min_high_node = np.full(height + width, height + width)
    np.minimum.at(
        min_high_node, root[members[members >= height]], members[members >= height]
    )
    anchors = np.where(
        members > min_high_node[root[members]],
        min_high_node[root[members]],
        root[members],
    )
    link_counts = np.where(is_diagonal & (members >= height), 0, n_links[members])
    node_ids = pa.concat_arrays(node_ids)
    return pa.table(
        {
            "node": node_ids.take(members),
            "anchor": node_ids.take(anchors),
            "n_links": link_counts,
        }
    )


def _iter_coincident_pairs(
    low_times: np.ndarray, high_times: np.ndarray, tolerance_micros: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs whose timestamps in two sorted arrays are within the tolerance.

    Batches are grouped by the day of each pair's earlier timestamp, with days numbered from 1.
    """
    for day_number, day in enumerate(
        np.unique(np.append(low_times, high_times) // DAY), 1
    ):
        for earlier, later in ((low_times, high_times), (high_times, low_times)):
            day_indices = np.arange(
                *np.searchsorted(earlier, [day * DAY, (day + 1) * DAY])
            )
            starts = np.searchsorted(later, earlier[day_indices])
            counts = (
                np.searchsorted(
                    later, earlier[day_indices] + tolerance_micros, side="right"
                )
                - starts
            )
            for batch in slice_by_size(counts, _MAX_PAIRS_PER_BATCH):
                pair = np.repeat(day_indices[batch], counts[batch]), concat_ranges(
                    starts[batch], counts[batch]
                )
                yield day_number, *(pair if earlier is low_times else pair[::-1])

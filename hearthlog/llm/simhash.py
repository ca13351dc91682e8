"""Near-duplicate detection on 64-bit SimHash fingerprints, bucketed by the anchor points of a covering code.

Every bit string of the code's length is within the covering radius of an *anchor*, which identifies its home bucket. If
two strings differ in at most t bits, each is within the radius plus t of the other's anchor. Each fingerprint therefore
probes the buckets within that distance, and each bucket compares its probes with its members (Afrati et al.,
"Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014).

A code over all 64 bits would replicate each fingerprint to tens of thousands of buckets. Instead, the perfect Hamming
code of length 31, with 2**26 anchors and radius 1, is applied to each half of the fingerprint. The distance threshold
is split between the halves: if at most 4 bits differ, then at most 2 differ in the first half or at most 1 in the
second. No matching pair is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthlog.functions.arrays import slice_by_size, concat_ranges
from hearthlog.llm.batches import add_batch_columns, to_utf8_bytes
from hearthlog.llm.columns import unique_column_name
from hearthlog.llm.components import STAR_SCHEMA, contract_edges, merge_stars
from hearthlog.llm.skew import get_shuffle_partitions, salted_join
from hearthlog.plans.joins import Lookup
from hearthlog.session import materialize_to_parquet

_SEED = 42
_CODE_LENGTH = 31
_COVERING_RADIUS = 1
_MAX_DISTANCE = 7
_SHINGLES_PER_BATCH = (1 << 16) - 1
_COMPARISONS_PER_BATCH = 1 << 18


def add_fingerprints(
    docs: DataFrame, *, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add the SimHash ``fingerprint`` of each full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates. Text with fewer than ``shingle_words`` words forms a single shingle.
    Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(content, shingle_words)
                    for content in texts.to_pylist()
                ),
                "<i8",
            )
        ]

    return add_batch_columns(
        docs, to_utf8_bytes(text), compute_fingerprints, "fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    tile: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. ``is_first`` flags the row with that id and its exact duplicates. Null and
    empty texts have fingerprint 0, which is matched like any other. Null ids sort last, and ties on id are broken by
    text hash. Other columns are ignored.

    Args:
        tile: Buckets with more members than this are split into tiles that are distributed across tasks.
    """
    text_df = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.col(text).alias("text"),
    )
    fingerprints_df = materialize_to_parquet(
        add_fingerprints(text_df, shingle_words=shingle_words).drop("text")
    )
    components_df = cluster_fingerprints(
        materialize_to_parquet(fingerprints_df.select("fingerprint").distinct()),
        max_distance,
        tile,
    )
    clustered_df = salted_join(
        fingerprints_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        F.col("doc_id"),
    )
    clustered_df = materialize_to_parquet(
        clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )

    # Find each component's first row with a two-stage aggregation: within each salt, then across salts.
    salted_df = clustered_df.withColumn(
        "salt", F.pmod(F.hash("doc_id"), F.lit(get_shuffle_partitions(clustered_df)))
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_last"), "doc_id", "text_hash"
    )
    canonical_df = salted_df.groupBy("root", "salt").agg(
        F.min(F.min(sort_key)).over(Window.partitionBy("root")).alias("first")
    )
    return salted_df.join(canonical_df, ["root", "salt"]).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep exactly one row, the first, per ``find_near_duplicates`` component, preserving all columns."""
    join_key = unique_column_name()
    order_col = unique_column_name()
    canonical_df = find_near_duplicates(
        docs, doc_id=doc_id, text=text, **options
    ).filter("is_first")
    # JSON gives both join keys the same type, so the window reuses the join's partitioning and text is shuffled once.
    doc_key = F.struct(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")
    )
    keyed_df = docs.withColumn(join_key, F.to_json(doc_key))
    matched_df = keyed_df.join(
        canonical_df.select(F.to_json(F.struct("doc_id", "text_hash")).alias(join_key)),
        join_key,
        "left_semi",
    )
    sortable_df = matched_df.withColumn(
        order_col, F.struct("*").dropFields(text).cast("string")
    )
    ranked_df = sortable_df.withColumn(
        order_col, F.row_number().over(Window.partitionBy(join_key).orderBy(order_col))
    )
    return ranked_df.filter(F.col(order_col) == 1).drop(join_key, order_col)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, tile: int = 2048
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values, mapping each non-root ``node`` to ``root``, its component's minimum.

    Edges are contracted in the task that finds them, so large clusters are never materialized as all their pairs.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {_MAX_DISTANCE}.")
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    partitioned_df = fingerprints_df.select("fingerprint").repartition(
        get_shuffle_partitions(fingerprints_df), "fingerprint"
    )
    half_dfs = [
        _add_home_bucket(partitioned_df, half) for half in range(len(thresholds))
    ]
    bucketed_df = reduce(
        DataFrame.union, map(_expand_bucket_probes, half_dfs, thresholds)
    )

    bucket_sizes_df = (
        reduce(DataFrame.union, half_dfs).groupBy(F.col("home").alias("anchor")).count()
    )
    hot_buckets_df = bucket_sizes_df.filter(F.col("count") > tile).select(
        "anchor", F.ceil(F.col("count") / tile).alias("side")
    )
    joined_df = Lookup(materialize_to_parquet(hot_buckets_df), "anchor").join(
        bucketed_df, "left", spread_by=["fingerprint"]
    )

    # Replicate members along a row of the square tile grid and probes along a column, so each pair shares one tile.
    grid_size = F.coalesce("side", F.lit(1)).cast("int")
    hash_index = F.pmod(F.hash("fingerprint"), grid_size)
    replica_index = F.col("other")
    replicated_df = joined_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), grid_size - 1))
    )
    tile_id = F.when(
        F.col("is_visitor"), replica_index * grid_size + hash_index
    ).otherwise(hash_index * grid_size + replica_index)
    tiles_df = replicated_df.select(
        "anchor", tile_id.alias("tile"), "is_visitor", "fingerprint"
    ).repartition("anchor", "tile")
    sorted_df = tiles_df.sortWithinPartitions("anchor", "tile", "is_visitor")
    return merge_stars(
        sorted_df.mapInArrow(
            lambda batches: contract_edges(_find_edges(batches, max_distance)),
            STAR_SCHEMA,
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _add_home_bucket(fingerprints_df: DataFrame, half: int) -> DataFrame:
    """Add ``word`` (one fingerprint half, tagged with its index), its ``syndrome`` and ``home`` (the nearest anchor).

    The syndrome is the XOR of the 1-based positions of the set bits. It is 0 for an anchor; otherwise it is the
    position of the bit that differs from the nearest anchor.
    """
    bits = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(
        (1 << _CODE_LENGTH) - 1
    )
    words = fingerprints_df.withColumn("word", bits.bitwiseOR(half << 32))

    def compute_parity(syndrome_bit: int) -> Column:
        mask = sum(
            1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> syndrome_bit & 1
        )
        return F.bit_count(F.col("word").bitwiseAND(mask)) % 2

    syndrome = sum(
        compute_parity(syndrome_bit) * (1 << syndrome_bit)
        for syndrome_bit in range(_CODE_LENGTH.bit_length())
    )
    return words.withColumn("syndrome", syndrome).withColumn(
        "home", F.expr("word ^ (shiftleft(1L, syndrome) >> 1)")
    )


def _expand_bucket_probes(words: DataFrame, threshold: int) -> DataFrame:
    """Emit a member row for each fingerprint's home bucket and a probe row (``is_visitor``) per bucket in range.

    A matching pair could be found in either home bucket. One is enough, so anchors smaller than ``home`` are skipped.
    """
    masks_by_syndrome = [[] for _ in range(_CODE_LENGTH + 1)]
    for n_bits in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(_CODE_LENGTH), n_bits):
            masks_by_syndrome[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    mask_lookup = F.from_json(F.lit(str(masks_by_syndrome)), "array<array<bigint>>")
    exploded_df = words.withColumn("flip", F.explode(mask_lookup[F.col("syndrome")]))
    anchors_df = exploded_df.withColumn("anchor", F.expr("word ^ flip")).filter(
        "anchor >= home"
    )
    probes_df = anchors_df.select(
        "anchor", "fingerprint", F.lit(True).alias("is_visitor")
    )
    return probes_df.union(words.select("home", "fingerprint", F.lit(False)))


def _find_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each probe with its tile's members, which sort first. Only members carry over to the next batch."""
    carryover = None
    for batch in filter(len, batches):
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if carryover:
            columns = list(map(np.concatenate, zip(carryover, columns)))
        anchors, tiles, is_probe, fingerprints = columns
        is_group_start = np.append(
            True, (anchors[1:] != anchors[:-1]) | (tiles[1:] != tiles[:-1])
        )
        starts, group_ids = (
            np.flatnonzero(is_group_start),
            np.cumsum(is_group_start) - 1,
        )
        n_members = np.bincount(group_ids[~is_probe], minlength=len(starts))
        probe_indices = np.flatnonzero(is_probe & (n_members[group_ids] > 0))
        for chunk in slice_by_size(
            n_members[group_ids[probe_indices]], _COMPARISONS_PER_BATCH
        ):
            probe_groups = group_ids[probe_indices[chunk]]
            src = np.repeat(fingerprints[probe_indices[chunk]], n_members[probe_groups])
            dst = fingerprints[
                concat_ranges(starts[probe_groups], n_members[probe_groups])
            ]
            is_match = (
                np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            ) & (src != dst)
            yield src[is_match], dst[is_match]
        carryover = [
            column[starts[-1] : starts[-1] + n_members[-1]] for column in columns
        ]

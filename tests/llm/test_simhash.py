"""Tests for SimHash fingerprints and their connected components against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthlog.llm import components
from hearthlog.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from hearthlog.plans.joins import BROADCAST_SETTING
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def signed(number):
    return number - (number >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[n : n + 4]), 42)
        for n in range(max(len(words) - 3, bool(words)))
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(fingerprints, max_distance):
    """Return the smallest list index in each fingerprint's connected component."""
    groups = [{index} for index in range(len(fingerprints))]
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            (fingerprints[i] ^ fingerprints[j]) % 2**64
        ).bit_count() <= max_distance and j not in groups[i]:
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    return list(map(min, groups))


def test_fingerprints_and_components_match_reference(spark):
    texts = [
        generate_text(n % 6, 400) + generate_text(n, n // 6) for n in range(60)
    ] + [generate_text(1, 400).upper()]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "again " * 70_000 + generate_text(1, 50),
    ]
    rows = collect_sorted(
        find_near_duplicates(with_conflicting_columns(make_documents(spark, texts)))
    )
    fingerprints = list(map(fingerprint, texts))
    assert [row["fingerprint"] for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == find_connected_components(
        fingerprints, 4
    )
    assert all(
        row["is_first"] == (row["doc_id"] == row["component_id"]) for row in rows
    )
    assert len({row["component_id"] for row in rows}) < len(set(fingerprints))
    assert (
        fingerprints[texts.index("one")]
        == spark.range(1).select(F.xxhash64(F.lit("one"))).first()[0]
    )


@pytest.mark.parametrize(("distance", "tile"), [(4, 5), (3, 2048), (0, 2048)])
def test_clustering_matches_reference_for_pairs_chains_and_dense_clusters(
    spark, distance, tile
):
    session = spark.newSession()
    rng = random.Random(distance)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    session.conf.set(BROADCAST_SETTING, "0")

    def flip_bits(value, n, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n))

    values = [rng.getrandbits(64) for _ in range(300)]
    values += [flip_bits(value, 3 + n % 3) for n, value in enumerate(values)]
    values += [
        flip_bits(0, rng.randint(0, 4), [0, 1, 31, 32, 33, 40, 50, 62, 63])
        for _ in range(200)
    ]
    for _ in range(40):
        values.append(flip_bits(values[-1], distance))
    fingerprints = sorted(set(map(signed, values)))
    fingerprints_df = table(
        session,
        "fingerprint bigint",
        [{"fingerprint": value} for value in fingerprints],
    )
    expected = [
        (fingerprints[n], fingerprints[root])
        for n, root in enumerate(find_connected_components(fingerprints, distance))
        if n != root
    ]
    assert (
        sorted(
            map(tuple, cluster_fingerprints(fingerprints_df, distance, tile).collect())
        )
        == expected
    )


def test_streamed_clique_is_contracted_to_star(monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 1000)
    (star,) = components.contract_edges(
        (np.full(300, node), np.arange(300)) for node in range(300)
    )
    assert star.to_pydict() == {"node": list(range(1, 300)), "root": [0] * 299}


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    a, b, c = (generate_text(n, 100) for n in range(3))
    docs = make_documents(
        spark,
        [a, a, a, b, a, c, c, None, ""],
        doc_id=[2, 2, 5, 5, None, None, None, 8, 7],
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert deduplicated_df.columns == with_conflicting_columns(docs).columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted(deduplicated_df)
    ] == [(2, a), (5, b), (7, ""), (None, c)]
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []

"""Tests for source targets, budget fitting and seeded document sampling."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthlog.llm.mixing import (
    weight_by_name,
    fit_budget,
    weight_round_robin,
    mix_sources,
    repeat_copies,
)
from tests.llm.corpus import collect_sorted, make_documents, with_conflicting_columns


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_matches_brute_force_optimum(histogram, budget_share):
    sizes, counts = np.array(sorted(histogram.items())).T
    budget = int(budget_share * (sizes @ counts))
    sampled_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
    assert abs(sampled_counts @ sizes - budget) == min(
        abs(candidate @ sizes - budget)
        for candidate in product(*map(range, counts + 1))
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_rate_across_lengths():
    sizes = np.arange(7, 20_000, 3)
    counts, budget = 10**10 // sizes, 10**13 + 1
    sampled_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sampled_counts @ sizes == budget
    assert np.allclose(sampled_counts / counts, budget / (sizes @ counts), rtol=1e-3)


@pytest.fixture(scope="module")
def corpus(spark):
    lengths_by_source = {
        "Z": [10] * 300,
        "a": list(range(1, 90)),
        "é": [3, 4, 0],
        "🙂": list(range(30, 70)),
        None: [50_000, 7, 9],
    }
    sources = [source for source, lengths in lengths_by_source.items() for _ in lengths]
    return make_documents(
        spark,
        [
            "word\t" * n or None
            for lengths in lengths_by_source.values()
            for n in lengths
        ],
        source=sources,
    )


def test_mix_meets_capped_weighted_targets(corpus):
    weights = weight_by_name({"Z": 3, "a": 1, "é": 2, "🙂": 1, None: 0})
    rows = collect_sorted(
        mix_sources(
            with_conflicting_columns(corpus), weights, budget_share=7514 / 59008
        ).drop("text")
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        {"Z": 4500, "a": 1500, "é": 14, "🙂": 1500, None: 0}
    )
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    assert sampled_sizes == {"Z": 4500, "a": 1500, "é": 14, "🙂": 1500, None: 0}
    assert {row["copies"] for row in rows if row["source"] == "Z"} == {1, 2}
    assert rows[0]["row"] == rows[0]["key"] == "extra"


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def sample_doc_ids(docs, seed):
        mixed_df = repeat_copies(
            mix_sources(docs, weight_round_robin(1), budget_share=0.1, seed=seed)
        )
        return Counter(mixed_df.select("doc_id").collect())

    assert (
        sample_doc_ids(corpus, 1)
        == sample_doc_ids(corpus.repartition(7), 1)
        != sample_doc_ids(corpus, 2)
    )


def test_round_robin_weights_follow_code_point_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = sorted([f"s{n}" for n in range(40)] + ["", "Z", "￿", "🙂"]) + [None]
    weighted_df = weight_round_robin(3, 1, 2)(
        make_documents(session, [""] * len(names), source=names)
    )
    assert [row["weight"] for row in collect_sorted(weighted_df)] == [3, 1, 2] * 15


def test_handles_duplicate_rows_custom_size_column_and_empty_input(spark):
    duplicates_df = make_documents(spark, ["a b"] * 4, doc_id=[1, 1, None, None])
    assert sorted(
        row.copies
        for row in mix_sources(
            duplicates_df, weight_round_robin(1), budget_share=1.25
        ).collect()
    ) == [1, 1, 1, 2]
    null_size_df = mix_sources(
        make_documents(spark, ["text"], n_chars=[None]),
        weight_round_robin(1),
        size=F.col("n_chars"),
    )
    assert null_size_df.select("size", "source_size", "target", "copies").collect() == [
        (0, 0, 0.0, 0)
    ]
    assert mix_sources(make_documents(spark, []), weight_round_robin(1)).collect() == []

"""Tests for BM25 search against a brute-force reference that scores every document."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthlog.llm.search import SearchIndex
from hearthlog.llm.wand import Block, TopKSearcher, build_shard
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def compute_expected_scores(texts, query):
    term_freqs = [Counter(words(text)) for text in texts]
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )

    return [
        math.fsum(score_term(term, tf) for term in set(words(query)) & set(tf))
        for tf in term_freqs
    ]


def hits(index, queries, k, **options):
    return sorted(
        map(tuple, index.search(queries, k, query_id="doc_id", **options).collect())
    )


def test_hits_match_brute_force_regardless_of_sharding(spark, tmp_path):
    texts = [generate_text(n, 5 + n % 60, list(SYLLABLES)[n % 3]) for n in range(150)]
    texts += [texts[7]] * 9 + EDGE_CASE_TEXTS + [generate_text(1, 30_000)]
    query_texts = [texts[7], texts[30], "THER, ing", "nowhere", *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(make_documents(spark, texts))
    queries = with_conflicting_columns(make_documents(spark, query_texts))
    default_index = SearchIndex(spark, str(tmp_path / "whole")).build(docs)
    sharded_index = SearchIndex(spark, str(tmp_path / "cut up")).build(
        docs, shard_bytes=4000, shards_per_task=20, block_docs=4
    )

    actual = hits(default_index, queries, 5)
    assert actual == hits(
        SearchIndex(spark, sharded_index.folder), queries, 5, batch_bytes=4000
    )
    expected = []
    for query_id, query in enumerate(query_texts):
        ranked = sorted(
            (-score, doc_id)
            for doc_id, score in enumerate(compute_expected_scores(texts, query))
            if score
        )[:5]
        expected += [
            (query_id, rank, doc_id, pytest.approx(-score, rel=1e-6))
            for rank, (score, doc_id) in enumerate(ranked, 1)
        ]
    assert actual == expected


def test_pruning_skips_most_documents():
    texts = [
        generate_text(n, 40, list(SYLLABLES)[n % 3]) + " needle" * (n < 3)
        for n in range(900)
    ]
    terms, _, blocks = build_shard(
        np.arange(900), pa.array(texts).cast(pa.binary()), 40, 1.2, 0.75, 32
    )
    blocks = sorted(
        (Block.unpack(pa.array(block.packed())) for block in blocks),
        key=lambda block: block.doc_ids.min(),
    )
    searcher = TopKSearcher(
        pa.array([b"needle", b"th", b"la"]),
        np.array([5.0, 1.0, 1.0]),
        pa.array([[0]] * 3),
        k=3,
    )
    searcher.search([terms], [blocks])
    assert sorted(searcher.hits()[1]) == [0, 1, 2]
    assert searcher.n_scored <= 3 * 32


def test_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    docs = make_documents(spark, ["red", "red", "blue", "red"], doc_id=[1, 1, 2, None])
    index = SearchIndex(spark, str(tmp_path)).build(docs)
    queries = make_documents(
        spark, ["red", "red", "blue", "blue"], doc_id=[5, 5, 5, None]
    )
    assert [hit[:3] for hit in hits(index, queries, 10)] == [
        (5, 1, 2),
        (5, 2, 1),
        (5, 3, 1),
    ]
    assert hits(index, make_documents(spark, []), 10) == []


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_index_returns_no_hits(spark, tmp_path, texts):
    assert (
        hits(
            SearchIndex(spark, str(tmp_path)).build(make_documents(spark, texts)),
            make_documents(spark, ["word"]),
            3,
        )
        == []
    )

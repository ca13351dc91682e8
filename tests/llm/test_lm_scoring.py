"""Tests for the context-mixing language model and its unigram baseline."""

import math
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from hearthlog.llm import context_mixing, lm_scoring
from hearthlog.llm.context_mixing import (
    CONTEXT_BYTES,
    ORDERS,
    BitCode,
    BitCounts,
    Mixer,
    TextScorer,
    initial_parameters,
)
from hearthlog.llm.lm_scoring import fit_context_model, score_texts
from hearthlog.llm.unigrams import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_TEXTS = [generate_text(n, 300) for n in range(60)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        with_conflicting_columns(make_documents(spark, TRAINING_TEXTS))
    )


@cache
def tally(grams):
    return np.array(sorted(grams.collect())).T


def compute_code_length(model, text, last_byte=None):
    ((_, chunks),) = context_mixing.iter_chunk_batches(pa.array([text.encode()]))
    lengths, grams = context_mixing.extract_ngrams(chunks)
    if last_byte is not None:
        grams[-1] = (
            grams[-1] & ((1 << 8 * CONTEXT_BYTES) - 1) | last_byte << 8 * CONTEXT_BYTES
        )
    mixer = Mixer(model.byte_counts, model.parameters)
    unique_grams = np.unique(grams)
    counts = np.stack(
        [
            BitCounts(mixer.code, order, *tally(model.grams)).of(unique_grams)
            for order in ORDERS
        ],
        axis=1,
    )
    scorer = TextScorer(
        model.byte_counts, unique_grams, mixer.evidence(unique_grams, counts)
    )
    return scorer.code_lengths(
        np.cumsum(lengths) - lengths, lengths, scorer.look_up(grams)
    ).sum()


def test_held_out_text_beats_byte_entropy_and_foreign_text_scores_worse(spark, model):
    held_out = generate_text(1000, 2000)
    held_out_row, foreign_row = collect_sorted(
        score_texts(
            make_documents(spark, [held_out, generate_text(1, 500, "south")]), model
        )
    )
    entropy = -sum(
        n * math.log2(n / len(held_out)) for n in Counter(held_out).values()
    ) / len(held_out)
    assert held_out_row["bits_per_byte"] < 0.65 * entropy
    assert foreign_row["bits_per_byte"] > 2 * held_out_row["bits_per_byte"]
    assert held_out_row["log10_probability"] == pytest.approx(
        -held_out_row["bits"] * math.log10(2)
    )


def test_next_byte_probabilities_sum_to_one(model):
    text = generate_text(5, 40).strip()
    marginal_log_prob = np.logaddexp2.reduce(
        [-compute_code_length(model, text + "x", byte) for byte in range(256)]
    )
    assert marginal_log_prob == pytest.approx(
        -compute_code_length(model, text, ord("x")), abs=1e-3
    )


def test_trained_model_beats_initial_weights_and_adapts_within_text(model):
    held_out = generate_text(1001, 2000)
    unseen_text = "qzx7 " * 40
    assert compute_code_length(model, held_out) < 0.99 * compute_code_length(
        replace(model, parameters=initial_parameters()), held_out
    )
    # With fixed weights, each additional repetition would cost the same number of bits.
    bits_per_repeat = np.diff(
        [compute_code_length(model, unseen_text * n) for n in range(1, 6)]
    )
    assert (np.diff(bits_per_repeat) < -1).all()


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    refitted = fit_context_model(
        make_documents(spark, TRAINING_TEXTS[::-1]).repartition(5)
    )
    assert np.array_equal(tally(refitted.grams), tally(model.grams)) and np.array_equal(
        refitted.pairs, model.pairs
    )
    assert np.array_equal(refitted.parameters, model.parameters)
    assert sum(model.byte_counts) == sum(
        len(b" ".join((text or "").encode().split())) + 1 for text in TRAINING_TEXTS
    )


def test_scores_edge_case_long_and_duplicate_texts_without_truncation(spark, model):
    passage = generate_text(7, 10_000)
    texts = [*EDGE_CASE_TEXTS, passage, passage, passage * 80]
    rows = collect_sorted(
        score_texts(with_conflicting_columns(make_documents(spark, texts)), model).drop(
            "text"
        )
    )
    assert (
        rows[0]["bits"]
        == rows[1]["bits"]
        == rows[2]["bits"]
        == rows[0]["bits_per_byte"]
        > 0
    )
    assert (
        rows[-3]["bits"]
        == rows[-2]["bits"]
        == pytest.approx(rows[-1]["bits"] / 80, rel=0.01)
    )
    assert rows[0]["odd.name"] == rows[0]["score"] == "extra"


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = fit_context_model(make_documents(spark, []))
    assert score_texts(
        make_documents(spark, ["some text"]), model
    ).first().bits_per_byte == pytest.approx(8)
    assert score_texts(make_documents(spark, []), model).collect() == []
    assert unigram_scores(
        make_documents(spark, ["a b"]), make_documents(spark, [])
    ).first()[-4:] == (3, 0, 0, 0.0)
    assert (
        unigram_scores(make_documents(spark, []), make_documents(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("n_common", [0, 50, 1 << 18])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, n_common):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    texts = [
        generate_text(99, 200),
        "X" * 100,
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[0],
    ]
    training_texts = [*TRAINING_TEXTS, "x" * 100]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[*range(len(texts) - 2), None, None])
    )
    rows = collect_sorted(
        unigram_scores(docs, make_documents(spark, training_texts), n_common=n_common)
    )
    for row, tokens in zip(rows, map(tokenize, texts), strict=True):
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["train_tokens"] == counts.total()
        assert row["unigram_score"] == pytest.approx(
            sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens),
            rel=1e-12,
        )


def test_log_products_stay_finite_when_product_overflows_double():
    factors = np.float32([2] * 10 + [1e20] * 100 + [4] * 5)
    actual = context_mixing._log_products(factors, np.array([0, 10, 110]))
    assert actual == pytest.approx(
        [10 * math.log(2), 100 * math.log(1e20), 5 * math.log(4)], rel=1e-5
    )


@pytest.mark.parametrize("common_bytes", [0, 12_000, 32 << 20])
def test_scores_are_independent_of_broadcast_size(spark, model, common_bytes):
    texts = [
        *(generate_text(n % 3, 500) for n in range(6)),
        TRAINING_TEXTS[0],
        generate_text(1, 50, "south"),
        "",
        generate_text(7, 20_000),
    ]
    scored_df = score_texts(
        make_documents(spark, texts), model, common_bytes=common_bytes
    )
    *short_text_bits, long_text_bits = (
        row["bits"] for row in collect_sorted(scored_df)
    )
    assert short_text_bits == [compute_code_length(model, text) for text in texts[:-1]]
    assert long_text_bits == pytest.approx(
        compute_code_length(model, texts[-1]), rel=1e-12
    )


def test_unseen_contexts_do_not_get_counts_from_other_contexts(spark):
    # The random texts are synthetic test data.
    rng = np.random.default_rng(1)
    texts = [
        rng.integers(ord("a"), ord("z") + 1, 5000, np.uint8).tobytes().decode()
        for _ in range(20)
    ]
    model = replace(
        fit_context_model(make_documents(spark, texts)), parameters=initial_parameters()
    )
    # Only the first byte follows a known context, so the order of the remaining bytes cannot affect the score.
    shuffled = [
        "0" + "".join(rng.permutation(list("0123456789" * 6))) for _ in range(10)
    ]
    scores = [
        row["bits"]
        for row in collect_sorted(score_texts(make_documents(spark, shuffled), model))
    ]
    assert scores == pytest.approx([scores[0]] * 10, rel=1e-9)


def test_bit_counts_match_reference_when_ngrams_are_partitioned(
    spark, model, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_GRAMS_PER_SHARE", model.n_grams // 5)
    code = BitCode(model.byte_counts)
    expected = Counter()
    paths = [
        list(zip(*code.decisions(np.array([byte << 8 * CONTEXT_BYTES]))[1:]))
        for byte in range(256)
    ]

    def extract_windows(text):
        padded = (
            b"\n" * CONTEXT_BYTES
            + b" ".join((text or "").encode().lower().split())
            + b"\n"
        )
        return [
            padded[start : start + CONTEXT_BYTES + 1]
            for start in range(len(padded) - CONTEXT_BYTES)
        ]

    for window, n in Counter(
        window for text in TRAINING_TEXTS for window in extract_windows(text)
    ).items():
        expected.update(
            {
                (window[-1 - order : -1], *step): n
                for step in paths[window[-1]]
                for order in ORDERS
            }
        )
    query_windows = {
        int.from_bytes(window, "little"): window
        for window in extract_windows(
            generate_text(99, 99) + generate_text(1, 30, "south")
        )
    }
    query_df = spark.createDataFrame([(gram,) for gram in query_windows], "gram bigint")
    rows = lm_scoring._lookup_ngrams(
        model, query_df, len(query_windows), "found", lambda _, counts: counts
    ).collect()
    assert sorted(row.gram for row in rows) == sorted(query_windows)
    for row in rows:
        query_window = query_windows[row.gram]
        count_keys = [
            (query_window[-1 - order : -1], node, bit)
            for node, _ in paths[query_window[-1]]
            for order in ORDERS
            for bit in (0, 1)
        ]
        assert np.frombuffer(row.found, np.int64).tolist() == [
            expected[key] for key in count_keys
        ]

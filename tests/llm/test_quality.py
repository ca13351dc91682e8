"""Tests for text quality metrics and the false-rejection guarantee of the calibrated cutoffs."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hearthlog.llm.quality import (
    QualityRule,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    add_text_metrics,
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

LABELS_SCHEMA = "doc_id bigint, quality int"
SIGNALS_SCHEMA = "lang string, quality int, x double, base_failed boolean, n_words bigint, word_chars bigint"
UNIFORM_RULES = [QualityRule("x", "x", 1.0, 0.69)]


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_exclamations": text.count("!"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def exact_binomial_cdf(k, n, p):
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_text_metrics_match_reference(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b\n", "A ", "#!\t"], k=rng.randrange(80)))
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_text(3, 20_000) * 2,
        "same " * 30_000,
    ]
    metrics_df = add_text_metrics(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        metrics_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row, text in zip(collect_sorted(metrics_df), texts, strict=True):
        assert row.items() >= compute_expected_counts(text or "").items()


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (3, 200), (40, 1000), (5, 5)]
    columns = [
        binomial_cdf(F.lit(k), F.lit(n), 0.05) for k, n in [*cases, (5000, 100_000)]
    ]
    cdf_values = spark.range(1).select(columns).first()
    assert cdf_values[:-1] == pytest.approx(
        [exact_binomial_cdf(k, n, Fraction(1, 20)) for k, n in cases], rel=1e-9
    )
    assert cdf_values[-1] == pytest.approx(0.5, abs=0.01)


def test_false_rejection_bound_limits_cutoff_in_every_stratum(spark):
    rng = random.Random(4)
    sizes = {f"lang {n}": 400 for n in range(20)} | {None: 3000, "rare": 30}
    rows = [
        {
            "lang": lang,
            "quality": is_good,
            "x": rng.uniform(0 if is_good else 0.7, 1),
            "base_failed": False,
        }
        for lang, n in sizes.items()
        for is_good in (0, 1)
        for _ in range(n)
    ]
    cutoffs = calibrate_cutoffs(
        table(spark, SIGNALS_SCHEMA, rows), UNIFORM_RULES, max_false_rejection=0.1
    ).collect()
    cutoff_by_stratum = {row.stratum: row.cutoffs["x"] for row in cutoffs}
    assert cutoff_by_stratum.pop("rare") is None
    assert 0.9 <= cutoff_by_stratum[None] <= 0.93 and all(
        0.9 <= cutoff < 0.99 for cutoff in cutoff_by_stratum.values()
    )
    for row in (row for row in cutoffs if row.n_good == 400):
        good_signals = [
            sample["x"]
            for sample in rows
            if (sample["lang"], sample["quality"]) == (row.stratum, 1)
        ]
        n_rejected, n_rejected_stricter = (
            sum(x > row.cutoffs["x"] - step for x in good_signals) for step in (0, 0.01)
        )
        assert (
            exact_binomial_cdf(n_rejected, 400, 0.1)
            <= 0.05 / len(sizes)
            < exact_binomial_cdf(n_rejected_stricter, 400, 0.1)
        )
        assert row.p_value == pytest.approx(exact_binomial_cdf(n_rejected, 400, 0.1))


def test_strata_with_too_few_labels_are_pooled_for_calibration(spark):
    sizes = {"pool": 200, "de": 36, "es": 34, None: 47}
    rows = [
        {
            "lang": lang,
            "quality": is_good,
            "x": 0.1 if is_good else 3.0,
            "base_failed": False,
        }
        for lang, n in sizes.items()
        for is_good in [1] * n + [0, None]
    ]
    signals = table(spark, SIGNALS_SCHEMA, rows)
    cutoffs = calibrate_cutoffs(signals, UNIFORM_RULES)
    assert all(
        row.kept == (row.quality == 1)
        for row in apply_cutoffs(signals, cutoffs, UNIFORM_RULES).collect()
    )
    actual = {
        row.stratum: (row.pooled, row.n_good, row.p_value) for row in cutoffs.collect()
    }
    assert actual.pop("pool") == (False, 200, pytest.approx(0.95**200))
    assert actual == dict.fromkeys(
        ("de", "es", None), (True, 117, pytest.approx(0.95**117))
    )


def test_signal_equal_to_cutoff_passes(spark):
    cutoffs = table(
        spark,
        "stratum string, cutoffs map<string, double>",
        [{"stratum": "a", "cutoffs": {"x": 0.5}}],
    )
    rows = [
        {"lang": lang, "x": x, "base_failed": False}
        for lang, x in (("a", 0.5), ("a", 0.6), ("b", 0.7))
    ]
    result = apply_cutoffs(table(spark, SIGNALS_SCHEMA, rows), cutoffs, UNIFORM_RULES)
    assert [row["kept"] for row in collect_sorted(result, "x")] == [True, False, True]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_quality_filter_generalizes_to_unlabelled_documents(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, broadcast_bytes)
    # The low-quality texts are synthetic test data.
    transforms = [str] * 7 + [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "$$$ "),
    ]
    texts = [transforms[n % 10](generate_text(n, 60)) for n in range(600)] + [None, ""]
    docs = with_conflicting_columns(
        make_documents(
            session, texts, lang=[["north", None][n // 10 % 2] for n in range(602)]
        )
    )
    labels = [{"doc_id": n, "quality": int(n % 10 < 7)} for n in range(400)]
    labels += [{"doc_id": 0, "quality": 0}, {"doc_id": 500}, {"quality": 1}]
    rows = collect_sorted(
        evaluate_quality(add_text_metrics(docs), table(session, LABELS_SCHEMA, labels))
    )
    assert [row["kept"] for row in rows] == [n % 10 < 7 and n < 600 for n in range(602)]


def test_only_base_rules_apply_without_labels(spark):
    uppercase_text = generate_text(1, 30).upper()
    empty_labels = table(spark, LABELS_SCHEMA, [])
    docs = make_documents(
        spark, [uppercase_text, uppercase_text, "short"], doc_id=[1, 1, None]
    )
    assert [
        row["kept"]
        for row in collect_sorted(
            evaluate_quality(add_text_metrics(docs), empty_labels)
        )
    ] == [True, True, False]
    assert (
        evaluate_quality(
            add_text_metrics(make_documents(spark, [])), empty_labels
        ).collect()
        == []
    )

"""Test language identification against a pure-Python reference and on held-out texts."""

from collections import Counter

import pytest
import regex

from hearthlog.llm.language import identify_language, fit_language_profiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = sorted(SYLLABLES) * 10
TRAINING_TEXTS = [generate_text(n, 80, lang) for n, lang in enumerate(LANGUAGES)]


def build_ngram_profile(texts, profile_size):
    counts = Counter()
    for text in texts:
        words = regex.findall(
            r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text)
        )
        padded = f" {' '.join(words)} "
        counts.update(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def nearest(text, profiles, profile_size):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0
    doc_profile = build_ngram_profile([text], profile_size)
    distance, lang = min(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else profile_size
                )
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / profile_size / len(doc_profile))


def test_predictions_and_scores_match_reference(spark):
    training_df = make_documents(
        spark,
        [*TRAINING_TEXTS, "zzz " * 900, None, "123"],
        lang=[*LANGUAGES, None, "north", "digits"],
    )
    fitted_profiles = fit_language_profiles(
        with_conflicting_columns(training_df), profile_size=50
    )
    reference_profiles = {
        lang: build_ngram_profile(TRAINING_TEXTS[i::3], 50)
        for i, lang in enumerate(LANGUAGES[:3])
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        "ψψ",
        generate_text(1, 30_000, "south"),
        *(generate_text(n, 4, LANGUAGES[n]) for n in range(30)),
    ]
    rows = collect_sorted(
        identify_language(
            with_conflicting_columns(make_documents(spark, texts * 2)),
            fitted_profiles,
            profile_size=50,
        )
    )
    assert sorted(fitted_profiles) == sorted(SYLLABLES)
    expected = [nearest(text, reference_profiles, 50) for text in texts]
    assert [(row["lang_pred"], row["lang_score"]) for row in rows] == expected * 2


def test_identifies_language_of_held_out_texts(spark):
    profiles = fit_language_profiles(
        make_documents(spark, TRAINING_TEXTS, lang=LANGUAGES)
    )
    held_out_df = make_documents(
        spark,
        [generate_text(100 + n, 12, lang) for n, lang in enumerate(LANGUAGES)],
        lang=["wrong"] * 30,
    )
    assert [
        row["lang_pred"]
        for row in collect_sorted(identify_language(held_out_df, profiles))
    ] == LANGUAGES


def test_handles_empty_inputs_and_rejects_too_many_languages(spark):
    assert fit_language_profiles(make_documents(spark, [])) == {}
    assert identify_language(make_documents(spark, ["words"]), {}).first()[-2:] == (
        "und",
        0.0,
    )
    assert identify_language(make_documents(spark, []), {"x": [97]}).collect() == []
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            make_documents(spark, TRAINING_TEXTS, lang=LANGUAGES), max_languages=2
        )

"""Test license scanning against a brute-force phrase search and on edited notices."""

import random
import re

import pytest

from hearthlog.llm.license_templates import COMMON_NAMES, NOTICES, STATEMENTS, Template
from hearthlog.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(1)
    tokens = "GNU general Public LICENSE apache cc by- MIT license nc sa, version 2.0 é mité under the".split()
    texts = [" ".join(rng.choices(tokens, k=300)) for _ in range(30)] + EDGE_CASE_TEXTS
    texts += [
        "mit",
        "license",
        "cc by " * 20_000,
        generate_text(1, 50_000) + "GNU General\nPublic_License",
        "CC BY",
        "CC BY",
    ]
    templates = (
        *COMMON_NAMES,
        *STATEMENTS,
        Template("single", "apache"),
        Template("stutter", "cc cc"),
    )
    rows = collect_sorted(
        scan_licenses(with_conflicting_columns(make_documents(spark, texts)), templates)
    )
    for row, doc_words in zip(rows, map(words, texts), strict=True):
        expected = sorted(
            (start, template_index)
            for template_index, phrase in enumerate(
                words(template.wording) for template in templates
            )
            for start, word in enumerate(doc_words)
            if word == phrase[0] and doc_words[start : start + len(phrase)] == phrase
        )
        assert row["n_words"] == len(doc_words)
        assert [
            (match["first_word"], match["template"]) for match in row["license_matches"]
        ] == expected


def test_each_notice_matches_only_its_own_template(spark):
    texts = [
        f"{generate_text(n, 20)} {notice.wording} {generate_text(n, 20)}"
        for n, notice in enumerate(NOTICES)
    ]
    for template_index, row in enumerate(
        collect_sorted(scan_licenses(make_documents(spark, texts), NOTICES))
    ):
        notice = NOTICES[template_index]
        assert [tuple(match.values()) for match in row["license_matches"]] == [
            (notice.label, template_index, 20, len(words(notice.wording)), 1.0)
        ]


def test_fuzzy_match_tolerates_edits_but_requires_key_phrases(spark):
    notice = NOTICES[0].wording
    texts = [
        notice.replace("any person", "any kind and honest person").replace(
            "merge, publish, ", ""
        ),
        notice.replace("free of charge", "for a fee"),
        notice.replace("without restriction", "with restriction"),
        "Permission is hereby granted, free of charge"
        + " filler" * 19
        + " without restriction",
    ]
    edited_matches, *other_matches = (
        row["license_matches"]
        for row in collect_sorted(scan_licenses(make_documents(spark, texts), NOTICES))
    )
    assert [match["label"] for match in edited_matches] == ["mit"]
    assert 0.8 < edited_matches[0]["score"] < 1
    assert other_matches == [[], [], []]


def test_handles_empty_inputs_and_rejects_template_without_words(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert (
        scan_licenses(make_documents(spark, ["MIT License"]), [])
        .first()
        .license_matches
        == []
    )
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_documents(spark, []), [Template("nothing", "...")])

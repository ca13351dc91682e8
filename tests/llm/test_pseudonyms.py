"""Tests for format-preserving, consistent and reversible pseudonymization. All numbers, addresses and secrets are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from hearthlog.llm.pseudonyms import feistel, pseudonymize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

SECRET = "made up for the test"

VALID_IDENTIFIERS = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
        "8" * 16,
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "phone": [
        "+1 (136) 555-0179",
        "136-555-0179",
        "1-800-555-0100",
        "+44 20 7946 0958",
        "+4915112345678",
    ],
    "ip": ["192.0.2.17", "10.200.3.255"],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "2020/02/29",
        "February 29, 2020",
        "29 February 2020",
    ],
    "email": ["Ann.Lee+7@mail3.example.com", "éva_1@example.org"],
}
INVALID_IDENTIFIERS = """
    4111111111111112; 41111111111111110000; x4111111111111111; 0.4111111111111111; DE88370400440532013000; 666-12-3456;
    000-12-3456; 123-00-4567; 256.1.1.1; 1.2.3.4.5; 01.2.3.4; 2021-02-29; 1850-01-01; 2020-13-01; version 2.0; +12 345;
    a@b; @example.com; 12345; 9c8b45435718dcc700c184a7e303cdc6"""


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    return [
        row["text"]
        for row in collect_sorted(
            pseudonymize(make_documents(spark, texts), secret, **options)
        )
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [
        value for identifiers in VALID_IDENTIFIERS.values() for value in identifiers
    ]
    rows = collect_sorted(
        pseudonymize(
            make_documents(spark, [f"see {value}, please" for value in values]), SECRET
        )
    )
    assert [row["pii_kinds"] for row in rows] == [
        [kind] for kind, identifiers in VALID_IDENTIFIERS.items() for _ in identifiers
    ]
    replacements = iter(
        row["text"].removeprefix("see ").removesuffix(", please") for row in rows
    )
    return {
        kind: [next(replacements) for _ in identifiers]
        for kind, identifiers in VALID_IDENTIFIERS.items()
    }


@pytest.mark.parametrize("kind", VALID_IDENTIFIERS)
def test_changes_values_and_preserves_formats(pseudonyms, kind):
    for value, pseudonym in zip(VALID_IDENTIFIERS[kind], pseudonyms[kind]):
        assert pseudonym != value
        assert "February" in value or re.sub(r"[^\W_]", "x", pseudonym) == re.sub(
            r"[^\W_]", "x", value
        )


def test_pseudonyms_are_valid_identifiers(pseudonyms):
    for card in pseudonyms["card"]:
        assert (
            sum(
                sum(divmod(int(n) * (1 + i % 2), 10))
                for i, n in enumerate(extract_digits(card)[::-1])
            )
            % 10
            == 0
        )
    for iban in pseudonyms["iban"]:
        assert (
            int(
                "".join(
                    str(int(symbol, 36))
                    for symbol in (iban[4:] + iban[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )
    assert all(map(IPv4Address, pseudonyms["ip"]))
    assert [phone[:3] for phone in pseudonyms["phone"][-2:]] == ["+44", "+49"]
    assert re.fullmatch(
        r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\+\d@[a-z]{4}\d\.[a-z]{7}\.com",
        pseudonyms["email"][0],
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert extract_digits(pseudonyms["card"][0]) == extract_digits(
        pseudonyms["card"][1]
    )
    assert extract_digits(pseudonyms["phone"][0]) == "1" + extract_digits(
        pseudonyms["phone"][1]
    )
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%Y/%m/%d",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_pseudonymization_is_reversible_and_depends_on_secret(spark):
    values = [
        value for identifiers in VALID_IDENTIFIERS.values() for value in identifiers
    ]
    dates = " ".join(str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 97))
    texts = [
        "\n".join(values),
        generate_text(1, 50_000) + f"{values[0]} {values[0]}.",
        dates,
        "at 2020-01-02T10:00",
    ]
    pseudonymized = pseudonymize_texts(spark, texts)
    assert not any(
        value in text for value in [*values, "2020-01-02T"] for text in pseudonymized
    )
    assert pseudonymize_texts(spark, pseudonymized, reverse=True) == texts
    assert not set(pseudonymize_texts(spark, texts, "another")) & set(pseudonymized)


def test_feistel_network_is_a_permutation(spark):
    digits = F.array(F.col("id") % 7, F.expr("id div 7 % 10"), F.expr("id div 70"))
    rows = (
        spark.range(350)
        .select(digits, feistel(digits, F.lit([7, 10, 5]), key="k"))
        .collect()
    )
    assert sorted(row[1] for row in rows) == sorted(row[0] for row in rows)
    assert sum(row[0] == row[1] for row in rows) < 10


def test_invalid_identifiers_and_edge_case_texts_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        INVALID_IDENTIFIERS,
        "9" * 100_000,
        "a." * 50_000 + "@",
        "1 " * 50_000,
    ]
    result = pseudonymize(
        with_conflicting_columns(make_documents(spark, texts * 2)), SECRET
    )
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    assert [(row["text"], row["pii_kinds"]) for row in collect_sorted(result)] == [
        (text, []) for text in texts * 2
    ]
    assert pseudonymize_texts(spark, []) == []


def test_applies_and_validates_options(spark):
    assert pseudonymize_texts(spark, ["192.0.2.17 25/12/2020"], kinds=["date"]) == [
        "192.0.2.17 25/12/2020"
    ]
    assert pseudonymize_texts(spark, ["25/12/2020"], day_first=True) != ["25/12/2020"]
    for options in ({"secret": ""}, {"kinds": ["name"]}):
        with pytest.raises(ValueError):
            pseudonymize_texts(spark, [], **options)

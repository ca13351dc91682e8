"""Test BPE encoding and decoding against the tokenizers library and a naive merge implementation."""

import json
import os
import random
import unicodedata
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearthlog.llm.bpe import Encoder, PrefixTable, decode_ids, encode_texts
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    "It's WE'LL ''s 'sx 12.5% a'RE",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|> <|endoftext",
    "a</w> </w>",
    "a ́b​　c ﻿ ǅ ﬁ Å 각",
    *(char * n for char in "a.ü" for n in range(1, 20)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_encode_and_decode_match_reference(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        generate_text(1, 20_000),
        generate_text(2, 300, "east"),
        "ab" * 30_000,
        "twice",
        "twice",
    ]
    rows = collect_sorted(
        decode_ids(
            encode_texts(
                with_conflicting_columns(make_documents(spark, texts)), vocabulary
            ),
            vocabulary,
        )
    )
    reference = Tokenizer.from_file(vocabulary)
    for row, text in zip(rows, texts, strict=True):
        assert (
            row["token_ids"]
            == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference.decode(
            row["token_ids"], skip_special_tokens=False
        )
        assert reference.decoder is None or row["decoded"] == (text or "")


def test_encoding_matches_reference_for_all_tokens_and_random_characters(vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    rng = random.Random(3)
    tokens = sorted(
        token.replace("</w>", "").replace("Ġ", " ") for token in reference.get_vocab()
    )
    texts = [
        " ".join(tokens),
        " ".join("".join(rng.choices(tokens, k=3)) for _ in range(10_000)),
    ]
    texts.append(
        "".join(
            chr(rng.randrange(rng.choice([128, 0x600, 0xD000]))) for _ in range(30_000)
        )
    )
    with open(vocabulary, encoding="utf-8") as file:
        actual = (
            Encoder(file.read()).encode(pa.array(texts).cast(pa.binary())).to_pylist()
        )
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pretokenization_matches_reference_for_repeated_and_mixed_characters():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    characters = [
        chr(code_point)
        for code_point in range(0x10100)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    fragments = [f"a{char}{char}.{char}1{char}가{char}" for char in characters]
    fragments += [
        decomposed
        for char in characters
        if (decomposed := unicodedata.normalize("NFD", char)) != char
    ]
    texts = [
        " ".join(fragments[start : start + 500])
        for start in range(0, len(fragments), 500)
    ]
    with open(vocabulary, encoding="utf-8") as file:
        actual = Encoder(file.read()).encode(pa.array(texts)).to_pylist()
    expected = Tokenizer.from_file(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    assert [
        text[:9]
        for text, ids, encoding in zip(texts, actual, expected, strict=True)
        if ids != encoding.ids
    ] == []


@pytest.mark.parametrize("cached_runs", [0, 40, 10**6])
def test_cache_state_does_not_affect_token_ids(vocabulary, cached_runs):
    reference = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = Encoder(file.read(), cached_runs)
    # Synthetic input containing invalid UTF-8 byte sequences.
    invalid_utf8 = [b"caf\xc3 \xe2\x82 \xff\xfeend"]
    mixed_batches = [
        [generate_text(n % 2, 200, lang).encode(), TOKENIZER_EDGE_CASES[n].encode()]
        for n in range(4)
        for lang in ("south", "east")
    ]
    for texts in [
        [],
        [b""],
        *mixed_batches,
        invalid_utf8,
        invalid_utf8,
        [b"it's"],
        [b" "],
    ]:
        expected = [
            reference.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_naive_bpe_with_random_merges(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    words = ["".join(rng.choices("ab", k=length)) for length in range(100)]
    expected = []
    for symbols in map(list, words):
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        expected.append(symbols)
    ids, offsets = PrefixTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    ).encode(words)
    assert [
        [tokens[token_id] for token_id in ids[start:stop]]
        for start, stop in pairwise(offsets)
    ] == expected


def test_skips_unknown_and_null_ids_and_handles_empty_input(spark, vocabulary):
    rows = [
        {"n": 0, "token_ids": [64, None, -5, 10**6, 65]},
        {"n": 1, "token_ids": None},
    ]
    decoded = collect_sorted(
        decode_ids(table(spark, "n int, token_ids array<bigint>", rows), vocabulary),
        "n",
    )
    assert [row["decoded"] for row in decoded] == [
        Tokenizer.from_file(vocabulary).decode([64, 65]),
        "",
    ]
    assert encode_texts(make_documents(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    spec = dict.fromkeys(["pre_tokenizer", "decoder", "normalizer"]) | {
        "model": {"dropout": 0.1},
        "added_tokens": [],
    }
    (tmp_path / "odd.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(make_documents(spark, []), str(tmp_path / "odd.json"))

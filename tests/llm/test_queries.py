"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty datasets."""

import hashlib
import struct
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hearthlog.llm import queries
from hearthlog.llm.plain_sql import load_sql
from hearthlog.session import materialize_to_parquet
from tests.builders import run_concurrently, table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

EXPECTED_SCHEMAS = {
    "similar_documents": "query_id:bigint,rank:int,doc_id:bigint,score:double",
    "language_model_scores": "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double,bits_per_byte:double",
    "document_licenses": "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string,copies:bigint",
    "token_digests": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "quality_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,rules:string",
    "archived_pages": "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint,"
    "status:string",
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "pseudonymized_documents": "doc_id:bigint,text:string,n_pseudonyms:bigint,kinds:string",
    "near_duplicate_groups": "doc_id:bigint,fingerprint:string,component_id:bigint",
}
STATED = {
    "language_model_scores": "unigram_scores",
    "document_licenses": "license_names",
    "source_mix": "source_targets",
    "quality_verdicts": "text_counts",
    "archived_pages": "archived_pages",
}

# Synthetic card number for testing.
CARD_NUMBER = "4111111111111111"


def write_corpus(spark, folder, texts):
    doc_ids = range(len(texts))
    sources = [("a", "a", "b", None)[n % 4] for n in doc_ids]
    tables = {
        "documents": make_documents(
            spark, texts, lang=["north"] * len(texts), source=sources
        ),
        "labels": table(
            spark,
            "doc_id bigint, quality int",
            [{"doc_id": n, "quality": 1} for n in doc_ids[:100]],
        ),
        "pages": make_documents(spark, texts).selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html"
        ),
    }
    for name, df in tables.items():
        pq.write_table(
            with_conflicting_columns(df).toArrow(), folder / f"{name}.parquet"
        )
    return folder


@pytest.fixture(scope="module")
def folders(spark, samples, tmp_path_factory):
    texts = [generate_text(n, 200) for n in range(100)]
    texts += [
        texts[3],
        texts[3].lower(),
        generate_text(500, 99).replace(" ", "### "),
        f"{generate_text(501, 99)} {CARD_NUMBER} CC BY",
    ]
    texts += EDGE_CASE_TEXTS
    return {
        "sample": samples / "sf0.01",
        "odd": write_corpus(spark, tmp_path_factory.mktemp("odd"), texts),
        "empty": write_corpus(spark, tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(scope="module")
def results(spark, folders):
    def run_query(case):
        result = getattr(queries, case[0])(spark.newSession(), str(folders[case[1]]))
        assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[case[0]]}>"
        return result.toArrow()

    return run_concurrently(
        run_query, [(name, corpus) for corpus in folders for name in EXPECTED_SCHEMAS]
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_schemas_and_row_counts(name, results):
    assert results[name, "odd"].result().num_rows == (
        60 if name == "similar_documents" else 111
    )
    assert results[name, "empty"].result().num_rows == 0


@pytest.mark.parametrize("corpus", ["sample", "odd"])
@pytest.mark.parametrize("name", STATED)
def test_matches_reference_sql(name, corpus, results, folders):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(
                str(folders[corpus] / f"{table_name}.parquet")
            ).create(table_name)
        expected = connection.sql(load_sql(STATED[name])).to_arrow_table()
    assert_same_rows(
        results[name, corpus].result().select(expected.column_names), expected
    )


def test_token_digests_match_reference_tokenizer(results, folders):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    docs = collect_sorted(pq.read_table(folders["sample"] / "documents.parquet"))
    for row, doc in zip(
        collect_sorted(results["token_digests", "sample"].result()), docs, strict=True
    ):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(tokenizer.decode(ids, False).encode()).hexdigest()
        )


def test_language_detection_is_accurate_on_held_out_sample(results, folders):
    docs = collect_sorted(pq.read_table(folders["sample"] / "documents.parquet"))
    pairs = zip(
        collect_sorted(results["document_languages", "sample"].result()),
        docs,
        strict=True,
    )
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert sum(is_correct) > 0.95 * len(is_correct) > 100


def test_each_pipeline_stage_produces_expected_output(spark, folders):
    docs = queries.read_table(spark, folders["odd"], "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(
            stage(spark, with_conflicting_columns(docs), str(folders["odd"]))
        )
        stage_outputs.append(collect_sorted(docs))
    filtered, deduplicated, pseudonymized, mixed, tokenized = stage_outputs

    assert {tuple(rows[0]) for rows in stage_outputs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    assert [row["doc_id"] for row in filtered if row["doc_id"] < 107] == [
        *range(102),
        103,
    ]
    assert {row["doc_id"] for row in filtered} - {
        row["doc_id"] for row in deduplicated
    } == {100, 101}
    assert [
        new["doc_id"]
        for old, new in zip(deduplicated, pseudonymized, strict=True)
        if old != new
    ] == [103]
    assert not any(CARD_NUMBER in row["text"] for row in pseudonymized)
    n_words_before, n_words_after = (
        sum(len(row["text"].encode().split()) for row in rows)
        for rows in (pseudonymized, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.01)
    assert max(Counter(row["doc_id"] for row in mixed).values()) == 2
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    assert [row["token_ids"] for row in tokenized] == [
        tokenizer.encode(row["text"]).ids for row in mixed
    ]
    assert collect_sorted(corpus_pipeline.run(spark, str(folders["odd"]))) == tokenized


def test_every_stage_handles_nulls_duplicate_rows_and_long_texts(spark, folders):
    texts = [
        None,
        "",
        generate_text(1, 30_000),
        generate_text(1, 30_000),
        generate_text(2, 30_000),
    ]
    docs = make_documents(spark, texts, doc_id=[1, 2, 3, 3, None], n_chars=[None] * 5)
    stages = dict(corpus_pipeline.STAGES)
    row_counts = run_concurrently(
        lambda name: len(stages[name](spark, docs, str(folders["empty"])).collect()),
        stages,
    )
    assert [future.result() for future in row_counts.values()] == [3, 3, 5, 6, 5]
    assert corpus_pipeline.run(spark, str(folders["empty"])).collect() == []

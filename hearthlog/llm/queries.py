"""Queries that run each operator on a folder containing the ``documents``, ``labels`` and ``pages`` Parquet tables."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.llm.bpe import round_trip
from hearthlog.llm.language import identify_language, fit_language_profiles
from hearthlog.llm.license_templates import COMMON_NAMES
from hearthlog.llm.licenses import scan_licenses
from hearthlog.llm.lm_scoring import fit_context_model, score_texts
from hearthlog.llm.mixing import weight_round_robin, mix_sources
from hearthlog.llm.pseudonyms import pseudonymize
from hearthlog.llm.quality import evaluate_quality, add_text_metrics
from hearthlog.llm.search import SearchIndex
from hearthlog.llm.simhash import find_near_duplicates
from hearthlog.llm.unigrams import unigram_scores
from hearthlog.llm.warc import read_warc, resolve_revisits, write_warc
from hearthlog.session import scratch_folder

PSEUDONYM_SECRET_CONF = "spark.hearthlog.pseudonymSecret"

NEAR_DEDUP_OPTIONS = {"shingle_words": 4, "max_distance": 4}
MIX_OPTIONS = {
    "weigh": weight_round_robin(3, 1, 2),
    "budget_share": 1.5,
    "max_epochs": 2,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus in ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """Return the path of the BPE vocabulary with end-of-word markers, under the TOKENIZER_DIR environment variable."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json."
        )
    return os.path.join(folder, "word_bpe_49k.json")


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret. If unset, warn and return an insecure default for testing only."""
    if secret := spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        return secret
    warnings.warn(
        f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can reverse these pseudonyms.",
        stacklevel=2,
    )
    return "for trials only"


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 20th document, using its full text as the query."""
    docs = read_table(spark, folder, "documents")
    index = SearchIndex(spark, scratch_folder(spark)).build(docs)
    return index.search(docs.filter("doc_id % 20 = 0"), k=10, query_id="doc_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under context-mixing and unigram models trained on 80% of the corpus."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", _in_fold(1, of=5).alias("held_out"), "text"
    )
    train_df = docs.filter("NOT held_out")
    keyed_df = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text")))
    context_scores_df = score_texts(
        keyed_df, fit_context_model(train_df), keep_text=False
    )
    context_scores_df = context_scores_df.select(
        "key", "log10_probability", "bits_per_byte"
    )
    scores_df = unigram_scores(keyed_df, train_df).join(
        context_scores_df.dropDuplicates(["key"]), "key"
    )
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document names or quotes, with match positions for the four most common names."""
    matches = F.col("license_matches")
    common_matches = F.filter(
        matches, lambda match: match["template"] < len(COMMON_NAMES)
    )

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(license_matches["label"])), ","
        )

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(common_matches).cast("bigint").alias("n_base"),
        F.array_min(common_matches["first_word"]).alias("first_word"),
        F.array_max(common_matches["first_word"]).alias("last_word"),
        format_labels(common_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document adds to a mix of 150% of the corpus, with round-robin source weights 3, 1, 2."""
    mixed_df = mix_sources(read_table(spark, folder, "documents"), **MIX_OPTIONS)
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, folder, "documents"), tokenizer_file()
    ).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    metrics_df = add_text_metrics(
        read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    ).drop("text")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = evaluate_quality(metrics_df, read_table(spark, folder, "labels"))
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("rules"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with PII pseudonymized, along with the replacement count and the PII types found."""
    return pseudonymize(
        read_table(spark, folder, "documents"), pseudonym_secret(spark)
    ).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("bigint").alias("n_pseudonyms"),
        F.array_join(F.sort_array(F.array_distinct("pii_kinds")), ",").alias("kinds"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC with payload deduplication, then read the archive back and return record metadata."""
    pages_df = read_table(spark, folder, "pages")
    archive_folder = scratch_folder(spark)
    write_warc(pages_df, archive_folder)
    records_df = resolve_revisits(read_warc(spark, archive_folder, payloads=False))
    id_type = pages_df.schema["page_id"].dataType
    return records_df.filter("record_type IS DISTINCT FROM 'warcinfo'").select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page").cast(id_type).alias("refers_to"),
        "status",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the corpus."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions_df = identify_language(
        docs, fit_language_profiles(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), **NEAR_DEDUP_OPTIONS
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

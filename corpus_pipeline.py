"""Pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's output, which is materialized to Parquet in the shared directory. Stages select
only ``DOCUMENT_COLUMNS`` and drop all other columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlog.llm.bpe import encode_texts
from hearthlog.llm.mixing import mix_sources, repeat_copies
from hearthlog.llm.pseudonyms import pseudonymize
from hearthlog.llm.quality import evaluate_quality, add_text_metrics
from hearthlog.llm.queries import (
    MIX_OPTIONS,
    NEAR_DEDUP_OPTIONS,
    pseudonym_secret,
    read_table,
    tokenizer_file,
)
from hearthlog.llm.simhash import drop_near_duplicates
from hearthlog.session import materialize_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules, with thresholds calibrated on ``labels``. Null and empty texts are dropped."""
    evaluated = evaluate_quality(
        add_text_metrics(docs.select(*DOCUMENT_COLUMNS)),
        read_table(spark, sf_dir, "labels"),
    )
    return evaluated.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest id. Texts without words form one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), **NEAR_DEDUP_OPTIONS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    pseudonymized = pseudonymize(
        docs.select(*DOCUMENT_COLUMNS), pseudonym_secret(spark)
    )
    n_chars = F.when(F.size("pii_kinds") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row 0, 1 or 2 times with the same id. Null counts as its own source."""
    return repeat_copies(
        mix_sources(docs.select(*DOCUMENT_COLUMNS), **MIX_OPTIONS)
    ).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``, which is 0 for null or empty text."""
    encoded = encode_texts(docs.select(*DOCUMENT_COLUMNS), tokenizer_file())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_pseudonyms", replace_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs

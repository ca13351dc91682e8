"""A smoothed unigram model with exact counts, used as a baseline for stronger language models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.arrays import lengths_to_offsets
from hearthlog.llm.batches import (
    LOWER_CASE,
    add_batch_columns,
    limit_arrow_batch_size,
    rebatch,
    split_words,
    to_utf8_bytes,
)
from hearthlog.llm.columns import unique_column_name, unpack
from hearthlog.session import materialize_to_parquet

# Words are never empty, so the empty token is a safe end-of-text marker.
_END_TOKEN = b""
_COUNT_BATCH_BYTES = 16 << 20
_MAX_COMMON_TOKEN_LENGTH = 64


def unigram_scores(
    docs: DataFrame,
    train_df: DataFrame,
    *,
    text: str = "text",
    smoothing: float = 0.5,
    n_common: int = 1 << 18
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known``, ``train_tokens`` and ``unigram_score``.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended; null or empty text has
    only that token. The score is the sum of ``log10((c + smoothing) / (N + smoothing * (V + 1)))`` over the tokens,
    where c is the token's count, N the total token count and V the vocabulary size in ``train_df``. A token is known
    if c > 0. Duplicate rows are counted and scored separately.

    There is no limit on vocabulary size. Up to ``n_common`` of the most frequent short tokens are broadcast, which
    removes the hot keys and most rows from the join that looks up the remaining tokens.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    partial_counts_df = train_df.select(to_utf8_bytes(text).alias("text")).mapInArrow(
        _count_tokens, "token binary, n bigint"
    )
    counts_df = materialize_to_parquet(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
    )

    # Pick the frequency cutoff from a log-scale histogram (16 buckets per doubling) to avoid sorting the vocabulary.
    frequency_bucket = F.floor(16 * F.log2("n"))
    total_tokens = vocab_size = 0
    is_common = F.lit(False)
    for bucket, n_tokens, n_distinct in sorted(
        counts_df.groupBy(frequency_bucket).agg(F.sum("n"), F.count("*")).collect(),
        reverse=True,
    ):
        total_tokens = total_tokens + n_tokens
        vocab_size = vocab_size + n_distinct
        if vocab_size <= n_common:
            is_common = (frequency_bucket >= bucket) & (
                F.length("token") <= _MAX_COMMON_TOKEN_LENGTH
            )
    log_gain = F.log10(1 + F.col("n") / smoothing)
    broadcast_vocab = spark.sparkContext.broadcast(
        counts_df.filter(is_common).select("token", log_gain).toArrow().combine_chunks()
    )

    def score_common_tokens(texts: pa.Array) -> tuple:
        tokens, row_indices = _tokenize(texts)
        common_tokens, common_gains = broadcast_vocab.value.columns
        gains = (
            common_gains.take(pc.index_in(tokens, common_tokens.cast(pa.binary())))
            .fill_null(0.0)
            .to_numpy()
        )
        rare_indices = np.flatnonzero(gains == 0)
        rare_indices = rare_indices[
            np.argsort(row_indices[rare_indices], kind="stable")
        ]
        rare_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(row_indices[rare_indices], minlength=len(texts))
            ),
            tokens.take(rare_indices),
        )
        return np.bincount(row_indices), np.bincount(row_indices, gains), rare_tokens

    packed_df = docs.select(
        F.struct("*").withField(text, F.lit(0)).alias("carried"),
        to_utf8_bytes(text).alias("text"),
    )
    partial_scores_df = add_batch_columns(
        packed_df,
        F.col("text"),
        score_common_tokens,
        "n_tokens bigint, gain double, others array<binary>",
    )
    partial_scores_df = materialize_to_parquet(
        partial_scores_df.drop("text").withColumns(
            {"row": F.monotonically_increasing_id(), "n_others": F.size("others")}
        )
    )
    rare_matches_df = partial_scores_df.select(
        "row", F.explode("others").alias("token")
    ).join(counts_df.filter(~is_common), "token")
    rare_scores_df = rare_matches_df.groupBy("row").agg(
        F.count("*").alias("n"), F.sum(log_gain).alias("more")
    )
    oov_log_prob = np.log10(
        smoothing / (total_tokens + smoothing * (vocab_size + 1))
    ).item()
    scores = F.struct(
        "n_tokens",
        (F.col("n_tokens") - F.col("n_others") + F.coalesce("n", F.lit(0))).alias(
            "n_known"
        ),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("n_tokens") * oov_log_prob
            + F.col("gain")
            + F.coalesce("more", F.lit(0.0))
        ).alias("unigram_score"),
    )
    scores_col = unique_column_name()
    scored_df = (
        partial_scores_df.join(rare_scores_df, "row", "left")
        .select("carried.*", scores.alias(scores_col))
        .drop(text)
    )
    return unpack(scored_df, scores_col)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, row_indices = split_words(texts, LOWER_CASE)
    end_row_indices = np.arange(len(texts), dtype=np.int32)
    return pa.concat_arrays([words, pa.repeat(_END_TOKEN, len(texts))]), np.append(
        row_indices, end_row_indices
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _COUNT_BATCH_BYTES):
        token_chunks = (
            _tokenize(chunk["text"])[0]
            for chunk in rebatch([batch], _COUNT_BATCH_BYTES // 8)
        )
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(token_chunks)).flatten(),
            names=["token", "n"],
        )

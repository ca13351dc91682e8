"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

Each text is normalized to lowercase words of letters and combining marks, with a single space around each word. Its
profile lists its most frequent character 1- to 3-grams, ordered by descending count, then by length and code point.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.functions.arrays import lengths_to_offsets, concat_ranges
from hearthlog.llm.batches import (
    merge_counts,
    add_batch_columns,
    limit_arrow_batch_size,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)

UNDETERMINED = "und"

# Maps each language to its n-grams in rank order. Each n-gram is packed into an integer, 21 bits per code point.
Profiles = dict[str, list[int]]

_CODE_BITS = 21
_LETTER_CODE_POINT_LIMIT = 0x40000
_SPACE = ord(" ")
_CHARS_PER_BATCH = 1 << 16
_NGRAMS_PER_TASK = 1 << 20


def fit_language_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    profile_size: int = 400,
    max_languages: int = 2000,
) -> Profiles:
    """Count n-grams over the full text of all documents and return the ``profile_size`` most frequent per language.

    Rows with a null language or no letters are ignored, and duplicate rows are each counted. Raises ``ValueError`` if
    there are more than ``max_languages`` languages, which bounds the data collected and later broadcast.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_alphabet = broadcast_with_worker_cache(spark, _Alphabet)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = {}
        for batch in batches:
            texts_by_lang = {}
            for language, content in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_lang.setdefault(language, []).append(content)
            for language, texts in texts_by_lang.items():
                for counts in get_alphabet().tallies(texts):
                    counts_by_lang[language] = (
                        merge_counts(counts_by_lang[language], counts)
                        if language in counts_by_lang
                        else counts
                    )
            if (
                sum(len(ngrams) for ngrams, _ in counts_by_lang.values())
                > _NGRAMS_PER_TASK
            ):
                yield from _flush_counts(counts_by_lang)
        yield from _flush_counts(counts_by_lang)

    labeled_df = docs.select(
        F.col(lang).cast("string").alias("lang"), to_utf8_bytes(text).alias("text")
    ).filter("lang IS NOT NULL")
    counts_df = (
        labeled_df.mapInArrow(count_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .sum("n")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("sum(n)"), "gram")
    )
    ranked_df = counts_df.withColumn("rank", rank).filter(F.col("rank") <= profile_size)
    profiles_df = ranked_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    profile_rows = profiles_df.orderBy("lang").take(max_languages + 1)
    if len(profile_rows) > max_languages:
        raise ValueError(
            f"The column {lang} holds more than {max_languages} languages."
        )
    return dict(profile_rows)


def identify_language(
    docs: DataFrame, profiles: Profiles, *, text: str = "text", profile_size: int = 400
) -> DataFrame:
    """Add ``lang_pred``, the language with the smallest out-of-place distance to the full text, and ``lang_score``.

    The distance sums each n-gram's absolute rank difference between the text and language profiles, with a penalty of
    ``profile_size`` for n-grams missing from the language. The score is 1 - distance / maximum possible distance. Ties
    go to the first language in code point order. The result is ``und`` with score 0 if the text is null or has no
    letters, or if ``profiles`` is empty. Only the text column is used, and duplicate rows are each classified.
    """
    get_classifier = broadcast_with_worker_cache(
        docs.sparkSession, _Classifier, profiles, profile_size
    )

    def classify(texts: pa.Array) -> list[list]:
        predictions = [
            get_classifier().nearest(content) for content in texts.to_pylist()
        ]
        return [
            [language for language, _ in predictions],
            [score for _, score in predictions],
        ]

    return add_batch_columns(
        docs, to_utf8_bytes(text), classify, "lang_pred string, lang_score double"
    )


def _flush_counts(
    counts_by_lang: dict[str, tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    while counts_by_lang:
        language, (ngrams, counts) = counts_by_lang.popitem()
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
        )


class _Alphabet:
    """Normalizes text and counts its n-grams using code point lookup tables."""

    def __init__(self):
        characters = list(map(chr, range(_LETTER_CODE_POINT_LIMIT)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        lowercase = np.array(
            [ord(character.lower()[0]) for character in characters], np.int32
        )
        self._is_letter = categories == "L"
        self._folded = np.where(
            self._is_letter | (categories == "M"), lowercase, _SPACE
        )

    def tallies(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield partial n-gram counts in batches of bounded size, skipping texts with no letters."""
        ngrams, n_chars = [], 0
        for text in texts:
            code_points = np.frombuffer(
                f" {text.decode(errors='replace')} ".encode("utf-32-le"), "<i4"
            ).astype(np.intp)
            if not self._is_letter.take(code_points, mode="clip").any():
                continue
            normalized = self._folded.take(code_points, mode="clip")
            normalized = normalized[
                np.append(
                    True, (normalized[1:] != _SPACE) | (normalized[:-1] != _SPACE)
                )
            ]
            for start in range(0, len(normalized), _CHARS_PER_BATCH):
                unigrams = normalized[start : start + _CHARS_PER_BATCH + 2].astype(
                    np.int64
                )
                bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
                ngrams += [
                    unigrams[:_CHARS_PER_BATCH],
                    bigrams[:_CHARS_PER_BATCH],
                    bigrams[:-1] << _CODE_BITS | unigrams[2:],
                ]
                n_chars += len(unigrams)
                if n_chars >= _CHARS_PER_BATCH:
                    yield np.unique(np.concatenate(ngrams), return_counts=True)
                    ngrams, n_chars = [], 0
        if ngrams:
            yield np.unique(np.concatenate(ngrams), return_counts=True)


class _Classifier:
    """Nearest-profile classifier backed by an inverted index from n-gram to (language, rank) postings."""

    def __init__(self, profiles: Profiles, profile_size: int):
        self._alphabet = _Alphabet()
        self._size = profile_size
        self._languages = sorted(profiles)
        postings = sorted(
            (ngram, language_id, rank)
            for language_id, language in enumerate(self._languages)
            for rank, ngram in enumerate(profiles[language][:profile_size])
        )
        ngrams, self._language, self._rank = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        ngrams, lengths = np.unique(ngrams, return_counts=True)
        self._grams = np.append(ngrams, np.iinfo(np.int64).max)
        self._starts = lengths_to_offsets(lengths)

    def nearest(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and its score."""
        counts = None
        for partial_counts in self._alphabet.tallies([text]):
            counts = (
                partial_counts
                if counts is None
                else merge_counts(counts, partial_counts)
            )
        if counts is None or not self._languages:
            return UNDETERMINED, 0.0
        profile = counts[0][np.argsort(-counts[1], kind="stable")[: self._size]]
        indices = np.searchsorted(self._grams, profile)
        ranks = np.flatnonzero(self._grams[indices] == profile)
        starts = self._starts[indices[ranks]]
        lengths = self._starts[indices[ranks] + 1] - starts
        posting_indices = concat_ranges(starts, lengths)
        ngram_scores = self._size - np.abs(
            self._rank[posting_indices] - np.repeat(ranks, lengths)
        )
        similarity = np.bincount(
            self._language[posting_indices], ngram_scores, len(self._languages)
        )
        return self._languages[similarity.argmax()], similarity.max() / (
            self._size * len(profile)
        )

"""Detect license names and notices using a positional inverted index of their rarest words.

1. Scan the corpus once to compute the document frequency of each template word.
2. Index only the highest-IDF words of each template, along with their positions.
3. Derive a template start position from each index hit in a text. Starts supported by two hits become candidates.
4. Accept a candidate if all key phrases, and enough of the other words, occur at their expected positions.

Each template indexes two more words than a match is allowed to miss, so skipping common words does not reduce recall.
"""

import re
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.arrays import lengths_to_offsets, concat_ranges
from hearthlog.llm.batches import (
    ALPHANUMERIC,
    add_batch_columns,
    limit_arrow_batch_size,
    split_words,
    to_utf8_bytes,
)
from hearthlog.llm.license_templates import TEMPLATES, Template

_MATCH_SCHEMA = "struct<label: string, template: int, first_word: bigint, n_words: bigint, score: double>"
_COMPARISONS_PER_BATCH = 1 << 22


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    text: str = "text",
    min_coverage: float = 0.75,
    slack: int = 6,
) -> DataFrame:
    """Add ``n_words`` and ``license_matches``, which lists all matches in the full text ordered by start position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has a ``label``,
    a ``template`` index, a zero-based ``first_word`` offset, a length ``n_words`` and a ``score``: the template's
    relevance times the IDF-weighted fraction of its words that matched. Templates match independently, so matches may
    overlap. Null or empty texts have no words and no matches, and duplicate rows are each scanned. The text is never
    shuffled.

    Args:
        min_coverage: Minimum fraction of a template's words that must match, each next to one of its neighbors.
        slack: Maximum shift in words, relative to the first key phrase, allowed for insertions or deletions.
    """
    parsed_templates = [_parse_template(template.wording) for template in templates]
    vocabulary = sorted({word for words, _ in parsed_templates for word in words})
    index = _InvertedIndex(
        templates,
        parsed_templates,
        vocabulary,
        _compute_idf(docs, text, vocabulary),
        min_coverage,
        slack,
    )
    return add_batch_columns(
        docs,
        to_utf8_bytes(text),
        index.scan,
        f"n_words bigint, license_matches array<{_MATCH_SCHEMA}>",
    )


def _parse_template(wording: str) -> tuple[list[bytes], list[slice]]:
    """Tokenize a template, returning its words and a slice for each key phrase."""
    words, phrases = [], []
    for i, part in enumerate(re.split(r"[\[\]]", wording)):
        start = len(words)
        words += part.encode().translate(ALPHANUMERIC).split()
        if i % 2 and len(words) > start:
            phrases.append(slice(start, len(words)))
    if not words:
        raise ValueError(f"The template {wording!r} has no words.")
    return words, phrases or [slice(0, len(words))]


def _to_word_ids(
    texts: pa.Array, vocabulary: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary ID (-1 if out of vocabulary) and row index."""
    words, rows = split_words(texts, ALPHANUMERIC)
    return (
        pc.index_in(words, pa.array(vocabulary, pa.binary())).fill_null(-1).to_numpy(),
        rows,
    )


def _compute_idf(docs: DataFrame, text: str, vocabulary: list[bytes]) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word.

    Each task emits one document frequency per word, plus its document count under an extra, final word ID.
    """
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            word_ids, rows = _to_word_ids(batch["text"], vocabulary)
            doc_word_pairs = np.unique(
                rows[word_ids >= 0].astype(np.int64) << 32 | word_ids[word_ids >= 0]
            )
            counts += np.append(
                np.bincount(doc_word_pairs.astype(np.int32), minlength=vocab_size),
                len(batch),
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n": counts})

    counts_df = docs.select(to_utf8_bytes(text).alias("text")).mapInArrow(
        count_doc_frequencies, "word bigint, n bigint"
    )
    limit_arrow_batch_size(docs.sparkSession)
    totals = np.zeros(vocab_size + 1)
    for word_id, n in counts_df.groupBy("word").agg(F.sum("n")).collect():
        totals[word_id] = n
    return np.log((totals[-1] + 2) / (totals[:-1] + 1))


class _CompiledTemplate:
    """A template encoded as word IDs, with the positions selected for indexing."""

    def __init__(
        self,
        words: np.ndarray,
        phrases: list[slice],
        idfs: np.ndarray,
        min_coverage: float,
        slack: int,
    ):
        self.words, self.phrases = words, phrases
        self.weights = idfs[words] / idfs[words].sum()
        self.n_needed = max(
            ceil(min_coverage * len(words)),
            sum(phrase.stop - phrase.start for phrase in phrases),
        )
        self.slack = 0 if phrases[0] == slice(0, len(words)) else slack
        self.indexed = np.argsort(-self.weights, kind="stable")[
            : len(words) - self.n_needed + 2
        ]

    def candidates(self, hit_starts: np.ndarray) -> np.ndarray:
        """Return candidate starts supported, within the slack, by two index hits, or by one if one word can match."""
        hit_starts = np.sort(hit_starts)
        if self.n_needed > 1:
            hit_starts = hit_starts[:-1][np.diff(hit_starts) <= 2 * self.slack]
        return np.unique(hit_starts[:, None] + np.arange(-self.slack, self.slack + 1))

    def verify(
        self, stream: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Verify the candidate ``starts`` and yield the first position, last position and coverage of the matches."""
        n_words = len(self.words)
        for position in range(self.phrases[0].start, self.phrases[0].stop):
            starts = starts[stream[starts + position] == self.words[position]]
        offsets = np.arange(-self.slack, self.slack + 1)[:, None] + np.arange(n_words)
        for batch_starts in np.array_split(
            starts, 1 + len(starts) * offsets.size // _COMPARISONS_PER_BATCH
        ):
            windows = stream[
                batch_starts[:, None] + np.arange(-self.slack, n_words + self.slack)
            ]
            word_matches = sliding_window_view(windows, n_words, axis=1) == self.words
            bigram_matches = word_matches[:, :, 1:] & word_matches[:, :, :-1]
            valid_matches = np.zeros_like(word_matches)
            valid_matches[:, :, 1:] |= bigram_matches
            valid_matches[:, :, :-1] |= bigram_matches
            accepted = np.ones(len(batch_starts), bool)
            for phrase in self.phrases:
                phrase_matches = word_matches[:, :, phrase].all(axis=2)
                valid_matches[:, :, phrase] |= phrase_matches[:, :, None]
                accepted &= phrase_matches.any(axis=1)
            covered = valid_matches.any(axis=1)
            accepted &= covered.sum(axis=1) >= self.n_needed
            first_pos = batch_starts + np.where(
                valid_matches, offsets, offsets.max()
            ).min(axis=(1, 2))
            last_pos = batch_starts + np.where(
                valid_matches, offsets, offsets.min()
            ).max(axis=(1, 2))
            yield first_pos[accepted], last_pos[accepted], 1 - (
                ~covered[accepted] * self.weights
            ).sum(axis=1)


class _InvertedIndex:
    """Positional inverted index mapping each rare word to its (template, position) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        parsed_templates: list[tuple[list[bytes], list[slice]]],
        vocabulary: list[bytes],
        idfs: np.ndarray,
        min_coverage: float,
        slack: int,
    ):
        self.vocabulary = vocabulary
        self.labels = [template.label for template in templates]
        self.relevance = np.array([template.relevance for template in templates])
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        self.patterns = [
            _CompiledTemplate(
                np.array([word_to_id[word] for word in words]),
                phrases,
                idfs,
                min_coverage,
                slack,
            )
            for words, phrases in parsed_templates
        ]
        postings = sorted(
            (pattern.words[position], template_id, position)
            for template_id, pattern in enumerate(self.patterns)
            for position in pattern.indexed
        )
        word_ids, self.posted_template, self.posted_position = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self.n_postings = np.bincount(word_ids, minlength=len(vocabulary) + 1)
        self.gap = (
            max((len(pattern.words) for pattern in self.patterns), default=0)
            + 3 * slack
        )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the word count and license matches for each text."""
        word_ids, rows = _to_word_ids(texts, self.vocabulary)
        n_words = np.bincount(rows, minlength=len(texts))
        hit_indices = np.flatnonzero(self.n_postings[word_ids])

        # Concatenate the texts that contain an indexed word, with enough padding that no match can span two texts.
        candidate_rows = np.unique(rows[hit_indices])
        doc_offsets = lengths_to_offsets(n_words[candidate_rows] + self.gap) + self.gap
        stream = np.full(doc_offsets[-1], -1, np.int32)
        stream[concat_ranges(doc_offsets[:-1], n_words[candidate_rows])] = word_ids[
            concat_ranges(
                lengths_to_offsets(n_words)[candidate_rows], n_words[candidate_rows]
            )
        ]

        hit_positions = np.flatnonzero(self.n_postings[stream])
        lengths = self.n_postings[stream[hit_positions]]
        postings = concat_ranges(
            lengths_to_offsets(self.n_postings)[stream[hit_positions]], lengths
        )
        hit_starts = np.repeat(hit_positions, lengths) - self.posted_position[postings]
        hit_templates = self.posted_template[postings]
        match_batches = [
            (
                np.zeros(0, np.int32),
                np.zeros(0, np.int64),
                np.zeros(0, np.int64),
                np.zeros(0),
            )
        ]
        for template_id in np.unique(hit_templates):
            pattern = self.patterns[template_id]
            for first_pos, last_pos, coverage in pattern.verify(
                stream, pattern.candidates(hit_starts[hit_templates == template_id])
            ):
                match_batches.append(
                    (
                        np.full(len(first_pos), template_id, np.int32),
                        first_pos,
                        last_pos,
                        coverage,
                    )
                )

        columns = [np.concatenate(column) for column in zip(*match_batches)]
        order = np.argsort(columns[1], kind="stable")
        template_ids, first_pos, last_pos, coverage = (
            column[order] for column in columns
        )
        doc_indices = np.searchsorted(doc_offsets, first_pos, side="right") - 1
        fields = {
            "label": pa.array(self.labels, pa.string()).take(template_ids),
            "template": template_ids,
            "first_word": first_pos - doc_offsets[doc_indices],
            "n_words": last_pos - first_pos + 1,
            "score": coverage * self.relevance[template_ids],
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
        return n_words, pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(candidate_rows[doc_indices], minlength=len(texts))
            ),
            matches,
        )

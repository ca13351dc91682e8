"""Build one shard of a block-max inverted index and run batched top-k queries over it with block-max WAND.

Block boundaries are aligned across all posting lists, so all cursors of a query enter a block together and the
pivot test can be vectorized over the block (Ding and Suel, "Faster top-k document retrieval using block-max
indexes", 2011; Dimopoulos, Nepomnyachiy and Suel, "Optimizing top-k document retrieval strategies for block-max
indexes", 2013).

Each posting's score contribution is quantized to an integer multiple of ``_SCORE_UNIT``. Sums are therefore exact in
any order: upper bounds need no floating-point tolerance, and identical documents tie even across shards.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthlog.functions.arrays import slice_by_size, lengths_to_offsets, concat_ranges
from hearthlog.llm.batches import ALPHANUMERIC, split_words

_SCORE_UNIT = 2.0**-32

# Posting lists covering at least this fraction of a block's documents are stored as dense matrix rows, longest first.
_LONG_LIST_FRACTION = 1 / 8
_MATRIX_ROWS = 512
_ORDERING_TERMS = 96
_POSTINGS_PER_BATCH = 1 << 15
_QUERIES_PER_BATCH = 256


class Block(NamedTuple):
    """Postings for one block of documents. An impact is a saturated term frequency between 0 and 1.

    Long posting lists come first in ``terms`` and ``maxima``. Short-list postings are sorted by document.
    """

    doc_ids: np.ndarray
    terms: np.ndarray
    maxima: np.ndarray
    long_impacts: np.ndarray
    short_lists: np.ndarray
    short_docs: np.ndarray
    short_impacts: np.ndarray

    def packed(self) -> list[bytes]:
        """Serialize the block to one byte string per field."""
        return [
            values.astype(dtype).tobytes() for values, dtype in zip(self, _BLOCK_DTYPES)
        ]

    @classmethod
    def unpack(cls, buffers: Iterable[pa.BinaryScalar]) -> "Block":
        """Deserialize a block from the output of ``packed``."""
        return cls(
            *(
                np.frombuffer(buffer.as_py(), dtype)
                for buffer, dtype in zip(buffers, _BLOCK_DTYPES)
            )
        )


_BLOCK_DTYPES = ("<i8", "<i4", "<f4", "<f4", "<i4", "<u2", "<f4")


def build_inverted_index(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts`` and each posting's term, row and count, sorted by term and row."""
    words, rows = split_words(texts, ALPHANUMERIC)
    encoded = words.dictionary_encode()
    keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | rows, return_counts=True
    )
    return (
        encoded.dictionary,
        (keys >> 32).astype(np.int32),
        keys.astype(np.int32),
        counts.astype(np.int32),
    )


def build_shard(
    doc_ids: np.ndarray,
    texts: pa.Array,
    avg_doc_length: float,
    k1: float,
    b: float,
    block_size: int,
) -> tuple[pa.Array, np.ndarray, Iterator[Block]]:
    """Index a shard and return its vocabulary, document frequencies and blocks."""
    words, terms, rows, counts = build_inverted_index(texts)
    lengths = np.bincount(rows, counts, len(texts))
    length_norms = k1 * (1 - b + b * lengths / avg_doc_length)

    def iter_blocks() -> Iterator[Block]:
        groups = _cluster_documents(
            _top_term_frequencies(terms, rows, counts, lengths),
            np.arange(len(texts)),
            block_size,
        )
        group_ids = np.empty(len(texts), np.min_scalar_type(len(groups)))
        positions = np.empty(len(texts), np.uint16)
        for group_id, members in enumerate(groups):
            group_ids[members], positions[members] = group_id, np.arange(len(members))
        group_order = np.argsort(group_ids[rows], kind="stable")
        ends = np.cumsum(np.bincount(group_ids[rows], minlength=len(groups)))
        for members, postings in zip(groups, np.split(group_order, ends[:-1])):
            impacts = counts[postings] / (
                counts[postings] + length_norms[rows[postings]]
            )
            yield _build_block(
                doc_ids[members], terms[postings], positions[rows[postings]], impacts
            )

    return words, np.bincount(terms), iter_blocks()


def _top_term_frequencies(
    terms: np.ndarray, rows: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's square-root-scaled relative frequencies of the shard's most common terms."""
    totals = np.bincount(terms, counts)
    top_terms = np.argsort(-totals)[:_ORDERING_TERMS]
    term_to_col = np.full(len(totals), -1, np.int8)
    term_to_col[top_terms] = np.arange(len(top_terms))
    postings = np.flatnonzero(term_to_col[terms] >= 0)
    features = np.zeros((len(lengths), _ORDERING_TERMS), np.float32)
    features[rows[postings], term_to_col[terms[postings]]] = np.sqrt(
        counts[postings] / lengths[rows[postings]]
    )
    return features


def _cluster_documents(
    features: np.ndarray, rows: np.ndarray, block_size: int
) -> list[np.ndarray]:
    """Recursively bisect documents along their first principal component until each group fits in a block.

    Grouping similar documents tightens the score upper bounds.
    """
    if len(rows) <= block_size:
        return [rows]
    centred = features[rows] - features[rows].mean(axis=0)
    rows = rows[np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])]
    mid = -(-len(rows) // (2 * block_size)) * block_size
    return _cluster_documents(features, rows[:mid], block_size) + _cluster_documents(
        features, rows[mid:], block_size
    )


def _build_block(
    doc_ids: np.ndarray, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray
) -> Block:
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    lengths = np.diff(starts, append=len(terms))
    longest = np.argsort(-lengths)[:_MATRIX_ROWS]
    long = longest[lengths[longest] >= max(2, _LONG_LIST_FRACTION * len(doc_ids))]
    short = np.delete(np.arange(len(starts)), long)
    long_idx = concat_ranges(starts[long], lengths[long])
    short_idx = concat_ranges(starts[short], lengths[short])
    matrix = np.zeros((len(long), len(doc_ids)))
    matrix[np.repeat(np.arange(len(long)), lengths[long]), docs[long_idx]] = impacts[
        long_idx
    ]
    lists = np.concatenate((long, short))
    maxima = np.maximum.reduceat(impacts, starts)[lists]
    doc_order = np.argsort(docs[short_idx], kind="stable")
    postings = (
        np.repeat(np.arange(len(long), len(lists)), lengths[short]),
        docs[short_idx],
        impacts[short_idx],
    )
    return Block(
        doc_ids,
        terms[starts[lists]],
        maxima,
        matrix.ravel(),
        *(column[doc_order] for column in postings),
    )


class TopKSearcher:
    """Tracks the top ``k`` documents for each query in a batch, using the k-th score as the pruning threshold.

    Args:
        words: The query terms, which may contain duplicates.
        idfs: The corpus-wide inverse document frequency of each term.
        askers: For each term, the ids of the queries that contain it.
    """

    def __init__(self, words: pa.Array, idfs: np.ndarray, askers: pa.ListArray, k: int):
        words = words.dictionary_encode()
        ids = askers.flatten().dictionary_encode()
        self.words = words.dictionary
        self.query_ids = ids.dictionary.to_numpy()
        term_ids = words.indices.to_numpy().astype(np.int64)
        pairs = np.sort(
            np.repeat(term_ids << 32, askers.value_lengths().to_numpy())
            | ids.indices.to_numpy()
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        # Reserve one extra term id as a sentinel for terms that appear in no query.
        self.n_askers = np.bincount(pairs >> 32, minlength=len(self.words) + 1)
        self.askers = _to_byte_runs(
            pairs.astype(np.int32), lengths_to_offsets(self.n_askers)
        )
        self.weights = np.zeros(len(self.words) + 1)
        self.weights[term_ids] = idfs / _SCORE_UNIT
        self.scores = np.zeros((len(self.query_ids), k))
        self.doc_ids = np.zeros((len(self.query_ids), k), np.int64)
        self.n_scored = 0

    def search(self, words: list[pa.Array], blocks: Iterable[Iterable[Block]]) -> None:
        """Search shards and update the top-k results, given each shard's vocabulary (``words``) and ``blocks``."""
        term_ids = (
            pc.index_in(pa.chunked_array(words, pa.binary()), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        for offset, shard_blocks in zip(
            lengths_to_offsets(list(map(len, words))), blocks
        ):
            for block in shard_blocks:
                self._search_block(
                    block, term_ids[offset:].take(block.terms).astype(np.intp)
                )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, document id and score of every hit. A score is the sum of IDF times impact."""
        queries, ranks = np.nonzero(self.scores)
        return (
            self.query_ids[queries],
            self.doc_ids[queries, ranks],
            self.scores[queries, ranks] * _SCORE_UNIT,
        )

    def _search_block(self, block: Block, words: np.ndarray) -> None:
        """Search a block with one cursor for each pair of a posting list and a query containing its term."""
        thresholds = np.maximum(self.scores[:, -1], 1)
        weights = self.weights.take(words)
        n_cursors = self.n_askers.take(words)
        queries = _take_runs(self.askers, words).astype(np.intp)
        upper_bounds = np.ceil(weights * block.maxima)

        # Shallow move: a query skips the block without reading postings if its upper bound is below its threshold.
        is_active = (
            np.bincount(queries, np.repeat(upper_bounds, n_cursors), len(thresholds))
            >= thresholds
        )
        if not len(active_queries := np.flatnonzero(is_active)):
            return
        cursors = np.where(
            is_active, np.cumsum(is_active, dtype=np.int32) - 1, -1
        ).take(queries)
        active_cursors = np.flatnonzero(cursors >= 0)
        cursors = cursors.take(active_cursors)
        offsets = np.searchsorted(active_cursors, lengths_to_offsets(n_cursors))

        # Pivot selection: short-list cursors advance, while long-list cursors lag and contribute their block maximum.
        # A document is a pivot if the contributions of the cursors at or before it sum to at least the threshold.
        partial_scores = _score_short_lists(
            block, weights, cursors, offsets, len(active_queries)
        )
        n_long = len(block.long_impacts) // len(block.doc_ids)
        lagging = cursors[: offsets[n_long]]
        lists = np.repeat(np.arange(n_long), np.diff(offsets[: n_long + 1]))
        pivots = partial_scores >= thresholds[active_queries] - np.bincount(
            lagging, upper_bounds.take(lists), len(active_queries)
        )
        pivot_docs = np.flatnonzero(pivots.any(axis=1))
        pivot_queries = np.flatnonzero(pivots.any(axis=0))

        # Deep move: read long lists only for the documents and queries that have a pivot.
        term_scores = np.ceil(
            block.long_impacts.reshape(n_long, len(block.doc_ids)).T[pivot_docs]
            * weights[:n_long]
        )
        has_term = np.zeros((len(active_queries), n_long), bool)
        has_term.put(lagging * n_long + lists, True)
        for start in range(0, len(pivot_queries), _QUERIES_PER_BATCH):
            batch = pivot_queries[start : start + _QUERIES_PER_BATCH]
            scores = term_scores @ has_term[batch].astype(float).T
            scores += partial_scores.take(batch, axis=1)[pivot_docs]
            self.n_scored += scores.size
            self._admit(active_queries[batch], block.doc_ids[pivot_docs], scores)

    def _admit(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a document-by-query score matrix into the current top-k results."""
        k = self.scores.shape[1]
        is_candidate = scores >= np.maximum(self.scores[queries, -1], 1)
        if np.count_nonzero(is_candidate) > k * len(queries):
            is_candidate &= scores >= np.partition(scores, -k, axis=0)[-k]
        row, column = np.divmod(np.flatnonzero(is_candidate), len(queries))
        queries = queries[column]
        doc_ids = doc_ids[row]
        scores = scores[row, column]
        is_better = (scores > self.scores[queries, -1]) | (
            doc_ids < self.doc_ids[queries, -1]
        )
        updated_queries = np.unique(queries[is_better])
        queries = np.concatenate((np.repeat(updated_queries, k), queries[is_better]))
        doc_ids = np.concatenate(
            (self.doc_ids[updated_queries].ravel(), doc_ids[is_better])
        )
        scores = np.concatenate(
            (self.scores[updated_queries].ravel(), scores[is_better])
        )
        order = np.lexsort((doc_ids, -scores, queries))
        top_k = order[
            np.searchsorted(queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            scores[top_k],
            doc_ids[top_k],
        )


def _score_short_lists(
    block: Block,
    weights: np.ndarray,
    cursors: np.ndarray,
    offsets: np.ndarray,
    n_queries: int,
) -> np.ndarray:
    """Compute document-by-query partial scores from the short posting lists.

    The queries for list ``i`` are ``cursors[offsets[i] : offsets[i + 1]]``.
    """
    lists = block.short_lists.astype(np.intp)
    counts = np.diff(offsets).take(lists)
    matched = np.flatnonzero(counts > 0)
    lists = lists.take(matched)
    counts = counts.take(matched)
    row_offsets = block.short_docs.take(matched).astype(np.intp) * n_queries
    term_scores = np.ceil(weights.take(lists) * block.short_impacts.take(matched))
    runs = _to_byte_runs(cursors, offsets)
    partial_scores = np.zeros(len(block.doc_ids) * n_queries)
    for batch in slice_by_size(counts, _POSTINGS_PER_BATCH):
        flat_idx = np.repeat(row_offsets[batch], counts[batch])
        flat_idx += _take_runs(runs, lists[batch])
        np.add.at(
            partial_scores, flat_idx, np.repeat(term_scores[batch], counts[batch])
        )
    return partial_scores.reshape(-1, n_queries)


def _to_byte_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split 32-bit values into byte strings at ``offsets``. Joining these is much faster than gathering by index."""
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).to_numpy(
        zero_copy_only=False
    )


def _take_runs(runs: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(runs.take(indices).tolist()), np.int32)

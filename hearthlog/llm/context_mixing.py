"""NumPy core of a byte-level logistic context-mixing model (Mahoney, "Data compression explained", chapter 4.3).

Each byte is predicted bit by bit along its Huffman code, which takes about half as many steps as its eight raw bits.

1. For each context order, exact next-bit counts give a prediction as a logit.
2. Two gated mixers combine the predictions. The first selects its weights by Huffman tree node. The second selects
   them by the observation counts of the two longest contexts, and by whether the observed bit was always the same.
3. An adaptive probability map (APM) refines the mean of the two outputs, conditioned on the previous byte.
4. A final mixer combines the mean and refined logits, and is updated online while scoring a text.

Steps 1 to 3 depend only on an *n-gram*: a byte and the preceding ``CONTEXT_BYTES`` bytes, packed into a little-endian
integer. The resulting logits, called the n-gram's *evidence*, are therefore computed once per distinct n-gram.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hearthlog.functions.arrays import lengths_to_offsets, concat_ranges
from hearthlog.llm.batches import BATCH_BYTES, merge_counts, hash_slots

ORDERS = (1, 2, 3, 4, 5)
CONTEXT_BYTES = max(ORDERS)
END_OF_TEXT = b"\n"

_PRIOR = 0.3
_MAX_LOGIT = 12
_CONFIDENCE_LEVELS = 8
_N_KNOTS = 2 * _MAX_LOGIT + 2
_N_GATES = 255 + 2 * _CONFIDENCE_LEVELS**2
_N_WEIGHTS = _N_GATES * len(ORDERS)

_TRAINING_RATE = 0.06
_ADAPTATION_RATE = 0.001
_MAX_STEP_SIZE = 0.1
_STEP_BYTES = 64
_CHUNK_BYTES = 1 << 15
_LOOKUPS_PER_BATCH = 1 << 17
_CHUNKS_PER_BATCH = 128
_LENGTH_BITS = 8


def initial_parameters() -> np.ndarray:
    """Return the untrained parameter vector: the gated mixer weights followed by the APM table."""
    weights = np.full(_N_WEIGHTS, 1.1 / len(ORDERS))
    return np.concatenate((weights, np.zeros(256 * _N_KNOTS))).astype(np.float32)


def iter_chunk_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield batches of row indices and text chunks, each chunk prefixed with the preceding ``CONTEXT_BYTES`` bytes.

    Texts are normalized first: A-Z is lowercased, words are joined by single spaces and ``END_OF_TEXT`` is appended.
    """
    rows, chunks, batch_bytes = [], [], 0
    for row, text in enumerate(texts.to_pylist()):
        padded = (
            END_OF_TEXT * CONTEXT_BYTES + b" ".join(text.lower().split()) + END_OF_TEXT
        )
        for start in range(0, len(padded) - CONTEXT_BYTES, _CHUNK_BYTES):
            if batch_bytes > BATCH_BYTES + _CHUNK_BYTES:
                yield np.array(rows), chunks
                rows, chunks, batch_bytes = [], [], 0
            rows.append(row)
            chunks.append(padded[start : start + CONTEXT_BYTES + _CHUNK_BYTES])
            batch_bytes += len(chunks[-1])
    if rows:
        yield np.array(rows), chunks


def extract_ngrams(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of n-grams per chunk and a flat array of all n-grams in order."""
    sizes = np.array([len(chunk) for chunk in chunks])
    windows = np.ndarray(sizes.sum(), "<i8", b"".join([*chunks, bytes(8)]), strides=1)
    is_valid = np.ones(len(windows), bool)
    is_valid[np.cumsum(sizes)[:, None] - 1 - np.arange(CONTEXT_BYTES)] = False
    ngrams = windows[is_valid]
    ngrams &= (1 << 8 * (CONTEXT_BYTES + 1)) - 1
    return sizes - CONTEXT_BYTES, ngrams


class BitCode:
    """Huffman code that encodes the last byte of each n-gram as a sequence of binary decisions.

    Bytes are ranked by codeword, so the bytes in any subtree have consecutive ``ranks``. For each node, ``edges``
    holds three rank boundaries: the start of the 0 branch, the start of the 1 branch and the end of the 1 branch.
    """

    def __init__(self, byte_counts: list[int]):
        pseudocount = 1 + (sum(byte_counts) >> 16)
        heap = sorted(
            (count + pseudocount, [byte]) for byte, count in enumerate(byte_counts)
        )
        paths = [[] for _ in range(256)]
        for node in reversed(range(255)):
            branches = heapq.heappop(heap), heapq.heappop(heap)
            for bit, (_, symbols) in enumerate(branches):
                for byte in symbols:
                    paths[byte].insert(0, (node, bit))
            heapq.heappush(
                heap, (branches[0][0] + branches[1][0], branches[0][1] + branches[1][1])
            )
        self.lengths = np.array([len(path) for path in paths])
        self._starts = lengths_to_offsets(self.lengths)
        self._nodes, self._bits = np.array(
            [step for path in paths for step in path]
        ).T.copy()
        self.ranks = np.argsort(sorted(range(256), key=paths.__getitem__))
        min_ranks = np.full(255, 256)
        branch_sizes = np.zeros((3, 255), np.int64)
        np.minimum.at(min_ranks, self._nodes, np.repeat(self.ranks, self.lengths))
        np.add.at(branch_sizes, (self._bits + 1, self._nodes), 1)
        self.edges = min_ranks + branch_sizes.cumsum(axis=0)

    def decisions(
        self, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of decisions per n-gram, and the tree node and bit of each decision."""
        target_bytes = ngrams >> 8 * CONTEXT_BYTES
        lengths = self.lengths[target_bytes]
        indices = concat_ranges(self._starts[target_bytes], lengths)
        return lengths, self._nodes.take(indices), self._bits.take(indices)


class BitCounts:
    """Exact 0 and 1 counts per context of one order, built from the ``counts`` of all ``ngrams`` with that context."""

    def __init__(
        self, code: BitCode, order: int, ngrams: np.ndarray, counts: np.ndarray
    ):
        self._code, self._order = code, order
        self._keys, totals = merge_counts(
            (self._contexts(ngrams) + code.ranks[ngrams >> 8 * CONTEXT_BYTES], counts)
        )
        self._before = lengths_to_offsets(totals)

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a (zero count, one count) row for each binary decision in ``ngrams``."""
        lengths, nodes, _ = self._code.decisions(ngrams)
        boundary_keys = np.repeat(
            self._contexts(ngrams), lengths
        ) + self._code.edges.take(nodes, axis=1)
        return np.diff(
            self._before.take(np.searchsorted(self._keys, boundary_keys)), axis=0
        ).T

    def _contexts(self, ngrams: np.ndarray) -> np.ndarray:
        return (
            (ngrams & ((1 << 8 * CONTEXT_BYTES) - 1))
            >> 8 * (CONTEXT_BYTES - self._order)
            << 8
        )


class Mixer:
    """Trainable gated mixers and APM. ``bit_counts`` arguments hold the 0 and 1 counts by decision and order."""

    def __init__(self, byte_counts: list[int], parameters: np.ndarray):
        self.code = BitCode(byte_counts)
        self.parameters = parameters.copy()
        self._weights = self.parameters[:_N_WEIGHTS].reshape(len(ORDERS), _N_GATES)
        self._map = self.parameters[_N_WEIGHTS:]
        self._squared_gradients = np.full(len(parameters), 1e-6)

    def learn(
        self, ngrams: np.ndarray, counts: np.ndarray, bit_counts: np.ndarray
    ) -> None:
        """Run a forward pass on a batch of training n-grams and apply one AdaGrad update.

        Uses leave-one-out counts; otherwise the target would leak and the longest context would always look correct.
        """
        lengths, bits, inputs, gates, outputs, knots, fraction, refined = self._predict(
            ngrams, bit_counts, True
        )
        sample_weights = np.repeat(counts / counts.sum(), lengths)
        mixer_errors = (bits - _sigmoid(outputs)) * sample_weights
        gradients = [
            np.bincount(gates.ravel(), (mixer_errors * logits).ravel(), _N_GATES)
            for logits in inputs
        ]
        apm_error = (bits - _sigmoid(refined)) * sample_weights
        lower = apm_error * (1 - fraction)
        upper = apm_error * fraction
        gradients.append(
            np.bincount(knots, lower, len(self._map))
            + np.bincount(knots + 1, upper, len(self._map))
        )
        gradient = np.concatenate(gradients)
        self._squared_gradients += gradient**2
        self.parameters += _TRAINING_RATE * gradient / np.sqrt(self._squared_gradients)

    def evidence(self, ngrams: np.ndarray, bit_counts: np.ndarray) -> np.ndarray:
        """Return the logits of each observed bit as a complex number: mixed (real) and refined (imaginary)."""
        _, bits, _, _, outputs, _, _, refined = self._predict(
            ngrams, bit_counts, leave_out=False
        )
        return ((outputs[0] + outputs[1]) / 2 + 1j * refined) * np.float32(
            [-1, 1]
        ).take(bits)

    def _predict(
        self, ngrams: np.ndarray, bit_counts: np.ndarray, leave_out: bool
    ) -> tuple[np.ndarray, ...]:
        lengths, nodes, bits = self.code.decisions(ngrams)
        zeros, ones = bit_counts.reshape(-1, len(ORDERS), 2).T.astype(
            np.float32, order="C"
        )
        if leave_out:
            zeros = zeros - (bits == 0)
            ones = ones - (bits == 1)
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        confidence = np.minimum(
            (np.frexp(zeros[-2:] + ones[-2:])[1] + 1) >> 1, _CONFIDENCE_LEVELS - 1
        )
        is_deterministic = (zeros[-2] == 0) | (ones[-2] == 0)
        gates = np.stack(
            (
                nodes,
                255
                + 2 * (confidence[0] * _CONFIDENCE_LEVELS + confidence[1])
                + is_deterministic,
            )
        )
        outputs = sum(
            weights.take(gates) * logits
            for weights, logits in zip(self._weights, inputs)
        ).clip(-_MAX_LOGIT, _MAX_LOGIT)
        mixed = (outputs[0] + outputs[1]) / 2
        lower_logit = np.floor(mixed)
        fraction = mixed - lower_logit
        knots = np.repeat(
            (ngrams >> 8 * (CONTEXT_BYTES - 1) & 255) * _N_KNOTS + _MAX_LOGIT, lengths
        ) + lower_logit.astype(np.intp)
        refined = (
            mixed
            + self._map.take(knots) * (1 - fraction)
            + self._map.take(knots + 1) * fraction
        )
        return lengths, bits, inputs, gates, outputs, knots, fraction, refined


class TextScorer:
    """Scores texts from the precomputed ``evidence`` of distinct ``ngrams``.

    Later n-grams win hash collisions, so they are the fastest to look up.
    """

    def __init__(
        self, byte_counts: list[int], ngrams: np.ndarray, evidence: np.ndarray
    ):
        self._code = BitCode(byte_counts)
        self._evidence = evidence
        self._sorted = _sort_spans(ngrams, spans := self._spans(ngrams, 0))
        self._slot_bits = len(ngrams).bit_length() + 1
        # Store each n-gram next to its span so that one memory access fetches both.
        self._entries = np.full((1 << self._slot_bits, 2), -1)
        self._entries[hash_slots(ngrams, self._slot_bits)] = np.column_stack(
            (ngrams, spans)
        )

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's evidence span (packed offset and length), or the negative ``~ngram`` if it is missing.

        Overwrites ``ngrams`` in place to save memory.
        """
        for start in range(0, len(ngrams), _LOOKUPS_PER_BATCH):
            batch = ngrams[start : start + _LOOKUPS_PER_BATCH]
            stored_ngrams, spans = self._entries.take(
                hash_slots(batch, self._slot_bits), axis=0
            ).T
            misses = np.flatnonzero(stored_ngrams != batch)
            spans[misses] = _lookup_spans(*self._sorted, batch[misses])
            batch[:] = spans
        return ngrams

    def code_lengths_with(
        self, chunks: list[bytes], ngrams: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        """Return each chunk's code length in bits, given ``evidence`` for all ``ngrams`` missing from this scorer."""
        lengths, spans = extract_ngrams(chunks)
        misses = np.flatnonzero(self.look_up(spans) < 0)
        spans[misses] = _lookup_spans(
            *_sort_spans(ngrams, self._spans(ngrams, len(self._evidence))),
            ~spans[misses],
        )
        if (spans[misses] < 0).any():
            raise ValueError("Some grams of these pieces have no evidence.")
        return self.code_lengths(lengths_to_offsets(lengths), lengths, spans, evidence)

    def code_lengths(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        spans: np.ndarray,
        extra_evidence: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the code length in bits of each chunk, given as a slice of ``spans``.

        ``extra_evidence`` is indexed as if appended to this scorer's evidence. Each chunk has its own final mixer,
        updated after every ``_STEP_BYTES`` bytes it predicts. Steps are vectorized across chunks.
        """
        weights = np.full(len(lengths), 0.2 + 0.8j, np.complex64)
        nats = np.zeros(len(lengths))
        for offset in range(0, lengths.max(initial=0), _STEP_BYTES):
            active_chunks = np.flatnonzero(lengths > offset)
            for batch_start in range(0, len(active_chunks), _CHUNKS_PER_BATCH):
                chunk_ids = active_chunks[batch_start : batch_start + _CHUNKS_PER_BATCH]
                n_bytes = np.minimum(lengths[chunk_ids] - offset, _STEP_BYTES)
                step_spans = spans.take(
                    concat_ranges(starts[chunk_ids] + offset, n_bytes)
                )
                span_starts = step_spans >> _LENGTH_BITS
                n_bits = step_spans & (1 << _LENGTH_BITS) - 1
                bits_per_chunk = np.add.reduceat(n_bits, np.cumsum(n_bytes) - n_bytes)
                loss, gradient = _loss_and_gradient(
                    self._take(concat_ranges(span_starts, n_bits), extra_evidence),
                    weights[chunk_ids],
                    bits_per_chunk,
                )
                nats[chunk_ids] += loss
                weights[chunk_ids] += gradient / np.maximum(
                    1 / _ADAPTATION_RATE, np.abs(gradient) / _MAX_STEP_SIZE
                )
        return nats / np.log(2)

    def _spans(self, ngrams: np.ndarray, base_offset: int) -> np.ndarray:
        lengths = self._code.lengths[ngrams >> 8 * CONTEXT_BYTES]
        return (
            base_offset + lengths_to_offsets(lengths)[:-1]
        ) << _LENGTH_BITS | lengths

    def _take(
        self, indices: np.ndarray, extra_evidence: np.ndarray | None
    ) -> np.ndarray:
        if not len(self._evidence):
            return extra_evidence.take(indices)
        evidence = self._evidence.take(indices, mode="clip")
        if extra_evidence is not None:
            out_of_range = np.flatnonzero(indices >= len(self._evidence))
            evidence[out_of_range] = extra_evidence.take(
                indices[out_of_range] - len(self._evidence)
            )
        return evidence


def _sort_spans(ngrams: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort n-grams with their spans, appending a sentinel above every n-gram to keep binary searches in bounds."""
    order = np.argsort(ngrams)
    return np.append(ngrams[order], 1 << 8 * (CONTEXT_BYTES + 1)), np.append(
        spans[order], 0
    )


def _lookup_spans(
    ngrams: np.ndarray, spans: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(ngrams, queries)
    return np.where(ngrams[indices] == queries, spans[indices], ~queries)


def _loss_and_gradient(
    inputs: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log loss and negative gradient of each weight pair over its segment of ``lengths`` input pairs."""
    offsets = np.cumsum(lengths) - lengths
    mixed = inputs.real.copy()
    refined = inputs.imag.copy()
    error = np.repeat(-weights.real, lengths) * mixed
    error -= np.repeat(weights.imag, lengths) * refined
    np.exp(error.clip(-60, 60, out=error), out=error)
    normalizer = error + 1
    error /= normalizer
    mixed *= error
    refined *= error
    gradient = np.add.reduceat(mixed, offsets) + 1j * np.add.reduceat(refined, offsets)
    return _log_products(normalizer, offsets), gradient


def _log_products(factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the log of each segment's product, falling back to a sum of logs only where the product overflows."""
    with np.errstate(over="ignore"):
        logs = np.log(np.multiply.reduceat(factors.astype(float), offsets))
    if (overflowed := np.isinf(logs)).any():
        logs[overflowed] = np.add.reduceat(np.log(factors), offsets)[overflowed]
    return logs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 60)))

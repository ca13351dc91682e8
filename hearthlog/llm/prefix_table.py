"""Byte-pair encoding of words by dynamic programming over their prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the pair
on its own yields the same two tokens. Of the tokens that end a prefix, exactly one is therefore compatible with the
last token of the preceding text. An Aho-Corasick automaton lists the tokens that end at each byte, the compatible one
is stored, and the encoding is recovered by backtracking from the end of the word. No merges are ever applied (van
Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from collections.abc import Callable
from functools import lru_cache
from math import inf

import numpy as np

from hearthlog.functions.arrays import lengths_to_offsets
from hearthlog.llm.batches import hash_slots

# Sentinel for a vocabulary's end-of-word suffix. Byte-level tokens never contain this character.
WORD_END = "\x00"

_CACHE_BITS = 20
_MAX_LOCKSTEP_LENGTH = 64


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


class PrefixTable:
    """BPE encoder for words whose characters represent bytes, built from a vocabulary and its ranked merges.

    An automaton state is the longest suffix of the input so far that is a prefix of some token. The tokens ending in a
    state are found by starting at its ``_longest`` match and following the ``_shorter`` suffix links. State transitions
    and compatibility checks are cached.
    """

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        word_end: str | None = None,
    ):
        self._ranks: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        id_to_token = {
            token_id: token for token, token_id in vocabulary.items() if len(token) == 1
        }
        if word_end:
            id_to_token |= {
                token_id: token[0] + WORD_END
                for token, token_id in vocabulary.items()
                if token[1:] == word_end
            }
        for rank, (left, right) in enumerate(merges):
            pair = (vocabulary[left], vocabulary[right])
            merged_id = vocabulary[left + right]
            # A merge produces no token if earlier merges prevent its two halves from ever being adjacent.
            if (
                pair[0] in id_to_token
                and pair[1] in id_to_token
                and self._are_compatible(*pair)
            ):
                self._made[merged_id] = (rank, *pair)
                id_to_token[merged_id] = id_to_token[pair[0]] + id_to_token[pair[1]]
            self._ranks[pair] = rank

        token_to_id = {token: token_id for token_id, token in id_to_token.items()} | {
            "": -1
        }
        self._beginnings = sorted(
            {token[:stop] for token in token_to_id for stop in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        self._longest = np.array(
            [_lookup_longest_suffix(token_to_id, prefix) for prefix in self._beginnings]
        )
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self._shorter = np.array(
            [_lookup_longest_suffix(token_to_id, token[1:]) for token in tokens]
        )
        self._lengths = np.array(list(map(len, tokens)))
        self._moves = _PairCache()
        self._pair_tests = _PairCache()

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and each word's offset into them."""
        return self.encode_symbols(
            code_points("".join(words)),
            np.fromiter(map(len, words), np.int64, len(words)),
        )

    def encode_symbols(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but for words given as concatenated code points and per-word ``lengths``."""
        offsets = lengths_to_offsets(lengths)
        last_tokens = np.empty(len(symbols), np.int32)
        is_end = np.zeros(len(symbols), bool)
        is_short = lengths <= _MAX_LOCKSTEP_LENGTH
        self._encode_in_step(
            symbols, offsets[:-1][is_short], lengths[is_short], last_tokens, is_end
        )
        for word_index in np.flatnonzero(~is_short):
            span = slice(offsets[word_index], offsets[word_index + 1])
            self._encode_alone(symbols[span], last_tokens[span], is_end[span])
        return last_tokens[is_end], lengths_to_offsets(is_end)[offsets]

    def _encode_alone(
        self, symbols: np.ndarray, last_tokens: np.ndarray, is_end: np.ndarray
    ) -> None:
        """Encode one word, storing each prefix's last token in ``last_tokens`` and marking token ends in ``is_end``."""
        transition, are_compatible = (
            lru_cache(1 << 16)(func) for func in (self._move, self._are_compatible)
        )
        state = 0
        for pos, symbol in enumerate(symbols.tolist()):
            state = transition(state, symbol)
            token = self._longest.item(state)
            while (
                prev_pos := pos - self._lengths.item(token)
            ) >= 0 and not are_compatible(last_tokens.item(prev_pos), token):
                token = self._shorter.item(token)
            last_tokens[pos] = token
        pos = len(symbols) - 1
        while pos >= 0:
            is_end[pos] = True
            pos -= self._lengths.item(last_tokens.item(pos))

    def _encode_in_step(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_tokens: np.ndarray,
        is_end: np.ndarray,
    ) -> None:
        """Encode many short words in lockstep, one character at a time. Vectorized version of ``_encode_alone``."""
        starts_by_length = starts[np.argsort(-lengths)]
        states = np.zeros(len(starts), np.int64)
        for pos in range(lengths.max(initial=0)):
            indices = starts_by_length[: np.count_nonzero(lengths > pos)] + pos
            states = self._moves.apply(
                self._move, states[: len(indices)], symbols[indices]
            )
            tokens = self._longest[states]
            pending = np.flatnonzero(self._lengths[tokens] <= pos)
            while len(pending):
                prev_tokens = last_tokens[
                    indices[pending] - self._lengths[tokens[pending]]
                ]
                pending = pending[
                    self._pair_tests.apply(
                        self._are_compatible, prev_tokens, tokens[pending]
                    )
                    == 0
                ]
                tokens[pending] = self._shorter[tokens[pending]]
            last_tokens[indices] = tokens
        ends = starts + lengths - 1
        while (in_bounds := ends >= starts).any():
            starts, ends = starts[in_bounds], ends[in_bounds]
            is_end[ends] = True
            ends = ends - self._lengths[last_tokens[ends]]

    def _move(self, state: int, symbol: int) -> int:
        if chr(symbol) not in self._states and chr(symbol) != WORD_END:
            raise ValueError(f"The vocabulary cannot spell {chr(symbol)!r}.")
        return _lookup_longest_suffix(
            self._states, self._beginnings[state] + chr(symbol)
        )

    def _are_compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across their boundary takes priority."""
        unmerged, rank_limit = (-1, 0, 0), inf
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, inner_left = self._made.get(left, unmerged)
            right_rank, inner_right, _ = self._made.get(right, unmerged)
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so one across the boundary precedes one inside the right token.
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False


def _lookup_longest_suffix(mapping: dict[str, int], text: str) -> int:
    while text not in mapping:
        text = text[1:]
    return mapping[text]


class _PairCache:
    """Fixed-size, direct-mapped cache for a single function of two small integers."""

    def __init__(self):
        self._entries = np.full((1 << _CACHE_BITS, 2), -1, np.int64)

    def apply(
        self, func: Callable[[int, int], int], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the result of ``func`` for each pair, calling it only on cache misses."""
        keys = left.astype(np.int64) << 32 | right
        cached_keys, values = self._entries.take(
            hash_slots(keys, _CACHE_BITS), axis=0
        ).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_values = np.array(
                [func(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )
            self._entries[hash_slots(new_keys, _CACHE_BITS)] = np.column_stack(
                (new_keys, new_values)
            )
            values[misses] = new_values[inverse]
        return values

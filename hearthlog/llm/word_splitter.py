"""Pre-tokenize text into the words that a byte-level BPE tokenizer encodes independently.

The ``tokenizers`` library's normalizer and pre-tokenizer define word boundaries, but calling them costs far more than
encoding a word. For vocabularies with an end-of-word suffix, most characters are context-independent. Each of these
is classified once with the library and cached in a lookup table, so text containing only such characters can be split
with vectorized array operations.
"""

import json
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthlog.llm.prefix_table import WORD_END, code_points

# The normalizer and pre-tokenizer config found in the tokenizer files of vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Character classes. Consecutive letters form one word, as do consecutive punctuation marks and symbols (_SIGN).
# Each digit is a separate word. How a contextual character is handled depends on the adjacent characters.
_UNSEEN, _CONTEXTUAL, _SPACE, _LETTER, _DIGIT, _SIGN = range(6)
_HANGUL_JAMO = range(0x1100, 0x1200)
_MAX_TABLE_CODE_POINT = 0xFFFF
_MAX_ENCODED_LENGTH = 4
_PRIVATE_USE_START = 0xF0000


class WordBatch(NamedTuple):
    """The concatenated ``symbols`` of a batch of words, with each word's length and source run index."""

    symbols: np.ndarray
    lengths: np.ndarray
    runs: np.ndarray


class WordSplitter:
    """Splits runs of text into words according to a tokenizer ``config``.

    Attributes:
        added: Maps each added token to a private-use placeholder character, which BPE merges never affect.
        drops_space: Whether whitespace is only a delimiter, so whitespace-separated runs can be split independently.
    """

    def __init__(self, config: dict):
        self.added = {
            token["content"]: chr(_PRIVATE_USE_START + i)
            for i, token in enumerate(config["added_tokens"])
        }
        self._word_end = WORD_END if config["model"].get("end_of_word_suffix") else ""
        added_token_pattern = (
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_at_added = re.compile(f"({added_token_pattern})").split

        empty_vocab_overrides = {
            "model": config["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_overrides))
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.drops_space = self._ask("a \t\n\v\f\rb") == self._ask("a") + self._ask("b")

        self._has_word_rules = bool(self._word_end) and all(
            config[key] == rule for key, rule in _WORD_RULES.items()
        )
        self._kinds = np.full(_MAX_TABLE_CODE_POINT + 1, _UNSEEN, np.int8)
        self._kinds[ord(" ")] = _SPACE
        # Each row holds a character's byte-level symbols, padded with -1, plus a slot for the end-of-word marker.
        self._spellings = np.full(
            (_MAX_TABLE_CODE_POINT + 1, _MAX_ENCODED_LENGTH + 1), -1, np.int16
        )

    def split(self, runs: pa.Array) -> WordBatch:
        """Split binary ``runs`` into words. If ``drops_space`` is true, the runs must not contain ASCII whitespace.

        The words of each run stay contiguous and in order, but the order of the runs is not guaranteed.
        """
        if not self._has_word_rules or not len(runs):
            return self._split_by_library(runs, np.arange(len(runs)))
        fast_path_words, fallback_indices = self._split_by_table(runs)
        return WordBatch(
            *map(
                np.concatenate,
                zip(fast_path_words, self._split_by_library(runs, fallback_indices)),
            )
        )

    def _split_by_library(self, runs: pa.Array, indices: np.ndarray) -> WordBatch:
        words_by_run = [
            self._ask(run.decode(errors="replace"))
            for run in runs.take(indices).to_pylist()
        ]
        words = [word for run_words in words_by_run for word in run_words]
        lengths, n_words = (
            np.fromiter(map(len, parts), np.int64, len(parts))
            for parts in (words, words_by_run)
        )
        return WordBatch(
            code_points("".join(words)), lengths, np.repeat(indices, n_words)
        )

    def _split_by_table(self, runs: pa.Array) -> tuple[WordBatch, np.ndarray]:
        """Split the runs that have no contextual characters, and return their words and the remaining run indices."""
        joined = (
            pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs), b" ")[
                0
            ].as_py()
            + b" "
        )
        chars = np.minimum(
            code_points(joined.decode(errors="replace")), _MAX_TABLE_CODE_POINT
        )
        for code_point in np.unique(chars[self._kinds[chars] == _UNSEEN]).tolist():
            self._kinds[code_point], encoded = self._classify(chr(code_point))
            self._spellings[code_point, : len(encoded)] = code_points(encoded)

        classes = self._kinds[chars]
        run_ends = np.flatnonzero(classes == _SPACE)
        is_fast_path = np.ones(len(runs), bool)
        is_fast_path[
            np.searchsorted(run_ends, np.flatnonzero(classes == _CONTEXTUAL))
        ] = False
        fallback_mask = np.repeat(~is_fast_path, np.diff(run_ends, prepend=-1))
        chars[fallback_mask], classes[fallback_mask] = ord(" "), _SPACE

        word_ends = np.flatnonzero(
            (classes[:-1] != _SPACE) & (classes[:-1] != classes[1:])
            | (classes[:-1] == _DIGIT)
        )
        padded = self._spellings.take(chars, axis=0)
        padded[word_ends, -1] = ord(WORD_END)
        symbols = padded[padded >= 0]
        lengths = np.diff(np.flatnonzero(symbols == ord(WORD_END)), prepend=-1)
        return WordBatch(
            symbols, lengths, np.searchsorted(run_ends, word_ends)
        ), np.flatnonzero(~is_fast_path)

    def _classify(self, char: str) -> tuple[int, str]:
        """Return a character's class and byte-level encoding. The encoding is empty for contextual characters."""
        may_compose = (
            unicodedata.category(char)[0] not in "LNPS" or ord(char) in _HANGUL_JAMO
        )
        may_start_token = char == "'" or any(
            token.startswith(char) for token in self.added
        )
        if may_compose or may_start_token or len(self._normalize(char)) != 1:
            return _CONTEXTUAL, ""
        encoded = self._ask(char)[0].removesuffix(WORD_END)
        if len(self._ask(char * 2)) == 2:
            return _DIGIT, encoded
        return _LETTER if len(self._ask("a" + char)) == 1 else _SIGN, encoded

    def _ask(self, text: str) -> list[str]:
        words = []
        for i, part in enumerate(self._split_at_added(text)):
            if i % 2:
                words.append(self.added[part])
            elif part:
                words += [
                    word + self._word_end
                    for word, _ in self._pre_tokenize(self._normalize(part))
                ]
        return words

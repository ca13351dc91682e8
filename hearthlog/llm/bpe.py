"""Byte-pair encoding (BPE) with ``PrefixTable``, and the corresponding decoding.

Vocabularies are byte-level BPE files in the ``tokenizers`` format. That library's normalizer and pre-tokenizer are
used, as their Unicode tables define word boundaries, but its models are not.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.arrays import lengths_to_offsets
from hearthlog.llm.batches import (
    add_batch_columns,
    broadcast_with_worker_cache,
    split_words,
    to_utf8_bytes,
)
from hearthlog.llm.prefix_table import PrefixTable
from hearthlog.llm.word_splitter import WordSplitter

_RUN_CACHE_SIZE = 1 << 18
_MAX_CACHED_RUN_LENGTH = 32

# Run frequencies decay with each batch, so that the cache adapts when the input language changes.
_CACHE_DECAY = 0.95


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    cached_runs: int = _RUN_CACHE_SIZE,
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without a shuffle.

    No special tokens are added, but those already in the text are recognised. No truncation or padding is applied. Null
    or empty text yields an empty array, and duplicate rows are preserved.

    Args:
        cached_runs: Maximum number of whitespace-delimited runs whose ids each worker caches, at about 50 bytes each.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession,
        Encoder,
        _load_validated_tokenizer(tokenizer_file),
        cached_runs,
    )
    return add_batch_columns(
        docs,
        to_utf8_bytes(text),
        lambda texts: [get_encoder().encode(texts)],
        "token_ids array<int>",
        parts=3,
    )


def decode_ids(
    df: DataFrame, tokenizer_file: str, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, keeping special tokens.

    With a byte-level decoder, the token bytes are decoded as UTF-8. Without a decoder, the raw token strings are
    joined with spaces. Null and unknown ids are skipped, and a null array yields an empty string.
    """
    get_decoder = broadcast_with_worker_cache(
        df.sparkSession, Decoder, _load_validated_tokenizer(tokenizer_file)
    )
    ids = F.coalesce(F.col(token_ids).cast("array<int>"), F.array())
    return add_batch_columns(
        df, ids, lambda id_lists: [get_decoder().decode(id_lists)], "decoded string"
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str, *, text: str = "text"
) -> DataFrame:
    """Encode and decode each text in one pass, adding ``packed_ids`` (little-endian uint32) and ``decoded``."""
    description = _load_validated_tokenizer(tokenizer_file)
    get_codec = broadcast_with_worker_cache(
        docs.sparkSession, lambda spec: (Encoder(spec), Decoder(spec)), description
    )

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        buffers = [
            None,
            pa.py_buffer(4 * ids.offsets.to_numpy()),
            pa.py_buffer(ids.values.to_numpy().astype("<u4")),
        ]
        return [
            pa.Array.from_buffers(pa.binary(), len(ids), buffers),
            decoder.decode(ids),
        ]

    return add_batch_columns(
        docs,
        to_utf8_bytes(text),
        encode_and_decode,
        "packed_ids binary, decoded string",
    )


def _load_validated_tokenizer(tokenizer_file: str) -> str:
    """Return the JSON text of a tokenizer file, or raise ``ValueError`` if it uses unsupported features."""
    description = Path(tokenizer_file).read_text(encoding="utf-8")
    spec = json.loads(description)
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "no byte-level pre-tokenizer": "ByteLevel"
        not in json.dumps(spec["pre_tokenizer"]),
        "a decoder that is not byte-level": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            option: any(token[option] for token in added_tokens)
            for option in ("single_word", "lstrip", "rstrip")
        },
        "normalized added tokens": spec["normalizer"]
        and any(token["normalized"] for token in added_tokens),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"{tokenizer_file} is not supported, as it has {', '.join(reasons)}."
        )
    return description


class Encoder:
    """Encodes batches of texts, keeping the token ids of up to ``cached_runs`` short runs in an LFU cache."""

    def __init__(self, description: str, cached_runs: int = _RUN_CACHE_SIZE):
        spec = json.loads(description)
        model = spec["model"]
        self._splitter = WordSplitter(spec)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        added_vocab = {
            self._splitter.added[token["content"]]: token["id"]
            for token in spec["added_tokens"]
        }
        self._table = PrefixTable(
            model["vocab"] | added_vocab, merges, model.get("end_of_word_suffix")
        )
        self._cached_runs = cached_runs
        self._runs = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each binary text."""
        texts = texts.cast(pa.binary())
        runs, row_indices = (
            split_words(texts)
            if self._splitter.drops_space
            else (texts, np.arange(len(texts)))
        )
        # Cached runs come first so they keep their dictionary indices. Only the entries after them need encoding.
        n_cached = len(self._runs)
        dict_encoded = pa.concat_arrays([self._runs, runs]).dictionary_encode()
        run_indices = dict_encoded.indices.to_numpy()[n_cached:]
        ids = pa.concat_arrays(
            [self._ids, self._encode_runs(dict_encoded.dictionary[n_cached:])]
        )
        self._remember(
            dict_encoded.dictionary,
            ids,
            np.bincount(run_indices, minlength=len(ids)).astype(float),
        )
        ids_per_run = ids.take(run_indices)
        lengths = np.bincount(
            row_indices, ids_per_run.value_lengths().to_numpy(), len(texts)
        ).astype(int)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), ids_per_run.flatten()
        )

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        words = self._splitter.split(runs)
        ids, offsets = self._table.encode_symbols(words.symbols, words.lengths)
        run_indices = np.repeat(words.runs, np.diff(offsets))
        ordered_ids = ids[np.argsort(run_indices, kind="stable")]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(run_indices, minlength=len(runs))),
            ordered_ids,
        )

    def _remember(self, runs: pa.Array, ids: pa.ListArray, counts: np.ndarray) -> None:
        counts[: len(self._uses)] += _CACHE_DECAY * self._uses
        keep_indices = np.flatnonzero(
            pc.binary_length(runs).to_numpy() <= _MAX_CACHED_RUN_LENGTH
        )
        if len(keep_indices) > self._cached_runs:
            keep_indices = np.sort(
                keep_indices[
                    np.argpartition(-counts[keep_indices], self._cached_runs)[
                        : self._cached_runs
                    ]
                ]
            )
        self._runs, self._ids, self._uses = (
            runs.take(keep_indices),
            ids.take(keep_indices),
            counts[keep_indices],
        )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, description: str):
        spec = json.loads(description)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._to_bytes = spec["decoder"] is not None

        # Byte-level BPE maps printable Latin-1 bytes to themselves, and the rest to code points starting at 256.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        char_to_byte = {
            chr(byte): byte for byte in range(256) if byte not in unprintable
        }
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable)}

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if self._to_bytes and char_to_byte.keys() >= set(token)
                else token.encode()
            )

        self._contents = pa.array(
            [
                token_to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 2)
            ]
        )
        self._is_known = self._contents.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = (
            id_lists.flatten()
            .fill_null(-1)
            .to_numpy()
            .clip(-1, len(self._contents) - 1)
        )
        is_known = self._is_known[ids]
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(offsets, self._contents.take(ids[is_known]))
        if self._to_bytes:
            joined = pc.binary_join(tokens, b"").to_pylist()
            return pa.array(
                [text.decode(errors="replace") for text in joined], pa.string()
            )
        return pc.binary_join(tokens, b" ").view(pa.string())

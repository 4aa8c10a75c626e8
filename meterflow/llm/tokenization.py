"""Executor-side text encoding with a pretrained tokenizer."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meterflow.llm.arrays import (
    flatten_strings,
    hash_strings,
    lengths_to_offsets,
    to_binary,
)
from meterflow.llm.runtime import share

BYTE_BPE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Bytes of text per encoder call. Cost scales with distinct words, and larger batches have proportionally fewer.
ENCODING_BYTES = 4 << 20

# Word cache eviction threshold; about 45 MB per Python worker.
_REMEMBERED_WORDS = 900_000

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


class _WordCache:
    """Cache of packed token IDs by word. Flat arrays use a quarter of the memory of a dict."""

    def __init__(self) -> None:
        self.words = self.packed = pa.nulls(1, pa.binary())
        # Sorted hashes and their row indices. The null sentinel entry keeps every search in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._last_seen = np.zeros(1, np.int32)
        self._calls = 0

    def forget(self, keep: int) -> None:
        """Evict all but the ``keep`` most recently used words. Words with no cache hits are always evicted."""
        keep_mask = np.zeros(len(self.words), bool)
        keep_mask[np.argsort(-self._last_seen)[:keep]] = True
        keep_mask &= self._last_seen > 0
        keep_mask[0] = True
        self.words, self.packed = self.words.filter(keep_mask), self.packed.filter(
            keep_mask
        )
        hash_mask = keep_mask[self._rows]
        self._hashes, self._rows = (
            self._hashes[hash_mask],
            lengths_to_offsets(keep_mask).astype(np.int32)[self._rows[hash_mask]],
        )
        self._last_seen = self._last_seen[keep_mask]

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return packed token IDs for distinct ``words``, encoding and caching any misses."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        rows = self._rows[positions]
        is_miss = (
            pc.not_equal(self.words.take(rows), words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        self._calls += 1
        self._last_seen[rows[~is_miss]] = self._calls

        misses = order[is_miss[order]]
        self._last_seen = np.pad(self._last_seen, (0, len(misses)))
        rows[misses] = len(self.words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        self.words = pa.concat_arrays(
            [self.words, words.take(misses)], pa.system_memory_pool()
        )
        self.packed = pa.concat_arrays(
            [self.packed, encode(words.take(misses))], pa.system_memory_pool()
        )
        return self.packed.take(rows)


class Encoder:
    """Encodes texts with a ``tokenizers`` definition, appending ``end_id`` to each but no other special tokens.

    Byte-level BPE never merges a word with the following whitespace, comma or period, so texts are split at those
    boundaries and only uncached words are tokenized. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._by_words = _splits_before_spaces(json.loads(definition))
        self._known = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets delimiting each text. Nulls are treated as empty."""
        texts = texts.fill_null("")
        ids, offsets = (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by ID. A byte-level vocabulary uses one character per byte."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.fromiter(map(len, tokens), np.int64)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64)
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_strings(texts)
        spaces = np.flatnonzero(_is_space_or_newline(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_ends_word(data, spaces)]] = is_boundary[text_offsets] = True
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[punctuation[_is_ascii_letter(data[punctuation - 1])]] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()

        if len(self._known.words) > _REMEMBERED_WORDS:
            self._known.forget(keep=_REMEMBERED_WORDS // 2)
        packed, offsets = flatten_strings(
            self._known.look_up(words.dictionary, self._encode_words).take(
                words.indices
            )
        )
        return (
            packed.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches where the tokenizer preserves their boundaries, otherwise one by one."""
        data, offsets = flatten_strings(words)
        word_bytes = words.to_numpy(zero_copy_only=False)
        batchable = _is_space_or_newline(data[offsets[:-1]]) & _ends_word(
            data, offsets[1:]
        )
        unbatched_ids = to_binary(
            *self._encode_whole([word.decode() for word in word_bytes[~batchable]])
        )

        ids, _ = self._encode_whole(
            [b"".join(batch).decode() for batch in batched(word_bytes[batchable], 200)]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(np.diff(offsets)[batchable]),
        )
        rows = (
            np.where(
                batchable,
                len(unbatched_ids) + np.cumsum(batchable),
                np.cumsum(~batchable),
            )
            - 1
        )
        return pa.concat_arrays([unbatched_ids, to_binary(ids, token_offsets)]).take(
            rows
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Broadcast[Encoder]:
    """Broadcast an encoder so executors do not need the tokenizer file. The payload is the size of the vocabulary."""
    definition = resolve_tokenizer_path(tokenizer_path, BYTE_BPE).read_text(
        encoding="utf-8"
    )
    return share(spark, Encoder(definition, end_id))


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not pre_tokenizer.get("add_prefix_space")
        and definition["model"].get("type") == "BPE"
        and not any(
            map(
                definition["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            re.fullmatch(r"[\w<|>\[\]/]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))


def _ends_word(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets whose preceding character is guaranteed not to be whitespace."""
    last_byte = data.take(end_offsets - 1, mode="clip")
    prev_byte = data.take(end_offsets - 2, mode="clip")
    return (last_byte > ord(" ")) & (
        (last_byte < 0x80) | ~np.isin(prev_byte, _WIDE_SPACE_BYTES)
    )

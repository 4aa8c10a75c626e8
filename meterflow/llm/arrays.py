"""Executor-side helpers for representing texts and ragged lists as flat numpy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text per kernel call: large enough to vectorise, small enough to keep its arrays to tens of megabytes.
CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def only(self, wanted: pa.Array) -> "Words":
        """Filter each text to the words selected by ``wanted``, a boolean mask over ``distinct``."""
        wanted = wanted.to_numpy(zero_copy_only=False)
        word_mask = wanted[self.codes]
        codes = lengths_to_offsets(wanted)[self.codes[word_mask]]
        return Words(
            self.distinct.filter(wanted),
            codes,
            lengths_to_offsets(word_mask)[self.offsets],
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy(), lists.offsets.to_numpy()
    )
    return words.only(pc.not_equal(words.distinct, ""))


def chunk_bounds(
    strings: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of at most ``chunk_bytes`` each, not counting the last string in the range."""
    sizes = pc.binary_length(strings).fill_null(0).to_numpy()
    return pairwise(
        [
            *np.flatnonzero(
                run_start_mask(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
            ),
            len(strings),
        ]
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks based on the byte size of ``column``."""
    use_system_memory_pool()
    for batch in batches:
        for start, end in chunk_bounds(batch[column], chunk_bytes):
            yield batch[start:end]
        release_freed_memory()


def use_system_memory_pool() -> None:
    """Make Arrow use the same allocator as numpy in this worker, so each can reuse memory freed by the other."""
    pa.set_memory_pool(pa.system_memory_pool())


def release_freed_memory() -> None:
    """Release unused Arrow and numpy heap memory, which a reused worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and the offsets that delimit them."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows hold the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including the end offset, as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

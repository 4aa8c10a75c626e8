"""Suffix and longest common prefix (LCP) arrays for a shard of bytes, and minimizers to co-locate identical strings."""

import numpy as np

from meterflow.llm.arrays import uint64_windows, concat_ranges, run_start_mask, mix64

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_SHARD_BYTES = (1 << _RANK_BITS) - 1

_INITIAL_PREFIX_BYTES = 5
_LANE_BYTES = 32
_MINIMIZER_STRIDE = 1 << 16
_MINIMIZER_POSITION_MASK = (1 << 20) - 1


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses Larsson-Sadakane prefix doubling. A suffix's rank identifies its group. Each pass orders the unsorted groups
    by the rank of the suffix after the sorted prefix, doubling the prefix length. Fully sorted suffixes are skipped.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.uint32)
    slots = suffixes = np.arange(size, dtype=np.uint32)
    # Include the length in the key so a short suffix sorts before a longer one that continues with zero bytes.
    keys = uint64_windows(data)[:size].byteswap() >> (
        64 - 8 * _INITIAL_PREFIX_BYTES
    ) << 3 | np.minimum(size - slots, _INITIAL_PREFIX_BYTES)
    prefix_length = _INITIAL_PREFIX_BYTES
    while len(slots):
        keys = keys << _RANK_BITS | suffixes
        keys.sort()
        suffix_array[slots] = suffixes = (keys & MAX_SHARD_BYTES).astype(np.uint32)
        if prefix_length >= depth:
            break
        is_group_start = run_start_mask(keys >> _RANK_BITS)
        groups = np.maximum.accumulate(slots * is_group_start) + 1
        rank[suffixes] = groups
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = groups[unsorted].astype(np.uint64) << _RANK_BITS | rank.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each suffix array entry and its predecessor, capped at ``depth`` bytes.

    Uses Kasai's algorithm: in text order the LCP shrinks by at most one, so each comparison resumes where the previous
    one ended. The text is split into lanes that are processed in lockstep, eight bytes per comparison.
    """
    size = len(data)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.append(size, suffix_array)[:size]
    words = uint64_windows(data)
    lcp = np.empty(size, np.int32)
    lower_bounds = np.zeros(-(-size // _LANE_BYTES), np.int64)
    for step in range(min(_LANE_BYTES, size)):
        starts = np.arange(step, size, _LANE_BYTES)
        prev_starts = predecessors[step::_LANE_BYTES]
        limit = np.minimum(size - np.maximum(starts, prev_starts), depth)
        length = lower_bounds[: len(starts)]
        lanes = np.flatnonzero(length < limit)
        while len(lanes):
            matched = length[lanes]
            diff_bits = (
                words[starts[lanes] + matched] ^ words[prev_starts[lanes] + matched]
            )
            length[lanes] = matched = matched + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            lanes = lanes[(diff_bits == 0) & (matched < limit[lanes])]
        lcp[step::_LANE_BYTES] = length = np.minimum(length, limit)
        # Suffix order is arbitrary beyond the depth, so a match that long gives no lower bound for the next suffix.
        lower_bounds = np.maximum(length - 1, 0) * (length < depth)
    return lcp[suffix_array]


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Group the windows of several strings into runs that share a minimizer (their smallest n-gram hash).

    Identical windows have the same minimizer but are never in the same run, since a run covers one occurrence of its
    n-gram. Returns each run's start position in ``data``, window count and minimizer. N-grams are at least 8 bytes.
    """
    is_window_start = np.zeros(len(data), bool)
    for start, end in zip(offsets[:-1], offsets[1:] - window + 1, strict=True):
        is_window_start[start : max(start, end)] = True

    runs = [np.zeros((3, 0), np.int64)]
    for block_start in range(0, len(data) - window + 1, _MINIMIZER_STRIDE):
        hashes = _hash_ngrams(
            data[block_start : block_start + _MINIMIZER_STRIDE + window - 1], ngram_size
        )
        minimizers = hashes & ~_MINIMIZER_POSITION_MASK | np.arange(len(hashes))
        for shift in _doubling_shifts(1, window - ngram_size + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        starts = np.flatnonzero(
            is_window_start[block_start : block_start + len(minimizers)]
        )
        run_starts = np.flatnonzero(run_start_mask(minimizers[starts]))
        ngram_starts = minimizers[starts[run_starts]] & _MINIMIZER_POSITION_MASK
        runs.append(
            np.stack(
                [
                    block_start + starts[run_starts],
                    np.diff(run_starts, append=len(starts)),
                    hashes[ngram_starts],
                ]
            )
        )
    return tuple(np.concatenate(runs, axis=1))


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the first position of each distinct window that lies within a single string, sorted by window content."""
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    ] = True
    suffix_array = build_suffix_array(data, window)
    group_starts = np.flatnonzero(build_lcp_array(data, suffix_array, window) < window)
    first_positions = np.minimum.reduceat(
        np.where(is_window_start[suffix_array], suffix_array, len(data)), group_starts
    )
    return first_positions[first_positions < len(data)]


def window_strings(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the windows at ``starts`` as fixed-width strings, which NumPy sorts in suffix array order."""
    return (
        np.lib.stride_tricks.sliding_window_view(data, window)[starts]
        .view(f"S{window}")
        .ravel()
    )


def merge_sorted(
    existing: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted arrays of distinct strings by binary search. Also return a mask of the new incoming strings."""
    positions = np.searchsorted(existing, incoming)
    is_new = positions == np.searchsorted(existing, incoming, side="right")
    return np.insert(existing, positions[is_new], incoming[is_new]), is_new


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = uint64_windows(data)[: len(data) - 7]
    for shift in _doubling_shifts(8, ngram_size):
        hashes = mix64(hashes[:-shift] + shift) + hashes[shift:]
    return mix64(hashes).view(np.int64)


def _doubling_shifts(width: int, target: int) -> list[int]:
    """Return the shifts that grow a span to ``target`` by repeatedly combining it with a shifted copy of itself."""
    shifts = []
    while width < target:
        shifts.append(min(width, target - width))
        width += shifts[-1]
    return shifts

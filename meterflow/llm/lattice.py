"""Subword segmentation lattice with forward-backward computation in log space."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.arrays import flatten_strings, lengths_to_offsets, concat_ranges

# Sentinel outside the byte range, so no piece can match across a word boundary.
_WORD_END = 256


class PieceTrie:
    """Byte trie for vectorised matching of pieces at all positions. The empty piece never matches."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # Transition index: maps a packed (parent state, byte) key to the child state. The root is state 0.
        self._moves = pd.Index(
            [-1, *(states[prefix[:-1]] << 9 | prefix[-1] for prefix in prefixes[1:])]
        )
        self._pieces = np.full(len(states), -1)
        self._pieces[[states[piece] for piece in pieces]] = np.arange(len(pieces))

    def find(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start, end and piece id of every match. Each word's bytes must be followed by ``_WORD_END``."""
        starts = np.arange(len(symbols))
        matches = [np.zeros((3, 0), np.int32)]
        states = np.zeros_like(starts)
        while len(starts):
            length = len(matches)
            states = self._moves.get_indexer(states << 9 | symbols[starts + length - 1])
            active = np.flatnonzero(states > 0)
            starts, states = starts[active], states[active]
            piece_ids = self._pieces[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                np.array(
                    [starts[terminal], starts[terminal] + length, piece_ids[terminal]],
                    np.int32,
                )
            )
        return np.concatenate(matches, axis=1)


class Lattice:
    """All segmentations of a batch of words, each prefixed with a space. Every single byte must be a piece.

    Each word has a node before every byte and one at its end, and each matching piece is an edge. Edges are sorted by
    their end position within the word, so each dynamic programming step processes all words at once.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = flatten_strings(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        nodes = np.diff(offsets) + 1
        self._firsts = lengths_to_offsets(nodes)[:-1]
        self._lasts = lengths_to_offsets(nodes)[1:] - 1
        edges = trie.find(np.insert(data.astype(np.int16), offsets[1:], _WORD_END))
        depths = concat_ranges(np.zeros_like(nodes), nodes).astype(
            np.min_scalar_type(nodes.max(initial=0))
        )[edges[1]]
        self._edges = edges.take(np.argsort(depths, kind="stable"), axis=1)
        self._steps = lengths_to_offsets(np.bincount(depths))
        self._nodes = nodes

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's total weight over all of its segmentations."""
        return self._forward(log_weights)[self._lasts]

    def expected_uses(self, log_weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        forward = self._forward(log_weights)
        backward = self._backward(log_weights)
        forward += np.repeat(np.log(counts) - forward[self._lasts], self._nodes)
        source, target, piece = self._edges
        return np.bincount(
            piece,
            np.exp(forward[source] + log_weights[piece] + backward[target]),
            len(log_weights),
        )

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        log_alpha = np.full(self._nodes.sum(), -np.inf)
        log_alpha[self._firsts] = 0
        for start, end in pairwise(self._steps):
            source, target, piece = self._edges[:, start:end]
            np.logaddexp.at(
                log_alpha, target, log_alpha.take(source) + log_weights.take(piece)
            )
        return log_alpha

    def _backward(self, log_weights: np.ndarray) -> np.ndarray:
        log_beta = np.full(self._nodes.sum(), -np.inf)
        log_beta[self._lasts] = 0
        for end, start in pairwise(self._steps[::-1]):
            source, target, piece = self._edges[:, start:end]
            np.logaddexp.at(
                log_beta, source, log_beta.take(target) + log_weights.take(piece)
            )
        return log_beta

"""A linear-chain conditional random field (CRF) over words (Lafferty, McCallum and Pereira, 2001), in numpy.

A word's score for a label is the sum of the weights of its character n-gram, affix and whole-word features.
Features are hashed into a fixed-size table, so the model size is independent of the training data.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.arrays import (
    Words,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_TABLE_BITS = 18
_NGRAM_LENGTHS = 3
_AFFIX_LENGTHS = (3, 4)
_LANE_WORDS = 64
_STEP_SIZE = 0.05


class _Features(NamedTuple):
    """Weight indices: ``ngrams`` by length and character, ``marks`` (affixes and whole words) by type and word."""

    ngrams: np.ndarray
    offsets: np.ndarray
    marks: np.ndarray


class Crf(NamedTuple):
    """Log-space CRF parameters: ``weights`` by feature and label, ``transitions`` by label and next label."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Compute each word's label probabilities given its whole text, using the forward-backward algorithm."""
        forward, potentials, backward = self._messages(
            words, _extract_features(words.distinct)
        )
        return _normalise(forward * potentials * backward)

    def gradient(self, words: Words, labels: np.ndarray) -> "Crf":
        """Compute the gradient of the log-likelihood of ``labels``: observed minus expected feature counts."""
        features = _extract_features(words.distinct)
        forward, potentials, backward = self._messages(words, features)
        one_hot = np.eye(len(self.transitions), dtype=np.float32)[labels]
        word_grads = _sum_by(
            words.codes,
            one_hot - _normalise(forward * potentials * backward),
            len(words.distinct),
        )
        char_grads = np.repeat(word_grads, np.diff(features.offsets), axis=0)
        feature_grads = np.concatenate(
            [char_grads] * len(features.ngrams) + [word_grads] * len(features.marks)
        )
        weight_grads = _sum_by(
            np.append(features.ngrams, features.marks), feature_grads, len(self.weights)
        )

        next_idx = np.setdiff1d(np.arange(len(labels)), words.offsets)
        before = (forward * potentials)[next_idx - 1]
        after = (potentials * backward)[next_idx]
        exp_trans = np.exp(self.transitions)
        expected = exp_trans * (
            before.T
            @ (after / ((before @ exp_trans) * after).sum(axis=1, keepdims=True))
        )
        return Crf(weight_grads, one_hot[next_idx - 1].T @ one_hot[next_idx] - expected)

    def _messages(
        self, words: Words, features: _Features
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's forward message, emission potentials and backward message, all unnormalised."""
        char_scores = sum(self.weights.take(rows, axis=0) for rows in features.ngrams)
        scores = np.add.reduceat(char_scores, features.offsets[:-1])
        scores += sum(self.weights.take(rows, axis=0) for rows in features.marks)
        potentials = np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -50)
        ).take(words.codes, axis=0)
        is_boundary = np.zeros(len(potentials) + 1, bool)
        is_boundary[words.offsets] = True
        exp_trans = np.exp(self.transitions)
        backward = _compute_forward_messages(
            potentials[::-1], is_boundary[:0:-1], exp_trans.T
        )[::-1]
        return (
            _compute_forward_messages(potentials, is_boundary[:-1], exp_trans),
            potentials,
            backward,
        )


def train_crf(batches: Iterable[tuple[Words, np.ndarray]], labels: int) -> Crf:
    """Maximise the conditional likelihood of labelled words with AdaGrad, taking one step per batch."""
    model = Crf(
        np.zeros((1 << _TABLE_BITS, labels), np.float32),
        np.zeros((labels, labels), np.float32),
    )
    sq_sums = [np.full_like(param, 1e-2) for param in model]
    # A word is scored by dozens of weights but a transition by only one, so transitions get a higher learning rate.
    rates = (_STEP_SIZE, 10 * _STEP_SIZE)
    for words, targets in batches:
        for param, grad, sq_sum, rate in zip(
            model, model.gradient(words, targets), sq_sums, rates, strict=True
        ):
            sq_sum += grad * grad
            param += rate * grad / np.sqrt(sq_sum)
    return model


def _extract_features(words: pa.Array) -> _Features:
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    characters = np.frombuffer(
        flatten_strings(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = pc.utf8_length(padded).to_numpy()
    offsets = lengths_to_offsets(lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    remaining = np.repeat(lengths, lengths) - positions

    # Hash the n-grams starting at each position, truncated at the end of the word. Affixes include the padding space.
    ngrams = [mix64(characters)]
    for step in range(1, max(_AFFIX_LENGTHS) + 1):
        ngrams.append(
            mix64(ngrams[-1] + np.roll(characters, -step) * (step < remaining))
        )
    prefixes = [ngrams[length][offsets[:-1]] for length in _AFFIX_LENGTHS]
    suffixes = [
        ngrams[length][np.maximum(offsets[1:] - length - 1, offsets[:-1])]
        for length in _AFFIX_LENGTHS
    ]
    word_hashes = np.add.reduceat(
        mix64(ngrams[0] + positions.view(np.uint64)), offsets[:-1]
    )

    def to_indices(hashes: list[np.ndarray]) -> np.ndarray:
        return (np.stack(hashes) >> (64 - _TABLE_BITS)).view(np.int64)

    return _Features(
        to_indices(ngrams[:_NGRAM_LENGTHS]),
        offsets,
        to_indices([*prefixes, *suffixes, word_hashes]),
    )


def _compute_forward_messages(
    potentials: np.ndarray, starts: np.ndarray, exp_trans: np.ndarray
) -> np.ndarray:
    """Compute each word's forward message from the preceding words in its text.

    Texts are concatenated and split into fixed-size lanes processed in lockstep, so a long text takes no more steps
    than a short one. Each lane's last message initialises the next lane, and the sweep repeats until these converge.
    This usually takes two sweeps, because the influence of the initial message decays quickly along a chain.
    """
    num_words, labels = potentials.shape
    padding = -num_words % _LANE_WORDS
    potentials = np.pad(potentials, [(0, padding), (0, 0)], constant_values=1)
    potentials = potentials.reshape(-1, _LANE_WORDS, labels).transpose(1, 2, 0).copy()
    starts = np.pad(starts, (0, padding)).reshape(-1, _LANE_WORDS).T.copy()
    messages = np.empty_like(potentials)
    lane_inputs = np.ones_like(potentials[0])
    while True:
        message = prev_inputs = lane_inputs
        for step in range(_LANE_WORDS):
            messages[step] = np.where(starts[step], 1, message)
            belief = messages[step] * potentials[step]
            message = exp_trans.T @ (belief / belief.sum(axis=0))
        lane_inputs = np.roll(message, 1, axis=1)
        if np.allclose(lane_inputs, prev_inputs, rtol=1e-5, atol=0, equal_nan=True):
            return messages.transpose(2, 0, 1).reshape(-1, labels)[:num_words]


def _normalise(beliefs: np.ndarray) -> np.ndarray:
    return beliefs / (beliefs @ np.ones(beliefs.shape[1], beliefs.dtype))[:, None]


def _sum_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack(
        [np.bincount(keys, column, size) for column in values.T],
        axis=1,
        dtype=np.float32,
    )

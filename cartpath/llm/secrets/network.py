"""A small character-level convolutional neural network (CNN) in NumPy.

Character embeddings are convolved, then max-pooled separately over the left context, the
candidate and the right context. A hidden layer maps the pooled features to a logit. Samples are
concatenated, so candidates of any length are processed without truncation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cartpath.llm.secrets.candidates import CONTEXT_CHARS
from cartpath.llm.support.arrays import lengths_to_offsets
from cartpath.llm.support.texts import code_points

# (left context, candidate, right context)
Sample = tuple[str, str, str]

_VOCAB_SIZE = 129
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_ZONES = 3

_WINDOWS_PER_BATCH = 1 << 14
_MINI_BATCH_SIZE = 64
_LEARNING_RATE = 0.004


class CharCnn(NamedTuple):
    """Weights and biases of the network, in layer order."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        """Initialize random weights, scaled to preserve activation variance across layers."""

        def init_weights(shape: tuple[int, ...], fan_in: int) -> np.ndarray:
            return rng.normal(0, np.sqrt(1 / fan_in), shape).astype(np.float32)

        window_dim = _KERNEL * _EMBEDDING
        pooled_dim = _ZONES * _FILTERS
        return cls(
            init_weights((_EMBEDDING, _VOCAB_SIZE), _EMBEDDING),
            init_weights((_FILTERS, window_dim), _KERNEL),
            np.zeros((_FILTERS, 1), np.float32),
            init_weights((pooled_dim, _HIDDEN), pooled_dim),
            np.zeros(_HIDDEN, np.float32),
            init_weights((_HIDDEN,), _HIDDEN),
            np.zeros(1, np.float32),
        )

    def logits(self, samples: Sequence[Sample]) -> np.ndarray:
        """Return the uncalibrated log-odds that each candidate is a secret."""
        char_ids, offsets = _encode_samples(samples)
        zone_max = np.zeros((_FILTERS, len(offsets) - 1), np.float32)
        for start in range(0, offsets[-1], _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, offsets[-1])
            conv_out = self._respond(
                self._windows(char_ids[start : stop + _KERNEL - 1])
            )
            batch_zones = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            maxima = np.maximum.reduceat(
                conv_out, np.maximum(offsets[batch_zones] - start, 0), axis=1
            )
            np.maximum(zone_max[:, batch_zones], maxima, out=zone_max[:, batch_zones])
        return (
            self._activate(_flatten_pooled_features(zone_max)) @ self.output
            + self.output_bias
        )

    def gradients(self, samples: Sequence[Sample], labels: np.ndarray) -> "CharCnn":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        char_ids, offsets = _encode_samples(samples)
        windows = self._windows(char_ids)
        conv_out = self._respond(windows)
        zone_max = np.maximum(np.maximum.reduceat(conv_out, offsets[:-1], axis=1), 0)
        pooled = _flatten_pooled_features(zone_max)
        activations = self._activate(pooled)
        logits = activations @ self.output + self.output_bias

        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = np.zeros((len(labels), _FILTERS, _ZONES + 1), logits.dtype)
        grad_pooled[..., :_ZONES] = (grad_hidden @ self.hidden.T).reshape(
            -1, _FILTERS, _ZONES
        )
        grad_zone_max = grad_pooled.transpose(1, 0, 2).reshape(_FILTERS, -1)

        # Backpropagate through max pooling, splitting the gradient evenly among tied windows.
        zone_sizes = np.diff(offsets)
        max_mask = (conv_out == np.repeat(zone_max, zone_sizes, axis=1)).astype(
            logits.dtype
        )
        grad_share = grad_zone_max / np.maximum(
            np.add.reduceat(max_mask, offsets[:-1], axis=1), 1
        )
        grad_conv = max_mask * np.repeat(grad_share, zone_sizes, axis=1)
        grad_embedded = np.zeros((_EMBEDDING, len(char_ids)), logits.dtype)
        for shift, grad_slice in enumerate(
            np.split(self.kernels.T @ grad_conv, _KERNEL)
        ):
            grad_embedded[:, shift : shift + offsets[-1]] += grad_slice
        return CharCnn(
            np.array(
                [np.bincount(char_ids, row, _VOCAB_SIZE) for row in grad_embedded]
            ),
            grad_conv @ windows.T,
            grad_conv.sum(axis=1, keepdims=True),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _windows(self, char_ids: np.ndarray) -> np.ndarray:
        """Stack the character embeddings of each sliding window into a column (im2col)."""
        embedded = self.embedding.take(char_ids, axis=1)
        num_windows = len(char_ids) - _KERNEL + 1
        return np.vstack(
            [embedded[:, shift : shift + num_windows] for shift in range(_KERNEL)]
        )

    def _respond(self, windows: np.ndarray) -> np.ndarray:
        return self.kernels @ windows + self.kernel_bias

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def fit_network(
    samples: Sequence[Sample], labels: np.ndarray, steps: int, seed: int = 0
) -> CharCnn:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = CharCnn.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if samples else 0):
        batch_indices = rng.integers(len(samples), size=_MINI_BATCH_SIZE)
        grads = network.gradients(
            [samples[i] for i in batch_indices], labels[batch_indices]
        )
        lr = (
            2
            * _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _encode_samples(samples: Sequence[Sample]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated character IDs and the window offsets of the pooling zones.

    A window belongs to the zone of its center character. Each sample has a fourth zone for the
    windows that overlap the next sample.
    """
    parts, zone_sizes = [], []
    context_windows = CONTEXT_CHARS - _KERNEL // 2
    for before, candidate, after in samples:
        left = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0")
        parts += [
            left,
            candidate or "\0",
            after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, "\0"),
        ]
        zone_sizes += [
            context_windows,
            len(candidate) or 1,
            context_windows,
            _KERNEL - 1,
        ]
    char_codes = code_points("".join(parts) + "\0" * (_KERNEL - 1))
    return np.minimum(char_codes, _VOCAB_SIZE - 1).astype(np.intp), lengths_to_offsets(
        zone_sizes
    )


def _flatten_pooled_features(zone_max: np.ndarray) -> np.ndarray:
    sample_zones = zone_max.reshape(_FILTERS, -1, _ZONES + 1)[..., :_ZONES]
    return sample_zones.transpose(1, 0, 2).reshape(-1, _FILTERS * _ZONES)

"""A small character-level convolutional network that classifies a string in context.

Characters are embedded and convolved. The activations are max- and mean-pooled over three
segments: the left context, the string itself and the right context. One hidden layer maps the
pooled features to log-odds. Pooling lets the network handle any length without truncation.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillvoice.llm.logistic import sigmoid
from tillvoice.llm.ragged import bounds_from_lengths, changes

CHARS_BEFORE, CHARS_AFTER = 24, 6

_ALPHABET = 128
_EMBEDDING = 8
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_SEGMENTS = 3
_POSITIONS_PER_BATCH = 1 << 15


class Excerpt(NamedTuple):
    before: str
    value: str
    after: str


class CharNetwork(NamedTuple):
    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def log_odds(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return the log-odds of each excerpt, scored independently of the others."""
        batches = (
            excerpts[start : start + 1024] for start in range(0, len(excerpts), 1024)
        )
        scores = [_forward(self, _EncodedExcerpts(batch)).log_odds for batch in batches]
        return np.concatenate([np.zeros(0), *scores])


class _EncodedExcerpts:
    """Concatenated excerpts encoded as ASCII codes, with non-ASCII characters mapped to 127."""

    def __init__(self, excerpts: Sequence[Excerpt]):
        padding = "\0" * (_KERNEL // 2)
        text = "".join(
            f"{padding}{before[-CHARS_BEFORE:]:>{CHARS_BEFORE}}"
            f"{value or ' '}{after[:CHARS_AFTER]:<{CHARS_AFTER}}{padding}"
            for before, value, after in excerpts
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.codes = np.minimum(code_points, _ALPHABET - 1).astype(np.uint8)
        lengths = [
            (CHARS_BEFORE, len(value) or 1, CHARS_AFTER) for _, value, _ in excerpts
        ]
        self.lengths = np.array(lengths).ravel()

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each position's convolution window and segment index, in bounded batches."""
        offsets = bounds_from_lengths(self.lengths)
        for start in range(0, offsets[-1], _POSITIONS_PER_BATCH):
            positions = np.arange(start, min(start + _POSITIONS_PER_BATCH, offsets[-1]))
            segments = np.searchsorted(offsets, positions, "right") - 1
            window_starts = positions + segments // _SEGMENTS * (_KERNEL - 1)
            yield self.codes[window_starts[:, None] + np.arange(_KERNEL)], segments


class _ForwardPass(NamedTuple):
    peaks: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    log_odds: np.ndarray


def init_network(seed: int = 0) -> CharNetwork:
    rng = np.random.default_rng(seed)

    def init_layer(fan_in: int, *out_dims: int) -> tuple[np.ndarray, np.ndarray]:
        return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, *out_dims)), np.zeros(
            out_dims or 1
        )

    # Initialize characters of the same class similarly, so training generalizes across the class.
    embedding = rng.normal(0, 0.5, (_ALPHABET, _EMBEDDING))
    for dim, predicate in enumerate((str.isdigit, str.islower, str.isupper)):
        embedding[:, dim] = [predicate(chr(code)) for code in range(_ALPHABET)]
    kernel = init_layer(_KERNEL * _EMBEDDING, _FILTERS)
    hidden = init_layer(2 * _SEGMENTS * _FILTERS + 1, _HIDDEN)
    params = (embedding, *kernel, *hidden, *init_layer(_HIDDEN))
    return CharNetwork(*(param.astype(np.float32) for param in params))


def train_network(
    excerpts: Sequence[Excerpt], labels: np.ndarray, steps: int = 600, seed: int = 0
) -> CharNetwork:
    """Minimise cross-entropy with Adam, using a batch size of 48 and a decaying learning rate."""
    network = init_network(seed)
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batch_indices = np.resize(rng.permutation(len(excerpts)), (steps, 48))
    for step, indices in enumerate(batch_indices, 1):
        grads = compute_gradient(
            network, [excerpts[i] for i in indices], labels[indices]
        )
        step_size = (
            0.012 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def compute_gradient(
    network: CharNetwork, excerpts: Sequence[Excerpt], labels: np.ndarray
) -> CharNetwork:
    """Return the gradient of the mean cross-entropy for each parameter, as a ``CharNetwork``."""
    encoded = _EncodedExcerpts(excerpts)
    maxima, pooled, hidden, log_odds = _forward(network, encoded)
    d_output = ((sigmoid(log_odds) - labels) / len(labels)).astype(pooled.dtype)
    d_hidden = np.outer(d_output, network.output) * (hidden > 0)
    d_pooled = (d_hidden @ network.hidden.T)[:, :-1]
    d_maxima, d_means = (half.reshape(maxima.shape) for half in np.hsplit(d_pooled, 2))
    d_sums = d_means / encoded.lengths[:, None].astype(pooled.dtype)

    d_embedding, d_kernel, d_kernel_bias = (
        np.zeros_like(param) for param in network[:3]
    )
    for windows, segments in encoded.windows():
        inputs, activations = _convolve(network, windows)
        is_max = activations == maxima[segments]
        d_conv = (d_sums[segments] + d_maxima[segments] * is_max) * (activations > 0)
        d_kernel += inputs.T @ d_conv
        d_kernel_bias += d_conv.sum(axis=0)
        d_inputs = (d_conv @ network.kernel.T).reshape(-1, _EMBEDDING)
        for dim in range(_EMBEDDING):
            d_embedding[:, dim] += np.bincount(
                windows.ravel(), d_inputs[:, dim], _ALPHABET
            )
    dense_grads = [pooled.T @ d_hidden, d_hidden.sum(axis=0)]
    dense_grads += [d_output @ hidden, d_output.sum(keepdims=True)]
    return CharNetwork(d_embedding, d_kernel, d_kernel_bias, *dense_grads)


def _convolve(
    network: CharNetwork, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    inputs = network.embedding.take(windows, axis=0).reshape(len(windows), -1)
    return inputs, np.maximum(inputs @ network.kernel + network.kernel_bias, 0)


def _forward(network: CharNetwork, encoded: _EncodedExcerpts) -> _ForwardPass:
    lengths = encoded.lengths[:, None].astype(network.kernel.dtype)
    maxima, sums = np.zeros((2, len(lengths), _FILTERS), lengths.dtype)
    for windows, segments in encoded.windows():
        _, activations = _convolve(network, windows)
        starts = np.flatnonzero(changes(segments))
        segment_ids = segments[starts]
        maxima[segment_ids] = np.maximum(
            maxima[segment_ids], np.maximum.reduceat(activations, starts)
        )
        sums[segment_ids] += np.add.reduceat(activations, starts)

    batch_shape = (len(lengths) // _SEGMENTS, -1)
    length_feature = np.tanh(np.log(lengths[1::_SEGMENTS] / 24))
    pooled = np.hstack(
        [
            maxima.reshape(batch_shape),
            (sums / lengths).reshape(batch_shape),
            length_feature,
        ]
    )
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return _ForwardPass(
        maxima, pooled, hidden, hidden @ network.output + network.output_bias
    )

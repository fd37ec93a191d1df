"""A small convolutional text classifier (Kim, EMNLP 2014) over hashed words, implemented in NumPy.

Words are hashed into a fixed-size table of trainable embeddings. A word's vector is the sum of the embeddings of the
word and its prefixes, so inflected forms share parameters. Filters of several widths are convolved over the words,
and their max-pooled activations feed a logistic output layer.

The first embedding dimension is initialised from each bucket's log odds (Li et al., EMNLP 2017), so a few hundred
labelled examples are enough for training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BUCKET_BITS = 19
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
SLICE_WORDS = 4096
# Additive smoothing for the odds: pseudo-count of texts per bucket, split according to the class priors.
SMOOTHING_TEXTS = 10
LEARNING_RATE = 0.015

_PAD = max(WIDTHS) - 1
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
)
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_SIZES = np.array([*PREFIX_BYTES, 8])
_MIXERS = np.random.default_rng(0).integers(
    0, 2**64, len(_SIZES) + 1, np.uint64
) | np.uint64(1)
# Mask of each filter's receptive field within the widest window.
_SEEN = np.repeat(np.arange(_PAD + 1), DIMENSIONS) < np.repeat(WIDTHS, FILTERS)[:, None]


def hash_word_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield arrays with one column per lowercased word, holding the hash buckets of its prefixes and of the word.

    The word hash uses its first and last eight bytes. The text is padded with empty words and yielded in overlapping
    slices, so every convolution window is fully contained in one slice.
    """
    data = (
        b"\0" * 8
        + text.decode(errors="replace").lower().encode().translate(_WORD_BYTES)
        + b"\0" * 8
    )
    is_word_byte = np.frombuffer(data, np.uint8) > 0
    padding = [8] * 2 * _PAD
    word_spans = np.concatenate(
        (padding, np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1, padding)
    ).reshape(-1, 2)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    for offset in range(0, len(word_spans) - _PAD, SLICE_WORDS):
        starts, ends = word_spans[offset : offset + SLICE_WORDS + _PAD].T
        keys = (uint64_view[starts] & _MASKS[np.minimum(ends - starts, 8)]) & _MASKS[
            _SIZES, None
        ]
        keys[-1] += uint64_view[ends - 8] * (ends - starts > 8) * _MIXERS[-1]
        yield ((keys ^ keys >> 31) * _MIXERS[:-1, None] >> 64 - BUCKET_BITS).view(
            np.int64
        )


def _max_pool(weights: dict[str, np.ndarray], text: bytes) -> tuple[np.ndarray, ...]:
    """Return each filter's maximum activation over the text, with the vectors and buckets of the argmax window."""
    filter_indices = np.arange(len(_SEEN))
    running_max = None
    for buckets in hash_word_buckets(text):
        vectors = weights["embeddings"].take(buckets, axis=0).sum(axis=0)
        windows = np.concatenate(
            [vectors[shift : len(vectors) - _PAD + shift] for shift in range(_PAD + 1)],
            axis=1,
        )
        activations = weights["filters"] @ windows.T
        argmax = activations.argmax(axis=1)
        slice_max = (
            activations[filter_indices, argmax],
            windows[argmax],
            buckets.T[argmax[:, None] + np.arange(_PAD + 1)],
        )
        if running_max:
            keep_previous = running_max[0] >= slice_max[0]
            for current, previous in zip(slice_max, running_max):
                current[keep_previous] = previous[keep_previous]
        running_max = slice_max
    return running_max


def _classify(
    weights: dict[str, np.ndarray], activations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(activations + weights["biases"], 0)
    return features, 0.5 + 0.5 * np.tanh(
        (features @ weights["output"] + weights["prior"]) / 2
    )


def compute_gradients(
    weights: dict[str, np.ndarray], texts: Sequence[bytes], labels: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the active buckets and the gradients of the batch's mean log loss.

    The embedding gradient is sparse, with one row per active bucket.
    """
    activations, windows, buckets = map(
        np.stack, zip(*(_max_pool(weights, text) for text in texts))
    )
    features, scores = _classify(weights, activations)
    grad_logits = (scores - labels) / len(texts)
    grad_activations = np.outer(grad_logits, weights["output"]) * (features > 0)
    grad_words = (grad_activations[..., None] * weights["filters"]).reshape(
        -1, DIMENSIONS
    )
    active_buckets, inverse_indices = np.unique(buckets, return_inverse=True)
    grad_embeddings = [
        np.bincount(inverse_indices.ravel(), values.repeat(len(_SIZES)))
        for values in grad_words.T
    ]
    return active_buckets, {
        "embeddings": np.stack(grad_embeddings, axis=1),
        "filters": (grad_activations[..., None] * windows).sum(axis=0) * _SEEN,
        "biases": grad_activations.sum(axis=0),
        "output": features.T @ grad_logits,
        "prior": grad_logits.sum(keepdims=True),
    }


@dataclass(frozen=True)
class ConvNet:
    """A text classifier consisting of an embedding table, convolution filters with biases, and an output layer."""

    weights: dict[str, np.ndarray]

    def score(self, text: bytes) -> float:
        """Return the positive-class probability for UTF-8 encoded text."""
        return _classify(self.weights, _max_pool(self.weights, text)[0])[1].item()


def _compute_log_odds(texts: Sequence[bytes], labels: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of each bucket's document frequency in positive versus negative texts."""
    doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for text, label in zip(texts, labels, strict=True):
        doc_counts[
            label,
            np.concatenate(list(hash_word_buckets(text)), axis=None, dtype=np.int32),
        ] += 1
    class_priors = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
    rates = doc_counts / class_priors + SMOOTHING_TEXTS
    return np.log(rates[1] / rates[0])


def init_weights(
    log_odds: np.ndarray, positive_rate: float, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialise the weights with small random values.

    The first embedding dimension increases with the log odds, and every filter starts with extra weight on it.
    """
    embeddings = rng.standard_normal((len(log_odds), DIMENSIONS), np.float32) * 0.005
    embeddings[:, 0] += np.maximum(log_odds, 0) ** 2 / len(_SIZES)
    filters = rng.normal(0, 0.1, _SEEN.shape).astype(np.float32)
    filters[:, 0] += 0.5
    return {
        "embeddings": embeddings,
        "filters": filters * _SEEN,
        "biases": rng.uniform(-0.5, 0.2, len(filters)),
        "output": np.full(len(filters), 0.2),
        "prior": np.array([np.log(positive_rate / (1 - positive_rate))]),
    }


def train_convnet(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int = 400,
    batch_rows: int = 48,
    seed: int = 0,
) -> ConvNet:
    """Train on the log loss, using sparse Adagrad for the embeddings and Adam for the other weights.

    If either class is missing from ``labels``, the model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    targets = np.array(labels, int)
    weights = init_weights(
        _compute_log_odds(texts, targets),
        (targets.sum() + 0.5) / (len(targets) + 2),
        rng,
    )
    if len(set(targets)) < 2:
        return ConvNet(weights | {"output": np.zeros(len(_SEEN))})
    moments = dict.fromkeys(weights, (0.0, 0.0))
    squared_grad_sums = np.zeros(1 << BUCKET_BITS)
    for step in range(1, steps + 1):
        batch, learning_rate = rng.permutation(len(texts))[
            :batch_rows
        ], LEARNING_RATE * (1 - step / steps)
        active_buckets, gradients = compute_gradients(
            weights, [texts[i] for i in batch], targets[batch]
        )
        gradient = gradients.pop("embeddings")
        squared_grad_sums[active_buckets] += (gradient**2).mean(axis=1)
        # A large epsilon keeps rare buckets from being updated as fast as frequent ones.
        weights["embeddings"][active_buckets] -= (
            learning_rate
            * gradient
            / (np.sqrt(squared_grad_sums[active_buckets, None]) + 0.02)
        )
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = moments[name]
            moments[name] = exp_avg, exp_avg_sq = (
                0.9 * exp_avg + 0.1 * gradient,
                0.99 * exp_avg_sq + 0.01 * gradient**2,
            )
            weights[name] -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
    return ConvNet(weights)

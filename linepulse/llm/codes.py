"""One-bit quantization with random rotation (RaBitQ: Gao and Long, SIGMOD 2024), and top-k search within a block.

Each vector's residual from its cell centroid is rotated and compressed to its sign bits and three scalars, which give
an unbiased estimate of any inner product and an error bound. Queries are quantized to four bits per component, so an
inner product with the packed sign bits takes only a few popcounts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CODE_SCHEMA = "struct<bits: binary, scale: double, slack: double, along: double>"
QUERY_BITS = 4
# The top SHORTLIST_FACTOR * k estimates are scored exactly first. Their k-th best score is the pruning threshold.
SHORTLIST_FACTOR = 5


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random orthogonal matrix that is deterministic for a given seed."""
    return np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the bits along the last axis into 64-bit words."""
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 8), np.uint8)
    words[..., : -(-bits.shape[-1] // 8)] = np.packbits(bits, axis=-1)
    return words.view(np.uint64)


class Quantizer:
    """Encodes the vectors of one cell and estimates their inner products with queries."""

    def __init__(self, centroid: np.ndarray, rotation: np.ndarray):
        self._centre = centroid
        self._rotation = rotation
        self._direction = centroid / (np.linalg.norm(centroid) or 1)

    def encode(self, vector: np.ndarray) -> tuple[bytes, float, float, float]:
        """Return the packed sign bits, the estimate and error scale factors, and the projection onto the centroid."""
        rotated = (vector - self._centre) @ self._rotation
        norm = np.linalg.norm(rotated)
        dimensions = len(rotated)
        alignment = (
            np.abs(rotated).sum() / (norm * math.sqrt(dimensions)) if norm else 1.0
        )
        scale = norm / (alignment * math.sqrt(dimensions))
        error_scale = (
            norm
            / alignment
            * math.sqrt(max(1 - alignment**2, 0) / max(dimensions - 1, 1))
        )
        return (
            _pack_bits(rotated > 0).tobytes(),
            scale,
            error_scale,
            vector @ self._direction,
        )

    def estimate(
        self,
        queries: np.ndarray,
        bits: np.ndarray,
        scale: np.ndarray,
        error_scale: np.ndarray,
        projections: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and its standard error for each query and code.

        The component along the centroid direction is exact.
        """
        query_projections = queries @ self._direction
        rotated = (
            queries - np.outer(query_projections, self._direction)
        ) @ self._rotation
        offset = rotated.min(axis=1, keepdims=True)
        step = np.ptp(rotated, axis=1, keepdims=True) / (2**QUERY_BITS - 1)
        levels = np.rint((rotated - offset) / np.where(step, step, 1)).astype(np.uint8)
        dequantized = offset + step * levels
        level_sums = np.zeros((len(queries), len(bits)), np.int32)
        for bit_plane in range(QUERY_BITS):
            for query_words, code_words in zip(
                _pack_bits(levels >> bit_plane & 1).T, bits.T
            ):
                level_sums += np.bitwise_count(
                    query_words[:, None] & code_words
                ) * np.int32(1 << bit_plane)
        products = 2 * (
            step * level_sums + offset * np.bitwise_count(bits).sum(axis=1)
        ) - dequantized.sum(1, keepdims=True)
        norms = np.linalg.norm([rotated, rotated - dequantized], axis=2)
        return np.outer(
            query_projections, projections
        ) + products * scale, norms.T @ np.stack([error_scale, scale])


@dataclass(frozen=True)
class VectorBlock:
    """A block of vectors from one cell: their ``ids``, the raw ``vectors`` and the four columns of their ``codes``."""

    quantizer: Quantizer
    ids: np.ndarray
    vectors: np.ndarray
    codes: tuple[np.ndarray, ...]

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        confidence: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each query, yield its id and the ids and exact scores of its top ``k`` neighbours, excluding itself.

        Neighbours must score at least the query's threshold. A vector is scored exactly only if its estimate plus
        ``confidence`` standard errors reaches that threshold.
        """
        estimates, errors = self.quantizer.estimate(queries, *self.codes)
        upper_bounds = estimates + confidence * errors + 1e-9 * np.abs(estimates)
        shortlist_size = SHORTLIST_FACTOR * k
        for query_id, query, threshold, estimate, upper_bound in zip(
            query_ids, queries, thresholds, estimates, upper_bounds
        ):
            candidates = np.flatnonzero(
                (upper_bound >= threshold) & (self.ids != query_id)
            )
            if len(candidates) > 2 * shortlist_size:
                shortlist = candidates[
                    np.argpartition(-estimate[candidates], shortlist_size)[
                        :shortlist_size
                    ]
                ]
                upper_bound[shortlist] = np.inf
                candidates = candidates[
                    upper_bound[candidates]
                    >= np.sort(self.vectors[shortlist] @ query)[-k]
                ]
            scores = (self.vectors[candidates] * query).sum(axis=1)
            ids = self.ids[candidates[scores >= threshold]]
            scores = scores[scores >= threshold]
            top_k = np.lexsort((ids, -scores))[:k]
            yield np.full(len(top_k), query_id), ids[top_k], scores[top_k]

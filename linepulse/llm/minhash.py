"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012): signatures are compared in batches, and a pair
is dropped as soon as its posterior probability of reaching the similarity threshold is negligible.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import xxhash

NUM_HASHES = 256
BATCH_ENDS = (32, 64, 128, NUM_HASHES)

_MULTIPLIERS = np.random.default_rng(1).integers(
    0, 2**32, NUM_HASHES, np.uint32
) | np.uint32(1)
_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``words``-word shingles. A shorter text forms one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ shingles >> 32) * _HASH_MIX_CONSTANT + word_hashes[
            offset : offset + len(shingles)
        ]
    sorted_hashes = np.sort(shingles)
    return np.concatenate(
        (sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]])
    )


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature: the minimum under each of ``NUM_HASHES`` permutations, reduced to one byte."""
    values = (shingles * _HASH_MIX_CONSTANT >> 32).astype(np.uint32)
    min_hashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 512):
        np.minimum(
            min_hashes,
            (values[start : start + 512, None] * _MULTIPLIERS).min(axis=0),
            out=min_hashes,
        )
    return (min_hashes * _HASH_MIX_CONSTANT >> 56).astype(np.uint8)


def min_required_matches(
    num_compared: int, threshold: float, miss_probability: float
) -> int:
    """Return the minimum match count for which the posterior P(similarity >= threshold) reaches ``miss_probability``.

    Under a uniform prior, m matches of n give a Beta(m + 1, n - m + 1) posterior, whose upper tail is a binomial sum.
    """
    trials = num_compared + 1
    terms = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(num_compared)
    )
    return sum(tail < miss_probability for tail in accumulate(terms))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: shingle size in ``words``, inclusive Jaccard ``threshold`` and false negative bound ``miss``."""

    words: int = 5
    threshold: float = 0.8
    miss: float = 1e-6

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator()

    def banding(self) -> tuple[int, int]:
        """Return LSH ``(bands, rows)``, maximizing rows while a pair at the threshold is missed at most ``miss / 2``."""
        for rows in range(8, 0, -1):
            for bands in range(1, NUM_HASHES // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss / 2:
                    return bands, rows
        raise ValueError("The threshold is too low for this miss probability.")

    def schedule(self) -> list[tuple[int, int, int]]:
        """Return each hash batch's start and end index, and the cumulative matches a pair needs to pass it."""
        miss_per_batch = self.miss / 2 / len(BATCH_ENDS)
        return [
            (start, end, min_required_matches(end, self.threshold, miss_per_batch))
            for start, end in pairwise((0, *BATCH_ENDS))
        ]


def _prune_candidates(
    signatures: np.ndarray, schedule: list, query: int, candidates: np.ndarray
) -> np.ndarray:
    matches = 0
    for start, end, min_matches in schedule:
        matches = matches + (
            signatures[candidates, start:end] == signatures[query, start:end]
        ).sum(axis=1)
        keep_mask = matches >= min_matches
        candidates = candidates[keep_mask]
        matches = matches[keep_mask]
        if not len(candidates):
            break
    return candidates


def bayesian_test(similarity: SimilarityConfig):
    """Return a factory that takes a cell's signatures and builds a filter for candidates possibly similar to a query."""
    schedule = similarity.schedule()

    def build_filter(payloads: Sequence[bytes]):
        signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(-1, NUM_HASHES)
        return lambda query, candidates: _prune_candidates(
            signatures, schedule, query, candidates
        )

    return build_filter


def _build_shingle_bitmaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a uint64-packed bitmap per set, with one bit for each shingle that appears in more than one set."""
    _, shingle_ids, set_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(set_counts > 1) * (set_counts > 1)
    bitmaps = np.zeros((len(shingle_sets), bit_positions.max() // 64 + 1), np.uint64)
    for bitmap, positions in zip(
        bitmaps,
        np.split(bit_positions[shingle_ids], np.cumsum(list(map(len, shingle_sets)))),
    ):
        bits = np.zeros(64 * len(bitmap), bool)
        bits[positions] = positions > 0
        bitmap[:] = np.packbits(bits).view(np.uint64)
    return bitmaps


def exact_test(similarity: SimilarityConfig):
    """Return a factory that takes a cell's shingle sets and builds a filter for candidates similar to a query.

    The filter prunes candidates by signature, then verifies the rest by exact Jaccard similarity.
    """
    schedule = similarity.schedule()
    ratio = similarity.ratio

    def build_filter(payloads: Sequence[np.ndarray]):
        shingle_sets = [shingles.view(np.uint64) for shingles in payloads]
        signatures = np.stack(list(map(signature, shingle_sets)))
        sizes = np.array(list(map(len, shingle_sets)))
        bitmaps = _build_shingle_bitmaps(shingle_sets)

        def filter_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = _prune_candidates(signatures, schedule, query, candidates)
            overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[query]).sum(
                axis=1, dtype=np.int64
            )
            return candidates[
                overlap * ratio.denominator
                >= (sizes[query] + sizes[candidates] - overlap) * ratio.numerator
            ]

        return filter_similar

    return build_filter

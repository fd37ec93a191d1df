"""Deduplicate passages using content-defined chunking.

A gear rolling hash is computed over the bytes of each text, and a chunk ends at each word whose hash is a local
minimum. Boundaries depend only on nearby content, so an insertion shifts only the adjacent ones. Using local minima
instead of a bit mask keeps chunk sizes close to the mean, so that even short passages contain complete chunks.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.batches import map_rows
from linepulse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    key_columns,
    text_bytes,
    temp_column_name,
    expand_struct,
)

HORIZON_WORDS = 3
MIN_RUN_BYTES = 96
MAX_WORD_BYTES = 32

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_DEDUP_RESULT_SCHEMA = "struct<text: string, n_chunks: bigint, removed_bytes: bigint, removed: array<struct<start: int, end: int>>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``h = (h << 1) + GEAR[byte]`` at each byte. It covers the last 16 bytes."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _find_candidate_boundaries(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the offsets of word starts and, in long runs without whitespace, of roughly every eighth character."""
    is_whitespace = data <= 32
    starts = np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:]) + 1
    bounds = np.concatenate(([0], starts, [len(data)]))
    if (bounds[1:] - bounds[:-1]).max() <= MAX_WORD_BYTES:
        return starts
    char_offsets = (
        np.flatnonzero((data[1:] & 0xC0 != 0x80) & (hashes[:-1] & 0x0700 == 0)) + 1
    )
    word_start = bounds[np.searchsorted(bounds, char_offsets, "right") - 1]
    return np.union1d(starts, char_offsets[char_offsets - word_start > MAX_WORD_BYTES])


def find_chunk_boundaries(text: bytes, horizon: int = HORIZON_WORDS) -> list[int]:
    """Return the chunk start offsets followed by the text length. Chunks average ``2 * horizon + 1`` words."""
    if not text:
        return [0]
    data = np.frombuffer(text, np.uint8)
    hashes = gear_hashes(data)
    candidates = _find_candidate_boundaries(data, hashes)
    candidate_hashes = hashes[candidates - 1]
    is_boundary = np.ones(len(candidates), bool)
    for distance in range(1, horizon + 1):
        is_boundary[distance:] &= (
            candidate_hashes[distance:] < candidate_hashes[:-distance]
        )
        is_boundary[:-distance] &= (
            candidate_hashes[:-distance] <= candidate_hashes[distance:]
        )
    # Runs of repeated words have no local minimum, so cap the chunk size at twice the mean.
    positions = np.arange(1, len(candidates) + 1)
    words_since_boundary = positions - np.maximum.accumulate(positions * is_boundary)
    return [
        0,
        *candidates[words_since_boundary % (4 * horizon + 2) == 0].tolist(),
        len(text),
    ]


def _hash_chunks(horizon: int, text: bytes) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(text[start:end])
        for start, end in pairwise(find_chunk_boundaries(text, horizon))
    ]


def _remove_duplicate_chunks(
    horizon: int, min_run_bytes: int, text: bytes, originals: list[int] | None
) -> dict:
    bounds = find_chunk_boundaries(text, horizon)
    run_delimiters = [-1, *sorted(originals or ()), len(bounds) - 1]
    duplicate_runs = (
        (bounds[left + 1], bounds[right])
        for left, right in pairwise(run_delimiters)
        if right > left + 1
    )
    removed_spans = [
        (start, end) for start, end in duplicate_runs if end - start >= min_run_bytes
    ]
    deduped_text = b"".join(
        text[start:end]
        for (_, start), (end, _) in pairwise([(0, 0), *removed_spans, (len(text), 0)])
    )
    return {
        "text": deduped_text.decode(errors="replace"),
        "n_chunks": len(bounds) - 1,
        "removed_bytes": len(text) - len(deduped_text),
        "removed": removed_spans,
    }


def remove_repeated_passages(
    docs: DataFrame, horizon: int = HORIZON_WORDS, min_run_bytes: int = MIN_RUN_BYTES
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_chunks``, ``removed_bytes`` and the ``removed`` byte spans.

    The first occurrence of a chunk, ordered by document and then offset, is always kept. Later occurrences are removed
    only in runs of at least ``min_run_bytes``, which preserves common phrases. Null and empty texts are unchanged and
    have no chunks; long texts are never truncated. See ``documents`` for the handling of duplicate rows, null ids,
    column name conflicts and empty input. Each digest is aggregated to its first occurrence, so a passage that appears
    in every document does not become a hot key.
    """
    digests = map_rows(
        lambda: partial(_hash_chunks, horizon), "array<binary>", text_bytes()
    )
    chunks = docs.select(
        *key_columns(), F.posexplode_outer(digests).alias("chunk", "digest")
    )
    first_occurrences = (
        chunks.groupBy("digest")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "chunk")).alias("first"))
        .select("first.*")
    )
    originals_col = temp_column_name("originals")
    joined_df = join_on_document_key(
        docs,
        first_occurrences.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list("chunk").alias(originals_col)
        ),
    )
    deduplicate = partial(_remove_duplicate_chunks, horizon, min_run_bytes)
    deduped = map_rows(
        lambda: deduplicate, _DEDUP_RESULT_SCHEMA, text_bytes(), F.col(originals_col)
    )
    result = deduped.withField(
        "text", F.when(F.col("text").isNotNull(), deduped["text"])
    )
    return expand_struct(joined_df, result).drop(originals_col)

"""Group near-duplicate documents by SimHash (Charikar, STOC 2002), with a grid join on segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
count by one, so the Manhattan distance of two points is a lower bound on the Hamming distance of their fingerprints.

Points within distance d differ in at most d coordinates, so they share a cell in at least one of d + 1 grids over
disjoint coordinates. Oversized cells are split recursively on the remaining coordinates. Within a cell, candidate
pairs are filtered by Manhattan distance and then verified by Hamming distance. There are no false negatives.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.arrays import nested_literal
from linepulse.llm.batches import partition_by_cell, map_rows, iter_complete_cells
from linepulse.llm.classes import assign_document_components
from linepulse.llm.documents import join_on_document_key, key_columns, text_bytes
from linepulse.operators.joins import lookup_join
from linepulse.scratch import checkpoint

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL_POINTS = 1024
# Popcounts of longer segments cluster around the mean: 32 segments retain 45 of a fingerprint's 64 bits, 8 retain 19.
NUM_SEGMENTS = 32
# Stop splitting cells before the grid count exceeds this limit. Cells that are still oversized are compared blockwise.
MAX_GRIDS = 2048
# Words and their unpacked hash bits use far more memory than the text, so text is processed in slices of this size.
SLICE_BYTES = 256 * 1024

_LOW_BITS_MASK = 0x5555555555555555
_REST_OF_WORD = re.compile(rb"\S*")
_CELL_KEY = ("cell", "low_block", "high_block")


def _iter_shingles(
    text: bytes, words: int, slice_bytes: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """For each slice of the text, yield the shingles that end in it as sequences of words."""
    buffer, word_count, end = [], 0, 0
    while end < len(text):
        start = end
        end = _REST_OF_WORD.match(text, end + slice_bytes).end()
        new_words = text[start:end].lower().split()
        buffer, word_count = buffer[
            max(len(buffer) - words + 1, 0) :
        ] + new_words, word_count + len(new_words)
        yield zip(*(buffer[shift:] for shift in range(words)))
    if 0 < word_count < words:
        yield [buffer]


def fingerprint(
    text: bytes, words: int = SHINGLE_WORDS, slice_bytes: int = SLICE_BYTES
) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, words, slice_bytes):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "little", signed=True
    )


def segment_popcounts(bits: Column) -> Column:
    """Encode each two-bit segment's popcount in unary (00, 01 or 11), so Hamming distance equals Manhattan distance."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def iter_grid_levels(distance: int) -> Iterator[list[int]]:
    """For each level, yield the bit mask that each grid applies to a point. Grids with the same parent are adjacent."""
    fanout = distance + 1
    grids = [(0, np.uint64(3) << np.arange(0, 2 * NUM_SEGMENTS, 2, np.uint64))]
    while len(grids) * fanout <= MAX_GRIDS and all(
        len(unused) >= fanout for _, unused in grids
    ):
        masks = [
            (mask | int(unused[i::fanout].sum()), unused)
            for mask, unused in grids
            for i in range(fanout)
        ]
        grids = [
            (mask, unused[unused & np.uint64(mask) == 0]) for mask, unused in masks
        ]
        yield np.array([mask for mask, _ in grids], np.uint64).view(np.int64).tolist()


def _assign_grid_cells(points: DataFrame, distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` into cells of bounded size so that any two within ``distance`` share a cell."""
    pending = points.withColumn("grid", F.lit(0))
    completed = []
    for masks in iter_grid_levels(distance):
        first_child = F.col("grid") * (distance + 1)
        subgrids = pending.select(
            "fingerprint",
            F.explode(F.sequence(first_child, first_child + distance)).alias("grid"),
        )
        coordinates = segment_popcounts(F.col("fingerprint")).bitwiseAND(
            nested_literal(masks, "array<bigint>")[F.col("grid")]
        )
        assigned = subgrids.withColumn("cell", F.xxhash64("grid", coordinates))
        oversized = (
            assigned.groupBy("cell").count().filter(F.col("count") > MAX_CELL_POINTS)
        )
        oversized = checkpoint(
            oversized.withColumn("blocks", F.ceil(F.col("count") / MAX_CELL_POINTS))
        )
        if oversized.isEmpty():
            pending = assigned.withColumn("blocks", F.lit(1))
            break
        joined = checkpoint(lookup_join(assigned, oversized, "cell", "count"))
        completed.append(
            joined.filter(F.col("blocks").isNull()).withColumn("blocks", F.lit(1))
        )
        pending = joined.filter(F.col("blocks").isNotNull())
    cells = reduce(DataFrame.unionByName, completed, pending)
    block_pair = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")), F.col("other")
    return cells.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "cell",
        F.least(*block_pair).alias("low_block"),
        F.greatest(*block_pair).alias("high_block"),
        "fingerprint",
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the pairs in place in the union-find forest ``roots``, keeping all paths fully compressed."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _sweep_cells(rows: pa.Table, bounds: np.ndarray, distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the edges within cells. Each cell's points must be sorted by coordinate sum."""
    fingerprints, points = (
        rows[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
    )
    sort_key = (
        np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * 128
        + rows["ones"].to_numpy()
    )
    window_ends = np.searchsorted(sort_key, sort_key + distance, "right")
    left = np.arange(len(rows))
    roots = np.arange(len(rows))
    for step in count(1):
        if not len(left := left[left + step < window_ends[left]]):
            break
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + step]) <= distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + step])
            <= distance
        ]
        _union_pairs(roots, matches, matches + step)
    nodes = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.record_batch(
        {
            "node": fingerprints[nodes].view(np.int64),
            "root": fingerprints[roots[nodes]].view(np.int64),
        }
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``distance``."""
    if not 0 <= distance < NUM_SEGMENTS:
        raise ValueError(f"The distance must be from 0 to {NUM_SEGMENTS - 1} bits.")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _sweep_cells(rows, bounds, distance)
            for rows, bounds in iter_complete_cells(batches, _CELL_KEY)
        )

    cells = _assign_grid_cells(
        checkpoint(fingerprints.select("fingerprint").distinct()), distance
    )
    ordered = partition_by_cell(
        cells.withColumn("ones", F.bit_count("fingerprint")), _CELL_KEY, "ones"
    )
    embedded = ordered.withColumn("point", segment_popcounts(F.col("fingerprint")))
    return embedded.mapInArrow(find_edges, "node bigint, root bigint")


def find_similar_fingerprints(
    docs: DataFrame, distance: int = MAX_DISTANCE, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` (the id of the first document in the connected component) and ``kept``.

    Text is split on ASCII whitespace, A to Z are lowercased, and a text with fewer than ``words`` words is one shingle.
    Fingerprints are connected if their Hamming distance is at most ``distance``. A bit set in exactly half of the
    shingles stays 0. Only the first document of each component is kept.

    Null texts and texts without words get fingerprint 0, which is matched like any other. Texts are never truncated.
    See ``documents`` for the handling of duplicate rows, null ids, column name collisions and empty tables.
    """
    if words < 1:
        raise ValueError("A shingle must hold at least one word.")
    simhash = map_rows(
        lambda: partial(fingerprint, words=words), "bigint", text_bytes()
    )
    fingerprints = checkpoint(
        docs.select(*key_columns(), simhash.alias("fingerprint")).distinct()
    )
    doc_nodes = fingerprints.withColumn("node", F.col("fingerprint"))
    return join_on_document_key(
        docs,
        assign_document_components(
            doc_nodes, find_fingerprint_edges(fingerprints, distance)
        ),
    )

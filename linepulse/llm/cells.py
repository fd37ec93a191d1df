"""Compare members pairwise within bounded-size cells and emit only the edges that merge two components.

Members already known to be connected share a ``part``. Each member is compared only with members of higher parts whose
``bit`` matches its ``wants`` bitmask, so no pair is compared twice. Members already in the same component are skipped.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.batches import partition_by_cell, iter_complete_cells
from linepulse.scratch import compact_checkpoint

# Block size for all-pairs comparison. Larger host blocks are only probed by rows that request some of their members.
BLOCK_MEMBERS = 64
HOST_MEMBERS = 1024
BLOCK_BYTES = 8 * 1024 * 1024

CELL_KEY = ("group", "block", "party")


def required_block_count(members_per_block: int) -> Column:
    """Return an aggregate for the number of blocks needed, based on the row count and the sum of ``bytes``."""
    return F.greatest(
        F.ceil(F.count("*") / members_per_block), F.ceil(F.sum("bytes") / BLOCK_BYTES)
    )


def assign_block(num_blocks_col: str) -> Column:
    """Hash ``node`` to a block index, using the block count in ``num_blocks_col``."""
    return F.pmod(F.xxhash64(F.lit(num_blocks_col), "node"), F.col(num_blocks_col))


def explode_blocks(num_blocks_col: str) -> Column:
    """Generate one row per block index, using the block count in ``num_blocks_col``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(num_blocks_col) - 1))


def build_all_pairs_cells(members: DataFrame, **overrides: Column) -> DataFrame:
    """Build one all-pairs comparison cell per ``group``. ``overrides`` replace or extend the default columns."""
    defaults = {
        "block": F.lit(0),
        "party": F.lit(0),
        "part": F.col("node"),
        "bit": F.lit(-1),
        "wants": F.lit(-1),
    }
    return members.select(
        "group",
        "node",
        *(value.alias(name) for name, value in (defaults | overrides).items())
    )


def find_spanning_edges(
    parts: np.ndarray,
    bits: np.ndarray,
    probe_masks: np.ndarray,
    find_similar: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield the index pair of two similar members for each merge of two components within a cell."""
    components = parts.copy()
    for src in np.flatnonzero(probe_masks).tolist():
        candidates = np.flatnonzero(
            (parts > parts[src])
            & (components != components[src])
            & (bits & probe_masks[src] != 0)
        )
        for dst in find_similar(src, candidates).tolist() if len(candidates) else ():
            if components[dst] != components[src]:
                components[components == components[dst]] = components[src]
                yield src, dst


def find_cell_edges(df: DataFrame, matcher_factory: Callable) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all similar pairs compared within a ``CELL_KEY``.

    ``matcher_factory`` takes the ``payload`` values of one cell and returns a function that selects the candidates
    similar to a given member.
    """

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members, bounds in iter_complete_cells(batches, CELL_KEY):
            nodes, *filter_columns = (
                members[name].to_numpy() for name in ("node", "part", "bit", "wants")
            )
            payloads = members["payload"].to_numpy()
            endpoints = []
            for start, end in pairwise(bounds.tolist()):
                edges = find_spanning_edges(
                    *(column[start:end] for column in filter_columns),
                    matcher_factory(payloads[start:end])
                )
                endpoints += [start + index for edge in edges for index in edge]
            yield pa.record_batch(
                {"node": nodes[endpoints[1::2]], "root": nodes[endpoints[::2]]}
            )

    cells = partition_by_cell(
        df.select(*CELL_KEY, "node", "part", "bit", "wants", "payload"),
        CELL_KEY,
        "part",
    )
    return compact_checkpoint(
        cells.mapInArrow(find_partition_edges, "node bigint, root bigint")
    )

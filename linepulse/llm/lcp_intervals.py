"""Compute each suffix's longest previous factor by bottom-up traversal of LCP intervals (Abouelhoda et al., 2004).

An LCP interval contains the suffixes that share a prefix; its children are the subintervals and suffixes that diverge
after it. That prefix is the longest previous factor of each child's earliest suffix, except for the earliest overall.

The suffix array is traversed in blocks. An interval that touches a block boundary defers its two earliest children to
a much smaller array, which is solved recursively. Its remaining children then reuse the result of the second child.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.suffixes import POSITION_KEY
from linepulse.scratch import checkpoint, choose_num_partitions

_POSITION_SCHEMA = "struct<document: bigint, version: bigint, line: int>"
_TRAVERSAL_SCHEMA = f"place {_POSITION_SCHEMA}, index bigint, lcp int, length int, source {_POSITION_SCHEMA}"


def traverse_lcp_intervals(
    corpus_ranks: list[int], lcp: list[int], whole: bool
) -> Iterator[tuple[int, int | None, int | None]]:
    """Traverse the LCP intervals of one block, identifying each suffix by its rank in corpus order.

    Yields ``(suffix, length, source)`` for a resolved suffix, ``(suffix, None, proxy)`` for one that reuses another
    suffix's result, and ``(suffix, None, None)`` for one deferred to the next recursion level. Unless ``whole`` marks
    the block as the entire array, children that reach a block boundary are represented by None.
    """
    stack = []
    for row, (earliest, depth) in enumerate(zip(corpus_ranks, [*lcp[1:], 0])):
        if not whole and row in (0, len(corpus_ranks) - 1):
            yield earliest, None, None
            earliest = None
        while stack and stack[-1][0] > depth:
            length, children = stack.pop()
            interior = sorted(
                child for child in (*children, earliest) if child is not None
            )
            if len(interior) > len(children):
                earliest = interior[0]
                yield from ((child, length, earliest) for child in interior[1:])
            else:
                earliest = None
                yield from (
                    (child, None, interior[1] if i > 1 else None)
                    for i, child in enumerate(interior)
                )
        if stack and stack[-1][0] == depth:
            stack[-1][1].append(earliest)
        elif depth:
            stack.append((depth, [earliest]))


def _traverse_block(
    whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := list(filter(len, batches))):
        return
    block = pa.Table.from_batches(non_empty_batches).sort_by("index")
    rows_by_rank = np.lexsort(
        [field.to_numpy() for field in reversed(block["place"].flatten())]
    )
    lcp = block["lcp"].to_numpy().copy()
    if not (
        results := list(
            traverse_lcp_intervals(rows_by_rank.argsort().tolist(), lcp.tolist(), whole)
        )
    ):
        return
    suffixes, lengths, sources = (
        pa.array(column, pa.int32()) for column in zip(*results)
    )
    suffix_rows = rows_by_rank[suffixes.to_numpy()]
    is_deferred = sources.is_null().to_numpy(False)
    if len(deferred_rows := np.sort(suffix_rows[is_deferred])):
        lcp[deferred_rows] = np.minimum.reduceat(
            lcp, np.append(0, deferred_rows[:-1] + 1)
        )
    sources = block["place"].take(pa.array(rows_by_rank).take(sources))
    columns = {
        "lcp": pa.array(lcp[suffix_rows], mask=~is_deferred),
        "length": lengths,
        "source": sources,
    }
    yield from pa.table(
        {name: block[name].take(suffix_rows) for name in ("place", "index")} | columns
    ).to_batches()


def _resolve_previous_factors(entries_df: DataFrame, max_blocks: int) -> DataFrame:
    num_blocks = min(
        choose_num_partitions(entries_df.sparkSession, entries_df.count()), max_blocks
    )
    partitioned_df = (
        entries_df.coalesce(1)
        if num_blocks == 1
        else entries_df.repartitionByRange(num_blocks, "index")
    )
    results_df = checkpoint(
        partitioned_df.mapInArrow(
            partial(_traverse_block, num_blocks == 1), _TRAVERSAL_SCHEMA
        )
    )
    resolved_df = results_df.filter(F.col("length").isNotNull()).select(
        "place", "length", "source"
    )
    if num_blocks == 1:
        return resolved_df
    next_level_df = checkpoint(
        _resolve_previous_factors(
            results_df.filter(F.col("lcp").isNotNull()).select(entries_df.columns),
            num_blocks // 2,
        )
    )
    unresolved_df = results_df.filter(F.col("length").isNull()).select(
        "place", F.coalesce("source", "place").alias("proxy")
    )
    return resolved_df.unionByName(
        unresolved_df.join(
            next_level_df.withColumnRenamed("place", "proxy"), "proxy"
        ).drop("proxy")
    )


def find_longest_previous_factors(suffix_array_df: DataFrame) -> DataFrame:
    """Return the ``length`` of each suffix's longest prefix that also starts earlier in the corpus, if there is one.

    The input comes from ``build_suffix_array``. ``source`` is the position of the prefix's first occurrence.
    """
    entries_df = checkpoint(
        suffix_array_df.select(
            F.struct(*POSITION_KEY).cast(_POSITION_SCHEMA).alias("place"),
            "index",
            "lcp",
        )
    )
    return _resolve_previous_factors(entries_df, 2**31).select(
        "place.*", "length", "source"
    )

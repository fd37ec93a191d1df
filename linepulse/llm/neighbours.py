"""Nearest neighbours by inner product, from an inverted file of randomly rotated one-bit codes.

The index stays put and queries travel: each goes to the few cells whose centres score best against it. A task loads a
block of a cell once and streams the queries past it in batches. Cells are visited in growing waves, and a query's k-th
score so far is its bar in the next, so that few vectors are reranked and fewer returned.
See ``codes`` and ``coarse_cells``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.batches import find_cell_starts, partition_by_cell, map_rows
from linepulse.llm.coarse_cells import CoarseQuantizer, fit_coarse_quantizer
from linepulse.llm.codes import CODE_SCHEMA, VectorBlock, Quantizer, random_rotation
from linepulse.scratch import checkpoint

CELL_ROWS = 1024
SAMPLES_PER_CELL = 32
MAX_SAMPLE_COMPONENTS = 2**23
# A larger cell is cut into blocks of about so many rows, and its queries visit each.
INDEX_BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 128
PROBE_GROWTH_FACTOR = 8
# The bound in standard errors. A neighbour in a probed cell is lost only if its estimate is too low by more than this.
CONFIDENCE = 2.5

_CELL_KEY = ["length", "cell"]
_BLOCK_KEY = (*_CELL_KEY, "block")
_SEARCH_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class VectorIndex:
    """Every usable vector with its ``length``, ``cell`` and ``code``; the cells of each length; the rotation's seed."""

    rows: DataFrame
    spaces: dict[int, CoarseQuantizer]
    seed: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """The ``vec_id``, ``embedding`` and its ``length`` of the rows that take part, each id once."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    usable = vectors.filter(
        F.col("vec_id").isNotNull() & finite & F.exists(embedding, lambda x: x != 0)
    )
    once = usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return once.withColumn("length", F.size("embedding"))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    return (
        pa.table(rows)["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, length)
    )


def _fit_coarse_quantizers(
    usable: DataFrame, recall: float, max_numbers: int
) -> dict[int, CoarseQuantizer]:
    sizes = dict(usable.groupBy("length").count().collect())
    share = min(
        1, max_numbers / max(1, sum(length * size for length, size in sizes.items()))
    )
    drawn = usable.withColumn("draw", F.pmod(F.xxhash64("vec_id"), F.lit(2**52)))
    sample = drawn.filter(F.col("draw") < share * 2**52).toArrow().sort_by("draw")
    spaces = {}
    for length, size in sizes.items():
        vectors = _to_embedding_matrix(
            sample.filter(sample["length"].to_numpy() == length), length
        )
        spaces[length] = fit_coarse_quantizer(
            vectors,
            max(1, min(size // CELL_ROWS, len(vectors) // SAMPLES_PER_CELL)),
            recall,
        )
    return spaces


def _make_quantizer_lookup(spaces: dict[int, CoarseQuantizer], seed: int):
    """Inside a task, the function from a length and a cell to their quantizer."""
    rotation = lru_cache(4)(partial(random_rotation, seed=seed))
    return lambda length, cell: Quantizer(
        spaces[length].centres[cell], rotation(length)
    )


def _make_encoder(spaces: dict[int, CoarseQuantizer], seed: int):
    quantizer = _make_quantizer_lookup(spaces, seed)

    def encode(embedding: list[float]) -> tuple:
        vector = np.array(embedding, float)
        cell = spaces[len(vector)].cell_of(vector)
        return cell, quantizer(len(vector), cell).encode(vector)

    return encode


def build_index(
    vectors: DataFrame,
    recall: float = 0.995,
    max_sample_numbers: int = MAX_SAMPLE_COMPONENTS,
    seed: int = 0,
) -> VectorIndex:
    """Encode every row's ``embedding``. Vectors of each length form a space of their own.

    The cells are fitted on a sample of about ``max_sample_numbers`` vector components, drawn by a hash of the ids, and
    queries will probe as many cells as hold the share ``recall`` of the true neighbours within it. The sample also
    limits the number of cells, so let it grow with the table.

    Rows take no part if their id or vector is null, or the vector is zero or holds a null or a non-finite number. Of
    rows that share an id the greatest vector counts. Other columns are ignored.
    """
    usable = checkpoint(filter_valid_vectors(vectors))
    spaces = _fit_coarse_quantizers(usable, recall, max_sample_numbers)
    placed = map_rows(
        partial(_make_encoder, spaces, seed),
        f"struct<cell: int, code: {CODE_SCHEMA}>",
        F.col("embedding"),
    )
    rows = usable.withColumn("placed", placed).select(*usable.columns, "placed.*")
    return VectorIndex(checkpoint(rows), spaces, seed)


def _search_partition(
    spaces: dict[int, CoarseQuantizer],
    seed: int,
    k: int,
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search a partition in which each block's rows come before the queries that visit it."""
    quantizer = _make_quantizer_lookup(spaces, seed)
    stored = []
    block = None
    for batch in filter(len, batches):
        for start, end in pairwise(
            [*find_cell_starts(batch, [*_BLOCK_KEY, "asks"]), len(batch)]
        ):
            length, cell, asks = (
                batch[name][start].as_py() for name in (*_CELL_KEY, "asks")
            )
            if not asks:
                stored.append(batch.slice(start, end - start))
                continue
            if stored:
                rows, stored = pa.Table.from_batches(stored), []
                bits, *scalars = rows["code"].combine_chunks().flatten()
                bits = np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(
                    len(rows), -1
                )
                codes = (bits, *(column.to_numpy() for column in scalars))
                block = VectorBlock(
                    quantizer(length, cell),
                    rows["vec_id"].to_numpy(),
                    _to_embedding_matrix(rows, length),
                    codes,
                )
            for first in range(start, end, QUERY_BLOCK_ROWS):
                asked = batch.slice(first, min(QUERY_BLOCK_ROWS, end - first))
                ids = asked["vec_id"].to_numpy()
                bars = asked["bar"].to_numpy()
                found = block.search(
                    ids, _to_embedding_matrix(asked, length), bars, k, confidence
                )
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*found)],
                    _SEARCH_RESULT_SCHEMA,
                )


def _top_n_per_group(
    rows: DataFrame, group: Column, order: list[Column], n: int
) -> DataFrame:
    """Each group's first ``n`` rows and their ``rank``. Every task drops its other rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, confidence: float = CONFIDENCE
) -> DataFrame:
    """Each query's ``k`` nearest found as ``query_id``, ``rank`` from 1, ``vec_id`` and the exact inner product.

    Queries have a ``vec_id`` and an ``embedding`` and take part on the terms of ``build_index``. A query's candidates
    are the rows of its own length except the one with its own id, and if they are fewer than ``k`` it gets them all.
    Ties go to the smaller id. An empty index or no queries give no rows.
    """
    # Of equal vectors only the first k, or one more if the query is among them, can win their tie.
    rivals = checkpoint(
        _top_n_per_group(index.rows, F.col("embedding"), [F.col("vec_id")], k + 1).drop(
            "rank"
        )
    )
    counts = checkpoint(rivals.groupBy(*_CELL_KEY).count())
    spaces = index.spaces
    sizes = {
        length: np.zeros(len(space.centres), int)
        for length, space in index.spaces.items()
    }
    for length, cell, size in counts.collect():
        sizes[length][cell] = size
    # One row for each cell, of which the sample allows few.
    blocks = F.broadcast(
        counts.select(
            *_CELL_KEY, F.ceil(F.col("count") / INDEX_BLOCK_ROWS).alias("blocks")
        )
    )

    def visit(asking: DataFrame, cells: Column) -> DataFrame:
        visits = (
            asking.withColumn("cell", F.explode(cells))
            .drop("probed")
            .join(blocks, _CELL_KEY)
        )
        stored = rivals.join(
            F.broadcast(visits.select(*_CELL_KEY, "blocks").distinct()), _CELL_KEY
        )
        stored = stored.withColumns(
            {"block": F.pmod(F.xxhash64("vec_id"), "blocks"), "asks": F.lit(0)}
        )
        visits = visits.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        both = stored.unionByName(
            visits.withColumn("asks", F.lit(1)), allowMissingColumns=True
        )
        search = partial(_search_partition, spaces, index.seed, k, confidence)
        return partition_by_cell(both, _BLOCK_KEY, "asks").mapInArrow(
            search, "query_id bigint, vec_id bigint, score double"
        )

    def best(found: DataFrame) -> DataFrame:
        return _top_n_per_group(
            found, F.col("query_id"), [F.desc("score"), F.col("vec_id")], k
        )

    def route(query: list[float]) -> np.ndarray:
        return spaces[len(query)].probed(np.array(query, float), sizes[len(query)], k)

    asked = filter_valid_vectors(queries).filter(F.col("length").isin(list(spaces)))
    asked = checkpoint(
        asked.withColumn(
            "probed", map_rows(lambda: route, "array<int>", F.col("embedding"))
        )
    )
    found, done = (
        best(visit(asked.withColumn("bar", F.lit(-math.inf)), F.slice("probed", 1, 1))),
        1,
    )
    most = asked.agg(F.max(F.size("probed"))).collect()[0][0] or 0
    while done < most:
        found = checkpoint(found)
        bars = found.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), F.col("score").alias("bar")
        )
        barred = asked.join(bars, "vec_id", "left").withColumn(
            "bar", F.coalesce("bar", F.lit(-math.inf))
        )
        farther = visit(
            checkpoint(barred),
            F.slice("probed", done + 1, done * (PROBE_GROWTH_FACTOR - 1)),
        )
        found, done = (
            best(found.drop("rank").unionByName(farther)),
            done * PROBE_GROWTH_FACTOR,
        )
    return found.select("query_id", "rank", "vec_id", "score")

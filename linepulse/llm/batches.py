"""Arrow UDF helpers that apply row-wise Python functions in slices to keep task memory low."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_ROWS = 256
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size on the session, unless one is already configured.

    The JVM and Python hold several off-heap copies of each batch, and text columns fill Spark's default batch size.
    A row larger than the limit is still sent whole. Call this from jobs; operators must not modify the session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_rows(
    func_factory: Callable[[], Callable], return_type: str, *columns: Column
) -> Column:
    """Apply a function to the values of ``columns`` in each row. ``func_factory`` creates it once per task."""
    dtype = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(dtype)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                values = [
                    column.to_pylist()
                    for column in batch.slice(start, SLICE_ROWS).flatten()
                ]
                yield pa.array(list(map(func, *values)), arrow_type)
            # Workers are reused and would otherwise retain the memory allocated for their largest batch.
            pa.default_memory_pool().release_unused()

    arguments = F.struct(
        *(column.alias(f"argument{i}") for i, column in enumerate(columns))
    )
    return F.arrow_udf(apply, dtype)(arguments)


def partition_by_cell(
    df: DataFrame, cell_key: Sequence[str], *sort_columns: str
) -> DataFrame:
    """Repartition and sort by ``cell_key`` so that the rows of each cell are contiguous.

    Cells are more expensive to process than their size suggests, so Spark must not coalesce the partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *cell_key).sortWithinPartitions(
        *cell_key, *sort_columns
    )


def find_cell_starts(
    table: pa.Table | pa.RecordBatch, cell_key: Sequence[str]
) -> np.ndarray:
    """Return the indices of the first row and of each row whose integer keys differ from the previous row's."""
    keys = np.stack([table[name].to_numpy() for name in cell_key])
    return np.flatnonzero(
        np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    )


def iter_complete_cells(
    batches: Iterator[pa.RecordBatch], cell_key: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch a partition from ``partition_by_cell`` without splitting cells. Yield tables and their cell offsets."""
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        starts = find_cell_starts(table, cell_key)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        pending_batches = table.slice(starts[-1]).to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])

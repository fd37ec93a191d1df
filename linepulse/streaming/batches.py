"""File stream readers and helpers for writing each micro-batch to tables exactly once."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from linepulse.functions.times import date_of, month_start
from linepulse.functions.values import ColumnOrName
from linepulse.operators.joins import anti_join_new_rows, prefilter_by_batch
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import (
    overwrite_partitions,
    partition_values,
    set_table_properties,
    recover_table,
    table_append_atomically,
    table_append_by_name,
    get_table_property,
)
from linepulse.sources.restartable import (
    read_with_uncommitted,
    recover_and_read,
    update_partitions,
)

# A streaming DataFrame, or the path of a directory to monitor for new Parquet files.
StreamSource = DataFrame | str

# Partition column for tables partitioned by time.
PERIOD_COLUMN = "period"
# Partition column for tables partitioned by ID range.
ID_BLOCK_COLUMN = "id_block"
# Partition column for tables partitioned by micro-batch.
BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    ``checkpoint`` is a durable directory that must not be shared with other streams. Without a trigger ``interval``,
    the query processes all available data and stops. ``max_files`` limits the files per micro-batch. ``period`` and
    ``ids_per_block`` set the partition granularity and must not change once the tables contain data.
    """

    checkpoint: str
    interval: str | None = None
    max_files: int | None = 1000
    period: Literal["day", "month"] = "day"
    ids_per_block: int = 10_000_000

    def period_of(self, timestamp: ColumnOrName) -> Column:
        """Return the partition value for a timestamp: the first day of its period."""
        return {"day": date_of, "month": month_start}[self.period](timestamp)


def create_file_stream_reader(
    spark: SparkSession, settings: StreamSettings
) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of ignoring files a week older than the newest one."""
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", settings.max_files)
        if settings.max_files
        else reader
    )


def read_stream(
    spark: SparkSession, source: StreamSource, schema: str, settings: StreamSettings
) -> DataFrame:
    """Read a path as a Parquet stream with the given schema, or return a streaming DataFrame unchanged."""
    return (
        create_file_stream_reader(spark, settings).schema(schema).parquet(source)
        if isinstance(source, str)
        else source
    )


def create_stream_writer(
    stream_df: DataFrame, settings: StreamSettings
) -> DataStreamWriter:
    """Create a stream writer with the configured checkpoint location and trigger."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", settings.checkpoint
    ).trigger(**trigger)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. Spark replays it after a restart, so progress is tracked per table.

    ``stream`` is derived from the checkpoint path. ``query_id`` is stored in the checkpoint and is lost with it.
    """

    rows: DataFrame
    number: int
    stream: str
    query_id: str

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def append(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        predicate: Column | None = None,
    ) -> None:
        """Idempotently append rows, which must be unique on ``keys``.

        Only a retry deduplicates against the table, and it reads only the partitions matching ``predicate``.
        """
        stage = self._stage_in(table)
        if stage == "done":
            return
        if stage == "begun":
            existing_df = read_with_uncommitted(self.spark, table).filter(
                F.lit(True) if predicate is None else predicate
            )
            df = anti_join_new_rows(
                df, prefilter_by_batch(existing_df, df, keys[0]), keys
            )
        set_table_properties(self.spark, table, self._note("begun"))
        table_append_by_name(df, table)
        set_table_properties(self.spark, table, self._note("done"))

    def append_all(self, df: DataFrame, table: str) -> None:
        """Atomically append unkeyed rows, unless this batch is already committed to the table."""
        if self._stage_in(table) != "done":
            table_append_atomically(df, table, self._note("done"))

    def store(self, df: DataFrame, table: str) -> None:
        """Write unkeyed rows to this batch's own ``BATCH_COLUMN`` partition, which a retry overwrites."""
        recover_table(self.spark, table)
        overwrite_partitions(
            df.withColumn(BATCH_COLUMN, F.lit(f"{self.stream}-{self.number}")),
            table,
            BATCH_COLUMN,
        )

    def update(
        self,
        table: str,
        periods: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given period partitions with ``transform``, unless this batch is already committed."""
        recover_and_read(self.spark, table)
        if self._stage_in(table) != "done":
            update_partitions(
                self.spark, table, PERIOD_COLUMN, periods, transform, self._note("done")
            )

    def add_counts(
        self, counts_df: DataFrame, table: str, measures: Sequence[str]
    ) -> list[str]:
        """Add ``measures`` to the stored totals, keyed by all other columns, and return the affected periods."""
        counts_df = checkpoint(counts_df)
        periods = partition_values(counts_df, PERIOD_COLUMN)
        keys = [name for name in counts_df.columns if name not in measures]
        totals = [F.sum(name).alias(name) for name in measures]
        self.update(
            table,
            periods,
            lambda existing_df: existing_df.unionByName(counts_df)
            .groupBy(*keys)
            .agg(*totals),
        )
        return periods

    def _note(self, stage: str) -> dict[str, str]:
        return {
            f"linepulse.stream.{self.stream}": f"{self.query_id} {self.number} {stage}"
        }

    def _stage_in(self, table: str) -> str | None:
        progress = get_table_property(
            self.spark, table, f"linepulse.stream.{self.stream}"
        )
        if progress is None:
            return None
        query_id, batch_id, stage = progress.split()
        if query_id != self.query_id or int(batch_id) > self.number:
            raise RuntimeError(
                f"{table} already holds batch {batch_id} of this stream; was its checkpoint lost?"
            )
        return stage if int(batch_id) == self.number else None


def start_foreach_batch_query(
    stream_df: DataFrame,
    settings: StreamSettings,
    tables: Sequence[str],
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` per micro-batch, then refreshes ``tables`` in the caller's session."""
    stream_id = hashlib.sha256(settings.checkpoint.rstrip("/").encode()).hexdigest()[
        :12
    ]

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(MicroBatch(batch_df, batch_id, stream_id, str(query_id)))
        for table in tables:
            stream_df.sparkSession.catalog.refreshTable(table)

    return (
        create_stream_writer(stream_df, settings)
        .outputMode(output_mode)
        .foreachBatch(handle_batch)
        .start()
    )

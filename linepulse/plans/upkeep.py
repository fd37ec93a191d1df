"""Maintenance for tables that batch loads and streaming jobs append to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.sources.catalog import catalog_scan, partition_columns, partition_values
from linepulse.sources.restartable import (
    recover_and_read,
    replace_rows,
    update_partitions,
)

SMALL_FILE_BYTES = 16 * 1024 * 1024


def compact_table(
    spark: SparkSession, target: str, min_small_files: int = 8
) -> DataFrame:
    """Compact the small files left by repeated appends and return the table. Row contents are unchanged.

    Only partitions with at least ``min_small_files`` small files trigger a rewrite, and an interrupted run loses no
    data. Do not run this concurrently with other writers or on the output of Spark's streaming file sink.
    """
    target_df = recover_and_read(spark, target)
    partition_cols = partition_columns(spark, target)
    file_metadata = F.col("_metadata")
    fragmented_df = (
        target_df.filter(file_metadata.file_size < SMALL_FILE_BYTES)
        .groupBy(*partition_cols)
        .agg(F.count_distinct(file_metadata.file_path).alias("_files"))
        .filter(F.col("_files") >= min_small_files)
    )
    if len(partition_cols) == 1:
        update_partitions(
            spark,
            target,
            partition_cols[0],
            partition_values(fragmented_df, partition_cols[0]),
            lambda df: df,
        )
    elif not fragmented_df.isEmpty():
        replace_rows(target_df.hint("rebalance"), target)
    return catalog_scan(spark, target)

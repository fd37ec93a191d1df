"""Star-schema reporting mart: a fact table of curated records, and dimensions with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.text import delay_minutes, is_present
from linepulse.functions.times import parse_day_first
from linepulse.operators.joins import lookup_join
from linepulse.operators.marks import filter_up_to_mark, filter_to_batch_key_range
from linepulse.operators.ordering import with_row_number
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import (
    catalog_scan,
    create_if_missing,
    table_append_by_name,
)
from linepulse.sources.inputs import Source, create_literal_df, read_source
from linepulse.sources.restartable import guarded_append, guarded_insert

DIMENSIONS = ("line", "status", "reason", "route")
DIMENSION_SCHEMA = "key bigint, value string"


def _extend_dimension(spark: SparkSession, table: str, values_df: DataFrame) -> None:
    """Append new values to the dimension, assigning surrogate keys after its maximum key in order of first occurrence."""
    create_if_missing(spark, table, DIMENSION_SCHEMA)
    with guarded_append(spark, table, "key") as append_state:
        committed_df = filter_up_to_mark(spark.table(table), "key", append_state.mark)
        new_values_df = with_row_number(
            values_df.join(committed_df, "value", "left_anti"),
            ["first_record"],
            "key",
            append_state.mark or 0,
        )
        inserts_df = new_values_df.select("key", "value")
        if append_state.mark is None:
            inserts_df = inserts_df.union(
                create_literal_df(spark, [(0, None)], DIMENSION_SCHEMA)
            )
        if append_state.leftovers is not None:
            inserts_df = inserts_df.join(append_state.leftovers, "key", "left_anti")
        table_append_by_name(inserts_df, table)


def build_status_mart(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Append curated records to a fact table with foreign keys to its dimensions (``TARGET_line`` etc.), and return it.

    Null, empty and ``N/A`` values map to key 0. Dimensions are loaded first to preserve referential integrity.
    Records already in the table are skipped, so the load is idempotent. An interrupted run must be rerun.
    """
    records_df = read_source(spark, source)
    measures = parse_day_first("timedetails").alias("observed_at"), delay_minutes(
        "delay_time"
    ).alias("delay_minutes")
    facts_df = records_df.select("record_id", *measures, *DIMENSIONS)
    for dimension in DIMENSIONS:
        dimension_table = f"{target}_{dimension}"
        usage_aggs = (
            F.min("record_id").alias("first_record"),
            F.count("*").alias("uses"),
        )
        values_df = checkpoint(
            records_df.filter(is_present(dimension))
            .groupBy(F.col(dimension).alias("value"))
            .agg(*usage_aggs)
        )
        _extend_dimension(spark, dimension_table, values_df)
        key_lookup_df = checkpoint(
            values_df.join(catalog_scan(spark, dimension_table), "value").select(
                "value", "key", "uses"
            )
        )
        facts_df = lookup_join(
            facts_df,
            key_lookup_df.toDF(dimension, f"{dimension}_key", "uses"),
            dimension,
            "uses",
        )
    foreign_keys = (
        F.coalesce(f"{dimension}_key", F.lit(0)).alias(f"{dimension}_key")
        for dimension in DIMENSIONS
    )
    facts_df = facts_df.select(
        "record_id", "observed_at", *foreign_keys, "delay_minutes"
    )
    create_if_missing(spark, target, facts_df.schema)
    with guarded_insert(spark, target) as existing_df:
        loaded_df = filter_to_batch_key_range(existing_df, records_df, "record_id")
        table_append_by_name(facts_df.join(loaded_df, "record_id", "left_anti"), target)
    return catalog_scan(spark, target)

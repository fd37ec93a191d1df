"""Load and maintain the curated table, which stores each landed record once per arrival with a gap-free id."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.cleaning import to_curated_records
from linepulse.functions.times import ingestion_timestamp, parse_day_first, to_seconds
from linepulse.operators.copies import (
    COPIES,
    expand_copies,
    anti_join_with_counts,
    decrement_counts,
)
from linepulse.operators.joins import prefilter_by_batch
from linepulse.operators.marks import filter_above_mark, filter_up_to_mark
from linepulse.operators.ordering import (
    assign_record_ids,
    preview_rows,
    sort_newest_first,
    with_row_number,
)
from linepulse.plans.retention import union_archived_records
from linepulse.schemas import CURATED_SCHEMA, RECORD_COLUMNS, LOW_CARDINALITY_COLUMNS
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import (
    catalog_scan,
    create_if_missing,
    select_table_columns,
    table_insert_by_position,
)
from linepulse.sources.csv_files import csv_export, read_csv_export
from linepulse.sources.inputs import Source, read_source
from linepulse.sources.restartable import guarded_append, recover_and_read, replace_rows


def curate_records(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: datetime | None = None,
    keep_repeats: bool = True,
) -> DataFrame:
    """Append new landed records to the curated table, newest first, and return the appended rows.

    Quotes are stripped from reason, delay and route, and rows without a route are dropped. A record is skipped if it
    matches a current or archived record on all six record columns, so replays are idempotent. Duplicates within a batch
    are kept unless ``keep_repeats`` is False. Ids continue from the target's maximum, and the ingestion timestamp is
    ``as_of``, or the current time. The target is created if missing, and an interrupted run is completed by the next.
    """
    create_if_missing(spark, target, CURATED_SCHEMA)
    return append_new_records(
        spark, read_source(spark, source), target, as_of, keep_repeats
    )


def append_new_records(
    spark: SparkSession,
    landed: DataFrame,
    target: str,
    as_of: datetime | None = None,
    keep_repeats: bool = True,
    known: DataFrame | None = None,
    reached: int | None = None,
) -> DataFrame:
    """Append to an existing table as ``curate_records`` does, with optional hints to avoid a full table scan.

    ``known`` must contain every curated record that could match a landed one. ``reached`` is an id known to be in use.
    """
    records = to_curated_records(landed)
    with guarded_append(spark, target, "record_id", reached) as append:
        if known is None:
            known = union_archived_records(
                filter_up_to_mark(spark.table(target), "record_id", append.mark),
                target,
                records,
            )
        pending_counts = anti_join_with_counts(
            records,
            prefilter_by_batch(known, records, "timedetails"),
            LOW_CARDINALITY_COLUMNS,
        )
        if not keep_repeats:
            pending_counts = pending_counts.withColumn(COPIES, F.lit(1).cast("bigint"))
        if append.leftovers is not None:
            pending_counts = decrement_counts(
                pending_counts, append.leftovers, LOW_CARDINALITY_COLUMNS
            )
        sort_key = -F.coalesce(to_seconds(parse_day_first("timedetails")), F.lit(-1))
        pending_records, num_rows = expand_copies(
            pending_counts.withColumn("_age", sort_key)
        )
        if num_rows:
            with_ids = _assign_ids_newest_first(
                pending_records, num_rows, append.mark or 0, append.leftovers
            )
            timestamped = with_ids.withColumn(
                "ingestion_timestamp", ingestion_timestamp(as_of)
            )
            table_insert_by_position(select_table_columns(timestamped, target), target)
    return filter_above_mark(catalog_scan(spark, target), "record_id", append.mark)


def _assign_ids_newest_first(
    records: DataFrame, num_rows: int, last_id: int, written: DataFrame | None
) -> DataFrame:
    """Assign ids above ``last_id`` by ascending ``_age``, skipping those already ``written`` by an interrupted run."""
    if written is None:
        return assign_record_ids(records, ["_age"], last_id, rows=num_rows)
    candidate_ids = records.sparkSession.range(
        last_id + 1, last_id + 1 + num_rows + written.count()
    ).toDF("record_id")
    unused_ids = with_row_number(
        candidate_ids.join(written, "record_id", "left_anti"),
        ["record_id"],
        "_position",
    )
    numbered = assign_record_ids(
        records, ["_age"], id_column="_position", rows=num_rows
    )
    return numbered.join(unused_ids, "_position").orderBy("record_id")


def deduplicate_history(spark: SparkSession, target: str) -> DataFrame:
    """Deduplicate the curated table on the six record columns, keeping the row with the smallest id.

    The deduplicated rows are staged before the table is modified, so an interrupted run loses no data. Returns those
    rows, each with its original occurrence count in ``copies``.
    """
    history = recover_and_read(spark, target)
    other_columns = [
        name for name in history.columns if name not in (*RECORD_COLUMNS, "record_id")
    ]
    deduplicated = checkpoint(
        history.groupBy(*RECORD_COLUMNS)
        .agg(
            F.min("record_id").alias("record_id"),
            *(F.min_by(name, "record_id").alias(name) for name in other_columns),
            F.count("*").alias(COPIES),
        )
        .select(*history.columns, COPIES)
    )
    if not deduplicated.filter(F.col(COPIES) > 1).isEmpty():
        replace_rows(deduplicated, target)
    return deduplicated


def number_records_by_time(landed: DataFrame, last_id: int = 0) -> DataFrame:
    """Assign gap-free ids after ``last_id`` to the landed rows in time order. Unparseable timestamps sort first."""
    order_by = [parse_day_first("timedetails"), *RECORD_COLUMNS]
    return assign_record_ids(landed, order_by, last_id)


def preview_newest_records(curated: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` newest curated records, ordered by parsed timestamp rather than the raw string.

    Unparseable timestamps sort last, and ties are broken by descending id.
    """
    with_time = curated.withColumn("_time", parse_day_first("timedetails"))
    return preview_rows(
        with_time, n, [F.desc_nulls_last("_time"), F.desc("record_id")]
    ).drop("_time")


def export_newest_first(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Overwrite ``folder`` with a CSV export of the curated table, ordered like ``preview_newest_records``.

    Returns the exported rows, read back from the files.
    """
    curated = read_source(spark, source)
    csv_export(
        sort_newest_first(
            curated, parse_day_first("timedetails"), [F.desc("record_id")]
        ),
        folder,
    )
    return read_csv_export(spark, folder, curated.schema)

"""Incrementally maintained windowed counts, alerts and sessions. Late-arriving records update earlier results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.cleaning import observations, add_valid_timestamp
from linepulse.functions.text import is_present
from linepulse.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    from_seconds,
    parse_day_first,
    to_seconds,
)
from linepulse.operators.intervals import merge_intervals
from linepulse.schemas import LANDED_SCHEMA, SERIOUS_STATUSES
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import (
    catalog_scan,
    create_if_missing,
    partition_filter,
    partition_values,
)
from linepulse.sources.restartable import recover_and_read
from linepulse.streaming.batches import (
    BATCH_COLUMN,
    PERIOD_COLUMN,
    MicroBatch,
    StreamSettings,
    StreamSource,
    start_foreach_batch_query,
    read_stream,
)

WATERMARK_DELAY = "INTERVAL 2 HOURS"
ALERT_WINDOW, ALERT_SLIDE = HOUR, 15 * MINUTE
ALERT_MIN_SERIOUS = 3
SESSION_GAP = 30 * MINUTE

HOURLY_SCHEMA = f"line string, status string, hour_start timestamp_ntz, records bigint, {PERIOD_COLUMN} date"
WINDOW_SCHEMA = f"line string, window_start timestamp_ntz, records bigint, serious bigint, {PERIOD_COLUMN} date"
SESSION_SCHEMA = f"line string, first_seen timestamp_ntz, last_seen timestamp_ntz, records bigint, max_delay int, {PERIOD_COLUMN} date"


def stream_hourly_status_counts(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    late: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Count valid records by line, status and event-time hour.

    A record that lands more than two hours after its event time is written unchanged to the ``late`` table instead.
    Lateness depends only on the record itself, so arrival order does not affect the counts.
    """
    create_if_missing(spark, target, HOURLY_SCHEMA, partition_by=PERIOD_COLUMN)
    create_if_missing(
        spark,
        late,
        f"{LANDED_SCHEMA}, {BATCH_COLUMN} string",
        partition_by=BATCH_COLUMN,
    )
    is_late = F.col("landed_at") > F.col("observed_at") + F.expr(WATERMARK_DELAY)

    def process_batch(batch: MicroBatch) -> None:
        counts_df = (
            batch.rows.filter(~is_late)
            .groupBy(
                "line",
                "status",
                floor_timestamp("observed_at", HOUR).alias("hour_start"),
            )
            .agg(F.count("*").alias("records"))
        )
        batch.add_counts(
            counts_df.withColumn(PERIOD_COLUMN, settings.period_of("hour_start")),
            target,
            ["records"],
        )
        batch.store(batch.rows.filter(is_late), late)

    records_df = read_stream(spark, source, LANDED_SCHEMA, settings).filter(
        is_present("line") & is_present("status")
    )
    valid_df = add_valid_timestamp(
        records_df, "observed_at", parse_day_first("timedetails")
    )
    return start_foreach_batch_query(valid_df, settings, [target, late], process_batch)


def stream_disruption_alerts(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    state: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain alerts for one-hour windows in which at least three, and over half, of a line's records are serious.

    Windows slide every 15 minutes. The ``state`` table stores the counts for all windows, so a late record can
    raise or retract an alert.
    """
    for table in (target, state):
        create_if_missing(spark, table, WINDOW_SCHEMA, partition_by=PERIOD_COLUMN)
    alert_condition = (F.col("serious") >= ALERT_MIN_SERIOUS) & (
        2 * F.col("serious") > F.col("records")
    )

    def process_batch(batch: MicroBatch) -> None:
        window_counts_df = (
            batch.rows.groupBy(
                "line", floor_timestamp("observed_at", ALERT_SLIDE).alias("quarter")
            )
            .agg(
                F.count("*").alias("records"),
                F.count_if(F.col("status").isin(*SERIOUS_STATUSES)).alias("serious"),
            )
            .withColumn(
                "window",
                F.window(
                    "quarter", f"{ALERT_WINDOW} seconds", f"{ALERT_SLIDE} seconds"
                ),
            )
            .select(
                "line",
                F.col("window.start").alias("window_start"),
                "records",
                "serious",
            )
            .withColumn(PERIOD_COLUMN, settings.period_of("window_start"))
        )
        periods = batch.add_counts(window_counts_df, state, ["records", "serious"])
        alerts_df = catalog_scan(batch.spark, state).filter(
            partition_filter(PERIOD_COLUMN, periods) & alert_condition
        )
        batch.update(target, periods, lambda _: alerts_df)

    records_df = observations(
        read_stream(spark, source, LANDED_SCHEMA, settings)
    ).select("line", "status", "observed_at")
    return start_foreach_batch_query(
        records_df, settings, [target, state], process_batch
    )


def stream_disruption_sessions(
    spark: SparkSession, source: StreamSource, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Sessionise each line's disrupted records, allowing gaps of up to 30 minutes within a session.

    New records are merged with nearby stored sessions, so a late record can extend a session or merge two.
    """
    create_if_missing(spark, target, SESSION_SCHEMA, partition_by=PERIOD_COLUMN)
    gap = F.expr(f"INTERVAL {SESSION_GAP} SECONDS")

    def merge_sessions(sessions_df: DataFrame) -> DataFrame:
        intervals_df = sessions_df.withColumns(
            {"start": to_seconds("first_seen"), "end": to_seconds("last_seen")}
        )
        return (
            merge_intervals(
                intervals_df,
                ["line"],
                SESSION_GAP,
                {"records": F.sum, "max_delay": F.max},
            )
            .withColumns(
                {"first_seen": from_seconds("start"), "last_seen": from_seconds("end")}
            )
            .withColumn(PERIOD_COLUMN, settings.period_of("first_seen"))
        )

    def process_batch(batch: MicroBatch) -> None:
        new_sessions_df = checkpoint(
            batch.rows.groupBy("line", F.col("observed_at").alias("first_seen"))
            .agg(F.count("*").alias("records"), F.max("delay").alias("max_delay"))
            .withColumns(
                {
                    "last_seen": F.col("first_seen"),
                    PERIOD_COLUMN: settings.period_of("first_seen"),
                }
            )
        )
        periods = partition_values(new_sessions_df, PERIOD_COLUMN)
        if not periods:
            return
        # Sessions are partitioned by start time, so one in another partition may overlap the new records' periods.
        period_bounds = settings.period_of(
            F.col("first_seen") - gap
        ), settings.period_of(F.col("last_seen") + gap)
        nearby_sessions_df = recover_and_read(batch.spark, target).filter(
            (F.col("last_seen") >= F.lit(min(periods)).cast("timestamp_ntz") - gap)
            & F.exists(
                F.lit(periods).cast("array<date>"),
                lambda period: period.between(*period_bounds),
            )
        )
        affected_periods = list(
            {*periods, *partition_values(nearby_sessions_df, PERIOD_COLUMN)}
        )
        batch.update(
            target,
            affected_periods,
            lambda existing_df: merge_sessions(
                existing_df.unionByName(new_sessions_df)
            ),
        )

    records_df = observations(
        read_stream(spark, source, LANDED_SCHEMA, settings)
    ).filter("disrupted")
    return start_foreach_batch_query(
        records_df.select("line", "observed_at", "delay"),
        settings,
        [target],
        process_batch,
    )

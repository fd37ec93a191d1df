"""Line status history reports derived from the live feed.

Unless noted otherwise, reports use ``cleaning.extract_status_messages``, deduplicate messages and order each line's
messages by event time, then by message ID. No report sorts all of a line's messages in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.cleaning import (
    observations,
    extract_status_messages,
    parse_message_timestamps,
)
from linepulse.functions.text import strip_json_punctuation
from linepulse.functions.times import DAY, HOUR, date_of, from_seconds, to_seconds
from linepulse.functions.values import bucket_index
from linepulse.operators.intervals import day_buckets
from linepulse.operators.quantiles import median, with_ranks
from linepulse.operators.sequences import collapse_runs, with_next, with_range_blocks
from linepulse.schemas import GOOD_SERVICE
from linepulse.scratch import checkpoint

MESSAGE_ORDER = ("observed_at", "message_id")
# How long a message's status remains valid if no newer message arrives.
STATUS_TTL_SECONDS = HOUR


def all_live_statuses(feed: DataFrame) -> DataFrame:
    """Explode messages with a valid timestamp into one row per non-empty status, with its 0-based index ``place``."""
    messages_df = (
        parse_message_timestamps(feed)
        .select("message_id", "line", "observed_at", "linestatus")
        .distinct()
    )
    return (
        messages_df.select("*", F.posexplode("linestatus").alias("place", "status"))
        .select(
            "message_id",
            "place",
            "line",
            "observed_at",
            strip_json_punctuation("status").alias("status"),
        )
        .filter(F.col("status") != "")
    )


def feed_silences(feed: DataFrame) -> DataFrame:
    """Return the gaps of more than a day between consecutive messages for each line.

    Such a gap always crosses a day boundary, so only each day's first and last messages are compared.
    """
    daily_bounds_df = (
        extract_status_messages(feed)
        .groupBy("line", date_of("observed_at").alias("day"))
        .agg(
            F.min("observed_at").alias("next_heard"),
            F.max("observed_at").alias("day_end"),
        )
    )
    prev_message_time = F.lag("day_end").over(Window.partitionBy("line").orderBy("day"))
    return (
        daily_bounds_df.select(
            "line", prev_message_time.alias("last_heard"), "next_heard"
        )
        .withColumn(
            "silent_seconds", to_seconds("next_heard") - to_seconds("last_heard")
        )
        .filter(F.col("silent_seconds") > DAY)
    )


def _with_next_message(df: DataFrame, column: str) -> DataFrame:
    return with_next(
        with_range_blocks(df.distinct(), ["line"], MESSAGE_ORDER),
        ["line"],
        MESSAGE_ORDER,
        [column],
    )


def _build_periods(messages_df: DataFrame, column: str) -> DataFrame:
    """Collapse a line's consecutive messages with the same ``column`` value into periods, each valid until the next."""
    same_as_next = F.col("next")[column] == F.col(column)
    aggs = {
        column: (F.min, column),
        "valid_from": (F.min, "observed_at"),
        "valid_to": (F.max, F.when(~same_as_next, F.col("next.observed_at"))),
        "messages": (F.sum, F.lit(1)),
    }
    return collapse_runs(
        _with_next_message(messages_df, column),
        ["line"],
        MESSAGE_ORDER,
        same_as_next,
        aggs,
    )


def line_status_periods(feed: DataFrame) -> DataFrame:
    """Return each line's periods of constant status, numbered from 1. The latest period has a null ``valid_to``."""
    return _build_periods(extract_status_messages(feed), "status").withColumnRenamed(
        "run_no", "period_no"
    )


def line_recovery_times(feed: DataFrame) -> DataFrame:
    """Return each line's resolved outage count and duration statistics, and the start time of any ongoing outage.

    An outage starts at the first message with a status other than good service and ends at the next good service.
    """
    is_down = F.col("down")
    messages_df = (
        extract_status_messages(feed)
        .withColumn("down", F.col("status") != GOOD_SERVICE)
        .drop("status")
    )
    durations_df = checkpoint(
        _build_periods(messages_df, "down")
        .groupBy(
            "line",
            F.when(is_down, to_seconds("valid_to") - to_seconds("valid_from")).alias(
                "seconds"
            ),
        )
        .agg(
            F.count("*").alias("periods"),
            F.max(
                F.when(is_down & F.col("valid_to").isNull(), F.col("valid_from"))
            ).alias("open_since"),
        )
    )
    outage_count = F.max("group_total")
    return (
        with_ranks(durations_df, ["line"], "seconds", "periods")
        .groupBy("line")
        .agg(
            F.coalesce(outage_count, F.lit(0)).alias("outages"),
            (F.sum(F.col("seconds") * F.col("periods")) / outage_count).alias(
                "mean_seconds"
            ),
            median("seconds").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.max("open_since").alias("open_since"),
        )
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Count each line's status transitions, including self-transitions, between messages at most an hour apart.

    ``share`` is the fraction of the line's transitions with the same ``from_status``.
    """
    transitions_df = (
        _with_next_message(extract_status_messages(feed), "status")
        .filter(
            to_seconds("next.observed_at") - to_seconds("observed_at")
            <= STATUS_TTL_SECONDS
        )
        .groupBy(
            "line",
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("line", "from_status")
    )
    return transitions_df.withColumn("share", F.col("transitions") / outgoing_total)


def _daily_status_intervals(feed: DataFrame) -> DataFrame:
    """Return status intervals ``[since, until)`` in epoch seconds per line and ``day``, with a ``good`` service flag.

    A status is valid until the next message, for at most an hour. Only the last message in each second is kept, so
    a (line, day) partition has at most 86,400 rows, plus those carried over from the last hour of the previous day.
    """
    second = F.col("second")
    day_start = F.col("day") * DAY
    next_second = F.lead(second).over(Window.partitionBy("line", "day").orderBy(second))
    interval_end = F.least(next_second, second + STATUS_TTL_SECONDS, day_start + DAY)
    return (
        extract_status_messages(feed)
        .groupBy("line", to_seconds("observed_at").alias("second"))
        .agg(F.max_by(F.col("status") == GOOD_SERVICE, "message_id").alias("good"))
        .withColumn("day", F.explode(day_buckets("second", STATUS_TTL_SECONDS)))
        .withColumns({"since": F.greatest(second, day_start), "until": interval_end})
        .filter(F.col("since") < F.col("until"))
    )


def daily_line_availability(feed: DataFrame) -> DataFrame:
    """Return the seconds covered by messages and the fraction of that time with good service, per line and day.

    A status is valid until the next message, for at most an hour.
    """
    duration = F.col("until") - F.col("since")
    return (
        _daily_status_intervals(feed)
        .groupBy("line", "day")
        .agg(
            F.sum(duration).alias("covered_seconds"),
            F.sum(F.when(F.col("good"), duration).otherwise(0)).alias("good_seconds"),
        )
        .withColumn("day", date_of(from_seconds(F.col("day") * DAY)))
        .withColumn("availability", F.col("good_seconds") / F.col("covered_seconds"))
    )


def network_disruption_timeline(feed: DataFrame) -> DataFrame:
    """Return the intervals over which the counts of lines with a known status and of disrupted lines are constant.

    A status is valid until the line's next message, for at most an hour. Intervals with no known status are omitted.
    Deltas are first summed per second across all lines, so each day has at most 86,400 rows, and the unpartitioned
    window processes only one row per day.
    """
    count_cols = ("known_lines", "disrupted_lines")
    disrupted = (~F.col("good")).cast("int")
    deltas = F.stack(
        F.lit(2), "since", F.lit(1), disrupted, "until", F.lit(-1), -disrupted
    ).alias("second", *count_cols)
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    net_deltas_df = (
        _daily_status_intervals(feed).select(deltas).groupBy("second").agg(*sum_exprs)
    )
    changes_df = net_deltas_df.filter(
        (F.col("known_lines") != 0) | (F.col("disrupted_lines") != 0)
    )
    changes_df = checkpoint(changes_df.withColumn("day", bucket_index("second", DAY)))

    global_window = Window.orderBy("day")
    day_window = Window.partitionBy("day").orderBy("second")
    opening_counts = F.struct(
        *(
            (F.sum(name).over(global_window) - F.col(name)).alias(name)
            for name in count_cols
        )
    )
    daily_df = changes_df.groupBy("day").agg(F.min("second").alias("first"), *sum_exprs)
    offsets_df = daily_df.select(
        "day",
        opening_counts.alias("carried"),
        F.lead("first").over(global_window).alias("next_day"),
    )
    return (
        changes_df.join(F.broadcast(offsets_df), "day")
        .select(
            from_seconds("second").alias("valid_from"),
            from_seconds(
                F.coalesce(F.lead("second").over(day_window), "next_day")
            ).alias("valid_to"),
            *(
                (F.col("carried")[name] + F.sum(name).over(day_window)).alias(name)
                for name in count_cols
            ),
        )
        .filter(F.col("known_lines") > 0)
    )


def records_with_feed_status(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """Match each distinct recorded status to the line's latest feed message in the preceding hour and flag agreement.

    This as-of join avoids a range join: records and messages are unioned and sorted per line and day, and the last
    message is forward-filled onto each record.
    """
    second = F.col("second")
    records_df = (
        observations(landed)
        .groupBy("line", "status", "observed_at")
        .agg(F.count("*").alias("records"))
        .withColumn("second", to_seconds("observed_at"))
        .withColumn("day", bucket_index(second, DAY))
    )
    messages_df = (
        extract_status_messages(feed)
        .withColumn("second", to_seconds("observed_at"))
        .groupBy("line", "second")
        .agg(F.max(F.struct("message_id", "status", "second")).alias("message"))
        .withColumn("day", F.explode(day_buckets("second", STATUS_TTL_SECONDS)))
    )
    as_of_window = (
        Window.partitionBy("line", "day")
        .orderBy(second, F.asc_nulls_first("records"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_message = F.when(
        second - F.col("message.second") <= STATUS_TTL_SECONDS, F.col("message")
    )
    return (
        records_df.unionByName(messages_df, allowMissingColumns=True)
        .withColumn("message", F.last("message", ignorenulls=True).over(as_of_window))
        .filter(F.col("records").isNotNull())
        .select(
            "line",
            "status",
            "observed_at",
            "records",
            matched_message["message_id"].alias("message_id"),
            matched_message["status"].alias("feed_status"),
            (matched_message["status"] == F.col("status")).alias("agrees"),
        )
    )


def _count_hourly_transitions(feed: DataFrame) -> DataFrame:
    """Count each line's transitions from ``state`` (a status index) to ``next_state`` between consecutive hours.

    Every state has at least one row, possibly with a null ``next_state``. ``latest`` flags the line's current state.
    """
    hour_window = Window.partitionBy("line").orderBy("hour")
    return (
        extract_status_messages(feed)
        .groupBy("line", bucket_index(to_seconds("observed_at"), HOUR).alias("hour"))
        .agg(F.max(F.struct(*MESSAGE_ORDER, "status"))["status"].alias("status"))
        .withColumn(
            "state",
            F.dense_rank().over(Window.partitionBy("line").orderBy("status")) - 1,
        )
        .withColumn("gap", F.lead("hour").over(hour_window) - F.col("hour"))
        .withColumn(
            "next_state", F.when(F.col("gap") == 1, F.lead("state").over(hour_window))
        )
        .groupBy("line", "status", "state", "next_state")
        .agg(
            F.count("next_state").alias("moves"),
            F.max(F.col("gap").isNull()).alias("latest"),
        )
    )


def _build_markov_chains(transitions_df: DataFrame) -> DataFrame:
    """Build one Markov chain per line as a sorted ``states`` array.

    Each state has an initial probability (``start``) and incoming transition probabilities (``inflows``).
    """
    outgoing_total = F.sum("moves").over(Window.partitionBy("line", "state"))
    probability = F.when(outgoing_total == 0, 1.0).otherwise(
        F.col("moves") / outgoing_total
    )
    inflows_df = (
        transitions_df.withColumn(
            "inflow",
            F.struct(F.col("state").alias("source"), probability.alias("chance")),
        )
        .groupBy("line", F.coalesce("next_state", "state").alias("state"))
        .agg(F.sort_array(F.collect_list("inflow")).alias("inflows"))
    )
    return (
        transitions_df.groupBy("line", "state", "status")
        .agg(F.max("latest").cast("double").alias("start"))
        .join(inflows_df, ["line", "state"], "left")
        .groupBy("line")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("state", "status", "start", "inflows"))
            ).alias("states")
        )
    )


def status_outlook(feed: DataFrame, hours: int = 24) -> DataFrame:
    """Forecast each line's status probabilities for the next ``hours`` hours using a Markov chain of hourly statuses.

    Each hour takes the status of its last message. The chain starts from the latest status, and a status with no
    observed outgoing transitions is an absorbing state. A line has at most one transition per calendar hour, so its
    chain is small enough to iterate within a single row.
    """

    def append_next_distribution(distributions: Column, _: Column) -> Column:
        current = F.element_at(distributions, -1)

        def sum_inflows(inflows: Column) -> Column:
            total = F.aggregate(
                inflows,
                F.lit(0.0),
                lambda acc, inflow: acc + inflow.chance * current[inflow.source],
            )
            return F.coalesce(total, F.lit(0.0))

        return F.array_append(distributions, F.transform("states.inflows", sum_inflows))

    initial_distribution = F.array("states.start").cast("array<array<double>>")
    forecast = F.aggregate(
        F.sequence(F.lit(1), F.lit(hours)),
        initial_distribution,
        append_next_distribution,
    )
    return (
        _build_markov_chains(checkpoint(_count_hourly_transitions(feed)))
        .select(
            "line",
            "states.status",
            F.posexplode(forecast).alias("hours_ahead", "probability"),
        )
        .select("line", "hours_ahead", F.inline(F.arrays_zip("status", "probability")))
        .filter((F.col("hours_ahead") > 0) & (F.col("probability") > 0))
    )

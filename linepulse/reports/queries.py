"""Report entry points that read from a directory of Parquet extracts.

See the underlying report functions for the output column definitions.
"""

from pyspark.sql import DataFrame, SparkSession

from linepulse.cleaning import clean_source_rows
from linepulse.functions.times import parse_day_first
from linepulse.reports import delays, disruptions, estimates, feed, network, wording
from linepulse.scratch import Workspace
from linepulse.sources.catalog import catalog_scan, table_overwrite
from linepulse.sources.inputs import dataset_path, read_dataset


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed line and status values that are spelling variants of a more frequent value."""
    return wording.spelling_variants(read_dataset(spark, data_dir, "status_records"))


def delay_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total minutes for each delay format in the landing table."""
    return wording.delay_format_audit(read_dataset(spark, data_dir, "status_records"))


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a line's landed records have conflicting statuses."""
    return wording.status_conflicts(read_dataset(spark, data_dir, "status_records"))


def all_live_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the live feed messages into one row per status."""
    return feed.all_live_statuses(read_dataset(spark, data_dir, "live_feed"))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than a day between valid feed messages for each line."""
    return feed.feed_silences(read_dataset(spark, data_dir, "live_feed"))


def line_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each line's periods of unchanged status to a workspace table and read it back."""
    target_table = Workspace(spark).table("periods")
    table_overwrite(
        feed.line_status_periods(read_dataset(spark, data_dir, "live_feed")),
        target_table,
    )
    return catalog_scan(spark, target_table)


def line_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage count and recovery time statistics for each line."""
    return feed.line_recovery_times(read_dataset(spark, data_dir, "live_feed"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each status transition per line."""
    return feed.status_transitions(read_dataset(spark, data_dir, "live_feed"))


def daily_line_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of time with good service per line and day."""
    return feed.daily_line_availability(read_dataset(spark, data_dir, "live_feed"))


def network_disruption_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of concurrently disrupted lines for each interval covered by the feed."""
    return feed.network_disruption_timeline(read_dataset(spark, data_dir, "live_feed"))


def records_with_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each recorded status to the latest feed message for its line."""
    landed_df, feed_df = (
        read_dataset(spark, data_dir, name) for name in ("status_records", "live_feed")
    )
    return feed.records_with_feed_status(landed_df, feed_df)


def status_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each line's status probabilities for the next 24 hours."""
    return feed.status_outlook(read_dataset(spark, data_dir, "live_feed"))


def latest_route_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known status for each line and route."""
    return disruptions.latest_route_status(
        read_dataset(spark, data_dir, "status_records")
    )


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's disruption episodes with their start, last-seen and recovery times."""
    return disruptions.disruption_episodes(
        read_dataset(spark, data_dir, "status_records")
    )


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record counts per status by line, year and month, including a network-wide total."""
    return disruptions.status_rollup(read_dataset(spark, data_dir, "status_records"))


def disruption_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's disruption rate by day of week and hour."""
    return disruptions.disruption_by_hour_weekday(
        read_dataset(spark, data_dir, "status_records")
    )


def unusual_line_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's daily disruption rate with its trailing four-week baseline."""
    return disruptions.unusual_line_days(
        read_dataset(spark, data_dir, "status_records")
    )


def top_reasons_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent disruption reasons for each line."""
    return disruptions.top_reasons_per_line(
        read_dataset(spark, data_dir, "status_records")
    )


def delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact delay statistics per line and month."""
    return delays.delay_statistics(read_dataset(spark, data_dir, "status_records"))


def worst_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by total delay for each month."""
    return delays.worst_routes_monthly(read_dataset(spark, data_dir, "status_records"))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group serious disruptions into network-wide incidents."""
    return network.incident_groups(read_dataset(spark, data_dir, "status_records"))


def shared_route_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often disruptions co-occur for each pair of lines that share a route."""
    return network.shared_route_disruptions(
        read_dataset(spark, data_dir, "status_records")
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of lines, reasons and routes in the curated history by month."""
    return estimates.approx_vocabulary_sizes(
        read_dataset(spark, data_dir, "curated_history")
    )


def approx_rolling_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct observations landed in each trailing week, using stored daily sketches."""
    landed_df = read_dataset(spark, data_dir, "status_records")
    sketches_df = estimates.store_daily_sketches(
        spark, landed_df, Workspace(spark).table("sketches")
    )
    return estimates.approx_rolling_observations(sketches_df)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delays per line and status."""
    return estimates.approx_delay_percentiles(
        read_dataset(spark, data_dir, "status_records")
    )


def approx_frequent_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent reasons in the landing table."""
    return estimates.approx_frequent_reasons(
        read_dataset(spark, data_dir, "status_records")
    )

"""Command-line interface for all jobs, reports and streams: ``python -m linepulse COMMAND --option VALUE ...``.

A command is named after its function, and its options are that function's parameters.

A source is a warehouse table name, a Parquet path (any value containing a slash), or ``database:TABLE`` for a
table in the database at ``--db-url``. The password is read from the environment variable LINEPULSE_DB_PASSWORD.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linepulse.cleaning import TimeParser
from linepulse.ml import clusters, features, forecasts, promotion, status, themes
from linepulse.plans import (
    curation,
    derived,
    imports,
    loads,
    mart,
    nightly,
    publishing,
    repairs,
    retention,
    upkeep,
)
from linepulse.reports import (
    delays,
    disruptions,
    estimates,
    feed,
    network,
    quality,
    wording,
)
from linepulse.sources.catalog import table_overwrite
from linepulse.sources.inputs import Source, read_source
from linepulse.sources.jdbc import JdbcConnection, JdbcTable, jdbc_scan_query
from linepulse.streaming import board, confirmations, health, ingest, windows

DATABASE_PREFIX = "database:"
PASSWORD_ENV_VAR = "LINEPULSE_DB_PASSWORD"

COMMANDS = (
    imports.import_csv_export,
    imports.csv_to_warehouse,
    loads.append_load,
    loads.full_load,
    loads.incremental_load,
    loads.catch_up_load,
    loads.upsert_increments,
    loads.normalize_live_feed,
    curation.curate_records,
    curation.deduplicate_history,
    curation.number_records_by_time,
    curation.preview_newest_records,
    curation.export_newest_first,
    derived.backfill_late_days,
    derived.incremental_daily_summary,
    derived.unify_status_sources,
    derived.validate_status_records,
    repairs.repair_landed_records,
    retention.retire_old_records,
    mart.build_status_mart,
    publishing.audit_and_publish,
    publishing.publish_query,
    nightly.nightly_run,
    upkeep.compact_table,
    jdbc_scan_query,
    quality.load_marks,
    quality.source_control_totals,
    quality.reconcile_below_mark,
    quality.audit_export_folder,
    quality.time_format_audit,
    quality.column_profile,
    quality.arrival_lag_by_day,
    quality.category_drift,
    wording.spelling_variants,
    wording.delay_format_audit,
    wording.status_conflicts,
    feed.all_live_statuses,
    feed.feed_silences,
    feed.line_status_periods,
    feed.line_recovery_times,
    feed.status_transitions,
    feed.daily_line_availability,
    feed.network_disruption_timeline,
    feed.records_with_feed_status,
    feed.status_outlook,
    disruptions.latest_route_status,
    disruptions.disruption_episodes,
    disruptions.status_rollup,
    disruptions.disruption_by_hour_weekday,
    disruptions.unusual_line_days,
    disruptions.top_reasons_per_line,
    delays.delay_statistics,
    delays.worst_routes_monthly,
    network.incident_groups,
    network.shared_route_disruptions,
    estimates.approx_vocabulary_sizes,
    estimates.store_daily_sketches,
    estimates.approx_rolling_observations,
    estimates.approx_delay_percentiles,
    estimates.approx_frequent_reasons,
    features.category_indices,
    features.feature_vectors,
    status.classify_status,
    status.curate_and_classify,
    status.train_status_forest,
    status.score_new_records,
    promotion.retrain_and_promote,
    status.backtest_status_classifier,
    status.forest_calibration,
    status.tune_status_forest,
    forecasts.classify_by_reason_words,
    forecasts.predict_delay_minutes,
    forecasts.forecast_next_hour,
    clusters.cluster_line_profiles,
    themes.reason_themes,
    ingest.stream_import_exports,
    ingest.stream_normalize_feed,
    ingest.stream_curate_records,
    ingest.stream_score_records,
    board.stream_current_status,
    board.stream_status_changes,
    windows.stream_hourly_status_counts,
    windows.stream_disruption_alerts,
    windows.stream_disruption_sessions,
    confirmations.stream_confirm_disruptions,
    health.stream_feed_health,
)

_SOURCE_TYPES = (Source, JdbcTable, JdbcTable | str)


def _is_option_group(annotation: Any) -> bool:
    return is_dataclass(annotation) and annotation not in (JdbcTable, JdbcConnection)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` kwargs. Sources remain strings until a session exists."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation == TimeParser:
        return {"choices": list(quality.TIME_FORMATS)}
    if annotation == quality.TableColumns:
        return {"nargs": "+", "metavar": "SOURCE=COLUMN"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    for base_type, converter in (
        (int, int),
        (float, float),
        (datetime, datetime.fromisoformat),
    ):
        if annotation in (base_type, base_type | None):
            return {"type": converter}
    return {}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if _is_option_group(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation not in (SparkSession, JdbcConnection):
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {getattr(parameter.default, '__name__', parameter.default)}"
                ),
                **_get_argparse_kwargs(parameter.annotation),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each entry in ``COMMANDS``."""
    common_parser = argparse.ArgumentParser(add_help=False)
    result_group = common_parser.add_argument_group("result")
    result_group.add_argument(
        "--save-as",
        metavar="TABLE",
        help="replace this table with the command's result",
    )
    result_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print; default: 20",
    )
    db_group = common_parser.add_argument_group(
        "database, for sources written database:TABLE"
    )
    db_group.add_argument("--db-url", help="JDBC URL")
    db_group.add_argument("--db-user")
    db_group.add_argument(
        "--db-driver-class", help="only if JDBC cannot tell it from the URL"
    )
    db_group.add_argument(
        "--db-key", help="integer column by which a whole table is read in parallel"
    )
    db_group.add_argument(
        "--db-connections", type=int, default=JdbcConnection.max_connections
    )

    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="linepulse", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            parents=[common_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=formatter,
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def _build_jdbc_connection(options: argparse.Namespace) -> JdbcConnection:
    if not options.db_url:
        raise SystemExit("A database needs --db-url.")
    password = os.environ.get(PASSWORD_ENV_VAR)
    return JdbcConnection(
        options.db_url,
        options.db_user,
        password,
        options.db_driver_class,
        options.db_connections,
    )


def _source(spec: str, options: argparse.Namespace) -> JdbcTable | str:
    if not spec.startswith(DATABASE_PREFIX):
        return spec
    return JdbcTable(
        _build_jdbc_connection(options),
        spec.removeprefix(DATABASE_PREFIX),
        options.db_key,
    )


def _value(
    annotation: Any, raw_value: Any, spark: SparkSession, options: argparse.Namespace
) -> Any:
    if annotation is DataFrame:
        return read_source(spark, _source(raw_value, options))
    if annotation in _SOURCE_TYPES:
        return _source(raw_value, options)
    if annotation == TimeParser:
        return quality.TIME_FORMATS[raw_value]
    if annotation == quality.TableColumns:
        pairs = (spec.rpartition("=") for spec in raw_value)
        return {
            source: (_source(source, options), column) for source, _, column in pairs
        }
    return raw_value


def _call_with_options(
    function: Callable, spark: SparkSession, options: argparse.Namespace
) -> Any:
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is JdbcConnection:
            kwargs[name] = _build_jdbc_connection(options)
        elif _is_option_group(parameter.annotation):
            kwargs[name] = _call_with_options(parameter.annotation, spark, options)
        elif name in options:
            kwargs[name] = _value(
                parameter.annotation, getattr(options, name), spark, options
            )
    return function(**kwargs)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command. A stream processes all available data, or runs indefinitely if given a trigger interval."""
    result = _call_with_options(options.function, spark, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if options.save_as:
        table_overwrite(result, options.save_as)
        result = spark.table(options.save_as)
    if options.show:
        result.show(options.show)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command against the Hive metastore. Exceptions propagate, so a failed job exits with a non-zero code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linepulse").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(
        f"linepulse {options.function.__name__}"
    ).enableHiveSupport()
    with builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate() as spark:
        run(spark, options)

"""Run each feature step and model end to end on a directory of Parquet extracts. Outputs go to a new ``Workspace``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.ml import clusters, features, forecasts, promotion, status, themes
from linepulse.ml.vocabulary import index_categories
from linepulse.plans.queries import RUN_TIME
from linepulse.scratch import Workspace
from linepulse.sources.inputs import read_dataset

# Exclusive training cutoffs for models fitted on the curated history and on landed records, respectively.
HISTORY_CUTOFF = datetime(2024, 8, 1)
LANDED_CUTOFF = datetime(2025, 3, 1)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "curated_history")


def category_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the history's lines, reasons, routes and statuses by descending frequency."""
    return features.category_indices(_read_history(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each curated record's feature vector."""
    return features.feature_vectors(_read_history(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each curated record to the train or test split."""
    split = F.when(features.is_held_out("record_id"), "test").otherwise("train")
    return _read_history(spark, data_dir).select(
        "record_id", "status", split.alias("split")
    )


def indexed_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the increments' lines and statuses with the history's vocabulary. Unseen values get the unknown index."""
    increments = read_dataset(spark, data_dir, "status_increments").select(
        "uid", "line", "status"
    )
    return index_categories(
        increments, ["line", "status"], fit_on=_read_history(spark, data_dir)
    )


def _explode_non_zero_entries(vector_column: str) -> Column:
    unwrapped = F.unwrap_udt(vector_column)
    indices = F.coalesce(
        unwrapped["indices"], F.transform(unwrapped["values"], lambda _, index: index)
    )
    entries = F.arrays_zip(
        indices.alias("slot"), unwrapped["values"].alias("slot_value")
    )
    return F.inline(F.filter(entries, lambda entry: entry.slot_value != 0))


def one_hot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entry of each curated record's one-hot line vector. A missing line produces no row."""
    indexed = index_categories(
        _read_history(spark, data_dir).select("record_id", "line"), ["line"]
    )
    return features.one_hot_encode(indexed, ["line"]).select(
        "record_id", _explode_non_zero_entries("line_vec")
    )


def assembled_calendar_and_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each curated record's calendar features and one-hot line, and return the non-zero entries."""
    inputs = _read_history(spark, data_dir).select(
        "record_id", "line", *features.calendar_features("ingestion_timestamp")
    )
    encoded = features.one_hot_encode(index_categories(inputs, ["line"]), ["line"])
    vectors = features.assemble_features(
        encoded, [*features.CALENDAR_PARTS, "line_vec"]
    )
    return vectors.select("record_id", _explode_non_zero_entries("features"))


def staged_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's training split, repartitioned and materialized for model fitting."""
    train_df, _ = features.train_test_split(_read_history(spark, data_dir), "record_id")
    return features.stage_training_data(train_df, "record_id")


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated record that has a status, with random forest scores for the held-out records."""
    return status.classify_status(
        spark, _read_history(spark, data_dir), Workspace(spark).path("predictions")
    )


def curate_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the landed records into the history, then return the random forest's per-status metrics."""
    workspace = Workspace(spark)
    landed = read_dataset(spark, data_dir, "status_records")
    curated = workspace.store(_read_history(spark, data_dir), "curated")
    return status.curate_and_classify(
        spark, landed, curated, workspace.path("predictions"), RUN_TIME
    )


def train_status_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the full history, save it and return its feature importances."""
    return status.train_status_forest(
        spark, _read_history(spark, data_dir), Workspace(spark).path("model")
    )


def score_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the history, then score the increments with the saved model."""
    workspace = Workspace(spark)
    increments = read_dataset(spark, data_dir, "status_increments")
    status.train_status_forest(
        spark, _read_history(spark, data_dir), workspace.path("model")
    )
    return status.score_new_records(
        spark, increments, workspace.path("model"), workspace.table("scores")
    )


def backtest_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-status metrics on the history from August 2024 onward for a forest trained on earlier records."""
    return status.backtest_status_classifier(
        _read_history(spark, data_dir), HISTORY_CUTOFF
    )


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted good-service probabilities with observed rates on the history from August 2024 onward."""
    return status.forest_calibration(_read_history(spark, data_dir), HISTORY_CUTOFF)


def tune_status_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six random forest hyperparameter combinations on the history."""
    return status.tune_status_forest(_read_history(spark, data_dir))


def classify_by_reason_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict statuses from reason tokens for the history from August 2024 onward."""
    return forecasts.classify_by_reason_words(
        _read_history(spark, data_dir), HISTORY_CUTOFF
    )


def predict_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted delays for the history from August 2024 onward."""
    return forecasts.predict_delay_minutes(
        _read_history(spark, data_dir), HISTORY_CUTOFF
    )


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each line-hour's disruption probability from the previous hour, from March 2025 onward."""
    return forecasts.forecast_next_hour(
        read_dataset(spark, data_dir, "status_records"), LANDED_CUTOFF
    )


def cluster_line_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the lines into three clusters by their hourly disruption profiles."""
    return clusters.cluster_line_profiles(
        read_dataset(spark, data_dir, "status_records")
    )


def reason_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct reason in the history to a theme."""
    return themes.reason_themes(_read_history(spark, data_dir))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a forest from three months before the cutoff with a newer, deeper one on post-cutoff records."""
    registry = Workspace(spark).path("models")
    history = _read_history(spark, data_dir)
    promotion.retrain_and_promote(spark, history, registry, datetime(2024, 5, 1))
    return promotion.retrain_and_promote(
        spark, history, registry, HISTORY_CUTOFF, max_depth=15
    )

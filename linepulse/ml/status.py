"""Jobs that train, evaluate, tune and apply the status classifier."""

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.cleaning import TimeParser, add_valid_timestamp
from linepulse.functions.text import strip_quotes
from linepulse.functions.times import parse_year_first
from linepulse.functions.values import ratio
from linepulse.ml.features import (
    CATEGORY_COLUMNS,
    NUMERIC_INPUT_COLUMNS,
    SEED,
    build_distinct_features,
    draw,
    is_held_out,
    filter_labelled_records,
    index_inputs,
    split_by_time,
)
from linepulse.ml.forest import (
    MAX_DEPTH,
    MAX_TRAINING_ROWS,
    TREES,
    Statuses,
    StatusModel,
    TrainingSet,
    predict_status,
)
from linepulse.operators.joins import lookup_join
from linepulse.plans.curation import curate_records
from linepulse.schemas import GOOD_SERVICE
from linepulse.scratch import checkpoint
from linepulse.sources.catalog import catalog_scan, table_overwrite
from linepulse.sources.csv_files import csv_export
from linepulse.sources.inputs import Source, create_literal_df, read_source

SCORE_COLUMNS = ("raw_prediction", "probability", "prediction")
# Maximum number of concurrent fits during tuning, and their combined memory budget.
MAX_PARALLEL_FITS = 6
MAX_PARALLEL_FIT_BYTES = 8 * 1024**3


def _train_and_export(
    curated: DataFrame, folder: str, time: str, max_training_rows: int, **size: int
) -> tuple[StatusModel, DataFrame, DataFrame]:
    """Train a model and export holdout predictions to ``folder``. Return the model, train split and scored holdout."""
    records = curated.filter((F.col("status") != "") & F.col(time).isNotNull())
    statuses = Statuses.fit(records)
    records = records.withColumns(
        {
            "status_index": statuses.index_of("status"),
            "held_out": is_held_out("record_id"),
        }
    )
    train_df = records.filter(~F.col("held_out"))
    model = TrainingSet.encode(
        train_df, time, statuses, max_rows=max_training_rows
    ).fit(**size)

    label_columns = ("record_id", "status", "status_index", "held_out")
    scored_df = predict_status(model, records.filter("held_out"), time)
    scored_df = checkpoint(scored_df.select(*label_columns, "features", *SCORE_COLUMNS))
    csv_export(
        scored_df.select("record_id", "features", "status_index", *SCORE_COLUMNS),
        folder,
    )
    return model, train_df.select(*label_columns), scored_df.drop("features")


def classify_status(
    spark: SparkSession,
    source: Source,
    folder: str,
    time: str = "ingestion_timestamp",
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the random forest on 80% of the curated records and export predictions for the holdout set.

    Overwrites ``folder`` with CSV files. Calendar features are derived from the column named by ``time``. Returns every
    record that has a status, with a ``held_out`` flag and scores for the held-out records. ``status_index`` is fitted
    on both splits. Training uses at most ``max_training_rows`` rows of the train split.
    """
    size = {"trees": trees, "max_depth": max_depth, "seed": seed}
    _, train_df, scored_df = _train_and_export(
        read_source(spark, source), folder, time, max_training_rows, **size
    )
    return scored_df.unionByName(train_df, allowMissingColumns=True)


def curate_and_classify(
    spark: SparkSession,
    source: Source,
    curated: str,
    folder: str,
    as_of: datetime | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Curate the landed records, then train and export as in ``classify_status`` on the updated table.

    Returns the record count, holdout count, number of correct holdout predictions and mean holdout Brier score for
    each status.
    """
    curate_records(spark, source, curated, as_of)
    curated_df = catalog_scan(spark, curated)
    model, train_df, scored_df = _train_and_export(
        curated_df, folder, "ingestion_timestamp", max_training_rows
    )
    return (
        scored_df.withColumn("brier", model.brier_score())
        .unionByName(train_df, allowMissingColumns=True)
        .groupBy("status")
        .agg(
            F.count("*").alias("records"),
            F.count_if("held_out").alias("held_out"),
            F.count_if(F.col("prediction") == F.col("status_index")).alias("correct"),
            F.avg("brier").alias("brier"),
        )
    )


def train_status_forest(
    spark: SparkSession,
    source: Source,
    model_path: str,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the random forest on the labelled history, using observation time, and save it to a new directory.

    Training uses at most ``max_training_rows`` rows. Returns each input's number of feature vector ``slots`` and its
    share of the total feature ``importance``.
    """
    records = filter_labelled_records(read_source(spark, source))
    model = TrainingSet.encode(records, "observed_at", max_rows=max_training_rows).fit(
        trees, max_depth, seed
    )
    model.save(model_path)
    report = [
        (name, model.slots()[name], importance)
        for name, importance in model.importances().items()
    ]
    return create_literal_df(
        spark, report, "input_name string, slots bigint, importance double"
    )


def add_status_predictions(model: StatusModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_status``, ``confidence`` and ``good_probability`` to a DataFrame with an ``observed_at`` column.

    The input need not be curated: quotes are stripped from the route for scoring, but it is returned unchanged. Rows
    with identical features are scored once, except in streaming DataFrames, which cannot be grouped for this.
    """
    input_df = df.select(
        F.struct(*df.columns).alias("_given"),
        "observed_at",
        "line",
        "reason",
        strip_quotes("route").alias("route"),
    )
    scores = (
        model.statuses.name_of("prediction").alias("predicted_status"),
        F.array_max("probability").alias("confidence"),
        model.chance_of(F.lit(GOOD_SERVICE)).alias("good_probability"),
    )
    if df.isStreaming:
        return predict_status(model, input_df, "observed_at").select(
            "_given.*", *scores
        )
    indexed = index_inputs(input_df, "observed_at", model.vocabulary)
    indexed = checkpoint(indexed.select("_row._given", *NUMERIC_INPUT_COLUMNS))
    join_key = F.concat_ws(" ", *NUMERIC_INPUT_COLUMNS).alias("_inputs")
    scored_df = checkpoint(
        model.predict(build_distinct_features(indexed, model.vocabulary)).select(
            join_key, "rows", *scores
        )
    )
    return lookup_join(
        indexed.select("_given.*", join_key), scored_df, "_inputs", "rows"
    ).drop("_inputs")


def score_new_records(
    spark: SparkSession,
    source: Source,
    model_path: str,
    target: str,
    parse_time: TimeParser = parse_year_first,
) -> DataFrame:
    """Score source rows that have a valid timestamp with a saved model, then overwrite and return the target table.

    Rows without a status are also scored.
    """
    valid_df = add_valid_timestamp(
        read_source(spark, source), "observed_at", parse_time(F.col("timestamp"))
    )
    scored_df = add_status_predictions(StatusModel.load(spark, model_path), valid_df)
    table_overwrite(
        scored_df.select(
            "uid", "status", "predicted_status", "confidence", "good_probability"
        ),
        target,
    )
    return catalog_scan(spark, target)


def backtest_status_classifier(
    curated: DataFrame, cutoff: datetime, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train on records before ``cutoff`` and compute per-status precision, recall and Brier score on the rest."""
    train_df, test_df = split_by_time(
        filter_labelled_records(curated), "observed_at", cutoff
    )
    model = TrainingSet.encode(
        train_df, "observed_at", max_rows=max_training_rows
    ).fit()
    confusion_matrix = (
        predict_status(model, test_df, "observed_at")
        .groupBy("status", "predicted_status")
        .agg(F.count("*").alias("rows"), F.sum(model.brier_score()).alias("error"))
    )
    # Count each confusion matrix cell once for its actual status and once for its predicted status.
    exploded = confusion_matrix.select(
        "*",
        F.posexplode(F.array("status", "predicted_status")).alias(
            "role", "counted_for"
        ),
    )
    is_actual = F.col("role") == 0
    row_count = F.col("rows")
    test_counts = exploded.filter(F.col("counted_for").isNotNull()).select(
        F.col("counted_for").alias("status"),
        F.when(is_actual, row_count).alias("test_rows"),
        F.when(~is_actual, row_count).alias("predicted"),
        F.when(
            is_actual & (F.col("status") == F.col("predicted_status")), row_count
        ).alias("correct"),
        F.when(is_actual, F.col("error")).alias("error"),
    )
    count_columns = ("train_rows", "test_rows", "predicted", "correct")
    return (
        train_df.select("status", F.lit(1).alias("train_rows"))
        .unionByName(test_counts, allowMissingColumns=True)
        .groupBy("status")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
            F.sum("error").alias("error"),
        )
        .select(
            "status",
            *count_columns,
            ratio("correct", "predicted").alias("precision"),
            ratio("correct", "test_rows").alias("recall"),
            ratio("error", "test_rows").alias("brier"),
        )
    )


def forest_calibration(
    curated: DataFrame,
    cutoff: datetime,
    bands: int = 10,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compute the calibration curve of the predicted good-service probability on records from ``cutoff`` onward.

    Returns the record count, mean predicted probability and observed good-service rate for each probability bin.
    """
    train_df, test_df = split_by_time(
        filter_labelled_records(curated), "observed_at", cutoff
    )
    model = TrainingSet.encode(
        train_df, "observed_at", max_rows=max_training_rows
    ).fit()
    probability = F.col("good_probability")
    bin_start = F.when(
        probability.isNotNull(),
        F.least(F.floor(probability * bands), F.lit(bands - 1)) / bands,
    )
    return (
        add_status_predictions(model, test_df)
        .groupBy(bin_start.alias("band_start"))
        .agg(
            F.count("*").alias("records"),
            F.avg(probability).alias("mean_probability"),
            F.avg((F.col("status") == GOOD_SERVICE).cast("double")).alias("good_share"),
        )
    )


def tune_status_forest(
    curated: DataFrame,
    trees: Sequence[int] = (20, 50),
    depths: Sequence[int] = (5, 10, 15),
    folds: int = 3,
    max_training_rows: int = MAX_TRAINING_ROWS,
    parallel_bytes: int = MAX_PARALLEL_FIT_BYTES,
) -> DataFrame:
    """Grid search tree count and depth on shared cross-validation folds, flagging the lowest Brier score as ``best``.

    Each fold's vocabularies are fitted on the other folds only and reused across the grid. For each fold and tree
    count, the deepest forest is trained and then pruned to the other depths. Fits run concurrently only while their
    training matrices together stay within ``parallel_bytes``, which does not affect results. Validation rows with
    identical features and status are scored once per forest and weighted by their row count.
    """
    spark = curated.sparkSession
    input_df = filter_labelled_records(curated).select(
        "record_id", "observed_at", *CATEGORY_COLUMNS, "status"
    )
    records = checkpoint(
        input_df.withColumn("fold", F.floor(draw("record_id") * folds))
    )

    def prepare_fold(fold: int) -> tuple[TrainingSet, DataFrame]:
        train_set = TrainingSet.encode(
            records.filter(F.col("fold") != fold),
            "observed_at",
            max_rows=max_training_rows,
        )
        indexed = index_inputs(
            records.filter(F.col("fold") == fold), "observed_at", train_set.vocabulary
        )
        val_df = build_distinct_features(
            indexed, train_set.vocabulary, F.col("_row.status").alias("status")
        )
        return train_set, checkpoint(val_df.select("status", "rows", "features"))

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    def evaluate(
        model_future: Future[StatusModel], val_df: DataFrame, size: tuple[int, int]
    ) -> DataFrame:
        model = model_future.result().cut_back(size[1])
        return checkpoint(
            model.predict(val_df).agg(
                F.lit(size[0]).alias("trees"),
                F.lit(size[1]).alias("max_depth"),
                count_rows_where(F.col("prediction").isNotNull()).alias("rows"),
                count_rows_where(
                    model.statuses.name_of("prediction") == F.col("status")
                ).alias("correct"),
                F.sum(model.brier_score() * F.col("rows")).alias("error"),
            )
        )

    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool:
        fold_splits = list(pool.map(with_session(prepare_fold), range(folds)))
    parallelism = parallel_bytes // max(
        1, *(train_set.fit_bytes for train_set, _ in fold_splits)
    )
    # Scoring needs no training matrix, so it runs in a separate pool and does not block the next fit.
    with ThreadPoolExecutor(
        min(max(parallelism, 1), MAX_PARALLEL_FITS)
    ) as fit_pool, ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool:
        futures = []
        for num_trees, (train_set, val_df) in product(
            sorted(trees, reverse=True), fold_splits
        ):
            model_future = fit_pool.submit(
                with_session(partial(train_set.fit, num_trees, max(depths)))
            )
            futures += [
                pool.submit(
                    with_session(
                        partial(evaluate, model_future, val_df, (num_trees, depth))
                    )
                )
                for depth in depths
            ]
        fold_metrics = reduce(DataFrame.union, (future.result() for future in futures))

    scores = checkpoint(
        fold_metrics.groupBy("trees", "max_depth").agg(
            F.sum("rows").alias("scored_rows"),
            ratio(F.sum("correct"), F.sum("rows")).alias("accuracy"),
            ratio(F.sum("error"), F.sum("rows")).alias("brier"),
        )
    )
    best = scores.orderBy(F.asc_nulls_last("brier"), "trees", "max_depth").first()
    return scores.withColumn(
        "best", (F.col("trees") == best.trees) & (F.col("max_depth") == best.max_depth)
    )

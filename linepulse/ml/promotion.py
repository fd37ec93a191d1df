"""Model registry for the status classifier. A new version is promoted only if it outperforms the serving model.

The registry directory contains ``versions`` and a ``promotions`` log whose latest entry identifies the serving version.
Each entry is a single file written after its version is fully saved, so an interrupted run never serves a partial model.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linepulse.ml.features import (
    CATEGORY_COLUMNS,
    SEED,
    filter_labelled_records,
    split_by_time,
)
from linepulse.ml.forest import (
    MAX_DEPTH,
    MAX_TRAINING_ROWS,
    TREES,
    StatusModel,
    TrainingSet,
    predict_status,
)
from linepulse.scratch import checkpoint
from linepulse.sources.inputs import (
    Source,
    create_literal_df,
    read_if_exists,
    read_source,
)

_SETTINGS_SCHEMA = (
    "trees int, max_depth int, seed bigint, max_training_rows bigint, cutoff string"
)


def get_serving_version(spark: SparkSession, registry: str) -> Row | None:
    """Return the latest promotion's ``number``, model ``path`` and training ``cutoff``, or None if there is none."""
    promotions = read_if_exists(spark, f"{registry}/promotions/*/*.parquet")
    return None if promotions is None else promotions.orderBy(F.desc("number")).first()


def _add_brier_score(
    df: DataFrame, model: StatusModel | None, output_column: str
) -> DataFrame:
    if model is None:
        return df.withColumn(output_column, F.lit(None).cast("double"))
    return predict_status(model, df, "observed_at").select(
        *df.columns, model.brier_score().alias(output_column)
    )


def retrain_and_promote(
    spark: SparkSession,
    source: Source,
    registry: str,
    cutoff: datetime,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a candidate on records before ``cutoff`` and promote it if it outperforms the serving model on the rest.

    Promotion requires a lower mean Brier score; if no model is serving, any trained forest is promoted. Returns each
    evaluation record with both scores, the promotion decision and the prediction of the resulting serving version.
    """
    incumbent = get_serving_version(spark, registry)
    if incumbent and cutoff < datetime.fromisoformat(incumbent.cutoff):
        raise ValueError(
            f"The serving model has learnt from records up to {incumbent.cutoff}; compare on later ones."
        )
    train_df, test_df = split_by_time(
        filter_labelled_records(read_source(spark, source)), "observed_at", cutoff
    )
    candidate = TrainingSet.encode(
        train_df, "observed_at", max_rows=max_training_rows
    ).fit(trees, max_depth, seed)
    version = uuid.uuid4().hex
    path = f"{registry}/versions/{version}"
    settings = (trees, max_depth, seed, max_training_rows, cutoff.isoformat())
    create_literal_df(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
        f"{path}/settings"
    )
    candidate.save(path)

    eval_df = test_df.select("record_id", "status", "observed_at", *CATEGORY_COLUMNS)
    eval_df = _add_brier_score(
        eval_df, incumbent and StatusModel.load(spark, incumbent.path), "serving_brier"
    )
    scored_df = checkpoint(_add_brier_score(eval_df, candidate, "candidate_brier"))
    is_better = scored_df.agg(
        F.avg("candidate_brier") < F.avg("serving_brier")
    ).collect()[0][0]
    should_promote = candidate.forest is not None and (
        incumbent is None or bool(is_better)
    )
    if should_promote:
        entry = (incumbent.number + 1 if incumbent else 1, path, cutoff.isoformat())
        entry_df = create_literal_df(
            spark, [entry], "number int, path string, cutoff string"
        )
        entry_df.write.parquet(f"{registry}/promotions/{version}")

    serving = get_serving_version(spark, registry)
    predictions = predict_status(
        StatusModel.load(spark, serving.path) if serving else candidate,
        scored_df,
        "observed_at",
    )
    decision = F.lit(should_promote).alias("promoted")
    return predictions.select(
        "record_id",
        "status",
        "serving_brier",
        "candidate_brier",
        decision,
        "predicted_status",
    )

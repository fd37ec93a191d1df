"""Additional models, trained on records before a cutoff and evaluated on records at or after it.

Features are hashed or fixed-width, or the model itself is a DataFrame, so per-process memory does not grow with the data.
"""

import json
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.cleaning import observations
from linepulse.functions.text import delay_minutes, words
from linepulse.functions.times import HOUR, day_of_week, floor_timestamp, hour_of_day
from linepulse.ml.features import (
    filter_labelled_records,
    split_by_time,
    stage_training_data,
)
from linepulse.operators.joins import lookup_join
from linepulse.reports.disruptions import is_mostly_disrupted
from linepulse.schemas import MINOR_DELAYS, SEVERE_DELAYS
from linepulse.scratch import checkpoint

NUM_HASH_FEATURES = 1 << 14
MAX_DELAY = 9999
# Half-life, in minutes before the end of the hour, of a record's weight in the end-of-hour (``closing_*``) features.
RECENCY_HALF_LIFE = 5


def classify_by_reason_words(curated: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the status of each record from ``cutoff`` onward with naive Bayes, using only its reason's tokens.

    Unlike the random forest, this generalizes to unseen reason strings. The model is a DataFrame of counts per token
    and status, so the vocabulary is never truncated. Each distinct token list is counted and scored once.
    """
    reason_words = F.array_distinct(words("reason"))
    # An empty reason is also informative, so give it a sentinel token that no real text can produce.
    tokens = F.when(F.size(reason_words) > 0, reason_words).otherwise(
        F.array(F.lit(""))
    )
    train_df, test_df = split_by_time(
        filter_labelled_records(curated).withColumn("words", tokens),
        "observed_at",
        cutoff,
    )
    examples = checkpoint(train_df.groupBy("words", "status").count())
    counts = (
        examples.withColumn("word", F.explode("words"))
        .groupBy("word", "status")
        .agg(F.sum("count").alias("uses"))
    )
    log_counts = F.map_from_entries(
        F.collect_list(F.struct("status", F.log1p("uses")))
    ).alias("gains")
    word_stats = checkpoint(
        counts.groupBy("word").agg(log_counts, F.sum("uses").alias("uses"))
    )

    test_df = test_df.withColumn("wording", F.sha2(F.array_join("words", " "), 256))
    docs = test_df.groupBy("wording", "words").agg(F.count("*").alias("records"))
    joined = lookup_join(
        docs.select("wording", "records", F.explode("words").alias("word")),
        word_stats,
        "word",
        "uses",
    )
    predicted = _predict_naive_bayes_status(
        examples, word_stats.count(), F.collect_list("gains")
    ).alias("predicted_status")
    predictions = checkpoint(joined.groupBy("wording", "records").agg(predicted))
    return lookup_join(test_df, predictions, "wording", "records").select(
        "record_id", "status", "predicted_status"
    )


def _predict_naive_bayes_status(
    examples: DataFrame, vocab_size: int, log_counts: Column
) -> Column:
    """Return the status with the highest posterior, given the known tokens' ``log_counts``. Uses Laplace smoothing."""
    log_prior = F.log(F.sum("count"))
    log_denominator = F.log(F.sum(F.col("count") * F.size("words")) + vocab_size)
    class_stats = (
        examples.groupBy("status")
        .agg(log_prior.alias("prior"), log_denominator.alias("cost"))
        .collect()
    )
    class_stats_json = F.lit(json.dumps([row.asDict() for row in class_stats]))
    classes = F.from_json(
        class_stats_json, "array<struct<status: string, prior: double, cost: double>>"
    )

    def negative_log_posterior(candidate: Column) -> Column:
        def add_log_likelihood(acc: Column, word_log_counts: Column) -> Column:
            return (
                acc
                + F.coalesce(word_log_counts[candidate.status], F.lit(0.0))
                - candidate.cost
            )

        return F.struct(
            F.round(-F.aggregate(log_counts, candidate.prior, add_log_likelihood), 9),
            candidate.status.alias("status"),
        )

    return F.array_min(F.transform(classes, negative_log_posterior))["status"]


def predict_delay_minutes(curated: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the delay of each record from ``cutoff`` onward using its status, reason tokens, line, route and time.

    Fits a ridge regression on the log-transformed delay. This targets the typical delay, which keeps the absolute
    error low, rather than a mean inflated by a few outliers.
    """
    categorical_features = {
        "status": "status",
        "line": "line",
        "route": "route",
        "hour": hour_of_day("observed_at"),
        "day_of_week": day_of_week("observed_at"),
    }
    category_terms = F.array(
        *(
            F.concat_ws("=", F.lit(name), value)
            for name, value in categorical_features.items()
        )
    )
    reason_terms = F.transform(
        words("reason"), lambda word: F.concat_ws(":", "status", word)
    )
    input_df = (
        filter_labelled_records(curated)
        .withColumn("delay_minutes", delay_minutes("delay_time"))
        .filter(F.col("delay_minutes").isNotNull())
        .withColumn("terms", F.concat(category_terms, reason_terms))
    )
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    train_df, test_df = split_by_time(hasher.transform(input_df), "observed_at", cutoff)
    num_rows = train_df.count()
    if not num_rows:
        return test_df.select(
            "record_id",
            "delay_minutes",
            F.lit(None).cast("double").alias("predicted_minutes"),
        )

    examples = train_df.select(
        "record_id", "features", F.log1p("delay_minutes").alias("label")
    )
    regression = LinearRegression(
        regParam=10 / num_rows,
        standardization=False,
        solver="l-bfgs",
        maxIter=50,
        tol=1e-4,
    )
    model = regression.fit(stage_training_data(examples, "record_id", rows=num_rows))
    clipped_minutes = F.greatest(
        F.lit(0.0), F.least(F.expm1("prediction"), F.lit(float(MAX_DELAY)))
    )
    return model.transform(test_df).select(
        "record_id", "delay_minutes", clipped_minutes.alias("predicted_minutes")
    )


def _build_forecast_examples(landed: DataFrame) -> DataFrame:
    """Build the disruption label and one-hour lag features for each line-hour whose previous hour has records."""
    recency_weight = F.pow(2.0, F.minute("observed_at") / RECENCY_HALF_LIFE)
    is_delayed = F.col("status").isin(MINOR_DELAYS, SEVERE_DELAYS)

    def recency_weighted_rate(condition):
        return F.sum(F.when(condition, recency_weight).otherwise(0.0)) / F.sum(
            recency_weight
        )

    hourly_stats = checkpoint(
        observations(landed)
        .groupBy("line", floor_timestamp("observed_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if("disrupted").alias("disrupted"),
            recency_weighted_rate(is_delayed).alias("closing_delayed"),
            recency_weighted_rate(F.col("disrupted") & ~is_delayed).alias(
                "closing_other"
            ),
            F.max(F.minute("observed_at")).alias("last_minute"),
        )
    )
    freshness = F.col("last_minute") / 60
    lag_features = hourly_stats.select(
        "line",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        (F.col("disrupted") / F.col("records")).alias("share"),
        "closing_delayed",
        "closing_other",
        freshness.alias("freshness"),
        (freshness * (F.col("closing_delayed") + F.col("closing_other"))).alias(
            "fresh_disruption"
        ),
    )
    return (
        hourly_stats.select(
            "line", "hour_start", is_mostly_disrupted().alias("disrupted")
        )
        .join(lag_features, ["line", "hour_start"])
        .withColumn("hour", hour_of_day("hour_start").cast("string"))
        .withColumn("day_of_week", day_of_week("hour_start").cast("string"))
    )


def forecast_next_hour(landed: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the ``probability`` that at least half of a line-hour's records are disrupted, from ``cutoff`` onward.

    The logistic regression uses the line, calendar and previous-hour features, so nothing leaks from the target hour
    or later.
    """
    dataset = checkpoint(_build_forecast_examples(landed))
    feature_columns = [
        name for name in dataset.columns if name not in ("hour_start", "disrupted")
    ]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    train_df, test_df = split_by_time(hasher.transform(dataset), "hour_start", cutoff)
    label = F.col("disrupted").cast("double")
    num_rows, base_rate = train_df.agg(F.count("*"), F.avg(label)).collect()[0]
    if base_rate in (None, 0.0, 1.0):
        return test_df.select(
            "line",
            "hour_start",
            "disrupted",
            F.lit(base_rate).cast("double").alias("probability"),
        )

    examples = train_df.select(
        F.xxhash64("line", "hour_start").alias("case"), "features", label.alias("label")
    )
    regression = LogisticRegression(
        regParam=3 / num_rows, standardization=False, maxIter=50, tol=1e-4
    )
    model = regression.fit(stage_training_data(examples, "case", rows=num_rows))
    # Round off floating-point noise caused by nondeterministic summation order across tasks.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(test_df).select(
        "line", "hour_start", "disrupted", probability.alias("probability")
    )

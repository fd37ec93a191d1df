"""Evaluate the models on held-out rows against baselines that always predict the training average."""

import csv
import json
import math
import random
from collections import Counter
from datetime import timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linepulse.ml import (
    clusters,
    features,
    forecasts,
    queries,
    status,
    themes,
    vocabulary,
)
from linepulse.sources.inputs import read_dataset
from linepulse.sql import OBSERVATIONS
from tests.support import (
    GOOD,
    MINOR,
    SEVERE,
    at,
    to_multiset,
    column,
    curated,
    create_df,
    landed,
    landed_row,
    run_sql,
)

TIME = at("2024-03-03 23:59")


def create_history_df(spark, rows):
    """Build curated records from (line, status, reason) rows, all with the same observation and ingestion time."""
    return curated(
        spark,
        [
            (n, "03/03/2024 23:59", *row, "5 min", "X to Y", TIME)
            for n, row in enumerate(rows)
        ],
    )


def compute_baseline_brier_score(train_counts, test_counts):
    priors = {
        label: count / train_counts.total() for label, count in train_counts.items()
    }
    sum_of_squares = sum(prior**2 for prior in priors.values())
    return (
        sum(
            count * (sum_of_squares - 2 * priors.get(label, 0) + 1)
            for label, count in test_counts.items()
        )
        / test_counts.total()
    )


@pytest.fixture(scope="module")
def real_history(spark, medium_data):
    return read_dataset(spark, medium_data, "curated_history")


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_category_indexing_and_one_hot_encoding(
    spark, fragmented, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(vocabulary, "BROADCAST_BYTES", broadcast_bytes)
    train_df = create_df(
        spark, "c string", [(value,) for value in ("c", "c", "b", "a", None, "")]
    )
    indexed_df = vocabulary.index_categories(
        train_df.union(create_df(spark, "c string", [("new",)])), ["c"], train_df
    )
    encoded = {
        row.c: (row.c_index, list(row.c_vec))
        for row in features.one_hot_encode(indexed_df, ["c"]).collect()
    }
    unknown_encodings = dict.fromkeys([None, "", "new"], (3, [0, 0, 0]))
    assert encoded == {
        "c": (0, [1, 0, 0]),
        "a": (1, [0, 1, 0]),
        "b": (2, [0, 0, 1]),
        **unknown_encodings,
    }


def test_feature_vectors_match_model_input(spark, awkward_data):
    records_df = read_dataset(spark, awkward_data, "curated_history")
    vocab = vocabulary.Vocabulary.fit(
        records_df.select(*features.categorical_features()), features.CATEGORY_COLUMNS
    )
    vectors = (
        features.add_features(records_df, "ingestion_timestamp", vocab)
        .select("record_id", "features")
        .collect()
    )
    nonzero_entries = (
        (key, index, float(x), len(v))
        for key, v in vectors
        for index, x in enumerate(v.toArray())
        if x
    )
    assert to_multiset(features.feature_vectors(records_df)) == to_multiset(
        nonzero_entries
    )


def test_assemble_features_raises_on_null_input(spark):
    with pytest.raises(Exception, match="null"):
        features.assemble_features(
            create_df(spark, "hour int", [(None,)]), ["hour"]
        ).collect()


@pytest.mark.parametrize("key", ["id", None])
def test_split_is_disjoint_proportional_and_independent_of_other_rows(spark, key):
    train_ids, test_ids = (
        set(column(split_df, "id"))
        for split_df in features.train_test_split(spark.range(5000), key)
    )
    assert train_ids | test_ids == set(range(5000)) and not train_ids & test_ids
    assert abs(len(test_ids) - 1000) <= 2 * math.sqrt(5000)
    _, shifted_test_df = features.train_test_split(
        spark.range(1000, 9000).repartition(5), key
    )
    assert {n for n in column(shifted_test_df, "id") if n < 5000} == {
        n for n in test_ids if n >= 1000
    }


def test_classify_status_beats_baseline_is_deterministic_and_exports_predictions(
    spark, real_history, tmp_path
):
    rows = status.classify_status(spark, real_history, str(tmp_path)).collect()
    held_out = {row.record_id: row for row in rows if row.held_out}
    labels = sorted(
        (counts := Counter(row.status for row in rows)),
        key=lambda label: (-counts[label], label),
    )
    assert all(
        labels[row.status_index] == row.status
        and (row.probability is None) != row.held_out
        for row in rows
    )
    brier_scores = []
    for row in held_out.values():
        assert len(row.probability) == len(labels) and sum(
            row.probability
        ) == pytest.approx(1)
        assert row.raw_prediction == pytest.approx(
            [50 * prob for prob in row.probability]
        )
        assert row.probability[row.prediction] == max(row.probability)
        brier_scores.append(
            sum(
                (prob - (n == row.status_index)) ** 2
                for n, prob in enumerate(row.probability)
            )
        )
    test_counts = Counter(row.status for row in held_out.values())
    assert np.mean(brier_scores) < 0.8 * compute_baseline_brier_score(
        counts - test_counts, test_counts
    )

    assert to_multiset(
        status.classify_status(spark, real_history.repartition(5), str(tmp_path))
    ) == to_multiset(rows)
    exported = [
        csv_row
        for file in Path(tmp_path).glob("*.csv")
        for csv_row in csv.DictReader(file.open())
    ]
    assert {
        int(csv_row["record_id"]): json.loads(csv_row["probability"])
        for csv_row in exported
    } == {record_id: row.probability for record_id, row in held_out.items()}
    assert (
        len(exported) == len(held_out)
        and json.loads(exported[0]["features"])["size"] > 4
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    records_df = create_history_df(spark, [("A", GOOD, "x")] * 200).withColumn(
        "status", F.when(features.is_held_out("record_id"), SEVERE).otherwise(GOOD)
    )
    scored_df = status.classify_status(spark, records_df, str(tmp_path)).where(
        "held_out"
    )
    assert set(to_multiset(scored_df.select("status_index", "probability"))) == {
        (1, (1.0, 0.0))
    }


def test_curate_and_classify_includes_appended_records(spark, small_data):
    report = queries.curate_and_classify(spark, small_data).collect()
    assert sum(row.records for row in report) > 3000
    test_counts = Counter({row.status: row.held_out for row in report})
    brier = (
        sum(row.brier * row.held_out for row in report if row.held_out)
        / test_counts.total()
    )
    assert brier < compute_baseline_brier_score(
        Counter({row.status: row.records for row in report}) - test_counts, test_counts
    )


def test_classify_status_supports_over_a_thousand_classes(spark, tmp_path):
    records_df = create_history_df(
        spark, [("A", f"status {n}", "x") for n in range(1200)]
    )
    scored_df = status.classify_status(
        spark, records_df, str(tmp_path), trees=2, max_depth=2
    ).where("held_out")
    assert set(
        column(scored_df.select(F.size("probability").alias("classes")), "classes")
    ) == {1200}


def test_score_new_records_includes_unlabelled_rows_and_has_high_auc(
    spark, medium_data
):
    scores = queries.score_new_records(spark, medium_data).toPandas()
    assert (
        scores.status.isna().any()
        and scores.confidence.ge(scores.good_probability).all()
    )
    labelled = scores[~scores.status.isin([None, "", "N/A"])]
    is_good = labelled.status == GOOD
    ranks = labelled.good_probability.rank()
    assert (ranks[is_good].mean() - (is_good.sum() + 1) / 2) / (~is_good).sum() > 0.9


def test_backtest_counts_reconcile_and_model_beats_baseline(spark, real_history):
    report = status.backtest_status_classifier(
        real_history, queries.HISTORY_CUTOFF
    ).collect()
    train_counts, test_counts = (
        Counter({row.status: row[name] for row in report})
        for name in ("train_rows", "test_rows")
    )
    assert train_counts + test_counts == Counter(
        column(features.filter_labelled_records(real_history), "status")
    )
    assert sum(row.predicted for row in report) == test_counts.total()
    assert all(
        row.precision == (row.correct / row.predicted if row.predicted else None)
        for row in report
    )
    brier = (
        sum(row.brier * row.test_rows for row in report if row.test_rows)
        / test_counts.total()
    )
    assert brier < 0.8 * compute_baseline_brier_score(train_counts, test_counts)


def test_good_service_probability_tracks_observed_frequency(spark, real_history):
    bands = (
        status.forest_calibration(real_history, queries.HISTORY_CUTOFF)
        .orderBy("band_start")
        .collect()
    )
    _, test_df = features.split_by_time(
        features.filter_labelled_records(real_history),
        "observed_at",
        queries.HISTORY_CUTOFF,
    )
    assert sum(band.records for band in bands) == test_df.count()
    assert all(
        band.band_start <= band.mean_probability <= band.band_start + 0.1
        for band in bands
    )
    assert bands[0].good_share < 0.2 and bands[-1].good_share > 0.9


def test_tuning_scores_every_row_once_per_parameter_combination(spark, small_data):
    records_df = read_dataset(spark, small_data, "curated_history")
    report = status.tune_status_forest(records_df).collect()
    counts = Counter(column(features.filter_labelled_records(records_df), "status"))
    assert sorted(row[:3] for row in report) == [
        (t, d, counts.total()) for t in (20, 50) for d in (5, 10, 15)
    ]
    (best,) = (row for row in report if row.best)
    assert (
        best.brier
        == min(row.brier for row in report)
        < compute_baseline_brier_score(counts, counts)
    )


def test_reason_classifier_beats_majority_class_baseline(spark, medium_data):
    scored = queries.classify_by_reason_words(spark, medium_data).toPandas()
    assert (scored.status == scored.predicted_status).mean() > (
        scored.status == GOOD
    ).mean() + 0.1


def test_reason_classifier_handles_unseen_text(spark):
    train_df = create_history_df(
        spark, [("A", GOOD, None)] * 9 + [("A", SEVERE, "Signal fault at Elm")] * 5
    )
    test_df = create_history_df(
        spark, [("A", MINOR, "SIGNAL fault, again!"), ("A", MINOR, "?!")]
    ).withColumn("timedetails", F.lit("01/09/2024 00:00"))
    scored_df = forecasts.classify_by_reason_words(
        train_df.union(test_df), queries.HISTORY_CUTOFF
    )
    assert to_multiset(scored_df) == to_multiset([(0, MINOR, SEVERE), (1, MINOR, GOOD)])


def test_reason_classifier_uses_rarest_word_in_large_vocabulary(spark):
    common_word_rows = [
        ("A", GOOD, " ".join(f"w{n}" for n in range(start, start + 1000)))
        for start in range(0, 70_000, 1000)
    ]
    null_reason_rows = [("A", SEVERE, None)] * 200 + [("A", MINOR, None)] * 210
    train_df = create_history_df(
        spark,
        [
            *common_word_rows,
            *common_word_rows,
            *null_reason_rows,
            ("A", SEVERE, "landslip"),
        ],
    )
    test_df = create_history_df(spark, [("A", MINOR, "landslip landslip")]).withColumn(
        "timedetails", F.lit("01/09/2024 00:00")
    )
    scored_df = forecasts.classify_by_reason_words(
        train_df.union(test_df), queries.HISTORY_CUTOFF
    )
    assert column(scored_df, "predicted_status") == [SEVERE]


def test_delay_predictions_beat_median_baseline(spark, medium_data):
    scored = queries.predict_delay_minutes(spark, medium_data).toPandas()
    delays = scored.delay_minutes
    assert scored.predicted_minutes.ge(0).all()
    assert (scored.predicted_minutes - delays).abs().mean() < 0.7 * (
        delays - delays.median()
    ).abs().mean()


def test_forecast_beats_base_rate_without_target_leakage(spark, medium_data):
    records_df = read_dataset(spark, medium_data, "status_records")
    change_start = at("2025-03-15 12:00")
    scored = (
        forecasts.forecast_next_hour(records_df, queries.LANDED_CUTOFF)
        .toPandas()
        .set_index(["line", "hour_start"])
    )
    assert (
        (scored.probability - scored.disrupted) ** 2
    ).mean() < 0.7 * scored.disrupted.var()

    in_changed_period = F.try_to_timestamp(
        "timedetails", F.lit("dd/MM/yyyy HH:mm")
    ) >= F.lit(str(change_start))
    altered_status = F.when(
        in_changed_period & (F.col("status") == GOOD), SEVERE
    ).otherwise(F.col("status"))
    altered_df = records_df.withColumn("status", altered_status)
    rescored = (
        forecasts.forecast_next_hour(altered_df, queries.LANDED_CUTOFF)
        .toPandas()
        .set_index(["line", "hour_start"])
    )
    abs_diff = (rescored.probability - scored.probability).abs()
    unaffected_mask = abs_diff.index.get_level_values("hour_start") <= change_start
    assert abs_diff[unaffected_mask].max() < 1e-9 < abs_diff[~unaffected_mask].max()


def generate_hourly_pattern_rows(line, disrupted_hours, rng):
    times = (at("2025-01-01") + timedelta(hours=hour) for hour in range(120))
    return [
        landed_row(
            f"{time:%d/%m/%Y %H:%M}",
            line,
            SEVERE if time.hour in disrupted_hours and rng.random() < 0.8 else GOOD,
        )
        for time in times
    ]


def test_lines_cluster_by_hourly_disruption_profile(spark):
    rng = random.Random(2)
    disrupted_hours = [range(6, 10), range(16, 20), range(0, 4)]
    rows = [
        row
        for n in range(9)
        for row in generate_hourly_pattern_rows(f"L{n}", disrupted_hours[n % 3], rng)
    ]
    rows.append(landed_row("01/01/2025 00:00", "rare"))
    assignments = (
        clusters.cluster_line_profiles(landed(spark, rows)).orderBy("line").collect()
    )
    assert [(row.records, row.cluster) for row in assignments] == [
        (120, n % 3) for n in range(9)
    ]
    profiles = (
        np.array([row[2] == SEVERE for row in rows[:-1]]).reshape(9, 5, 24).mean(axis=1)
    )
    distances = [
        np.linalg.norm(profiles[n] - profiles[n % 3 :: 3].mean(axis=0))
        for n in range(9)
    ]
    assert [row.distance for row in assignments] == pytest.approx(distances)


def test_each_line_is_assigned_to_nearest_centroid(spark, medium_data):
    _, rows = run_sql(
        f"SELECT line, hour(observed_at), disrupted FROM {OBSERVATIONS}", medium_data
    )
    observations = pd.DataFrame(rows, columns=["line", "hour", "disrupted"])
    line_stats = (
        observations.groupby("line").disrupted.agg(["mean", "size"]).query("size >= 50")
    )
    hourly_rates = observations.pivot_table("disrupted", "line", "hour").reindex(
        line_stats.index, columns=range(24)
    )
    profiles = hourly_rates.apply(lambda rates: rates.fillna(line_stats["mean"]))

    assignments = (
        queries.cluster_line_profiles(spark, medium_data)
        .toPandas()
        .set_index("line")
        .loc[profiles.index]
    )
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(assignments.cluster.unique()) == [0, 1, 2] and list(
        assignments.cluster
    ) == list(distances.argmin(axis=1))
    assert list(assignments.distance) == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("profiles", [1, 2])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, profiles):
    rows = [
        row
        for n in range(4)
        for row in generate_hourly_pattern_rows(
            f"L{n}", range(12 * (n % profiles)), random.Random(1)
        )
    ]
    result_df = clusters.cluster_line_profiles(landed(spark, rows)).select(
        "line", "cluster", "distance"
    )
    assert to_multiset(result_df) == to_multiset(
        (f"L{n}", n % profiles, 0.0) for n in range(4)
    )


def test_themes_group_by_cause_not_station(spark):
    stations = ["Elm", "Oak", "Ash", "Fir"]
    cause_counts = {"Signal fault": 9, "Water over the rails": 5, "Too few staff": 2}
    reasons = [
        f"{cause} at {station}" for cause in cause_counts for station in stations
    ]
    rows = [
        ("A", MINOR, reason)
        for reason in reasons
        for _ in range(cause_counts[reason[:-7]])
    ]
    records_df = create_history_df(
        spark,
        [*rows, ("A", MINOR, '"SIGNAL fault"'), ("A", MINOR, "?!"), ("A", GOOD, "N/A")],
    )
    themes_df = themes.reason_themes(
        records_df.withColumn("route", F.lit("Elm Oak to Ash Fir"))
    )
    expected = {
        reason: list(cause_counts).index(reason[:-7]) + 1 for reason in reasons
    } | {"SIGNAL fault": 1, "?!": 0}
    assert dict(themes_df.select("reason", "theme").collect()) == expected
    assert dict(themes_df.select("theme", "theme_words").collect())[1] == "fault signal"


def test_themes_cover_high_cardinality_reasons_and_are_deterministic(spark, fragmented):
    tags = ["".join(letters) for letters in product("bcdfghjklmnpq", repeat=3)]
    rows = [("A", MINOR, f"Signal fault {tag}") for tag in tags[:1100]] * 3
    rows += [("A", MINOR, f"Flooded tunnel {tag}x") for tag in tags[:1100]] * 2
    themes_df = themes.reason_themes(create_history_df(spark, rows))
    assert (
        to_multiset(
            themes_df.select(F.substring("reason", 1, 5), "theme_words").where(
                "theme > 0"
            )
        ).total()
        == 2200
    )
    assert all(row.reason.split()[1] in row.theme_words for row in themes_df.collect())
    assert to_multiset(
        themes.reason_themes(create_history_df(spark, rows[::-1]).repartition(3))
    ) == to_multiset(themes_df)


@pytest.mark.parametrize("size", [1, 3])
def test_scores_are_well_formed_for_a_tiny_history(spark, tmp_path, size):
    train_df, test_df = features.train_test_split(
        create_history_df(spark, [("A", GOOD, "x")] * 99), "record_id"
    )
    records_df = (
        test_df.orderBy("record_id")
        .limit(1)
        .union(train_df.orderBy("record_id").limit(size - 1))
    )
    scored_row = (
        status.classify_status(spark, records_df, str(tmp_path))
        .where("held_out")
        .first()
    )
    assert (
        scored_row.raw_prediction,
        scored_row.probability,
        scored_row.prediction,
    ) == ([50.0], [1.0], 0)


def test_models_train_on_a_single_record(spark):
    train_df = create_history_df(spark, [("A", SEVERE, "x")])
    records_df = train_df.union(
        train_df.withColumn("timedetails", F.lit("01/09/2024 00:00"))
    )
    assert (
        forecasts.classify_by_reason_words(records_df, queries.HISTORY_CUTOFF)
        .first()
        .predicted_status
        == SEVERE
    )
    prediction = forecasts.predict_delay_minutes(
        records_df, queries.HISTORY_CUTOFF
    ).first()
    assert prediction.predicted_minutes == pytest.approx(5)

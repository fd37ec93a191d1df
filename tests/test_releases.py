"""Test the data mart, write-audit-publish loads and model promotion, which must leave readers a consistent state."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from linepulse.functions.times import parse_day_first, parse_year_first
from linepulse.ml import promotion, queries
from linepulse.ml.features import filter_labelled_records
from linepulse.plans.loads import full_load
from linepulse.plans.mart import build_status_mart
from linepulse.plans.publishing import audit_and_publish, publish_query
from linepulse.sources.catalog import catalog_scan
from linepulse.sources.inputs import read_dataset
from linepulse.sources.jdbc import jdbc_append
from tests.support import (
    GOOD,
    SEVERE,
    at,
    to_multiset,
    column,
    curated,
    source_rows,
    stopped_while_writing,
    run_with_crash_at,
)


def records(spark, id_line_pairs, month=3, status=GOOD):
    rows = [
        (
            n,
            f"01/{month:02}/2024 10:00",
            line,
            status,
            None,
            "'5 min'",
            "r",
            at("2024-01-01"),
        )
        for n, line in id_line_pairs
    ]
    return curated(spark, rows)


@pytest.mark.parametrize("killed_in", ["facts_line", "facts"])
def test_mart_surrogate_keys_are_stable_across_crashes_and_reruns(
    spark, workspace, killed_in
):
    target = workspace.table("facts")
    second_batch_df = records(spark, [(9, "a"), (7, "B"), (8, "c"), (6, "d"), (5, "")])
    build_status_mart(spark, records(spark, [(3, "A"), (1, "B"), (2, "N/A")]), target)
    with stopped_while_writing(workspace.table(killed_in)):
        build_status_mart(spark, second_batch_df, target)
    build_status_mart(spark, second_batch_df, target)
    line_keys = {1: 1, 2: 0, 3: 2, 5: 0, 6: 3, 7: 1, 8: 4, 9: 5}
    assert to_multiset(spark.table(target)) == to_multiset(
        (n, at("2024-03-01 10:00"), key, 1, 0, 1, 5) for n, key in line_keys.items()
    )
    assert to_multiset(spark.table(f"{target}_line")) == to_multiset(
        enumerate([None, "B", "A", "d", "c", "a"])
    )


def test_load_is_published_only_if_audit_passes(spark, workspace, database):
    target = workspace.table("published")
    assert audit_and_publish(spark, source_rows(spark, []), target).first()[:5] == (
        0,
        0,
        False,
        0,
        None,
    )
    ten_percent_invalid_df = source_rows(spark, range(9)).union(
        source_rows(spark, [9], time="soon")
    )
    assert audit_and_publish(
        spark, ten_percent_invalid_df, target, parse_year_first
    ).first()[:5] == (10, 1, True, 10, 9)
    failed_audit = audit_and_publish(
        spark, source_rows(spark, [50]), target, parse_day_first
    ).first()
    assert failed_audit[:5] == (1, 1, False, 10, 9) and column(
        spark.table(failed_audit.version), "uid"
    ) == [50]
    jdbc_append(source_rows(spark, range(20)), database, "log")
    report_df = publish_query(
        spark, database, 'SELECT * FROM log WHERE "uid" > 16', target, parse_year_first
    )
    assert report_df.first()[:5] == (3, 0, True, 3, 19)


@pytest.mark.parametrize("keys_per_block", [None, 2])
def test_existing_table_is_preserved_as_first_version(spark, workspace, keys_per_block):
    target = workspace.table("`select`")
    full_load(
        spark,
        source_rows(spark, range(3)),
        target,
        parse_year_first,
        keys_per_block=keys_per_block,
    )
    assert audit_and_publish(spark, source_rows(spark, [7]), target).first()[:5] == (
        1,
        1,
        False,
        3,
        2,
    )
    assert audit_and_publish(
        spark, source_rows(spark, [7]), target, parse_year_first
    ).first()[:5] == (1, 0, True, 1, 7)
    [backup_table] = spark.catalog.listTables(workspace.database, "select_before_*")
    assert sorted(column(spark.table(workspace.table(backup_table.name)), "uid")) == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("first_load", [audit_and_publish, full_load])
def test_failed_or_interrupted_publish_leaves_target_consistent(
    spark, workspace, first_load
):
    old_df = source_rows(spark, range(3))
    new_df = source_rows(spark, range(10, 20)).withColumn("desk", F.lit("north"))
    for crash_step in count():
        target = workspace.table(f"t{crash_step}")
        first_load(spark, old_df, target, parse_year_first)
        original_rows = to_multiset(spark.table(target))
        if not crash_step:
            with pytest.raises(Exception, match="made-up failure"):
                audit_and_publish(
                    spark,
                    new_df.where(F.isnull(F.raise_error("made-up failure"))),
                    target,
                )
        if not run_with_crash_at(
            crash_step,
            lambda: audit_and_publish(spark, new_df, target, parse_year_first),
        ):
            break
        if spark.catalog.tableExists(target):
            assert to_multiset(spark.table(target)) == original_rows
        else:
            assert first_load is full_load and sorted(
                column(catalog_scan(spark, target), "uid")
            ) == list(range(10, 20))
            assert (
                audit_and_publish(spark, old_df, target, parse_year_first)
                .first()
                .target_rows
                == 3
            )
    assert crash_step >= 4 and column(spark.table(target), "desk") == ["north"] * 10


def test_candidate_is_promoted_only_if_it_beats_serving_model(spark, workspace):
    registry_path = workspace.path("models")
    march_df = records(spark, [(1, "A")], 3, GOOD)
    april_df = records(spark, [(n, "A") for n in range(2, 40)], 4, SEVERE)

    def retrain(cutoff, held_out_status):
        history_df = march_df.union(april_df).union(
            records(spark, [(99, "A")], 9, held_out_status)
        )
        report_df = promotion.retrain_and_promote(
            spark, history_df, registry_path, at(cutoff), trees=3
        )
        return report_df.where("record_id = 99").first()[-2:]

    assert retrain("2024-01-01", GOOD) == (False, None)
    assert retrain("2024-04-01", GOOD) == (True, GOOD)
    assert retrain("2024-05-01", GOOD) == (False, GOOD)
    assert retrain("2024-05-01", SEVERE) == (True, SEVERE)
    assert promotion.get_serving_version(spark, registry_path).number == 2


def test_candidate_beats_class_prior_baseline(spark, medium_data):
    comparison = queries.retrain_and_promote(spark, medium_data).toPandas()
    train_df = filter_labelled_records(
        read_dataset(spark, medium_data, "curated_history")
    ).where("observed_at < '2024-08-01'")
    priors = train_df.select("status").toPandas().status.value_counts(normalize=True)
    baseline_brier = (
        (priors**2).sum() + 1 - 2 * comparison.status.map(priors).fillna(0).mean()
    )
    assert len(comparison) >= 200 and comparison.candidate_brier.mean() < baseline_brier

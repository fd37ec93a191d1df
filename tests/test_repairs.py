import pytest
from pyspark.sql import functions as F

from linepulse.plans.repairs import (
    impute_with_group_mode,
    repair_landed_records,
    apply_repairs,
)
from linepulse.sources.inputs import read_dataset
from tests.support import GOOD, MINOR, to_multiset, landed, landed_row


def test_only_valid_timestamps_in_known_formats_are_normalized(spark):
    repairable = [
        " 05/03/2024 10:07 ",
        "5/3/2024 10:07",
        "2024/3/05 10:07:59Z",
        "2024-03-05T10:07Z",
        "05/03/2024 10:07:00",
    ]
    unchanged = [
        "05/03/2024 10:07",
        "30/2/2024 10:07",
        "2024-3-5T10:07",
        "2024-03-05 10:07",
        "05/03/2024 10:07:60",
        None,
    ]
    unchanged += [
        "2024-03-05T10:07:00.5Z",
        "5/3/2024 1:07",
        "05/03/2024T10:07",
        "\t05/03/2024 10:07",
        "5/3/24 10:07",
    ]
    result_df = apply_repairs(
        landed(spark, list(map(landed_row, repairable + unchanged)))
    )
    expected = [(time, "05/03/2024 10:07", "timedetails") for time in repairable] + [
        (time, time, None) for time in unchanged
    ]
    assert to_multiset(
        result_df.select("old_timedetails", "timedetails", "repaired")
    ) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_repairs_are_chained_and_recorded_in_change_log(
    spark, fragmented, workspace, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("linepulse.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    rows = [landed_row("05/03/2024 10:07", "A", MINOR, route='"X to Y"')] * 9 + [
        landed_row("05/03/2024 10:59", "B")
    ]
    rows += [landed_row("05/03/2024 11:00", "A", GOOD, route="split")] * 8 + [
        landed_row(None, "B", route="split")
    ]
    rows += [landed_row("2024/3/5 10:30", "N/A", ""), landed_row("soon", "A", None)]
    rows += [landed_row(None, "", route="split")]
    repaired_df = repair_landed_records(
        spark,
        landed(spark, rows),
        workspace.table("repaired"),
        workspace.table("changes"),
    )
    repaired_row = (
        *landed_row("05/03/2024 10:30", "A", MINOR),
        "timedetails,line,status",
    )
    assert to_multiset(repaired_df) == to_multiset(
        [*((*row, None) for row in rows if row[1] != "N/A"), repaired_row]
    )
    change_log_row = (*repaired_row[:-1], "2024/3/5 10:30", "N/A", "", repaired_row[-1])
    assert to_multiset(spark.table(workspace.table("changes"))) == to_multiset(
        [change_log_row]
    )


def test_repairs_are_idempotent(spark, workspace, medium_data):
    target_table = workspace.table("repaired")
    changes_table = workspace.table("changes")
    repair_landed_records(
        spark,
        read_dataset(spark, medium_data, "status_records"),
        target_table,
        changes_table,
    )
    assert spark.table(changes_table).count() > 100
    assert (
        repair_landed_records(spark, target_table, target_table, changes_table)
        .filter("repaired IS NOT NULL")
        .isEmpty()
    )


def test_imputation_does_not_shuffle_non_null_rows_when_too_large_to_broadcast(
    spark, fragmented, monkeypatch
):
    monkeypatch.setattr("linepulse.operators.joins.BROADCAST_BYTES", 0)
    status_col = F.when(F.col("id") % 10 > 0, F.floor(F.col("id") / 10).cast("string"))
    records_df = spark.range(2000, numPartitions=20).withColumn("status", status_col)
    imputed_df = impute_with_group_mode(records_df, "status", F.floor(F.col("id") / 10))
    rows = imputed_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [(n, str(n // 10)) for n in range(2000)]
    assert all(row.task == row.id // 100 for row in rows if row.id % 10)

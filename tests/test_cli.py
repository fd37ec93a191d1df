import os
import subprocess
import sys
from pathlib import Path

import pytest

import linepulse
from linepulse import cli
from linepulse.sources.jdbc import jdbc_append
from tests.support import (
    FAST_JVM_OPTIONS,
    at,
    to_multiset,
    column,
    landed,
    landed_row,
    source_rows,
)


def run_cli(spark, command):
    cli.run(spark, cli.build_parser().parse_args(command.split()))


@pytest.mark.parametrize(
    "function", cli.COMMANDS, ids=lambda function: function.__name__
)
def test_command_help_includes_docstring_summary(function, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([function.__name__.replace("_", "-"), "--help"])
    assert function.__doc__.splitlines()[0] in capsys.readouterr().out


def test_full_and_incremental_load_from_jdbc(spark, workspace, database):
    jdbc_append(source_rows(spark, range(3)), database, "snapshot")
    jdbc_append(source_rows(spark, range(5)), database, "increments")
    options = (
        f"--target {workspace.table('t')} --db-url {database.url} --db-key uid --show 0"
    )
    run_cli(
        spark, f"full-load --source database:snapshot --parse-time year_first {options}"
    )
    run_cli(spark, f"incremental-load --source database:increments {options}")
    assert to_multiset(
        spark.table(workspace.table("t")).select("uid", "timestamp")
    ) == to_multiset((uid, at("2024-03-05 10:07")) for uid in range(5))


def test_reports_are_printed_or_saved(spark, workspace, small_data, capsys):
    records_path = f"{small_data}/status_records.parquet"
    output_table = workspace.table("top")
    run_cli(
        spark,
        f"top-reasons-per-line --landed {records_path} --top 2 --save-as {output_table} --show 0",
    )
    assert set(column(spark.table(output_table), "place")) == {1, 2}
    run_cli(
        spark,
        f"load-marks --tables {output_table}=place {workspace.table('absent')}=uid",
    )
    assert capsys.readouterr().out.count("workspace_") == 2


def test_stream_processes_available_data_and_exits(spark, workspace):
    landed(spark, [landed_row("01/01/2025 10:00")] * 2).write.parquet(
        workspace.path("in")
    )
    options = (
        f"--source {workspace.path('in')} --checkpoint {workspace.path('checkpoint')}"
    )
    run_cli(spark, f"stream-curate-records {options} --target {workspace.table('t')}")
    assert column(spark.table(workspace.table("t")), "record_id") == [1]


def test_separate_processes_share_tables_via_hive_metastore(small_data, tmp_path):
    """Uses Spark's embedded metastore, which is stored in the working directory."""
    env = os.environ | {
        "PYTHONPATH": str(Path(linepulse.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false "
        f"--conf spark.checkpoint.dir={tmp_path}/shared --driver-java-options '{FAST_JVM_OPTIONS}' pyspark-shell",
    }

    def run_subprocess(command):
        args = [sys.executable, "-m", "linepulse", *command.split()]
        return subprocess.run(
            args, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
        )

    summary_command = f"incremental-daily-summary --source {small_data}/status_increments.parquet --target summary --show 999"
    first_run = run_subprocess(summary_command)
    second_run = run_subprocess(summary_command)
    assert first_run.returncode == second_run.returncode == 0, (
        first_run.stderr + second_run.stderr
    )
    assert "Good Service" in first_run.stdout
    assert sorted(first_run.stdout.splitlines()) == sorted(
        second_run.stdout.splitlines()
    )
    assert (
        run_subprocess(
            f"append-load --source {small_data}/status_snapshot.parquet --target absent"
        ).returncode
        != 0
    )

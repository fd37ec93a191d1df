"""Test each streaming job against a plain Python reference, using multiple batches and one mid-write failure."""

import random
import shutil
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from linepulse.functions.times import parse_day_first
from linepulse.ml.status import train_status_forest
from linepulse.sources.catalog import catalog_scan
from linepulse.streaming import board, confirmations, health, ingest, windows
from linepulse.streaming.batches import ID_BLOCK_COLUMN, PERIOD_COLUMN, StreamSettings
from tests.support import (
    GOOD,
    MINOR,
    SEVERE,
    at,
    to_multiset,
    column,
    feed,
    landed,
    landed_row,
    stopped_while_writing,
)

START = at("2025-03-29 22:00")
MINUTE = timedelta(minutes=1)


def record(minute, line="A", status=SEVERE, lag=0, delay="N/A"):
    event_time = START + minute * MINUTE
    return landed_row(
        f"{event_time:%d/%m/%Y %H:%M}",
        line,
        status,
        delay=delay,
        landed_at=event_time + lag * MINUTE,
    )


def message(message_id, second, line="A", status=SEVERE):
    return (
        message_id,
        line,
        [f'["{status}"]'],
        f"{START + timedelta(seconds=second):%Y-%m-%dT%H:%M:%S}.5Z",
        START,
    )


@pytest.fixture
def records():
    """Four hours of shuffled records spanning midnight and a DST transition, with duplicates and invalid rows."""
    rng = random.Random(11)
    rows = [
        record(
            rng.randrange(240),
            rng.choice("AAAAAAB"),
            rng.choice([GOOD, MINOR, SEVERE, SEVERE]),
            rng.choice([-5, 0, 120, 121]),
            f"{rng.randrange(9)} min",
        )
        for _ in range(90)
    ]
    rows += [
        *rows[:10],
        landed_row("soon", status=SEVERE),
        record(5, line=None),
        record(5, status="N/A"),
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture
def messages():
    """Messages in ID order but only roughly in event-time order, with tied timestamps and late duplicates."""
    rng = random.Random(12)
    rows = [
        message(
            n,
            60 * (2 * n + rng.randrange(-9, 9)) + rng.choice([0, 1]),
            rng.choice("AAB"),
            status,
        )
        for n, status in enumerate(rng.choices([GOOD, MINOR, SEVERE], k=120))
    ]
    return [
        *rows,
        *rows[:25],
        (500, "A", [GOOD], "not set", START),
        (501, "A", [], "2026-01-01T00:00:00", START),
    ]


def parse_valid_records(rows):
    for raw_time, line, status, _, delay, _, landed_at in rows:
        if raw_time != "soon" and line and status != "N/A":
            yield line, status, datetime.strptime(
                raw_time, "%d/%m/%Y %H:%M"
            ), delay, landed_at


def parse_valid_messages(rows):
    return sorted(
        {
            (row[0], row[1], row[2][0][2:-2], at(row[3][:19]))
            for row in rows
            if row[0] < 500
        }
    )


def thirds(rows):
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


class StreamHarness:
    """Run a streaming job with its source directories, target table and optional secondary table."""

    def __init__(self, spark, workspace, job, *df_factories, second_table=False):
        self.spark = spark
        self.job = job
        self.makers = df_factories
        self.folders = [
            workspace.path(f"source{index}") for index in range(len(df_factories))
        ]
        self.target = workspace.table("target")
        self.second = workspace.table("second")
        self.tables = [self.target, self.second] if second_table else [self.target]
        self.settings = StreamSettings(
            workspace.path("checkpoint"),
            max_files=1 if len(df_factories) == 1 else None,
        )

    def deliver(self, *batches):
        for create_df, folder, rows in zip(self.makers, self.folders, batches):
            create_df(self.spark, rows).coalesce(1).write.parquet(folder, mode="append")
        return self

    def run(self):
        self.job(
            self.spark, *self.folders, *self.tables, self.settings
        ).awaitTermination()
        return catalog_scan(self.spark, self.target).drop(
            PERIOD_COLUMN, ID_BLOCK_COLUMN
        )

    def run_in_thirds(self, *datasets, killed_in=None):
        """Process the input in three batches; the second fails mid-write and is recovered in the final run."""
        first, second, third = zip(*map(thirds, datasets))
        self.deliver(*first).run()
        with stopped_while_writing(
            killed_in or self.target, error=StreamingQueryException
        ):
            self.deliver(*second).run()
        return self.deliver(*third).run()


def test_imports_each_export_exactly_once(spark, workspace, tmp_path):
    target = workspace.table("t")
    rejects = workspace.table("r")
    settings = StreamSettings(workspace.path("checkpoint"))

    def write_and_import(name):
        lines = [
            "line,timestamp,status,reason,delay_time,route",
            *["A,t"] * 10,
            'made-up "damage',
        ]
        (tmp_path / name).write_text("\n".join(lines))
        ingest.stream_import_exports(
            spark, str(tmp_path), target, settings, rejects
        ).awaitTermination()

    write_and_import("b.csv")
    with stopped_while_writing(target, error=StreamingQueryException):
        write_and_import("a.csv")
    write_and_import("c.csv")
    names = ("a.csv", "b.csv", "c.csv")
    assert to_multiset(
        spark.table(target).select("file_name", "timestamp", "line")
    ) == to_multiset([(n, "t", "A") for n in names] * 10)
    assert sorted(column(spark.table(rejects), "file_name")) == list(names)


def test_stores_each_message_exactly_once(spark, workspace, messages):
    result_df = StreamHarness(
        spark, workspace, ingest.stream_normalize_feed, feed
    ).run_in_thirds(messages)
    expected = [
        (*row[:3], f"{row[3]:%d/%m/%Y %H:%M:%S}", START)
        for row in parse_valid_messages(messages)
    ]
    assert to_multiset(result_df) == to_multiset(
        [*expected, (501, "A", None, "01/01/2026 00:00:00", START)]
    )


def test_curation_deduplicates_records_and_assigns_sequential_ids(
    spark, workspace, records
):
    result_df = StreamHarness(
        spark, workspace, ingest.stream_curate_records, landed
    ).run_in_thirds(records)
    distinct = {row[:6] for row in records}
    assert to_multiset(
        result_df.drop("record_id", "ingestion_timestamp")
    ) == to_multiset(distinct)
    assert sorted(column(result_df, "record_id")) == list(range(1, len(distinct) + 1))


def corrupt_partition(workspace, partition):
    """Corrupt a partition's files so that any job reading them fails, and return their modification times."""
    files = list(Path(workspace.path("tables")).glob(f"{partition}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made-up damage")
    return {file: file.stat().st_mtime_ns for file in files}


def test_old_message_does_not_scan_unrelated_id_blocks(spark, workspace):
    stream = StreamHarness(spark, workspace, ingest.stream_normalize_feed, feed)
    stream.settings = replace(stream.settings, ids_per_block=10)
    stream.deliver([message(n, n) for n in range(30)]).run()
    corrupt_partition(workspace, "target/id_block=1")
    stream.deliver([message(0, 0), message(29, 29), message(30, 30)]).run()
    readable_df = catalog_scan(spark, stream.target).filter("id_block != 1")
    assert sorted(column(readable_df, "message_id")) == [*range(10), *range(20, 31)]


def test_old_record_does_not_scan_unrelated_date_partitions(spark, workspace):
    stream = StreamHarness(spark, workspace, ingest.stream_curate_records, landed)
    day = 24 * 60
    stream.deliver([record(0), record(day), record(2 * day)]).run()
    stream.deliver([record(2 * day + 1)]).run()
    corrupt_partition(workspace, "target_known/period=2025-03-30")
    result_df = stream.deliver(
        [record(0), record(1), record(2 * day + 1), record(2 * day + 2)]
    ).run()
    assert sorted(column(result_df, "record_id")) == [1, 2, 3, 4, 5, 6]


def test_old_observation_is_matched_within_its_date_partition(spark, workspace):
    stream = StreamHarness(
        spark,
        workspace,
        confirmations.stream_confirm_disruptions,
        landed,
        feed,
        second_table=True,
    )
    day = 24 * 60
    minutes = (0, 30, day, 2 * day)
    stream.deliver(
        list(map(record, minutes)),
        [message(n, 60 * minute) for n, minute in enumerate(minutes)],
    ).run()
    corrupt_file_mtimes = corrupt_partition(workspace, "*/period=2025-03-30")
    stream.deliver([record(2 * day - 1)], [message(9, 900)]).run()
    readable_df = (
        catalog_scan(spark, stream.target)
        .filter("period != DATE '2025-03-30'")
        .orderBy("observed_at")
    )
    assert column(readable_df, "confirmations") == [2, 1, 1, 1]
    assert corrupt_file_mtimes == {
        file: file.stat().st_mtime_ns for file in corrupt_file_mtimes
    }


def test_status_changes_handle_out_of_order_files_and_quarantine_late_messages(
    spark, workspace
):
    stream = StreamHarness(
        spark, workspace, board.stream_status_changes, feed, second_table=True
    )
    changes = [message(n, n, status=(GOOD, SEVERE)[n % 2]) for n in range(5)]
    assert sorted(
        column(stream.deliver(changes[3:]).deliver(changes[1:3]).run(), "message_id")
    ) == [1, 2, 3, 4]
    assert stream.deliver(changes[:1]).run().count() == 4
    assert column(spark.table(f"{stream.target}_set_aside"), "message_id") == [0]


def test_feed_health_keeps_counting_after_far_future_arrival_time(spark, workspace):
    stream = StreamHarness(spark, workspace, health.stream_feed_health, feed)
    for message_id, received_at in enumerate([START, at("2099-01-01"), START, None]):
        stream.deliver([(*message(message_id, 0)[:4], received_at)])
    assert to_multiset(stream.run().select("hour_start", "deliveries")) == to_multiset(
        [(START, 2), (at("2099-01-01"), 1), (None, 1)]
    )


def test_current_status_is_latest_by_event_time(spark, workspace, messages):
    random.Random(1).shuffle(messages)
    result_df = StreamHarness(
        spark, workspace, board.stream_current_status, feed
    ).run_in_thirds(messages)
    by_time = sorted(parse_valid_messages(messages), key=lambda row: (row[3], row[0]))
    assert to_multiset(result_df) == to_multiset(
        {
            line: (line, status, event_time, message_id)
            for message_id, line, status, event_time in by_time
        }.values()
    )


@pytest.mark.parametrize("killed_in", ["target", "second"])
def test_status_changes_ignore_stale_and_duplicate_messages(
    spark, workspace, messages, killed_in
):
    stream = StreamHarness(
        spark, workspace, board.stream_status_changes, feed, second_table=True
    )
    expected, latest_by_line = [], {}
    for message_id, line, status, event_time in parse_valid_messages(messages):
        prev_status, prev_time = latest_by_line.get(line, (None, event_time))
        if event_time >= prev_time:
            latest_by_line[line] = status, event_time
            expected += [(message_id, line, event_time, prev_status, status)] * (
                prev_status != status
            )
    assert to_multiset(
        stream.run_in_thirds(messages, killed_in=workspace.table(killed_in))
    ) == to_multiset(expected)


@pytest.mark.parametrize("killed_in", ["target", "second"])
def test_hourly_counts_quarantine_late_records(spark, workspace, records, killed_in):
    stream = StreamHarness(
        spark, workspace, windows.stream_hourly_status_counts, landed, second_table=True
    )
    result_df = stream.run_in_thirds(records, killed_in=workspace.table(killed_in))
    rows = list(parse_valid_records(records))
    on_time = [row for row in rows if row[4] <= row[2] + 120 * MINUTE]
    counts = Counter(
        (line, status, event_time.replace(minute=0))
        for line, status, event_time, *_ in on_time
    )
    assert to_multiset(result_df) == to_multiset(
        (*key, count) for key, count in counts.items()
    )
    assert spark.table(stream.second).count() == len(rows) - counts.total() > 0


@pytest.mark.parametrize("killed_in", ["target", "second"])
def test_alerts_use_one_hour_sliding_windows(spark, workspace, records, killed_in):
    stream = StreamHarness(
        spark, workspace, windows.stream_disruption_alerts, landed, second_table=True
    )
    flags_by_window = defaultdict(list)
    for line, status, event_time, *_ in parse_valid_records(records):
        for offset in (0, 15, 30, 45):
            flags_by_window[
                line, event_time - (event_time.minute % 15 + offset) * MINUTE
            ].append(status == SEVERE)
    counts = ((key, len(flags), sum(flags)) for key, flags in flags_by_window.items())
    expected = [
        (*key, total, severe)
        for key, total, severe in counts
        if severe >= 3 and 2 * severe > total
    ]
    assert expected and to_multiset(
        stream.run_in_thirds(records, killed_in=workspace.table(killed_in))
    ) == to_multiset(expected)


def test_late_records_retract_alerts(spark, workspace):
    stream = StreamHarness(
        spark, workspace, windows.stream_disruption_alerts, landed, second_table=True
    )
    assert stream.deliver([record(0)] * 3).run().count() == 4
    assert stream.deliver([record(0, status=GOOD)] * 3).run().isEmpty()


def test_sessions_do_not_depend_on_arrival_order(spark, workspace, records):
    sessions = []
    for line, event_time, delay in sorted(
        (r[0], r[2], int(r[3][0])) for r in parse_valid_records(records) if r[1] != GOOD
    ):
        if (
            sessions
            and sessions[-1][0] == line
            and event_time - sessions[-1][2] <= 30 * MINUTE
        ):
            _, session_start, _, count, max_delay = sessions.pop()
            sessions.append(
                (line, session_start, event_time, count + 1, max(max_delay, delay))
            )
        else:
            sessions.append((line, event_time, event_time, 1, delay))
    stream = StreamHarness(spark, workspace, windows.stream_disruption_sessions, landed)
    assert to_multiset(stream.run_in_thirds(records)) == to_multiset(sessions)


def test_late_record_merges_sessions_across_date_partitions(spark, workspace):
    stream = StreamHarness(spark, workspace, windows.stream_disruption_sessions, landed)
    two_days = 48 * 60
    stream.deliver(
        [record(minute) for minute in range(0, two_days + 90, 30)]
        + [record(two_days + 120)]
    )
    assert stream.run().count() == 2
    merged_df = stream.deliver([record(two_days + 90, delay="7 min")]).run()
    assert to_multiset(merged_df) == to_multiset(
        [("A", START, START + (two_days + 120) * MINUTE, 101, 7)]
    )


@pytest.mark.parametrize("killed_in", ["target", "second"])
def test_confirms_reports_regardless_of_stream_arrival_order(
    spark, workspace, records, messages, killed_in
):
    stream = StreamHarness(
        spark,
        workspace,
        confirmations.stream_confirm_disruptions,
        landed,
        feed,
        second_table=True,
    )
    valid_messages = parse_valid_messages(messages)
    expected = []
    for line, status, event_time in {
        row[:3] for row in parse_valid_records(records) if row[1] != GOOD
    }:
        match_times = [
            row[3]
            for row in valid_messages
            if row[1:3] == (line, status)
            and event_time <= row[3] <= event_time + 15 * MINUTE
        ]
        expected += (
            [(line, status, event_time, len(match_times), min(match_times))]
            if match_times
            else []
        )
    assert to_multiset(
        stream.run_in_thirds(
            records, messages[::-1], killed_in=workspace.table(killed_in)
        )
    ) == to_multiset(expected)


def test_feed_health_counts_by_arrival_hour(spark, workspace, messages):
    arrivals = [
        (*row[:4], START + 2 * index * MINUTE) for index, row in enumerate(messages)
    ]
    counts_by_hour = defaultdict(lambda: [0] * 5)
    for _, _, statuses, raw_time, received_at in arrivals:
        is_invalid_time = raw_time == "not set"
        flags = (
            True,
            is_invalid_time,
            False,
            not statuses,
            not is_invalid_time and received_at > at(raw_time[:19]) + 60 * MINUTE,
        )
        hour = received_at.replace(minute=0)
        counts_by_hour[hour] = [
            count + flag for count, flag in zip(counts_by_hour[hour], flags)
        ]
    result_df = StreamHarness(
        spark, workspace, health.stream_feed_health, feed
    ).run_in_thirds(arrivals)
    assert to_multiset(result_df) == to_multiset(
        (hour, *counts) for hour, counts in counts_by_hour.items()
    )


def test_lost_checkpoint_raises_instead_of_skipping_or_double_counting(
    spark, workspace
):
    stream = StreamHarness(
        spark, workspace, windows.stream_hourly_status_counts, landed, second_table=True
    )
    stream.deliver([record(0)]).run()
    shutil.rmtree(stream.settings.checkpoint)
    with pytest.raises(StreamingQueryException, match="checkpoint lost"):
        stream.deliver([record(1)]).run()
    assert column(spark.table(stream.target), "records") == [1]

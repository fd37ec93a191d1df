"""Report edge cases, checked on small datasets against manually computed results."""

from datetime import date

from linepulse.plans.derived import unify_status_sources
from linepulse.reports import delays, disruptions, network, wording
from linepulse.reports import feed as feed_reports
from tests.support import (
    GOOD,
    MINOR,
    SEVERE,
    SOURCE_SCHEMA,
    at,
    to_multiset,
    curated,
    feed,
    create_df,
    landed,
    landed_row,
)

TYPED_SCHEMA = SOURCE_SCHEMA.replace("timestamp string", "timestamp timestamp_ntz")


def t(time_str, day=1):
    return at(f"2025-03-{day:02} {time_str}")


def messages(spark, *rows):
    """Build a feed DataFrame for line A from (time, status) pairs, with IDs starting at 1."""
    return feed(
        spark,
        [
            (n, "A", [status], f"{time.isoformat()}Z", time)
            for n, (time, status) in enumerate(rows, 1)
        ],
    )


def row(time, status=GOOD, **kwargs):
    return landed_row(time.strftime("%d/%m/%Y %H:%M"), status=status, **kwargs)


def test_feed_silences_reports_only_gaps_over_24_hours(spark):
    feed_df = messages(
        spark,
        (t("10:00:01", 3), GOOD),
        (t("10:00"), GOOD),
        (t("10:00", 2), GOOD),
        (t("10:00", 2), MINOR),
    )
    assert to_multiset(feed_reports.feed_silences(feed_df)) == to_multiset(
        [("A", t("10:00", 2), t("10:00:01", 3), 86401)]
    )


def test_status_transitions_span_at_most_one_hour_and_break_ties_by_id(spark):
    feed_df = messages(
        spark,
        (t("23:00"), GOOD),
        (t("00:00", 2), GOOD),
        (t("00:00", 2), MINOR),
        (t("01:00:01", 2), GOOD),
    )
    assert to_multiset(feed_reports.status_transitions(feed_df)) == to_multiset(
        [("A", GOOD, GOOD, 1, 0.5), ("A", GOOD, MINOR, 1, 0.5)]
    )


def test_availability_splits_at_midnight_and_caps_status_duration_at_one_hour(spark):
    feed_df = messages(
        spark,
        (t("23:00"), MINOR),
        (t("23:45"), GOOD),
        (t("06:00", 2), SEVERE),
        (t("23:00", 2), GOOD),
    )
    expected = [
        ("A", date(2025, 3, 1), 3600, 900, 0.25),
        ("A", date(2025, 3, 2), 9900, 6300, 6300 / 9900),
    ]
    assert to_multiset(feed_reports.daily_line_availability(feed_df)) == to_multiset(
        expected
    )


def test_network_timeline_nets_simultaneous_changes_and_spans_midnight(spark):
    line_a_df = messages(
        spark,
        (t("23:30"), MINOR),
        (t("00:10", 2), GOOD),
        (t("08:00", 4), GOOD),
        (t("08:00", 4), SEVERE),
    )
    line_b_df = messages(spark, (t("23:40"), GOOD), (t("00:10", 2), MINOR)).replace(
        "A", "B"
    )
    expected = [
        (t("23:30"), t("23:40"), 1, 1),
        (t("23:40"), t("01:10", 2), 2, 1),
        (t("08:00", 4), t("09:00", 4), 1, 1),
    ]
    assert to_multiset(
        feed_reports.network_disruption_timeline(
            line_a_df.union(line_b_df).union(line_a_df)
        )
    ) == to_multiset(expected)


def test_median_recovery_time_averages_two_middle_values(spark):
    outages = [
        (t("01:00"), t("01:01")),
        (t("02:00"), t("02:02")),
        (t("03:00"), t("03:05")),
    ]
    outages += [(t("23:00"), t("01:00", 3))]
    rows = [
        message
        for start, end in outages
        for message in ((start, MINOR), (start, SEVERE), (end, GOOD))
    ]
    report = feed_reports.line_recovery_times(
        messages(spark, *rows, (t("09:00", 3), SEVERE), (t("10:00", 3), MINOR))
    )
    assert to_multiset(report) == to_multiset(
        [("A", 4, (60 + 120 + 300 + 93600) / 4, 210.0, 93600, t("09:00", 3))]
    )


def test_records_join_to_latest_message_within_preceding_hour(spark):
    feed_df = messages(
        spark, (t("23:30"), GOOD), (t("23:30"), MINOR), (t("00:31:01", 2), GOOD)
    )
    records = landed(
        spark,
        [
            row(t("23:29")),
            row(t("23:30"), MINOR),
            *[row(t("00:30", 2))] * 2,
            row(t("00:31", 2)),
        ],
    )
    assert to_multiset(
        feed_reports.records_with_feed_status(records, feed_df)
    ) == to_multiset(
        [
            ("A", GOOD, t("23:29"), 1, None, None, None),
            ("A", MINOR, t("23:30"), 1, 2, MINOR, True),
            ("A", GOOD, t("00:30", 2), 2, 2, MINOR, False),
            ("A", GOOD, t("00:31", 2), 1, None, None, None),
        ]
    )


def test_status_outlook_uses_only_transitions_between_consecutive_hours(spark):
    observations = [
        ("01:10", SEVERE),
        ("01:50", GOOD),
        ("02:00", GOOD),
        ("03:59", MINOR),
        ("05:00", GOOD),
    ]
    report = feed_reports.status_outlook(
        messages(spark, *((t(time_str), status) for time_str, status in observations)),
        hours=2,
    )
    assert to_multiset(report) == to_multiset(
        [
            ("A", 1, GOOD, 0.5),
            ("A", 1, MINOR, 0.5),
            ("A", 2, GOOD, 0.25),
            ("A", 2, MINOR, 0.75),
        ]
    )


def test_live_statuses_preserve_array_positions_and_deduplicate_messages(spark):
    message = (
        7,
        None,
        ['[\\"Diverted\\"]', None, "[]", " x", " x"],
        "2025-03-01T01:00:00.9+01:00",
        t("00:00"),
    )
    report = feed_reports.all_live_statuses(
        feed(spark, [message, message, (8, "A", ["x"], "soon", t("00:00"))])
    )
    assert to_multiset(report) == to_multiset(
        [
            (7, n, None, t("00:00"), text)
            for n, text in ((0, "Diverted"), (3, " x"), (4, " x"))
        ]
    )


def test_episode_gap_and_disrupted_share_thresholds_are_inclusive(spark):
    rows = [
        row(t("23:30"), MINOR),
        row(t("23:30")),
        row(t("00:30", 2), SEVERE),
        row(t("01:31", 2), MINOR),
    ]
    rows += [row(t("02:31", 2), MINOR), row(t("02:31", 2)), row(t("02:31", 2))]
    assert to_multiset(
        disruptions.disruption_episodes(landed(spark, rows))
    ) == to_multiset(
        [
            ("A", t("23:30"), t("00:30", 2), None, 2, 3),
            ("A", t("01:31", 2), t("01:31", 2), t("02:31", 2), 1, 1),
        ]
    )


def test_latest_route_status_breaks_ties_by_landing_time_then_status_text(spark):
    rows = [
        row(t("09:00"), SEVERE, landed_at=t("23:00")),
        row(t("10:00"), SEVERE, landed_at=t("10:00")),
        row(t("10:00"), GOOD, landed_at=t("11:00")),
        row(t("10:00"), MINOR, route='"X to Y"', landed_at=t("11:00")),
        row(t("12:00"), GOOD, route="'N/A'"),
    ]
    report = disruptions.latest_route_status(landed(spark, rows))
    assert to_multiset(report) == to_multiset(
        [("A", "X to Y", t("10:00"), MINOR, t("10:00"))]
    )


def test_weekdays_start_on_sunday_and_lift_is_null_without_disruptions(spark):
    rows = [
        row(t("23:59"), MINOR),
        row(t("00:00", 2)),
        row(t("00:59", 2)),
        row(t("00:10", 9), SEVERE),
    ]
    report = disruptions.disruption_by_hour_weekday(
        landed(spark, [*rows, row(t("12:00", 3), line="B")])
    )
    expected = [
        ("A", 7, 23, 1, 1, 1.0, 2.0),
        ("A", 1, 0, 3, 1, 1 / 3, 2 / 3),
        ("B", 2, 12, 1, 0, 0.0, None),
    ]
    assert to_multiset(report) == to_multiset(expected)


def test_unusual_days_exceed_twice_the_28_day_baseline(spark):
    rows = [row(t("10:00"), MINOR), row(t("10:00")), *[row(t("10:00", 29), MINOR)] * 5]
    rows += [row(t("10:00", 2), line="B"), *[row(t("10:00", 30), MINOR, line="B")] * 5]
    rows += [row(t("10:00"), line="C"), *[row(t("10:00", 30), MINOR, line="C")] * 5]
    report = disruptions.unusual_line_days(landed(spark, rows)).filter("records = 5")
    expected = [("A", 0.5, False), ("B", 0.0, True), ("C", None, False)]
    assert to_multiset(
        report.select("line", "baseline_share", "unusual")
    ) == to_multiset(expected)


def test_top_reasons_break_ties_by_code_point(spark):
    reasons = [
        ("b", "2 min"),
        ("'b'", "5 min"),
        ("a", "5"),
        ("Z", "N/A"),
        ("N/A", "9 min"),
    ]
    rows = [
        row(t("10:00"), MINOR, reason=reason, delay=delay) for reason, delay in reasons
    ]
    rows += [row(t("10:00"), GOOD, reason="a")]
    report = disruptions.top_reasons_per_line(landed(spark, rows), top=2)
    assert to_multiset(report) == to_multiset(
        [("A", 1, "b", 2, 0.5, 3.5), ("A", 2, "Z", 1, 0.25, None)]
    )


def test_status_rollup_aggregates_across_year_boundary(spark):
    rows = [
        row(at("2024-12-31 23:59"), "Diverted"),
        row(at("2025-01-01 00:00"), MINOR),
        row(at("2025-01-31 00:00")),
    ]
    periods = [
        ("month", "A", 2024, 12),
        ("year", "A", 2024, None),
        ("month", "A", 2025, 1),
        ("year", "A", 2025, None),
    ]
    expected = [
        (*period, *((1, 0, 0, 0, 1) if period[2] == 2024 else (2, 1, 1, 0, 0)))
        for period in periods
    ]
    expected += [
        ("line", "A", None, None, 3, 1, 1, 0, 1),
        ("all", None, None, None, 3, 1, 1, 0, 1),
    ]
    assert to_multiset(disruptions.status_rollup(landed(spark, rows))) == to_multiset(
        expected
    )


def test_delay_percentiles_are_not_interpolated(spark):
    delay_strings = [
        "0 min",
        '"2 min"',
        "10 min",
        "0020 min",
        "12345 min",
        "5-10 min",
        "-3 min",
    ]
    report = delays.delay_statistics(
        landed(spark, [row(t("10:00"), delay=text) for text in delay_strings])
    )
    assert to_multiset(report) == to_multiset(
        [("A", date(2025, 3, 1), 4, 32, 8.0, 2, 20, 20)]
    )


def test_worst_routes_include_previous_rank_outside_top_n(spark):
    delays_by_month = {1: {"a": 5, "b": 5, "c": 1}, 2: {"c": 9}, 4: {"c": 1}}
    rows = [
        row(at(f"2025-0{month}-01"), route=route, delay=f"{minutes} min")
        for month, route_delays in delays_by_month.items()
        for route, minutes in route_delays.items()
    ]
    expected = [(1, "a", 5, None), (2, "c", 9, 3), (4, "c", 1, None)]
    report = delays.worst_routes_monthly(landed(spark, rows), top=1)
    assert to_multiset(report) == to_multiset(
        (date(2025, month, 1), 1, "A", *rest) for month, *rest in expected
    )


def test_incident_groups_connect_transitively_across_routes_and_midnight(spark):
    observations = [
        ("B", "23:10", 1, "r"),
        ("A", "23:50", 1, "r"),
        ("B", "00:05", 2, "s"),
        ("C", "00:59", 2, "'s'"),
    ]
    observations += [
        ("C", "02:00", 2, "s"),
        ("D", "00:30", 2, "N/A"),
        ("E", "00:30", 2, "N/A"),
    ]
    rows = [
        row(t(time_str, day), SEVERE, line=line, route=route)
        for line, time_str, day, route in observations
    ]
    report = network.incident_groups(
        landed(spark, [*rows, row(t("01:00", 2), MINOR, line="C")])
    )
    connected = [
        ("A", t("23:00")),
        ("B", t("23:00")),
        ("B", t("00:00", 2)),
        ("C", t("00:00", 2)),
    ]
    isolated = [("C", t("02:00", 2)), ("D", t("00:00", 2)), ("E", t("00:00", 2))]
    expected = [(*line_hour, t("23:00"), "A", 4) for line_hour in connected] + [
        (line, hour, hour, line, 1) for line, hour in isolated
    ]
    assert to_multiset(report) == to_multiset(expected)


def test_lines_sharing_routes_are_compared_over_overlapping_hours(spark):
    rows = [
        row(t("01:00"), MINOR),
        row(t("01:30")),
        row(t("02:00"), route="second"),
        row(t("03:00"), SEVERE),
    ]
    rows += [
        row(t("01:59"), MINOR, line="B"),
        row(t("02:00"), MINOR, line="B", route="second"),
    ]
    report = network.shared_route_disruptions(
        landed(spark, [*rows, row(t("09:00"), line="C", route="second")])
    )
    assert to_multiset(report) == to_multiset(
        [
            ("A", "B", 2, 2, 1, 2, 0.5),
            ("A", "C", 1, 0, 0, 0, None),
            ("B", "C", 1, 0, 0, 0, None),
        ]
    )


def test_skewed_route_is_split_into_buckets_without_losing_pairs(
    spark, fragmented, monkeypatch
):
    monkeypatch.setattr(network, "LINES_PER_HAND", 10)
    records = landed(
        spark, [row(t("10:00"), MINOR, line=f"line {n:03}") for n in range(120)]
    )
    pairs_df = network.find_shared_route_pairs(records)
    assert max(to_multiset(pairs_df.select("line_a", "hand_b")).values()) < 25
    assert (
        max(to_multiset(pairs_df.select("hand_a", "hand_b")).values())
        < 120 * 119 / 2 / 20
    )
    assert to_multiset(
        network.shared_route_disruptions(records).drop("line_a", "line_b")
    ) == {(1, 1, 1, 1, 1.0): 120 * 119 / 2}


def test_reports_spelling_variants_delay_formats_and_status_conflicts(spark):
    observations = [
        ("Red", GOOD, "5-10 min"),
        ("Red", MINOR, "1h 20m"),
        ("RED ", MINOR, "'3 min'"),
        ("red", GOOD, "-3 min"),
    ]
    records = landed(
        spark,
        [
            row(t("10:00"), status, line=line, delay=delay)
            for line, status, delay in observations
        ],
    )
    assert to_multiset(wording.spelling_variants(records)) == to_multiset(
        [("line", name, 1, "Red", 2) for name in ("RED ", "red")]
    )
    minutes_by_format = {
        "range": 7.5,
        "hours_minutes": 80.0,
        "minutes": 3.0,
        "unreadable": None,
    }
    assert to_multiset(
        wording.delay_format_audit(records).select("delay_format", "total_minutes")
    ) == to_multiset(minutes_by_format.items())
    assert to_multiset(wording.status_conflicts(records)) == to_multiset(
        [("Red", t("10:00"), 2, 2, GOOD, 1)]
    )


def test_observations_are_deduplicated_across_sources(spark, workspace):
    common_values = ("A", GOOD, "N/A", "3 min", "r")
    archive = create_df(
        spark, TYPED_SCHEMA, [(0, t("10:00"), "A", GOOD, None, "3 min", "r")]
    )
    snapshot = create_df(
        spark,
        SOURCE_SCHEMA,
        [
            (1, "01/03/2025 10:00", *common_values),
            (2, "01/03/2025 10:00", *common_values),
        ],
    )
    increments = create_df(
        spark, SOURCE_SCHEMA, [(3, "01/03/2025 10:00", *common_values)]
    )
    records = landed(
        spark, [row(t("10:00"), reason='"N/A"', delay="'3 min'", route="r")]
    )
    unified = unify_status_sources(
        spark, archive.drop("uid"), snapshot, increments, records, workspace.table("t")
    )
    sources = "status_archive,status_records,status_snapshot"
    assert to_multiset(unified) == to_multiset(
        [(t("10:00"), "A", GOOD, None, "3 min", "r", 4, sources)]
    )

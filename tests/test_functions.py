import re
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linepulse.functions import text, times, values
from tests.support import at, column, create_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def apply_column_function(spark, function, inputs, dtype="string"):
    df = create_df(spark, f"value {dtype}", [(value,) for value in inputs])
    return column(df.select(function("value").alias("result")), "result")


# The malformed strings below are synthetic test data.
TEXT_CASES = {
    text.strip_quotes: {'"King\'s Road"': "Kings Road", "''": "", None: None},
    text.strip_brackets: {'[\\"King\'s\\"]': "\\King's\\", None: None},
    text.strip_backslashes: {"a\\nb\\\\": "anb", None: None},
    text.strip_json_punctuation: {'[\\"Minor Delays\\"]': "Minor Delays", "[]": ""},
    text.keep_alphanumeric: {
        "Works: café exit (closed)": "Works caf exit closed",
        "?!": "",
        "a\tb\n🚧": "ab",
    },
    text.strip_fraction_zulu: {
        "10:07:09.987Z": "10:07:09",
        "10:07:09Z": "10:07:09Z",
        "09.9Z\n": "09.9Z\n",
    },
    text.is_present: {None: False, "": False, "N/A": False, "n/a": True, " ": True},
    text.unquoted_value: {"'N/A'": None, '""': None, "'x '": "x ", None: None},
    text.delay_minutes: {
        '"12 min"': 12,
        "0007 min": 7,
        **dict.fromkeys(["10000 min", "-3 min", "3 min\n", "٣ min"]),
    },
    text.words: {"Signal  FAULT, café": ["signal", "fault", "caf"], "?!": [], None: []},
    times.parse_day_first: {
        "05/03/2024 10:07": at("2024-03-05 10:07"),
        "30/03/2025 01:30": at("2025-03-30 01:30"),
        "29/02/2023 10:00": None,
        "5/3/2024 10:07": None,
        "05/03/2024 24:00": None,
        "05/03/2024 10:07:09": None,
        "05/03/2024 10:07\n": None,
        "05/03/0000 10:07": None,
        "N/A": None,
    },
    times.parse_day_first_seconds: {
        "05/03/2024 10:07:09": at("2024-03-05 10:07:09"),
        "05/03/2024 10:07:60": None,
    },
    times.parse_year_first: {
        "2024/03/05 10:07": at("2024-03-05 10:07"),
        "2024/13/05 10:07": None,
        None: None,
    },
    times.parse_iso: {
        "2024-03-05T10:07:09": at("2024-03-05 10:07:09"),
        "2024-03-05T10:07:09.9999999999Z": at("2024-03-05 10:07:09"),
        "2024-03-05T00:07:09+01:00": at("2024-03-04 23:07:09"),
        "2024-03-05T10:07:09.5-00:30": at("2024-03-05 10:37:09"),
        "2024-03-05T10:07:09+01": None,
        "2024-03-05 10:07:09": None,
        "2024-02-30T10:07:09Z": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(spark, any_mode, function):
    cases = TEXT_CASES[function]
    assert apply_column_function(spark, function, cases) == list(cases.values())


def _slow_day_first(value):
    try:
        return (
            datetime.strptime(value, "%d/%m/%Y %H:%M")
            if re.fullmatch(r"../../.... ..:..", value)
            else None
        )
    except ValueError:
        return None


_near_valid_timestamps = st.builds(
    "{:02}/{:02}/{:04} {:02}:{:02}".format,
    *(st.integers(0, max_value) for max_value in (32, 13, 9999, 25, 61)),
)


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(st.lists(_near_valid_timestamps, min_size=100, max_size=100))
def test_parse_day_first_matches_strptime(spark, texts):
    assert apply_column_function(spark, times.parse_day_first, texts) == list(
        map(_slow_day_first, texts)
    )


@pytest.mark.parametrize(
    "parse", [times.parse_day_first, times.parse_year_first, times.parse_iso]
)
def test_strict_parser_raises_on_malformed_input_but_allows_null(
    spark, any_mode, parse
):
    assert apply_column_function(
        spark, lambda value: parse(value, strict=True), [None]
    ) == [None]
    with pytest.raises(PySparkException, match="Not a real .* time: soon"):
        apply_column_function(spark, lambda value: parse(value, strict=True), ["soon"])


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    timestamps = [at("2025-03-30 01:30:09.999"), at("1969-12-31 23:59:59.5")]
    cases = {
        times.format_day_first: ["30/03/2025 01:30:09", "31/12/1969 23:59:59"],
        lambda col: times.floor_timestamp(col, times.HOUR): [
            at("2025-03-30 01:00"),
            at("1969-12-31 23:00"),
        ],
        lambda col: times.from_seconds(times.to_seconds(col)): [
            ts.replace(microsecond=0) for ts in timestamps
        ],
        times.hour_of_day: [1, 23],
        times.day_of_week: [1, 4],
        times.month_of_year: [3, 12],
        times.calendar_year: [2025, 1969],
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        for function, expected in cases.items():
            assert (
                apply_column_function(spark, function, timestamps, "timestamp_ntz")
                == expected
            )


def test_ingestion_timestamp_is_utc_and_stable_across_actions(spark):
    noon_in_paris = datetime(2025, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    timestamps_df = spark.range(1).select(
        times.ingestion_timestamp(noon_in_paris), times.ingestion_timestamp()
    )
    explicit_ts, default_ts = timestamps_df.first()
    assert explicit_ts == at("2025-06-01 10:00")
    assert abs(default_ts - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=5
    )
    assert timestamps_df.first()[1] == default_ts


def test_first_element(spark, any_mode):
    arrays = [["a", "b"], [], [None], None]
    assert apply_column_function(
        spark, values.first_element, arrays, "array<string>"
    ) == ["a", None, None, None]


def test_bucket_index_rounds_down_and_is_exact_for_large_keys(spark):
    keys = [-1001, -1000, -1, 0, 999, 2**62 + 1]
    assert apply_column_function(
        spark, lambda key: values.bucket_index(key, 1000), keys, "bigint"
    ) == [key // 1000 for key in keys]


def test_offset_and_cast_fails_on_overflow(spark, any_mode):
    assert apply_column_function(
        spark, lambda key: values.offset_and_cast(key, 1), [2**31 - 1, None], "int"
    ) == [2**31, None]
    for key, dtype in ((2**31 - 1, "int"), (2**63 - 1, "bigint")):
        with pytest.raises(PySparkException, match="does not fit"):
            spark.range(1).select(
                values.offset_and_cast(F.col("id") + key, 1, dtype)
            ).collect()

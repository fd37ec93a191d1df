"""Shared DuckDB SQL fragments that each package's ``sql`` module uses to define expected results independently.

The reference SQL runs against views named after the extracts and favours readability over performance. Tests compare
every query with its reference SQL; no job runs it.
"""

RECORD_COLUMNS_SQL = "timedetails, line, status, reason, delay_time, route"
DESCRIPTION_COLUMNS_SQL = "line, status, reason, delay_time, route"
SOURCE_COLUMN_NAMES = ["timestamp", *DESCRIPTION_COLUMNS_SQL.split(", ")]

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def _parse_timestamp(expr: str, pattern: str, time_format: str) -> str:
    parsed = f"try_strptime({expr}, '{time_format}')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def day_first(expr: str) -> str:
    return _parse_timestamp(
        expr, rf"\d\d/\d\d/\d{{4}} {_HOUR_MINUTE_PATTERN}", "%d/%m/%Y %H:%M"
    )


def day_first_seconds(expr: str) -> str:
    return _parse_timestamp(
        expr, rf"\d\d/\d\d/\d{{4}} {_HOUR_MINUTE_PATTERN}:[0-5]\d", "%d/%m/%Y %H:%M:%S"
    )


def year_first(expr: str) -> str:
    return _parse_timestamp(
        expr, rf"\d{{4}}/\d\d/\d\d {_HOUR_MINUTE_PATTERN}", "%Y/%m/%d %H:%M"
    )


def parse_iso_sql(expr: str) -> str:
    local_ts = _parse_timestamp(
        f"{expr}[1:19]",
        rf"\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d",
        "%Y-%m-%dT%H:%M:%S",
    )
    offset_minutes = (
        f"(TRY_CAST({expr}[-5:-4] AS INT) * 60 + TRY_CAST({expr}[-2:] AS INT))"
    )
    utc_offset = f"CASE {expr}[-6] WHEN '+' THEN {offset_minutes} WHEN '-' THEN -{offset_minutes} ELSE 0 END"
    suffix_pattern = rf"(\.\d+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?"
    return f"CASE WHEN regexp_full_match({expr}[20:], '{suffix_pattern}') THEN {local_ts} - to_minutes({utc_offset}) END"


def strip_quotes_sql(expr: str) -> str:
    return f"""regexp_replace({expr}, '["'']', '', 'g')"""


def strip_json_chars_sql(expr: str) -> str:
    return rf"""regexp_replace({expr}, '[\[\]"\\]', '', 'g')"""


def keep_alphanumeric_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '[^A-Za-z0-9 ]', '', 'g')"


def present(expr: str) -> str:
    return f"nullif(nullif({expr}, ''), 'N/A')"


def minutes(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({strip_quotes_sql(expr)}, '^(\d{{1,4}}) min$', 1) AS INT)"


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two table aliases on the listed columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


_NULLIF_COLUMNS = ", ".join(
    f"nullif({name}, 'N/A') AS {name}" for name in DESCRIPTION_COLUMNS_SQL.split(", ")
)

CLEAN_SNAPSHOT = f"(SELECT uid, {day_first('timestamp')} AS timestamp, {_NULLIF_COLUMNS} FROM status_snapshot)"
CLEAN_INCREMENTS = f"(SELECT uid, {year_first('timestamp')} AS timestamp, {_NULLIF_COLUMNS} FROM status_increments)"
ABOVE_SNAPSHOT_MARK = "coalesce(uid > (SELECT max(uid) FROM status_snapshot), true)"

CURATION_CANDIDATES = f"""(
    SELECT timedetails, line, status, {strip_quotes_sql("reason")} AS reason, {strip_quotes_sql("delay_time")} AS delay_time,
           {strip_quotes_sql("route")} AS route, landed_at
    FROM status_records WHERE route IS NOT NULL)"""

UNCURATED = f"(SELECT c.* FROM {CURATION_CANDIDATES} c ANTI JOIN curated_history h ON {same('c', 'h', RECORD_COLUMNS_SQL)})"

OBSERVATIONS = f"""(
    SELECT * FROM (
        SELECT line, status, {day_first("timedetails")} AS observed_at, landed_at,
               {present(strip_quotes_sql("reason"))} AS reason, {present(strip_quotes_sql("route"))} AS route,
               {minutes("delay_time")} AS delay, status <> 'Good Service' AS disrupted
        FROM status_records)
    WHERE observed_at IS NOT NULL AND {present("line")} IS NOT NULL AND {present("status")} IS NOT NULL)"""

MESSAGES = f"""(
    SELECT DISTINCT * FROM (
        SELECT message_id, line, {strip_json_chars_sql("linestatus[1]")} AS status, {parse_iso_sql("timedetails")} AS observed_at
        FROM live_feed)
    WHERE observed_at IS NOT NULL AND {present("line")} IS NOT NULL AND {present("status")} IS NOT NULL)"""

NORMALIZED_FEED = f"""(
    SELECT message_id, line, {strip_json_chars_sql("linestatus[1]")} AS linestatus,
           strftime(observed_at, '%d/%m/%Y %H:%M:%S') AS timedetails, received_at
    FROM (SELECT *, {parse_iso_sql("timedetails")} AS observed_at FROM live_feed) WHERE observed_at IS NOT NULL)"""

_CSV_FIELD_PATTERN = r'("([^"\r\n]|"")*"|[^",\r\n]*)'

# Each export line with its unquoted fields and its file's header names. Either is null if it is malformed.
EXPORT_FIELDS = rf"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(content, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(content || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
        FROM export_lines),
    headers AS (
        SELECT file_name, list_transform(fields, lambda f: regexp_replace(f, '^status_log\.', '')) AS names
        FROM split WHERE line_no = 1)
    SELECT split.*, names FROM split LEFT JOIN (
        SELECT * FROM headers
        WHERE list_sort(list_filter(names, lambda f: list_contains({SOURCE_COLUMN_NAMES}, f))) = list_sort({SOURCE_COLUMN_NAMES})
    ) USING (file_name))"""

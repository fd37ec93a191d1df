"""DuckDB SQL reference implementations of this package's queries."""

from linepulse.sql import (
    keep_alphanumeric_sql,
    day_first,
    parse_iso_sql,
    strip_quotes_sql,
    year_first,
)

UNQUOTED_CELLS = f"""
SELECT {strip_quotes_sql("reason")} AS reason, {strip_quotes_sql("delay_time")} AS delay_time, {strip_quotes_sql("route")} AS route
FROM status_records"""

FIRST_STATUSES = "SELECT message_id, linestatus[1] AS status FROM live_feed"

STATUSES_WITHOUT_BRACKETS = rf"""
SELECT *, regexp_replace(status, '[\[\]"]', '', 'g') AS cleaned FROM ({FIRST_STATUSES})"""

STATUSES_WITHOUT_BACKSLASHES = (
    rf"SELECT *, replace(status, '\', '') AS cleaned FROM ({FIRST_STATUSES})"
)

ALPHANUMERIC_REASONS = f"SELECT record_id, reason, {keep_alphanumeric_sql('reason')} AS cleaned FROM curated_history"

FEED_TIMES_WITHOUT_FRACTION = r"""
SELECT message_id, timedetails, regexp_replace(timedetails, '\.\d+Z$', '') AS cleaned FROM live_feed"""

SNAPSHOT_TIMES = (
    f"SELECT uid, timestamp, {day_first('timestamp')} AS parsed FROM status_snapshot"
)

INCREMENT_TIMES = (
    f"SELECT uid, timestamp, {year_first('timestamp')} AS parsed FROM status_increments"
)

FEED_TIMES = f"SELECT message_id, timedetails, {parse_iso_sql('timedetails')} AS parsed FROM live_feed"

FORMATTED_ARRIVAL_TIMES = "SELECT message_id, strftime(received_at, '%d/%m/%Y %H:%M:%S') AS received FROM live_feed"

STAMPED_RECORDS = (
    "SELECT *, TIMESTAMP '2025-06-01' AS ingestion_timestamp FROM status_records"
)

_RECORDS_PER_GROUP = "count(*) AS records FROM curated_history GROUP BY ALL"

LOADS_BY_HOUR = f"SELECT hour(ingestion_timestamp)::INT AS hour, {_RECORDS_PER_GROUP}"

LOADS_BY_WEEKDAY = f"SELECT (dayofweek(ingestion_timestamp) + 1)::INT AS day_of_week, {_RECORDS_PER_GROUP}"

LOADS_BY_MONTH = (
    f"SELECT month(ingestion_timestamp)::INT AS month, {_RECORDS_PER_GROUP}"
)

LOADS_BY_YEAR = f"SELECT year(ingestion_timestamp)::INT AS year, {_RECORDS_PER_GROUP}"

KEYS_BEYOND_32_BITS = "SELECT uid, uid + 2147483648 AS record_id FROM status_snapshot"

"""DuckDB SQL equivalents of this package's queries, defining their expected results."""

from linepulse.sql import (
    ABOVE_SNAPSHOT_MARK,
    DESCRIPTION_COLUMNS_SQL,
    RECORD_COLUMNS_SQL,
    UNCURATED,
    day_first,
    strip_quotes_sql,
    year_first,
)

RECORD_CONTENTS = f"SELECT {RECORD_COLUMNS_SQL} FROM curated_history"

SNAPSHOT_IN_CURATED_NAMES = f"SELECT uid AS record_id, timestamp AS timedetails, {DESCRIPTION_COLUMNS_SQL} FROM status_snapshot"

SNAPSHOT_WITHOUT_QUOTES = f"""
SELECT uid, timestamp, line, status, {strip_quotes_sql("reason")} AS reason, {strip_quotes_sql("delay_time")} AS delay_time,
       {strip_quotes_sql("route")} AS route
FROM status_snapshot"""

RECORDS_WITH_ROUTE = "SELECT * FROM status_records WHERE route IS NOT NULL"

SNAPSHOT_WITH_NULLS = """
SELECT uid, nullif(timestamp, 'N/A') AS timestamp, nullif(line, 'N/A') AS line, nullif(status, 'N/A') AS status,
       nullif(reason, 'N/A') AS reason, nullif(delay_time, 'N/A') AS delay_time, nullif(route, 'N/A') AS route
FROM status_snapshot"""

SNAPSHOT_MARK = "SELECT max(uid) AS high_mark FROM status_snapshot"

INCREMENTS_ABOVE_MARK = f"SELECT * FROM status_increments WHERE {ABOVE_SNAPSHOT_MARK}"

LARGEST_RECORD_ID = "SELECT coalesce(max(record_id), 0) AS max_id FROM curated_history"

LANDED_ROW_COUNT = "SELECT count(*) AS row_count FROM status_records"

UNCURATED_RECORDS = (
    f"SELECT {RECORD_COLUMNS_SQL}, count(*) AS copies FROM {UNCURATED} GROUP BY ALL"
)

NUMBERED_ARCHIVE = """
SELECT row_number() OVER (
    ORDER BY timestamp NULLS FIRST, line NULLS FIRST, status NULLS FIRST, reason NULLS FIRST, delay_time NULLS FIRST,
             route NULLS FIRST) AS record_id, *
FROM status_archive"""

SNAPSHOT_NEWEST_FIRST = f"SELECT * FROM status_snapshot ORDER BY {day_first('timestamp')} DESC NULLS LAST, uid DESC"

NEWEST_INCREMENTS = f"""
SELECT (row_number() OVER (ORDER BY {year_first("timestamp")} DESC NULLS LAST, uid DESC))::INT AS place, *
FROM status_increments QUALIFY place <= 5"""

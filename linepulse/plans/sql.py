"""DuckDB SQL equivalents of the queries in this package, defining their expected results."""

from linepulse.sql import (
    ABOVE_SNAPSHOT_MARK,
    CLEAN_INCREMENTS,
    CLEAN_SNAPSHOT,
    DESCRIPTION_COLUMNS_SQL,
    NORMALIZED_FEED,
    RECORD_COLUMNS_SQL,
    UNCURATED,
    day_first,
    minutes,
    present,
    same,
    strip_quotes_sql,
    year_first,
)

RECORD_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in RECORD_COLUMNS_SQL.split(", ")
)
NEWEST_FIRST = f"{day_first('timedetails')} DESC NULLS LAST"
LAST_RECORD_ID = "(SELECT coalesce(max(record_id), 0) FROM curated_history)"

FULL_LOAD = f"SELECT * FROM {CLEAN_SNAPSHOT}"

APPEND_LOAD = f"SELECT * FROM status_archive UNION ALL SELECT timestamp, {DESCRIPTION_COLUMNS_SQL} FROM {CLEAN_SNAPSHOT}"

INCREMENTAL_LOAD = f"SELECT * FROM {CLEAN_SNAPSHOT} UNION ALL SELECT * FROM {CLEAN_INCREMENTS} WHERE {ABOVE_SNAPSHOT_MARK}"

COMPACT_TABLE = INCREMENTAL_LOAD

CATCH_UP_LOAD = f"""
SELECT *, ((row_number() OVER (ORDER BY uid) - 1) // ((count(*) OVER () + 7) // 8) + 1)::INT AS load_round
FROM {CLEAN_INCREMENTS} WHERE {ABOVE_SNAPSHOT_MARK}"""

UPSERT_INCREMENTS = f"""
SELECT i.*, CASE WHEN s.uid IS NULL THEN 'inserted'
                 WHEN {same("i", "s", "timestamp, " + DESCRIPTION_COLUMNS_SQL)} THEN 'unchanged' ELSE 'updated' END AS outcome
FROM {CLEAN_INCREMENTS} i LEFT JOIN {CLEAN_SNAPSHOT} s ON i.uid = s.uid
UNION ALL
SELECT *, 'unchanged' FROM {CLEAN_SNAPSHOT} WHERE uid NOT IN (SELECT uid FROM status_increments)"""

NORMALIZE_LIVE_FEED = f"SELECT * FROM {NORMALIZED_FEED}"

CURATE_RECORDS = f"""
SELECT {LAST_RECORD_ID} + row_number() OVER (ORDER BY {NEWEST_FIRST}, {RECORD_ORDER}) AS record_id, {RECORD_COLUMNS_SQL},
       TIMESTAMP '2025-06-01' AS ingestion_timestamp
FROM {UNCURATED}"""

DEDUPLICATE_HISTORY = f"""
SELECT *, count(*) OVER (PARTITION BY {RECORD_COLUMNS_SQL}) AS copies FROM curated_history
QUALIFY record_id = min(record_id) OVER (PARTITION BY {RECORD_COLUMNS_SQL})"""

NUMBER_RECORDS_BY_TIME = f"""
SELECT {LAST_RECORD_ID} + row_number() OVER (
           ORDER BY {day_first("timedetails")} NULLS FIRST, {RECORD_ORDER}, landed_at) AS record_id, *
FROM status_records"""

EXPORT_NEWEST_FIRST = f"""
SELECT row_number() OVER (ORDER BY {NEWEST_FIRST}, record_id DESC) AS place, * FROM curated_history"""

PREVIEW_NEWEST_RECORDS = f"SELECT * REPLACE (place::INT AS place) FROM ({EXPORT_NEWEST_FIRST}) WHERE place <= 50"

BACKFILL_LATE_DAYS = f"""
SELECT day, count(*) FILTER (early) AS rows_before, count(*) AS rows_after, bool_or(late) AS touched
FROM (SELECT ({day_first("timedetails")})::DATE AS day, {RECORD_COLUMNS_SQL}, bool_or(landed_at < DATE '2025-03-01') AS early,
             bool_or(landed_at >= DATE '2025-03-01') AS late
      FROM status_records GROUP BY ALL)
WHERE day IS NOT NULL GROUP BY day"""

INCREMENTAL_DAILY_SUMMARY = f"""
SELECT timestamp::DATE AS day, line, status, count(*) AS records, sum({minutes("delay_time")})::BIGINT AS delay_total,
       max({minutes("delay_time")}) AS delay_max
FROM ({INCREMENTAL_LOAD}) GROUP BY ALL"""

UNIFY_STATUS_SOURCES = f"""
SELECT observed_at, nullif(line, 'N/A') AS line, nullif(status, 'N/A') AS status,
       nullif({strip_quotes_sql("reason")}, 'N/A') AS reason, nullif({strip_quotes_sql("delay_time")}, 'N/A') AS delay_time,
       nullif({strip_quotes_sql("route")}, 'N/A') AS route, count(*) AS copies,
       string_agg(DISTINCT source, ',' ORDER BY source) AS sources
FROM (SELECT timestamp AS observed_at, {DESCRIPTION_COLUMNS_SQL}, 'status_archive' AS source FROM status_archive
      UNION ALL SELECT {day_first("timestamp")}, {DESCRIPTION_COLUMNS_SQL}, 'status_snapshot' FROM status_snapshot
      UNION ALL SELECT {year_first("timestamp")}, {DESCRIPTION_COLUMNS_SQL}, 'status_increments' FROM status_increments
      UNION ALL SELECT {day_first("timedetails")}, {DESCRIPTION_COLUMNS_SQL}, 'status_records' FROM status_records)
WHERE observed_at IS NOT NULL GROUP BY ALL"""

VALIDATE_STATUS_RECORDS = f"""
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN {day_first("timedetails")} IS NULL THEN 'bad_time' END,
        CASE WHEN {day_first("timedetails")} > landed_at THEN 'future_time' END,
        CASE WHEN {present("line")} IS NULL THEN 'no_line' END,
        CASE WHEN {present("status")} IS NULL THEN 'no_status' END,
        CASE WHEN route IS NULL THEN 'no_route' END,
        CASE WHEN NOT regexp_full_match({strip_quotes_sql("delay_time")}, '|N/A|[0-9]{{1,4}} min') THEN 'bad_delay' END
    ) AS failed
    FROM status_records)
WHERE failed <> ''"""

_LENIENT_TIME_PATTERN = (
    r"(\d\d?/\d\d?/\d{4} |\d{4}/\d\d?/\d\d? |\d{4}-\d\d-\d\dT)([01]\d|2[0-3]):[0-5]\d"
)

REPAIR_LANDED_RECORDS = rf"""
WITH parsed AS (
    SELECT *, regexp_extract(trim(timedetails, ' '), '^({_LENIENT_TIME_PATTERN})(:[0-5]\d)?Z?$', 1) AS written,
           CASE WHEN regexp_matches(written, '^\d{{4}}')
                THEN try_strptime(written, ['%Y/%m/%d %H:%M', '%Y-%m-%dT%H:%M'])
                ELSE try_strptime(written, '%d/%m/%Y %H:%M') END AS read,
           CASE WHEN year(read) > 0 THEN read END AS moment, date_trunc('hour', moment) AS hour,
           {present(strip_quotes_sql("route"))} AS way
    FROM status_records),
usual_lines AS (
    SELECT way, line AS usual_line FROM parsed WHERE {present("line")} IS NOT NULL GROUP BY way, line
    QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY way)),
lined AS (
    SELECT *, coalesce({present("line")}, usual_line, line) AS new_line FROM parsed LEFT JOIN usual_lines USING (way)),
usual_statuses AS (
    SELECT new_line, hour, status AS usual_status FROM lined
    WHERE {present("new_line")} IS NOT NULL AND {present("status")} IS NOT NULL GROUP BY new_line, hour, status
    QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY new_line, hour)),
mended AS (
    SELECT *, coalesce(strftime(moment, '%d/%m/%Y %H:%M'), timedetails) AS new_time,
           coalesce({present("status")}, usual_status, status) AS new_status
    FROM lined LEFT JOIN usual_statuses USING (new_line, hour))
SELECT new_time AS timedetails, new_line AS line, new_status AS status, reason, delay_time, route, landed_at,
       nullif(concat_ws(',', CASE WHEN new_time IS DISTINCT FROM mended.timedetails THEN 'timedetails' END,
                             CASE WHEN new_line IS DISTINCT FROM mended.line THEN 'line' END,
                             CASE WHEN new_status IS DISTINCT FROM mended.status THEN 'status' END), '') AS repaired
FROM mended"""

NIGHTLY_RUN = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM status_snapshot) AS snapshot, (SELECT count(*) FROM status_increments) AS increments,
           (SELECT count(*) FROM status_increments WHERE {ABOVE_SNAPSHOT_MARK}) AS due,
           (SELECT count(*) FROM live_feed) AS feed, (SELECT count(*) FROM {NORMALIZED_FEED}) AS timed,
           (SELECT count(*) FROM status_records) AS landed, (SELECT count(*) FROM {UNCURATED}) AS uncurated,
           (SELECT count(*) FROM curated_history) AS history)
SELECT 'full_load' AS job, snapshot AS source_rows, snapshot AS written_rows, snapshot AS target_rows FROM sizes
UNION ALL SELECT 'incremental_load', increments, due, snapshot + due FROM sizes
UNION ALL SELECT 'normalize_live_feed', feed, timed, timed FROM sizes
UNION ALL SELECT 'curate_records', landed, uncurated, history + uncurated FROM sizes"""

"""DuckDB reference SQL defining the expected results of this package's exact (non-approximate) queries."""

from linepulse.sql import (
    CLEAN_INCREMENTS,
    CLEAN_SNAPSHOT,
    EXPORT_FIELDS,
    MESSAGES,
    OBSERVATIONS,
    RECORD_COLUMNS_SQL,
    SOURCE_COLUMN_NAMES,
    keep_alphanumeric_sql,
    day_first,
    day_first_seconds,
    parse_iso_sql,
    present,
    strip_quotes_sql,
    strip_json_chars_sql,
    year_first,
)

_MESSAGE_WINDOW = "WINDOW w AS (PARTITION BY line ORDER BY observed_at, message_id)"

LOAD_MARKS = """
SELECT *, coalesce(high_mark, 0) + 1 AS next_id FROM (
    SELECT 'status_snapshot' AS table_name, count(*) AS row_count, max(uid) AS high_mark FROM status_snapshot
    UNION ALL SELECT 'status_increments', count(*), max(uid) FROM status_increments
    UNION ALL SELECT 'curated_history', count(*), max(record_id) FROM curated_history
    UNION ALL SELECT 'live_feed', count(*), max(message_id) FROM live_feed
    UNION ALL SELECT 'missing_target', 0, NULL)"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN i.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in SOURCE_COLUMN_NAMES
)

RECONCILE_BELOW_MARK = f"""
SELECT * FROM (
    SELECT i.uid, CASE WHEN s.uid IS NULL THEN 'missing' ELSE 'changed' END AS problem,
           CASE WHEN s.uid IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
    FROM {CLEAN_INCREMENTS} i LEFT JOIN {CLEAN_SNAPSHOT} s ON i.uid = s.uid
    WHERE i.uid <= (SELECT max(uid) FROM status_snapshot))
WHERE changed_columns IS DISTINCT FROM ''"""

EXPORT_FILE_AUDIT = f"""
WITH judged AS (
    SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN content = '' THEN 'empty' WHEN fields IS NULL THEN 'quoting'
                   WHEN len(fields) > len(names) THEN 'long' WHEN len(fields) < len(names) THEN 'short'
                   ELSE 'complete' END AS verdict
    FROM {EXPORT_FIELDS}),
files AS (
    SELECT file_name, bool_or(names IS NOT NULL) AS header_ok, count(*) FILTER (line_no <> 1) AS data_lines,
           CASE WHEN header_ok THEN count(*) FILTER (verdict = 'empty') END AS empty_lines,
           CASE WHEN header_ok THEN count(*) FILTER (verdict = 'quoting') END AS badly_quoted,
           CASE WHEN header_ok THEN count(*) FILTER (verdict = 'long') END AS too_long,
           CASE WHEN header_ok THEN count(*) FILTER (verdict = 'short') END AS too_short,
           CASE WHEN header_ok THEN count(*) FILTER (verdict = 'complete') END AS complete,
           list(line_no || ':' || content ORDER BY line_no) AS whole_text
    FROM judged GROUP BY file_name)
SELECT * EXCLUDE (whole_text), nullif(min(file_name) OVER (PARTITION BY whole_text), file_name) AS same_as FROM files"""

TIME_FORMAT_AUDIT = f"""
WITH texts AS (
    SELECT 'status_snapshot' AS source_table, timestamp AS t FROM status_snapshot
    UNION ALL SELECT 'status_increments', timestamp FROM status_increments
    UNION ALL SELECT 'status_records', timedetails FROM status_records
    UNION ALL SELECT 'live_feed', timedetails FROM live_feed),
parsed AS (
    SELECT *, {day_first("t")} AS a, {day_first_seconds("t")} AS b, {year_first("t")} AS c, {parse_iso_sql("t")} AS d FROM texts)
SELECT source_table,
       CASE WHEN {present("t")} IS NULL THEN 'missing' WHEN a IS NOT NULL THEN 'day_first'
            WHEN b IS NOT NULL THEN 'day_first_seconds' WHEN c IS NOT NULL THEN 'year_first'
            WHEN d IS NOT NULL THEN 'iso' ELSE 'invalid' END AS time_format,
       count(*) AS row_count, min(coalesce(a, b, c, d)) AS earliest, max(coalesce(a, b, c, d)) AS latest
FROM parsed GROUP BY ALL"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(*) FILTER ({name} = '') AS empty_count, count(*) FILTER ({name} = 'N/A') AS na_count,
       count(*) FILTER (regexp_matches({name}, '["'']')) AS quoted_count, count(DISTINCT {name}) AS distinct_count,
       max(length({name}))::INT AS max_length,
       (SELECT {name} FROM status_records WHERE {name} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
       (SELECT count(*) FROM status_records WHERE {name} IS NOT NULL
        GROUP BY {name} ORDER BY 1 DESC LIMIT 1) AS top_count
FROM status_records""" for name in RECORD_COLUMNS_SQL.split(", "))

ARRIVAL_LAG_BY_DAY = f"""
SELECT landed_on, count(*) AS records, count(*) - count(lag) AS bad_time, count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (lag BETWEEN 0 AND 3600) AS within_hour,
       count(*) FILTER (lag BETWEEN 3601 AND 86400) AS within_day,
       count(*) FILTER (lag > 86400) AS later, max(lag) AS max_lag, median(lag::DOUBLE) AS median_lag
FROM (SELECT landed_at::DATE AS landed_on,
             date_diff('second', {day_first("timedetails")}, date_trunc('second', landed_at)) AS lag
      FROM status_records)
GROUP BY landed_on"""

_CATEGORY_VALUES = f"""
    unnest(['line', 'status', 'reason', 'route']) AS column_name,
    unnest([line, status, {keep_alphanumeric_sql("reason")}, {strip_quotes_sql("route")}]) AS value"""

CATEGORY_DRIFT = f"""
WITH landed AS (
    SELECT month, column_name, value, count(*) AS n
    FROM (SELECT date_trunc('month', landed_at)::DATE AS month, {_CATEGORY_VALUES} FROM status_records WHERE route IS NOT NULL)
    GROUP BY ALL),
history AS (SELECT column_name, value, count(*) AS n FROM (SELECT {_CATEGORY_VALUES} FROM curated_history) GROUP BY ALL),
both_sides AS (
    SELECT month, column_name, value, sum(new_rows) AS new_rows, sum(old_rows) AS old_rows
    FROM (SELECT month, column_name, value, n AS new_rows, 0 AS old_rows FROM landed
          UNION ALL SELECT month, column_name, value, 0, n FROM history, (SELECT DISTINCT month FROM landed))
    GROUP BY ALL),
shares AS (
    SELECT *, new_rows / sum(new_rows) OVER w - old_rows / nullif(sum(old_rows) OVER w, 0) AS difference
    FROM both_sides WINDOW w AS (PARTITION BY month, column_name))
SELECT month, column_name, sum(new_rows)::BIGINT AS records,
       coalesce(sum(new_rows) FILTER (old_rows = 0), 0)::BIGINT AS unseen_rows,
       count(*) FILTER (old_rows = 0) AS unseen_values, sum(abs(difference)) / 2 AS distance
FROM shares GROUP BY ALL"""

SPELLING_VARIANTS = rf"""
SELECT *, first(variant) OVER w AS usual, first(records) OVER w AS usual_records
FROM (SELECT column_name, variant, count(*) AS records
      FROM (SELECT unnest(['line', 'status']) AS column_name, unnest([line, status]) AS variant FROM status_records)
      WHERE {present("variant")} IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY column_name, trim(regexp_replace(lower(variant), '[ \t\r\n]+', ' ', 'g'), ' ')
             ORDER BY records DESC, variant)
QUALIFY variant <> usual"""

DELAY_FORMAT_AUDIT = rf"""
WITH formats AS (
    SELECT t, list_transform(regexp_extract_all(t, '\d+(\.\d+)?'), lambda digits: digits::DOUBLE) AS n,
           CASE WHEN t IS NULL THEN 'missing'
                WHEN regexp_full_match(t, '\d{{1,4}} min') THEN 'minutes'
                WHEN regexp_full_match(lower(t), ' *\d{{1,4}}(\.\d{{1,4}})? *(min|mins|minutes)? *')
                     THEN 'loose_minutes'
                WHEN regexp_full_match(lower(t), ' *\d{{1,4}} *- *\d{{1,4}} *min *') THEN 'range'
                WHEN regexp_full_match(lower(t), ' *\d\d?h *\d\d?m *') THEN 'hours_minutes'
                ELSE 'unreadable' END AS delay_format
    FROM (SELECT {present(strip_quotes_sql("delay_time"))} AS t FROM status_records))
SELECT delay_format, count(*) AS row_count,
       fsum(CASE delay_format WHEN 'unreadable' THEN NULL WHEN 'range' THEN (n[1] + n[2]) / 2
                              WHEN 'hours_minutes' THEN 60 * n[1] + n[2] ELSE n[1] END) AS total_minutes,
       min(t) AS example
FROM formats GROUP BY delay_format"""

STATUS_CONFLICTS = f"""
SELECT line, observed_at, count(*) AS statuses, sum(n)::BIGINT AS records,
       first(status ORDER BY n DESC, status) AS majority_status, max(n) AS majority_records
FROM (SELECT line, observed_at, status, count(*) AS n FROM {OBSERVATIONS} GROUP BY ALL)
GROUP BY line, observed_at HAVING statuses > 1"""

ALL_LIVE_STATUSES = f"""
SELECT DISTINCT message_id, (place - 1)::INT AS place, line, observed_at, {strip_json_chars_sql("element")} AS status
FROM (SELECT message_id, line, {parse_iso_sql("timedetails")} AS observed_at, unnest(linestatus) AS element,
             generate_subscripts(linestatus, 1) AS place
      FROM live_feed)
WHERE observed_at IS NOT NULL AND status <> ''"""

FEED_SILENCES = f"""
SELECT line, lag(observed_at) OVER w AS last_heard, observed_at AS next_heard,
       date_diff('second', last_heard, next_heard) AS silent_seconds
FROM {MESSAGES} {_MESSAGE_WINDOW} QUALIFY silent_seconds > 86400"""

LINE_STATUS_PERIODS = f"""
WITH flagged AS (SELECT *, status IS DISTINCT FROM lag(status) OVER w AS opens FROM {MESSAGES} {_MESSAGE_WINDOW}),
numbered AS (SELECT *, (sum(opens::INT) OVER w)::BIGINT AS period_no FROM flagged {_MESSAGE_WINDOW})
SELECT line, period_no, status, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (PARTITION BY line ORDER BY period_no) AS valid_to, count(*) AS messages
FROM numbered GROUP BY line, period_no, status"""

LINE_RECOVERY_TIMES = f"""
WITH flips AS (
    SELECT *, status <> 'Good Service' AS down FROM {MESSAGES} {_MESSAGE_WINDOW}
    QUALIFY down IS DISTINCT FROM lag(down) OVER w),
spans AS (
    SELECT *, CASE WHEN down THEN date_diff('second', observed_at, lead(observed_at) OVER w) END AS seconds
    FROM flips {_MESSAGE_WINDOW})
SELECT line, count(seconds) AS outages, avg(seconds) AS mean_seconds, median(seconds::DOUBLE) AS median_seconds,
       max(seconds) AS max_seconds, max(observed_at) FILTER (down AND seconds IS NULL) AS open_since
FROM spans GROUP BY line"""

STATUS_TRANSITIONS = f"""
SELECT line, from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY line, from_status) AS share
FROM (SELECT line, status AS from_status, lead(status) OVER w AS to_status FROM {MESSAGES} {_MESSAGE_WINDOW}
      QUALIFY date_diff('second', observed_at, lead(observed_at) OVER w) <= 3600)
GROUP BY line, from_status, to_status"""

DAILY_LINE_AVAILABILITY = f"""
WITH spans AS (
    SELECT line, status, observed_at, least(lead(observed_at) OVER w, observed_at + INTERVAL 1 HOUR) AS until
    FROM {MESSAGES} {_MESSAGE_WINDOW}),
pieces AS (
    SELECT line, status, day,
           date_diff('second', greatest(observed_at, day::TIMESTAMP), least(until, (day + 1)::TIMESTAMP)) AS seconds
    FROM (SELECT *, unnest([observed_at::DATE, observed_at::DATE + 1]) AS day FROM spans))
SELECT line, day, sum(seconds)::BIGINT AS covered_seconds,
       coalesce(sum(seconds) FILTER (status = 'Good Service'), 0)::BIGINT AS good_seconds,
       good_seconds / covered_seconds AS availability
FROM pieces WHERE seconds > 0 GROUP BY line, day"""

NETWORK_DISRUPTION_TIMELINE = f"""
WITH spans AS (
    SELECT status, observed_at, least(lead(observed_at) OVER w, observed_at + INTERVAL 1 HOUR) AS until
    FROM {MESSAGES} {_MESSAGE_WINDOW}),
counted AS (
    SELECT instant, count(status) AS known_lines, count(nullif(status, 'Good Service')) AS disrupted_lines
    FROM (SELECT observed_at AS instant FROM spans UNION SELECT until FROM spans)
    LEFT JOIN spans ON observed_at <= instant AND instant < until GROUP BY instant),
changes AS (
    SELECT * FROM counted
    QUALIFY (known_lines, disrupted_lines) IS DISTINCT FROM lag((known_lines, disrupted_lines)) OVER (ORDER BY instant))
SELECT instant AS valid_from, lead(instant) OVER (ORDER BY instant) AS valid_to, known_lines, disrupted_lines
FROM changes QUALIFY known_lines > 0"""

RECORDS_WITH_FEED_STATUS = f"""
SELECT r.*, m.message_id, m.status AS feed_status, m.status = r.status AS agrees
FROM (SELECT line, status, observed_at, count(*) AS records FROM {OBSERVATIONS} GROUP BY ALL) r
LEFT JOIN {MESSAGES} m ON m.line = r.line AND m.observed_at BETWEEN r.observed_at - INTERVAL 1 HOUR AND r.observed_at
QUALIFY row_number() OVER (
    PARTITION BY r.line, r.status, r.observed_at ORDER BY m.observed_at DESC, m.message_id DESC) = 1"""

STATUS_OUTLOOK = f"""
WITH RECURSIVE hours AS (
    SELECT line, date_trunc('hour', observed_at) AS hour, last(status ORDER BY observed_at, message_id) AS status
    FROM {MESSAGES} GROUP BY ALL),
chances AS MATERIALIZED (
    SELECT a.line, a.status AS source, b.status AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.line, a.status) AS chance
    FROM hours a JOIN hours b ON a.line = b.line AND b.hour = a.hour + INTERVAL 1 HOUR
    GROUP BY a.line, a.status, b.status),
outlook AS (
    SELECT line, 0 AS hours_ahead, arg_max(status, hour) AS status, 1::DOUBLE AS probability FROM hours GROUP BY line
    UNION ALL
    SELECT o.line, o.hours_ahead + 1, coalesce(c.target, o.status), sum(o.probability * coalesce(c.chance, 1))
    FROM outlook o LEFT JOIN chances c ON c.line = o.line AND c.source = o.status
    WHERE o.hours_ahead < 24 GROUP BY 1, 2, 3)
SELECT * FROM outlook WHERE hours_ahead > 0"""

LATEST_ROUTE_STATUS = f"""
SELECT line, route, max(observed_at) AS observed_at, last(status ORDER BY observed_at, landed_at, status) AS status,
       max(observed_at) FILTER (disrupted) AS last_disrupted_at
FROM {OBSERVATIONS} WHERE route IS NOT NULL GROUP BY line, route"""

DISRUPTION_EPISODES = f"""
WITH minutes AS (
    SELECT line, observed_at, count(*) AS records, 2 * count(*) FILTER (disrupted) >= count(*) AS bad
    FROM {OBSERVATIONS} GROUP BY line, observed_at),
linked AS (
    SELECT *, lead(observed_at) OVER w AS next_at,
           coalesce(NOT lag(bad) OVER w OR lag(observed_at) OVER w < observed_at - INTERVAL 1 HOUR, true) AS opens
    FROM minutes WINDOW w AS (PARTITION BY line ORDER BY observed_at)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY line ORDER BY observed_at) AS episode FROM linked WHERE bad)
SELECT line, min(observed_at) AS started_at, max(observed_at) AS last_seen_at,
       CASE WHEN last(next_at ORDER BY observed_at) <= last_seen_at + INTERVAL 1 HOUR
            THEN last(next_at ORDER BY observed_at) END AS recovered_at,
       count(*) AS bad_minutes, sum(records)::BIGINT AS records
FROM numbered GROUP BY line, episode"""

STATUS_ROLLUP = f"""
SELECT CASE grouping(line, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'line'
                                        ELSE 'all' END AS level,
       line, year, month, count(*) AS records, count(*) FILTER (status = 'Good Service') AS good,
       count(*) FILTER (status = 'Minor Delays') AS minor, count(*) FILTER (status = 'Severe Delays') AS severe,
       records - good - minor - severe AS other
FROM (SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month FROM {OBSERVATIONS})
GROUP BY ROLLUP (line, year, month) HAVING count(*) > 0"""

DISRUPTION_BY_HOUR_WEEKDAY = f"""
SELECT *, disrupted / records AS share, share / nullif(sum(disrupted) OVER w / sum(records) OVER w, 0) AS lift
FROM (SELECT line, (dayofweek(observed_at) + 1)::INT AS day_of_week, hour(observed_at)::INT AS hour,
             count(*) AS records, count(*) FILTER (disrupted) AS disrupted
      FROM {OBSERVATIONS} GROUP BY ALL)
WINDOW w AS (PARTITION BY line)"""

UNUSUAL_LINE_DAYS = f"""
WITH days AS (
    SELECT line, observed_at::DATE AS day, count(*) AS records, count(*) FILTER (disrupted) AS disrupted
    FROM {OBSERVATIONS} GROUP BY ALL)
SELECT d.*, d.disrupted / d.records AS share, sum(b.disrupted) / sum(b.records) AS baseline_share,
       coalesce(d.disrupted >= 5 AND d.disrupted * sum(b.records) > 2 * sum(b.disrupted) * d.records, false) AS unusual
FROM days d LEFT JOIN days b ON b.line = d.line AND b.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY d.line, d.day, d.records, d.disrupted"""

TOP_REASONS_PER_LINE = f"""
SELECT line, (row_number() OVER (PARTITION BY line ORDER BY count(*) DESC, reason))::INT AS place, reason,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY line) AS share, avg(delay) AS mean_delay
FROM {OBSERVATIONS} WHERE disrupted AND reason IS NOT NULL GROUP BY line, reason QUALIFY place <= 5"""

DELAY_STATISTICS = f"""
SELECT line, date_trunc('month', observed_at)::DATE AS month, count(*) AS delays, sum(delay)::BIGINT AS total_minutes,
       avg(delay) AS mean_minutes, list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_minutes,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_minutes, max(delay) AS max_minutes
FROM {OBSERVATIONS} WHERE delay IS NOT NULL GROUP BY 1, 2"""

WORST_ROUTES_MONTHLY = f"""
WITH totals AS (
    SELECT date_trunc('month', observed_at)::DATE AS month, line, route, sum(delay)::BIGINT AS total_minutes
    FROM {OBSERVATIONS} WHERE delay IS NOT NULL AND route IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_minutes DESC, line, route) AS place FROM totals)
SELECT r.month, r.place, r.line, r.route, r.total_minutes, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.line = r.line AND p.route = r.route AND p.month = r.month - INTERVAL 1 MONTH
WHERE r.place <= 10"""

INCIDENT_GROUPS = f"""
WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT DISTINCT line, date_trunc('hour', observed_at) AS hour_start, route
    FROM {OBSERVATIONS} WHERE status IN ('Severe Delays', 'Suspended')),
nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_start, line) AS id
    FROM (SELECT DISTINCT line, hour_start FROM sightings)),
on_routes AS (SELECT id, hour_start, route FROM sightings JOIN nodes USING (line, hour_start)),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target FROM on_routes a JOIN on_routes b USING (hour_start, route)
    UNION SELECT a.id, b.id FROM nodes a JOIN nodes b ON a.line = b.line
          AND b.hour_start BETWEEN a.hour_start - INTERVAL 1 HOUR AND a.hour_start + INTERVAL 1 HOUR),
reached AS (
    SELECT id, id AS origin FROM nodes WHERE id NOT IN (SELECT source FROM links WHERE target < source)
    UNION SELECT target, origin FROM reached JOIN links ON source = id WHERE target > origin)
SELECT n.line, n.hour_start, f.hour_start AS incident_start, f.line AS incident_line,
       count(*) OVER (PARTITION BY f.id) AS incident_size
FROM (SELECT id, min(origin) AS origin FROM reached GROUP BY id) r
JOIN nodes n ON n.id = r.id JOIN nodes f ON f.id = r.origin"""

SHARED_ROUTE_DISRUPTIONS = f"""
WITH served AS (SELECT DISTINCT line, route FROM {OBSERVATIONS}),
pairs AS (
    SELECT a.line AS line_a, b.line AS line_b, count(*) AS shared_routes
    FROM served a JOIN served b ON a.route = b.route AND a.line < b.line GROUP BY ALL),
hours AS (
    SELECT line, date_trunc('hour', observed_at) AS hour, 2 * count(*) FILTER (disrupted) >= count(*) AS bad
    FROM {OBSERVATIONS} GROUP BY 1, 2)
SELECT line_a, line_b, shared_routes, count(b.hour) AS common_hours,
       count(b.hour) FILTER (a.bad AND b.bad) AS both_disrupted,
       count(b.hour) FILTER (a.bad OR b.bad) AS either_disrupted,
       both_disrupted / nullif(either_disrupted, 0) AS overlap
FROM pairs JOIN hours a ON a.line = line_a LEFT JOIN hours b ON b.line = line_b AND b.hour = a.hour
GROUP BY line_a, line_b, shared_routes"""

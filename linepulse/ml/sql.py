"""DuckDB reference SQL for the queries in this package that have exact expected results."""

from linepulse.sql import keep_alphanumeric_sql

_IS_TEST_ROW = "('0x' || md5('123:' || record_id)[1:8])::BIGINT / 4294967296 >= 0.8"

_CATEGORY_VALUES = f"""(
    SELECT record_id, unnest(['line', 'reason', 'route', 'status']) AS column_name,
           unnest([line, {keep_alphanumeric_sql("reason")}, route, status]) AS category
    FROM curated_history)"""

_CALENDAR_FEATURES = """
    SELECT record_id, unnest([0, 1, 2, 3]) AS slot,
           unnest([hour(t), dayofweek(t) + 1, month(t), year(t)])::DOUBLE AS slot_value
    FROM (SELECT record_id, ingestion_timestamp AS t FROM curated_history)"""

CATEGORY_INDICES = f"""
SELECT column_name, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM {_CATEGORY_VALUES} WHERE category <> '' GROUP BY column_name, category"""

FEATURE_VECTORS = f"""
WITH slots AS (
    SELECT *, (row_number() OVER (ORDER BY column_name, category_index) + 3)::INT AS slot
    FROM ({CATEGORY_INDICES}) WHERE column_name <> 'status')
SELECT *, (SELECT 4 + count(*) FROM slots)::INT AS width
FROM ({_CALENDAR_FEATURES} UNION ALL SELECT record_id, slot, 1 FROM {_CATEGORY_VALUES} JOIN slots USING (column_name, category))
WHERE slot_value <> 0"""

TRAIN_TEST_SPLIT = f"""
SELECT record_id, status, CASE WHEN {_IS_TEST_ROW} THEN 'test' ELSE 'train' END AS split FROM curated_history"""

INDEXED_INCREMENTS = f"""
WITH known AS ({CATEGORY_INDICES})
SELECT uid, line, status,
       coalesce(l.category_index, (SELECT count(*) FROM known WHERE column_name = 'line'))::INT AS line_index,
       coalesce(s.category_index, (SELECT count(*) FROM known WHERE column_name = 'status'))::INT AS status_index
FROM status_increments
LEFT JOIN known l ON l.column_name = 'line' AND l.category = line
LEFT JOIN known s ON s.column_name = 'status' AND s.category = status"""

ONE_HOT_LINES = f"""
SELECT record_id, category_index AS slot, 1::DOUBLE AS slot_value
FROM curated_history JOIN ({CATEGORY_INDICES}) ON column_name = 'line' AND category = line"""

ASSEMBLED_CALENDAR_AND_LINE = f"""
SELECT * FROM ({_CALENDAR_FEATURES} UNION ALL SELECT record_id, slot + 4, slot_value FROM ({ONE_HOT_LINES}))
WHERE slot_value <> 0"""

STAGED_TRAINING_ROWS = f"SELECT * FROM curated_history WHERE NOT {_IS_TEST_ROW}"

"""DuckDB reference SQL defining the expected results of this package's queries."""

from linepulse.sql import RECORD_COLUMNS_SQL

STORED_HISTORY = "SELECT * FROM curated_history"

ARCHIVE_REPLACED_BY_SNAPSHOT = "SELECT * FROM status_snapshot"

SNAPSHOT_AND_INCREMENTS = (
    "SELECT * FROM status_snapshot UNION ALL SELECT * FROM status_increments"
)

HISTORY_AND_LANDED_RECORDS = f"""
SELECT {RECORD_COLUMNS_SQL}, ingestion_timestamp FROM curated_history UNION ALL SELECT {RECORD_COLUMNS_SQL}, landed_at FROM status_records"""

EXPORTED_SNAPSHOT = "SELECT * FROM status_snapshot"

"""Column lists, status names and table schemas shared across jobs.

All timestamps are stored as ``timestamp_ntz`` in UTC, so they are unaffected by the session time zone.
"""

GOOD_SERVICE = "Good Service"
MINOR_DELAYS = "Minor Delays"
SEVERE_DELAYS = "Severe Delays"
SERIOUS_STATUSES = (SEVERE_DELAYS, "Suspended")

# Observation columns common to all sources, excluding the timestamp.
DESCRIPTION_COLUMNS = ("line", "status", "reason", "delay_time", "route")
# Columns that arrive from the sources wrapped in stray quotes.
QUOTED_COLUMNS = ("reason", "delay_time", "route")
# String columns with frequently repeated values, ordered with the longest values first.
LOW_CARDINALITY_COLUMNS = ("route", "line", "status", "reason", "delay_time")
# Observation columns in the source databases and their CSV exports.
SOURCE_COLUMNS = ("timestamp", *DESCRIPTION_COLUMNS)
# Observation columns in the landing and curated tables. Together they form the deduplication key.
RECORD_COLUMNS = ("timedetails", *DESCRIPTION_COLUMNS)

_RECORD_FIELDS = ", ".join(f"{name} string" for name in RECORD_COLUMNS)

LANDED_SCHEMA = f"{_RECORD_FIELDS}, landed_at timestamp_ntz"
CURATED_SCHEMA = (
    f"record_id bigint, {_RECORD_FIELDS}, ingestion_timestamp timestamp_ntz"
)
FEED_SCHEMA = "message_id bigint, line string, linestatus array<string>, timedetails string, received_at timestamp_ntz"

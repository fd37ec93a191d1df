"""Column expressions for parsing, formatting and truncating timestamps and extracting date parts.

Timestamps are ``timestamp_ntz`` values in UTC. Spark's ``to_timestamp``, ``date_format`` and ``date_trunc`` convert
through the session time zone and shift values in its daylight-saving gap by an hour, so they are avoided here.
Parsers accept only valid, zero-padded timestamps with no surrounding characters. For any other input they return
null, or raise an error if ``strict`` is set.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from linepulse.functions.values import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_YEAR = r"(?!0000)\d{4}"
_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d"

# Validation regex for each timestamp format used by the sources.
_FORMAT_PATTERNS = {
    "dd/MM/yyyy HH:mm": rf"\d\d/\d\d/{_YEAR} {_HOURS_MINUTES}",
    "dd/MM/yyyy HH:mm:ss": rf"\d\d/\d\d/{_YEAR} {_HOURS_MINUTES}{_SECONDS}",
    "yyyy/MM/dd HH:mm": rf"{_YEAR}/\d\d/\d\d {_HOURS_MINUTES}",
    "ISO 8601": rf"{_YEAR}-\d\d-\d\dT{_HOURS_MINUTES}{_SECONDS}(?:\.\d+)?(?:Z|[+-]{_HOURS_MINUTES})?",
}


def _validate_timestamp(
    text: Column, time_format: str, timestamp: Column, strict: bool
) -> Column:
    parsed = F.when(text.rlike(rf"\A{_FORMAT_PATTERNS[time_format]}\z"), timestamp)
    if not strict:
        return parsed
    error_message = F.concat(F.lit(f"Not a real {time_format} time: "), text)
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(error_message)))


def _parse_day_first(text: Column) -> Column:
    date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.concat(date, text.substr(11, 9)).try_cast("timestamp_ntz")


def parse_day_first(column: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``dd/MM/yyyy HH:mm``."""
    text = as_column(column)
    return _validate_timestamp(text, "dd/MM/yyyy HH:mm", _parse_day_first(text), strict)


def parse_day_first_seconds(column: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss``, the text that ``format_day_first`` writes."""
    text = as_column(column)
    return _validate_timestamp(
        text, "dd/MM/yyyy HH:mm:ss", _parse_day_first(text), strict
    )


def parse_year_first(column: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``yyyy/MM/dd HH:mm``."""
    text = as_column(column)
    timestamp = F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    return _validate_timestamp(text, "yyyy/MM/dd HH:mm", timestamp, strict)


def parse_iso(column: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional ``Z`` or ``+HH:mm`` into UTC, dropping fractional seconds."""
    text = as_column(column)
    offset = F.when(
        text.substr(-6, 1).isin("+", "-"),
        text.substr(-6, 6).try_cast("interval hour to minute"),
    )
    timestamp = text.substr(1, 19).try_cast("timestamp_ntz") - F.coalesce(
        offset, F.expr("INTERVAL 0 MINUTES")
    )
    return _validate_timestamp(text, "ISO 8601", timestamp, strict)


def format_day_first(column: ColumnOrName) -> Column:
    """Write a time as ``dd/MM/yyyy HH:mm:ss``."""
    return F.regexp_replace(
        as_column(column).cast("string"),
        r"(\d{4})-(\d\d)-(\d\d) (.{8}).*",
        "$3/$2/$1 $4",
    )


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC. Naive datetimes are treated as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def ingestion_timestamp(as_of: datetime | None = None) -> Column:
    """Return ``as_of`` (default: now) as a literal, so all rows of a run share one value across jobs and retries."""
    return timestamp_literal(as_of or datetime.now(UTC))


def hour_of_day(column: ColumnOrName) -> Column:
    """Extract the hour, 0 to 23."""
    return F.hour(column)


def day_of_week(column: ColumnOrName) -> Column:
    """Extract the day of the week, 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(column)


def month_of_year(column: ColumnOrName) -> Column:
    """Extract the month, 1 to 12."""
    return F.month(column)


def calendar_year(column: ColumnOrName) -> Column:
    """Extract the calendar year."""
    return F.year(column)


def date_of(column: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(column).cast("date")


def month_start(column: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(date_of(column), "month")


def to_seconds(column: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01. This epoch ensures that fractions always round down."""
    return (as_column(column) - timestamp_literal(datetime.min)).cast("bigint")


def from_seconds(column: ColumnOrName) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. Inverse of ``to_seconds``."""
    return timestamp_literal(datetime.min) + as_column(column).cast("interval second")


def floor_timestamp(column: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``, such as the start of the hour."""
    return from_seconds(F.floor(to_seconds(column) / seconds) * seconds)

"""Column expressions for cleaning source text. Nulls propagate unless noted otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linepulse.functions.values import ColumnOrName, as_column

# Sentinel that the sources use for missing values.
NOT_AVAILABLE = "N/A"


def _remove_chars(column: ColumnOrName, characters: str) -> Column:
    text = as_column(column)
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def strip_quotes(column: ColumnOrName) -> Column:
    """Remove all single and double quotes, including those inside words."""
    return _remove_chars(column, "\"'")


def strip_brackets(column: ColumnOrName) -> Column:
    """Remove all square brackets and double quotes. Apostrophes are preserved."""
    return _remove_chars(column, '[]"')


def strip_backslashes(column: ColumnOrName) -> Column:
    """Remove all backslashes without decoding escape sequences."""
    return _remove_chars(column, "\\")


def strip_json_punctuation(column: ColumnOrName) -> Column:
    """Remove the brackets, double quotes and backslashes left over from the feed's JSON."""
    return strip_backslashes(strip_brackets(column))


def keep_alphanumeric(column: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits and spaces."""
    return F.regexp_replace(column, "[^A-Za-z0-9 ]+", "")


def strip_fraction_zulu(column: ColumnOrName) -> Column:
    """Remove trailing fractional seconds followed by ``Z``, such as ``.987Z``. A bare ``Z`` is preserved."""
    return F.regexp_replace(column, r"\.\d+Z\z", "")


def is_present(column: ColumnOrName) -> Column:
    """Return true unless the value is null, empty or exactly ``N/A``."""
    text = as_column(column)
    return text.isNotNull() & ~text.isin("", NOT_AVAILABLE)


def unquoted_value(column: ColumnOrName) -> Column:
    """Strip quotes, returning null if the result is empty or ``N/A``."""
    text = strip_quotes(column)
    return F.when(~text.isin("", NOT_AVAILABLE), text)


def delay_minutes(column: ColumnOrName) -> Column:
    """Parse the minutes from ``N min`` (up to four digits, quotes ignored). Return null for any other format."""
    text = strip_quotes(column)
    return F.when(
        text.rlike(r"\A\d{1,4} min\z"), F.substring_index(text, " ", 1).try_cast("int")
    )


def words(column: ColumnOrName) -> Column:
    """Split text into lowercase words after applying ``keep_alphanumeric``. Null yields an empty array."""
    cleaned = F.lower(keep_alphanumeric(F.coalesce(as_column(column), F.lit(""))))
    return F.array_remove(F.split(cleaned, " "), "")

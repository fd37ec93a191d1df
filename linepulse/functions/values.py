"""Column expressions for numbers and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def first_element(column: ColumnOrName) -> Column:
    """Return the first element of an array, or null if the array is null or empty."""
    return F.get(column, 0)


def offset_and_cast(column: ColumnOrName, offset: int, dtype: str = "bigint") -> Column:
    """Add ``offset`` and cast to an integer type. Overflow raises instead of wrapping, even with ANSI mode off."""
    value = as_column(column)
    shifted = F.try_add(value.cast("bigint"), F.lit(offset).cast("bigint")).try_cast(
        dtype
    )
    error_message = F.concat(
        value.cast("string"), F.lit(f" + {offset} does not fit in {dtype}")
    )
    return F.coalesce(shifted, F.when(value.isNotNull(), F.raise_error(error_message)))


def bucket_index(column: ColumnOrName, width: int) -> Column:
    """Floor-divide an integer by ``width``. Negative values also round down."""
    value = as_column(column)
    return F.call_function("div", value - F.pmod(value, F.lit(width)), F.lit(width))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)

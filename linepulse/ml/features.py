"""Build the classifier's features: four calendar features followed by one-hot encoded line, reason and route."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.cleaning import add_valid_timestamp
from linepulse.functions.text import is_present, keep_alphanumeric
from linepulse.functions.times import (
    calendar_year,
    day_of_week,
    hour_of_day,
    month_of_year,
    parse_day_first,
    timestamp_literal,
)
from linepulse.functions.values import ColumnOrName, as_column
from linepulse.ml.vocabulary import Vocabulary
from linepulse.scratch import checkpoint

CALENDAR_PARTS = {
    "hour": hour_of_day,
    "day_of_week": day_of_week,
    "month": month_of_year,
    "year": calendar_year,
}
CATEGORY_COLUMNS = ("line", "reason", "route")
# The numeric columns that fully determine a row's feature vector.
NUMERIC_INPUT_COLUMNS = (
    *CALENDAR_PARTS,
    *(f"{name}_index" for name in CATEGORY_COLUMNS),
)
SEED = 123

# Training sets use at least this many partitions, provided each would hold a useful number of rows.
_MIN_PARTITIONS = 8
_PARTITION_ROW_BOUNDS = (2_000, 25_000)
# MLlib's tree learners use four bytes per row per feature.
_PARTITION_CELLS = 32_000_000


def filter_labelled_records(curated: DataFrame) -> DataFrame:
    """Return the curated records usable for training: those with a status and a valid ``observed_at`` timestamp."""
    return add_valid_timestamp(
        curated.filter(is_present("status")),
        "observed_at",
        parse_day_first("timedetails"),
    )


def categorical_features() -> list[Column]:
    """Return the line, reason and route columns, with reason reduced to ASCII letters, digits and spaces."""
    return [F.col("line"), keep_alphanumeric("reason").alias("reason"), F.col("route")]


def calendar_features(time: ColumnOrName) -> list[Column]:
    """Extract the hour, day of week, month and year from a timestamp."""
    return [extract(time).alias(name) for name, extract in CALENDAR_PARTS.items()]


def one_hot_encode(indexed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a one-hot ``<column>_vec`` for each vocabulary ``<column>_index``. Unknown values encode as all zeros."""
    non_empty = [
        name
        for name in columns
        if indexed.schema[f"{name}_index"].metadata["ml_attr"]["num_vals"] > 1
    ]
    if non_empty:
        encoder = OneHotEncoder(
            inputCols=[f"{n}_index" for n in non_empty],
            outputCols=[f"{n}_vec" for n in non_empty],
        )
        indexed = encoder.fit(indexed).transform(indexed)
    # MLlib rejects columns with no categories, so give those a zero-length vector.
    empty_vector = array_to_vector(F.array().cast("array<double>"))
    empty_columns = (
        empty_vector.alias(f"{n}_vec", metadata={"ml_attr": {"num_attrs": 0}})
        for n in columns
        if n not in non_empty
    )
    return indexed.select("*", *empty_columns)


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Concatenate the given numeric and vector columns into ``features``. Null values raise an error."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def index_inputs(
    df: DataFrame, time: ColumnOrName, vocabulary: Vocabulary
) -> DataFrame:
    """Return each row as the struct ``_row`` plus its ``NUMERIC_INPUT_COLUMNS``. Requires line, reason and route."""
    inputs = df.select(
        F.struct(*df.columns).alias("_row"),
        *calendar_features(time),
        *categorical_features(),
    )
    return vocabulary.index(inputs).select("_row", *NUMERIC_INPUT_COLUMNS)


def _encode_features(indexed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    encoded = one_hot_encode(indexed, CATEGORY_COLUMNS)
    assembled = assemble_features(
        encoded, [*CALENDAR_PARTS, *(f"{name}_vec" for name in CATEGORY_COLUMNS)]
    )
    # A binary indicator has one possible split either way, but trees find it much faster if it is marked as continuous.
    continuous_metadata = {
        "ml_attr": {"num_attrs": len(CALENDAR_PARTS) + sum(vocabulary.sizes.values())}
    }
    return assembled.select(
        *indexed.columns,
        F.col("features").alias("features", metadata=continuous_metadata),
    )


def add_features(
    df: DataFrame, time: ColumnOrName, vocabulary: Vocabulary
) -> DataFrame:
    """Add the ``features`` vector, leaving existing columns unchanged. Requires line, reason and route."""
    return _encode_features(index_inputs(df, time, vocabulary), vocabulary).select(
        "_row.*", "features"
    )


def build_distinct_features(
    indexed: DataFrame, vocabulary: Vocabulary, *extra_columns: ColumnOrName
) -> DataFrame:
    """Deduplicate ``index_inputs`` output on its inputs and ``extra_columns``, adding a ``rows`` count and ``features``.

    Identical inputs get identical scores, so a model only needs the distinct ones, which grow more slowly than the rows.
    """
    return _encode_features(
        indexed.groupBy(*NUMERIC_INPUT_COLUMNS, *extra_columns).agg(
            F.count("*").alias("rows")
        ),
        vocabulary,
    )


def category_indices(curated: DataFrame) -> DataFrame:
    """Return the line, reason, route and status vocabularies, with the row count and index of each value."""
    return Vocabulary.fit(
        curated.select(*categorical_features(), "status"), [*CATEGORY_COLUMNS, "status"]
    ).entries


def feature_vectors(
    curated: DataFrame, time: ColumnOrName = "ingestion_timestamp"
) -> DataFrame:
    """Return each record's feature vector in long format: one row per non-zero ``slot``, with the vector's ``width``.

    Slots are computed directly from the category indices, so no process holds a vocabulary-sized structure in memory.
    """
    inputs = curated.select(
        "record_id", *calendar_features(time), *categorical_features()
    )
    vocabulary = Vocabulary.fit(inputs, CATEGORY_COLUMNS)
    entries = [(F.lit(slot), F.col(name)) for slot, name in enumerate(CALENDAR_PARTS)]
    width = len(CALENDAR_PARTS)
    for name, size in vocabulary.sizes.items():
        index = F.col(f"{name}_index")
        entries.append((index + width, index < size))
        width += size
    slots = (
        F.struct(slot.alias("slot"), value.cast("double").alias("slot_value"))
        for slot, value in entries
    )
    return (
        vocabulary.index(inputs)
        .select("record_id", F.inline(F.array(*slots)), F.lit(width).alias("width"))
        .filter(F.col("slot_value") != 0)
    )


def draw(key: ColumnOrName, seed: int = SEED) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the seed and the key.

    It is derived from an MD5 digest, so any SQL engine can reproduce a split.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    return F.conv(digest.substr(1, 8), 16, 10).cast("bigint") / 16**8


def is_held_out(
    key: ColumnOrName, train_fraction: float = 0.8, seed: int = SEED
) -> Column:
    """Return whether a row is held out from training. Adding, removing or reordering other rows has no effect."""
    return draw(key, seed) >= train_fraction


def train_test_split(
    df: DataFrame, key: str | None = None, train_fraction: float = 0.8, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into disjoint training and test sets, without stratification. If no key is given, hash the whole row."""
    held_out = is_held_out(
        key or F.to_json(F.struct(*df.columns)), train_fraction, seed
    )
    return df.filter(~held_out), df.filter(held_out)


def split_by_time(
    df: DataFrame, time: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``cutoff`` and test rows at or after it."""
    before_cutoff = F.col(time) < timestamp_literal(cutoff)
    return df.filter(before_cutoff), df.filter(~before_cutoff)


def stage_training_data(
    df: DataFrame,
    key: str,
    num_partitions: int | None = None,
    rows: int | None = None,
    num_features: int = 1,
) -> DataFrame:
    """Repartition rows evenly, sort them deterministically and checkpoint them for iterative training.

    MLlib samples by partition and position, so a seeded model needs this to be reproducible. By default,
    ``num_partitions`` depends only on the number of ``rows`` and ``num_features``, not on the cluster.
    """
    if num_partitions is None:
        rows = df.count() if rows is None else rows
        min_rows, max_rows = _PARTITION_ROW_BOUNDS
        required_partitions = math.ceil(
            max(rows / max_rows, rows * num_features / _PARTITION_CELLS)
        )
        num_partitions = max(
            1, min(_MIN_PARTITIONS, rows // min_rows), required_partitions
        )
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))

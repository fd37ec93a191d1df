"""Shared conventions and helpers for document operators.

A document is a row with an integer ``doc_id`` and a ``text``. An operator returns every input row once, with the input
columns plus its own output columns. An output column overwrites an input column of the same name; no other names are
reserved. Empty input produces empty output.

Ids may be null or duplicated. Rows with the same id and text are treated as one document and get the same result; rows
that share only an id are separate documents. Documents are ordered by id, nulls last, and then by a hash of the text.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.operators.joins import selective_join

DOCUMENT_KEY = ("document", "version")
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def key_columns(names: Sequence[str] = DOCUMENT_KEY) -> list[Column]:
    """Return the two non-null integer columns that identify a document and define its sort order."""
    doc_id = F.col("doc_id").cast("bigint")
    key = F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)), F.xxhash64(
        doc_id.isNull(), text_or_empty()
    )
    return [column.alias(name) for column, name in zip(key, names, strict=True)]


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that does not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct once per row."""
    temp_name = temp_column_name("result")
    with_struct_df = docs.withColumn(temp_name, struct_col)
    fields = with_struct_df.schema[temp_name].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_on_document_key(
    docs: DataFrame, results_df: DataFrame, how: str = "left", once: bool = False
) -> DataFrame:
    """Join ``docs`` to per-document results on ``DOCUMENT_KEY``. If ``once`` is set, deduplicate by that key."""
    join_keys = [temp_column_name(name) for name in DOCUMENT_KEY]
    keyed_df = docs.select("*", *key_columns(join_keys)).drop(
        *(name for name in results_df.columns if name not in DOCUMENT_KEY)
    )
    joined_df = keyed_df.join(
        results_df.withColumnsRenamed(dict(zip(DOCUMENT_KEY, join_keys))),
        join_keys,
        how,
    )
    return (joined_df.dropDuplicates(join_keys) if once else joined_df).drop(*join_keys)


def fetch_texts(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Look up ``text`` for each row of ``keys_df`` by ``DOCUMENT_KEY``, shuffling almost no unmatched text."""
    return selective_join(
        docs.select(*key_columns(), text_or_empty().alias("text")),
        keys_df,
        DOCUMENT_KEY,
    )

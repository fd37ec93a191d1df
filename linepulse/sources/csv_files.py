"""Read and write directories of CSV files with headers and RFC 4180 quoting."""

import uuid
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linepulse.functions.text import NOT_AVAILABLE
from linepulse.operators.columns import map_columns, sentinel_to_null
from linepulse.operators.ordering import with_row_number

_CSV_OPTIONS = {"header": True, "escape": '"'}
_CSV_EXPORT_OPTIONS = _CSV_OPTIONS | {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Schema for parsing an exported sparse vector with ``from_json``. Dense vectors use ``array<double>``.
SPARSE_VECTOR_SCHEMA = "size int, indices array<int>, values array<double>"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = ("", NOT_AVAILABLE),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, converting values in ``null_tokens`` to null.

    Without a ``schema``, types are inferred, which reads the files twice. In non-string columns, only empty fields
    and the first non-empty token are treated as null. ``multi_line`` allows line breaks inside quotes but makes the
    files non-splittable. For files with differing headers, see ``exports``.
    """
    null_value = next((token for token in null_tokens if token), "")
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        inferSchema=schema is None,
        enforceSchema=False,
        nullValue=null_value,
        multiLine=multi_line,
    )
    return sentinel_to_null(df, null_tokens)


def _vector_as_json(vector: Column) -> Column:
    fields = F.unwrap_udt(vector)
    sparse = F.struct(
        *(fields[name].alias(name) for name in ("size", "indices", "values"))
    )
    return F.when(fields["size"].isNotNull(), F.to_json(sparse)).when(
        vector.isNotNull(), F.to_json(fields["values"])
    )


def csv_export(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Overwrite a directory with CSV files that ``read_csv_export`` can read back losslessly.

    Nulls are written as empty fields and empty strings as ``""``. Arrays and ML vectors are serialized as JSON.
    A sorted DataFrame keeps its order when the files are read in name order.
    """
    vector_cols = [
        field.name for field in df.schema if isinstance(field.dataType, VectorUDT)
    ]
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    serialized_df = map_columns(
        map_columns(df, vector_cols, _vector_as_json), array_cols, F.to_json
    )
    serialized_df.write.options(
        **_CSV_EXPORT_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``csv_export``, failing on malformed records.

    Spark distinguishes an empty field from ``""`` only if ``nullValue`` is non-empty, so it is set to a random
    token that does not occur in the data.
    """
    return spark.read.options(**_CSV_EXPORT_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    )


def with_export_row_number(df: DataFrame) -> DataFrame:
    """Prepend a 1-based row number, ``place``, to the result of ``read_csv_export``, taking files in name order."""
    indexed_df = df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "_line": F.monotonically_increasing_id(),
        }
    )
    return with_row_number(indexed_df, ["_file", "_line"], "place").select(
        "place", *df.columns
    )

"""Distributed string indexing for categorical columns.

MLlib's ``StringIndexer`` collects all distinct values into one process, and free-text reasons have unbounded
cardinality. ``Vocabulary`` assigns the same indices but stores the mapping in a DataFrame.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators.joins import BROADCAST_BYTES, lookup_join
from linepulse.operators.ordering import with_row_number


@dataclass(frozen=True)
class Vocabulary:
    """Zero-based category indices per column, ordered by descending frequency and then by code point.

    ``entries`` has the columns ``column_name``, ``category``, ``row_count`` and ``category_index``. ``sizes`` holds
    each column's cardinality, and ``text_bytes`` is the total size of all category strings.
    """

    entries: DataFrame
    sizes: Mapping[str, int]
    text_bytes: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Fit the vocabulary for all columns in a single pass, ignoring nulls and empty strings."""
        counts = (
            df.unpivot([], list(columns), "column_name", "category")
            .filter(F.col("category") != "")
            .groupBy("column_name", "category")
            .agg(F.count("*").alias("row_count"))
        )
        ranked = with_row_number(
            counts,
            ["column_name", -F.col("row_count"), "category"],
            "category_index",
            -1,
        )
        global_vocab = cls.of(ranked, columns)
        index = F.col("category_index")
        for name, size in global_vocab.sizes.items():
            index -= F.when(F.col("column_name") > name, size).otherwise(0)
        return cls(
            ranked.withColumn("category_index", index.cast("int")),
            global_vocab.sizes,
            global_vocab.text_bytes,
        )

    @classmethod
    def of(cls, entries: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from already indexed entries, such as saved ones, and compute its size statistics."""
        entries = entries.filter(F.col("column_name").isin(*columns))
        size_exprs = (F.count_if(F.col("column_name") == name) for name in columns)
        text_bytes, *sizes = entries.agg(
            F.sum(F.octet_length("category")), *size_exprs
        ).collect()[0]
        return cls(entries, dict(zip(columns, sizes)), text_bytes or 0)

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each column. Null, empty and unseen values get the index after the last one."""
        can_broadcast = (
            self.text_bytes + 32 * sum(self.sizes.values()) <= BROADCAST_BYTES
        )
        columns, indices = df.columns, []
        for name, size in self.sizes.items():
            index_column = f"{name}_index"
            lookup_df = self.entries.filter(F.col("column_name") == name).select(
                F.col("category").alias(name),
                "row_count",
                F.col("category_index").alias(index_column),
            )
            df = lookup_join(df, lookup_df, name, "row_count", can_broadcast)
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            indices.append(
                F.coalesce(index_column, F.lit(size)).alias(
                    index_column, metadata=nominal_metadata
                )
            )
        return df.select(*columns, *indices)


def index_categories(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_index`` for each column, fitting the vocabulary on ``fit_on`` if given and on ``df`` otherwise."""
    return Vocabulary.fit(df if fit_on is None else fit_on, columns).index(df)

"""Joins that check a side's size before broadcasting it, and salt hot keys when it is too large."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from linepulse.operators.columns import concat_matching_labels
from linepulse.operators.marks import filter_to_batch_key_range
from linepulse.scratch import checkpoint, checkpoint_with_metrics, packed

BROADCAST_BYTES = 32 * 1024 * 1024
# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
HOT_KEYS = 1000
# Maximum number of 64-bit words in a Bloom filter (32 MB including their indexes). Each key sets three bits of a word.
FILTER_WORDS = 2**21


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            F.lit(8).cast("bigint"),
        )
    if isinstance(dtype, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(dtype, ArrayType | MapType):
        return _estimate_bytes(F.to_json(value), StringType())
    return F.lit(8)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    return (
        df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).collect()[0][0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the threshold; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _bloom_word_and_mask(keys: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    key_hash = F.xxhash64(*keys)
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.shiftright(key_hash, shift)
        )
        for shift in (46, 52, 58)
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter whose size is bounded regardless of the key count. The false positive rate
    is about 1 in 70 for ten million keys; at a hundred million, most non-matching rows pass.
    """
    word_index, mask = _bloom_word_and_mask(
        [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask([F.col(key) for key in keys])
    might_contain = (word_index == bloom_filter["_word"]) & (
        mask.bitwiseAND(bloom_filter["_bits"]) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def selective_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join for when few rows of ``df`` match. Avoids shuffling the rest, even if ``other`` is large."""
    if fits_broadcast(other):
        return df.join(F.broadcast(other), list(keys))
    return bloom_prefilter(df, other, keys).join(other, list(keys))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    weight: str,
    small: bool | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per key, handling skewed keys.

    ``weight`` names the column of ``lookup_df`` that holds each key's frequency; it is excluded from the result.
    A small lookup table is broadcast; pass ``small`` if its size has already been checked. For a large one, only the
    hot keys are broadcast. Rows with a hot or null key are salted with a hash of their content to spread them across
    all tasks.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(F.broadcast(lookup_df.drop(weight)), key, "left")

    value_columns = [name for name in lookup_df.columns if name not in (key, weight)]
    top_keys = lookup_df.orderBy(F.desc(weight), key).limit(HOT_KEYS)
    is_integral = isinstance(lookup_df.schema[key].dataType, IntegralType)
    digest = F.col(key) if is_integral else F.sha2(F.col(key).cast("string"), 256)
    hot = top_keys.select(
        digest.alias("_digest"), F.struct(*value_columns).alias("_hot")
    )
    cold = lookup_df.select(
        F.col(key).alias("_key"),
        F.lit(-1).alias("_spread"),
        F.struct(*value_columns).alias("_cold"),
    )
    tagged = df.withColumn("_digest", digest).join(F.broadcast(hot), "_digest", "left")
    is_hot_or_null = F.col("_hot").isNotNull() | F.col(key).isNull()
    hashable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = F.hash(F.spark_partition_id(), *hashable_columns)
    salted = tagged.withColumns(
        {"_key": F.col(key), "_spread": F.when(is_hot_or_null, salt).otherwise(-1)}
    )
    match = F.coalesce("_hot", "_cold")
    return salted.join(cold, ["_key", "_spread"], "left").select(
        *df.columns, *(match[n].alias(n) for n in value_columns)
    )


def checkpointed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, weight: str
) -> DataFrame:
    """Eagerly checkpoint ``lookup_df``, compact it with ``packed`` if it is small, and run ``lookup_join``."""
    checkpointed, (num_rows, size_bytes) = checkpoint_with_metrics(
        lookup_df, F.sum(_estimate_bytes(F.struct("*"), lookup_df.schema))
    )
    small = (size_bytes or 0) <= BROADCAST_BYTES
    return lookup_join(
        df,
        packed(checkpointed, num_rows) if small else checkpointed,
        key,
        weight,
        small,
    )


def anti_join_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``. Duplicates within the batch are kept.

    With ``null_safe``, null keys match each other; without it, a replay would insert those rows again.
    For a batch with many duplicates, use ``copies.anti_join_with_counts``, which aggregates them before the shuffle.
    """
    existing_keys = existing.select(
        *(F.col(key).alias(f"_known_{key}") for key in keys)
    ).distinct()
    key_pairs = [(F.col(key), F.col(f"_known_{key}")) for key in keys]
    return batch.join(
        existing_keys,
        [new.eqNullSafe(old) if null_safe else new == old for new, old in key_pairs],
        "left_anti",
    )


def prefilter_by_batch(existing: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Drop existing rows that cannot match the batch on ``column``, to avoid shuffling all of a large table.

    The batch's values are broadcast as 64-bit hashes. If they exceed the broadcast threshold, no rows are dropped.
    """
    batch_hashes = checkpoint(
        batch.select(F.xxhash64(column).alias("_wanted")).distinct()
    )
    if not fits_broadcast(batch_hashes):
        return existing
    return existing.join(
        F.broadcast(batch_hashes), F.xxhash64(column) == F.col("_wanted"), "left_semi"
    )


def find_changed_rows(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the batch rows that are new or changed, matched on a unique integer key. Comparisons are null-safe.

    Adds ``changed_columns``: a comma-separated list of the columns that differ, or null if the key is new.
    """
    value_columns = [name for name in batch.columns if name != key]
    old_rows = filter_to_batch_key_range(existing, batch, key).select(
        key, F.struct(*value_columns).alias("_old")
    )
    changed_columns = concat_matching_labels(
        {name: ~F.col(name).eqNullSafe(F.col("_old")[name]) for name in value_columns}
    )
    return (
        batch.join(old_rows, key, "left")
        .select(
            *batch.columns,
            F.when(F.col("_old").isNotNull(), changed_columns).alias("changed_columns"),
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )

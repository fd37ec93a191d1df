"""Find benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each sliding span of words is fingerprinted by its minimum k-gram hash. Identical spans have the same minimum, so a
join on the fingerprints finds every shared window. Candidate matches are then extended and verified word for word.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.arrays import let
from linepulse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    key_columns,
    text_or_empty,
)
from linepulse.operators.joins import broadcast_if_small, bloom_prefilter
from linepulse.scratch import checkpoint

WINDOW_WORDS = 10
# Matches ASCII letters, digits and all non-ASCII characters. Java matches named classes much faster than ranges.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def tokenize_words(text: Column) -> Column:
    """Split a text into words, lowercasing only the ASCII letters A to Z."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _kgrams_per_window(span: int) -> int:
    return (span + 1) // 2


def _sliding_aggregate(values: Column, width: int, combine) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` consecutive values."""

    def aggregate_windows(arr: Column) -> Column:
        first_values = F.slice(arr, 1, F.greatest(F.size(arr) - width + 1, F.lit(0)))
        return F.transform(
            first_values,
            lambda first, i: combine(first, *(arr[i + n] for n in range(1, width))),
        )

    return values if width == 1 else let(values, aggregate_windows)


def winnow_fingerprints(words: Column, span: int) -> Column:
    """Return the minimum k-gram hash of every ``span`` consecutive words, or null where the previous one carries over."""
    width = _kgrams_per_window(span)

    def winnow(kgrams: Column, min_hashes: Column) -> Column:
        def keep_if_new(value: Column, i: Column) -> Column:
            return F.when(
                (i == 0)
                | (value != F.get(min_hashes, i - 1))
                | (value == F.get(kgrams, i - 1)),
                value,
            )

        return F.transform(min_hashes, keep_if_new)

    kgram_hashes = _sliding_aggregate(
        F.transform(words, lambda word: F.xxhash64(word)), span - width + 1, F.xxhash64
    )
    return let(
        kgram_hashes,
        lambda kgrams: let(
            _sliding_aggregate(kgrams, width, F.least),
            lambda min_hashes: winnow(kgrams, min_hashes),
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each benchmark item's word windows and the span length (``stretch``) used to fingerprint them.

    For items shorter than a full window, the span is rounded down to a power of two to limit the distinct lengths.
    """

    def distinct_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_size + 1, F.lit(1))
        )
        return F.array_distinct(
            F.transform(starts, lambda start: F.slice(words, start, window_size))
        )

    windows_df = benchmark.select(
        "item_id",
        F.explode(let(tokenize_words(text_or_empty()), distinct_windows)).alias(
            "words"
        ),
    )
    length = F.size("words")
    span = F.when(length == window_size, window_size).otherwise(
        F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    )
    return windows_df.filter(length > 0).withColumns(
        {"length": length, "stretch": span}
    )


def _find_candidate_passages(docs: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return the ``start``, ``length`` and ``passage`` of candidate windows around each benchmark fingerprint match.

    Passages are extracted in the scan that computes the fingerprints, so texts are read once and never shuffled.
    """
    spans = sorted(
        row.stretch for row in windows_df.select("stretch").distinct().collect()
    ) or [1]

    def fingerprints_by_span(words: Column) -> Column:
        return F.create_map(
            *(
                part
                for span in spans
                for part in (F.lit(span), winnow_fingerprints(words, span))
            )
        )

    benchmark_fingerprints_df = windows_df.select(
        "stretch",
        fingerprints_by_span(F.col("words"))[F.col("stretch")][0].alias("print"),
        "length",
    )
    index_df = checkpoint(
        benchmark_fingerprints_df.groupBy("stretch", "print").agg(
            F.collect_set("length").alias("lengths")
        )
    )
    tokenized_df = docs.select(
        *key_columns(), tokenize_words(text_or_empty()).alias("words")
    )
    winnowed_df = tokenized_df.withColumn(
        "by_stretch", fingerprints_by_span(F.col("words"))
    )
    fingerprints_df = winnowed_df.select(
        *DOCUMENT_KEY, "words", F.explode_outer("by_stretch").alias("stretch", "prints")
    ).select(
        *DOCUMENT_KEY,
        "words",
        "stretch",
        F.posexplode_outer("prints").alias("at", "print")
    )
    prefiltered_df = bloom_prefilter(
        fingerprints_df.filter(F.col("print").isNotNull()),
        index_df,
        ["stretch", "print"],
    )
    context_df = prefiltered_df.withColumn(
        "words", F.slice("words", F.col("at") + 1, 3 * F.col("stretch"))
    )
    matches_df = context_df.join(broadcast_if_small(index_df), ["stretch", "print"])
    # A fingerprint represents its own span and the following spans that still contain its k-gram.
    shifted_df = matches_df.withColumn(
        "shift",
        F.explode(F.sequence(F.lit(0), ((F.col("stretch") - 1) / 2).cast("int"))),
    )
    passage = F.array_join(F.slice("words", F.col("shift") + 1, "length"), " ").alias(
        "passage"
    )
    extended_df = shifted_df.withColumn("length", F.explode("lengths"))
    return extended_df.select(
        *DOCUMENT_KEY, (F.col("at") + F.col("shift")).alias("start"), "length", passage
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, the matched word positions (``hit_words``), the matching ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Every run of ``window_size`` consecutive words in an item
    is searched for, and shorter items are matched in full; there are no false negatives. Null and empty texts have no
    words in either input. Items that share an id are listed once. An item with a null id marks a document as
    contaminated but is not listed. Texts are never truncated. See ``documents`` for the handling of duplicate rows,
    null ids, column name collisions and empty inputs.
    """
    windows_df = checkpoint(_build_benchmark_windows(benchmark, window_size))
    benchmark_passages_df = windows_df.select(
        "item_id", "length", F.array_join("words", " ").alias("passage")
    )
    verified_df = _find_candidate_passages(docs, windows_df).join(
        broadcast_if_small(benchmark_passages_df), ["passage", "length"]
    )
    matched_positions = F.collect_set(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    contaminated_df = verified_df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    word_counts_df = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    )
    return join_on_document_key(
        word_counts_df, broadcast_if_small(checkpoint(contaminated_df))
    ).withColumns(
        {
            "hit_words": F.coalesce("hit_words", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("hit_words").isNotNull(),
        }
    )

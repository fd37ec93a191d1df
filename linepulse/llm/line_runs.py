"""Deduplicate repeated runs of lines using a suffix array over line ids.

A repeated run cannot contain a unique line, so documents are first split into spans of duplicate lines, and identical
spans are deduplicated. The suffix array is built over the distinct spans, and its LCP intervals give the maximal
repeated runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.arrays import let
from linepulse.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    join_on_document_key,
    key_columns,
    text_or_empty,
    temp_column_name,
    expand_struct,
)
from linepulse.llm.lcp_intervals import find_longest_previous_factors
from linepulse.llm.suffixes import SEQUENCE_KEY, build_suffix_array
from linepulse.operators.columns import with_column_no_pushdown
from linepulse.operators.joins import checkpointed_lookup_join
from linepulse.scratch import checkpoint, compact_checkpoint

CONTENT_PATTERN = r"[\p{L}\p{N}]"
# Applies only to runs without letters or digits: short ones, such as a blank line or closing brace, are formatting.
MIN_RUN_BYTES = 100


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the position of every line that occurs more than once, with an ``id`` shared by lines of equal digest."""
    lines = F.split(text_or_empty(), "\n")
    digests = F.transform(
        lines, lambda line: F.array(F.xxhash64(line), F.xxhash64(F.lit(1), line))
    )
    hashed_df = checkpoint(docs.select(*key_columns(), digests.alias("digests")))
    lines_df = hashed_df.select(
        *DOCUMENT_KEY, F.posexplode("digests").alias("line", "digest")
    )
    line_ids_df = (
        lines_df.groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
        .withColumn("id", F.monotonically_increasing_id())
    )
    return checkpointed_lookup_join(lines_df, line_ids_df, "digest", "count").filter(
        F.col("id").isNotNull()
    )


def _group_consecutive_lines(lines_df: DataFrame) -> DataFrame:
    """Group each document's consecutive lines into maximal spans, each with its ``start`` and line ``ids``."""
    sorted_lines = F.col("listed")

    def split_into_spans(span_starts: Column) -> Column:
        def build_span(start: Column, i: Column) -> Column:
            span_lines = F.slice(
                sorted_lines,
                start + 1,
                F.coalesce(F.get(span_starts, i + 1), F.size(sorted_lines)) - start,
            )
            return F.struct(
                sorted_lines[start]["line"].alias("start"),
                span_lines["id"].alias("ids"),
            )

        return F.transform(span_starts, build_span)

    def index_if_span_start(entry: Column, i: Column) -> Column:
        return F.when(
            ~F.get(sorted_lines, i - 1)["line"].eqNullSafe(entry["line"] - 1), i
        )

    grouped_df = lines_df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("line", "id"))).alias("listed")
    )
    return grouped_df.select(
        *DOCUMENT_KEY,
        F.inline_outer(
            let(
                F.array_compact(F.transform(sorted_lines, index_if_span_start)),
                split_into_spans,
            )
        )
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find every maximal run of lines that also starts earlier in the corpus.

    Returns each run's ``DOCUMENT_KEY``, ``start``, ``end`` and first occurrence (``source``). A run is maximal if
    extending it by one line in either direction would leave it with no earlier occurrence. Runs may overlap.
    """
    spans_df = _group_consecutive_lines(_find_duplicate_lines(docs)).withColumn(
        "end", F.col("start") + F.size("ids")
    )
    spans_df = checkpoint(
        spans_df.withColumn(
            "place", F.struct(*DOCUMENT_KEY, F.col("start").alias("line"))
        )
    )
    distinct_spans_df = spans_df.groupBy("ids").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    sequences_df = checkpoint(
        distinct_spans_df.select("*", "first.*").withColumnRenamed("line", "start")
    )

    factors_df = find_longest_previous_factors(
        build_suffix_array(sequences_df.select(*SEQUENCE_KEY, "ids"))
    )
    # Among repeats that end on the same line, keep only the longest, since it contains all the others.
    longest_run = F.min(F.struct(F.col("line").alias("start"), "source")).alias("run")
    runs_df = factors_df.groupBy(
        *DOCUMENT_KEY, (F.col("line") + F.col("length")).alias("end")
    ).agg(longest_run)
    runs_df = compact_checkpoint(
        runs_df.select(*DOCUMENT_KEY, "run.start", "end", "run.source")
    )

    # Each duplicate span is one run. Its source is its first occurrence, unless that is itself a full repeat.
    sequence_runs_df = sequences_df.withColumn(
        "end", F.col("start") + F.size("ids")
    ).join(runs_df, [*SEQUENCE_KEY, "end"], "left")
    source = F.coalesce("source", "first").alias("source")
    sources_df = sequence_runs_df.filter(F.col("copies") > 1).select(
        "ids", "copies", "first", source
    )
    duplicate_spans_df = checkpointed_lookup_join(
        spans_df, sources_df, "ids", "copies"
    ).filter(F.col("place") != F.col("first"))
    return runs_df.unionByName(duplicate_spans_df.select(runs_df.columns))


def _remove_runs(lines: Column, runs: Column, min_bytes: int) -> Column:
    """Remove qualifying runs from a document's lines and return a struct of the output columns.

    ``runs`` must be in ascending order of both start and end.
    """

    def should_remove(run: Column) -> Column:
        run_text = F.array_join(
            F.slice(lines, run["start"] + 1, F.least(run["length"], F.lit(min_bytes))),
            "\n",
        )
        return let(
            run_text,
            lambda text: (F.octet_length(text) + 1 >= min_bytes)
            | text.rlike(CONTENT_PATTERN),
        )

    def apply_removals(removed_runs: Column) -> Column:
        def lines_between_runs(i: Column) -> Column:
            start = F.coalesce(F.get(removed_runs, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(removed_runs, i)["start"], F.size(lines))
            return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

        def build_result(retained_lines: Column) -> Column:
            return F.struct(
                F.when(
                    F.col("text").isNotNull(), F.array_join(retained_lines, "\n")
                ).alias("text"),
                F.size(lines).cast("bigint").alias("n_lines"),
                (F.size(lines) - F.size(retained_lines))
                .cast("bigint")
                .alias("n_removed_lines"),
                removed_runs.alias("removed_runs"),
            )

        return let(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size(removed_runs)), lines_between_runs
                )
            ),
            build_result,
        )

    return let(F.filter(runs, should_remove), apply_removals)


def remove_repeated_lines(
    docs: DataFrame, min_run_bytes: int = MIN_RUN_BYTES
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines``, ``n_removed_lines`` and the maximal ``removed_runs``.

    A line is removed if and only if it belongs to a run that also starts earlier in the corpus (ordered by document,
    then line) and that either contains a Unicode letter or digit or has at least ``min_run_bytes`` bytes, including
    line breaks. The first occurrence of every line is therefore kept, and later occurrences of lines with letters or
    digits are always removed, regardless of length. Blank lines and short lines of punctuation or symbols are removed
    only as part of a longer run. Lines are split on line feeds, indexed from 0 and compared exactly. Each run has a
    ``start``, an exclusive ``end``, a ``length``, and the ``source_id`` and ``source_line`` of its first occurrence.
    Runs with different sources may overlap.

    Null and empty texts are unchanged and count as one empty line. Texts are never truncated. See ``documents`` for
    the handling of duplicate rows, null ids, column name collisions and empty inputs.
    """
    if min_run_bytes < 2:
        raise ValueError("A run must have at least two bytes.")
    run = F.struct(
        "start",
        "end",
        (F.col("end") - F.col("start")).alias("length"),
        F.nullif(F.col("source.document"), F.lit(NULL_ID_SENTINEL)).alias("source_id"),
        F.col("source.line").alias("source_line"),
    )
    temp_name = temp_column_name("runs")
    runs_df = (
        find_repeated_runs(docs)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(run)).alias(temp_name))
    )
    runs = F.coalesce(temp_name, F.array())
    cleaned = let(
        F.split(text_or_empty(), "\n"),
        lambda lines: _remove_runs(lines, runs, min_run_bytes),
    )
    return expand_struct(
        with_column_no_pushdown(
            join_on_document_key(docs, runs_df), temp_name, cleaned
        ),
        F.col(temp_name),
    ).drop(temp_name)

"""Build the suffix array and LCP array over many sequences of line ids.

Suffixes are sorted by distributed prefix doubling (Manber and Myers, 1993) with discarding (Dementiev et al., 2008):
a prefix of 2h lines is ranked by the ranks of its two halves, and a suffix is discarded once it is unique or exhausted.

A sequence is a row with a ``DOCUMENT_KEY``, a ``start`` line number and an array of ``ids``. A suffix is identified by
its ``POSITION_KEY`` and extends to the end of its sequence.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linepulse.llm.documents import DOCUMENT_KEY
from linepulse.operators import joins
from linepulse.operators.sequences import BLOCK_COLUMN, BLOCK_BITS, with_previous
from linepulse.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    choose_num_partitions,
    staged_copy,
)

SEQUENCE_KEY = (*DOCUMENT_KEY, "start")
POSITION_KEY = (*DOCUMENT_KEY, "line")


def _sequence_window() -> WindowSpec:
    return Window.partitionBy(*SEQUENCE_KEY).orderBy("line")


def _add_rank_pairs(suffixes: DataFrame, span: int) -> tuple[DataFrame, int]:
    """Add the rank ``pair`` of two spans to each ``open`` suffix, flag its sequence ``busy`` and count flagged rows."""
    # The second half may have been discarded in an earlier round. Its full rank list still orders it correctly against
    # all other suffixes, whereas its last rank alone would not.
    pair = F.concat(
        F.slice("ranks", -1, 1), F.lead("ranks", span).over(_sequence_window())
    )
    is_active = F.max("open").over(
        _sequence_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    flagged = suffixes.withColumns(
        {"pair": F.when(F.col("open"), pair), "busy": is_active}
    ).drop("open")
    paired, (_, num_active_rows) = checkpoint_with_metrics(flagged, F.count_if("busy"))
    return paired, num_active_rows


def _prefix_doubling_step(
    paired: DataFrame, num_rows: int, span: int
) -> tuple[DataFrame, int]:
    """Rank the suffixes that have a ``pair`` by their first ``span`` lines, then pair those that are still open.

    Only distinct pairs are sorted, so even a run of lines that makes up a third of the corpus is sorted once.
    """
    # The final rounds process only the few longest repeats, which need no shuffle once coalesced.
    paired = paired.coalesce(choose_num_partitions(paired.sparkSession, num_rows))
    pair_counts = (
        paired.filter(F.col("pair").isNotNull()).groupBy("pair").count().orderBy("pair")
    )
    ranked = pair_counts.withColumns(
        {"rank": F.monotonically_increasing_id(), "shared": F.col("count") > 1}
    )
    still_open = F.coalesce("shared", F.lit(False)) & (F.col("length") > span)
    updates = {
        "ranks": F.array_compact(F.array_append("ranks", F.col("rank"))),
        "open": still_open,
    }
    can_broadcast = num_rows * 8 * (span.bit_length() + 4) <= joins.BROADCAST_BYTES
    # Stage to files for exact size statistics. A checkpoint's size is an estimate, and each round's join would double
    # its number of digits.
    with staged_copy(ranked) as path:
        ranks = paired.sparkSession.read.schema(ranked.schema).parquet(path)
        joined = joins.lookup_join(paired, ranks, "pair", "count", can_broadcast)
        return _add_rank_pairs(joined.withColumns(updates).drop("rank", "shared"), span)


def rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Return each suffix with its ``length``, the id ``before`` it and the ``ranks`` of its first 1, 2, 4, ... lines.

    The rank list ends once the suffix is unique or exhausted. Rank lists compare exactly as their suffixes do.
    """
    suffixes = sequences.select("*", F.posexplode("ids").alias("offset", "id")).select(
        *SEQUENCE_KEY,
        (F.col("start") + F.col("offset")).alias("line"),
        (F.size("ids") - F.col("offset")).alias("length"),
        F.get("ids", F.col("offset") - 1).alias("before"),
        F.array("id").alias("ranks"),
    )
    paired, num_active_rows = _add_rank_pairs(
        suffixes.withColumn("open", F.col("length") > 1), 1
    )
    rounds = [paired]
    while num_active_rows:
        paired, num_active_rows = _prefix_doubling_step(
            paired.filter("busy"), num_active_rows, span=2 ** len(rounds)
        )
        rounds.append(paired)
    return (
        reduce(DataFrame.unionByName, rounds)
        .filter(~F.col("busy"))
        .drop("pair", "busy")
    )


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return each suffix's ``POSITION_KEY``, an ``index`` increasing in sort order and its ``lcp`` with the previous one.

    Ties are broken by position. If two adjacent suffixes are preceded by the same id, their LCP is that of the previous
    line minus one. Only the rest are compared, in O(n log n) steps overall (Kärkkäinen et al., CPM 2009).
    """
    ranked = rank_suffixes(sequences).withColumn("head", F.col("ranks")[0])
    ordered = checkpoint(
        ranked.orderBy("head", "ranks", *POSITION_KEY).withColumn(
            "index", F.monotonically_increasing_id()
        )
    )
    blocks = ordered.withColumn(BLOCK_COLUMN, F.shiftright("index", BLOCK_BITS))
    suffixes = with_previous(
        blocks,
        ["head"],
        ["index"],
        [*SEQUENCE_KEY, "line", "length", "before", "ranks"],
    )

    previous = F.col("previous")
    num_equal_ranks = F.size(
        F.filter(
            F.zip_with("ranks", previous["ranks"], lambda a, b: a == b),
            lambda equal: equal,
        )
    )
    max_lcp = F.least(F.pow(2, num_equal_ranks), "length", previous["length"]).cast(
        "int"
    )
    compare_length = F.when(previous.isNull(), 0).when(
        ~(F.col("before") == previous["before"]).eqNullSafe(True), max_lcp
    )
    join_key = F.when(
        F.col("reach") > 0, F.struct(*(previous[name] for name in SEQUENCE_KEY))
    ).otherwise(F.struct(*SEQUENCE_KEY))
    previous_prefixes = (
        suffixes.withColumn("reach", compare_length)
        .withColumns(
            {"partner": join_key, "offset": previous["line"] - previous["start"]}
        )
        .join(
            sequences.select(F.struct(*SEQUENCE_KEY).alias("partner"), "ids"), "partner"
        )
        .select(
            *SEQUENCE_KEY,
            "line",
            "index",
            "reach",
            F.slice("ids", F.col("offset") + 1, "reach").alias("theirs"),
        )
    )
    prefix = F.slice("ids", F.col("line") - F.col("start") + 1, "reach")
    prefix_pairs = (
        previous_prefixes.join(
            sequences.select(*SEQUENCE_KEY, "ids"), list(SEQUENCE_KEY)
        )
        .withColumn("own", prefix)
        .drop("ids")
    )
    first_mismatch = (
        F.array_position(F.zip_with("own", "theirs", lambda a, b: a == b), False) - 1
    )
    match_end = F.col("line") + F.when(
        F.col("own") != F.col("theirs"), first_mismatch
    ).otherwise(F.col("reach"))
    lcp = F.last(match_end, ignorenulls=True).over(_sequence_window()) - F.col("line")
    return prefix_pairs.select(*POSITION_KEY, "index", lcp.cast("int").alias("lcp"))

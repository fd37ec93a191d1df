"""Candidate generation for large clusters of sets, using a lossless prefix filter (Xiao et al., WWW 2008).

Each set's shingles are sorted by ascending frequency within the cluster. The overlap of two sets is bounded by the
shingles either has remaining from their first common one, so similar sets must share a shingle in their prefixes.
Pages that only share a template have their unique words in the prefix and are never compared.

Near duplicates do share prefix shingles. Each set is first compared with one pivot set, which connects a duplicate
group of any size in one pass. Sets that remain disconnected are then routed only to the blocks that contain a
candidate match. Candidate pairs are never materialized.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm import cells
from linepulse.llm.cells import (
    build_all_pairs_cells,
    required_block_count,
    explode_blocks,
    assign_block,
)
from linepulse.operators.joins import lookup_join, checkpointed_lookup_join
from linepulse.scratch import compact_checkpoint


def _join_key_totals(df: DataFrame, join_key: str, totals_df: DataFrame) -> DataFrame:
    """Inner join ``df`` to per-key aggregates, using their row ``count`` to spread hot keys and avoid skew."""
    joined_df = checkpointed_lookup_join(
        df, totals_df.withColumn("_found", F.lit(True)), join_key, "count"
    )
    return joined_df.filter("_found").drop("_found")


def build_prefix_index(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and ``token`` that could be its first common token with a similar set in its ``group``.

    ``sets_df`` has a ``group``, a ``node`` and its ``shingles``. Each output row includes the set's ``size`` and
    ``bytes``, its ``reach`` (the size of the largest set it can match from that token on), and the token's ``pivot``
    (the set containing it with the highest ratio of reach to size).
    """
    size = F.size("shingles").cast("bigint").alias("size")
    tokens_df = sets_df.select(
        "group", "node", size, F.explode("shingles").alias("token")
    )
    tokens_df = tokens_df.withColumn("token", F.xxhash64("group", "token"))
    token_counts_df = (
        tokens_df.groupBy("token")
        .count()
        .filter(F.col("count") > 1)
        .withColumn("holders", F.col("count"))
    )
    # Rank from the most frequent token so that positions don't depend on shingles unique to one set.
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("holders"), "token"))
        .cast("bigint")
    )
    max_size_sum = F.call_function(
        "div",
        suffix_length * sum(threshold.as_integer_ratio()),
        F.lit(threshold.numerator),
    )
    ranked_df = _join_key_totals(tokens_df, "token", token_counts_df).withColumn(
        "reach", max_size_sum - F.col("size")
    )
    is_in_prefix = (
        F.col("reach") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefixes_df = compact_checkpoint(ranked_df.filter(is_in_prefix))

    token_stats_df = prefixes_df.groupBy("token").agg(
        F.count("*").alias("count"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.max(F.struct(F.col("reach") / F.col("size"), "node"))["node"].alias("pivot"),
    )
    shared_df = _join_key_totals(
        prefixes_df, "token", token_stats_df.filter(F.col("count") > 1)
    )
    candidates_df = shared_df.filter(
        (F.col("smallest") <= F.col("reach")) & (F.col("size") <= F.col("farthest"))
    )
    return compact_checkpoint(
        candidates_df.withColumn("bytes", F.col("size") * 8).drop(
            "smallest", "farthest"
        )
    )


def build_pivot_cells(index_df: DataFrame) -> DataFrame:
    """Build cells that compare each set with its most frequent token's pivot and a few other sets with that pivot."""
    pivot = F.max(F.struct("holders", "token", "pivot"))["pivot"].alias("group")
    members_df = compact_checkpoint(
        index_df.groupBy("node", "bytes")
        .agg(pivot)
        .filter(F.col("node") != F.col("group"))
    )
    num_blocks = required_block_count(cells.BLOCK_MEMBERS).alias("blocks")
    group_sizes_df = members_df.groupBy("group").agg(
        F.count("*").alias("count"), num_blocks
    )
    pivots_df = build_all_pairs_cells(
        group_sizes_df.withColumn("node", F.col("group")),
        block=explode_blocks("blocks"),
        part=F.lit(-1),
    )
    return build_all_pairs_cells(
        _join_key_totals(members_df, "group", group_sizes_df),
        block=assign_block("blocks"),
    ).unionByName(pivots_df)


def _add_component_ranks(index_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return index entries whose token spans multiple components, with ``part`` ranking components by ascending size.

    ``low`` and ``high`` are the token's minimum and maximum ``part``, and ``hands`` is its number of salt buckets.
    """
    members_df = index_df.select("node").distinct().join(components_df, "node", "left")
    members_df = compact_checkpoint(
        members_df.withColumn("component", F.coalesce("component", "node"))
    )
    component_sizes_df = (
        members_df.groupBy("component").count().orderBy("count", "component")
    )
    ranked_df = _join_key_totals(
        members_df,
        "component",
        component_sizes_df.withColumn("part", F.monotonically_increasing_id()),
    )
    entries_df = compact_checkpoint(
        index_df.drop("holders", "pivot").join(ranked_df.drop("component"), "node")
    )
    token_stats_df = entries_df.groupBy("token").agg(
        F.count("*").alias("count"),
        F.min("part").alias("low"),
        F.max("part").alias("high"),
        F.ceil(F.count("*") / cells.HOST_MEMBERS).alias("hands"),
    )
    return compact_checkpoint(
        _join_key_totals(
            entries_df, "token", token_stats_df.filter(F.col("low") < F.col("high"))
        )
    )


def build_cross_component_cells(
    index_df: DataFrame, components_df: DataFrame
) -> DataFrame | None:
    """Build cells covering all candidate pairs not yet connected in ``components_df``, or return None if there are none.

    The set from the smaller component is always the probe side, so large, already connected components stay in their
    own blocks.
    """
    entries_df = _add_component_ranks(index_df, components_df)
    if not entries_df.count():
        return None
    targets_df = entries_df.filter(F.col("part") > F.col("low"))
    group_sizes_df = (
        targets_df.select("group", "node", "bytes").distinct().groupBy("group")
    )
    group_sizes_df = group_sizes_df.agg(
        F.count("*").alias("count"),
        required_block_count(cells.HOST_MEMBERS).alias("blocks"),
    )
    routing_columns = {
        "group": F.xxhash64("group", assign_block("blocks")),
        "bit": F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash("node")),
    }
    targets_df = compact_checkpoint(
        _join_key_totals(targets_df, "group", group_sizes_df).withColumns(
            routing_columns
        )
    )
    bound_aggs = (
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.max("part").alias("latest"),
    )
    token_blocks_df = targets_df.groupBy("token", "hands", "group").agg(
        *bound_aggs, F.bit_or("bit").alias("bits")
    )

    probe_entries_df = (
        entries_df.filter(F.col("part") < F.col("high"))
        .withColumn("hand", assign_block("hands"))
        .drop("group", "hands")
    )
    candidates_df = probe_entries_df.join(
        token_blocks_df.withColumn("hand", explode_blocks("hands")), ["token", "hand"]
    ).filter(
        (F.col("part") < F.col("latest"))
        & (F.col("smallest") <= F.col("reach"))
        & (F.col("size") <= F.col("farthest"))
    )
    probes_df = compact_checkpoint(
        candidates_df.groupBy("group", "node", "part", "bytes").agg(
            F.bit_or("bits").alias("wants")
        )
    )
    probe_stats = F.count("*").alias("count"), required_block_count(
        cells.HOST_MEMBERS
    ).alias("parties")
    probe_stats = compact_checkpoint(
        probes_df.groupBy("group").agg(*probe_stats, F.bit_or("wants").alias("wanted"))
    )
    build_side_df = (
        targets_df.select("group", "node", "part", "bit")
        .distinct()
        .join(probe_stats, "group")
    )
    build_side_df = build_side_df.filter(F.col("bit").bitwiseAND(F.col("wanted")) != 0)
    build_side_df = build_all_pairs_cells(
        build_side_df,
        party=explode_blocks("parties"),
        part=F.col("part"),
        bit=F.col("bit"),
        wants=F.lit(0),
    )
    probe_side_df = lookup_join(probes_df, probe_stats, "group", "count")
    probe_side_df = build_all_pairs_cells(
        probe_side_df,
        party=assign_block("parties"),
        part=F.col("part"),
        bit=F.lit(0),
        wants=F.col("wants"),
    )
    return build_side_df.unionByName(probe_side_df)

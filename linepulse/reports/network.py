"""Reports on how disruption spreads between lines that share a route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.cleaning import observations
from linepulse.functions.times import HOUR, from_seconds, to_seconds
from linepulse.functions.values import bucket_index, ratio
from linepulse.operators.components import connected_components
from linepulse.operators.intervals import merge_intervals
from linepulse.operators.joins import lookup_join
from linepulse.reports.disruptions import disruption_counts, is_mostly_disrupted
from linepulse.schemas import SERIOUS_STATUSES
from linepulse.scratch import checkpoint

# Wide enough for the epoch seconds of any four-digit year, so zero-padded values sort correctly as strings.
_SECOND_DIGITS = 12
# Target number of lines per hash bucket ("hand") of a route. Each pair of buckets is joined in its own task.
LINES_PER_HAND = 500
_HOURS_PER_WORD = 64


def incident_groups(landed: DataFrame) -> DataFrame:
    """Group seriously disrupted line-hours into network-wide incidents using connected components.

    Two line-hours are connected if they are consecutive hours of the same line, or the same hour of two lines with
    a serious record on the same route. An incident is identified by its earliest line-hour. Each line's consecutive
    hours are first merged into intervals, which become the graph nodes. Nodes that share a route and hour are then
    linked to the minimum node to avoid generating pairwise edges.
    """
    serious_df = checkpoint(
        observations(landed.filter(F.col("status").isin(*SERIOUS_STATUSES)))
        .select(
            "line",
            "route",
            (bucket_index(to_seconds("observed_at"), HOUR) * HOUR).alias("hour"),
        )
        .distinct()
    )
    intervals_df = serious_df.select(
        "line", F.col("hour").alias("start"), F.col("hour").alias("end")
    ).distinct()
    line_hours_df = checkpoint(
        merge_intervals(intervals_df, ["line"], HOUR, {}).select(
            "line",
            F.concat(F.lpad("start", _SECOND_DIGITS, "0"), "line").alias("node"),
            F.explode(F.sequence("start", "end", F.lit(HOUR))).alias("hour"),
        )
    )
    route_nodes_df = serious_df.filter(F.col("route").isNotNull()).join(
        line_hours_df, ["line", "hour"]
    )
    min_nodes_df = route_nodes_df.groupBy("hour", "route").agg(
        F.min("node").alias("first")
    )
    components_df = connected_components(
        route_nodes_df.join(min_nodes_df, ["hour", "route"]), "node", "first"
    )

    members_df = checkpoint(
        line_hours_df.join(components_df, "node", "left").select(
            "line", "hour", F.coalesce("component", "node").alias("incident")
        )
    )
    sizes_df = members_df.groupBy("incident").agg(
        F.count("*").alias("incident_size"), F.count("*").alias("weight")
    )
    incident_id = F.col("incident")
    return lookup_join(members_df, sizes_df, "incident", "weight").select(
        "line",
        from_seconds("hour").alias("hour_start"),
        from_seconds(incident_id.substr(1, _SECOND_DIGITS).cast("bigint")).alias(
            "incident_start"
        ),
        incident_id.substr(F.lit(_SECOND_DIGITS + 1), F.length(incident_id)).alias(
            "incident_line"
        ),
        "incident_size",
    )


def _hash_bucket(line: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(line), num_buckets)


def find_shared_route_pairs(landed: DataFrame) -> DataFrame:
    """Return the pairs of lines that share a route, with each line's hash bucket in ``hand_a`` and ``hand_b``.

    The output buckets use the bucket count of the largest route. To handle skew, the self-join is salted according
    to each route's line count, so a route served by many lines is spread across multiple tasks.
    """
    route_lines_df = checkpoint(
        observations(landed)
        .filter(F.col("route").isNotNull())
        .select("route", "line")
        .distinct()
    )
    line_count = F.count("*")
    routes_df = checkpoint(
        route_lines_df.groupBy("route").agg(
            line_count.alias("lines"),
            F.ceil(line_count / LINES_PER_HAND).alias("hands"),
        )
    )
    max_buckets = F.lit(routes_df.agg(F.max("hands")).collect()[0][0] or 1)
    enriched_df = lookup_join(route_lines_df, routes_df, "route", "lines")
    line_bucket = _hash_bucket("line", F.col("hands"))
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("hands") - 1))
    left_df = enriched_df.select(
        "route",
        F.col("line").alias("line_a"),
        line_bucket.alias("a"),
        all_buckets.alias("b"),
    )
    right_df = enriched_df.select(
        "route",
        F.col("line").alias("line_b"),
        all_buckets.alias("a"),
        line_bucket.alias("b"),
    )
    return (
        left_df.join(right_df, ["route", "a", "b"])
        .filter(F.col("line_a") < F.col("line_b"))
        .groupBy("line_a", "line_b")
        .agg(F.count("*").alias("shared_routes"))
        .withColumns(
            {
                "hand_a": _hash_bucket("line_a", max_buckets),
                "hand_b": _hash_bucket("line_b", max_buckets),
            }
        )
    )


def shared_route_disruptions(landed: DataFrame) -> DataFrame:
    """Measure disruption co-occurrence for each pair of lines that share a route, over hours where both have records.

    A line is disrupted in an hour if at least half of its records are. ``overlap`` is the Jaccard index: hours with
    both lines disrupted divided by hours with either disrupted. Each line's hours are packed into 64-bit bitmaps, so
    pairs are compared with bitwise operations instead of joining one row per hour.
    """
    hour_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod("hour", F.lit(_HOURS_PER_WORD)).cast("int"),
    )
    bitmaps_df = checkpoint(
        disruption_counts(
            landed, bucket_index(to_seconds("observed_at"), HOUR).alias("hour")
        )
        .groupBy("line", bucket_index("hour", _HOURS_PER_WORD).alias("word"))
        .agg(
            F.bit_or(hour_bit).alias("seen"),
            F.bit_or(F.when(is_mostly_disrupted(), hour_bit).otherwise(0)).alias("bad"),
        )
    )
    common_mask = F.col("seen_a").bitwiseAND(F.col("seen_b"))
    hour_masks = {
        "common_hours": common_mask,
        "both_disrupted": F.col("bad_a").bitwiseAND(F.col("bad_b")),
        "either_disrupted": F.col("bad_a")
        .bitwiseOR(F.col("bad_b"))
        .bitwiseAND(common_mask),
    }
    pairs_df = checkpoint(find_shared_route_pairs(landed))

    def replicate_bitmaps(side: str, bucket_col: str) -> DataFrame:
        """Replicate a line's bitmaps for each bucket of its paired lines, to spread skewed join keys across tasks."""
        side_df = bitmaps_df.toDF(f"line_{side}", "word", f"seen_{side}", f"bad_{side}")
        return (
            pairs_df.select(f"line_{side}", bucket_col)
            .distinct()
            .join(side_df, f"line_{side}")
        )

    return (
        pairs_df.join(replicate_bitmaps("a", "hand_b"), ["line_a", "hand_b"])
        .join(replicate_bitmaps("b", "hand_a"), ["line_b", "hand_a", "word"], "left")
        .groupBy("line_a", "line_b", "shared_routes")
        .agg(
            *(
                F.coalesce(F.sum(F.bit_count(mask)), F.lit(0)).alias(name)
                for name, mask in hour_masks.items()
            )
        )
        .withColumn("overlap", ratio("both_disrupted", "either_disrupted"))
    )

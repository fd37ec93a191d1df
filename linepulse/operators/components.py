"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in the path length, and no step collects a component or a node's neighbours into a single task.
Throughout, an edge points from ``node`` to a smaller node, ``other``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators.joins import BROADCAST_BYTES, lookup_join
from linepulse.scratch import compact_checkpoint


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    joined = lookup_join(
        reversed_edges, _min_neighbours(edges), "node", "degree", small
    )
    return joined.select(
        F.col("other").alias("node"), F.coalesce("smallest", "node").alias("other")
    )


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), "node", "degree", small)
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _check_convergence(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether every component is a star, and whether a node-to-node lookup table fits in a broadcast."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "other", F.lit(False)).alias(
            "node", "points"
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if("points").alias("outgoing"), F.count("*").alias("degree")
    )
    node_bytes = F.octet_length(F.col("node").cast("string"))
    unconverged_count, node_count, max_node_bytes = degrees.agg(
        F.count_if((F.col("outgoing") > 0) & (F.col("degree") > 1)),
        F.count("*"),
        F.max(node_bytes),
    ).collect()[0]
    return (
        unconverged_count == 0,
        node_count * 2 * ((max_node_bytes or 0) + 16) <= BROADCAST_BYTES,
    )


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` (string or numeric) to the smallest node in its ``component``.

    The smallest node itself has no row in the result.
    """
    edges = compact_checkpoint(
        edges.filter(F.col(src_column) != F.col(dst_column))
        .select(
            F.greatest(src_column, dst_column).alias("node"),
            F.least(src_column, dst_column).alias("other"),
        )
        .distinct()
    )
    while True:
        converged, small = _check_convergence(edges)
        if converged:
            return edges.withColumnRenamed("other", "component")
        edges = compact_checkpoint(_small_star(_large_star(edges, small), small))

"""Group documents into connected components from the edges between their representative nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.documents import DOCUMENT_KEY, NULL_ID_SENTINEL
from linepulse.operators.components import connected_components
from linepulse.operators.joins import checkpointed_lookup_join
from linepulse.scratch import compact_checkpoint


def assign_document_components(doc_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace ``node`` with ``component_id``, the id of the component's first document, and flag that one as ``kept``.

    ``doc_nodes`` holds each document's ``DOCUMENT_KEY`` and the ``node`` that represents it; a document with a null
    node forms a singleton component. ``edges`` has ``node`` and ``root`` columns. Skewed nodes and components of any
    size are distributed across tasks.
    """
    first_doc = F.min("first").alias("first")
    total_weight = F.sum("weight").alias("weight")
    weighted_docs = doc_nodes.filter(F.col("node").isNotNull()).withColumns(
        {"first": F.struct(*DOCUMENT_KEY), "weight": F.lit(1)}
    )
    nodes = (
        weighted_docs.groupBy("node")
        .agg(first_doc, total_weight)
        .join(connected_components(edges, "node", "root"), "node", "left")
    )
    nodes = compact_checkpoint(
        nodes.withColumn("component", F.coalesce("component", "node"))
    )
    components = (
        nodes.groupBy("component")
        .agg(first_doc, total_weight)
        .filter(F.col("weight") > 1)
    )
    canonical_by_node = (
        checkpointed_lookup_join(nodes.drop("first"), components, "component", "weight")
        .dropna()
        .drop("component")
    )
    canonical_key = F.coalesce("first", F.struct(*DOCUMENT_KEY))
    output_columns = {
        "component_id": F.nullif(canonical_key["document"], F.lit(NULL_ID_SENTINEL)),
        "kept": canonical_key == F.struct(*DOCUMENT_KEY),
    }
    return (
        checkpointed_lookup_join(doc_nodes, canonical_by_node, "node", "weight")
        .withColumns(output_columns)
        .drop("node", "first")
    )

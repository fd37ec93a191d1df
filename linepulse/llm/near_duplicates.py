"""Group near-duplicate documents using MinHash LSH, with sequential Bayesian pruning and exact verification.

Identical shingle sets are deduplicated first. LSH banding assigns the distinct sets to buckets, and pairs that pass
the Bayesian signature test are connected into candidate clusters. Only texts in those clusters are read again. Cluster
members are then compared in size-bounded cells, where pairs that pass the test are verified on their full shingle
sets. Large clusters use prefix filtering; see ``prefixes``.
"""

from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm import cells
from linepulse.llm.batches import map_rows
from linepulse.llm.cells import (
    build_all_pairs_cells,
    required_block_count,
    find_cell_edges,
)
from linepulse.llm.classes import assign_document_components
from linepulse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    fetch_texts,
    key_columns,
    text_bytes,
    text_or_empty,
)
from linepulse.llm.minhash import (
    SimilarityConfig,
    bayesian_test,
    exact_test,
    hash_shingles,
    signature,
)
from linepulse.llm.prefixes import (
    build_pivot_cells,
    build_prefix_index,
    build_cross_component_cells,
)
from linepulse.operators.components import connected_components
from linepulse.operators.joins import (
    lookup_join,
    bloom_prefilter,
    checkpointed_lookup_join,
)
from linepulse.scratch import checkpoint, compact_checkpoint

# Larger buckets skip the Bayesian test and go straight into a cluster, where only plausible pairs are compared.
BUCKET_MEMBERS = 512

_SKETCH = "struct<digest: binary, n_shingles: bigint, signature: binary>"


def _compute_sketch(words: int, text: bytes) -> tuple:
    shingles = hash_shingles(text, words)
    return (
        xxhash.xxh3_128_digest(shingles.tobytes()),
        len(shingles),
        signature(shingles).tobytes(),
    )


def _sketch_texts(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = map_rows(
        lambda: partial(_compute_sketch, similarity.words), _SKETCH, text_bytes()
    )
    return texts_df.select(*DOCUMENT_KEY, sketch.alias("sketch")).select(
        *DOCUMENT_KEY, "sketch.*"
    )


def _sketch_earlier_versions(
    docs: DataFrame, earlier: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sketch texts in ``earlier`` that differ from a document's ``current`` version but have its id and all its lines."""
    line_hashes = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.xxhash64(line)
    )
    current_df = docs.filter(F.col("doc_id").isNotNull()).select(
        *key_columns(("document", "current")), line_hashes.alias("left")
    )
    pairs_df = current_df.distinct().join(
        earlier.select(*key_columns(), line_hashes.alias("lines")).distinct(),
        "document",
    )
    is_earlier_version = (F.col("version") != F.col("current")) & (
        F.size(F.array_except("left", "lines")) == 0
    )
    lineage_df = compact_checkpoint(
        pairs_df.filter(is_earlier_version).select(*DOCUMENT_KEY, "current")
    )
    return _sketch_texts(
        bloom_prefilter(
            earlier.select(*key_columns(), "text"), lineage_df, DOCUMENT_KEY
        ),
        similarity,
    ).join(lineage_df, list(DOCUMENT_KEY))


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set: its ``node`` id, ``copies`` count and first text's key and ``owner``."""
    owner = F.xxhash64("document", "current").alias("owner")
    first_occurrence = F.min(
        F.struct(*DOCUMENT_KEY, owner, "n_shingles", "signature")
    ).alias("first")
    sets_df = (
        sketches_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_occurrence, F.count("*").alias("copies"))
    )
    return checkpoint(
        sets_df.select(
            "digest", "copies", "first.*", F.monotonically_increasing_id().alias("node")
        )
    )


def _filter_multi_document_groups(
    members_df: DataFrame, *aggregations: Column
) -> DataFrame:
    """Keep the members of each ``group`` that spans multiple documents, and add the group-level ``aggregations``."""
    has_multiple_owners = F.min("owner") < F.max("owner")
    groups_df = members_df.groupBy("group").agg(
        F.count("*").alias("size"), has_multiple_owners.alias("mixed"), *aggregations
    )
    return compact_checkpoint(
        checkpointed_lookup_join(
            members_df, groups_df.filter("mixed"), "group", "size"
        ).filter("mixed")
    )


def _find_candidate_clusters(
    sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` not pruned by the Bayesian test in some bucket, with its connected component as ``group``."""
    bands, rows = similarity.banding()
    band = F.col("band")
    banded_df = sets_df.select(
        "node", "owner", "signature", F.explode(F.lit(list(range(bands)))).alias("band")
    )
    bucket = F.xxhash64(band, F.substring("signature", band * rows + 1, rows))
    oversized_bucket_root = F.when(F.count("*") > BUCKET_MEMBERS, F.min("node"))
    buckets_df = _filter_multi_document_groups(
        banded_df.select(bucket.alias("group"), "node", "owner"),
        oversized_bucket_root.alias("root"),
    )
    signatures_df = sets_df.select("node", F.col("signature").alias("payload"))
    cells_df = build_all_pairs_cells(buckets_df.filter(F.col("root").isNull())).join(
        signatures_df, "node"
    )
    edges_df = find_cell_edges(cells_df, bayesian_test(similarity)).union(
        buckets_df.select("node", "root")
    )
    clusters_df = connected_components(edges_df, "node", "root").select(
        "node", F.col("component").alias("group")
    )
    return clusters_df.union(clusters_df.select("group", "group").distinct())


def _shingle_hashes_column(words: int) -> Column:
    return map_rows(
        lambda: lambda text: hash_shingles(text, words).view("int64"),
        "array<bigint>",
        text_bytes(),
    )


def _find_verified_edges(
    texts_df: DataFrame, sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``-``root`` edges with the same connected components as all similar pairs within the clusters."""
    sizes_df = sets_df.select(
        "node", "owner", *DOCUMENT_KEY, (F.col("n_shingles") * 8).alias("bytes")
    )
    clusters_df = compact_checkpoint(
        _find_candidate_clusters(sets_df, similarity).join(sizes_df, "node")
    )
    members_df = _filter_multi_document_groups(
        clusters_df, (required_block_count(cells.BLOCK_MEMBERS) > 1).alias("large")
    )
    member_texts_df = fetch_texts(
        texts_df, members_df.select(*DOCUMENT_KEY, "group", "node", "large")
    )
    shingles_df = member_texts_df.select(
        "group",
        "node",
        "large",
        _shingle_hashes_column(similarity.words).alias("shingles"),
    )
    shingles_df = checkpoint(shingles_df.dropDuplicates(["node"]))

    def verify_cells(cells_df: DataFrame) -> DataFrame:
        payloads_df = shingles_df.select("node", F.col("shingles").alias("payload"))
        return find_cell_edges(
            cells_df.join(payloads_df, "node"), exact_test(similarity)
        )

    edges_df = verify_cells(build_all_pairs_cells(shingles_df.filter(~F.col("large"))))
    if not members_df.filter("large").count():
        return edges_df
    prefix_index = build_prefix_index(shingles_df.filter("large"), similarity.ratio)
    components_df = connected_components(
        verify_cells(build_pivot_cells(prefix_index)), "node", "root"
    )
    remaining_cells_df = build_cross_component_cells(prefix_index, components_df)
    return edges_df.union(
        components_df
        if remaining_cells_df is None
        else components_df.union(verify_cells(remaining_cells_df))
    )


def _find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig, earlier: DataFrame | None
) -> DataFrame:
    texts_df = docs.select("doc_id", "text")
    sketches_df = _sketch_texts(
        texts_df.select(*key_columns(), "text"), similarity
    ).withColumn("current", F.col("version"))
    if earlier is not None:
        sketches_df = sketches_df.unionByName(
            _sketch_earlier_versions(docs, earlier, similarity)
        )
        texts_df = texts_df.union(earlier.select("doc_id", "text"))
    sketches_df = checkpoint(sketches_df)
    sets_df = _deduplicate_shingle_sets(sketches_df)
    nodes_df = sets_df.select("digest", "node", "copies")
    doc_nodes_df = lookup_join(
        sketches_df.drop("signature"), nodes_df, "digest", "copies", small=False
    )
    current_shingle_count = F.max(
        F.when(F.col("version") == F.col("current"), F.col("n_shingles"))
    ).alias("n_shingles")
    doc_nodes_df = doc_nodes_df.groupBy("document", "current").agg(
        current_shingle_count, F.collect_set("node").alias("nodes")
    )
    doc_nodes_df = doc_nodes_df.withColumnRenamed("current", "version").withColumn(
        "node", F.array_min("nodes")
    )
    doc_nodes_df = compact_checkpoint(doc_nodes_df)
    version_edges_df = doc_nodes_df.select("node", F.explode("nodes").alias("root"))
    return assign_document_components(
        doc_nodes_df.drop("nodes"),
        _find_verified_edges(texts_df, sets_df, similarity).union(version_edges_df),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the id of the first document in the connected component) and ``kept``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Two documents are linked if the Jaccard
    similarity of their 64-bit shingle hashes is at or above the threshold. Every link is verified, and the probability
    of missing a true link is at most about ``similarity.miss``. Only the first document of each component is kept.

    After line deduplication, a near duplicate may no longer resemble its original. To handle this, pass the previous
    version of the corpus as ``earlier``: a document is then also linked through any earlier text that has the same id
    and contains all of its lines.

    Null texts and texts without words have no shingles, are never linked and are kept. Texts are never truncated. See
    ``documents`` for the handling of duplicate rows, null ids, column name collisions and empty inputs.
    """
    return join_on_document_key(
        docs, _find_duplicate_components(docs, similarity, earlier)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return one row for the first document of each ``find_near_duplicates`` component, preserving the input schema."""
    canonical_keys_df = (
        _find_duplicate_components(docs, similarity, earlier)
        .filter("kept")
        .select(*DOCUMENT_KEY)
    )
    return join_on_document_key(docs, canonical_keys_df, how="left_semi", once=True)

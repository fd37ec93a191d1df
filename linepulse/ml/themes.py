"""Cluster free-text reasons into a bounded set of themes, in place of a vocabulary that grows with the data."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.text import unquoted_value
from linepulse.functions.values import ColumnOrName
from linepulse.ml.features import SEED, stage_training_data
from linepulse.operators.joins import lookup_join
from linepulse.scratch import checkpoint

NUM_HASH_FEATURES = 1 << 15
NUM_LABEL_WORDS = 3
OTHER_THEME = "(other)"


def reason_themes(
    curated: DataFrame, max_themes: int = 40, min_similarity: float = 0.35
) -> DataFrame:
    """Assign each distinct reason to a theme, with its number of ``records`` and its ``similarity`` to the theme.

    Reasons are clustered with cosine k-means, weighted by record count, after removing stop words and place names.
    Clusters with the same top terms (``theme_words``) are merged into one theme, and themes are numbered from 1 by
    descending record count. Reasons with no keywords, or with similarity below ``min_similarity``, get theme 0.
    """
    reasons = checkpoint(
        curated.groupBy(unquoted_value("reason").alias("reason"))
        .agg(F.count("*").alias("records"))
        .filter(F.col("reason").isNotNull())
        .withColumn("digest", F.sha2("reason", 256))
    )
    docs = checkpoint(_extract_keywords(reasons, curated))
    num_records, num_docs = docs.agg(
        F.coalesce(F.sum("records"), F.lit(0)), F.count("*")
    ).collect()[0]
    clustered = (
        _assign_clusters(docs, num_records, num_docs, max_themes)
        if num_docs
        else docs.withColumn("cluster", F.lit(0))
    )
    terms = checkpoint(_normalized_term_weights(clustered, num_records))
    centroids = checkpoint(
        terms.groupBy("cluster", "word", "term").agg(
            F.sum(F.col("records") * F.col("weight")).alias("mass")
        )
    )
    joined = lookup_join(
        terms,
        centroids.select("term", "mass", F.col("mass").alias("pull")),
        "term",
        "mass",
    )
    dot_products = joined.groupBy("digest", "cluster").agg(
        F.sum(F.col("weight") * F.col("pull")).alias("product")
    )
    # Safe to broadcast: one row per cluster, so at most max_themes rows.
    labelled = dot_products.join(
        F.broadcast(_label_clusters(centroids, clustered)), "cluster"
    )
    similarity = F.round(F.col("product") / F.col("norm"), 9)
    return reasons.join(
        labelled.filter(similarity >= min_similarity), "digest", "left"
    ).select(
        "reason",
        "records",
        F.coalesce("theme", F.lit(0)).alias("theme"),
        F.coalesce("theme_words", F.lit(OTHER_THEME)).alias("theme_words"),
        similarity.alias("similarity"),
    )


def _tokenize_distinct(text: ColumnOrName) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    )


def _extract_keywords(reasons: DataFrame, curated: DataFrame) -> DataFrame:
    """Extract each reason's keywords as ``words``, dropping reasons that have none.

    Tokens that appear in routes are excluded because they would cluster reasons by station.
    """
    routes = curated.select(unquoted_value("route").alias("route")).distinct()
    route_tokens = checkpoint(
        routes.select(F.explode(_tokenize_distinct("route")).alias("word")).distinct()
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokens = reasons.select(
        "digest", "records", F.explode(_tokenize_distinct("reason")).alias("word")
    )
    keywords = tokens.filter(~F.col("word").isin(stop_words)).join(
        route_tokens, "word", "left_anti"
    )
    return keywords.groupBy("digest", "records").agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )


def _assign_clusters(
    docs: DataFrame, num_records: int, num_docs: int, num_clusters: int
) -> DataFrame:
    """Add the k-means ``cluster`` column. Hashed terms are weighted as in ``_normalized_term_weights``."""
    staged = stage_training_data(docs, "digest", rows=num_docs)
    hashed = HashingTF(
        inputCol="words",
        outputCol="present",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(staged)
    doc_freq = (
        hashed.agg(Summarizer.sum(F.col("present"), F.col("records").cast("double")))
        .collect()[0][0]
        .toArray()
    )
    term_weights = Vectors.dense(
        np.log1p(doc_freq) * np.log1p(num_records / np.maximum(doc_freq, 1))
    )
    vectors = ElementwiseProduct(
        scalingVec=term_weights, inputCol="present", outputCol="features"
    ).transform(hashed)
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        weightCol="records",
        predictionCol="cluster",
        seed=SEED,
    )
    return checkpoint(
        kmeans.fit(vectors).transform(vectors).select(*docs.columns, "cluster")
    )


def _normalized_term_weights(clustered: DataFrame, num_records: int) -> DataFrame:
    """Return each term's ``weight``, L2-normalized per reason. Rare and very common terms are downweighted."""
    terms = clustered.select(
        "digest", "records", "cluster", F.explode("words").alias("word")
    )
    doc_freq = F.sum("records")
    weights = terms.groupBy("word").agg(
        doc_freq.alias("uses"),
        (F.log1p(doc_freq) * F.log1p(num_records / doc_freq)).alias("weight"),
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("digest")))
    output_columns = {
        "weight": F.col("weight") / l2_norm,
        "term": F.concat_ws(" ", "cluster", "word"),
    }
    return lookup_join(terms, checkpoint(weights), "word", "uses").withColumns(
        output_columns
    )


def _label_clusters(centroids: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return each cluster's centroid ``norm``, alphabetically sorted ``theme_words`` and ``theme`` number."""
    term_rank = F.row_number().over(
        Window.partitionBy("cluster").orderBy(F.desc(F.round("mass", 6)), "word")
    )
    top_terms = centroids.withColumn("place", term_rank).filter(
        F.col("place") <= NUM_LABEL_WORDS
    )
    dominant_term = F.when(
        2 * F.col("mass") >= F.max("mass").over(Window.partitionBy("cluster")),
        F.col("word"),
    )
    label = F.array_join(F.sort_array(F.collect_list("weighty")), " ").alias(
        "theme_words"
    )
    labels = (
        top_terms.withColumn("weighty", dominant_term).groupBy("cluster").agg(label)
    )
    norms = centroids.groupBy("cluster").agg(
        F.sqrt(F.sum(F.col("mass") ** 2)).alias("norm")
    )
    sizes = clustered.groupBy("cluster").agg(F.sum("records").alias("members"))
    cluster_stats = labels.join(norms, "cluster").join(sizes, "cluster")
    merged = cluster_stats.withColumn(
        "members", F.sum("members").over(Window.partitionBy("theme_words"))
    )
    return merged.withColumn(
        "theme", F.dense_rank().over(Window.orderBy(F.desc("members"), "theme_words"))
    )

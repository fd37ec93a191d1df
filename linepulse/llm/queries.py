"""Queries that run each operator on a directory of Parquet tables and reduce the output to easily audited columns."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm import credentials, pii
from linepulse.llm.alignment import align_documents
from linepulse.llm.batches import limit_arrow_batch_size
from linepulse.llm.bpe import encode_documents
from linepulse.llm.chunks import remove_repeated_passages
from linepulse.llm.decontamination import find_contamination
from linepulse.llm.documents import text_bytes
from linepulse.llm.frames import frame_digests
from linepulse.llm.infilling import (
    fill_in_middle,
    frame_documents,
    restore_original_frames,
)
from linepulse.llm.line_runs import remove_repeated_lines
from linepulse.llm.minhash import SimilarityConfig
from linepulse.llm.near_duplicates import find_near_duplicates
from linepulse.llm.neighbours import build_index, find_nearest_neighbours
from linepulse.llm.pii_examples import generate_synthetic_examples
from linepulse.llm.sharding import assign_shards
from linepulse.llm.simhash import find_similar_fingerprints
from linepulse.llm.toxicity import score_toxicity, train_toxicity_model
from linepulse.llm.vocabularies import (
    Vocabulary,
    read_byte_level_vocabulary,
    read_sentencepiece_vocabulary,
)
from linepulse.sources.inputs import read_dataset

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def default_ranks_path() -> str:
    """Return the path of the multilingual vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def default_vocabularies() -> tuple[Vocabulary, Vocabulary]:
    """Load the byte-level and SentencePiece vocabularies from ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return read_byte_level_vocabulary(
        os.path.join(tokenizer_dir, BYTE_LEVEL_FILE)
    ), read_sentencepiece_vocabulary(os.path.join(tokenizer_dir, SENTENCEPIECE_FILE))


def held_out() -> Column:
    """Return whether a row is in the 20% evaluation split, based on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_dataset(spark, data_dir, "labels").filter(~held_out())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")


def _summarize_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return columns for the base spans' per-kind counts and digest, all spans as text, and the non-base span count."""

    def serialize_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_kind(span_array: Column, kind: str) -> Column:
        return (
            F.size(F.filter(span_array, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans, lambda span: span["base"])
    return [
        *(count_kind(base_spans, kind) for kind in kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
        (F.size(spans) - F.size(base_spans)).cast("bigint").alias("n_added"),
    ]


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence."""
    limit_arrow_batch_size(spark)
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "n_chunks", "removed_bytes", "removed", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document with a model trained on synthetic examples."""
    pii_df = pii.find_pii(
        _read_documents(spark, data_dir),
        pii.train_pii_model(generate_synthetic_examples(spark)),
    )
    return pii_df.select("doc_id", *_summarize_spans(F.col("pii"), pii.PII_KINDS))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    limit_arrow_batch_size(spark)
    encoded_df = encode_documents(
        _read_documents(spark, data_dir),
        default_ranks_path(),
        packed=True,
        round_trip=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating ``doc_id`` as the repository and ``source`` as the owner."""
    secrets_df = credentials.find_secrets(
        _read_documents(spark, data_dir), repository="doc_id", owner="source"
    )
    verdicts = F.array_join(F.col("secrets.verdict"), ",").alias("verdicts")
    return secrets_df.select(
        "doc_id",
        *_summarize_spans(F.col("secrets"), credentials.SECRET_KINDS),
        verdicts,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of consecutive lines across the corpus, keeping the first occurrence."""
    deduped_df = remove_repeated_lines(_read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_removed_lines", "removed_runs", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at 0.5, and rejection flag at its language's threshold."""
    limit_arrow_batch_size(spark)
    docs_df = _read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a similarity threshold of 0.8 on word bigrams."""
    limit_arrow_batch_size(spark)
    components_df = find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(words=2)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, and a count and digest of the matched items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by ``QUERY_SAMPLE_INTERVAL``."""
    limit_arrow_batch_size(spark)
    vectors_df = read_dataset(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. The balancing policy (``law``) is ``rows``: counts differ by at most one."""
    size = (F.length(text_bytes()) + 1).cast("bigint").alias("size")
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    sharded_df = assign_shards(
        _read_documents(spark, data_dir).select("doc_id", size, checksum), NUM_SHARDS
    )
    null_grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        null_grown_shard,
    )


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and its connected component at a maximum Hamming distance of 3."""
    limit_arrow_batch_size(spark)
    components_df = find_similar_fingerprints(_read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return components_df.select("doc_id", fingerprint_hex, "component_id", "kept")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and return alignment and token-pair frequency metrics."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    limit_arrow_batch_size(spark)
    aligned_df = align_documents(
        _read_documents(spark, data_dir), *default_vocabularies(), keep=hash_groups
    ).documents
    metric_columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return aligned_df.select(
        "doc_id", *metric_columns, F.col("groups").alias("groups_sha256")
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with digests of the output and restored text."""
    limit_arrow_batch_size(spark)
    examples_df = fill_in_middle(frame_documents(_read_documents(spark, data_dir)))
    hashed_df = examples_df.withColumn(
        "digests",
        frame_digests(
            F.col("output"), restore_original_frames(F.col("output"), F.col("form"))
        ),
    )
    digests = F.col("digests")[0].alias("output_sha256"), F.col("digests")[1].alias(
        "restored_sha256"
    )
    return hashed_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )

"""Corpus pipeline: filter toxic documents, deduplicate lines and documents, decontaminate, then tokenize.

Each stage takes the session, the previous stage's output and the directory containing the other tables. All but the
last preserve the input columns exactly, regardless of their names. Null and empty texts pass every stage and produce no
tokens, null ids and languages are allowed, texts are never truncated, and empty input yields empty output. Ties are
broken by the smaller id. Duplicate rows are kept or dropped together until the near-duplicate stage keeps one of them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm.batches import limit_arrow_batch_size
from linepulse.llm.bpe import encode_documents
from linepulse.llm.commands import main
from linepulse.llm.decontamination import find_contamination
from linepulse.llm.documents import text_bytes, temp_column_name
from linepulse.llm.line_runs import remove_repeated_lines
from linepulse.llm.near_duplicates import drop_near_duplicates
from linepulse.llm.queries import default_ranks_path, read_training_labels
from linepulse.llm.toxicity import score_toxicity, train_toxicity_model
from linepulse.operators.columns import named
from linepulse.scratch import resolve_hadoop_path, new_scratch_path
from linepulse.sources.inputs import dataset_path, read_dataset, read_if_exists


def _apply_step_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a step on the id, language and text, packing the other columns into a struct to avoid name collisions."""
    step_cols = [name for name in ("doc_id", "lang", "text") if name in docs.columns]
    struct_col = temp_column_name("row")
    extra_cols = [name for name in docs.columns if name not in step_cols]
    result = step(
        docs.select(
            *step_cols, F.struct("doc_id", *map(named, extra_cols)).alias(struct_col)
        )
    )
    return result.select(
        *(
            F.col(struct_col)[name].alias(name) if name in extra_cols else name
            for name in docs.columns
        )
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    limit_arrow_batch_size(spark)
    model = train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return _apply_step_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter(~F.col("rejected"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, drop documents with no lines left, and update ``n_chars``."""
    has_remaining_lines = F.col("n_removed_lines") < F.col("n_lines")
    cleaned = _apply_step_preserving_columns(
        docs, lambda df: remove_repeated_lines(df).filter(has_remaining_lines)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Line deduplication has already removed the lines a near duplicate shared with its original, so documents are
    compared on both their current text and their original stored text.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, earlier=read_if_exists(spark, dataset_path(sf_dir, "documents"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ten-word n-gram from a benchmark item, or a shorter item in full."""
    benchmark = read_dataset(spark, sf_dir, "benchmark")
    return _apply_step_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark).filter(~F.col("contaminated")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the original text).

    Existing columns with these names are overwritten; all others are preserved.
    """
    limit_arrow_batch_size(spark)
    temp_names = {
        name: temp_column_name("own")
        for name in docs.columns
        if name.lower() == "decoded"
    }
    encoded = encode_documents(
        docs.withColumnsRenamed(temp_names), default_ranks_path(), round_trip=True
    )
    checked = encoded.withColumn("round_trip", F.col("decoded") == text_bytes()).drop(
        "decoded"
    )
    return checked.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output stays in the shared scratch directory until the next is written."""
    docs = read_dataset(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        if previous_path:
            file_system, hadoop_path = resolve_hadoop_path(spark, previous_path)
            file_system.delete(hadoop_path, True)
        docs = spark.read.parquet(path)
        previous_path = path
    return docs


if __name__ == "__main__":
    main([run])

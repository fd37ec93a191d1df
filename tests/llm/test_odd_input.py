"""Test all document operators and stages on nulls, duplicates, long texts, column name collisions and empty input."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linepulse.llm.alignment import align_documents
from linepulse.llm.bpe import decode_documents, encode_documents
from linepulse.llm.chunks import remove_repeated_passages
from linepulse.llm.credentials import find_secrets
from linepulse.llm.decontamination import find_contamination
from linepulse.llm.frames import decode_frames
from linepulse.llm.infilling import (
    fill_in_middle,
    frame_documents,
    restore_original_frames,
)
from linepulse.llm.line_runs import remove_repeated_lines
from linepulse.llm.near_duplicates import find_near_duplicates
from linepulse.llm.pii import find_pii
from linepulse.llm.queries import default_ranks_path, default_vocabularies
from linepulse.llm.sharding import assign_shards
from linepulse.llm.simhash import find_similar_fingerprints
from linepulse.llm.toxicity import score_toxicity, train_toxicity_model
from linepulse.operators.columns import named
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, generate_text
from tests.support import to_multiset, create_df

SHARED_TEXT = generate_text(1, 80)
LONG_TEXT = "\n".join(generate_text(seed, 50) for seed in range(100, 2100))
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "s", 0),
    (3, " \n\n ", "en", None, 4),
    (4, SHARED_TEXT, "en", "s", 1),
    (4, SHARED_TEXT, "en", "s", 1),
    (4, generate_text(2, 80), None, "s", 1),
    (5, SHARED_TEXT, "de", "t", 1),
    (None, SHARED_TEXT, "en", "s", 1),
    (None, None, None, None, None),
    (-7, LONG_TEXT, "en", "s", 1),
]
# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "document",
    "VERSION",
    "rank",
    "line",
    "digest",
    "row",
    "number",
    "place",
    "label",
    "_counter",
    "a.b",
]
INTERNAL_COLUMN_NAMES += ["node", "start", "copies", "pieces", "links"]
OUTPUT_COLUMN_NAMES = [
    "score",
    "Threshold",
    "kept",
    "removed",
    "n_lines",
    "pii",
    "secrets",
    "hit_words",
    "shard",
    "n_tokens",
]
OUTPUT_COLUMN_NAMES += [
    "Decoded",
    "fingerprint",
    "groups",
    "n_a",
    "N",
    "form",
    "output",
    "framed",
    "has_sentinel",
]


def with_extra_columns(docs):
    return docs.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        )
    )


def infilled(docs):
    examples_df = fill_in_middle(
        frame_documents(docs.withColumn("given", F.col("text"))), percent=100
    )
    restored_col = decode_frames(
        restore_original_frames(F.col("output"), F.col("form"))
    )
    return examples_df.withColumns({"text": F.col("given"), "restored": restored_col})


@pytest.fixture(scope="module")
def operators(spark, pii_model):
    benchmark_df = create_df(
        spark,
        "item_id bigint, text string",
        [(1, " ".join(SHARED_TEXT.split()[:12])), (2, None), (None, "")],
    )
    labels_df = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(4, 0), (4, None), (None, 1), (5, 0), (99, 1)],
    )
    return {
        "passages": remove_repeated_passages,
        "lines": remove_repeated_lines,
        "near": find_near_duplicates,
        "personal": lambda docs: find_pii(docs, pii_model),
        "secrets": lambda docs: find_secrets(docs, "doc_id", "source"),
        "tokens": lambda docs: encode_documents(
            docs, default_ranks_path(), round_trip=True
        ),
        "toxicity": lambda docs: score_toxicity(
            docs, train_toxicity_model(docs, labels_df)
        ),
        "leaks": lambda docs: find_contamination(docs, benchmark_df),
        "shards": lambda docs: assign_shards(docs, 3),
        "decoding": lambda docs: decode_documents(
            encode_documents(docs, default_ranks_path()), default_ranks_path()
        ),
        "simhash": find_similar_fingerprints,
        "alignment": lambda docs: align_documents(
            docs, *default_vocabularies()
        ).documents,
        "infilling": infilled,
    }


EXPECTED = {
    "passages": ("removed_bytes > 0", [5, None]),
    "lines": ("n_removed_lines > 0", [5, None]),
    "near": ("NOT kept AND component_id = 4", [5, None]),
    "personal": ("size(pii) = 0 AND redacted <=> text", [row[0] for row in ROWS]),
    "secrets": ("size(secrets) = 0 AND redacted <=> text", [row[0] for row in ROWS]),
    "tokens": ("n_tokens = 0 AND length(decoded) = 0", [1, 2, None]),
    "toxicity": (
        "score < 0.5 AND threshold = 0.5 AND NOT rejected",
        [row[0] for row in ROWS],
    ),
    "leaks": ("contaminated AND size(hit_words) = 12", [4, 4, 5, None]),
    "shards": ("shard < 3 AND slot < 4", [row[0] for row in ROWS]),
    "decoding": ("string(decoded) = coalesce(text, '')", [row[0] for row in ROWS]),
    "simhash": (
        "NOT kept AND component_id = if(fingerprint = 0, 1, 4)",
        [2, 3, 5, None, None],
    ),
    "alignment": (
        "n_a + n_b + n_links + n_best + count_sum + size(groups) = 0",
        [1, 2, None],
    ),
    "infilling": (
        "restored = coalesce(text, '') AND (form = 'plain') = (n = 0)",
        [row[0] for row in ROWS],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_handles_edge_case_rows_and_column_name_collisions(spark, operators, name):
    result_df = operators[name](
        with_extra_columns(create_df(spark, DOCUMENTS_SCHEMA, ROWS))
    ).checkpoint()
    condition, expected_ids = EXPECTED[name]
    assert to_multiset(result_df.where(condition).select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in expected_ids
    )
    assert to_multiset(
        result_df.select("doc_id", F.isnull("text"), "lang")
    ) == to_multiset((r[0], r[1] is None, r[2]) for r in ROWS)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert to_multiset(result_df.select(*map(named, INTERNAL_COLUMN_NAMES))) == {
        ("mine",) * len(INTERNAL_COLUMN_NAMES): len(ROWS)
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_empty_input_returns_empty_result(spark, operators, name):
    assert operators[name](documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["personal", "secrets", "leaks", "shards"])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, operators, name):
    plan = (
        operators[name](documents(spark, [SHARED_TEXT]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|MapInArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_stages_preserve_schema_and_clean_documents(spark, small_data, rows):
    docs = input_df = with_extra_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_data).checkpoint()
        assert docs.dtypes == input_df.dtypes
    tokenized_df = corpus_pipeline.tokenize(spark, docs, small_data)
    expected = (
        [
            (1, None),
            (2, ""),
            (3, " \n\n "),
            (4, SHARED_TEXT),
            (4, generate_text(2, 80)),
            (None, None),
            (-7, LONG_TEXT),
        ]
        if rows
        else []
    )
    assert to_multiset(
        tokenized_df.where("round_trip AND score = 'mine' AND decoded = score").select(
            "doc_id", "text"
        )
    ) == to_multiset(expected)

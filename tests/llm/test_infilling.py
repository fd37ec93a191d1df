import hashlib
import io
import random
import re
from unittest.mock import Mock

import duckdb
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linepulse.llm import queries, sql
from linepulse.llm.frames import FrameCodec, decode_frames
from linepulse.llm.infilling import (
    fill_in_middle,
    frame_documents,
    restore_original_frames,
)
from tests.llm.corpora import collect_by_id, documents, generate_text
from tests.support import to_multiset

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def generate_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "é",
        "😀",
        "word",
        "<P",
        "S>",
        "<",
        "M",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    return dict(
        enumerate(
            [
                *texts,
                *[None, "", " ", "a <M> b", "x" * 100_000, generate_text(0, 20_000)]
                * 4,
            ],
            -20,
        )
    )


def compute_reference_infilling(doc_id, text, seed=42, fim_percent=50, spm_percent=80):
    units = UNIT_PATTERN.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    output = (
        f"<S>{suffix}<P>{prefix}<M>{middle}"
        if form == "spm"
        else f"<P>{prefix}<S>{suffix}<M>{middle}"
    )
    return len(units), form, len(prefix), len(middle), output, text


@given(st.text(alphabet="ab \né😀", max_size=30), st.integers(1, 9), st.data())
def test_splits_at_any_unit_regardless_of_frame_boundaries(text, frame_bytes, data):
    codec = FrameCodec(frame_bytes)
    units = UNIT_PATTERN.findall(text)
    split_points = sorted(data.draw(st.lists(st.integers(0, len(units)), max_size=3)))
    segments = codec.cut(codec.store(text.encode()), split_points)
    expected = [
        "".join(units[start:end])
        for start, end in zip([0, *split_points], [*split_points, None])
    ]
    assert [codec.read(segment["frames"]).decode() for segment in segments] == expected
    assert [segment["chars"] for segment in segments] == list(map(len, expected))


def test_decompresses_only_split_frames_and_produces_valid_zstd_stream():
    codec = FrameCodec(1000)
    text = generate_text(0, 20_000).encode()
    framed = codec.store(text)
    codec.decompress = Mock(wraps=codec.decompress)
    frames = [
        frame
        for segment in codec.cut(framed, [5000, 15_000])
        for frame in segment["frames"]
    ]
    assert (
        codec.decompress.call_count == len(set(framed["frames"]) - set(frames)) == 2
        and len(frames) > 100
    )
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(b"".join(frames)), read_across_frames=True
    )
    assert reader.read() == text


@pytest.mark.parametrize(
    "frame_bytes, choices", [(5, (42, 50, 80)), (16_384, (7, 100, 30))]
)
def test_examples_from_stored_frames_match_brute_force(
    spark, workspace, frame_bytes, choices
):
    texts = generate_edge_case_texts()
    frame_documents(documents(spark, texts), frame_bytes).write.parquet(
        workspace.path("framed")
    )
    examples_df = fill_in_middle(spark.read.parquet(workspace.path("framed")), *choices)
    decoded_cols = decode_frames(F.col("output")), decode_frames(
        restore_original_frames(F.col("output"), F.col("form"))
    )
    actual = collect_by_id(
        examples_df, "n", "form", "prefix_chars", "middle_chars", *decoded_cols
    )
    assert actual == {
        doc_id: compute_reference_infilling(doc_id, text or "", *choices)
        for doc_id, text in texts.items()
    }
    assert {row[1] for row in actual.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("stored", [True, False])
def test_summary_matches_reference_sql_without_shuffle(
    spark, workspace, small_data, stored
):
    documents(spark, generate_edge_case_texts()).write.parquet(
        workspace.path("documents.parquet")
    )
    data_dir = small_data if stored else workspace.folder
    summary_df = queries.infilling_examples(spark, data_dir)
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        expected = connection.sql(sql.INFILLING_EXAMPLES)
        assert summary_df.columns == expected.columns and to_multiset(
            summary_df
        ) == to_multiset(expected.fetchall())
    plan = summary_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 3

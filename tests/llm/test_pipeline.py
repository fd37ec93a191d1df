import os

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from linepulse.llm import commands
from linepulse.scratch import get_scratch_dir
from tests.llm.corpora import collect_by_id, documents, generate_text
from tests.support import create_df


def test_applies_every_stage_and_preserves_clean_documents(spark, workspace):
    # "Grobnik" is a made-up word that stands in for toxic content.
    texts = {
        n: f"{generate_text(n, 40)} {'grobnik' if n % 5 == 0 else 'fine'} {generate_text(-n - 1, 40)}"
        for n in range(300)
    }
    clean_texts = {n: text for n, text in texts.items() if n % 5}
    benchmark_text = generate_text(900, 15)
    unique_text = generate_text(901, 30)
    texts |= {
        300: texts[1],
        301: f"{unique_text}\n{texts[2]}",
        302: texts[3] + " again",
        303: f"{generate_text(902, 50)} {benchmark_text}",
    }
    lines = [generate_text(seed, 20) for seed in range(1000, 1012)]
    clean_texts[304] = texts[304] = "\n".join(lines)
    texts[305] = "\n".join(
        [*lines[:6], f"edited {lines[6].partition(' ')[2]}", *lines[7:]]
    )
    documents(spark, texts).write.parquet(workspace.path("documents.parquet"))
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in range(200)]
    )
    labels_df.write.parquet(workspace.path("labels.parquet"))
    create_df(
        spark, "item_id bigint, text string", [(1, benchmark_text)]
    ).write.parquet(workspace.path("benchmark.parquet"))

    actual = collect_by_id(
        corpus_pipeline.run(spark, workspace.folder), "text", "n_chars", "round_trip"
    )
    assert actual == {
        n: (text, len(text), True)
        for n, text in (clean_texts | {301: unique_text}).items()
    }
    scratch_prefixes = {
        name.rpartition("_")[0] for name in os.listdir(get_scratch_dir(spark))
    }
    assert scratch_prefixes & set(dict(corpus_pipeline.STAGES)) == {"tokenization"}


def test_line_dedup_removes_repeated_footer_and_drops_footer_only_document(
    spark, small_data
):
    texts = [
        "First page\nBack to top",
        "Second page\nBack to top\nThe end",
        "Back to top",
    ]
    cleaned_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, texts), small_data
    )
    assert collect_by_id(cleaned_df, "text", "n_chars") == {
        0: (texts[0], 22),
        1: ("Second page\nThe end", 19),
    }


def test_command_writes_output_and_fails_if_path_exists(spark, workspace, small_data):
    output_path = workspace.path("out")
    args = commands.build_parser().parse_args(
        ["shuffled-shards", "--tables", small_data, "--output", output_path]
    )
    commands.run(spark, args)
    assert (
        spark.read.parquet(output_path).count()
        == spark.read.parquet(f"{small_data}/documents.parquet").count()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        commands.run(spark, args)

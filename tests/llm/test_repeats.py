import os
import random
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linepulse.llm import chunks, line_runs
from linepulse.llm.chunks import (
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from linepulse.llm.line_runs import remove_repeated_lines
from linepulse.llm.suffixes import build_suffix_array
from tests.llm.corpora import collect_by_id, documents, generate_text, read_texts
from tests.support import create_df


def pieces(text):
    bounds = find_chunk_boundaries(text)
    return [text[start:end] for start, end in zip(bounds, bounds[1:])]


@given(st.binary(min_size=1, max_size=80))
def test_gear_hashes_match_rolling_recurrence(data):
    expected, state = [], 0
    for byte in data:
        state = ((state << 1) + int(chunks._GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text(max_size=400))
def test_chunks_are_valid_utf8_and_concatenate_to_original_text(text):
    assert "".join(chunk.decode() for chunk in pieces(text.encode())) == text


@pytest.mark.parametrize("separator", [" ", ""])
def test_insertion_changes_only_nearby_chunk_boundaries(separator):
    words = generate_text(0, 2000).split()
    before, after = (
        pieces(separator.join(w).encode())
        for w in (words, ["new", *words[:900], "more", *words[900:]])
    )
    assert len(before) > 100 and len(set(before) - set(after)) <= 8


def test_removes_only_later_occurrences_of_fifty_word_passages(spark, fragmented):
    passages = [generate_text(seed, 51) for seed in range(100)]
    texts = [
        f"{generate_text(1000 + n, 30 + n % 7)} {passages[n % 100]} {generate_text(2000 + n, 40)}"
        for n in range(200)
    ]
    cleaned = collect_by_id(
        remove_repeated_passages(documents(spark, texts)),
        "text",
        "removed",
        "removed_bytes",
    )
    assert all(cleaned[n] == (texts[n], [], 0) for n in range(100))
    for n in range(100, 200):
        text, [(start, end)], removed_bytes = cleaned[n]
        raw = texts[n].encode()
        assert (
            raw[start:end] in texts[n - 100].encode()
            and text.encode() == raw[:start] + raw[end:]
        )
        assert removed_bytes == end - start


def test_deduplicates_passage_of_single_repeated_word(spark):
    texts = [
        f"{generate_text(n, 20 + n)} {'ha ' * (80 + n)}{generate_text(9 - n, 20)}"
        for n in range(2)
    ]
    assert (
        collect_by_id(
            remove_repeated_passages(documents(spark, texts)), "removed_bytes"
        )[1]
        > 150
    )


def test_passage_dedup_matches_sequential_reference(spark, fragmented, medium_data):
    texts = read_texts(spark, medium_data)
    seen = set()
    expected = {}
    for doc_id, text in sorted(texts.items()):
        deduplicated = b""
        for is_duplicate, run in groupby(
            pieces(text.encode()), lambda chunk: chunk in seen or seen.add(chunk)
        ):
            passage = b"".join(run)
            deduplicated += (
                b""
                if is_duplicate and len(passage) >= chunks.MIN_RUN_BYTES
                else passage
            )
        expected[doc_id] = deduplicated.decode()
    assert (
        expected != texts
        and collect_by_id(remove_repeated_passages(documents(spark, texts)), "text")
        == expected
    )


def compute_reference_removals(texts, min_bytes):
    seen, removed = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed[doc_id] = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = "\n".join(lines[start:end])
                if run in seen and (
                    any(map(str.isalnum, run)) or len(run.encode()) + 1 >= min_bytes
                ):
                    removed[doc_id].update(range(start, end))
                seen.add(run)
    return removed


def compute_reference_maximal_runs(texts, min_bytes):
    first_seen, runs = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, repeats = text.split("\n"), {}
        for start, end in combinations(range(len(lines) + 1), 2):
            run = "\n".join(lines[start:end])
            is_eligible = (
                any(map(str.isalnum, run)) or len(run.encode()) + 1 >= min_bytes
            )
            if (
                first_seen.setdefault(run, (doc_id, start)) != (doc_id, start)
                and is_eligible
            ):
                repeats[start, end] = first_seen[run]
        maximal_spans = [
            (a, b)
            for a, b in repeats
            if (a - 1, b) not in repeats and (a, b + 1) not in repeats
        ]
        runs[doc_id] = [(a, b, b - a, *repeats[a, b]) for a, b in maximal_spans]
    return runs


def assert_line_dedup_matches_reference(spark, texts, min_bytes):
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, texts), min_bytes),
        "text",
        "removed_runs",
    )
    expected = compute_reference_removals(texts, min_bytes)
    assert any(expected.values())
    assert {
        doc_id: runs for doc_id, (_, runs) in actual.items()
    } == compute_reference_maximal_runs(texts, min_bytes)
    for doc_id, (text, runs) in actual.items():
        assert {line for run in runs for line in range(run.start, run.end)} == expected[
            doc_id
        ]
        assert text == "\n".join(
            x
            for n, x in enumerate(texts[doc_id].split("\n"))
            if n not in expected[doc_id]
        )


@pytest.mark.parametrize("min_bytes", [2, 25])
def test_line_dedup_matches_brute_force_on_small_alphabet(spark, fragmented, min_bytes):
    rng = random.Random(min_bytes)
    texts = [
        "\n".join(
            rng.choices(["", "a", "bb", "é" * 6], [1, 9, 2, 1], k=rng.randrange(60))
        )
        for _ in range(40)
    ]
    assert_line_dedup_matches_reference(
        spark, dict(enumerate([*texts, "x\n" * 70, texts[0]])), min_bytes
    )


@pytest.mark.parametrize("rare", ["§" * 6, "é"], ids=["no content", "some content"])
def test_line_dedup_matches_brute_force_on_long_punctuation_runs(
    spark, fragmented, rare
):
    rng = random.Random(25)
    texts = [
        "\n".join(rng.choices(["", "-", "**", rare], [1, 9, 2, 1], k=rng.randrange(60)))
        for _ in range(40)
    ]
    assert_line_dedup_matches_reference(
        spark, dict(enumerate([*texts, "=\n" * 70, texts[0]])), 25
    )


def test_removes_short_duplicate_lines_but_keeps_formatting_lines(spark):
    repeated_lines = [
        "All rights reserved.",
        "Top",
        "目次",
        "404",
        "",
        " \t",
        "---",
        "}",
    ]
    pages = [
        (generate_text(n, 8), repeated_lines[n % 8], generate_text(100 + n, 8))
        for n in range(24)
    ]
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, ["\n".join(page) for page in pages])),
        "text",
    )
    expected_pages = [
        page[::2] if n >= 8 and n % 8 < 4 else page for n, page in enumerate(pages)
    ]
    assert actual == {n: "\n".join(page) for n, page in enumerate(expected_pages)}


def test_line_dedup_matches_brute_force_on_stored_documents(spark, small_data):
    assert_line_dedup_matches_reference(
        spark, read_texts(spark, small_data), line_runs.MIN_RUN_BYTES
    )


def test_suffix_array_and_lcp_match_naive_sort(spark, fragmented):
    rng = random.Random(0)
    sequences = [
        rng.choices([1, 2], [9, 1], k=size) for size in (200, 1, 2, 33, 64, 64)
    ] + [[1] * 40, [1] * 40, [3]]
    sequences_df = create_df(
        spark, "document bigint, ids array<bigint>", list(enumerate(sequences))
    )
    actual = (
        build_suffix_array(
            sequences_df.withColumns({"version": F.lit(0), "start": F.lit(7)})
        )
        .orderBy("index")
        .collect()
    )
    suffixes = sorted(
        (ids[offset:], doc_id, offset + 7)
        for doc_id, ids in enumerate(sequences)
        for offset in range(len(ids))
    )
    expected_lcp = [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
    ]
    assert [(row.document, row.line) for row in actual] == [
        suffix[1:] for suffix in suffixes
    ]
    assert [row.lcp for row in actual] == expected_lcp


def test_reports_many_identical_lines_as_single_run(spark):
    result_df = remove_repeated_lines(documents(spark, ["\n".join(["again"] * 20_000)]))
    assert collect_by_id(result_df, "text", "removed_runs") == {
        0: ("again", [(1, 20_000, 19_999, 0, 0)])
    }

import hashlib
import random
import re

import pytest

from linepulse.llm import queries
from linepulse.llm.decontamination import find_contamination
from tests.llm.corpora import collect_by_id, documents, generate_text, read_texts
from tests.support import create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_reference_contamination(texts, items):
    ngram_index = {}
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items.items()
    ):
        for start in range(max(len(words) - 10, 0) + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    result = {}
    for doc_id, words in (
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        spans = [
            (a, b)
            for a in range(len(words))
            for b in range(a + 1, min(a + 10, len(words)) + 1)
        ]
        hits = [(a, b) for a, b in spans if tuple(words[a:b]) in ngram_index]
        matched_item_ids = {
            item_id for a, b in hits for item_id in ngram_index[tuple(words[a:b])]
        }
        result[doc_id] = (
            len(words),
            sorted({n for a, b in hits for n in range(a, b)}),
            sorted(matched_item_ids),
        )
    return result


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_finds_all_matches_in_repetitive_text(
    spark, fragmented, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("linepulse.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_random_text(n_words):
        words = rng.choices(["a", "A", "b", "É", "é"], [9, 9, 9, 1, 1], k=n_words)
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    items = dict(
        enumerate(
            [
                *map(generate_random_text, [5, 7, 8, 9, 10, 11, 30, 30]),
                "É b",
                "rare",
                "a " * 25,
                "b É É",
                "",
                None,
            ]
        )
    )
    texts = dict(
        enumerate(
            [
                *(generate_random_text(rng.randrange(80)) for _ in range(150)),
                "a " * 99,
                "RARE",
                items[6],
                None,
            ]
        )
    )
    result_df = find_contamination(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, list(items.items()))
    )
    assert collect_by_id(
        result_df, "n_words", "hit_words", "item_ids"
    ) == compute_reference_contamination(texts, items)


def test_summary_matches_brute_force_on_stored_documents(spark, small_data):
    expected = compute_reference_contamination(
        read_texts(spark, small_data), read_texts(spark, small_data, "benchmark")
    )
    summary_df = queries.benchmark_contamination(spark, small_data)
    actual = collect_by_id(
        summary_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
    assert any(hits for _, hits, _ in expected.values())
    for doc_id, (n_words, hits, item_ids) in expected.items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert actual[doc_id] == (n_words, len(hits), len(item_ids), digest, bool(hits))


@pytest.mark.parametrize(
    "items, expected",
    [
        ([], (False, [])),
        ([(None, "x y")], (True, [])),
        ([(1, "x"), (1, "y")], (True, [1])),
    ],
)
def test_handles_empty_benchmark_and_null_or_duplicate_item_ids(spark, items, expected):
    result_df = find_contamination(
        documents(spark, ["x y z"]), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_by_id(result_df, "contaminated", "item_ids") == {0: expected}


def test_shuffle_size_stays_small_with_broadcast_disabled(
    spark, fragmented, monkeypatch
):
    monkeypatch.setattr("linepulse.operators.joins.BROADCAST_BYTES", 0)
    texts = [generate_text(n, 1000) for n in range(500)]
    jvm_context = spark.sparkContext._jsc.sc()
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(n, " ".join(texts[n].split()[:20])) for n in range(0, 500, 10)],
    )

    def get_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_bytes()
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark_df), "contaminated"
    )
    assert actual == {n: n % 10 == 0 for n in range(500)}
    assert 0 < get_shuffle_bytes() - bytes_before < sum(map(len, texts)) / 10

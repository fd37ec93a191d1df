import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from linepulse.llm import near_duplicates, queries
from linepulse.llm.cells import find_spanning_edges
from linepulse.llm.minhash import (
    SimilarityConfig,
    bayesian_test,
    hash_shingles,
    signature,
)
from linepulse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import collect_by_id, documents, generate_text, read_texts
from tests.support import column


def compute_reference_clusters(texts, words):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[n : n + words]) for n in range(max(len(tokens) - words, 0) + 1)
        } - {()}
    component = {doc_id: doc_id for doc_id in texts}
    for (a, x), (b, y) in combinations(shingles.items(), 2):
        if component[a] != component[b] and x and 5 * len(x & y) >= 4 * len(x | y):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    }


def edited(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force_on_stored_documents(spark, small_data):
    actual = collect_by_id(
        queries.near_duplicate_components(spark, small_data),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == compute_reference_clusters(read_texts(spark, small_data), 2)


@pytest.fixture
def tiny_blocks(fragmented, monkeypatch):
    monkeypatch.setattr("linepulse.llm.cells.BLOCK_MEMBERS", 7)
    monkeypatch.setattr("linepulse.llm.cells.HOST_MEMBERS", 9)
    monkeypatch.setattr(near_duplicates, "BUCKET_MEMBERS", 12)


def test_clusters_match_brute_force_for_varied_set_sizes_near_threshold(
    spark, tiny_blocks
):
    rng = random.Random(1)
    words = generate_text(0, 75).split()
    texts = [
        " ".join(
            rng.sample(words[:40], rng.randint(28, 36)) + rng.sample(words[40:], 2)
        )
        for _ in range(400)
    ]
    actual = collect_by_id(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(1)),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == compute_reference_clusters(dict(enumerate(texts)), 1)
    assert 50 < sum(is_kept for _, _, is_kept in actual.values()) < 350


def test_clusters_match_brute_force_when_split_across_blocks(spark, tiny_blocks):
    rng = random.Random(0)
    base_text = generate_text(0, 100)
    chain = [generate_text(1, 100)]
    for _ in range(25):
        chain.append(edited(chain[-1], 4, rng))
    texts = [
        *chain,
        *(edited(base_text, rng.randint(1, 7), rng) for _ in range(90)),
        *[generate_text(2, 9)] * 30,
    ]
    rng.shuffle(texts)
    actual = collect_by_id(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(2)),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == compute_reference_clusters(dict(enumerate(texts)), 2)
    assert 3 < sum(is_kept for _, _, is_kept in actual.values()) < 60


def test_threshold_is_inclusive_and_short_or_empty_texts_are_handled(spark):
    texts = [
        "a b c d e f",
        "A\tB c d e",
        "p q r s t",
        "p q r s",
        "One",
        "one ",
        "É",
        "é",
        "",
        None,
        " ",
    ]
    actual = collect_by_id(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(2)),
        "component_id",
    )
    assert [actual[n] for n in range(len(texts))] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10]


def test_keeps_one_document_per_cluster(spark):
    base_text = generate_text(0, 200)
    docs = documents(
        spark, {9: base_text, 3: base_text + " more", 5: generate_text(1, 200), 7: None}
    )
    assert sorted(column(drop_near_duplicates(docs.union(docs)), "doc_id")) == [3, 5, 7]


@pytest.mark.parametrize("shared, survivors", [(160, 300), (90, 0)])
def test_bayesian_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, survivors
):
    n_unique, n_passed = (200 - shared) // 2, 0
    for trial in range(300):
        words = [f"{trial}x{n}" for n in range(200)]
        signatures = [
            signature(hash_shingles(" ".join(subset).encode(), 1)).tobytes()
            for subset in (words[n_unique:], words[:-n_unique])
        ]
        n_passed += len(bayesian_test(SimilarityConfig())(signatures)(0, np.array([1])))
    assert n_passed == survivors


def test_near_duplicate_cluster_needs_one_comparison_per_member():
    comparison_counts = []
    unconstrained = np.full(5000, -1)
    edges = find_spanning_edges(
        np.arange(5000),
        unconstrained,
        unconstrained,
        lambda pivot, candidates: comparison_counts.append(len(candidates))
        or candidates,
    )
    assert (
        list(edges) == [(0, dst) for dst in range(1, 5000)]
        and sum(comparison_counts) == 4999
    )


def count_comparisons(spark, monkeypatch, texts):
    """Return the total pair comparisons made by the Bayesian and exact tests, and the number of documents kept."""
    comparison_count = spark.sparkContext.accumulator(0)

    def with_counter(test_factory):
        def make_counting_matcher(similarity_test, payloads):
            find_similar = similarity_test(payloads)
            return lambda pivot, candidates: comparison_count.add(
                len(candidates)
            ) or find_similar(pivot, candidates)

        return lambda config: partial(make_counting_matcher, test_factory(config))

    with monkeypatch.context() as patcher:
        for name in ("bayesian_test", "exact_test"):
            patcher.setattr(
                near_duplicates, name, with_counter(getattr(near_duplicates, name))
            )
        n_kept = drop_near_duplicates(
            documents(spark, texts), SimilarityConfig(2)
        ).count()
    return comparison_count.value, n_kept


def test_comparisons_among_templated_pages_grow_linearly(spark, monkeypatch):
    pages = [f"{generate_text(0, 160)} {generate_text(n, 35)}" for n in range(1, 4001)]
    (comparisons_small, n_kept_small), (comparisons_large, n_kept_large) = (
        count_comparisons(spark, monkeypatch, pages[:size]) for size in (1000, 4000)
    )
    assert (n_kept_small, n_kept_large) == (1000, 4000)
    assert comparisons_large < 5 * comparisons_small and comparisons_large < 50 * 4000


def test_uses_earlier_version_only_if_id_matches_and_it_contains_all_lines(spark):
    lines = [generate_text(n, 20) for n in range(12)]
    original = "\n".join(lines)
    near_duplicate = "\n".join([*lines, "edited"])
    earlier_docs = documents(
        spark, {1: original, 2: near_duplicate, 3: near_duplicate, 4: near_duplicate}
    )
    docs = documents(
        spark, {1: "\n".join(lines[5:]), 2: "edited", 3: "another text", 5: "edited"}
    )
    actual = collect_by_id(
        find_near_duplicates(docs, earlier=earlier_docs), "n_shingles", "component_id"
    )
    assert actual == {1: (136, 1), 2: (1, 1), 3: (1, 3), 5: (1, 1)}

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, product

import pytest
import sentencepiece
import tokenizers

from linepulse.llm import alignment, queries
from linepulse.llm.alignment import align_documents
from linepulse.llm.bpe import read_ranks
from linepulse.llm.vocabularies import OF_B, PairEncoder, Vocabulary
from tests.llm.corpora import collect_by_id, documents, generate_text, read_texts
from tests.support import to_multiset

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Chosen to make the two tokenizers disagree: assorted whitespace, special tokens and characters that need byte fallback.
TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\xa0\x85\x1c \0é😀漢𒀀'.,.",
    "the",
    "'s",
    "ing",
    "12345",
    "<|endoftext|>",
    "</s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def vocabularies():
    return queries.default_vocabularies()


@pytest.fixture(scope="module")
def libraries():
    """Return a function that encodes a full text with each reference tokenizer library."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(
        os.path.join(tokenizer_dir, queries.BYTE_LEVEL_FILE)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, queries.SENTENCEPIECE_FILE)
    )
    return lambda text: (
        tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
        tokenizer_b.encode(text),
    )


def generate_random_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)
    ]


def compute_reference_groups(text, vocabularies, libraries):
    ids = libraries(text or "")
    token_bytes = [
        [vocabulary.tokens[token_id] for token_id in side]
        for vocabulary, side in zip(vocabularies, ids)
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [[[]], [[]]]
    for side in (0, 1):
        for token_id, end in zip(ids[side], end_offsets[side]):
            groups[side][-1].append(token_id)
            if end in shared_boundaries:
                groups[side].append([])
    return list(zip(*groups))[:-1]


def compute_reference_alignment(texts, vocabularies, libraries):
    groups = {
        doc_id: compute_reference_groups(text, vocabularies, libraries)
        for doc_id, text in texts.items()
    }
    links = {
        doc_id: [pair for a, b in doc_groups for pair in product(a, b)]
        for doc_id, doc_groups in groups.items()
    }
    counts = Counter(pair for doc_links in links.values() for pair in set(doc_links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    rows = {}
    for doc_id, doc_links in links.items():
        token_counts = (
            sum(len(group[side]) for group in groups[doc_id]) for side in (0, 1)
        )
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in doc_links)
        count_sum = sum(map(counts.get, doc_links))
        rows[doc_id] = (
            *token_counts,
            len(groups[doc_id]),
            len(doc_links),
            n_best,
            count_sum,
            groups[doc_id],
        )
    return rows, [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]


def test_token_bytes_match_published_ranks(vocabularies):
    assert vocabularies[0].tokens[:-1] == read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    assert vocabularies[1].tokens[3:259] == [bytes([byte]) for byte in range(256)]


@pytest.mark.parametrize(
    "cached_bytes, longest", [(0, 30_000), (2**24, 30_000), (2**24, 0)]
)
def test_cached_word_encoding_matches_full_text_encoding(
    vocabularies, libraries, monkeypatch, cached_bytes, longest
):
    monkeypatch.setattr("linepulse.llm.vocabularies.LONGEST_BY_RANKS", longest)
    monkeypatch.setattr("linepulse.llm.vocabularies.CACHED_BYTES", cached_bytes)
    encoder = PairEncoder(*vocabularies)
    for text in generate_random_texts(5000):
        tokens = encoder.encode(text)
        assert tuple(
            (tokens[tokens & OF_B == side] // 4).tolist() for side in (0, OF_B)
        ) == libraries(text)


def test_rejects_vocabulary_with_multi_word_tokens():
    with pytest.raises(ValueError, match="across"):
        Vocabulary([b"of the"], list)


@pytest.mark.parametrize("broadcast_pairs", [0, 100, 2**20])
def test_metrics_groups_and_pairs_match_brute_force(
    spark, fragmented, monkeypatch, vocabularies, libraries, broadcast_pairs
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr("linepulse.operators.joins.BROADCAST_BYTES", broadcast_pairs)
    texts = dict(
        enumerate(
            [
                *generate_random_texts(150),
                *[generate_text(0, 30)] * 70,
                generate_text(1, 3000),
                "a▁b",
                "",
                None,
                " ",
            ]
        )
    )
    expected_rows, expected_pairs = compute_reference_alignment(
        texts, vocabularies, libraries
    )
    result = align_documents(documents(spark, texts), *vocabularies)
    assert collect_by_id(result.documents, *METRIC_COLUMNS, "groups") == expected_rows
    assert to_multiset(result.pairs) == to_multiset(expected_pairs)
    assert [expected_rows[doc_id][0] for doc_id in range(221, 225)] == [0, 0, 0, 2]


def test_summary_matches_brute_force_on_stored_documents(
    spark, small_data, vocabularies, libraries
):
    expected_rows, _ = compute_reference_alignment(
        read_texts(spark, small_data), vocabularies, libraries
    )
    actual = collect_by_id(
        queries.tokenizer_alignment(spark, small_data), *METRIC_COLUMNS, "groups_sha256"
    )
    for doc_id, (*metrics, groups) in expected_rows.items():
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        assert actual[doc_id] == (
            *metrics,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_counts_single_huge_group_without_materializing_links(spark):
    # Two fake tokenizers: one ends its tokens at odd offsets, the other at even offsets.
    vocab_a = Vocabulary(
        [b" ", b"xx"], lambda: lambda text: [0] + [1] * (len(text) // 2)
    )
    vocab_b = Vocabulary(
        [b" x", b"xx", b"x"],
        lambda: lambda text: [0] + [1] * (len(text) // 2 - 1) + [2],
    )
    result = align_documents(
        documents(spark, ["x" * 400_000]),
        vocab_a,
        vocab_b,
        keep=lambda groups: groups.substr(1, 6),
    )
    assert collect_by_id(result.documents, *METRIC_COLUMNS, "groups") == {
        0: (200_001, 200_001, 1, *[200_001**2] * 3, "0,1,1,")
    }

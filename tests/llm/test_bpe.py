import base64
import hashlib
import random
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linepulse.llm import queries
from linepulse.llm.bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode_documents,
    encode_documents,
    read_ranks,
    build_sentencepiece_model,
)
from tests.llm.corpora import collect_by_id, documents, read_texts

TOKENS = read_ranks(queries.default_ranks_path())
RANKS = {token: rank for rank, token in enumerate(TOKENS)}
REFERENCE_ENCODE = tiktoken.Encoding(
    "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
).encode_ordinary
CODEC = BpeCodec(build_sentencepiece_model(TOKENS))


def assert_encoding_matches_reference(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == REFERENCE_ENCODE(text)
    assert CODEC.decode(ids) == text.encode()


@settings(deadline=None)
@given(st.text("ab '\n\t\r\x00\x1c\x85\xa0|<>▁é7sdĀ😀", max_size=60))
def test_encoding_matches_tiktoken_on_edge_cases(text):
    assert_encoding_matches_reference(text)


def test_encoding_matches_tiktoken_on_all_characters_tokens_and_long_runs():
    assigned_chars = [
        chr(n)
        for n in range(sys.maxunicode)
        if unicodedata.category(chr(n)) not in ("Cn", "Cs", "Co")
    ]
    assert_encoding_matches_reference(
        "".join(f"a{char}1 {char} " for char in assigned_chars)
    )
    words = [token.decode(errors="ignore") for token in TOKENS]
    assert_encoding_matches_reference(
        "\n".join(words) + "".join(random.Random(0).choices(words, k=20_000))
    )
    assert_encoding_matches_reference(
        "<|endoftext|><unk>" + "a" * 20_001 + " " * 5000 + "ab" * 3000
    )


def test_encoding_matches_tiktoken_on_stored_documents(spark, small_data):
    actual = collect_by_id(
        queries.byte_pair_round_trip(spark, small_data),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    for doc_id, text in read_texts(spark, small_data).items():
        ids = np.array(REFERENCE_ENCODE(text), "<u4")
        assert actual[doc_id] == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_decode_to_original_text(spark, packed):
    texts = ["Grüße, 世界!", "", None]
    path = queries.default_ranks_path()
    decoded_df = decode_documents(
        encode_documents(documents(spark, texts), path, packed=packed), path
    )
    assert collect_by_id(decoded_df, "decoded") == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(texts)
    }


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_ranks(str(tmp_path / "ranks"))

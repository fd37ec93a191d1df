"""A common interface to pretrained tokenizers from two libraries, exposing token ids and the bytes of each token."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import filterfalse
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from linepulse.llm.bpe import SPLIT_PATTERN

CACHED_BYTES = 80 * 1024 * 1024
# Rank-based merging is several times faster, but quadratic in word length.
LONGEST_BY_RANKS = 30_000
LAST, OF_B = 1, 2

_CACHE_ENTRY_BYTES = 120
# A word ends before a single space between non-whitespace characters, or before a period or comma after a Latin letter.
_WORD_PATTERN = re.compile(
    r"(?s).[^ .,]*+(?:(?:(?<!\S) | (?!\S)|(?<![A-Za-zß-öø-ÿ])[.,])[^ .,]*+)*+"
)
_CROSS_WORD_PATTERN = re.compile(r"\S |[A-Za-zß-öø-ÿ][.,]")
# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and a factory for an encoder that tokenizes text with a space prepended."""

    tokens: Sequence[bytes]
    load: Callable[[], Callable[[str], list[int]]]

    def __post_init__(self):
        if any(
            _CROSS_WORD_PATTERN.search(token.decode(errors="replace"))
            for token in self.tokens
        ):
            raise ValueError(
                "Tokens that reach from a word across a space, full stop or comma are not supported."
            )


def _make_byte_level_encoder(definition: str) -> Callable[[str], list[int]]:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(f" {text}", add_special_tokens=False).ids


def _make_rank_encoder(
    definition: str, tokens: Sequence[bytes]
) -> Callable[[str], list[int]]:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    rank_encoder = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    get_fallback_encoder = cache(partial(_make_byte_level_encoder, definition))
    return lambda text: (
        rank_encoder.encode_ordinary(f" {text}")
        if len(text) <= LONGEST_BY_RANKS
        else get_fallback_encoder()(text)
    )


def _count_ranked_tokens(config: dict) -> int:
    """Count the ids usable as BPE ranks: all non-special ids if the tokenizer only splits and merges in id order, else 0."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    is_plain_bpe = (
        pre_tokenizer.get("use_regex")
        and not config["normalizer"]
        and not model["dropout"]
    )
    in_order = merged_ids == list(range(256, 256 + len(merged_ids))) and all(
        token["special"] for token in config["added_tokens"]
    )
    return 256 + len(merged_ids) if is_plain_bpe and in_order else 0


def _make_sentencepiece_encoder(model: bytes) -> Callable[[str], list[int]]:
    return sentencepiece.SentencePieceProcessor(model_proto=model).encode


def read_byte_level_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE from a ``tokenizers`` JSON file. Special token strings are encoded as ordinary text."""
    definition = Path(path).read_text("utf-8")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
    )
    added_tokens = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    tokens = [
        added_tokens.get(token_id)
        or tokenizer.id_to_token(token_id).translate(unicode_to_byte).encode("latin-1")
        for token_id in range(tokenizer.get_vocab_size())
    ]
    if num_ranked := _count_ranked_tokens(json.loads(definition)):
        return Vocabulary(
            tokens, partial(_make_rank_encoder, definition, tokens[:num_ranked])
        )
    return Vocabulary(tokens, partial(_make_byte_level_encoder, definition))


def read_sentencepiece_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model. The model adds the leading space itself."""
    model = Path(path).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(processor.vocab_size())))
        )
    ]
    return Vocabulary(tokens, partial(_make_sentencepiece_encoder, model))


class PairEncoder:
    """Encode text with two vocabularies within one task, tokenizing only the words missing from a bounded cache.

    Tokens are emitted in aligned groups, A's before B's. A group ends at each token boundary shared by both vocabularies.
    Each token is packed as ``4 * id``, plus ``OF_B`` if it is from B, plus ``LAST`` if it ends its side of the group.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self._sizes = [
            np.array(list(map(len, vocabulary.tokens))) for vocabulary in (a, b)
        ]
        self._tokens = [np.array(vocabulary.tokens, object) for vocabulary in (a, b)]
        self._encoders = a.load(), b.load()
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def _learn(self, words: list[str]) -> bool:
        # Prefix punctuation with a dummy letter to reproduce its context and stop it merging with the previous word.
        padded_words = [word if word[0] == " " else f" a{word}" for word in words]
        text = "".join(padded_words)
        text_bytes = text.encode()
        ids = [np.array(encode(text[1:]), np.int32) for encode in self._encoders]
        if any(
            b"".join(tokens.take(token_ids).tolist()) != text_bytes
            for tokens, token_ids in zip(self._tokens, ids)
        ):
            return False
        token_ends = np.concatenate(
            [
                sizes.take(token_ids).cumsum()
                for sizes, token_ids in zip(self._sizes, ids)
            ]
        )
        is_boundary = np.bincount(token_ends) == 2
        boundary_counts = is_boundary.cumsum()
        groups = boundary_counts.take(token_ends - 1)
        order = groups.argsort(kind="stable")
        packed = (
            (
                np.concatenate((4 * ids[0], 4 * ids[1] + OF_B))
                + is_boundary.take(token_ends)
            )
            .take(order)
            .tobytes()
        )
        word_sizes, padded_sizes = (
            np.fromiter(map(len, map(str.encode, strings)), int)
            for strings in (words, padded_words)
        )
        offsets = 4 * groups.take(order).searchsorted(
            boundary_counts.take(
                [padded_sizes.cumsum() - word_sizes, padded_sizes.cumsum()]
            )
        )
        self._cache.update(
            zip(words, [packed[start:end] for start, end in zip(*offsets.tolist())])
        )
        self._cached_bytes += (
            len(text_bytes) + len(packed) + _CACHE_ENTRY_BYTES * len(words)
        )
        return True

    def encode(self, text: str) -> np.ndarray | None:
        """Encode non-empty text with a space prepended. Return None if either tokenization does not round-trip."""
        if self._cached_bytes > CACHED_BYTES:
            self._cache, self._cached_bytes = {}, 0
        words = _WORD_PATTERN.findall(f" {text}")
        # Preserve order: only the first word can have extra leading whitespace, and only the last trailing whitespace.
        uncached_words = list(
            dict.fromkeys(filterfalse(self._cache.__contains__, words))
        )
        if uncached_words and not self._learn(uncached_words):
            return None
        return np.frombuffer(b"".join(map(self._cache.__getitem__, words)), np.int32)

"""Byte-level BPE using a SentencePiece model serialised directly from a ranked vocabulary.

Each byte maps to one character, and each token becomes a piece whose score is its negated rank. SentencePiece merges
the highest-scoring adjacent pair first, leftmost on ties, which matches the merge order defined by the ranks.
"""

import base64
import codecs
import struct
from collections.abc import Sequence
from functools import partial
from itertools import filterfalse
from pathlib import Path

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from linepulse.llm.batches import map_rows
from linepulse.llm.documents import text_bytes, expand_struct

# GPT-2 pre-tokenization: contractions, and runs of letters, digits or symbols with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_PRE_TOKENS = 400_000
MAX_CACHED_PRE_TOKEN_LENGTH = 64

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Byte b maps to the character U+0100 + b. No piece contains the separator, so merges never cross it.
_BYTE_TO_CHARACTER = "".join(chr(0x100 + byte) for byte in range(256))
_SEPARATOR = "|"
# The byte 0xFF never occurs in UTF-8, so it can represent the separator when mapping a batch of pre-tokens.
_BYTE_TO_CHARACTER_OR_SEPARATOR = _BYTE_TO_CHARACTER[:0xFF] + _SEPARATOR


def read_ranks(path: str) -> list[bytes]:
    """Read a file with one base64 token and its rank per line, and return the tokens sorted by rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"The ranks in {path} do not count up from 0.")
    if sum(len(token) == 1 for token in set(tokens)) != 256:
        raise ValueError(f"{path} lacks a token for some byte.")
    return tokens


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialised ``ModelProto`` whose piece ids equal the ranks. The required ``<unk>`` piece comes last."""
    pieces = [
        _encode_proto_field(1, _token_to_piece(token).encode())
        + _encode_proto_field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    unk_piece = _encode_proto_field(1, b"<unk>") + _encode_proto_field(3, 2)
    bpe_model_type = _encode_proto_field(3, 2)
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    identity_normaliser = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    encoded_pieces = b"".join(
        _encode_proto_field(1, piece) for piece in (*pieces, unk_piece)
    )
    return (
        encoded_pieces
        + _encode_proto_field(2, bpe_model_type)
        + _encode_proto_field(3, identity_normaliser)
    )


class BpeCodec:
    """Per-task BPE encoder and decoder with a bounded pre-token cache."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern).findall
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        character_to_byte = {
            ord(character): byte for byte, character in enumerate(_BYTE_TO_CHARACTER)
        }
        self._tokens = np.array(
            [piece.translate(character_to_byte).encode("latin-1") for piece in pieces],
            object,
        )
        self._whole = {
            token: rank.to_bytes(4, "little") for rank, token in enumerate(self._tokens)
        }
        self._cache: dict[str, bytes] = {}

    def _learn(self, pre_tokens: list[str]) -> None:
        """Encode and cache pre-tokens in one batch. An exact vocabulary match takes precedence over the BPE merges."""
        encoded = [pre_token.encode() for pre_token in pre_tokens]
        mapped, _ = codecs.charmap_decode(
            b"\xff".join(encoded) + b"\xff", "strict", _BYTE_TO_CHARACTER_OR_SEPARATOR
        )
        ids = np.array(self._model.encode(mapped), _TOKEN_ID_DTYPE)
        packed, start = ids.tobytes(), 0
        for pre_token, raw, end in zip(
            pre_tokens, encoded, np.flatnonzero(ids == len(self._tokens)).tolist()
        ):
            self._cache[pre_token] = self._whole.get(raw) or packed[4 * start : 4 * end]
            start = end + 1

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, without special tokens."""
        if len(self._cache) > MAX_CACHED_PRE_TOKENS:
            self._cache.clear()
        pre_tokens = self._split(text)
        cache_misses = list(set(filterfalse(self._cache.__contains__, pre_tokens)))
        if cache_misses:
            self._learn(cache_misses)
        ids = np.frombuffer(
            b"".join(map(self._cache.__getitem__, pre_tokens)), _TOKEN_ID_DTYPE
        )
        for pre_token in cache_misses:
            if len(pre_token) > MAX_CACHED_PRE_TOKEN_LENGTH:
                del self._cache[pre_token]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes."""
        return b"".join(self._tokens.take(ids).tolist())


def _make_encoder(model: bytes, pattern: str, packed: bool, round_trip: bool):
    codec = BpeCodec(model, pattern)

    def encode(text: bytes) -> dict:
        ids = codec.encode(text.decode(errors="replace"))
        result = {
            "token_ids": ids.tobytes() if packed else ids.view("<i4"),
            "n_tokens": len(ids),
        }
        return result | {"decoded": codec.decode(ids)} if round_trip else result

    return encode


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, plus the ``decoded`` bytes if ``round_trip`` is set.

    The ids are an array or, if ``packed``, little-endian uint32 bytes as expected by training data loaders. Each match
    of ``pattern`` is encoded separately. Null and empty texts produce no tokens, and long texts are never truncated.
    Rows are encoded independently of each other and of their ids, without a shuffle. Existing columns with the same
    names are overwritten, and empty input produces empty output.
    """
    model = build_sentencepiece_model(read_ranks(ranks_path))
    fields = f"token_ids: {'binary' if packed else 'array<int>'}, n_tokens: bigint{', decoded: binary' * round_trip}"
    encoded = map_rows(
        partial(_make_encoder, model, pattern, packed, round_trip),
        f"struct<{fields}>",
        text_bytes(),
    )
    return expand_struct(docs, encoded)


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode array or packed ``token_ids`` into a binary ``decoded`` column.

    Null and empty inputs decode to empty bytes, long inputs are never truncated, and an unknown id raises an error.
    Rows are decoded independently. An existing ``decoded`` column is overwritten, and an empty DataFrame stays empty.
    """
    model = build_sentencepiece_model(read_ranks(ranks_path))
    is_packed = isinstance(encoded_df.schema["token_ids"].dataType, BinaryType)

    def make_decoder():
        codec = BpeCodec(model)
        return lambda ids: codec.decode(
            np.frombuffer(ids or b"", _TOKEN_ID_DTYPE)
            if is_packed
            else np.array(ids or [], _TOKEN_ID_DTYPE)
        )

    return encoded_df.withColumn(
        "decoded", map_rows(make_decoder, "binary", F.col("token_ids"))
    )

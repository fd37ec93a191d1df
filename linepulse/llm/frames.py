"""Texts as seekable zstandard frames, which can be cut at any unit without decompressing them whole.

A unit is a word with the white space before it, or the white space that ends a text. Frames are compressed
independently and their concatenation is an ordinary zstandard stream, so they can be reordered as they are.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from linepulse.llm.batches import map_rows

FRAME_BYTES = 16 * 1024
# Per frame, how many units and how many code points have begun by its end.
FRAMED_SCHEMA = (
    "struct<frames: array<binary>, units: array<bigint>, chars: array<bigint>>"
)
PIECES_SCHEMA = "array<struct<frames: array<binary>, chars: bigint>>"

_WHITESPACE_TABLE = bytes(bytes([byte]).isspace() for byte in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _find_unit_starts(data: bytes) -> np.ndarray:
    """The first offset, and each one at which white space follows a word."""
    blank = np.frombuffer(data.translate(_WHITESPACE_TABLE), np.uint8)
    return np.flatnonzero(np.concatenate(([True], blank[1:] > blank[:-1])))


def _count_utf8_chars(data: bytes) -> int:
    return len(data.translate(None, _CONTINUATION_BYTES))


class FrameCodec:
    """Compresses, cuts and streams frames inside one task."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self._frame_bytes = frame_bytes
        self.compress = zstandard.ZstdCompressor().compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def store(self, text: bytes) -> dict:
        """A text as ``FRAMED``. A frame may end inside a unit or a character, so none is ever too large."""
        starts = range(0, len(text), self._frame_bytes)
        parts = [text[start : start + self._frame_bytes] for start in starts]
        return {
            "frames": list(map(self.compress, parts)),
            "units": np.searchsorted(
                _find_unit_starts(text), np.array(starts) + self._frame_bytes
            ),
            "chars": np.cumsum(list(map(_count_utf8_chars, parts)), dtype=np.int64),
        }

    def cut(self, framed: dict, cuts: Sequence[int]) -> list[dict]:
        """The ``PIECES`` that end after ascending numbers of units, and the rest. Only frames with a cut are opened."""
        frames = framed["frames"]
        units = framed["units"]
        chars = [0, *framed["chars"]]
        opened, places = {}, [(0, 0, 0)]
        for unit, frame in zip(cuts, np.searchsorted(units, cuts, "right").tolist()):
            if frame < len(frames):
                data = opened[frame] = opened.get(frame) or self.decompress(
                    frames[frame]
                )
                # A frame cannot tell whether its first byte starts a unit, so its units are counted from the end.
                offset = _find_unit_starts(data)[unit - units[frame]]
                places.append(
                    (frame, offset, chars[frame] + _count_utf8_chars(data[:offset]))
                )
        places += [(len(frames), 0, chars[-1])] * (len(cuts) + 2 - len(places))

        def between(first: int, start: int, last: int, end: int) -> list[bytes]:
            if first == last:
                return [self.compress(opened[first][start:end])] if start < end else []
            head = self.compress(opened[first][start:]) if start else frames[first]
            return [head, *frames[first + 1 : last], *between(last, 0, last, end)]

        return [
            {"frames": between(*a[:2], *b[:2]), "chars": b[2] - a[2]}
            for a, b in pairwise(places)
        ]

    def stream(self, frames: Iterable[bytes] | None) -> Iterator[bytes]:
        """The content of frames, one at a time."""
        return map(self.decompress, frames or ())

    def read(self, frames: Iterable[bytes] | None) -> bytes:
        """The whole content of frames."""
        return b"".join(self.stream(frames))

    def digests(self, *streams: Iterable[bytes] | None) -> list[str]:
        """The SHA-256 of each list of frames, for which no more than one frame is open at a time."""
        hashes = [hashlib.sha256() for _ in streams]
        for digest, frames in zip(hashes, streams):
            for content in self.stream(frames):
                digest.update(content)
        return [digest.hexdigest() for digest in hashes]


def to_frames(text: Column, frame_bytes: int = FRAME_BYTES) -> Column:
    """UTF-8 bytes, which must not be null, as ``FRAMED``. No bytes give no frames."""
    if frame_bytes < 1:
        raise ValueError("A frame must hold at least one byte.")
    return map_rows(lambda: FrameCodec(frame_bytes).store, FRAMED_SCHEMA, text)


def frame_literal(text: str) -> Column:
    """A fixed text as one frame."""
    return F.lit(FrameCodec().compress(text.encode()))


def unit_count(framed: Column) -> Column:
    """The number of units, from the seek table alone."""
    return F.coalesce(F.try_element_at(framed["units"], F.lit(-1)), F.lit(0))


def split_frames(framed: Column, cuts: Column) -> Column:
    """The ``PIECES`` into which an ascending array of unit counts cuts a framed text."""
    return map_rows(lambda: FrameCodec().cut, PIECES_SCHEMA, framed, cuts)


def decode_frames(frames: Column) -> Column:
    """The text that an array of frames holds. Null holds the empty text."""
    return map_rows(lambda: FrameCodec().read, "binary", frames).cast("string")


def frame_digests(*frames: Column) -> Column:
    """An array with the SHA-256, in lower-case hex, of the text in each array of frames."""
    return map_rows(lambda: FrameCodec().digests, "array<string>", *frames)

"""Texts of an Arrow column as NumPy arrays: words, word hashes and code points.

Everything here works on a few megabytes of text at a time, whatever the size
of the Arrow batch; one text is never split, so a task needs about 40 bytes of
memory for each byte of its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
WHITE_SPACE = b" \t\n\v\f\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False


class Chunk(NamedTuple):
    """Rows ``first`` to ``end`` of a column: their bytes, and where each row starts."""

    first: int
    end: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word: the row it is in, and its byte range in the chunk."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a string column in runs of about ``max_bytes``; NULL is an empty text."""
    if not len(column):
        return
    column = column.fill_null("") if column.null_count else column
    _, offset_buffer, data_buffer = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offset_buffer, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield Chunk(first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of True that do not cross a row."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    at = offsets[:-1][full]
    starts[at] = inside[at]
    at = offsets[1:][full] - 1
    ends[at] = inside[at]
    start = np.flatnonzero(starts)
    return Words(np.searchsorted(offsets, start, "right") - 1, start, np.flatnonzero(ends) + 1)


def words(chunk: Chunk) -> Words:
    """Words are runs of bytes other than ASCII white space."""
    return runs(_IS_WORD[chunk.data], chunk.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODES[list(WHITE_SPACE)] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """The hash base to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(chunk: Chunk, found: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` takes A-Z as a-z."""
    if not len(found.start):
        return np.zeros(0, np.uint64)
    body = chunk.data[found.start[0] :]
    start = found.start - found.start[0]
    place = np.arange(len(body)) - np.repeat(start, np.diff(np.append(start, len(body))))
    values = (_FOLDED_CODES if fold_case else _BYTE_CODES)[body] * powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(values, start))


def row_starts(found_row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's entries start in an array sorted by row; ``rows`` + 1 values."""
    return np.searchsorted(found_row, np.arange(rows + 1))


def shingles(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and the row of each.

    A row with fewer words gives one shingle of all its words."""
    if not len(hashes):
        return hashes, row
    scale = powers(n + 1)
    total = hashes.copy()
    for k in range(1, n):
        same = row[k:] == row[:-k]
        total[:-k] += np.where(same, hashes[k:] * scale[k], np.uint64(0))
    first = np.append(True, row[1:] != row[:-1])
    whole = np.zeros(len(row), bool)
    whole[: max(0, len(row) - n + 1)] = row[n - 1 :] == row[: len(row) - n + 1] if len(row) >= n else False
    keep = whole | first
    return mix(total[keep]), row[keep]


def code_points(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's code points, and where each row starts among them."""
    leads = np.append(0, np.cumsum((chunk.data & 0xC0) != 0x80))
    return np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32), leads[chunk.offsets]


_BMP = [chr(i) for i in range(1 << 16)]
_IS_LETTER = np.array([c.isalpha() for c in _BMP])
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else i for i, c in enumerate(_BMP)], np.uint32)


def lower(points: np.ndarray) -> np.ndarray:
    """Code points in lower case where that is one code point; those above U+FFFF as they are."""
    if not len(points) or points.max() < 1 << 16:
        return _LOWER[points]
    return np.where(points < 1 << 16, _LOWER[points & 0xFFFF], points)


def letters(points: np.ndarray) -> np.ndarray:
    """Which code points are letters of any script."""
    found = _IS_LETTER[points & 0xFFFF]
    high = np.flatnonzero(points >= 1 << 16)
    if len(high):
        kinds, which = np.unique(points[high], return_inverse=True)
        found[high] = np.array([chr(c).isalpha() for c in kinds])[which]
    return found

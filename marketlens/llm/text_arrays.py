"""Texts of an Arrow batch as flat numpy arrays of bytes and words.

Operators that hash words or bytes work on whole batches at once: all texts
lie end to end in one byte array, and words are pairs of offsets into it.  A
word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, so it never splits a UTF-8 character.  NULL texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer text is still handled whole.
PIECE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# One fixed 64-bit number for each byte value.
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Texts(NamedTuple):
    """Some rows of a batch: ``rows`` numbers them, text i is ``data[start[i]:start[i + 1]]``."""

    rows: np.ndarray
    data: np.ndarray
    start: np.ndarray


class Words(NamedTuple):
    """Words of some texts: bounds in the byte array, 64-bit hashes, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``piece_bytes`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + piece_bytes, side="right")) - 1)
        yield Texts(np.arange(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        step = np.full(max(n, PIECE_BYTES + 1), _BASE if kind == "up" else _INVERSE, dtype=np.uint64)
        step[0] = 1
        _powers[kind] = np.multiply.accumulate(step)
    return _powers[kind][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a byte array; see :func:`span_hashes`."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", len(data)), out=out[1:])
    return out


def span_hashes(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[start:end]``, equal for equal strings wherever they lie."""
    return mix((running[end] - running[start]) * _power("down", len(running))[start])


def words_of(texts: Texts) -> Words:
    """The words of each text with hashes that ignore the case of A to Z."""
    n = len(texts.data)
    inner = ~_SPACE[texts.data]
    begins, ends = inner.copy(), np.zeros(n + 1, dtype=bool)
    begins[1:] &= ~inner[:-1]
    ends[1:n] = inner[:-1] & ~inner[1:]
    ends[n] = bool(n) and inner[-1]
    edges = texts.start[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] |= inner[edges]
    ends[edges] |= inner[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = span_hashes(prefix_hashes(_LOWER[texts.data]), start, end)
    return Words(start, end, hashes, np.searchsorted(start, texts.start))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per text, as (hashes, first shingle of each text).

    Hashes are in ascending order within each text.  A text with fewer words
    has one shingle, its whole word sequence; a text without words has none.
    """
    count = np.diff(words.first)
    own = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(own)) - words.first[:-1][own]
    short = count < size
    keep = np.where(short[own], place == 0, place <= count[own] - size)
    total = np.zeros(len(own), dtype=np.uint64)
    for k in range(size):
        at = np.arange(len(own)) + k
        inside = place + k < count[own]
        total = total * np.uint64(_BASE) + np.where(inside, words.hashes[np.minimum(at, len(own) - 1)], np.uint64(7))
    own, hashes = own[keep], mix(total[keep])
    order = np.lexsort((hashes, own))
    own, hashes = own[order], hashes[order]
    fresh = np.ones(len(own), dtype=bool)
    fresh[1:] = (own[1:] != own[:-1]) | (hashes[1:] != hashes[:-1])
    own, hashes = own[fresh], hashes[fresh]
    return hashes, np.searchsorted(own, np.arange(len(count) + 1))

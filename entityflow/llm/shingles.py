"""Word and shingle hashes of whole Arrow string columns, computed on their byte buffers.

Words are runs of bytes other than the ASCII white space characters; A-Z count
as a-z. One pass of numpy operations hashes every word of a slice of
documents, so the cost follows the bytes and not the number of Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 19

def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _multipliers(n: int, seed: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BY_WORD = _multipliers(SHINGLE_WORDS, 7919)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = [9, 10, 11, 12, 13, 32]
_VALUES = _multipliers(256, 11)
_VALUES[_SPACES] = 0
CASED_BYTES = _VALUES.copy()
_VALUES[65:91] = _VALUES[97:123]
_POWERS: list[np.ndarray] = []


def hash_powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES)
        _POWERS[:] = [np.cumprod(np.full(size, x, np.uint64)) for x in (_BASE, _BASE_INVERSE)]
    return _POWERS


def document_runs(offsets: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """First and last (excluded) of runs of documents that hold about ``most_bytes`` together."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of documents: first row, the bytes, and the documents' offsets in them."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for first, last in document_runs(offsets, most_bytes):
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, by_byte: np.ndarray = _VALUES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, each document's first word (one more at the end), and where words start.

    A word's hash is a polynomial in its bytes, taken as the difference of two running sums.
    With ``CASED_BYTES`` capitals count as letters of their own.
    """
    values = by_byte[data]
    inside = values != 0
    fresh = np.ones(len(data) + 1, bool)
    np.logical_not(inside[:-1], out=fresh[1:-1])
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts
    powers, inverses = hash_powers(len(data))
    values *= powers[: len(data)]
    sums = np.cumsum(values, out=values)
    upto = np.append(sums[starts] - by_byte[data[starts]] * powers[starts], sums[-1])
    return mix(np.diff(upto) * inverses[starts]), np.searchsorted(starts, offsets), starts


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each document.

    A document with fewer words than a shingle has its whole sequence as one;
    one without words has none.
    """
    by_word = _BY_WORD if words == SHINGLE_WORDS else _multipliers(words, 7919)
    for first, data, offsets in text_slices(column):
        hashes, at, _ = word_hashes(data, offsets)
        windows = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            windows += hashes[k : k + len(windows)] * by_word[k]
        windows = mix(windows)
        for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            if b - a >= words:
                found = windows[a : b - words + 1]
                found.sort()
                new = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=new[1:])
                yield first + row, found[new]
            elif b > a:
                yield first + row, mix(np.sum(hashes[a:b] * by_word[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield first + row, np.zeros(0, np.uint64)

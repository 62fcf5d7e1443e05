"""Words of whole Arrow text columns as hashes, without a Python loop per word.

A word is a run of characters other than ASCII white space, unless other
separators are given.  Null texts count as empty and have no words.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

#: Bytes that end a word: ASCII white space, or everything but ASCII letters,
#: digits and the bytes of other scripts.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a text column in reading order.

    ``row`` is the text a word stands in, ``start`` and ``end`` are byte
    positions in ``data``, ``key`` is a 64-bit hash of the word's bytes and
    ``counts`` has the number of words of each text.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    counts: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.lru_cache(1)
def _trim():
    """The C library's function that returns free memory to the system, or one that does nothing."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Give memory that is free back to the system; Python workers live on after their task."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into consecutive slices; a longer text is a slice of its own.

    Memory that work on the slices has left free is released at the end.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(begin, end - begin)
        begin = end
    release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the position where each text begins, plus the end."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for the next slice."""
    if len(_tables.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        tables = np.cumprod(up), np.cumprod(down)
        if size > 4 * SLICE_BYTES:
            return tables
        _tables["up"], _tables["down"] = tables
    return _tables["up"], _tables["down"]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes: position i covers the first i bytes."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end, alike wherever they stand."""
    return mix((sums[end] - sums[start]) * _powers(len(sums))[1][start])


def split_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Words:
    """All words of a text column; ``separators`` marks the bytes between words."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    counts = np.diff(np.searchsorted(start, bounds))
    row = np.repeat(np.arange(len(texts)), counts)
    return Words(row, start, end, span_hashes(prefix_hashes(data), start, end), counts, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of ``size`` words.

    A text with fewer words has one shingle of all its words, one without
    words has none.
    """
    n = len(words.key)
    if not n:
        return words.row, words.key
    left = np.repeat(np.cumsum(words.counts), words.counts) - np.arange(n)
    key = np.zeros(n, np.uint64)
    for i in range(size):
        later = np.zeros(n, np.uint64)
        later[: n - i] = words.key[i:]
        key = mix(key * np.uint64(_BASE) + np.where(left > i, later, np.uint64(i)))
    begins = left == words.counts[words.row]
    keep = (left >= size) | begins
    return words.row[keep], key[keep]

"""Hashes of words and of word windows, computed for a whole Arrow batch of texts at once.

A word is a run of bytes other than the ASCII white-space bytes ``\\x20`` and ``\\x09-\\x0D``.
Every word gets a 64-bit hash of its bytes, so that texts can be compared, joined and
searched as arrays of integers without creating a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer single text comes alone. Hashing takes some 50 times as much memory.
CHUNK_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD1B54A32D192ED03)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of some consecutive texts: texts ``first`` to ``first + len(counts) - 1`` of a batch."""

    first: int
    counts: np.ndarray  # words of each text
    hashes: np.ndarray  # uint64, one per word, all texts in order
    starts: np.ndarray  # byte offset of each word in its own text
    ends: np.ndarray


def _table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below size, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64); equal values stay equal."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as bytes, chunk by chunk: the first text, all bytes, and the texts' bounds in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[int(offsets[first]) : int(offsets[last])], offsets[first : last + 1] - offsets[first]
        first = last


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of every text of a string array, chunk by chunk; null and empty texts have none.

    ``lower`` folds A-Z to a-z first.
    """
    for first, text, bounds in text_chunks(texts):
        starts, ends = find_words(text, bounds, _SPACE)
        counts = np.diff(np.searchsorted(starts, bounds))
        begins = np.repeat(bounds[:-1], counts)
        yield Words(first, counts, hash_words(fold_case(text) if lower else text, starts, ends), starts - begins, ends - begins)


def word_places(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """As :func:`split_words`, without hashes: first text, words of each text, and their starts and ends in it."""
    for first, text, bounds in text_chunks(texts):
        starts, ends = find_words(text, bounds, _SPACE)
        counts = np.diff(np.searchsorted(starts, bounds))
        begins = np.repeat(bounds[:-1], counts)
        yield first, counts, starts - begins, ends - begins


def find_words(text: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the one behind it; ``gaps`` tells which of the 256 bytes are in no word."""
    size = len(text)
    solid = np.zeros(size + 2, dtype=bool)
    np.logical_not(gaps[text], out=solid[1:-1])
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    return np.flatnonzero(solid[1:] & (~solid[:-1] | edge)), np.flatnonzero(solid[:-1] & (~solid[1:] | edge))


def fold_case(text: np.ndarray) -> np.ndarray:
    """Bytes of a text with A-Z folded to a-z."""
    return _LOWER[text]


def hash_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each word.

    A long text is hashed in parts of about ``CHUNK_BYTES``, cut between words.
    """
    size = len(text)
    if size > 2 * CHUNK_BYTES and len(starts) > 1:
        cuts = np.unique([0, *np.searchsorted(starts, np.arange(CHUNK_BYTES, size, CHUNK_BYTES)), len(starts)])
        if len(cuts) > 2:
            return np.concatenate([
                hash_words(text[starts[low] : ends[high - 1]], starts[low:high] - starts[low], ends[low:high] - starts[low])
                for low, high in zip(cuts, cuts[1:])])
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _table(_BASE, size + 1)[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _table(_INVERSE, size + 1)[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive words; a window starts at each word that has one."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for shift in range(width):
        total *= _WINDOW_BASE
        total += hashes[shift : shift + n]
    return mix(total)

"""Packing of tokenized documents into training sequences of a fixed capacity.

Pieces are packed by their lengths alone, of which there are no more than ``capacity``. Sums of
one, two and three available lengths are looked up by the exact gap that a piece leaves, and the
combination found is used as often as its pieces last. What remains goes, longest first, into the
sequence with the smallest gap that holds it. The plan counts sequences by pattern, so its size
depends on the capacity and not on the number of documents.
"""

from __future__ import annotations

import bisect
import json
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.llm.memory import giving_back, limit_batches
from staycost.llm.bpe import WHITE_SPACE, byte_letters
from staycost.llm.numbering import number_rows
from staycost.llm.stored import store


class Placement(NamedTuple):
    """``count`` pieces of ``length``, numbered from ``first``, lie at ``offset`` of as many sequences."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Plan the sequences for ``counts`` pieces of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...]) -> bool:
        """Use a pattern as often as its pieces last; False if it can't be used once."""
        need = defaultdict(int)
        for length in pattern:
            need[length] += 1
        times = min(int(left[length]) // n for length, n in need.items())
        if times:
            for length, n in need.items():
                left[length] -= times * n
            patterns.append((pattern, times))
        return bool(times)

    use((capacity,))
    for longest in range(capacity - 1, 0, -1):
        if left[longest]:
            use((longest, capacity - longest))
        while left[longest] and (pair := _sum_of_two(left, longest, capacity - longest)):
            use((longest, *pair))
        while left[longest] and (triple := _sum_of_three(left, longest, capacity - longest)):
            use((longest, *triple))
    patterns += _best_fit(left, capacity)
    return _place(patterns)


def _sum_of_two(left: np.ndarray, used: int, gap: int) -> tuple[int, int] | None:
    """The available pair (larger first) that fills ``gap`` exactly and lasts longest."""
    if gap < 2:
        return None
    free = left.copy()
    free[used] -= 1
    small = np.arange(1, gap // 2 + 1)
    times = np.minimum(free[small], free[gap - small])
    if gap % 2 == 0:
        times[-1] = free[gap // 2] // 2
    best = int(np.argmax(times))
    return (gap - best - 1, best + 1) if times[best] > 0 else None


def _sum_of_three(left: np.ndarray, used: int, gap: int) -> tuple[int, int, int] | None:
    """The first available triple (largest first) that fills ``gap`` exactly."""
    free = left.copy()
    free[used] -= 1
    for largest in range(gap - 2, (gap + 2) // 3 - 1, -1):
        if free[largest] > 0:
            free[largest] -= 1
            pair = _sum_of_two(free, 0, gap - largest)
            free[largest] += 1
            if pair:
                return largest, *pair
    return None


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack what is left, longest first, each piece into the smallest gap that holds it."""
    gaps: list[int] = []
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def add(pattern: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(pattern)
        if not open_at[gap]:
            bisect.insort(gaps, gap)
        open_at[gap].append((pattern, times))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                fit = capacity // length
                if count >= fit:
                    add((length,) * fit, count // fit)
                if count % fit:
                    add((length,) * (count % fit), 1)
                break
            gap = gaps[at]
            pattern, times = open_at[gap].pop()
            if not open_at[gap]:
                gaps.pop(at)
            used = min(times, count)
            if times > used:
                add(pattern, times - used)
            add((*pattern, length), used)
            count -= used
    return [entry for entries in open_at.values() for entry in entries]


def _place(patterns: list[tuple[tuple[int, ...], int]]) -> list[Placement]:
    plan, sequence, taken = [], 0, defaultdict(int)
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            plan.append(Placement(length, taken[length], times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces by their column ``length`` (1 to ``capacity``).

    Pieces of a sequence lie end to end from offset 0. All other columns stay (columns named
    ``sequence_id`` or ``offset`` are replaced). Pieces whose length is null, below 1 or above
    ``capacity`` are an error of the caller and are left out. No pieces give no rows. The driver
    holds the number of pieces of each length.
    """
    rows = pieces.where(F.col("length").between(1, capacity)).drop("sequence_id", "offset")
    # The given columns travel in one, so that their names can't clash with those used here.
    stored = store(rows.select(F.struct("*").alias("piece"), "length", F.monotonically_increasing_id().alias("at")), "pieces")
    counts = {r[0]: r[1] for r in stored.groupBy("length").count().collect()}
    plan = sorted(pack_lengths(counts, capacity))
    columns = [np.array(x, dtype=np.int64) for x in zip(*plan)] or [np.zeros(0, dtype=np.int64)] * 5
    lengths, firsts, _, sequences, offsets = columns
    keys = (lengths << 48) + firsts

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number.to_numpy() - firsts[at], "offset": offsets[at]})

    numbered = number_rows(stored, "length", F.col("at"), "number")
    return (numbered.select("piece", F.pandas_udf(place, "sequence_id long, offset long")("length", "number").alias("place"))
            .select("piece.*", "place.*"))


#: A run of white space this long is encoded by itself, as the splitting pattern can't take runs of any length.
_LONG_SPACE = 10_000
_SPACES = regex.compile(f"[{WHITE_SPACE}]{{{_LONG_SPACE},}}")
#: How the byte-level vocabulary's text is cut before merging.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Token ids of a byte-level vocabulary, given as the JSON text of a tokenizer file.

    Special tokens found in a text are encoded as such.
    """

    def __init__(self, vocabulary: str):
        read = json.loads(vocabulary)
        special = {token["content"]: token["id"] for token in read["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, string)): number
                 for string, number in read["model"]["vocab"].items() if string not in special}
        self._ranks = ranks
        self._encoding = tiktoken.Encoding("bytes", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)
        self._special = special
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def encode(self, text: str) -> bytes:
        """Ids as consecutive 32-bit integers."""
        if len(text) >= _LONG_SPACE and _SPACES.search(text):
            parts = self._split_special.split(text) if self._special else [text]
            return b"".join(array("I", [self._special[part]] if part in self._special else self._encode_spaced(part)).tobytes()
                            for part in parts)
        if "<|" in text:
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """Takes white space of any length as one piece."""
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self._ranks, special_tokens={})

    def _encode_spaced(self, text: str) -> list[int]:
        """Ids of a text with long white space: a run is one piece, but for its last character before a word."""
        ids, at = [], 0
        for run in _SPACES.finditer(text):
            stop = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._encoding.encode_ordinary(text[at : run.start()])
            ids += self._unsplit.encode_ordinary(text[run.start() : stop])
            at = stop
        return ids + self._encoding.encode_ordinary(text[at:])


@lru_cache(maxsize=1)
def byte_coder(vocabulary: str) -> ByteBpe:
    return ByteBpe(vocabulary)


def token_pieces(documents: DataFrame, vocabulary_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A document is its text's tokens and
    ``end_id``; null is read as empty. All pieces of a cut document hold ``capacity`` tokens, but for the
    first, which may be shorter.
    """
    limit_batches(documents.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_coder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = coder.encode(text.as_py() or "") + end
                size = len(ids) // 4
                first = size % capacity or capacity
                bounds = [0, *range(first, size + 1, capacity)]
                rows += [(doc_id, piece, start, stop - start, ids[4 * start : 4 * stop])
                         for piece, (start, stop) in enumerate(zip(bounds, bounds[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        giving_back(cut), "doc_id long, piece int, start long, length int, ids binary")

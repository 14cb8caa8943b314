"""Decomposition of tokenized documents into sequences whose lengths are powers of two.

A document of 2,700 tokens and a capacity of 2,048 becomes sequences of 2048, 512, 128, 8 and 4
tokens. Each sequence holds text of one document only and needs no padding, so attention never
crosses documents. Sequences of one length form a bucket; a training step draws them from one
bucket, as many as its token budget holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.llm.numbering import number_rows
from staycost.llm.packing import byte_coder
from staycost.llm.stored import store

_PIECES = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}


def binary_lengths(size: int, capacity: int) -> list[int]:
    """``size`` as a sum of powers of two, longest first, none above ``capacity`` (itself a power of two)."""
    rest = size % capacity
    return [capacity] * (size // capacity) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def binary_pieces(documents: DataFrame, vocabulary_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents and cut each into pieces whose lengths are powers of two.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``start`` (the document's tokens before
    the piece), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). A document is its text's
    tokens and ``end_id``, so a null or empty text is one piece of one token. Rows are
    cut one by one, repeated ones too. No documents give no rows.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_coder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = coder.encode(text.as_py() or "") + end, 0
                size = len(ids) // 4
                for length in binary_lengths(size, capacity):
                    rows.append((doc_id, start, length, size, ids[4 * start : 4 * (start + length)]))
                    start += length
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECES.values())], names=list(_PIECES))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def bucket_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence of its own in the bucket of its length.

    Adds ``number``, the place in the bucket in a random order without gaps, and ``sequence_id``, which no
    two pieces share (both replaced if there). Numbers ``n * k`` to ``n * k + n - 1`` of a bucket make
    batch ``k`` of ``n`` sequences. Other columns stay; pieces whose length is null are left out.
    """
    rows = pieces.drop("number", "sequence_id").select(
        F.struct("*").alias("piece"), "length", F.monotonically_increasing_id().alias("at"))
    numbered = number_rows(store(rows, "bucket-pieces"), "length", F.col("at"), "number")
    buckets = capacity.bit_length()
    return numbered.select("piece.*", "number", (F.col("number") * buckets + F.log2("length").cast("long")).alias("sequence_id"))

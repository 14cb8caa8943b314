"""Removal of passages that an earlier document has already.

A passage is recognised by its windows of consecutive words. Each batch of documents finds the
windows that repeat within it and asks about the others, one question per distinct window, in
packed blocks of hashes. The blocks are exchanged by a hash range, and a range answers which
windows a smaller document has. Every word of such a window is cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.llm.memory import BATCH_BYTES, give_back, giving_back, limit_batches
from staycost.llm.words import split_words, window_hashes, word_places

#: A block keeps this many low bytes of each hash; the rest follows from its range.
_HASH_BYTES = 7
#: Text whose windows one range of hashes gets.
_RANGE_BYTES = 16 << 20
#: Blocks that a Python worker hands on at once.
_SENT_BYTES = 2 << 20
_QUESTIONS = "range int, ids binary, counts binary, hashes binary, places binary"
_NAMES = ["range", "ids", "counts", "hashes", "places"]


def _windows(ids: np.ndarray, texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document id, place (first word) and hash of every window, chunk by chunk."""
    for words in split_words(texts):
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(words.counts) - words.counts, words.counts)
        hashes = window_hashes(words.hashes, width)
        inside = text[: len(hashes)] == text[width - 1 :] if len(hashes) else np.empty(0, dtype=bool)
        yield (ids[words.first + text[: len(hashes)][inside]], place[: len(hashes)][inside].astype(np.uint32), hashes[inside])


def _copies(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have an equal hash with a smaller id."""
    order = np.lexsort((ids, hashes))
    values = hashes[order]
    first = np.arange(len(order), dtype=np.uint32)  # where the entries with the same hash begin
    first[1:][values[1:] == values[:-1]] = 0
    np.maximum.accumulate(first, out=first)
    values = ids[order]
    copy = np.empty(len(order), dtype=bool)
    copy[order] = values > values[first]
    return copy


def _packed(ranges, ids: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> tuple:
    """One block: entries in order of document, with the number of each document's entries."""
    order = np.argsort(ids, kind="stable")
    own, counts = np.unique(ids, return_counts=True)
    low = np.ascontiguousarray(hashes[order]).view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES] if len(hashes) else b""
    return (ranges, _pack(own), _pack(counts.astype(np.uint32)),
            low.tobytes() if len(hashes) else b"", _pack(places[order]))


def _pack(values: np.ndarray) -> bytes:
    """Integers as differences, all lowest bytes first: the others are mostly zero and are compressed on the way."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind)[:, 0]
    return np.cumsum(steps, dtype=kind)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, cut by the size of their texts if it is far over the limit."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // (2 * BATCH_BYTES)
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(start, stop - start) for start, stop in zip(bounds, bounds[1:]) if stop > start)


def _questions(batch: pa.RecordBatch, width: int, bits: int) -> Iterator[tuple]:
    """The blocks of some documents: questions to each range that has any, then the windows they answer by themselves."""
    chunks = list(_windows(batch.column(0).to_numpy(), batch.column(1), width))
    if not chunks:
        return
    ids, places, hashes = zip(*chunks)
    del chunks
    ids = np.concatenate(ids)  # one after the other: parts and whole are not held of all three
    places = np.concatenate(places)
    hashes = np.concatenate(hashes)
    part = (hashes >> np.uint64(64 - bits)).astype(np.uint16)
    bounds = np.cumsum([0, *np.bincount(part, minlength=1 << bits)])
    order = np.argsort(part, kind="stable").astype(np.uint32)
    del part
    copies = []
    for number, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        if stop > start:
            some = order[start:stop]
            copy = _copies(hashes[some], ids[some])
            copies.append(some[copy])
            some = some[~copy]  # windows repeated in one document ask once for each place
            yield _packed(number, ids[some], hashes[some], places[some])
    known = np.sort(np.concatenate(copies)) if copies else order
    if len(known):  # answered here; passes through the exchange as it is
        yield _packed(int(ids[0]) % (1 << bits), ids[known], hashes[:0], places[known])


def _in_batches(blocks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Blocks as record batches of about ``_SENT_BYTES``, so that they are never held all at once."""
    rows, size = [], 0
    for block in blocks:
        rows.append(block)
        size += sum(map(len, block[1:]))
        if size >= _SENT_BYTES:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))], names=_NAMES)


def repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """``id`` and ``places`` (packed 32-bit first words) of windows that a smaller id has too.

    ``texts`` has ``id, text``. A document may have several rows.
    """
    limit_batches(texts.sparkSession)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # With 8 bits or more, the range and the other bytes tell all of a hash.
    bits = min(16, max(8, (size // _RANGE_BYTES).bit_length()))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                yield from _in_batches(_questions(part, width, bits))

    def answer(blocks: pa.Table) -> pa.Table:
        give_back()  # what the range before this one needed
        ids, hashes, places, known = [], [], [], []
        for row in range(len(blocks)):
            own, counts, low, place = (blocks.column(name)[row].as_py() for name in _NAMES[1:])
            entries = np.repeat(_unpack(own, np.int64), _unpack(counts, np.uint32))
            place = _unpack(place, np.uint32)
            if not low:
                known.append((entries, place))
                continue
            full = np.zeros((len(entries), 8), dtype=np.uint8)
            full[:, :_HASH_BYTES] = np.frombuffer(low, np.uint8).reshape(-1, _HASH_BYTES)
            ids.append(entries)
            places.append(place)
            hashes.append(full.view(np.uint64)[:, 0])
        if ids:
            ids, places, hashes = np.concatenate(ids), np.concatenate(places), np.concatenate(hashes)
            copy = _copies(hashes, ids)
            known.append((ids[copy], places[copy]))
        ids, places = map(np.concatenate, zip(*known))
        order = np.argsort(ids, kind="stable")
        own, starts = np.unique(ids[order], return_index=True)
        found = [part.tobytes() for part in np.split(places[order], starts[1:])] if len(own) else []
        return pa.table({"id": pa.array(own, pa.int64()), "places": pa.array(found, pa.binary())})

    return texts.mapInArrow(giving_back(ask), _QUESTIONS).groupBy("range").applyInArrow(answer, "id long, places binary")


def cut_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 13) -> DataFrame:
    """Cut every word covered by ``width`` words in a row that also stand in a smaller document.

    All columns stay, with what is left in ``text_column``: stretches of kept words as they were, with one space
    where something was cut between them. ``n_words`` and ``n_removed`` are added (replaced if there). Windows
    are judged on the given texts. Null texts have no words and stay null. Rows with a null id stay
    as they are. Rows with equal ids count as one document. No documents give no rows.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = (repeated_windows(texts, width).groupBy("id").agg(F.collect_list("places").alias("places")))

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in columns:
            left, words_of, removed = [], [], []
            for first, counts, starts, ends in word_places(texts):
                bounds = np.cumsum([0, *counts])
                for number, (start, stop) in enumerate(zip(bounds, bounds[1:]), first):
                    text, size = texts[number].as_py(), int(stop - start)
                    blocks = places[number].as_py()
                    gone = np.zeros(size + 1, dtype=np.int64)
                    if blocks:
                        at = np.frombuffer(b"".join(blocks), np.uint32).astype(np.int64)
                        at = at[at + width <= size]
                        np.add.at(gone, at, 1)
                        np.add.at(gone, at + width, -1)
                        kept = np.cumsum(gone)[:size] == 0
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], kept, [0]])))
                        data = text.encode("utf-8")
                        text = b" ".join(data[starts[start + low] : ends[start + high - 1]]
                                         for low, high in zip(edges[::2], edges[1::2])).decode("utf-8")
                        removed.append(size - int(kept.sum()))
                    else:
                        removed.append(0)
                    left.append(text)
                    words_of.append(size)
            yield pa.StructArray.from_arrays(
                [pa.array(left, pa.string()), pa.array(words_of, pa.int64()), pa.array(removed, pa.int64())],
                names=["text", "n_words", "n_removed"])

    result = F.arrow_udf(giving_back(cut), "text string, n_words long, n_removed long")(F.col("row").getField(text_column), F.col("places"))
    # The given columns travel in one, so that their names can't clash with those used here.
    rows = documents.drop("n_words", "n_removed")
    rows = rows.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    return (rows.join(found, "id", "left").select("row", result.alias("cut"))
            .select(F.col("row").withField(f"`{text_column}`", F.col("cut.text")).alias("row"), "cut.n_words", "cut.n_removed")
            .select("row.*", "n_words", "n_removed"))

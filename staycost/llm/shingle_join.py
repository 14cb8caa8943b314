"""Similarity join of documents by the Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent. Two sets as similar as asked share a shingle among the
first few of each, their prefixes. Documents with the same prefix and size form one group, which
joins with others as a whole; then groups are expanded and their members compared, first by small
parity bitmaps and at last by their whole sets. Each comparison returns the edges that connect its
members, never all pairs.

A bit of a parity bitmap tells whether an odd number of shingles fell on it. Two bitmaps never
differ in more bits than their sets differ in shingles, so no similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.llm.memory import giving_back, limit_batches
from staycost.llm.components import connected_components
from staycost.llm.meetings import compare_by_key, compare_calls, rows_of_ids, to_compare
from staycost.llm.stored import StoredTable
from staycost.llm.words import split_words, window_hashes

#: Counters of the frequency sketch, and how many of them a row carries.
COUNTERS, PART = 1 << 24, 1 << 16
#: Bits of the smallest parity bitmap; a larger set has a bit for each shingle at least.
LEAST_BITS = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Distinct hashed shingles of each text, ascending; a text of fewer words is one shingle."""
    for words in split_words(texts, lower=True):
        bounds = np.cumsum([0, *words.counts])
        for start, stop in zip(bounds, bounds[1:]):
            hashes = words.hashes[start:stop]
            yield np.unique(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """In how many texts the shingles that fall on each counter occur, up to 65,535; its size is fixed."""

    def packed(counts: np.ndarray) -> bytes:
        return zstandard.compress(np.minimum(counts, 65_535).astype(np.uint16).tobytes(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                np.add.at(total, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
        parts = total.reshape(-1, PART)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([packed(part) for part in parts], pa.binary())],
            names=["part", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zstandard.decompress(counts), dtype=np.uint16).astype(np.int64) for counts in group["counts"])
        return pd.DataFrame({"part": group["part"][:1], "counts": [packed(total)]})

    kind = "part int, counts binary"
    parts = texts.mapInArrow(giving_back(count), kind).groupBy("part").applyInPandas(add, kind).toPandas()
    out = np.zeros((COUNTERS // PART, PART), dtype=np.uint16)
    for part, counts in zip(parts["part"], parts["counts"]):
        out[part] = np.frombuffer(zstandard.decompress(counts), dtype=np.uint16)
    return out.reshape(-1)


def prefix_length(size: int, percent: int) -> int:
    """Shingles of which one at least is shared with every set that is ``percent`` % similar."""
    return size - -(-percent * size // 100) + 1


def parity_bitmap(shingles: np.ndarray) -> bytes:
    bits = max(LEAST_BITS, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount(((shingles >> np.uint64(20)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _fold(bitmaps: np.ndarray) -> np.ndarray:
    """Bitmaps of half the size, as if made so."""
    half = bitmaps.shape[1] // 2
    return bitmaps[:, :half] ^ bitmaps[:, half:]


def describe_sets(texts: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """``id, size, signature, prefix, bitmap`` of every text's shingle set; ``texts`` has ``id, text``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        import hashlib

        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(1), width):
                size = len(shingles)
                if not size:
                    rows.append((0, None, None, None))
                    continue
                order = np.lexsort((shingles, counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
                prefix = shingles[order[: prefix_length(size, percent)]]
                rows.append((size, hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                             prefix.view(np.int64), parity_bitmap(shingles)))
            if rows:
                sizes, signatures, prefixes, bitmaps = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()),
                     pa.array(prefixes, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                    names=["id", "size", "signature", "prefix", "bitmap"])

    return texts.mapInArrow(giving_back(describe), "id long, size long, signature binary, prefix array<long>, bitmap binary")


#: A found link, or (with ``side`` 0 or 1) the row ``low`` of a call whose links bitmaps can't settle.
_LIKELY = "low long, high long, key long, _low int, _high int, side int"


def likely_links(group: dict[str, np.ndarray], percent: int) -> tuple[np.ndarray, ...] | None:
    """What bitmaps tell about a call's sets; never more rows than twice those of the call.

    All pairs that bitmaps can't exclude are candidates. Those whose bitmaps leave practically no
    doubt connect sets into trees, of which only the edges are returned. Of the others, those within
    one tree can't change a component; sets with a pair between trees are returned for :func:`exact_links`.
    """
    once = np.unique(group["id"], return_index=True)[1]  # rows may be repeated
    group = {name: values[once] for name, values in group.items()}
    sizes = group["size"].astype(np.int64)
    order = np.argsort(sizes, kind="stable")
    allowed = to_compare(group)[np.ix_(order, order)]
    ids, sizes, bitmaps = group["id"][order], sizes[order], group["bitmap"][order]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    differ = np.full((len(ids), len(ids)), np.iinfo(np.int32).max, dtype=np.int64)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        small = np.frombuffer(b"".join(bitmaps[own]), dtype=np.uint8).reshape(len(own), -1)
        for factor in (1, 2):
            other = np.flatnonzero(widths == width * factor)
            if not len(other):
                continue
            large = np.frombuffer(b"".join(bitmaps[other]), dtype=np.uint8).reshape(len(other), -1)
            large = np.ascontiguousarray(large if factor == 1 else _fold(large)).view(np.uint64)
            for at, one in zip(own, np.ascontiguousarray(small).view(np.uint64)):
                found = np.bitwise_count(large ^ one).sum(axis=1, dtype=np.int64)
                differ[at, other] = found
                differ[other, at] = found
    sums = sizes[:, None] + sizes[None, :]
    most = sums * (100 - percent) // (100 + percent)  # shingles in which similar sets may differ
    possible = allowed & (differ <= most)
    if not possible.any():
        return None
    bits = 8 * np.minimum(widths[:, None], widths[None, :])
    lost = most.astype(np.float64) ** 2 / (2 * bits)  # pairs of shingles expected to cancel out
    sure = possible & (differ + 2 * np.ceil(lost + 4 * np.sqrt(lost) + 3) <= most)
    left, right, tree = _trees(sure, ids)
    open_to = (possible & (tree[:, None] != tree[None, :])).any(axis=1)
    left, right, rest = np.array(left, dtype=np.int64), np.array(right, dtype=np.int64), np.flatnonzero(open_to)
    edges, size = np.full(len(left), -1), len(left) + len(rest)
    key, low, high = (np.full(size, group[name][0]) for name in ("key", "_low", "_high"))
    return (np.concatenate([np.minimum(ids[left], ids[right]), ids[rest]]), np.concatenate([np.maximum(ids[left], ids[right]), ids[rest]]),
            key, low, high, np.concatenate([edges, group["side"][order][rest]]))


def exact_links(group: dict[str, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Edges that connect a call's sets as all similar pairs among them do, from the whole sets."""
    once = np.unique(group["id"], return_index=True)[1]
    group = {name: values[once] for name, values in group.items()}
    ids, sets = group["id"], [np.frombuffer(one, dtype=np.uint64) for one in group["shingles"]]
    sizes = np.array([len(one) for one in sets])
    column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    rows, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    # Shingles of one set only are in no intersection; the others are counted some columns at a time.
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        own = slice(*np.searchsorted(column, [first, first + 2048]))
        held = np.zeros((len(sets), 2048), dtype=np.float32)
        held[rows[own], column[own] - first] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = to_compare(group) & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
    left, right, _ = _trees(linked, ids)
    return (np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])) if left else None


def _whole_sets(texts: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` (packed 64-bit hashes) of texts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [one.tobytes() for one in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return texts.select("id", "text").mapInArrow(giving_back(pack), "id long, shingles binary")


def _trees(linked: np.ndarray, ids: np.ndarray) -> tuple[list[int], list[int], np.ndarray]:
    """Ends of the edges of spanning trees, and the tree of each row.

    Edges with small ids come first, as in Prim's algorithm, so that calls for other keys with
    nearly the same rows choose nearly the same edges.
    """
    size = len(ids)
    rank = np.empty(size, dtype=np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(size)
    far = size * size
    cost = np.where(linked, np.minimum(rank[:, None], rank) * size + np.maximum(rank[:, None], rank), far)
    left, right, tree = [], [], np.full(size, -1)
    best, near = np.full(size, far), np.full(size, -1)
    for _ in range(size):
        at = int(np.argmin(np.where(tree < 0, best, far + 1)))
        if best[at] == far:
            tree[at] = at
        else:
            tree[at] = tree[near[at]]
            left.append(int(near[at]))
            right.append(at)
        closer = cost[at] < best
        best[closer], near[closer] = cost[at][closer], at
    return left, right, tree


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``low, high`` whose texts are similar indeed."""
    texts = rows_of_ids(texts, pairs.select("low").union(pairs.select("high")), "id")
    low = pairs.join(texts.select(F.col("id").alias("low"), F.col("text").alias("low_text")), "low")
    both = low.join(texts.select(F.col("id").alias("high"), F.col("text").alias("high_text")), "high")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("low", "high", "low_text", "high_text").mapInArrow(giving_back(check), "low long, high long")


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets are ``percent`` % similar or more.

    Returns one row per document: ``id_column``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links. Words are runs of characters other than ASCII white space, with A-Z lowered; a
    shingle is ``width`` words in a row, or all words if there are fewer. Null, empty and blank texts
    have no shingles and link with nothing. Equal sets are compared once. Ids must not be null or repeated with other texts.
    Other columns are ignored; no documents give no rows.
    """
    limit_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = shingle_counts(texts.select("text"), width)
    described = StoredTable(describe_sets(texts, counts, width, percent), "shingle-sets")
    sets = described.read()
    copies = sets.where("size > 0").groupBy("signature").agg(F.min("id").alias("id"))
    # One document stands for all with its set; its group is that of its prefix and size.
    grouped = StoredTable(sets.where("size > 0").select("id", F.xxhash64("prefix", "size").alias("group"))
                          .join(copies.select("id"), "id", "left_semi").distinct(), "shingle-groups")
    members = grouped.read()
    groups = members.groupBy("group").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    # A group must come once for each key: in the sums below, one that comes twice would cancel out.
    prefixes = sets.select("id", "prefix").dropDuplicates(["id"])
    shingles = groups.join(prefixes, "id").select("group", "n", F.explode("prefix").alias("key"))
    # Of the shingles that the same groups share, one is enough.
    shared = (shingles.groupBy("key").agg(F.sum("n").alias("n"), F.bit_xor("group").alias("which"),
                                          F.bit_xor(F.xxhash64("group")).alias("check")).where("n > 1")
              .groupBy("n", "which", "check").agg(F.min("key").alias("key")).select("key"))
    meeting = StoredTable(shingles.select("group", "key").join(shared, "key"), "shingle-keys")
    keys = meeting.read().join(members, "group").select("id", "key")
    likely = StoredTable(compare_by_key(keys, sets.select("id", "size", "bitmap"), partial(likely_links, percent=percent), _LIKELY),
                         "shingle-pairs")
    links = _confirm(likely.read().where("side < 0").select("low", "high").distinct(), texts, width, percent)
    unsettled = likely.read().where("side >= 0").select(F.col("low").alias("id"), "key", "_low", "_high", "side")
    whole = _whole_sets(rows_of_ids(texts, unsettled.select("id"), "id").join(unsettled.select("id").distinct(), "id", "left_semi"), width)
    links = links.unionByName(compare_calls(unsettled, whole, partial(exact_links, percent=percent), "low long, high long"))
    components = connected_components(links).withColumnRenamed("node", "_id")
    for table in (grouped, meeting, likely):
        table.drop()
    found = copies.join(components, F.col("id") == F.col("_id"), "left").select(
        F.col("signature").alias("_signature"), F.coalesce("component", "id").alias("_component"))
    return sets.join(found, F.col("signature") == F.col("_signature"), "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("_component", "id").alias("component_id"))

"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction; a vector belongs to it when their inner product is high. The
directions form a product code: a vector is rotated and cut into blocks, each block has its own few
codewords, and every combination of codewords is a direction. The list of a vector's filters is
therefore decoded from a few inner products. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.llm.components import connected_components
from staycost.llm.meetings import compare_by_key, to_compare
from staycost.llm.stored import store

BLOCKS, CODEWORDS = 3, 32
#: A vector belongs to the directions whose inner product exceeds this many standard deviations, and to its nearest ones.
THRESHOLD, NEAREST = 3.6, 16


@cache
def codebook(dimensions: int, seed: int = 5) -> list[np.ndarray]:
    """Codewords of each block, as columns; a codeword's length is that of an average Gaussian vector.

    Blocks are cut after a random rotation, which spreads every vector's length over all of them.
    """
    draw = np.random.default_rng(seed)
    rotation = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
    book = []
    for part in np.array_split(rotation, min(BLOCKS, dimensions), axis=1):
        words = draw.standard_normal((part.shape[1], CODEWORDS))
        book.append(part @ (words / np.linalg.norm(words, axis=0) * np.sqrt(part.shape[1])))
    return book


def filters_of(units: np.ndarray, book: list[np.ndarray]) -> list[np.ndarray]:
    """Numbers, ascending, of the filters that each unit vector belongs to."""
    out = []
    for start in range(0, len(units), 128):
        some = units[start : start + 128]
        scores = np.zeros((len(some), 1), dtype=np.float32)
        for words in book:
            inner = (some @ words).astype(np.float32)
            scores = (scores[:, :, None] + inner[:, None, :]).reshape(len(some), -1)
        nearest = min(NEAREST, scores.shape[1])
        least = np.partition(scores, -nearest, axis=1)[:, -nearest]
        out += [np.flatnonzero(row >= min(THRESHOLD, low)) for row, low in zip(scores, least)]
    return out


def _met_before(filters: np.ndarray, now: int) -> np.ndarray:
    """Which pairs of vectors share a filter with a smaller number, and are counted there."""
    rows = np.repeat(np.arange(len(filters)), [len(f) for f in filters])
    numbers = np.concatenate(filters)
    rows, numbers = rows[numbers < now], numbers[numbers < now]
    known, columns = np.unique(numbers, return_inverse=True)
    member = np.zeros((len(filters), len(known)), dtype=np.float32)
    member[rows, columns] = 1
    return member @ member.T > 0


def similar_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str,
                    cosine: float = 0.98) -> DataFrame:
    """Links and components of vectors of the same label whose cosine is at least ``cosine``.

    Returns one row per input row: ``id_column``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (it is its own component's
    smallest). Vectors that are null, empty, zero or hold null or non-finite components, and those with a
    null label, link with nothing, as do vectors of different lengths. Equal vectors are compared once and counted as often as
    they occur. Other columns are ignored.
    """
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    good = given.where(F.coalesce(usable, F.lit(False)))
    distinct = good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            sizes = batch["vector"].map(len)
            for size, same in batch.groupby(sizes):
                units = np.stack(same["vector"]).astype(np.float64)
                units /= np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                found = filters_of(units, codebook(size))
                rows.append(pd.DataFrame({"id": same["id"], "copies": same["copies"], "label": same["label"],
                                          "unit": [u.tobytes() for u in units], "filters": found}))
            if rows:
                yield pd.concat(rows)

    decoded = store(distinct.select("id", "copies", F.xxhash64("label", F.size("vector")).alias("label"), "vector").mapInPandas(
        decode, "id long, copies long, label long, unit binary, filters array<int>"), "cap-filters")
    keys = decoded.select("id", F.explode("filters").alias("filter"), "label").select("id", F.xxhash64("label", "filter").alias("key"), "filter")

    def link(group: dict[str, np.ndarray]) -> tuple | None:
        size = len(group["id"])
        if len({len(unit) for unit in group["unit"]}) > 1 or len(set(group["label"])) > 1:
            return None  # two keys with one hash
        units = np.frombuffer(b"".join(group["unit"]), dtype=np.float64).reshape(size, -1)
        near = (units @ units.T >= cosine) & to_compare(group)
        if not near.any():
            return None
        first = near & ~_met_before(group["filters"], int(group["filter"][0]))
        roots = np.arange(size)
        while True:
            least = np.minimum(roots, np.where(near, roots[None, :], size).min(axis=1))
            if (least == roots).all():
                break
            roots = least
        return group["id"], first @ group["copies"], group["id"][roots]

    links = store(compare_by_key(keys, decoded, link, "id long, links long, root long").groupBy("id", "root").agg(
        F.sum("links").alias("links")), "cap-links")
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("id", "root"))
    members = (distinct.join(degrees, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
               .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                       F.coalesce("component", "id").alias("_component")))
    same = (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    component = F.coalesce("_component", "id")
    return given.join(members, same, "left").select(
        F.col("id").alias(id_column), F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))

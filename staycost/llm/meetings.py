"""Comparison of rows that share a key, however many rows a key has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.llm.memory import giving_back

#: Rows of one block; a call compares two blocks at most.
BLOCK_ROWS = 512
_ID_BITS = 1 << 22


def compare_by_key(keys: DataFrame, rows: DataFrame, compare: Callable[[dict[str, np.ndarray]], tuple | None],
                   schema: str) -> DataFrame:
    """Call ``compare`` so that every two rows which share a key meet in one call for that key.

    ``keys`` holds pairs ``id, key``, each once, and maybe more columns; ``rows`` has what belongs to
    an ``id``. Keys with a single row are left out. See :func:`deal_calls` and :func:`compare_calls`.
    """
    return compare_calls(deal_calls(keys), rows, compare, schema)


def deal_calls(keys: DataFrame) -> DataFrame:
    """The calls that each ``id`` of ``keys`` takes part in.

    A key's rows are dealt into blocks, and each pair of blocks, ``_low`` and ``_high``, is a call of its own. Where
    ``side`` differs in a call of two blocks, rows are to be compared (see :func:`to_compare`).
    """
    sizes = keys.groupBy("key").agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / BLOCK_ROWS).cast("int")
    given = keys.columns
    dealt = keys.join(sizes, "key").select(
        *given, F.pmod(F.xxhash64("id", "key"), blocks).cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
    return dealt.select(*given, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"),
                        (F.col("_own") > F.col("_other")).cast("int").alias("side"))


def compare_calls(calls: DataFrame, rows: DataFrame, compare: Callable[[dict[str, np.ndarray]], tuple | None],
                  schema: str) -> DataFrame:
    """Call ``compare`` with the columns of ``calls`` and ``rows`` for each ``key, _low, _high``; it returns the columns
    of ``schema``, or None."""
    pair = ["key", "_low", "_high"]
    met = calls.join(rows, "id").repartition(*pair).sortWithinPartitions(*pair)

    names = [field.split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for group in _runs(batches, pair):
            columns = compare(group)
            if columns is not None:
                found.append(columns)
                size += len(columns[0])
            if size >= 50_000:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))
                found, size = [], 0
        if found:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    return met.mapInPandas(giving_back(run), schema)


def to_compare(group: dict[str, np.ndarray]) -> np.ndarray:
    """Which pairs of a call's rows are to be compared, as a symmetric matrix."""
    if group["_low"][0] != group["_high"][0]:
        return group["side"][:, None] != group["side"][None, :]
    return ~np.eye(len(group["side"]), dtype=bool)


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of each run of rows with equal keys, also where a run spans batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        codes = batch[keys].to_numpy()
        bounds = [0, *(np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1).tolist()]
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        for start, stop in zip(bounds, bounds[1:]):
            yield {name: values[start:stop] for name, values in columns.items()}
        rest = batch.iloc[bounds[-1] :].copy()
    if rest is not None and len(rest):
        yield {name: rest[name].to_numpy() for name in rest.columns}


def rows_of_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` may be among ``ids``, to make a following join on it cheaper.

    A bit table of fixed size tells most other rows apart before they are shuffled. It never loses
    a row of ``ids``; the more ids there are, the more other rows pass.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(_ID_BITS))
    words = (ids.select(F.col(ids.columns[0]).cast("long").alias("id"))
             .select(F.floor(bit / 32).cast("int").alias("word"), F.pow(F.lit(2), bit % 32).cast("long").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(_ID_BITS // 32, dtype=np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)

    def known(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy(np.int64)
        return pd.Series((table[at >> 5] >> (at & 31).astype(np.uint32)) & 1 > 0)

    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(_ID_BITS))
    return rows.where(F.pandas_udf(known, "boolean")(place))

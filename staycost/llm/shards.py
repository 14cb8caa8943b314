"""Uniform shuffle of rows into shards of exactly planned sizes.

The rows are stored once, in parts. For every part a row of a communication matrix is drawn: how
many of its rows go to each shard. Drawn from the multivariate hypergeometric distribution, these
counts are those of a uniformly random permutation of all rows, and every shard gets exactly the
size planned for it. Each part deals its rows out by a local permutation, the rows are exchanged,
and each shard is permuted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.llm.numbering import number_rows
from staycost.llm.stored import store

#: monotonically_increasing_id() holds the part above these bits and the row in it below them.
_ROW_BITS = 33


def communication_matrix(part_sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard; shard sizes differ by one at most."""
    total = sum(part_sizes)
    left = np.full(shards, total // shards, dtype=np.int64)
    left[: total % shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(part_sizes), shards), dtype=np.int64)
    for part, size in enumerate(part_sizes):
        matrix[part] = draw.multivariate_hypergeometric(left, size, method="marginals")
        left -= matrix[part]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from 0).

    Shards hold as many rows as each other, or one more. Every row is dealt by itself, equal rows
    too, so no group of copies makes a shard larger. All other columns stay, except that columns
    named ``shard`` or ``slot`` are replaced. No rows give no rows. The driver holds one count for
    each part and shard, never rows.
    """
    # The given columns travel in one, so that their names can't clash with those used here.
    stored = store(rows.drop("shard", "slot").select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")),
                   "shard-input")
    part = F.shiftright("at", _ROW_BITS)
    sizes = sorted((r[0], r[1]) for r in stored.groupBy(part.alias("part")).count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    row_of_part = {part: k for k, (part, _) in enumerate(sizes)}

    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dealt = {}
        for at in batches:
            values = at.to_numpy()
            parts, out = values >> _ROW_BITS, np.zeros(len(values), dtype=np.int32)
            found = np.unique(parts).tolist()
            dealt = {one: dealt[one] if one in dealt else _permuted(matrix[row_of_part[one]], [seed, one]) for one in found}
            for one in found:
                here = parts == one
                out[here] = dealt[one][values[here] & ((1 << _ROW_BITS) - 1)]
            yield pd.Series(out)

    dealt = stored.withColumn("shard", F.pandas_udf(deal, "int")("at"))
    numbered = number_rows(dealt, "shard", F.struct(F.lit(seed), F.col("at")), "slot")
    return numbered.select("row.*", "shard", "slot")


def _permuted(counts: np.ndarray, seed: list[int]) -> np.ndarray:
    """The shard of each row of a part that sends ``counts`` rows to the shards."""
    return np.random.default_rng(seed).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))

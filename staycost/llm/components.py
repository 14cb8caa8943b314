"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.llm.stored import StoredTable


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has two columns of node ids. Each pass joins every node's larger neighbours to its
    smallest one, then every node and its smaller neighbours to the smallest, until only stars are
    left. Passes are stored; the driver sees a count and a checksum of them. No links give no rows.
    """
    left, right = links.columns
    edges = StoredTable(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(), "components")
    before = None
    while (now := _fingerprint(edges.read())) != before:
        before, last = now, edges
        edges = StoredTable(_small_star(_large_star(last.read())), "components")
        last.drop()
    stars = edges.read()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.col("low").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (edges.join(least, edges["low"] == least["node"]).select("high", F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = (edges.join(least, edges["high"] == least["node"]).where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()

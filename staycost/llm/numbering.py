"""Gapless numbers within keys that may each hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, key: str, order: Column, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in a column ``name`` (replaced if there).

    Rows are ordered by a hash of ``order``, which should tell the rows of a key apart. A key is cut into
    blocks by that hash, and a block holds at most about a quarter of a task's share of all
    rows, so that a frequent key is spread over many tasks. Keys must be few (such as lengths
    or shards): their sizes are broadcast. ``rows`` is read three times, so it should be stored
    or cheap. No rows give no rows; a null key is left out.
    """
    spark = rows.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The given columns travel in one, so that their names can't clash with those used here.
    rows = rows.where(F.col(key).isNotNull()).select(
        F.struct(*rows.drop(name).columns).alias("row"), F.col(key).alias("key"), F.xxhash64(order).alias("hash"), order.alias("tie"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))
    sizes = sizes.crossJoin(F.broadcast(total)).select(
        "key", F.ceil(F.col("size") * blocks / F.col("total")).alias("blocks"))
    cut = (rows.join(F.broadcast(sizes), "key").withColumn("block", F.pmod(F.col("hash"), F.col("blocks"))).drop("blocks"))
    counts = cut.groupBy("key", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("key", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("key", "block").orderBy("hash", "tie")
    return (cut.withColumn("number", F.row_number().over(inside) - 1).join(starts, ["key", "block"])
            .select("row.*", (F.col("number") + F.col("start")).cast("long").alias(name)))

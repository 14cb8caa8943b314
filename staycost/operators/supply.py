"""Listings and hosts of each market over any period, from small monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycost.operators.listings import market_periods

#: Log of a summary's registers: a standard error of 0.3 %, in 128 KB at most.
PRECISION = 17


def monthly_summaries(listings: DataFrame) -> DataFrame:
    """``market, year, month`` with a distinct-count sketch of the listing ids and one of the host ids.

    Sketches of several months can be merged, and an id in more than one of them counts once.
    """
    rows = market_periods(listings.select("source_file", "id", "host_id")).where("year IS NOT NULL AND month BETWEEN 1 AND 12")
    return rows.groupBy("market", "year", "month").agg(
        F.hll_sketch_agg("id", PRECISION).alias("listings"), F.hll_sketch_agg("host_id", PRECISION).alias("hosts"))


def trailing_supply(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Different listings and hosts of each market in a month and those before it, ``months`` in all.

    Only the monthly summaries are read. Months without one give no row and add nothing.
    """
    at = F.col("year").cast("long") * 12 + F.col("month")
    period = Window.partitionBy("market").orderBy(at).rangeBetween(1 - months, 0)
    return summaries.select(
        "market", "year", "month",
        *[F.hll_sketch_estimate(F.hll_union_agg(name).over(period)).alias(name) for name in ("listings", "hosts")])

"""Nightly prices at every level of detail, from single room types up to all listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.names import snapshot_market
from staycost.functions.numbers import parse_price
from staycost.functions.places import normalize_bedrooms
from staycost.operators.listings import market_periods

YEAR = 2019
LEVELS = ["market", "bedrooms", "room_type"]


def price_drilldown(listings: DataFrame, year: int = YEAR) -> DataFrame:
    """Rows, listings and prices for each combination of market, bedrooms and room type and every subtotal.

    ``level`` names the columns that a row is about, ``all`` for the total; the others are NULL, and so is a value that is missing,
    which ``level`` tells apart. Copies of a listing in one file count once. ``average`` and the exact ``median`` are of the readable prices.

    Rows are first counted by price and listings made distinct, so subtotals are built from these
    smaller tables, and even the total is combined in each task before it is shuffled.
    """
    rows = (market_periods(listings).where((F.col("year") == year) & F.col("month").isNotNull())
            .select("source_file", "id", snapshot_market("source_file").alias("market"), normalize_bedrooms("bedrooms").alias("bedrooms"),
                    "room_type", parse_price("price", strip_commas=True).alias("price"))
            .dropDuplicates(["source_file", "id"]))
    counted = rows.groupBy(*LEVELS, "price").agg(F.count("*").alias("n"))
    priced = F.when(F.col("price").isNotNull(), F.col("n"))
    prices = counted.cube(*LEVELS).agg(
        F.grouping_id().alias("set"), F.sum("n").alias("rows"), F.coalesce(F.sum(priced), F.lit(0)).alias("priced"),
        F.sum((F.col("price") * F.col("n")).cast("decimal(30,2)")).alias("total"), F.percentile("price", 0.5, F.col("n")).alias("median"))
    distinct = rows.select(*LEVELS, "id").distinct().cube(*LEVELS).agg(
        F.grouping_id().alias("set"), F.count_distinct("id").alias("listings")).toDF(*[f"_{name}" for name in LEVELS], "_set", "listings")
    same = (F.col("set") == F.col("_set")) & F.expr(" AND ".join(f"{name} <=> _{name}" for name in LEVELS))
    # A bit of the grouping set is on for each column that was summed over.
    names = [",".join(name for at, name in enumerate(LEVELS) if not mask >> (len(LEVELS) - 1 - at) & 1) or "all" for mask in range(8)]
    level = F.element_at(F.array(*map(F.lit, names)), F.col("set").cast("int") + 1)
    return prices.join(distinct, same).select(
        level.alias("level"), *LEVELS, "rows", "listings", "priced",
        F.try_divide(F.col("total").cast("double"), F.col("priced")).alias("average"), "median")

"""The price asked for a night beside the price its listing showed last before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycost.functions.names import DATE_TEXT, snapshot_date
from staycost.functions.numbers import parse_price


def night_price_markups(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """``listing_id, night, snapshot_date, asked, listed, markup_pct`` for every night of the calendars.

    A night takes its price from the latest calendar file that holds it, and is matched with the listing's latest snapshot dated
    before it. Of files with one date the one with the greatest name counts. An unreadable price is NULL;
    no older row steps in. Nights without an earlier snapshot stay, with NULLs.

    Nights and snapshots go through the same steps as one table: rows of a listing and day are
    combined before the shuffle, and one pass over a listing's days finds each night's snapshot.
    """
    price = parse_price("price", strip_commas=True).alias("price")
    file_date = snapshot_date("source_file").alias("file_date")
    night = F.when(F.col("date").rlike(DATE_TEXT), F.try_to_date("date", "yyyy-MM-dd"))
    nights = calendar.select("listing_id", night.alias("day"), F.lit(False).alias("shown"), F.struct(file_date, "source_file", price).alias("row"))
    shown = listings.select(F.col("id").alias("listing_id"), snapshot_date("source_file").alias("day"), F.lit(True).alias("shown"),
                            F.struct(file_date, "source_file", price).alias("row"))
    latest = (nights.unionByName(shown).where("day IS NOT NULL AND row.file_date IS NOT NULL")
              .groupBy("listing_id", "day", "shown").agg(F.max("row").alias("row")))
    # On one day the night comes first, so a snapshot of that day is not before it.
    before = Window.partitionBy("listing_id").orderBy("day", "shown").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("shown"), F.struct("day", "row.price")), ignorenulls=True).over(before)
    matched = latest.withColumn("last", last).where("NOT shown").select(
        "listing_id", F.col("day").alias("night"), F.col("last.day").alias("snapshot_date"), F.col("row.price").alias("asked"),
        F.col("last.price").alias("listed"))
    return matched.withColumn("markup_pct", F.try_divide(100 * (F.col("asked") - F.col("listed")).cast("double"), F.col("listed").cast("double")))

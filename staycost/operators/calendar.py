"""Nights of the listings' calendars: how many are booked and what they bring in.

Calendar files look ahead, so files of consecutive months hold the same nights. The latest file
counts for each night, found as a maximum that tasks combine before the shuffle. Nights are then
summed up per listing, and only these sums meet the cities, as a listing can belong to several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.names import DATE_TEXT, snapshot_date
from staycost.functions.numbers import parse_price
from staycost.operators.listings import clean_listings, priced_city_rows

YEAR = 2019
NIGHTS_A_MONTH = 30


def listing_nights(calendar: DataFrame, year: int = YEAR) -> DataFrame:
    """``listing_id, night, source_file, booked, price`` for each night of ``year``, from the latest calendar that holds it.

    Of files with one date the one with the greatest name counts. Rows that don't say whether the night is taken, nights that are no
    date and files without a date are left out. ``price`` is NULL if unreadable.
    """
    night = F.when(F.col("date").rlike(DATE_TEXT), F.try_to_date("date", "yyyy-MM-dd"))
    rows = calendar.where(F.col("date").startswith(f"{year:04d}-") & F.col("available").isin("t", "f")).select(
        "listing_id", night.alias("night"),
        F.struct(snapshot_date("source_file").alias("file_date"), "source_file", (F.col("available") == "f").alias("booked"),
                 parse_price("price", strip_commas=True).alias("price")).alias("row"))
    latest = rows.where("night IS NOT NULL AND row.file_date IS NOT NULL").groupBy("listing_id", "night").agg(F.max("row").alias("row"))
    return latest.select("listing_id", "night", "row.source_file", "row.booked", "row.price")


def city_listings(listings: DataFrame, year: int = YEAR) -> DataFrame:
    """``listing_id, city, bedrooms``: the groups whose listing-weighted rate counts a row of the listing."""
    return priced_city_rows(clean_listings(listings, year)).select(
        F.col("id").alias("listing_id"), F.col("city_n").alias("city"), F.col("bedrooms_n").alias("bedrooms")).distinct()


def occupancy_adjusted_coverage(table: DataFrame, listings: DataFrame, calendar: DataFrame, year: int = YEAR) -> DataFrame:
    """The affordability ``table`` with the coverage that each city's booked nights give.

    A listing's monthly nights are 30 times the share of its calendar nights that are booked; ``booked_nights`` is their mean
    over the group's listings, summed as exact decimals. Groups without a calendar keep their row, with NULL.
    """
    nights = listing_nights(calendar, year).groupBy("listing_id").agg(
        (F.count_if("booked").cast("decimal(28,18)") * NIGHTS_A_MONTH / F.count("*").cast("decimal(9,0)")).cast("decimal(20,18)").alias("monthly"))
    groups = nights.join(city_listings(listings, year), "listing_id").groupBy("city", "bedrooms").agg(
        F.count("*").alias("listings"), (F.sum("monthly").cast("double") / F.count("*")).alias("booked_nights"))
    coverage = F.try_divide(100 * F.col("average") * F.col("booked_nights"), F.col("monthly_mortgage"))
    return table.join(groups, ["city", "bedrooms"], "left").select(
        "state", "bedrooms", "city", "average", "monthly_mortgage", F.coalesce("listings", F.lit(0)).alias("listings"), "booked_nights",
        coverage.alias("coverage_pct"))


def monthly_cash_flow(table: DataFrame, listings: DataFrame, calendar: DataFrame, year: int = YEAR) -> DataFrame:
    """For each affordability row and month with nights: what a typical listing of the group earns, and what is left of it.

    ``income`` is the booked nights' prices over all nights, times the days of the month. Booked nights without a readable
    price are left out of every figure. ``net`` is the income less the monthly cost of owning.
    """
    usable = listing_nights(calendar, year).where("NOT booked OR price IS NOT NULL")
    ledger = usable.groupBy("listing_id", F.month("night").alias("month")).agg(
        F.count("*").alias("nights"), F.count_if("booked").alias("booked"),
        F.sum(F.when(F.col("booked"), F.col("price")).otherwise(0)).alias("earned"))
    groups = ledger.join(city_listings(listings, year), "listing_id").groupBy("city", "bedrooms", "month").agg(
        F.sum("nights").alias("nights"), F.sum("booked").alias("booked"), F.sum("earned").cast("double").alias("earned"))
    days = F.dayofmonth(F.last_day(F.make_date(F.lit(year), F.col("month"), F.lit(1))))
    return (table.select("state", "bedrooms", "city", "monthly_mortgage").join(groups, ["city", "bedrooms"])
            .withColumn("income", F.col("earned") / F.col("nights") * days)
            .select("state", "bedrooms", "city", "month", "nights", "booked", "income", "monthly_mortgage",
                    (F.col("income") - F.col("monthly_mortgage")).alias("net")))

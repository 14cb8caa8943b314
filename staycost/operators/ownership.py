"""What a home in each market costs its owner, and what hosting may bring in over a whole loan.

Home values come from the market's own regions, weighted by the share of its homes that stand in
each, and taxes from the state of every home.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.finance import DOWN_PCT, RATE_PCT, YEARS
from staycost.functions.names import snapshot_market
from staycost.functions.numbers import parse_price, read_number
from staycost.functions.places import normalize_bedrooms
from staycost.operators.calendar import listing_nights
from staycost.operators.housing import home_value_row_means
from staycost.operators.listings import clean_listings, market_periods

YEAR = 2019
#: Simulated courses of prices; the standard error of a probability is 0.2 points at most.
COURSES = 1 << 16
#: Price changes whose logarithms agree to this many parts of one are drawn as one.
STEP_BINS = 10_000


def market_rates(listings: DataFrame, year: int = YEAR) -> DataFrame:
    """``market, bedrooms, average``: mean readable price of a year's rows; copies of a row count once."""
    rows = clean_listings(listings, year).select("source_file", "id", "bedrooms", "price").dropDuplicates(["source_file", "id"])
    prices = rows.select(snapshot_market("source_file").alias("market"), normalize_bedrooms("bedrooms").alias("bedrooms"),
                         parse_price("price", strip_commas=True).alias("value"))
    return prices.where("value IS NOT NULL").groupBy("market", "bedrooms").agg(
        (F.sum("value").cast("double") / F.count("*")).alias("average"))


def market_homes(homes: DataFrame, regions: DataFrame, taxes: DataFrame, year: int = YEAR) -> DataFrame:
    """``market, bedrooms, house_average, tax``: a market's typical home and its monthly property tax.

    Both are means over the homes of the market's regions, weighted by ``share``. Homes without a value for the
    year, a readable tax rate or a share above 0 and up to 1 are left out. Copies of a row count once.
    """
    rates = taxes.where(F.col("year") == year).dropDuplicates(["State"]).select(
        F.col("State").alias("state"), read_number(F.regexp_replace("rate", "%", "")).cast("double").alias("rate")).where("rate IS NOT NULL")
    values = home_value_row_means(homes, year).dropDuplicates(["source_file", "RegionID"]).where(
        "house_average IS NOT NULL AND bedrooms IS NOT NULL")
    valued = values.join(rates, "state").select("RegionID", "bedrooms", F.col("house_average").cast("double").alias("value"), "rate")
    shares = regions.where("share > 0 AND share <= 1").dropDuplicates(["market", "RegionID"]).select("market", "RegionID", "share")
    weighted = shares.join(valued, "RegionID").groupBy("market", "bedrooms").agg(
        F.sum("share").alias("weight"), F.sum(F.col("share") * F.col("value")).alias("value"),
        F.sum(F.col("share") * F.col("value") * F.col("rate") / 1200).alias("tax"))
    return weighted.select("market", "bedrooms", (F.col("value") / F.col("weight")).alias("house_average"),
                           (F.col("tax") / F.col("weight")).alias("tax"))


def local_ownership_cost(listings: DataFrame, homes: DataFrame, regions: DataFrame, taxes: DataFrame, year: int = YEAR) -> DataFrame:
    """Each market's nightly rate beside the monthly cost of a home of that size there.

    The loan is that of the affordability table. Markets and sizes without a rate or a home give no row.
    """
    factor = float((100 - DOWN_PCT) * (100 + RATE_PCT)) / (100 * 100 * 12 * YEARS)
    monthly = F.col("house_average") * factor + F.col("tax")
    return (market_rates(listings, year).join(market_homes(homes, regions, taxes, year), ["market", "bedrooms"])
            .withColumn("monthly_mortgage", monthly)
            .select("market", "bedrooms", "average", "house_average", "tax", "monthly_mortgage",
                    F.try_divide(100 * F.col("average"), F.col("monthly_mortgage")).alias("coverage_pct")))


def booked_shares(calendar: DataFrame, year: int = YEAR) -> DataFrame:
    """``market, booked``: the share of a market's calendar nights that are booked."""
    nights = listing_nights(calendar, year).select(snapshot_market("source_file").alias("market"), "booked")
    return nights.groupBy("market").agg((F.count_if("booked") / F.count("*")).alias("booked"))


def yearly_steps(listings: DataFrame) -> DataFrame:
    """``market, step, n``: by what factors listings' monthly mean prices changed in a year, and how often.

    Nearly equal factors of a market are put together, so that its rows stay few however many listings it has. A
    factor that stands alone is exact, others are off by 1 in 20,000 at most.
    """
    priced = market_periods(listings.select("source_file", "id", parse_price("price", strip_commas=True).alias("value"))).where(
        "value IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12")
    means = priced.groupBy("market", "id", "month", "year").agg((F.sum("value").cast("double") / F.count("*")).alias("price"))
    # One more row a year later carries each price to the month that it is compared with.
    both = means.select("market", "id", "month", F.inline(F.array(
        F.struct("year", F.col("price").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("now"), F.col("price").alias("before")))))
    pairs = both.groupBy("market", "id", "month", "year").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    steps = pairs.where("now IS NOT NULL AND before > 0").select("market", (F.col("now") / F.col("before")).alias("step"))
    bins = steps.groupBy("market", F.floor(F.ln("step") * STEP_BINS).alias("bin"), F.least("step", F.lit(0.0)).alias("lost")).agg(
        F.min("step").alias("low"), F.max("step").alias("high"), F.count("*").alias("n"))
    return bins.select("market", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((F.col("low") + F.col("high")) / 2).alias("step"), "n")


def simulated_totals(steps: np.ndarray, counts: np.ndarray, years: int, seed: int) -> np.ndarray:
    """Sorted sums of ``years`` yearly incomes, the first one 1 and each later one the one before times a random step.

    A sum is 1 + s * (1 + s' * (1 + ...)), built from the inside. Every year's draws follow the steps' own
    distribution evenly and only their order is random, which makes probabilities more exact than free draws.
    """
    random = np.random.default_rng(seed)
    limits = np.cumsum(counts) / counts.sum()
    totals = np.ones(COURSES)
    for _ in range(years - 1):
        even = (np.arange(COURSES) + random.random()) / COURSES
        drawn = steps[np.minimum(np.searchsorted(limits, even, side="right"), len(steps) - 1)]
        totals = 1 + random.permutation(drawn) * totals
    return np.sort(totals)


def thirty_year_outlook(costs: DataFrame, booked: DataFrame, steps: DataFrame, years: int = YEARS) -> DataFrame:
    """What hosting brings in over the years of the loan if yearly price changes go on as they were.

    ``costs`` are rows of :func:`local_ownership_cost`. The first year earns the rate on the booked share of its nights; ``low``,
    ``middle`` and ``high`` are the 10 %, 50 % and 90 % quantiles of the income of all years, and ``chance`` is the
    probability that it reaches the cost of the home. A market's simulation serves its homes of every size, and
    its seed follows from its name. Markets without booked nights or price changes give no row.
    """
    first = costs.join(booked, "market").select(
        "market", "bedrooms", (365 * F.col("average") * F.col("booked")).alias("first_year"), (12 * years * F.col("monthly_mortgage")).alias("cost"))

    def outlook(key: tuple, homes: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        if homes.empty or changes.empty:
            return pd.DataFrame(columns=["market", "bedrooms", "first_year", "cost", "low", "middle", "high", "chance"])
        changes = changes.sort_values("step")
        totals = simulated_totals(changes["step"].to_numpy(), changes["n"].to_numpy(), years, zlib.crc32(key[0].encode()))
        homes = homes.sort_values("bedrooms").reset_index(drop=True)
        for name, part in (("low", 0.1), ("middle", 0.5), ("high", 0.9)):
            homes[name] = homes["first_year"] * totals[int(part * COURSES)]
        homes["chance"] = [float(np.mean(income * totals >= cost)) for income, cost in zip(homes["first_year"], homes["cost"])]
        return homes

    return first.groupBy("market").cogroup(steps.groupBy("market")).applyInPandas(
        outlook, "market string, bedrooms int, first_year double, cost double, low double, middle double, high double, chance double")

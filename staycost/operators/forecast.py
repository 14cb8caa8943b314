"""Forecast of each market's mean nightly price for the months of a coming year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycost.functions.numbers import parse_price
from staycost.operators.listings import market_periods

YEAR = 2020
#: Rows with an ordinary price that every calendar month is given, so that few rows make no season.
PRIOR_ROWS = 50


def monthly_prices(listings: DataFrame) -> DataFrame:
    """``market, year, month, price, n``: mean and number of the readable prices of each market and month."""
    rows = market_periods(listings.select("source_file", parse_price("price", strip_commas=True).alias("value")))
    grouped = rows.where("year IS NOT NULL AND month BETWEEN 1 AND 12 AND value IS NOT NULL").groupBy("market", "year", "month").agg(
        F.sum("value").alias("total"), F.count("*").alias("n"))
    return grouped.select("market", "year", "month", (F.col("total").cast("double") / F.col("n")).alias("price"), "n")


def _seasonal(seasons: dict[int, float]) -> Column:
    return F.element_at(F.create_map(*[F.lit(one) for pair in seasons.items() for one in pair]), F.col("month"))


def _levels(past: DataFrame, seasons: dict[int, float]) -> DataFrame:
    """Each market's mean price with the season taken out."""
    return past.groupBy("market").agg((F.sum(F.col("price") / _seasonal(seasons) * F.col("n")) / F.sum("n")).alias("level"))


def seasonal_factors(past: DataFrame, rounds: int = 5) -> dict[int, float]:
    """By what factor prices of each calendar month differ from a market's level, over all markets.

    Levels and factors depend on each other, as markets lack months and grow over the year; they are
    estimated in turn. The driver sees twelve numbers a round.
    """
    seasons = dict.fromkeys(range(1, 13), 1.0)
    for _ in range(rounds):
        ratio = F.sum(F.col("price") / F.col("level") * F.col("n"))
        months = past.join(_levels(past, seasons), "market").where("level > 0").groupBy("month").agg(
            ((ratio + PRIOR_ROWS) / (F.sum("n") + PRIOR_ROWS)).alias("factor")).collect()
        seasons |= {row.month: max(row.factor, 0.01) for row in months}
    return seasons


def market_price_forecast(monthly: DataFrame, year: int = YEAR) -> DataFrame:
    """``market, month, forecast, actual`` for every month of ``year`` and market with a price before it.

    The forecast is the market's level times the factor of the calendar month, both from earlier years only. ``monthly``
    (see :func:`monthly_prices`) is read several times and should be stored.
    """
    past = monthly.where(F.col("year") < year)
    seasons = seasonal_factors(past)
    months = _levels(past, seasons).withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    actual = monthly.where(F.col("year") == year).select("market", "month", F.col("price").alias("actual"))
    return months.join(actual, ["market", "month"], "left").select(
        "market", "month", (F.col("level") * _seasonal(seasons)).alias("forecast"), "actual")

"""Which economic indicators each market's prices follow, and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.numbers import read_number

#: Longest delay in months, and the fewest months that make a correlation.
LONGEST_DELAY, FEWEST_MONTHS = 6, 12
#: Changes closer than this are equal but for the rounding of doubles.
SAME = 1e-9


def latest_values(indicators: DataFrame) -> DataFrame:
    """``series, at, value``: the readable number released last for each month, ``at`` counting months from year 0."""
    month = F.substring("observation_date", 1, 7)
    at = F.when(month.rlike("^[0-9]{4}-(0[1-9]|1[0-2])$"), F.substring(month, 1, 4).try_cast("int") * 12 + F.substring(month, 6, 2).try_cast("int"))
    rows = indicators.select("series", at.alias("at"), F.struct(
        "released", "observation_date", read_number("value", "decimal(38,12)").cast("double").alias("value")).alias("row"))
    latest = rows.where("at IS NOT NULL AND row.value IS NOT NULL").groupBy("series", "at").agg(F.max("row").alias("row"))
    return latest.select("series", "at", "row.value")


def yearly_changes(values: DataFrame, key: str) -> DataFrame:
    """``key, at, change``: percent change of ``value`` on the same month a year earlier, where that was above 0."""
    before = values.select(key, (F.col("at") + 12).alias("at"), F.col("value").alias("before")).where("before > 0")
    return values.join(before, [key, "at"]).select(key, "at", (100 * (F.col("value") / F.col("before") - 1)).alias("change"))


def economic_sensitivity(monthly: DataFrame, indicators: DataFrame) -> DataFrame:
    """For each market and series, the delay at which yearly price changes follow the indicator's most closely.

    ``monthly`` are rows of ``forecast.monthly_prices``. A delay counts with twelve months or more in which both changes are known and both
    vary; of equal correlations (to 6 places) the shortest delay wins. ``slope`` is the change in price, in points, for each
    point of change in the indicator.
    """
    prices = yearly_changes(monthly.select("market", (F.col("year") * 12 + F.col("month")).alias("at"), F.col("price").alias("value")), "market")
    delayed = yearly_changes(latest_values(indicators), "series").select(
        "series", F.col("change").alias("indicator"), "at", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_DELAY))).alias("delay"))
    pairs = prices.join(delayed.withColumn("at", F.col("at") + F.col("delay")), "at")
    vary = [F.max(name) - F.min(name) > SAME for name in ("change", "indicator")]
    common = F.covar_pop("change", "indicator")
    fits = pairs.groupBy("market", "series", "delay").agg(
        F.count("*").cast("int").alias("months"),
        F.round(F.try_divide(common, F.stddev_pop("change") * F.stddev_pop("indicator")), 6).alias("correlation"),
        F.try_divide(common, F.var_pop("indicator")).alias("slope"), (vary[0] & vary[1]).alias("vary")).where(
        (F.col("months") >= FEWEST_MONTHS) & F.col("vary"))
    best = fits.groupBy("market", "series").agg(F.max_by(
        F.struct("delay", "months", "correlation", "slope"), F.struct(F.abs("correlation"), -F.col("delay"))).alias("best"))
    return best.select("market", "series", "best.*")

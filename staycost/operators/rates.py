"""Weekly mortgage rates: yearly and monthly means and revised observations.

Rate values are text: ``'.'`` marks a missing week and a value may carry spaces. Values are read
as exact decimals so a mean does not depend on how partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.numbers import mean_half_up, read_number
from staycost.operators import sql_text

YEAR = 2019
SERIES_15 = "MORTGAGE15US"
SERIES_30 = "MORTGAGE30US"
RATE = "decimal(12,4)"


def _mean(total: str, count: str):
    # Twelve fractional digits, then DOUBLE: the means are published unrounded.
    return mean_half_up(F.col(total), F.col(count), 12)


def annual_rate(rates: DataFrame, year: int = YEAR, series: str = SERIES_15) -> DataFrame:
    """Mean of one year's readable weekly values as a single row ``avg_rate`` (NULL when none).

    Dates are matched as text by prefix, as they are delivered.
    """
    rows = rates.where(F.col("observation_date").startswith(str(year)))
    agg = rows.agg(F.sum(read_number(series, RATE)).alias("t"), F.count(read_number(series, RATE)).alias("n"))
    return agg.select(_mean("t", "n").alias("avg_rate"))


def annual_rates_by_year(rates: DataFrame, series: str = SERIES_15) -> DataFrame:
    """Mean of the readable values and their number for every year in the series."""
    v = read_number(series, RATE)
    grouped = rates.groupBy(F.substring("observation_date", 1, 4).try_cast("int").alias("year")).agg(
        F.sum(v).alias("t"), F.count(v).alias("observations"))
    return grouped.select("year", _mean("t", "observations").alias("avg_rate"), "observations")


def monthly_rates(rates: DataFrame) -> DataFrame:
    """Monthly means (``YYYY-MM``) of the 15- and 30-year series."""
    v15, v30 = read_number(SERIES_15, RATE), read_number(SERIES_30, RATE)
    grouped = rates.groupBy(F.substring("observation_date", 1, 7).alias("year_month")).agg(
        F.sum(v15).alias("t15"), F.count(v15).alias("n15"),
        F.sum(v30).alias("t30"), F.count(v30).alias("n30"))
    return grouped.select("year_month", _mean("t15", "n15").alias("rate15"), _mean("t30", "n30").alias("rate30"))


def rate_revisions(rates: DataFrame, series: str = SERIES_15) -> DataFrame:
    """Observation dates whose value appears with more than one distinct (trimmed) text."""
    v = F.regexp_replace(F.col(series), r"^\s+|\s+$", "")
    distinct = rates.select("observation_date", v.alias("v")).where(F.col("v").isNotNull()).distinct()
    grouped = distinct.groupBy("observation_date").agg(
        F.count("v").alias("n"), F.array_sort(F.collect_list("v")).alias("values"))
    return grouped.where(F.col("n") > 1).select("observation_date", "values")


# Reference SQL (DuckDB, over the input tables as views) stating what the jobs above return.
_V15 = sql_text.trim_ws("MORTGAGE15US")
_V30 = sql_text.trim_ws("MORTGAGE30US")

ANNUAL_RATE_SQL = (
    f"SELECT CAST(avg(TRY_CAST({_V15} AS DECIMAL(12,4))) AS DOUBLE) AS avg_rate FROM mortgage_rates "
    f"WHERE starts_with(observation_date, '{YEAR}')")

ANNUAL_RATES_BY_YEAR_SQL = (
    f"SELECT TRY_CAST(substr(observation_date, 1, 4) AS INTEGER) AS year, "
    f"CAST(avg(TRY_CAST({_V15} AS DECIMAL(12,4))) AS DOUBLE) AS avg_rate, "
    f"count(TRY_CAST({_V15} AS DECIMAL(12,4))) AS observations FROM mortgage_rates GROUP BY 1")

MONTHLY_RATES_SQL = (
    f"SELECT substr(observation_date, 1, 7) AS year_month, "
    f"CAST(avg(TRY_CAST({_V15} AS DECIMAL(12,4))) AS DOUBLE) AS rate15, "
    f"CAST(avg(TRY_CAST({_V30} AS DECIMAL(12,4))) AS DOUBLE) AS rate30 FROM mortgage_rates GROUP BY 1")

RATE_REVISIONS_SQL = (
    f"SELECT observation_date, list_sort(list(DISTINCT {_V15})) AS values FROM mortgage_rates "
    f"WHERE {_V15} IS NOT NULL GROUP BY observation_date HAVING count(DISTINCT {_V15}) > 1")

"""Home values: wide monthly series per region, one file per bedroom count.

A home-value file has one row per region and one text column per month (``m_YYYY_MM``). The
columns to read are chosen at plan time from the schema, so a year's mean is a single projection
across columns with no shuffle; only the per-state mean groups rows.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.names import home_value_bedrooms
from staycost.operators import sql_text
from staycost.functions.numbers import NUMBER, mean_half_up, read_number

YEAR = 2019
MONTH_COLUMN = re.compile(r"^m_[0-9]{4}_[0-9]{2}$")


def year_columns(df: DataFrame, year: int) -> list[str]:
    """Columns whose name contains the year text, in schema order."""
    cols = [c for c in df.columns if str(year) in c]
    if not cols:
        raise ValueError(f"no column of the home-value table names the year {year}")
    return cols


def month_columns(df: DataFrame) -> list[str]:
    """Columns named ``m_YYYY_MM``, in name order (which is time order)."""
    return sorted(c for c in df.columns if MONTH_COLUMN.match(c))


def _row_mean(wide: DataFrame, year: int, skip_nulls: bool):
    months = year_columns(wide, year)
    values = [read_number(F.col(f"`{c}`"), NUMBER) for c in months]
    if skip_nulls:
        total = reduce(lambda a, b: a + b, [F.coalesce(v, F.lit(0).cast(NUMBER)) for v in values])
        count = reduce(lambda a, b: a + b, [v.isNotNull().cast("int") for v in values])
        return mean_half_up(total, count, 1)
    return mean_half_up(reduce(lambda a, b: a + b, values), F.lit(len(months)), 1)


def home_value_row_means_by_year(wide: DataFrame, years, skip_nulls: bool = False) -> DataFrame:
    """``home_value_row_means`` for several years from one pass over the wide rows, with a
    ``year`` column: each row's yearly means are computed side by side and then exploded."""
    means = F.array(*[F.struct(F.lit(y).alias("year"), _row_mean(wide, y, skip_nulls).alias("house_average"))
                      for y in years])
    rows = wide.where(F.col("Metro").isNotNull()).select(
        "source_file", "RegionID", F.col("State").alias("state"), F.col("Metro").alias("city"),
        home_value_bedrooms("source_file").alias("bedrooms"), F.explode(means).alias("m"))
    return rows.select("m.year", "source_file", "RegionID", "state", "city", "bedrooms", "m.house_average")


def home_value_row_means(wide: DataFrame, year: int = YEAR, skip_nulls: bool = False) -> DataFrame:
    """Yearly mean value of every region row with a metro area, tagged with the file's bedrooms.

    By default the mean is the sum of the year's month values divided by the number of month
    columns, so one missing or unreadable month makes it NULL. With ``skip_nulls`` it is the mean
    of the readable months, NULL only when none is readable. Rounded half up to 1 place.
    """
    mean = _row_mean(wide, year, skip_nulls)
    return wide.where(F.col("Metro").isNotNull()).select(
        "source_file", "RegionID", F.col("State").alias("state"), F.col("Metro").alias("city"),
        home_value_bedrooms("source_file").alias("bedrooms"), mean.alias("house_average"),
    )


def state_home_values(row_means: DataFrame) -> DataFrame:
    """Mean of the non-NULL row means per file and state (and year, when the row means carry
    one), rounded half up to 1 place; a group whose row means are all NULL stays with a NULL
    value."""
    year = ["year"] if "year" in row_means.columns else []
    grouped = row_means.groupBy(*year, "source_file", "state", "bedrooms").agg(
        F.sum("house_average").alias("total"), F.count("house_average").alias("n"))
    return grouped.select(*year, "source_file", "state", "bedrooms",
                          mean_half_up(F.col("total"), F.col("n"), 1).alias("house_average"))


def home_values_long(wide: DataFrame) -> DataFrame:
    """One row per region row, file and readable month: the wide table unpivoted.

    Copies of a region row in one file are dropped before unpivoting, which keeps the shuffle at
    one row per region instead of one per region and month.
    """
    months = month_columns(wide)
    base = wide.select("source_file", "RegionID", "State", *[F.col(f"`{m}`") for m in months])
    base = base.dropDuplicates(["source_file", "RegionID"])
    long = base.unpivot(["source_file", "RegionID", "State"], months, "month", "text")
    return long.select(
        "source_file", "RegionID", "State", home_value_bedrooms("source_file").alias("bedrooms"),
        "month", read_number("text", NUMBER).cast("double").alias("value"),
    ).where(F.col("value").isNotNull())


def home_value_gaps(wide: DataFrame) -> DataFrame:
    """Region rows with at least one missing or unreadable month: how many months are missing and
    the first month with a readable value (NULL if none). Copies give one row."""
    months = month_columns(wide)
    readable = {m: read_number(F.col(f"`{m}`"), NUMBER).isNotNull() for m in months}
    missing = reduce(lambda a, b: a + b, [(~r).cast("int") for r in readable.values()])
    first = F.coalesce(*[F.when(readable[m], F.lit(m)) for m in months])
    rows = wide.select("source_file", "RegionID", missing.alias("missing"), first.alias("first_month"))
    return rows.where(F.col("missing") > 0).dropDuplicates(["source_file", "RegionID"])


# Reference SQL (DuckDB, over the input tables as views) stating what the jobs above return.
HOME_VALUE_ROW_MEANS_SQL = (
    "SELECT source_file, RegionID, state, city, bedrooms, CAST(tenths AS DOUBLE) / 10 AS house_average "
    f"FROM ({sql_text.row_mean_tenths(YEAR)}) AS r")

STATE_HOME_VALUES_SQL = (
    "SELECT source_file, state, bedrooms, CAST(tenths AS DOUBLE) / 10 AS house_average "
    f"FROM ({sql_text.state_value_tenths(YEAR)}) AS s")

STATE_HOME_VALUES_SKIP_NULLS_SQL = (
    "SELECT source_file, state, bedrooms, CAST(tenths AS DOUBLE) / 10 AS house_average "
    f"FROM ({sql_text.state_value_tenths(YEAR, skip_nulls=True)}) AS s")

_MONTHS = [f"m_{y}_{m:02d}" for y in (2018, 2019, 2020) for m in range(1, 13)]

HOME_VALUES_LONG_SQL = (
    "SELECT source_file, RegionID, State, "
    "TRY_CAST(split_part(split_part(source_file, '_', 3), '.', 1) AS INTEGER) AS bedrooms, month, "
    f"CAST(TRY_CAST({sql_text.trim_ws('text')} AS DECIMAL(24,6)) AS DOUBLE) AS value FROM ("
    f"SELECT DISTINCT ON (source_file, RegionID) source_file, RegionID, State, {', '.join(_MONTHS)} "
    f"FROM home_value_rows) AS d UNPIVOT (text FOR month IN ({', '.join(_MONTHS)})) AS u "
    f"WHERE TRY_CAST({sql_text.trim_ws('text')} AS DECIMAL(24,6)) IS NOT NULL")

HOME_VALUE_GAPS_SQL = (
    "SELECT DISTINCT source_file, RegionID, missing, first_month FROM ("
    "SELECT source_file, RegionID, "
    + " + ".join(f"CAST(TRY_CAST({sql_text.trim_ws(m)} AS DECIMAL(24,6)) IS NULL AS INTEGER)" for m in _MONTHS)
    + " AS missing, coalesce("
    + ", ".join(f"CASE WHEN TRY_CAST({sql_text.trim_ws(m)} AS DECIMAL(24,6)) IS NOT NULL THEN '{m}' END" for m in _MONTHS)
    + ") AS first_month FROM home_value_rows) AS g WHERE missing > 0")

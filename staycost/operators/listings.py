"""Listing snapshots: cleaning, prices, and nightly rates per snapshot file and per city.

A listing snapshot file holds one row per listing of one market on one date; the file name
carries the market and date. Rates are built in two levels, as the published tables are:
first a mean per file, raw city text and raw bedroom text (``snapshot_rates``), then a mean of
those means per cleaned city and whole bedroom count (``city_rates``). Each level is one grouped
aggregate whose partial aggregation runs before the shuffle, so a market holding a large share of
the rows sends only one partial row per key and task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycost.operators import sql_text
from staycost.functions.names import snapshot_market, snapshot_month, snapshot_year
from staycost.functions.numbers import mean_half_up, parse_price
from staycost.functions.places import (
    city_kept, city_kept_spaced, is_digits, normalize_bedrooms, normalize_city, normalize_city_spaced,
)

YEAR = 2019
ANALYSIS_COLUMNS = ["id", "neighbourhood", "city", "state", "smart_location", "bedrooms", "price"]


def stamp_period(df: DataFrame) -> DataFrame:
    """Add integer ``year`` and ``month`` parsed from ``source_file`` (NULL when not integers).

    A table that already carries them (stored cleaned listings, partitioned by year and month)
    keeps its own, so a filter on the year prunes whole partitions of the stored table.
    """
    if "year" in df.columns and "month" in df.columns:
        return df
    return df.withColumns({"year": snapshot_year("source_file"), "month": snapshot_month("source_file")})


def clean_listings(listings: DataFrame, year: int | None = YEAR, drop_blank_price: bool = False) -> DataFrame:
    """Rows of one year's snapshot files with the seven analysis columns, stamped with the
    snapshot year and month. Text is kept exactly as delivered; repeated rows stay.

    ``year=None`` keeps every file whose name gives an integer year and month.
    ``drop_blank_price`` also drops rows whose price is empty or white space (NULL stays).
    """
    stamped = [c for c in ("year", "month") if c in listings.columns]
    if year is not None and not stamped:
        listings = listings.where(F.col("source_file").contains(str(year)))  # reaches the scan; the exact test follows
    out = stamp_period(listings.select("source_file", *ANALYSIS_COLUMNS, *stamped))
    cond = F.col("year").isNotNull() & F.col("month").isNotNull()
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    out = out.where(cond)
    if drop_blank_price:
        out = out.where(F.col("price").isNull() | F.col("price").rlike(r"\S"))
    return out.select("source_file", *ANALYSIS_COLUMNS, "year", "month")


def parsed_prices(listings: DataFrame, strip_commas: bool = False) -> DataFrame:
    """``(source_file, id, price, price_value)`` for every row: the money amount the price text
    holds, or NULL where it cannot be read."""
    return listings.select("source_file", "id", "price",
                           parse_price("price", strip_commas).alias("price_value"))


def snapshot_rates(listings: DataFrame, strip_commas: bool = False, keep_year: bool = False) -> DataFrame:
    """Mean nightly price per ``(source_file, city, bedrooms)`` on the raw text.

    ``listings`` are cleaned rows (with ``year`` and ``month``). Case and spaces matter in the
    keys, ``'2'`` and ``'2.0'`` are different groups, NULL is a group value. ``average`` is the
    mean of the parsed prices rounded half up to 1 place, as ``decimal``; groups with no price
    drop. ``state`` is the state of the row with the smallest listing id. ``month`` (and ``year``)
    depend on the file only, so they ride along as grouping keys instead of needing a ``first``.
    """
    period = ["year", "month"] if keep_year else ["month"]
    priced = listings.select("source_file", "city", "bedrooms", "id", "state", *period,
                             parse_price("price", strip_commas).alias("price_value"))
    grouped = priced.groupBy("source_file", "city", "bedrooms", *period).agg(
        F.sum("price_value").alias("total"),
        F.count("price_value").alias("n"),
        F.min_by("state", "id").alias("state"),
    )
    return grouped.where(F.col("n") > 0).select(
        "source_file", "city", "bedrooms",
        mean_half_up(F.col("total"), F.col("n"), 1).alias("average"),
        "state", *period,
    )


def city_view(raw_city: Column, allow_spaces: bool) -> tuple[Column, Column]:
    """(normalized city, kept flag) for a raw city column."""
    if allow_spaces:
        return normalize_city_spaced(raw_city), city_kept_spaced(raw_city)
    return normalize_city(raw_city), city_kept(raw_city)


def normalized_city_map(listings: DataFrame) -> DataFrame:
    """One row per distinct raw city spelling (NULL once): its normalized form and whether the
    rate jobs keep it."""
    raw = listings.select(F.col("city").alias("raw_city")).distinct()
    city, kept = city_view(F.col("raw_city"), allow_spaces=False)
    return raw.select("raw_city", city.alias("city"), kept.alias("kept"))


def city_rates(snapshots: DataFrame, allow_spaces: bool = False, drop_numeric: bool = False,
               by_state: bool = False, by_month: bool = False, by_year: bool = False) -> DataFrame:
    """Mean of the snapshot averages per cleaned city and whole bedroom count.

    Every snapshot row weighs the same. ``average`` is rounded half up to 0 places. ``state`` is
    the state of the group's snapshot row with the smallest ``(source_file, raw city, raw
    bedrooms)``, NULLs first, so same-named cities of different states merge unless ``by_state``.

    Options: ``allow_spaces`` keeps multi-word names, ``drop_numeric`` drops names made only of
    digits, ``by_state`` keeps states apart, ``by_month`` adds the snapshot month to the key.
    """
    city, kept = city_view(F.col("city"), allow_spaces)
    rows = snapshots.where(kept).select(
        city.alias("city_n"), normalize_bedrooms("bedrooms").alias("bedrooms_n"),
        "average", "state", "month", *(["year"] if by_year else []),
        F.struct("source_file", "city", "bedrooms").alias("order_key"),
    )
    if drop_numeric:
        rows = rows.where(~is_digits("city_n"))
    keys = (["year"] if by_year else []) + ["city_n", "bedrooms_n"] + (["state"] if by_state else []) \
        + (["month"] if by_month else [])
    aggs = [F.sum("average").alias("total"), F.count("average").alias("n")]
    if not by_state:
        aggs.append(F.min_by("state", "order_key").alias("state"))
    grouped = rows.groupBy(*keys).agg(*aggs)
    cols = (["year"] if by_year else []) + [F.col("city_n").alias("city"), F.col("bedrooms_n").alias("bedrooms")]
    if by_month:
        cols.append("month")
    cols += [mean_half_up(F.col("total"), F.col("n"), 0).alias("average"), "state"]
    return grouped.select(*cols)


def city_rate_changes(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of each city and bedroom rate: ``monthly`` is ``city_rates(...,
    by_month=True)``; adds the previous month's average (the nearest earlier month with a rate)
    and the change from it. A key has at most twelve months, so each window is small."""
    w = Window.partitionBy("city", "bedrooms").orderBy("month")
    previous = F.lag("average").over(w)
    return monthly.select("city", "bedrooms", "month", "average", previous.alias("previous_average"),
                          (F.col("average") - previous).alias("change"))


def priced_city_rows(listings: DataFrame, allow_spaces: bool = False) -> DataFrame:
    """Cleaned rows with a price value, with city and bedrooms cleaned per row as the city rate
    job does; rows whose city the rate jobs drop are left out."""
    city, kept = city_view(F.col("city"), allow_spaces)
    return listings.where(kept).select(
        "source_file", "id", "state",
        city.alias("city_n"), normalize_bedrooms("bedrooms").alias("bedrooms_n"),
        parse_price("price").alias("price_value"),
    ).where(F.col("price_value").isNotNull())


def city_rates_listing_weighted(listings: DataFrame) -> DataFrame:
    """Mean price per cleaned city and bedroom count where every listing row weighs the same;
    ``state`` of the row with the smallest ``(source_file, id)``."""
    rows = priced_city_rows(listings)
    grouped = rows.groupBy("city_n", "bedrooms_n").agg(
        F.sum("price_value").alias("total"), F.count("price_value").alias("n"),
        F.min_by("state", F.struct("source_file", "id")).alias("state"),
    )
    return grouped.select(F.col("city_n").alias("city"), F.col("bedrooms_n").alias("bedrooms"),
                          mean_half_up(F.col("total"), F.col("n"), 0).alias("average"), "state")


def city_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile price per cleaned city and bedroom count.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most n / accuracy),
    merged across tasks, so a city holding a large share of rows needs no single task to sort it.
    """
    rows = priced_city_rows(listings).withColumn("p", F.col("price_value").cast("double"))
    grouped = rows.groupBy("city_n", "bedrooms_n").agg(
        F.count("p").alias("n"),
        F.percentile_approx("p", [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select(F.col("city_n").alias("city"), F.col("bedrooms_n").alias("bedrooms"), "n",
                          F.col("q")[0].alias("median_price"), F.col("q")[1].alias("p90_price"))


def market_periods(listings: DataFrame) -> DataFrame:
    """Listings with ``market``, ``year`` and ``month`` parsed from the file name."""
    return listings.withColumns({
        "market": snapshot_market("source_file"),
        "year": snapshot_year("source_file"),
        "month": snapshot_month("source_file"),
    })


# Reference SQL (DuckDB, over the input tables as views) stating what the jobs above return.
CLEAN_LISTINGS_SQL = sql_text.clean_listings(YEAR)

PARSED_PRICES_SQL = f"SELECT source_file, id, price, {sql_text.price_value()} AS price_value FROM listing_snapshots"

SNAPSHOT_RATES_SQL = (
    "SELECT source_file, city, bedrooms, CAST(tenths AS DOUBLE) / 10 AS average, state, month "
    f"FROM ({sql_text.snapshot_tenths(YEAR)}) AS s")

SNAPSHOT_RATES_STRIP_COMMAS_SQL = (
    "SELECT source_file, city, bedrooms, CAST(tenths AS DOUBLE) / 10 AS average, state, month "
    f"FROM ({sql_text.snapshot_tenths(YEAR, strip_commas=True)}) AS s")

CITY_RATES_SQL = sql_text.city_rates(YEAR)
CITY_RATES_ALLOW_SPACES_SQL = sql_text.city_rates(YEAR, allow_spaces=True)
CITY_RATES_DROP_NUMERIC_SQL = sql_text.city_rates(YEAR, drop_numeric=True)
CITY_RATES_BY_STATE_SQL = sql_text.city_rates(YEAR, by_state=True)
MONTHLY_CITY_RATES_SQL = sql_text.city_rates(YEAR, by_month=True)

SNAPSHOT_RATES_ALL_YEARS_SQL = (
    "SELECT source_file, city, bedrooms, CAST(tenths AS DOUBLE) / 10 AS average, state, year, month FROM ("
    f"SELECT source_file, city, bedrooms, {sql_text.snap_year()} AS year, {sql_text.snap_month()} AS month, "
    f"{sql_text.half_up_div(f'sum(CAST({sql_text.price_value()} * 100 AS HUGEINT))', f'10 * count({sql_text.price_value()})')} AS tenths, "
    "first(state ORDER BY id) AS state FROM listing_snapshots "
    f"WHERE {sql_text.snap_year()} IS NOT NULL AND {sql_text.snap_month()} IS NOT NULL "
    f"GROUP BY ALL HAVING count({sql_text.price_value()}) > 0) AS s")

CITY_RATES_LISTING_WEIGHTED_SQL = (
    "SELECT city_n AS city, bedrooms_n AS bedrooms, "
    f"CAST({sql_text.half_up_div('sum(cents)', '100 * count(*)')} AS DOUBLE) AS average, "
    "first(state ORDER BY source_file, id) AS state FROM ("
    f"SELECT {sql_text.initcap('ltrim(city, chr(32))')} AS city_n, {sql_text.bedrooms_int()} AS bedrooms_n, "
    f"CAST({sql_text.price_value()} * 100 AS HUGEINT) AS cents, state, source_file, id "
    f"FROM ({sql_text.clean_listings(YEAR)}) AS c WHERE {sql_text.kept_city()} AND {sql_text.price_value()} IS NOT NULL"
    ") AS r GROUP BY city_n, bedrooms_n")

CLEAN_LISTINGS_DROP_BLANK_PRICE_SQL = (
    f"SELECT * FROM ({sql_text.clean_listings(YEAR)}) AS c "
    r"WHERE price IS NULL OR regexp_matches(price, '\S')")

NORMALIZED_CITY_MAP_SQL = (
    f"SELECT raw_city, {sql_text.initcap('ltrim(raw_city, chr(32))')} AS city, "
    f"coalesce({sql_text.kept_city('raw_city')}, false) AS kept "
    "FROM (SELECT DISTINCT city AS raw_city FROM listing_snapshots) AS d")

CITY_RATE_CHANGES_SQL = (
    "SELECT city, bedrooms, month, average, lag(average) OVER w AS previous_average, "
    "average - lag(average) OVER w AS change "
    f"FROM ({sql_text.city_rates(YEAR, by_month=True)}) AS m "
    "WINDOW w AS (PARTITION BY city, bedrooms ORDER BY month)")

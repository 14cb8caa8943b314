"""Market composition: which kinds of rooms and which hosts make up each market's snapshot.

Rates of whole homes and of private rooms are not comparable, and a market dominated by a few
hosts prices differently; these reports show both per market and snapshot month. Both aggregate
first (partial aggregation per task); each period's total is a second aggregate of one row per
period, joined back, so no period's rows ever have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.names import snapshot_market, snapshot_month, snapshot_year
from staycost.functions.numbers import parse_price
from staycost.functions.places import normalize_bedrooms
from staycost.operators import sql_text

PERIOD = ["market", "year", "month"]


def _periods(listings: DataFrame, *columns: str) -> DataFrame:
    return listings.select(
        snapshot_market("source_file").alias("market"), snapshot_year("source_file").alias("year"),
        snapshot_month("source_file").alias("month"), *columns,
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())


def room_type_mix(listings: DataFrame) -> DataFrame:
    """Rows per room type for each market and snapshot month, and their share of the month's
    rows (repeated rows counted)."""
    counts = _periods(listings, "room_type").groupBy(*PERIOD, "room_type").agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts, "rows").select(*PERIOD, "room_type", "rows", "share")


def host_listing_counts(listings: DataFrame) -> DataFrame:
    """Distinct listings per host for each market and snapshot month, and the host's share of the
    month's distinct listings. Copies are collapsed per ``(host, id)`` before any count."""
    pairs = _periods(listings, "host_id", "id").distinct()
    per_host = pairs.groupBy(*PERIOD, "host_id").agg(F.count(F.lit(1)).alias("listings"))
    return _with_share(per_host, "listings").select(*PERIOD, "host_id", "listings", "share")


def _with_share(counts: DataFrame, measure: str) -> DataFrame:
    totals = counts.groupBy(*PERIOD).agg(F.sum(measure).alias("_total"))
    joined = counts.join(totals, PERIOD)
    return joined.withColumn("share", F.col(measure) / F.col("_total")).drop("_total")


# Reference SQL (DuckDB, over the input tables as views) stating what the jobs above return.
_PERIOD_SQL = (f"{sql_text.snap_market()} AS market, {sql_text.snap_year()} AS year, "
               f"{sql_text.snap_month()} AS month")
_VALID_SQL = f"{sql_text.snap_year()} IS NOT NULL AND {sql_text.snap_month()} IS NOT NULL"

ROOM_TYPE_MIX_SQL = (
    "SELECT market, year, month, room_type, rows, "
    "CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY market, year, month) AS share FROM ("
    f"SELECT {_PERIOD_SQL}, room_type, count(*) AS rows FROM listing_snapshots WHERE {_VALID_SQL} "
    "GROUP BY ALL) AS c")

HOST_LISTING_COUNTS_SQL = (
    "SELECT market, year, month, host_id, listings, "
    "CAST(listings AS DOUBLE) / sum(listings) OVER (PARTITION BY market, year, month) AS share FROM ("
    f"SELECT {_PERIOD_SQL}, host_id, count(DISTINCT id) AS listings FROM listing_snapshots "
    f"WHERE {_VALID_SQL} GROUP BY ALL) AS c")


def market_price_cells(listings: DataFrame) -> DataFrame:
    """Price total and row count per market, snapshot month (``YYYY-MM``), whole bedroom count
    and room type, over the rows with a price value."""
    rows = _periods(listings, normalize_bedrooms("bedrooms").alias("bedrooms"),
                    F.coalesce(F.col("room_type"), F.lit("")).alias("room_type"),
                    parse_price("price", strip_commas=True).alias("p"))
    rows = rows.where(F.col("p").isNotNull()).withColumn(
        "year_month", F.format_string("%04d-%02d", "year", "month"))
    return rows.groupBy("market", "year_month", "bedrooms", "room_type").agg(
        F.sum("p").alias("total"), F.count(F.lit(1)).alias("n"))


def price_index_from_cells(cells: DataFrame) -> DataFrame:
    """The mix-adjusted index from ``market_price_cells`` rows (see ``market_price_index``).
    ``cells`` is read three times, so pass a stored table."""
    bases = cells.groupBy("market").agg(F.min("year_month").alias("year_month"))
    base_cells = cells.join(bases, ["market", "year_month"]).select(
        "market", "bedrooms", "room_type", F.col("n").alias("w"),
        (F.col("total") / F.col("n").cast("decimal(20,0)")).alias("base_p"))
    keys = ["market", "bedrooms", "room_type"]
    # Bedroom counts may be NULL; a NULL cell matches its own base cell.
    matched = cells.alias("c").join(
        base_cells.alias("b"), [F.col(f"c.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    priced = matched.select(
        F.col("c.market").alias("market"), F.col("c.year_month").alias("year_month"),
        (F.col("b.w") * F.col("c.total") / F.col("c.n").cast("decimal(20,0)")).alias("now"),
        (F.col("b.w") * F.col("b.base_p")).alias("then"))
    grouped = priced.groupBy("market", "year_month").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("now").alias("now"), F.sum("then").alias("then"))
    index = F.round(F.try_divide(F.col("now") * 100, F.col("then")), 4)
    return grouped.select("market", "year_month", "cells", index.cast("double").alias("price_index"))


def market_price_index(listings: DataFrame) -> DataFrame:
    """Monthly nightly price index per market with the listing mix held fixed (base month = 100).

    Listings are grouped into cells of whole bedroom count and room type. A market's base month
    is its first snapshot month. For month m the index is ``100 × Σ w·p(m) ÷ Σ w·p(base)`` over
    the cells priced in both months, ``p`` being a cell's mean price and ``w`` its row count in
    the base month; the index is rounded to 4 places. Cell means, base weights and the sums are
    grouped aggregates joined on market and cell, so no market's rows ever meet in one task.
    """
    return price_index_from_cells(market_price_cells(listings))


_CELL_ROWS_SQL = (
    f"SELECT {sql_text.snap_market()} AS market, "
    f"printf('%04d-%02d', {sql_text.snap_year()}, {sql_text.snap_month()}) AS year_month, "
    f"{sql_text.bedrooms_int()} AS bedrooms, coalesce(room_type, '') AS room_type, "
    f"CAST({sql_text.price_value()} * 100 AS HUGEINT) AS cents FROM listing_snapshots "
    f"WHERE {_VALID_SQL} AND {sql_text.price_value()} IS NOT NULL")
_CELLS_SQL = (f"SELECT market, year_month, bedrooms, room_type, sum(cents) AS total, count(*) AS n "
              f"FROM ({_CELL_ROWS_SQL}) AS r GROUP BY ALL")

MARKET_PRICE_INDEX_SQL = (
    f"WITH cells AS ({_CELLS_SQL}), "
    "bases AS (SELECT market, min(year_month) AS year_month FROM cells GROUP BY market), "
    "base_cells AS (SELECT c.market, c.bedrooms, c.room_type, c.n AS w, c.total, c.n "
    "FROM cells c JOIN bases b ON c.market = b.market AND c.year_month = b.year_month) "
    "SELECT c.market, c.year_month, count(*) AS cells, "
    "round(100 * sum(CAST(b.w AS DOUBLE) * c.total / c.n) / sum(CAST(b.w AS DOUBLE) * b.total / b.n), 4) "
    "AS price_index FROM cells c JOIN base_cells b ON c.market = b.market "
    "AND c.bedrooms IS NOT DISTINCT FROM b.bedrooms AND c.room_type = b.room_type GROUP BY c.market, c.year_month")

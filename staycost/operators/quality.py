"""Snapshot file catalog and data-quality checks on the listing rows.

Rows that share ``source_file`` and ``id`` are complete copies of each other, so counting
distinct ``(source_file, id)`` pairs counts distinct whole rows without hashing the long text
columns. Per-file checks aggregate first per ``(source_file, id)`` and then per file: the first
level spreads a large file over many tasks, the second sees one partial row per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.names import snapshot_date, snapshot_market, snapshot_month, snapshot_year
from staycost.functions.numbers import is_blank, parse_price
from staycost.functions.places import bedrooms_unreadable
from staycost.operators import sql_text

LATE_DAYS = 7


def snapshot_catalog(listings: DataFrame) -> DataFrame:
    """Every snapshot file with the market, year, month and date its name encodes, its row count
    and when it first landed."""
    files = listings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed_at"))
    return files.select(
        "source_file", snapshot_market("source_file").alias("market"),
        snapshot_year("source_file").alias("year"), snapshot_month("source_file").alias("month"),
        snapshot_date("source_file").alias("snapshot_date"), "rows", "first_landed_at")


def listing_quality_report(listings: DataFrame) -> DataFrame:
    """Per file: rows, distinct ids, repeated rows, and rows with a blank city, a blank price, an
    unreadable non-blank price, or unreadable bedrooms."""
    flags = listings.select(
        "source_file", "id",
        is_blank("city").cast("long").alias("null_city"),
        is_blank("price").cast("long").alias("blank_price"),
        (~is_blank("price") & parse_price("price").isNull()).cast("long").alias("bad_price"),
        bedrooms_unreadable("bedrooms").cast("long").alias("null_bedrooms"),
    )
    measures = ["null_city", "blank_price", "bad_price", "null_bedrooms"]
    per_listing = flags.groupBy("source_file", "id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.sum(m).alias(m) for m in measures])
    per_file = per_listing.groupBy("source_file").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
        *[F.sum(m).alias(m) for m in measures])
    return per_file.select("source_file", "rows", "distinct_ids",
                           (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"), *measures)


def quarantine_reason(listings: DataFrame) -> DataFrame:
    """Every row with the first reason the rate jobs cannot use it, NULL for usable rows:
    ``file_name``, ``price``, ``city`` or ``bedrooms``, checked in that order."""
    reason = (F.when(snapshot_year("source_file").isNull() | snapshot_month("source_file").isNull(), "file_name")
              .when(parse_price("price").isNull(), "price")
              .when(is_blank("city"), "city")
              .when(bedrooms_unreadable("bedrooms"), "bedrooms"))
    return listings.withColumn("reason", reason)


def duplicate_listing_rows(listings: DataFrame) -> DataFrame:
    """``(source_file, id)`` pairs that occur in more than one row, with their number of copies."""
    counts = listings.groupBy("source_file", "id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def late_snapshot_files(listings: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Files that first landed more than ``days`` whole days after their snapshot date (UTC)."""
    files = listings.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    files = files.withColumn("snapshot_date", snapshot_date("source_file")).where(F.col("snapshot_date").isNotNull())
    seconds = F.unix_seconds("landed_at") - F.unix_date("snapshot_date").cast("long") * 86400
    late = files.withColumn("days_late", F.floor(seconds / 86400).cast("int"))
    return late.where(F.col("days_late") > days).select("source_file", "snapshot_date", "landed_at", "days_late")


def market_month_counts(listings: DataFrame) -> DataFrame:
    """Per market and snapshot month: files, rows, distinct listings and rows with a price."""
    rows = listings.select(
        "source_file", "id", snapshot_market("source_file").alias("market"),
        snapshot_year("source_file").alias("year"), snapshot_month("source_file").alias("month"),
        parse_price("price").isNotNull().cast("long").alias("priced"),
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    period = ["market", "year", "month"]
    # Listings and files are told apart each on its own: two distinct counts in one step would copy every row.
    per_listing = rows.groupBy(*period, "id").agg(F.count(F.lit(1)).alias("rows"), F.sum("priced").alias("priced"))
    per_listing = per_listing.select(*period, F.lit(0).alias("files"), "rows", F.col("id").isNotNull().cast("int").alias("listings"), "priced")
    per_file = rows.select(*period, "source_file").distinct().select(
        *period, F.lit(1).alias("files"), F.lit(0).alias("rows"), F.lit(0).alias("listings"), F.lit(0).alias("priced"))
    return per_listing.unionByName(per_file).groupBy(*period).agg(
        *[F.sum(name).alias(name) for name in ("files", "rows", "listings", "priced")])


def distinct_listings_approx(listings: DataFrame, lg_size: int = 16) -> DataFrame:
    """Distinct listing ids per market and year, from one sketch of at most ``2 ** lg_size`` bytes each.

    Tasks send sketches instead of ids. By default, counts up to some thousands are exact, and larger ones
    have a standard error of 0.4 %.
    """
    rows = listings.select(snapshot_market("source_file").alias("market"),
                           snapshot_year("source_file").alias("year"), "id").where(F.col("year").isNotNull())
    sketches = rows.groupBy("market", "year").agg(F.hll_sketch_agg("id", lg_size).alias("ids"))
    return sketches.select("market", "year", F.hll_sketch_estimate("ids").alias("listings"))


def listing_lifecycle(listings: DataFrame) -> DataFrame:
    """Per listing: market of its earliest snapshot, first and last snapshot dates, number of
    distinct snapshot files and of markets.

    One shuffle: each task first combines its rows of a listing, whose sets hold a file's name once
    however often the listing is repeated.
    """
    rows = listings.select("id", "source_file", snapshot_market("source_file").alias("market"),
                           snapshot_date("source_file").alias("d")).where(F.col("d").isNotNull())
    return rows.groupBy("id").agg(
        F.min(F.struct("d", "market"))["market"].alias("market"), F.min("d").alias("first_seen"), F.max("d").alias("last_seen"),
        F.size(F.collect_set("source_file")).cast("long").alias("snapshots"),
        F.size(F.collect_set("market")).cast("long").alias("markets"))


# Reference SQL (DuckDB, over the input tables as views) stating what the jobs above return.
_PV = sql_text.price_value()
_BLANK_CITY = r"(city IS NULL OR NOT regexp_matches(city, '\S'))"
_BLANK_PRICE = r"(price IS NULL OR NOT regexp_matches(price, '\S'))"
_BAD_BEDROOMS = f"(TRY_CAST({sql_text.trim_ws('bedrooms')} AS DECIMAL(24,6)) IS NULL)"

SNAPSHOT_CATALOG_SQL = (
    f"SELECT source_file, {sql_text.snap_market()} AS market, {sql_text.snap_year()} AS year, "
    f"{sql_text.snap_month()} AS month, {sql_text.snap_date()} AS snapshot_date, count(*) AS rows, "
    "min(landed_at) AS first_landed_at FROM listing_snapshots GROUP BY source_file")

LISTING_QUALITY_REPORT_SQL = (
    "SELECT source_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids, "
    "count(*) - count(DISTINCT id) AS repeated_rows, "
    f"count(*) FILTER (WHERE {_BLANK_CITY}) AS null_city, "
    f"count(*) FILTER (WHERE {_BLANK_PRICE}) AS blank_price, "
    f"count(*) FILTER (WHERE NOT {_BLANK_PRICE} AND {_PV} IS NULL) AS bad_price, "
    f"count(*) FILTER (WHERE {_BAD_BEDROOMS}) AS null_bedrooms "
    "FROM listing_snapshots GROUP BY source_file")

DUPLICATE_LISTING_ROWS_SQL = (
    "SELECT source_file, id, count(*) AS copies FROM listing_snapshots GROUP BY source_file, id HAVING count(*) > 1")

QUARANTINE_LISTING_ROWS_SQL = (
    "SELECT source_file, id, reason FROM (SELECT source_file, id, CASE "
    f"WHEN {sql_text.snap_year()} IS NULL OR {sql_text.snap_month()} IS NULL THEN 'file_name' "
    f"WHEN {_PV} IS NULL THEN 'price' WHEN {_BLANK_CITY} THEN 'city' WHEN {_BAD_BEDROOMS} THEN 'bedrooms' "
    "END AS reason FROM listing_snapshots) AS t WHERE reason IS NOT NULL")

LATE_SNAPSHOT_FILES_SQL = (
    "SELECT source_file, snapshot_date, landed_at, days_late FROM ("
    f"SELECT source_file, {sql_text.snap_date()} AS snapshot_date, min(landed_at) AS landed_at, "
    f"CAST(floor((epoch(min(landed_at)) - epoch(CAST({sql_text.snap_date()} AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late "
    "FROM listing_snapshots GROUP BY source_file) AS f "
    f"WHERE snapshot_date IS NOT NULL AND days_late > {LATE_DAYS}")

MARKET_MONTH_COUNTS_SQL = (
    f"SELECT {sql_text.snap_market()} AS market, {sql_text.snap_year()} AS year, {sql_text.snap_month()} AS month, "
    f"count(DISTINCT source_file) AS files, count(*) AS rows, count(DISTINCT id) AS listings, "
    f"count({_PV}) AS priced FROM listing_snapshots "
    f"WHERE {sql_text.snap_year()} IS NOT NULL AND {sql_text.snap_month()} IS NOT NULL GROUP BY 1, 2, 3")

LISTING_LIFECYCLE_SQL = (
    "SELECT id, first(market ORDER BY d, market) AS market, min(d) AS first_seen, max(d) AS last_seen, "
    "count(DISTINCT source_file) AS snapshots, count(DISTINCT market) AS markets FROM ("
    f"SELECT id, source_file, {sql_text.snap_market()} AS market, {sql_text.snap_date()} AS d "
    "FROM listing_snapshots) AS r WHERE d IS NOT NULL GROUP BY id")

DISTINCT_LISTINGS_APPROX_SQL = (
    f"SELECT {sql_text.snap_market()} AS market, {sql_text.snap_year()} AS year, count(DISTINCT id) AS listings "
    f"FROM listing_snapshots WHERE {sql_text.snap_year()} IS NOT NULL GROUP BY 1, 2")

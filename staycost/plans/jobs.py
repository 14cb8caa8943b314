"""One job per report: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the input tables. Jobs whose tables must be stored write
them below a fresh run folder inside the session's ``spark.checkpoint.dir`` and return the
stored table read back, so the returned DataFrame does not recompute the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycost.functions.finance import RATE_PCT
from staycost.operators import affordability as aff
from staycost.operators import (
    archives, calendar, discovery, drilldown, forecast, history, housing, indicators, listings, loans, markets, markups, modeling, ownership,
    quality, rates, spelling, supply,
)
from staycost.operators import report
from staycost.plans.pipeline import Options, build_affordability
from staycost.plans.yearly import RUN_LOG, yearly_run
from staycost.sources.storage import (
    CSV_EXACT, file_catalog, read_csv_exact, write_create, write_overwrite, write_partitions,
)
from staycost.sources.table_store import TableStore
from staycost.sources.tables import (
    ARCHIVES, CALENDAR, HOME_VALUES, INDEX_PAGES, INDICATORS, LISTINGS, RATES, REGIONS, TAXES, new_run_dir, read_table,
)

YEAR = 2019
LOOKUP_STATE, LOOKUP_CITY, LOOKUP_BEDROOMS = "CA", "Lakemont", 2


def _listings(spark, tables_dir):
    return read_table(spark, tables_dir, LISTINGS)


def _homes(spark, tables_dir):
    return read_table(spark, tables_dir, HOME_VALUES)


def _rates(spark, tables_dir):
    return read_table(spark, tables_dir, RATES)


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, INDEX_PAGES)


#: Session setting that names the folder of a lasting table store.
STORE_SETTING = "spark.staycost.store"


def _store(spark: SparkSession, job: str) -> TableStore:
    """The lasting store that the session names, or one of this run."""
    return TableStore(spark, spark.conf.get(STORE_SETTING, None) or f"{new_run_dir(spark, job)}/store")


def _stored(spark: SparkSession, df: DataFrame, job: str, save) -> DataFrame:
    """Write ``df`` with ``save`` into a fresh run folder and return the stored table."""
    path = f"{new_run_dir(spark, job)}/{job}"
    save(df, path)
    return spark.read.parquet(path)


# Listing cleaning and quality ---------------------------------------------------------------

# CSV files of cleaned listings are partitioned by snapshot year, month and file: a rerun replaces
# one file's rows, and a reader of one year reads only that year's folders.
CLEAN_PARTITIONS = ["year", "month", "source_file"]


def clean_listings(spark, tables_dir):
    """One year's listing rows with the analysis columns, stored per snapshot file (a rerun
    replaces that file's rows)."""
    store = _store(spark, "clean_listings")
    store.replace_groups("clean_listings", listings.clean_listings(_listings(spark, tables_dir), YEAR), "source_file",
                         partition_by=("year", "month"))
    return store.read("clean_listings")


def clean_listings_csv(spark, tables_dir):
    """One year's cleaned listing rows stored as header CSV files, one folder per snapshot file
    (a rerun replaces that file's rows), and read back. Text survives exactly: leading and
    trailing spaces, quotes, commas and line breaks inside fields, and NULL apart from ''."""
    out = listings.clean_listings(_listings(spark, tables_dir), YEAR)
    path = f"{new_run_dir(spark, 'clean_listings_csv')}/listings"
    write_partitions(out, path, CLEAN_PARTITIONS, fmt="csv", options=CSV_EXACT)
    data = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out.schema.fields
                     if f.name not in CLEAN_PARTITIONS)
    back = read_csv_exact(spark, path, f"{data}, year int, month int, source_file string")
    return back.select(*out.columns)


def clean_listings_drop_blank_price(spark, tables_dir):
    """One year's cleaned listing rows, also dropping rows whose price text is empty or blank."""
    return listings.clean_listings(_listings(spark, tables_dir), YEAR, drop_blank_price=True)


def parsed_prices(spark, tables_dir):
    """Every listing row's price text with the money amount it holds (NULL when unreadable)."""
    return listings.parsed_prices(_listings(spark, tables_dir))


def snapshot_catalog(spark, tables_dir):
    """Every snapshot file with the market, year, month and date its name encodes, its rows and first landing."""
    return quality.snapshot_catalog(_listings(spark, tables_dir))


def listing_quality_report(spark, tables_dir):
    """Per snapshot file: rows, distinct listings, repeated rows and counts of blank or unreadable fields."""
    return quality.listing_quality_report(_listings(spark, tables_dir))


def quarantine_listing_rows(spark, tables_dir):
    """Usable rows go to one table and failing rows, with their reason, to a quarantine table.

    Both hold all columns but the long ``description``, which no rate job reads.
    One pass writes both: each task writes its rows into the ``outcome=usable`` or
    ``outcome=quarantine`` folder, and each folder is a table of its own.
    """
    tagged = quality.quarantine_reason(_listings(spark, tables_dir).drop("description"))
    tagged = tagged.withColumn("outcome", F.when(F.col("reason").isNull(), "usable").otherwise("quarantine"))
    run = new_run_dir(spark, "quarantine_listing_rows")
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(f"{run}/rows")
    # Reading the root with the schema and filtering on the partition column also covers a run
    # in which no row failed and the quarantine folder was never made.
    stored = spark.read.schema(tagged.schema).parquet(f"{run}/rows")
    return stored.where(F.col("outcome") == "quarantine").select("source_file", "id", "reason")


def duplicate_listing_rows(spark, tables_dir):
    """Listings that appear more than once in one snapshot file, with their number of copies."""
    return quality.duplicate_listing_rows(_listings(spark, tables_dir))


def late_snapshot_files(spark, tables_dir):
    """Snapshot files that landed more than seven days after their snapshot date."""
    return quality.late_snapshot_files(_listings(spark, tables_dir))


def normalized_city_map(spark, tables_dir):
    """Every raw city spelling, its normalized form and whether the rate jobs keep it."""
    return listings.normalized_city_map(_listings(spark, tables_dir))


def listing_lifecycle(spark, tables_dir):
    """Per listing: first market, first and last snapshot dates, snapshot files and markets."""
    return quality.listing_lifecycle(_listings(spark, tables_dir))


def listing_history(spark, tables_dir):
    """Per listing, the dated versions of its host, room type, bedrooms and price."""
    return history.listing_history(_listings(spark, tables_dir))


def market_month_counts(spark, tables_dir):
    """Per market and snapshot month: files, rows, distinct listings and priced rows."""
    return quality.market_month_counts(_listings(spark, tables_dir))


def distinct_listings_approx(spark, tables_dir):
    """Distinct listings per market and snapshot year."""
    return quality.distinct_listings_approx(_listings(spark, tables_dir))


def room_type_mix(spark, tables_dir):
    """Rows and share of rows per room type for each market and snapshot month."""
    return markets.room_type_mix(_listings(spark, tables_dir))


def host_listing_counts(spark, tables_dir):
    """Distinct listings per host for each market and snapshot month, with the host's share."""
    return markets.host_listing_counts(_listings(spark, tables_dir))


def price_drilldown(spark, tables_dir):
    """Nightly prices by market, bedrooms and room type, with every subtotal."""
    return drilldown.price_drilldown(_listings(spark, tables_dir))


def night_price_markups(spark, tables_dir):
    """The price asked for each night beside the price its listing last showed before it."""
    return markups.night_price_markups(read_table(spark, tables_dir, CALENDAR), _listings(spark, tables_dir))


def trailing_year_supply(spark, tables_dir):
    """Different listings and hosts of each market over the past twelve months, from stored monthly summaries."""
    store = _store(spark, "trailing_year_supply")
    store.replace("market_summaries", supply.monthly_summaries(_listings(spark, tables_dir)))
    return supply.trailing_supply(store.read("market_summaries"))


def misspelled_cities(spark, tables_dir):
    """Rare city spellings with the city they most likely mean."""
    return spelling.misspelled_cities(_listings(spark, tables_dir))


def market_price_forecast(spark, tables_dir):
    """Forecast and actual mean price of each market for the months of 2020, from the years before."""
    monthly = _stored(spark, forecast.monthly_prices(_listings(spark, tables_dir)), "monthly_prices", write_overwrite)
    return forecast.market_price_forecast(monthly)


def economic_sensitivity(spark, tables_dir):
    """The economic indicators that each market's prices follow, with the delay, correlation and slope."""
    monthly = _stored(spark, forecast.monthly_prices(_listings(spark, tables_dir)), "monthly_prices", write_overwrite)
    return indicators.economic_sensitivity(monthly, read_table(spark, tables_dir, INDICATORS))


def local_ownership_cost(spark, tables_dir):
    """Each market's nightly rate beside the cost of owning a home in its own regions."""
    return ownership.local_ownership_cost(_listings(spark, tables_dir), _homes(spark, tables_dir), read_table(spark, tables_dir, REGIONS),
                                          read_table(spark, tables_dir, TAXES))


def thirty_year_outlook(spark, tables_dir):
    """What hosting may bring in over a thirty-year loan, and the chance that it pays for the home."""
    return ownership.thirty_year_outlook(
        local_ownership_cost(spark, tables_dir), ownership.booked_shares(read_table(spark, tables_dir, CALENDAR)),
        ownership.yearly_steps(_listings(spark, tables_dir)))


def market_price_index(spark, tables_dir):
    """Monthly nightly price index per market with the bedroom and room-type mix held fixed."""
    cells = _stored(spark, markets.market_price_cells(_listings(spark, tables_dir)), "market_price_cells",
                    write_overwrite)
    return markets.price_index_from_cells(cells)


# Rates per snapshot and per city -----------------------------------------------------------

def _clean(spark, tables_dir, year=YEAR):
    return listings.clean_listings(_listings(spark, tables_dir), year)


def snapshot_rates(spark, tables_dir):
    """Snapshot rates of the year, appended to a stored snapshot rate table."""
    store = _store(spark, "snapshot_rates")
    store.append("snapshot_rates", listings.snapshot_rates(_clean(spark, tables_dir)))
    return report(store.read("snapshot_rates"))


def snapshot_rates_all_years(spark, tables_dir):
    """Snapshot rates of every year at once, with the snapshot year."""
    out = listings.snapshot_rates(_clean(spark, tables_dir, None), keep_year=True)
    return report(out).select("source_file", "city", "bedrooms", "average", "state", "year", "month")


def snapshot_rates_strip_commas(spark, tables_dir):
    """Snapshot rates that also read prices written with thousands commas."""
    return report(listings.snapshot_rates(_clean(spark, tables_dir), strip_commas=True))


def _city_rates(spark, tables_dir, **opts):
    return report(listings.city_rates(listings.snapshot_rates(_clean(spark, tables_dir)), **opts))


def city_rates(spark, tables_dir):
    """City rates of the year, replacing the stored city rate table."""
    store = _store(spark, "city_rates")
    store.replace("city_rates", listings.city_rates(listings.snapshot_rates(_clean(spark, tables_dir))))
    return report(store.read("city_rates"))


def city_rates_sorted(spark, tables_dir):
    """City rates ordered by city (byte order), then bedrooms with NULL first."""
    return _city_rates(spark, tables_dir).orderBy(F.col("city").asc(), F.col("bedrooms").asc_nulls_first())


def city_rates_allow_spaces(spark, tables_dir):
    """City rates that keep multi-word city names."""
    return _city_rates(spark, tables_dir, allow_spaces=True)


def city_rates_drop_numeric(spark, tables_dir):
    """City rates without city names made only of digits."""
    return _city_rates(spark, tables_dir, drop_numeric=True)


def city_rates_by_state(spark, tables_dir):
    """City rates that keep same-named cities of different states apart."""
    return _city_rates(spark, tables_dir, by_state=True).select("city", "bedrooms", "average", "state")


def monthly_city_rates(spark, tables_dir):
    """City rates per snapshot month."""
    return _city_rates(spark, tables_dir, by_month=True)


def city_rate_changes(spark, tables_dir):
    """Each city and bedroom rate per snapshot month beside the previous month's, with the change."""
    return listings.city_rate_changes(_city_rates(spark, tables_dir, by_month=True))


def city_rates_listing_weighted(spark, tables_dir):
    """City rates where every priced listing row weighs the same."""
    return report(listings.city_rates_listing_weighted(_clean(spark, tables_dir)))


def city_price_quantiles_approx(spark, tables_dir):
    """Approximate median and 90th-percentile price per city and bedroom count."""
    return listings.city_price_quantiles(_clean(spark, tables_dir))


# Home values -------------------------------------------------------------------------------

def home_value_row_means(spark, tables_dir):
    """The year's mean home value of every region row with a metro, with the file's bedroom count."""
    return report(housing.home_value_row_means(_homes(spark, tables_dir), YEAR))


def _state_values(spark, tables_dir, skip_nulls=False):
    means = housing.home_value_row_means(_homes(spark, tables_dir), YEAR, skip_nulls=skip_nulls)
    return report(housing.state_home_values(means))


def state_home_values(spark, tables_dir):
    """State home values of the year, appended to a stored home value table."""
    store = _store(spark, "state_home_values")
    store.append("state_home_values", housing.state_home_values(housing.home_value_row_means(_homes(spark, tables_dir), YEAR)))
    return report(store.read("state_home_values"))


def state_home_values_skip_nulls(spark, tables_dir):
    """State home values where a region's mean uses the months it has."""
    return _state_values(spark, tables_dir, skip_nulls=True)


def state_home_values_sorted(spark, tables_dir):
    """State home values ordered by state (NULL first), then file."""
    return _state_values(spark, tables_dir).orderBy(F.col("state").asc_nulls_first(), F.col("source_file").asc())


def home_values_preview(spark, tables_dir, n: int = 20):
    """The first twenty state home values in state order."""
    return state_home_values_sorted(spark, tables_dir).limit(n)


def home_values_long(spark, tables_dir):
    """The wide home-value files as one row per region, file and readable month."""
    return housing.home_values_long(_homes(spark, tables_dir))


def home_value_gaps(spark, tables_dir):
    """Region series with missing or unreadable months: how many and the first readable month."""
    return housing.home_value_gaps(_homes(spark, tables_dir))


# Mortgage rates ----------------------------------------------------------------------------

def annual_rate(spark, tables_dir):
    """The year's mean 15-year rate, appended to a stored rate table."""
    store = _store(spark, "annual_rate")
    store.append("annual_rate", rates.annual_rate(_rates(spark, tables_dir), YEAR))
    return report(store.read("annual_rate"))


def annual_rates_by_year(spark, tables_dir):
    """Mean 15-year rate and number of readable observations for every year."""
    return report(rates.annual_rates_by_year(_rates(spark, tables_dir)))


def monthly_rates(spark, tables_dir):
    """Monthly means of the 15- and 30-year rates."""
    return report(rates.monthly_rates(_rates(spark, tables_dir)))


def rate_revisions(spark, tables_dir):
    """Observation dates whose 15-year rate appears with more than one value."""
    return rates.rate_revisions(_rates(spark, tables_dir))


def price_rate_elasticity(spark, tables_dir):
    """Per market, the least-squares line of monthly mean price on the monthly mean 15-year rate."""
    return modeling.price_rate_elasticity(_listings(spark, tables_dir), _rates(spark, tables_dir))


def nightly_price_model(spark, tables_dir):
    """Predicted nightly price of every listing row, from a model trained on those with a price.

    The model's stages each pass over the features, so the features are stored once first.
    """
    features = _stored(spark, modeling.price_features(_listings(spark, tables_dir)), "price_features",
                       write_overwrite)
    return modeling.predict_prices(modeling.fit_price_model(features), features)


# Affordability -----------------------------------------------------------------------------

def _affordability(spark, tables_dir, job: str, options: Options = Options()) -> DataFrame:
    """A variant of the table, in a store of its own."""
    return build_affordability(_listings(spark, tables_dir), _homes(spark, tables_dir),
                               TableStore(spark, f"{new_run_dir(spark, job)}/store"), options)


def affordability(spark, tables_dir):
    """The published affordability table, with every stage table stored; fails if the store has it already."""
    return build_affordability(_listings(spark, tables_dir), _homes(spark, tables_dir), _store(spark, "affordability"))


def _serving(spark, tables_dir):
    """The affordability table to answer from: the stored one if there is a lasting store that has it."""
    store = _store(spark, "affordability")
    return store.read("affordability") if store.exists("affordability") else affordability(spark, tables_dir)


def affordability_amortized(spark, tables_dir):
    """Affordability with the payment of a fully amortized 30-year loan."""
    return _affordability(spark, tables_dir, "affordability_amortized", Options(amortized=True))


def affordability_nights(spark, tables_dir, nights: int = 30):
    """Affordability where coverage counts thirty rented nights a month."""
    return _affordability(spark, tables_dir, "affordability_nights", Options(nights=nights))


def affordability_entire_homes(spark, tables_dir):
    """Affordability from whole-home listings only, the rentals that compare with owning a home."""
    return _affordability(spark, tables_dir, "affordability_entire_homes", Options(room_type="Entire home/apt"))


def affordability_corrected(spark, tables_dir):
    """Affordability with every correction switched on."""
    return _affordability(spark, tables_dir, "affordability_corrected", Options.corrected())


def affordability_market_rate(spark, tables_dir):
    """Affordability with the year's mean 15-year rate in place of the fixed rate.

    The mean is one number, read on the driver and passed to the job as a literal.
    """
    rate = rates.annual_rate(_rates(spark, tables_dir), YEAR).first()["avg_rate"]
    return _affordability(spark, tables_dir, "affordability_market_rate",
                          Options(rate_pct=F.lit(rate).cast("decimal(30,12)")))


def affordability_by_year(spark, tables_dir, years=(2018, 2019, 2020)):
    """Affordability of several years from one pass over the listings: the year is one more
    grouping and join key instead of one run per year."""
    rows = listings.clean_listings(_listings(spark, tables_dir), year=None)
    rows = rows.where(F.col("year").isin(list(years)))
    snaps = listings.snapshot_rates(rows, keep_year=True)
    cities = listings.city_rates(snaps, by_year=True)
    homes = housing.state_home_values(housing.home_value_row_means_by_year(_homes(spark, tables_dir), years))
    run = new_run_dir(spark, "affordability_by_year")
    write_overwrite(cities, f"{run}/city_rates")
    write_overwrite(homes, f"{run}/state_home_values")
    table = aff.affordability(spark.read.parquet(f"{run}/city_rates"), spark.read.parquet(f"{run}/state_home_values"),
                              extra_keys=("year",))
    return _stored(spark, report(table), "affordability_by_year", write_create)


def affordability_lookup(spark, tables_dir):
    """The figures for Lakemont, CA with two bedrooms, from the stored table."""
    return aff.lookup(_serving(spark, tables_dir), LOOKUP_STATE, LOOKUP_CITY, LOOKUP_BEDROOMS)


def state_options(spark, tables_dir):
    """The states of the affordability table."""
    return aff.state_options(_serving(spark, tables_dir))


def bedroom_options(spark, tables_dir):
    """The bedroom counts of the affordability table."""
    return aff.bedroom_options(_serving(spark, tables_dir))


def city_options(spark, tables_dir):
    """The cities of California in the affordability table."""
    return aff.city_options(_serving(spark, tables_dir), LOOKUP_STATE)


def dashboard_answers(spark, tables_dir):
    """The answer to every question that can be asked of the stored affordability table."""
    return aff.dashboard_answers(_serving(spark, tables_dir))


def yearly_store_runs(spark, tables_dir, years=(2018, 2019, 2019, 2020)):
    """Run the yearly jobs for several years into one lasting store; returns what each run did to each table."""
    store = TableStore(spark, f"{new_run_dir(spark, 'yearly_store_runs')}/store")
    for run, year in enumerate(years, 1):
        yearly_run(spark, store, run, year, _listings(spark, tables_dir), _homes(spark, tables_dir), _rates(spark, tables_dir))
    return store.read(RUN_LOG)


def occupancy_adjusted_coverage(spark, tables_dir):
    """Affordability where coverage counts the nights that each city's listings are booked."""
    return calendar.occupancy_adjusted_coverage(_serving(spark, tables_dir), _listings(spark, tables_dir),
                                                read_table(spark, tables_dir, CALENDAR))


def monthly_cash_flow(spark, tables_dir):
    """Month by month, the income of each city's typical listing against the cost of owning the home."""
    return calendar.monthly_cash_flow(_serving(spark, tables_dir), _listings(spark, tables_dir),
                                      read_table(spark, tables_dir, CALENDAR))


def lookup_table_load(spark, tables_dir):
    """Load the serving table through SQL run by Spark SQL over the stored affordability table."""
    table = _serving(spark, tables_dir)
    table.createOrReplaceTempView("affordability_serving")
    return spark.sql(
        "SELECT state, city, bedrooms, average, monthly_mortgage, coverage_pct FROM affordability_serving")


def top_coverage_cities(spark, tables_dir):
    """Per state, the three city and bedroom rows with the highest coverage."""
    return aff.top_coverage_cities(_serving(spark, tables_dir))


def rate_sensitivity_grid(spark, tables_dir):
    """Monthly cost and coverage of every affordability row at rates from 2% to 8%."""
    return report(loans.rate_sensitivity_grid(_serving(spark, tables_dir)))


def rate_break_even(spark, tables_dir):
    """Per affordability row, the rate at which thirty nights of rent pay an amortized loan plus tax."""
    return loans.rate_break_even(_serving(spark, tables_dir))


def amortization_schedules(spark, tables_dir):
    """The month-by-month schedule of the loan behind each affordability row."""
    return loans.amortization_schedules(_serving(spark, tables_dir), RATE_PCT)


# Dataset discovery and archives ------------------------------------------------------------

def extract_links(spark, tables_dir):
    """Every anchor's link on every catalogue page."""
    return discovery.extract_links(_pages(spark, tables_dir))


def parse_dataset_links(spark, tables_dir):
    """Every link split into country, market, snapshot date and file by position."""
    return discovery.parse_dataset_links(discovery.extract_links(_pages(spark, tables_dir)))


def valid_absolute_links(spark, tables_dir):
    """The links that are well-formed absolute web addresses."""
    return discovery.valid_absolute_links(discovery.extract_links(_pages(spark, tables_dir)))


def _manifest(spark, tables_dir):
    return discovery.dataset_manifest(discovery.extract_links(_pages(spark, tables_dir)))


def dataset_manifest(spark, tables_dir):
    """The archive manifest, stored as the table the archive fetch reads."""
    return _stored(spark, _manifest(spark, tables_dir), "dataset_manifest", write_overwrite)


def colliding_snapshot_names(spark, tables_dir):
    """Storage names that several different dataset links would share."""
    return discovery.colliding_snapshot_names(_manifest(spark, tables_dir))


def _statuses(spark, tables_dir, run: str) -> DataFrame:
    """The status of every fetched object, stored below ``run``."""
    write_overwrite(archives.archive_checks(read_table(spark, tables_dir, ARCHIVES)), f"{run}/checks")
    write_overwrite(archives.statuses_from_checks(spark.read.parquet(f"{run}/checks")), f"{run}/status")
    return spark.read.parquet(f"{run}/status")


def _ingest(spark, tables_dir) -> tuple[DataFrame, str]:
    """Run the archive ingest into a fresh run folder: (stored status table, folder of files)."""
    run = new_run_dir(spark, "ingest_archives")
    statuses = _statuses(spark, tables_dir, run)
    written = archives.store_archives(read_table(spark, tables_dir, ARCHIVES), statuses, f"{run}/files")
    write_overwrite(written, f"{run}/written")
    return statuses, f"{run}/files"


def ingest_archives(spark, tables_dir):
    """Unpack every fetched archive into stored CSV files; returns the status of every object."""
    return _ingest(spark, tables_dir)[0]


def archive_listing_rows(spark, tables_dir):
    """Listing fields of every stored archive, bound by header name."""
    _, files = _ingest(spark, tables_dir)
    return archives.read_csv_by_header(spark, files)


def stored_archive_files(spark, tables_dir):
    """The files the archive ingest stored, listed from storage without reading their content:
    ``(source_file, path, length, modified)``."""
    _, files = _ingest(spark, tables_dir)
    return file_catalog(spark, files, "*.csv").withColumn("source_file", archives.source_of_stored("source_file"))


def unfetched_links(spark, tables_dir):
    """Manifest links with no stored archive yet, with the pages carrying them and their last status."""
    statuses = _statuses(spark, tables_dir, new_run_dir(spark, "archive_statuses"))
    return discovery.unfetched_links(_manifest(spark, tables_dir), statuses)

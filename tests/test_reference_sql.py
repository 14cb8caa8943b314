"""Each job against its DuckDB reference SQL, over the shipped tables and the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from staycost.operators import affordability, housing, listings, markets, quality, rates
from staycost.plans import jobs
from tests.compare import assert_same_rows, duckdb_over

CASES = {
    "clean_listings": (jobs.clean_listings, listings.CLEAN_LISTINGS_SQL),
    "clean_listings_csv": (jobs.clean_listings_csv, listings.CLEAN_LISTINGS_SQL),
    "parsed_prices": (jobs.parsed_prices, listings.PARSED_PRICES_SQL),
    "snapshot_rates": (jobs.snapshot_rates, listings.SNAPSHOT_RATES_SQL),
    "snapshot_rates_strip_commas": (jobs.snapshot_rates_strip_commas, listings.SNAPSHOT_RATES_STRIP_COMMAS_SQL),
    "city_rates": (jobs.city_rates, listings.CITY_RATES_SQL),
    "normalized_city_map": (jobs.normalized_city_map, listings.NORMALIZED_CITY_MAP_SQL),
    "home_value_row_means": (jobs.home_value_row_means, housing.HOME_VALUE_ROW_MEANS_SQL),
    "state_home_values": (jobs.state_home_values, housing.STATE_HOME_VALUES_SQL),
    "annual_rate": (jobs.annual_rate, rates.ANNUAL_RATE_SQL),
    "annual_rates_by_year": (jobs.annual_rates_by_year, rates.ANNUAL_RATES_BY_YEAR_SQL),
    "monthly_rates": (jobs.monthly_rates, rates.MONTHLY_RATES_SQL),
    "snapshot_catalog": (jobs.snapshot_catalog, quality.SNAPSHOT_CATALOG_SQL),
    "listing_quality_report": (jobs.listing_quality_report, quality.LISTING_QUALITY_REPORT_SQL),
    "duplicate_listing_rows": (jobs.duplicate_listing_rows, quality.DUPLICATE_LISTING_ROWS_SQL),
    "quarantine_listing_rows": (jobs.quarantine_listing_rows, quality.QUARANTINE_LISTING_ROWS_SQL),
    "late_snapshot_files": (jobs.late_snapshot_files, quality.LATE_SNAPSHOT_FILES_SQL),
    "market_month_counts": (jobs.market_month_counts, quality.MARKET_MONTH_COUNTS_SQL),
    "affordability": (jobs.affordability, affordability.AFFORDABILITY_SQL),
    "room_type_mix": (jobs.room_type_mix, markets.ROOM_TYPE_MIX_SQL),
    "host_listing_counts": (jobs.host_listing_counts, markets.HOST_LISTING_COUNTS_SQL),
    "clean_listings_drop_blank_price": (jobs.clean_listings_drop_blank_price, listings.CLEAN_LISTINGS_DROP_BLANK_PRICE_SQL),
    "snapshot_rates_all_years": (jobs.snapshot_rates_all_years, listings.SNAPSHOT_RATES_ALL_YEARS_SQL),
    "city_rates_allow_spaces": (jobs.city_rates_allow_spaces, listings.CITY_RATES_ALLOW_SPACES_SQL),
    "city_rates_drop_numeric": (jobs.city_rates_drop_numeric, listings.CITY_RATES_DROP_NUMERIC_SQL),
    "city_rates_by_state": (jobs.city_rates_by_state, listings.CITY_RATES_BY_STATE_SQL),
    "monthly_city_rates": (jobs.monthly_city_rates, listings.MONTHLY_CITY_RATES_SQL),
    "city_rates_listing_weighted": (jobs.city_rates_listing_weighted, listings.CITY_RATES_LISTING_WEIGHTED_SQL),
    "city_rates_sorted": (jobs.city_rates_sorted, listings.CITY_RATES_SQL),
    "state_home_values_skip_nulls": (jobs.state_home_values_skip_nulls, housing.STATE_HOME_VALUES_SKIP_NULLS_SQL),
    "state_home_values_sorted": (jobs.state_home_values_sorted, housing.STATE_HOME_VALUES_SQL),
    "home_values_long": (jobs.home_values_long, housing.HOME_VALUES_LONG_SQL),
    "home_value_gaps": (jobs.home_value_gaps, housing.HOME_VALUE_GAPS_SQL),
    "rate_revisions": (jobs.rate_revisions, rates.RATE_REVISIONS_SQL),
    "listing_lifecycle": (jobs.listing_lifecycle, quality.LISTING_LIFECYCLE_SQL),
    "distinct_listings_approx": (jobs.distinct_listings_approx, quality.DISTINCT_LISTINGS_APPROX_SQL),
    "affordability_nights": (jobs.affordability_nights, affordability.AFFORDABILITY_NIGHTS_SQL),
    "affordability_lookup": (jobs.affordability_lookup, affordability.AFFORDABILITY_LOOKUP_SQL),
    "state_options": (jobs.state_options, affordability.STATE_OPTIONS_SQL),
    "bedroom_options": (jobs.bedroom_options, affordability.BEDROOM_OPTIONS_SQL),
    "city_options": (jobs.city_options, affordability.CITY_OPTIONS_SQL),
    "top_coverage_cities": (jobs.top_coverage_cities, affordability.TOP_COVERAGE_CITIES_SQL),
    "city_rate_changes": (jobs.city_rate_changes, listings.CITY_RATE_CHANGES_SQL),
    "affordability_entire_homes": (jobs.affordability_entire_homes, affordability.AFFORDABILITY_ENTIRE_HOMES_SQL),
    "affordability_by_year": (jobs.affordability_by_year, affordability.AFFORDABILITY_BY_YEAR_SQL),
    "rate_sensitivity_grid": (jobs.rate_sensitivity_grid, affordability.RATE_SENSITIVITY_GRID_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = duckdb_over(folder).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)

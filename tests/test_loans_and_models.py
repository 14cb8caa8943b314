"""Loan analyses against direct computations, and the approximate and learned reports against
exact or held-out figures."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycost.operators import forecast
from staycost.operators.listings import city_price_quantiles, clean_listings, priced_city_rows
from staycost.operators.loans import amortization_schedules, rate_break_even, rate_sensitivity_grid
from staycost.operators.modeling import (
    fit_price_model, market_month_prices, month_rates, price_features, price_rate_elasticity,
)
from staycost.operators.quality import distinct_listings_approx
from staycost.functions.names import snapshot_market, snapshot_year
from staycost.sources.tables import read_table

TABLE = [("NC", 2, "Asheville", 141.0, 250000.0, 416.7), ("OR", 1, "Portland", 101.0, 300000.0, 500.0),
         ("TX", 3, "Austin", 40.0, 0.0, 0.0), ("CA", 1, "Lakemont", 9.0, 800000.0, 1333.3)]
SCHEMA = "state string, bedrooms int, city string, average double, house_average double, tax double"


def _cost(L, tax, rate_pct):
    r = rate_pct / 1200.0
    return (L / 360 if r == 0 else L * r / (1 - (1 + r) ** -360)) + tax


def test_break_even_against_scan(spark):
    got = {r.city: r.break_even_pct for r in rate_break_even(spark.createDataFrame(TABLE, SCHEMA)).collect()}
    for state, bed, city, avg, house, tax in TABLE:
        L, income = 0.7 * house, 30 * avg
        if L == 0 or income < _cost(L, tax, 0.0):
            assert got[city] is None
            continue
        # The cost at the answer equals the income to within 0.001 percentage points of rate.
        assert _cost(L, tax, got[city] - 0.001) <= income <= _cost(L, tax, got[city] + 0.001)


def test_schedule_against_loop(spark):
    rows = amortization_schedules(spark.createDataFrame(TABLE, SCHEMA)).where(F.col("city").isNull() | True)
    got = {(r.state, r.month): r for r in rows.collect()}
    assert len(got) == 3 * 360   # the zero-value home has no loan
    L, r = 0.7 * 250000.0, 3.3 / 1200
    payment = L * r / (1 - (1 + r) ** -360)
    balance = L
    for month in range(1, 361):
        interest = balance * r
        balance -= payment - interest
        row = got[("NC", month)]
        assert math.isclose(row.interest, interest, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(row.balance, balance, rel_tol=1e-9, abs_tol=1e-4)
    assert abs(got[("NC", 360)].balance) < 1e-4


def test_sensitivity_grid_exact(spark):
    rows = rate_sensitivity_grid(spark.createDataFrame(TABLE[:2], SCHEMA)).collect()
    assert len(rows) == 26
    for row in rows:
        house = Decimal(str(250000.0 if row.city == "Asheville" else 300000.0))
        tax = Decimal("416.7") if row.city == "Asheville" else Decimal("500.0")
        avg = Decimal(141 if row.city == "Asheville" else 101)
        rate = Decimal(str(row.rate_pct))
        monthly = (house * Decimal("0.7") * (1 + rate / 100) / 360 + tax).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert Decimal(str(row.monthly_mortgage)) == monthly
        assert Decimal(str(row.coverage_pct)) == (100 * avg / monthly).quantize(Decimal("0.1"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def mid_listings(spark, mid_dir):
    return read_table(spark, mid_dir, "listing_snapshots")


def test_quantiles_within_rank_error(mid_listings):
    rows = priced_city_rows(clean_listings(mid_listings)).select("city_n", "bedrooms_n", "price_value").toPandas()
    approx = {(r.city, r.bedrooms): r for r in city_price_quantiles(clean_listings(mid_listings)).collect()}
    for (city, bed), grp in rows.groupby(["city_n", "bedrooms_n"], dropna=False):
        key = (city, None if (isinstance(bed, float) and math.isnan(bed)) else int(bed))
        got = approx[key]
        values = np.sort(grp["price_value"].astype(float).to_numpy())
        n = len(values)
        assert got.n == n
        for q, v in ((0.5, got.median_price), (0.9, got.p90_price)):
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_listings_within_two_percent(mid_listings):
    exact = (mid_listings.select(snapshot_market("source_file").alias("market"),
                                 snapshot_year("source_file").alias("year"), "id")
             .where(F.col("year").isNotNull()).groupBy("market", "year")
             .agg(F.count_distinct("id").alias("exact")))
    joined = distinct_listings_approx(mid_listings).join(exact, ["market", "year"], "full").collect()
    for r in joined:
        assert abs(r.listings - r.exact) <= 0.02 * r.exact


def test_elasticity_matches_numpy(spark, mid_dir, mid_listings):
    rates = read_table(spark, mid_dir, "mortgage_rates")
    points = market_month_prices(mid_listings).join(month_rates(rates), "year_month").toPandas()
    fits = {r.market: r for r in price_rate_elasticity(mid_listings, rates).collect()}
    for market, grp in points.groupby("market"):
        fit = fits[market]
        assert fit.months == len(grp)
        if len(grp) >= 3 and grp["rate"].var() > 0:
            slope, intercept = np.polyfit(grp["rate"], grp["price"], 1)
            assert math.isclose(fit.slope, slope, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(fit.intercept, intercept, rel_tol=1e-6, abs_tol=1e-6)
        else:
            assert fit.slope is None and fit.intercept is None


def test_price_model_beats_mean_on_held_out_rows(mid_listings):
    # Listings are split by id so one listing's snapshots never sit on both sides.
    features = price_features(mid_listings).withColumn("held_out", F.pmod(F.xxhash64("id"), F.lit(5)) == 0)
    model = fit_price_model(features.where(~F.col("held_out")))
    scored = model.transform(features).select("held_out", "label", "prediction").toPandas()
    assert scored["prediction"].notna().all()  # rows without a price are predicted too
    scored = scored[scored["label"].notna()]
    test, train = scored[scored["held_out"]], scored[~scored["held_out"]]
    assert len(test) > 0 and len(train) > len(test)
    model_err = np.mean(np.abs(test["label"] - test["prediction"]))
    mean_err = np.mean(np.abs(test["label"] - train["label"].mean()))
    assert model_err < 0.8 * mean_err


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_price_forecast_beats_the_last_price(spark, sf):
    monthly = forecast.monthly_prices(read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf), "listing_snapshots")).persist()
    found = forecast.market_price_forecast(monthly).toPandas()
    past = monthly.where("year < 2020").toPandas().sort_values(["year", "month"]).groupby("market")["price"].last()
    assert len(found) == 12 * len(past) and found["forecast"].notna().all()
    known = found[found["actual"].notna()]
    last = known["market"].map(past)
    assert np.mean(np.abs(known["forecast"] - known["actual"])) < 0.8 * np.mean(np.abs(last - known["actual"]))
    # Later rows change nothing.
    without = forecast.market_price_forecast(monthly.where("year < 2020")).toPandas()
    assert without["actual"].isna().all()
    both = found.merge(without, on=["market", "month"])
    assert np.allclose(both["forecast_x"], both["forecast_y"], rtol=1e-12)

"""Small invented inputs with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from staycost.operators import report
from staycost.operators.affordability import affordability
from staycost.operators.housing import home_value_row_means, state_home_values
from staycost.operators.listings import city_rates, clean_listings, snapshot_rates
from staycost.operators.rates import annual_rate

LISTINGS = [
    ("asheville_2019-01-27_listings.csv", 1, "Asheville", "NC", "2.0", "$100.00"),
    ("asheville_2019-01-27_listings.csv", 2, "Asheville", "NC", "2.0", "$101.00"),
    ("asheville_2019-01-27_listings.csv", 3, "Asheville", "NC", "2.0", "$1,200.00"),
    ("asheville_2019-01-27_listings.csv", 4, " asheville", "NC", "2.0", "$200.00"),
    ("asheville_2019-01-27_listings.csv", 5, "Black Mountain", "NC", "2.0", "$90.00"),
    ("asheville_2019-01-27_listings.csv", 6, "28801", "NC", "1.0", "$60.00"),
    ("asheville_2019-01-27_listings.csv", 7, None, "NC", "1.0", "$70.00"),
    ("asheville_2019-01-27_listings.csv", 8, "Asheville", "NC", None, "$80.00"),
    ("asheville_2019-01-27_listings.csv", 9, "Asheville", "NC", "3.0", " "),
    ("asheville_2019-01-27_listings.csv", 10, "Winston-Salem", "NC", "1.0", "$75.00"),
    ("asheville_2019-01-27_listings.csv", 11, "Asheville", "NC", "0.0", "$50.00"),
    ("asheville_2019-02-17_listings.csv", 1, "Asheville", "NC", "2", "$121.00"),
    ("asheville_2018-12-20_listings.csv", 1, "Asheville", "NC", "2", "$999.00"),
    ("portland_2019-01-13_listings.csv", 20, "Portland", "OR", "1", "$80.00"),
    ("seacoast_2019-03-01_listings.csv", 30, "Portland", "ME", "1", "$121.00"),
    ("rates.csv", 99, "Asheville", "NC", "2", "$5.00"),
]

HOMES = [
    ("City_Value_2.csv", 1, "NC", "Asheville", "1", "290000", "310000"),
    ("City_Value_2.csv", 2, "NC", "Charlotte", "1", "190000", "210000"),
    ("City_Value_2.csv", 3, "NC", "Raleigh", "1", "500000", None),
    ("City_Value_2.csv", 4, "NC", None, "1", "900000", "900000"),
    ("City_Value_1.csv", 5, "NC", "Asheville", "1", "150000", "150000"),
    ("City_Value_1.csv", 6, "OR", "Portland", "1", "300000", "300000"),
    ("City_Value_1.csv", 7, "ME", "Portland", "1", "200000", "200000"),
    ("City_Value_1.csv", 8, "VT", "Burlington", "1", None, "100000"),
]


@pytest.fixture(scope="module")
def listings_df(spark):
    rows = [(f, i, "n", c, s, "loc", b, p) for f, i, c, s, b, p in LISTINGS]
    return spark.createDataFrame(
        rows, "source_file string, id long, neighbourhood string, city string, state string, "
              "smart_location string, bedrooms string, price string")


@pytest.fixture(scope="module")
def homes_df(spark):
    return spark.createDataFrame(
        HOMES, "source_file string, RegionID long, State string, Metro string, "
               "m_2018_12 string, m_2019_01 string, m_2019_02 string")


def test_snapshot_rates(listings_df):
    snaps = {(r.source_file, r.city, r.bedrooms): r for r in report(snapshot_rates(clean_listings(listings_df))).collect()}
    assert len(snaps) == 11
    # '$1,200.00' does not parse, so January's Asheville 2.0 group is the mean of 100 and 101.
    assert snaps[("asheville_2019-01-27_listings.csv", "Asheville", "2.0")].average == 100.5
    assert ("asheville_2019-01-27_listings.csv", "Asheville", "3.0") not in snaps
    assert not any(k[0].startswith("asheville_2018") or k[0] == "rates.csv" for k in snaps)


def test_city_rates(listings_df):
    cities = {(r.city, r.bedrooms): (r.average, r.state)
              for r in report(city_rates(snapshot_rates(clean_listings(listings_df)))).collect()}
    assert cities == {
        ("28801", 1): (60.0, "NC"),
        ("Asheville", None): (80.0, "NC"),
        ("Asheville", 0): (50.0, "NC"),
        ("Asheville", 2): (141.0, "NC"),   # mean of 100.5, 200 and 121 is 140.5, rounded half up
        ("Portland", 1): (101.0, "OR"),    # two states merged; the first file's state is kept
    }


def test_state_home_values(homes_df):
    values = {(r.state, r.bedrooms): r.house_average
              for r in report(state_home_values(home_value_row_means(homes_df, 2019))).collect()}
    assert values == {("NC", 2): 250000.0, ("NC", 1): 150000.0, ("OR", 1): 300000.0,
                      ("ME", 1): 200000.0, ("VT", 1): None}


def test_affordability(listings_df, homes_df):
    table = affordability(city_rates(snapshot_rates(clean_listings(listings_df))),
                          state_home_values(home_value_row_means(homes_df, 2019)))
    rows = sorted(tuple(r) for r in report(table).collect())
    assert rows == [
        ("NC", 1, "28801", 60.0, 150000.0, 250.0, 551.3, 10.9),
        ("NC", 2, "Asheville", 141.0, 250000.0, 416.7, 918.9, 15.3),   # unrounded tax would give 918.8
        ("OR", 1, "Portland", 101.0, 300000.0, 500.0, 1102.6, 9.2),
    ]


def test_affordability_ignores_repeated_home_rows(spark, listings_df, homes_df):
    cities = city_rates(snapshot_rates(clean_listings(listings_df)))
    once = affordability(cities, state_home_values(home_value_row_means(homes_df, 2019)))
    twice = affordability(cities, state_home_values(home_value_row_means(homes_df.unionByName(homes_df), 2019)))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_annual_rate(spark):
    rates = spark.createDataFrame(
        [("2018-12-27", "4.01"), ("2019-01-03", "4.00"), ("2019-01-10", "."), ("2019-12-26", " 3.00 "),
         ("2020-01-02", "3.16")], "observation_date string, MORTGAGE15US string")
    assert report(annual_rate(rates, 2019)).collect()[0].avg_rate == 3.5
    empty = report(annual_rate(rates, 1999)).collect()
    assert len(empty) == 1 and empty[0].avg_rate is None


def test_amortized_payment_example(spark):
    from staycost.functions.finance import amortized_payment
    from pyspark.sql import functions as F
    value = spark.range(1).select(amortized_payment(F.lit(Decimal("300000.0"))).alias("p")).collect()[0].p
    assert abs(value - 919.71) < 0.01


def test_quarantine_with_no_failing_rows(spark):
    import os
    import tempfile

    from staycost.plans import jobs
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("a_2019-01-01_listings.csv", 1, "Asheville", "2", "$10.00")]
    spark.createDataFrame(rows, "source_file string, id long, city string, bedrooms string, price string") \
        .write.parquet(os.path.join(folder, "listing_snapshots.parquet"))
    assert jobs.quarantine_listing_rows(spark, folder).count() == 0

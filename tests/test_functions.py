"""Column functions on edge cases."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from staycost.functions.finance import coverage_pct, monthly_cost, property_tax, simple_interest_payment
from staycost.functions.names import (
    home_value_bedrooms, path_segment, snapshot_date, snapshot_file_name, snapshot_market, snapshot_month,
    snapshot_year,
)
from staycost.functions.numbers import mean_half_up, parse_price
from staycost.functions.places import (
    city_kept, city_kept_spaced, normalize_bedrooms, normalize_city, normalize_city_spaced,
)
from staycost.operators.affordability import affordability


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("text, plain, stripped", [
    ("$85.00", "85.00", "85.00"), ("  $85.00 ", "85.00", "85.00"), ("$ 85", "85.00", "85.00"),
    ("85.005", "85.01", "85.01"), ("85.004", "85.00", "85.00"), ("-5", "-5.00", "-5.00"),
    ("$1,250.00", None, "1250.00"), ("1e2", None, None), ("5.", None, None), (".5", None, None),
    ("", None, None), ("   ", None, None), (None, None, None), ("$$12", "12.00", "12.00"),
])
def test_parse_price(spark, text, plain, stripped):
    got = spark.createDataFrame([(text,)], "p string").select(
        parse_price("p").alias("a"), parse_price("p", strip_commas=True).alias("b")).first()
    assert got.a == (None if plain is None else Decimal(plain))
    assert got.b == (None if stripped is None else Decimal(stripped))


def test_snapshot_names(spark):
    names = ["lakemont_2019-03-01_listings.csv", "north-shore_2020-12-31_listings.csv", "rates.csv",
             "x_2019-13-01_listings.csv", "x_2019-02-30_listings.csv", "x_19-1-1_listings.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select(
        snapshot_market("n"), snapshot_year("n"), snapshot_month("n"), snapshot_date("n").cast("string"))
    assert [tuple(r) for r in df.collect()] == [
        ("lakemont", 2019, 3, "2019-03-01"), ("north-shore", 2020, 12, "2020-12-31"), ("rates.csv", None, None, None),
        ("x", 2019, 13, None), ("x", 2019, 2, None), ("x", 19, 1, None)]


def test_home_value_file_bedrooms(spark):
    assert _eval(spark, ["City_Value_3.csv", "City_Value_All.csv", "City_Value.csv"], home_value_bedrooms) == [3, None, None]


def test_link_segments_and_storage_name(spark):
    href = "http://h/united-states/nc/asheville/2019-01-27/data/listings.csv.gz"
    assert _eval(spark, [href, "a/b"], lambda c: path_segment(c, -6)) == ["united-states", None]
    df = spark.createDataFrame([("asheville", "2019-01-27", "listings.csv.gz")], "m string, d string, f string")
    assert df.select(snapshot_file_name("m", "d", "f")).first()[0] == "asheville_2019-01-27_listings.csv"


def test_bedrooms(spark):
    assert _eval(spark, ["2", "2.0", " 2 ", "2.5", "1.49", "-0.5", "two", None, ""], normalize_bedrooms) == [
        2, 2, 2, 3, 1, -1, None, None, None]


def test_city_cleaning(spark):
    raws = ["  mcALLEN", "new york ", "Winston-Salem", "Asheville, NC", "Lakemont*", "Lakemont (old)",
            "Ashbélton", "28801", None, "new   york  "]
    assert _eval(spark, raws, normalize_city) == [
        "Mcallen", "New York ", "Winston-salem", "Asheville, Nc", "Lakemont*", "Lakemont (old)",
        "Ashbélton", "28801", None, "New   York  "]
    assert _eval(spark, raws, city_kept) == [True, False, False, False, False, False, False, True, False, False]
    assert _eval(spark, raws, normalize_city_spaced)[-1] == "New York"
    assert _eval(spark, raws, city_kept_spaced) == [True, True, False, False, False, False, False, True, False, True]


def test_cost_arithmetic(spark):
    df = spark.createDataFrame([(Decimal("250000.0"), Decimal("141"))], "h decimal(18,1), a decimal(16,0)")
    row = df.select("h", "a", property_tax("h").alias("tax")) \
        .withColumn("m", monthly_cost(simple_interest_payment("h"), F.col("tax"))) \
        .withColumn("c", coverage_pct("a", "m")).first()
    assert (row.tax, row.m, row.c) == (Decimal("416.7"), Decimal("918.9"), Decimal("15.3"))
    zero = spark.range(1).select(coverage_pct(F.lit(Decimal("100")), F.lit(Decimal("0.0")))).first()[0]
    assert zero is None


@pytest.mark.parametrize("text", ["107860.6", "0.1", "250000.0", "999999999999999999.9", "999999999999999.4", "1234567.8", "-5.5"])
def test_costs_are_exact_for_any_home_value(spark, text):
    value, tenth = Fraction(text), lambda exact: Fraction(int(abs(exact) * 10 + Fraction(1, 2)), 10) * (1 if exact >= 0 else -1)
    tax = tenth(value / 600)
    monthly = tenth(value * Fraction("0.7231") / 360 + tax)
    homes = spark.createDataFrame([("CA", 2, Decimal(text))],
                                  "state string, bedrooms int, house_average decimal(24,1)")
    cities = spark.createDataFrame([("CA", 2, "Lakemont", Decimal(141))], "state string, bedrooms int, city string, average decimal(20,0)")
    row = affordability(cities, homes).first()
    assert (Fraction(row.tax), Fraction(row.monthly_mortgage)) == (tax, monthly)
    assert row.coverage_pct is None if monthly == 0 else Fraction(row.coverage_pct) == tenth(14100 / monthly)


def test_means_are_exact(spark):
    rows = [(Decimal("0.35"), 7), (Decimal("99999999999999.99"), 3), (Decimal("0.15"), 3), (Decimal("-0.25"), 5), (Decimal("299999.95"), 5999999)]
    table = spark.createDataFrame(rows, "total decimal(38,2), n long")
    found = [row.mean for row in table.select(mean_half_up(F.col("total"), F.col("n"), 1).alias("mean")).collect()]
    exact = [Fraction(total) / n for total, n in rows]
    assert [Fraction(mean) for mean in found] == [Fraction(int(abs(one) * 10 + Fraction(1, 2)), 10) * (1 if one >= 0 else -1) for one in exact]

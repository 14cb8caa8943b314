"""The market price index against its reference SQL and on a hand-worked case."""

from __future__ import annotations

import math
import os

import pytest

from staycost.operators.markets import MARKET_PRICE_INDEX_SQL, market_price_index
from staycost.plans import jobs
from tests.compare import duckdb_over

SCHEMA = "source_file string, id long, bedrooms string, room_type string, price string"


def test_mix_shift_is_not_a_price_change(spark):
    # Made-up rows: prices stay the same in both cells, but February has more 3-bedroom homes.
    rows = [("m_2019-01-01_listings.csv", 1, "1", "Entire home/apt", "$100.00"),
            ("m_2019-01-01_listings.csv", 2, "3", "Entire home/apt", "$300.00"),
            ("m_2019-02-01_listings.csv", 1, "1", "Entire home/apt", "$100.00"),
            ("m_2019-02-01_listings.csv", 2, "3", "Entire home/apt", "$300.00"),
            ("m_2019-02-01_listings.csv", 3, "3", "Entire home/apt", "$300.00"),
            ("m_2019-03-01_listings.csv", 1, "1", "Entire home/apt", "$110.00"),
            ("m_2019-03-01_listings.csv", 4, "5", "Private room", "$999.00")]
    got = {r.year_month: (r.cells, r.price_index)
           for r in market_price_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"2019-01": (2, 100.0), "2019-02": (2, 100.0), "2019-03": (1, 110.0)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    expected = {(m, ym): (c, i) for m, ym, c, i in duckdb_over(folder).execute(MARKET_PRICE_INDEX_SQL).fetchall()}
    got = {(r.market, r.year_month): (r.cells, r.price_index) for r in jobs.market_price_index(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (cells, index) in got.items():
        assert cells == expected[key][0]
        assert math.isclose(index, expected[key][1], abs_tol=1e-4 + 1e-9)

"""Affordability with an amortized loan, a market rate or every correction, against a direct
computation on inputs stated by the reference SQL."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest

from staycost.operators import sql_text
from staycost.plans import jobs
from tests.compare import duckdb_over

getcontext().prec = 40
TENTH = Decimal("0.1")


def _round1(x: Decimal) -> Decimal:
    return x.quantize(TENTH, ROUND_HALF_UP)


def _expected(con, city_sql: str, homes_sql: str, payment, nights: int = 1):
    cities = con.execute(city_sql).fetchall()
    homes = {(s, b): h for s, b, h in con.execute(
        f"SELECT state, bedrooms, tenths FROM ({homes_sql}) AS h").fetchall()}
    rows = set()
    for city, bedrooms, average, state in cities:
        if state is None or bedrooms is None or (state, bedrooms) not in homes:
            continue
        tenths = homes[(state, bedrooms)]
        if tenths is None:
            rows.add((state, bedrooms, city, float(average), None, None, None, None))
            continue
        house = Decimal(tenths) / 10
        tax = _round1(house * 2 / 1200)
        monthly = _round1(payment(house) + tax)
        cover = None if monthly == 0 else _round1(Decimal(100 * nights) * Decimal(average) / monthly)
        rows.add((state, bedrooms, city, float(average), float(house), float(tax), float(monthly),
                  None if cover is None else float(cover)))
    return rows


def _amortized(rate_pct: Decimal):
    r = rate_pct / 1200

    def payment(house: Decimal) -> Decimal:
        loan = house * Decimal("0.7")
        return loan * r / (1 - (1 + r) ** -360)
    return payment


def _close(got, expected):
    """Same keys and inputs; loan figures may differ by one unit in the last place."""
    key = lambda r: r[:6]
    g, e = sorted(got, key=str), sorted(expected, key=str)
    assert [key(r) for r in g] == [key(r) for r in e]
    for a, b in zip(g, e):
        for x, y in zip(a[6:], b[6:]):
            assert (x is None and y is None) or abs(x - y) <= 0.1 + 1e-9, (a, b)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_amortized(spark, folder):
    con = duckdb_over(folder)
    expected = _expected(con, sql_text.city_rates(), sql_text.state_value_tenths(), _amortized(Decimal("3.3")))
    got = {tuple(r) for r in jobs.affordability_amortized(spark, folder).collect()}
    _close(got, expected)


def test_corrected(spark, folder):
    con = duckdb_over(folder)
    expected = _expected(con, sql_text.city_rates(by_state=True, strip_commas=True),
                         sql_text.state_value_tenths(skip_nulls=True), _amortized(Decimal("3.3")))
    got = {tuple(r) for r in jobs.affordability_corrected(spark, folder).collect()}
    _close(got, expected)


def test_market_rate(spark, folder):
    con = duckdb_over(folder)
    n, total = con.execute(
        f"SELECT count(v), sum(v) FROM (SELECT TRY_CAST({sql_text.trim_ws('MORTGAGE15US')} AS DECIMAL(12,4)) AS v "
        "FROM mortgage_rates WHERE starts_with(observation_date, '2019')) AS r").fetchone()
    rate = Decimal(total) / n

    def payment(house: Decimal) -> Decimal:
        return house * Decimal("0.7") * (1 + rate / 100) / 360
    expected = _expected(con, sql_text.city_rates(), sql_text.state_value_tenths(), payment)
    got = {tuple(r) for r in jobs.affordability_market_rate(spark, folder).collect()}
    _close(got, expected)

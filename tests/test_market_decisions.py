"""Ownership costs, indicators, long outlooks and overdue markets against plain Python over whole tables and made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from staycost.operators import indicators, ownership
from staycost.plans import jobs
from staycost.streaming import arrivals

FILE = re.compile("([^_]*)_([0-9]+)-([0-9]+)")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _rows(folder, name, columns=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def _number(text, drop="[$,%]"):
    text = re.sub(drop, "", text or "").strip()
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def _monthly_prices(folder):
    prices = defaultdict(list)
    for row in _rows(folder, "listing_snapshots", ["source_file", "id", "price"]):
        found, price = FILE.match(row["source_file"]), _number(row["price"])
        if found and 1 <= int(found[3]) <= 12 and price is not None:
            prices[found[1], row["id"], int(found[2]) * 12 + int(found[3])].append(price)
    return prices


def _costs(folder):
    rates = {row["State"]: _number(row["rate"]) for row in _rows(folder, "property_taxes") if row["year"] == 2019}
    values = {}
    for row in _rows(folder, "home_value_rows"):
        months = [_number(row[f"m_2019_{month:02d}"]) for month in range(1, 13)]
        bedrooms = re.fullmatch("City_Value_([0-9]+).csv", row["source_file"])
        if row["Metro"] is not None and None not in months and bedrooms and rates.get(row["State"]) is not None:
            value = float((sum(Decimal(str(one)) for one in months) / 12).quantize(Decimal("0.1"), ROUND_HALF_UP))
            values[row["RegionID"], int(bedrooms[1])] = (value, value * rates[row["State"]] / 1200)
    shares = {(row["market"], row["RegionID"]): row["share"] for row in _rows(folder, "market_regions")}
    homes = defaultdict(list)
    for (market, region), share in shares.items():
        for bedrooms in range(1, 6):
            if share is not None and 0 < share <= 1 and (region, bedrooms) in values:
                homes[market, bedrooms].append((share, *values[region, bedrooms]))
    copies = {(row["source_file"], row["id"]): row for row in _rows(folder, "listing_snapshots", ["source_file", "id", "bedrooms", "price"])}
    prices = defaultdict(list)
    for row in copies.values():
        found, bedrooms, price = FILE.match(row["source_file"]), _number(row["bedrooms"]), _number(row["price"])
        if found and int(found[2]) == 2019 and None not in (bedrooms, price):
            prices[found[1], math.floor(bedrooms + 0.5)].append(price)
    expected = {}
    for key in homes.keys() & prices.keys():
        weight = sum(share for share, _, _ in homes[key])
        value, tax = (sum(home[0] * home[at] for home in homes[key]) / weight for at in (1, 2))
        expected[key] = (statistics.fmean(prices[key]), value, tax, value * 0.7 * 1.033 / 360 + tax)
    return expected


def test_cost_of_owning_in_the_market(spark, folder):
    expected = _costs(folder)
    found = {(row.market, row.bedrooms): row[2:] for row in jobs.local_ownership_cost(spark, folder).collect()}
    assert expected and found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx((*row, 100 * row[0] / row[3]), rel=1e-9)


def test_indicators_that_prices_follow(spark, folder):
    by_month = defaultdict(list)
    for (market, _, at), prices in _monthly_prices(folder).items():
        by_month[market, at] += prices
    prices = {key: statistics.fmean(values) for key, values in by_month.items()}
    latest = {}
    for row in _rows(folder, "economic_indicators"):
        if (value := _number(row["value"])) is not None:
            year, month = map(int, row["observation_date"].split("-")[:2])
            key, order = (row["series"], year * 12 + month), (row["released"], row["observation_date"])
            latest[key] = max(latest.get(key, (order, value)), (order, value))
    values = {key: value for key, (_, value) in latest.items()}

    def changes(series):
        out = defaultdict(dict)
        for (name, at), value in series.items():
            if series.get((name, at - 12), 0) > 0:
                out[name][at] = 100 * (value / series[name, at - 12] - 1)
        return out

    expected = {}
    for market, ours in changes(prices).items():
        for series, theirs in changes(values).items():
            for delay in range(7):
                pairs = [(change, theirs[at - delay]) for at, change in ours.items() if at - delay in theirs]
                if len(pairs) >= 12 and all(max(side) - min(side) > 1e-9 for side in zip(*pairs)):
                    y, x = zip(*pairs)
                    fit = (delay, len(pairs), round(statistics.correlation(x, y), 6), statistics.linear_regression(x, y).slope)
                    if abs(fit[2]) > abs(expected.get((market, series), (0, 0, -0.0))[2]) or (market, series) not in expected:
                        expected[market, series] = fit
    found = {(row.market, row.series): row[2:] for row in jobs.economic_sensitivity(spark, folder).collect()}
    assert expected and found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, rel=1e-6, abs=2e-6)


def test_planted_delay_is_found(spark):
    # Made-up series: prices repeat the indicator's changes three months later, half as strong.
    months = range(2016 * 12 + 1, 2020 * 12 + 1)
    change = {at: (at * at) % 23 - 8.0 for at in months}
    values, prices = {}, {}
    for at in months:
        values[at] = values.get(at - 12, 100.0) * (1 + change[at] / 100)
        prices[at] = prices.get(at - 12, 80.0) * (1 + change.get(at - 3, 0) / 200)
    monthly = spark.createDataFrame([("m", (at - 1) // 12, (at - 1) % 12 + 1, price, 1) for at, price in prices.items()],
                                    "market string, year int, month int, price double, n long")
    table = [("s", f"{(at - 1) // 12}-{(at - 1) % 12 + 1:02d}-01", "2021-01-01", f"{value:.9f}") for at, value in values.items()]
    table += [("flat", row[1], row[2], "5") for row in table] + [("s", table[0][1], "2020-01-01", "999"), ("s", table[0][1], "2021-02-01", ".")]
    row, = indicators.economic_sensitivity(monthly, spark.createDataFrame(table, "series string, observation_date string, released string, value string")).collect()
    assert (row.series, row.delay) == ("s", 3) and abs(row.slope - 0.5) < 1e-5 and row.correlation == 1


def test_outlook_over_thirty_years(spark, folder):
    """Free draws from all steps of a market, twice as many as the job makes."""
    steps = defaultdict(list)
    means = {key: statistics.fmean(values) for key, values in _monthly_prices(folder).items()}
    for (market, listing, at), price in means.items():
        if means.get((market, listing, at - 12), 0) > 0:
            steps[market].append(price / means[market, listing, at - 12])
    nights = {}
    for row in _rows(folder, "listing_calendar"):
        if row["date"].startswith("2019-") and row["available"] in ("t", "f"):
            order = (row["source_file"].split("_")[1], row["source_file"])
            key = row["listing_id"], row["date"]
            nights[key] = max(nights.get(key, (order, False)), (order, row["available"] == "f"))
    booked = defaultdict(list)
    for (_, name), taken in nights.values():
        booked[name.split("_")[0]].append(taken)
    found = {(row.market, row.bedrooms): row for row in jobs.thirty_year_outlook(spark, folder).collect()}
    costs = {key: row for key, row in _costs(folder).items() if key[0] in steps and key[0] in booked}
    assert costs and found.keys() == costs.keys()
    random = np.random.default_rng(5)
    for market in {key[0] for key in costs}:
        draws = random.choice(np.array(steps[market]), size=(29, 2 * ownership.COURSES))
        totals = 1 + np.cumprod(draws, axis=0).sum(axis=0)
        for key in (key for key in costs if key[0] == market):
            row, first = found[key], 365 * costs[key][0] * statistics.fmean(booked[market])
            assert (row.first_year, row.cost) == pytest.approx((first, 360 * costs[key][3]), rel=1e-9)
            assert abs(row.chance - np.mean(first * totals >= row.cost)) < 0.01
            for value, part in ((row.low, 0.1), (row.middle, 0.5), (row.high, 0.9)):
                assert np.mean(first * totals < value * (1 - 1e-4)) < part + 0.01 and np.mean(first * totals <= value * (1 + 1e-4)) > part - 0.01


def test_steps_that_are_always_equal():
    totals = ownership.simulated_totals(np.array([2.0]), np.array([7]), 30, 1)
    assert totals[0] == totals[-1] == 2**30 - 1


def _overdue(rows, days=45):
    """From (file name, landing time) pairs."""
    news, end = defaultdict(dict), max(landed for _, landed in rows)
    for name, landed in set(rows):
        market, text = (name.split("_") + [""])[:2]
        try:
            date = dt.date.fromisoformat(text) if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
        except ValueError:
            date = None
        if date:
            news[market][landed] = max(date, news[market].get(landed, date))
    expected = set()
    for market, found in news.items():
        updates = []
        for landed, date in sorted(found.items()):
            if not updates or date > updates[-1][0]:
                updates.append((date, landed))
        for (date, landed), after in zip(updates, [one[1] for one in updates[1:]] + [None]):
            if (after or end) > landed + dt.timedelta(days):
                expected.add((market, date, landed, landed + dt.timedelta(days), after))
    return expected


def _land(spark, rows, landing):
    spark.createDataFrame(rows, "source_file string, landed_at timestamp").coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("cuts", [(), (3,), (1, 2, 5, 6, 9)])
def test_overdue_markets_however_the_files_are_split(spark, tmp_path, cuts):
    day = lambda number, **more: dt.datetime(2019, 1, 1, 12) + dt.timedelta(number, **more)
    # Made-up landings: a late older file, an update after exactly 45 days, one a second later, names without a date.
    rows = [("a_2019-01-01_x", day(0)), ("b_2019-01-01_x", day(0)), ("a_2018-12-01_x", day(10)), ("c_2019-02-01_x", day(40)),
            ("a_2019-02-01_x", day(45)), ("b_2019-03-01_x", day(45, seconds=1)), ("b_2019-02-30_x", day(60)), ("c_2019-01-01_x", day(80)),
            ("a_2019-03-01_x", day(100)), ("nodate", day(145)), ("nodate", day(145, seconds=1))]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = spark.createDataFrame([], "source_file string, landed_at timestamp").schema
    for start, stop in zip((0, *cuts), (*cuts, len(rows))):
        _land(spark, rows[start:stop] * 2, landing)
        arrivals.overdue_stream(spark, landing, schema, out, str(tmp_path / "checkpoint"))
        found = [tuple(row) for row in arrivals.overdue_markets(spark, out).collect()]
        assert set(found) == _overdue(rows[:stop]) and len(found) == len(set(found))
    assert {row[0] for row in found} == {"a", "b", "c"}


def test_rows_without_a_landing_time_are_no_news(spark):
    # Made-up file names; the second has no landing time.
    rows = spark.createDataFrame([("a_2019-01-01_x", dt.datetime(2019, 1, 2)), ("a_2019-02-01_x", None)], "source_file string, landed_at timestamp")
    assert [row.snapshot_date for row in arrivals.arrivals(rows).collect()] == [dt.date(2019, 1, 1)]

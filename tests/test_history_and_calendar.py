"""Listing histories, nights, subtotals and spellings against plain Python over whole tables and made-up rows."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import re
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from staycost.operators import history, spelling, supply
from staycost.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _rows(folder, name, columns):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def _date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None
    except ValueError:
        return None


def _file_date(name):
    return _date((name.split("_") + ["", ""])[1])


def _price(text, commas=True):
    text = re.sub("[$,]" if commas else "[$]", "", text or "").strip()
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def _bedrooms(text):
    try:
        return int(Decimal((text or "").strip()).quantize(Decimal(1), ROUND_HALF_UP))
    except ArithmeticError:
        return None


def _versions(rows):
    """The history of every listing, from rows as dictionaries."""
    seen = defaultdict(dict)
    for row in sorted(rows, key=lambda row: row["source_file"]):
        if date := _file_date(row["source_file"]):
            seen[row["id"]][date] = (row["host_id"], row["room_type"], _bedrooms(row["bedrooms"]), _price(row["price"]))
    out = []
    for number, states in seen.items():
        versions = []
        for date, state in sorted(states.items()):
            if versions and versions[-1][1] == state:
                versions[-1][2] += 1
            else:
                versions.append([date, state, 1])
        ends = [version[0] for version in versions[1:]] + [None]
        out += [(number, start, end, *state, n) for (start, state, n), end in zip(versions, ends)]
    return sorted(out, key=lambda row: row[:2])


def test_history_of_all_listings(spark, folder):
    rows = _rows(folder, "listing_snapshots", ["source_file", "id", "host_id", "room_type", "bedrooms", "price"])
    assert sorted((tuple(row) for row in jobs.listing_history(spark, folder).collect()), key=lambda row: row[:2]) == _versions(rows)


def test_history_with_returning_values_gaps_and_files_of_one_date(spark):
    columns = ["source_file", "id", "host_id", "room_type", "bedrooms", "price"]
    made = [("a_2019-01-01_x.csv", 1, 5, "r", "2", "$10.00"), ("a_2019-01-01_x.csv", 1, 5, "r", "2", "$10.00"),
            ("a_2019-03-01_x.csv", 1, 5, "r", "2.0", "10"), ("a_2019-04-01_x.csv", 1, 5, "r", "2", "$11.00"),
            ("a_2019-05-01_x.csv", 1, 5, "r", "2", "$10.00"), ("b_2019-05-01_x.csv", 1, 5, None, None, None),
            ("a_2019-06-01_x.csv", 1, 5, None, "none", ""), ("nodate.csv", 1, 9, "r", "1", "1"), ("a_2019-02-30_x.csv", 2, 9, "r", "1", "1"),
            ("a_2020-01-01_x.csv", 3, None, None, None, None)]
    table = spark.createDataFrame(made, "source_file string, id long, host_id long, room_type string, bedrooms string, price string")
    found = sorted((tuple(row) for row in history.listing_history(table).collect()), key=lambda row: row[:2])
    assert found == _versions([dict(zip(columns, row)) for row in made])
    assert [row[-1] for row in found] == [2, 1, 2, 1]


def _nights(folder):
    """The row that counts for each night of 2019: booked and price."""
    latest = {}
    for row in _rows(folder, "listing_calendar", None):
        night, made = _date(row["date"]), _file_date(row["source_file"])
        if night and night.year == 2019 and made and row["available"] in ("t", "f"):
            order = (made, row["source_file"])
            if order >= latest.get((row["listing_id"], night), (order,))[0]:
                latest[row["listing_id"], night] = (order, row["available"] == "f", _price(row["price"]))
    return {key: value[1:] for key, value in latest.items()}


def _groups(spark, folder):
    """Listings of each city and bedroom count, by the rule of the listing-weighted rates."""
    groups = defaultdict(set)
    cities = {row.raw_city: row.city for row in jobs.normalized_city_map(spark, folder).collect() if row.kept}
    for row in _rows(folder, "listing_snapshots", ["source_file", "id", "city", "bedrooms", "price"]):
        if re.match("[^_]*_2019-[0-9]+", row["source_file"]) and row["city"] in cities and _price(row["price"], False) is not None:
            groups[cities[row["city"]], _bedrooms(row["bedrooms"])].add(row["id"])
    return groups


def _close(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1, abs(a), abs(b)))


def _same(found, expected):
    key = lambda row: tuple(str(value) for value in row if not isinstance(value, float))
    found, expected = sorted(map(tuple, found), key=str), sorted(expected, key=str)
    found.sort(key=key)
    expected.sort(key=key)
    assert [key(row) for row in found] == [key(row) for row in expected]
    assert all(_close(a, b) for one, two in zip(found, expected) for a, b in zip(one, two) if isinstance(a, float) or isinstance(b, float))


def test_coverage_by_booked_nights(spark, folder):
    nights, groups = defaultdict(list), _groups(spark, folder)
    for (listing, _), (booked, _) in _nights(folder).items():
        nights[listing].append(booked)
    expected = []
    for row in jobs.affordability(spark, folder).collect():
        monthly = [30 * sum(nights[one]) / len(nights[one]) for one in groups[row.city, row.bedrooms] if one in nights]
        mean = sum(monthly) / len(monthly) if monthly else None
        coverage = 100 * row.average * mean / row.monthly_mortgage if monthly and row.monthly_mortgage else None
        expected.append((row.state, row.bedrooms, row.city, row.average, row.monthly_mortgage, len(monthly), mean, coverage))
    assert any(row[5] for row in expected)
    _same(jobs.occupancy_adjusted_coverage(spark, folder).collect(), expected)


def test_monthly_cash_flow(spark, folder):
    ledger, groups = defaultdict(list), _groups(spark, folder)
    for (listing, night), (booked, price) in _nights(folder).items():
        if not booked or price is not None:
            ledger[listing, night.month].append(price if booked else None)
    expected = []
    for row in jobs.affordability(spark, folder).collect():
        for month in range(1, 13):
            nights = [price for one in groups[row.city, row.bedrooms] for price in ledger.get((one, month), ())]
            if nights:
                paid = [price for price in nights if price is not None]
                income = float(sum(paid)) / len(nights) * calendar.monthrange(2019, month)[1]
                net = None if row.monthly_mortgage is None else income - row.monthly_mortgage
                expected.append((row.state, row.bedrooms, row.city, month, len(nights), len(paid), income, row.monthly_mortgage, net))
    assert expected
    _same(jobs.monthly_cash_flow(spark, folder).collect(), expected)


def test_markups_over_the_last_shown_price(spark, folder):
    asked, shown = {}, defaultdict(dict)
    for row in sorted(_rows(folder, "listing_calendar", None), key=lambda row: (str(_file_date(row["source_file"])), row["source_file"])):
        if _date(row["date"]) and _file_date(row["source_file"]):
            asked[row["listing_id"], _date(row["date"])] = _price(row["price"])
    for row in sorted(_rows(folder, "listing_snapshots", ["source_file", "id", "price"]), key=lambda row: row["source_file"]):
        if made := _file_date(row["source_file"]):
            shown[row["id"]][made] = _price(row["price"])
    expected = []
    for (listing, night), price in asked.items():
        day = max((day for day in shown[listing] if day < night), default=None)
        listed = shown[listing].get(day)
        expected.append((listing, night, day, price, listed, 100 * float(price - listed) / float(listed) if listed and price is not None else None))
    _same(jobs.night_price_markups(spark, folder).collect(), expected)


def test_prices_of_every_level(spark, folder):
    rows = {}
    for row in _rows(folder, "listing_snapshots", ["source_file", "id", "bedrooms", "room_type", "price"]):
        if re.match("[^_]*_2019-[0-9]+", row["source_file"]):
            rows[row["source_file"], row["id"]] = (row["source_file"].split("_")[0], _bedrooms(row["bedrooms"]), row["room_type"], _price(row["price"]))
    groups = defaultdict(list)
    names = ("market", "bedrooms", "room_type")
    for (_, listing), (*values, price) in rows.items():
        for mask in range(8):
            used = [bool(mask >> at & 1) for at in range(3)]
            level = ",".join(name for name, use in zip(names, used) if use) or "all"
            groups[level, *(value if use else None for value, use in zip(values, used))].append((listing, price))
    expected = []
    for key, found in groups.items():
        prices = [price for _, price in found if price is not None]
        expected.append((*key, len(found), len({listing for listing, _ in found}), len(prices), float(sum(prices)) / len(prices) if prices else None,
                         float(statistics.median(prices)) if prices else None))
    _same(jobs.price_drilldown(spark, folder).collect(), expected)


def test_supply_of_the_trailing_year(spark, folder):
    ids = defaultdict(lambda: (set(), set()))
    for row in _rows(folder, "listing_snapshots", ["source_file", "id", "host_id"]):
        if found := re.match("([^_]*)_([0-9]+)-([0-9]+)", row["source_file"]):
            listings, hosts = ids[found[1], int(found[2]) * 12 + int(found[3])]
            listings.add(row["id"])
            hosts.update([row["host_id"]] if row["host_id"] is not None else [])
    found = jobs.trailing_year_supply(spark, folder).collect()
    assert len(found) == len(ids)
    for row in found:
        at = row.year * 12 + row.month
        for number, part in ((row.listings, 0), (row.hosts, 1)):
            exact = len(set().union(*(ids[row.market, month][part] for month in range(at - 11, at + 1) if (row.market, month) in ids)))
            assert abs(number - exact) <= 0.02 * exact


def test_sketches_of_many_ids_stay_close(spark):
    rows = spark.range(600_000).selectExpr("concat('m_2019-0', 1 + id % 3, '-01_x.csv') AS source_file", "id % 500000 AS id", "id % 90000 AS host_id")
    last = supply.trailing_supply(supply.monthly_summaries(rows)).where("month = 3").first()
    assert abs(last.listings - 500_000) <= 10_000 and abs(last.hosts - 90_000) <= 1_800


def _misspellings(cities):
    """Every pair of a state's spellings compared."""
    sizes = Counter((state.strip().upper(), city.strip().lower()) for state, city in cities if state is not None and city is not None)
    sizes = {key: n for key, n in sizes.items() if any(map(str.isalpha, key[1]))}

    def edits(text):
        """Each text with one character taken out, as a pair of its parts."""
        return {(text[:at], text[at + 1 :]) for at in range(len(text))}

    def close(a, b):
        if a == b or any(one + two == b for one, two in edits(a)) or any(one + two == a for one, two in edits(b)) or edits(a) & edits(b):
            return True
        return len(a) == len(b) and any(a[:at] + a[at + 1] + a[at] + a[at + 2 :] == b for at in range(len(a) - 1))

    folded = {key: spelling.without_marks(key[1]) for key in sizes}
    near = {key: [other for other in sizes if other[0] == key[0] and other != key and sizes[other] >= 10 * n and close(folded[key], folded[other])]
            for key, n in sizes.items() if len(key[1]) >= 5}
    near = {key: others for key, others in near.items() if others}
    return {(*key, sizes[key], min(((-sizes[other], other[1]) for other in others if other not in near), default=(0, None))[1])
            for key, others in near.items()}


def test_misspelled_cities(spark, folder):
    rows = [(row["state"], row["city"]) for row in _rows(folder, "listing_snapshots", ["state", "city"])]
    assert {tuple(row) for row in jobs.misspelled_cities(spark, folder).collect()} == _misspellings(rows)


def test_planted_misspellings(spark):
    # Made-up spellings of each kind of error, and a chain whose middle is a misspelling itself.
    rows = [("CA", "Lakemont")] * 1000 + [("ca ", name) for name in
            ("Lakemnot", "lakemon", "lakemontt", "LAKEMÔNT", "lakemunt", "kalemont", "lak emont", "Lak")] + [("OR", "lakemunt"), (None, "lakemunt"), ("CA", "12345")]
    rows += [("CA", "lakemonts")] * 50 + [("CA", "lakemontsy")] * 2 + [("CA", None)]
    found = {tuple(row) for row in spelling.misspelled_cities(spark.createDataFrame(rows, "state string, city string")).collect()}
    assert found == _misspellings(rows)
    assert ("CA", "lakemnot", 1, "lakemont") in found and ("CA", "lakemontsy", 2, None) in found and len(found) == 8

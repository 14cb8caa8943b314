"""The lasting store: save rules, versions and stopped writes; and the yearly runs over it."""

from __future__ import annotations

import os

import pytest

from staycost.plans import jobs
from staycost.sources.table_store import TableExists, TableStore


def _rows(spark, values):
    return spark.createDataFrame(values, "file string, n int")


def _read(store, name="t"):
    return sorted((tuple(row) for row in store.read(name).collect()), key=str)


def test_save_rules(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("t")
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.append("t", _rows(spark, [("a", 1)]))
    store.append("t", _rows(spark, [("a", 1)]))
    assert _read(store) == [("a", 1), ("a", 1)]
    with pytest.raises(TableExists):
        store.create("t", _rows(spark, [("b", 2)]))
    store.replace("t", store.read("t").limit(1))
    assert _read(TableStore(spark, str(tmp_path))) == [("a", 1)]  # another run finds the table
    store.create("empty", _rows(spark, []))
    assert _read(store, "empty") == [] and store.read("empty").columns == ["file", "n"]


def test_replaced_groups_and_those_that_stay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace_groups("t", _rows(spark, [("a", 1), ("a", 2), ("b", 1), (None, 5)]), "file", partition_by=("n",))
    before = store.read("t")
    store.replace_groups("t", _rows(spark, [("a", 7), (None, 6)]), "file", partition_by=("n",))
    store.replace_groups("t", _rows(spark, []), "file", partition_by=("n",))
    assert _read(store) == [("a", 7), ("b", 1), (None, 6)]
    assert before.count() == 4  # a reader that began before


def test_a_stopped_write_changes_nothing(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", _rows(spark, [("a", 1)]))

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_publish", stop)
        with pytest.raises(RuntimeError):
            store.replace("t", _rows(spark, [("a", 2)]))
    assert _read(store) == [("a", 1)]
    # Of two runs that change a table at once, the later one fails.
    with monkeypatch.context() as patched:
        patched.setattr(store, "_latest", lambda name: (0, {"writes": [], "key": None}))
        with pytest.raises(Exception):
            store.replace("t", _rows(spark, [("a", 3)]))
    assert _read(store) == [("a", 1)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_yearly_runs(spark, folder):
    log = {(row.run, row.table_name): (row.year, row.action, row.rows) for row in jobs.yearly_store_runs(spark, folder).collect()}
    assert len(log) == 24
    every = jobs.snapshot_rates_all_years(spark, folder).groupBy("year").count().collect()
    rates = {row["year"]: row["count"] for row in every}
    cleaned = {year: jobs.listings.clean_listings(jobs._listings(spark, folder), year).count() for year in (2018, 2019, 2020)}
    rows = lambda table: [log[run, table][2] for run in (1, 2, 3, 4)]
    assert [log[run, "affordability"][:2] for run in (1, 2, 3, 4)] == [
        (2018, "created"), (2019, "refused"), (2019, "refused"), (2020, "refused")]
    assert len(set(rows("affordability"))) == 1
    a, b, c = (cleaned[year] for year in (2018, 2019, 2020))
    assert rows("clean_listings") == [a, a + b, a + b, a + b + c]
    a, b, c = (rates.get(year, 0) for year in (2018, 2019, 2020))
    assert rows("snapshot_rates") == [a, a + b, a + 2 * b, a + 2 * b + c]
    assert rows("annual_rate") == [1, 2, 3, 4]
    homes = rows("state_home_values")
    assert homes == [homes[0] * run for run in (1, 2, 3, 4)]


def test_dashboard_answers(spark, folder):
    table = [row.asDict() for row in jobs.affordability(spark, folder).collect()]
    expected = []
    for state, city in {(row["state"], row["city"]) for row in table}:
        for bedrooms in {row["bedrooms"] for row in table}:
            found = [row for row in table if (row["state"], row["city"], row["bedrooms"]) == (state, city, bedrooms)]
            expected += [(state, bedrooms, city, True, row["average"], row["monthly_mortgage"], row["coverage_pct"]) for row in found]
            expected += [] if found else [(state, bedrooms, city, False, None, None, None)]
    assert sorted(map(str, expected)) == sorted(str(tuple(row)) for row in jobs.dashboard_answers(spark, folder).collect())


def test_options_and_lookups_answer_from_a_lasting_store(spark, folder, tmp_path):
    expected = {row.state for row in jobs.affordability(spark, folder).collect()}
    spark.conf.set(jobs.STORE_SETTING, str(tmp_path / "store"))
    try:
        assert {row.state for row in jobs.affordability(spark, folder).collect()} == expected
        # The input tables are not needed any more.
        assert {row.state for row in jobs.state_options(spark, "nowhere").collect()} == expected
        assert jobs.dashboard_answers(spark, "nowhere").count() > 0
        with pytest.raises(TableExists):
            jobs.affordability(spark, folder)
        once = jobs.clean_listings(spark, folder).count()
        assert jobs.clean_listings(spark, folder).count() == once
        rates = jobs.annual_rate(spark, folder).count()
        assert jobs.annual_rate(spark, folder).count() == rates + 1
    finally:
        spark.conf.unset(jobs.STORE_SETTING)

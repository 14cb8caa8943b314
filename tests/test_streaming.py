"""Stream jobs over files landed in a fresh folder: retries and restarts count every file once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staycost.operators import report
from staycost.operators.affordability import affordability
from staycost.operators.listings import city_rates, clean_listings, snapshot_rates
from staycost.sources.table_store import TableStore
from staycost.streaming.listing_stream import (
    affordability_incremental_stream, city_rates_upsert_stream, clean_listings_stream, compact_snapshot_rates, read_snapshot_rates,
    snapshot_rates_stream,
)
from tests.compare import normalized

SCHEMA = ("source_file string, id long, neighbourhood string, city string, state string, "
          "smart_location string, bedrooms string, price string")

# Made-up snapshot files; each list is one file as it lands.
FILES = [
    [("lakemont_2019-01-01_listings.csv", 1, "n", "Lakemont", "CA", "x", "2", "$100.00"),
     ("lakemont_2019-01-01_listings.csv", 2, "n", " lakemont", "ca", "x", "2.0", "$150.00"),
     ("lakemont_2019-01-01_listings.csv", 2, "n", " lakemont", "ca", "x", "2.0", "$150.00")],
    [("ashby_2019-02-01_listings.csv", 3, "n", "Ashby", "OR", "x", "1", "$80.00"),
     ("ashby_2019-02-01_listings.csv", 4, "n", "Ashby/East", "OR", "x", "1", "$90.00")],
    [("lakemont_2019-03-01_listings.csv", 5, "n", "LAKEMONT", "CA", "x", "2", " $1,000.00 "),
     ("lakemont_2019-03-01_listings.csv", 6, "n", "Lakemont", "CA", "x", "2", "$130.00"),
     ("lakemont_2018-12-01_listings.csv", 7, "n", "Lakemont", "CA", "x", "2", "$999.00")],
]


def _all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], SCHEMA)


def _land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _streams(spark, run, schema, homes=None):
    """Run the rate streams over whatever has landed."""
    landing = os.path.join(run, "landing")
    city_rates_upsert_stream(spark, landing, schema, TableStore(spark, os.path.join(run, "cities")), os.path.join(run, "ck2"))
    if homes is not None:
        affordability_incremental_stream(spark, landing, schema, homes, TableStore(spark, os.path.join(run, "store")), os.path.join(run, "ck3"))


def _expected_cities(spark):
    return normalized(report(city_rates(snapshot_rates(clean_listings(_all_rows(spark))))).collect())


def test_stop_and_restart(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, schema = os.path.join(run, "landing"), spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, FILES[0])
    clean_listings_stream(spark, landing, schema, os.path.join(run, "clean"), os.path.join(run, "ck1"))
    _streams(spark, run, schema)
    for rows in FILES[1:]:
        _land(spark, landing, rows)
    clean_listings_stream(spark, landing, schema, os.path.join(run, "clean"), os.path.join(run, "ck1"))
    _streams(spark, run, schema)
    _streams(spark, run, schema)  # nothing new landed: a further run changes nothing

    cleaned = spark.read.parquet(os.path.join(run, "clean")).select(*clean_listings(_all_rows(spark)).columns)
    assert normalized(cleaned.collect()) == normalized(clean_listings(_all_rows(spark)).collect())
    assert normalized(report(TableStore(spark, os.path.join(run, "cities")).read("city_rates")).collect()) == _expected_cities(spark)


def test_first_batch_of_another_year_and_files_split_over_batches(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, schema = os.path.join(run, "landing"), spark.createDataFrame([], SCHEMA).schema
    homes = spark.createDataFrame([("CA", 2, 250000.0), ("OR", 1, 90000.0)], "state string, bedrooms int, house_average double").select(
        "state", "bedrooms", F.col("house_average").cast("decimal(20,1)").alias("house_average"))
    rows = [row for file in FILES for row in file]
    _land(spark, landing, [row for row in rows if "_2018-" in row[0]])
    _streams(spark, run, schema, homes)
    assert TableStore(spark, os.path.join(run, "store")).read("affordability").count() == 0
    rest = [row for row in rows if "_2018-" not in row[0]]
    for part in (rest[::2], rest[1::2]):  # every snapshot file comes in two batches
        _land(spark, landing, part)
        _streams(spark, run, schema, homes)
    assert normalized(report(TableStore(spark, os.path.join(run, "cities")).read("city_rates")).collect()) == _expected_cities(spark)
    expected = report(affordability(city_rates(snapshot_rates(clean_listings(_all_rows(spark)))), homes))
    assert normalized(TableStore(spark, os.path.join(run, "store")).read("affordability").collect()) == normalized(expected.collect())


def test_a_batch_that_stopped_at_any_point_is_counted_once(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, schema = os.path.join(run, "landing"), spark.createDataFrame([], SCHEMA).schema
    publish, replace = TableStore._publish, TableStore.replace
    for rows, broken in zip(FILES, ("replace", "_publish", None)):
        _land(spark, landing, rows)

        def stop(*_):
            raise RuntimeError("stopped for the test")

        if broken:
            monkeypatch.setattr(TableStore, broken, stop)
            with pytest.raises(Exception):
                _streams(spark, run, schema)
            monkeypatch.setattr(TableStore, "replace", replace)
            monkeypatch.setattr(TableStore, "_publish", publish)
        _streams(spark, run, schema)
    assert normalized(report(TableStore(spark, os.path.join(run, "cities")).read("city_rates")).collect()) == _expected_cities(spark)


def test_compacted_snapshot_rates_equal_the_batches(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, schema = os.path.join(run, "landing"), spark.createDataFrame([], SCHEMA).schema
    for rows in FILES:
        _land(spark, landing, rows)
        snapshot_rates_stream(spark, landing, schema, os.path.join(run, "rates"), os.path.join(run, "ck"))
    compacted = compact_snapshot_rates(spark, os.path.join(run, "rates"), TableStore(spark, os.path.join(run, "store")))
    expected = report(snapshot_rates(clean_listings(_all_rows(spark)))).collect()
    assert normalized(compacted.select(*expected[0].__fields__).collect()) == normalized(expected)
    assert normalized(read_snapshot_rates(spark, os.path.join(run, "rates")).collect()) == \
        normalized(compacted.collect())

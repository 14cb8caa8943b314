"""Plan shape, result order, and properties that must hold whatever the input layout."""

from __future__ import annotations

import contextlib
import io
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from staycost.functions.places import city_kept, normalize_city, raw_city_acceptable
from staycost.operators import quality
from staycost.operators.affordability import affordability
from staycost.operators.housing import home_value_row_means, state_home_values
from staycost.operators.listings import city_rates, clean_listings, snapshot_rates
from staycost.plans import jobs
from staycost.sources.tables import read_table
from tests.compare import normalized


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_affordability_broadcasts_home_values_and_stays_in_the_jvm(spark, small_dir):
    listings = read_table(spark, small_dir, "listing_snapshots")
    homes = read_table(spark, small_dir, "home_value_rows")
    table = affordability(city_rates(snapshot_rates(clean_listings(listings))),
                          state_home_values(home_value_row_means(homes)))
    plan = _plan(table)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_listing_scan_reads_only_needed_columns(spark, small_dir):
    df = snapshot_rates(clean_listings(read_table(spark, small_dir, "listing_snapshots")))
    plan = _plan(df)
    assert "description" not in plan and "host_id" not in plan


def test_year_reaches_the_scan(spark, small_dir):
    plan = _plan(clean_listings(read_table(spark, small_dir, "listing_snapshots"), 2019))
    assert "StringContains(source_file,2019)" in plan


@pytest.mark.parametrize("job, shuffles", [
    (quality.listing_lifecycle, 1), (quality.distinct_listings_approx, 1), (quality.market_month_counts, 3)])
def test_each_count_shuffles_partial_results_only(spark, small_dir, job, shuffles):
    plan = _plan(job(read_table(spark, small_dir, "listing_snapshots")))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == shuffles
    assert "Expand" not in plan and "description" not in plan


def test_distinct_listings_stay_close_when_there_are_many(spark):
    # Made up for the test: 60,000 listings, each in two files of one year.
    rows = spark.range(120_000).select(
        F.concat(F.lit("town_2019-0"), F.col("id") % 2 + 1, F.lit("-05_listings.csv")).alias("source_file"),
        F.floor(F.col("id") / 2).alias("id"))
    (row,) = quality.distinct_listings_approx(rows.repartition(5)).collect()
    assert abs(row.listings - 60_000) <= 0.02 * 60_000


def test_city_rates_sorted_order(spark, mid_dir):
    rows = jobs.city_rates_sorted(spark, mid_dir).collect()
    keys = [(r.city.encode("utf-8"), -1 if r.bedrooms is None else r.bedrooms) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == jobs.city_rates(spark, mid_dir).count()


def test_home_value_order_and_preview(spark, mid_dir):
    rows = jobs.state_home_values_sorted(spark, mid_dir).collect()
    keys = [("" if r.state is None else "\x01" + r.state, r.source_file) for r in rows]
    assert keys == sorted(keys)
    preview = jobs.home_values_preview(spark, mid_dir).collect()
    assert preview == rows[:20]


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    listings = read_table(spark, mid_dir, "listing_snapshots")
    one = city_rates(snapshot_rates(clean_listings(listings.coalesce(1))))
    many = city_rates(snapshot_rates(clean_listings(listings.repartition(13, "id"))))
    shuffled = city_rates(snapshot_rates(clean_listings(listings.orderBy(F.rand(7)))))
    expected = normalized(one.collect())
    assert normalized(many.collect()) == expected
    assert normalized(shuffled.collect()) == expected


def test_city_normalization_properties(spark):
    rng = random.Random(11)
    alphabet = string.ascii_letters + string.digits + " /,-*(.'"
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "raw string")
    checked = df.select(
        "raw", normalize_city("raw").alias("once"), normalize_city(normalize_city("raw")).alias("twice"),
        city_kept("raw").alias("kept"), raw_city_acceptable("raw").alias("acceptable")).collect()
    for r in checked:
        assert r.once == r.twice                      # idempotent on ASCII text
        assert not r.kept or r.acceptable             # the character check implies the separator check
        if r.raw is None:
            assert r.kept is False

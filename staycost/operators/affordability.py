"""The affordability table: each city's nightly rate beside its state's home value.

City rates (one row per cleaned city and bedroom count) meet state home values (one row per
bedroom file and state) on ``(state, bedrooms)``. The home-value side is bounded by states times
bedroom files; Spark broadcasts it if its size in bytes allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycost.operators import sql_text
from staycost.functions.finance import (
    RATE_PCT, amortized_payment, coverage_pct, monthly_cost, property_tax, simple_interest_payment,
)
OUTPUT = ["state", "bedrooms", "city", "average", "house_average", "tax", "monthly_mortgage", "coverage_pct"]


def affordability(city_rates: DataFrame, state_values: DataFrame, rate_pct=RATE_PCT,
                  amortized: bool = False, nights: int = 1, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Property tax, monthly ownership cost and rental coverage per state, bedrooms and city.

    Rows pair on exact state text and equal bedrooms (NULL never matches). ``tax`` is the
    monthly tax rounded to 1 place; ``monthly_mortgage`` is the loan payment plus that rounded
    tax, rounded to 1 place; ``coverage_pct`` is ``100 × nights × average ÷ monthly_mortgage``.
    ``rate_pct`` may be a number or a Column; ``amortized`` switches to an annuity payment.
    ``source_file`` is not carried and each distinct row appears once. ``extra_keys`` (such as
    ``year``) are further join keys and lead the output.
    """
    keys = [*extra_keys, "state", "bedrooms"]
    homes = state_values.select(*keys, "house_average")
    joined = city_rates.select(*keys, "city", "average").join(homes, keys)
    tax = property_tax("house_average")
    with_tax = joined.withColumn("tax", tax)
    payment = (amortized_payment("house_average", rate_pct) if amortized
               else simple_interest_payment("house_average", rate_pct))
    monthly = monthly_cost(payment, F.col("tax"))
    with_cost = with_tax.withColumn("monthly_mortgage", monthly)
    out = with_cost.withColumn("coverage_pct", coverage_pct("average", "monthly_mortgage", nights))
    return out.select(*extra_keys, *OUTPUT).distinct()


def lookup(table: DataFrame, state: str | None, city: str | None, bedrooms: int | None) -> DataFrame:
    """The figures for one state, city and bedroom count; a miss or a NULL key gives no rows."""
    if state is None or city is None or bedrooms is None:
        return table.where(F.lit(False)).select("average", "monthly_mortgage", "coverage_pct")
    cond = (F.col("state") == F.lit(state)) & (F.col("city") == F.lit(city)) & (F.col("bedrooms") == F.lit(bedrooms))
    return table.where(cond).select("average", "monthly_mortgage", "coverage_pct")


def state_options(table: DataFrame) -> DataFrame:
    return table.select("state").distinct()


def bedroom_options(table: DataFrame) -> DataFrame:
    return table.select("bedrooms").distinct()


def city_options(table: DataFrame, state: str) -> DataFrame:
    return table.where(F.col("state") == F.lit(state)).select("city").distinct()


def dashboard_answers(table: DataFrame) -> DataFrame:
    """Every question that the options allow, with its answers.

    A question is a state, one of its cities and any bedroom count of the table. Each row of ``table`` that equals it
    is an answer; a question without one gives a single row with ``found`` false and no figures. ``table`` should
    be a stored table, as it is read several times.
    """
    # One row with all bedroom counts, which are few.
    counts = table.agg(F.collect_set("bedrooms").alias("counts"))
    cities = table.select("state", "city").distinct()
    questions = cities.crossJoin(F.broadcast(counts)).select("state", F.explode("counts").alias("bedrooms"), "city")
    answers = table.select("state", "bedrooms", "city", F.lit(True).alias("found"), "average", "monthly_mortgage", "coverage_pct")
    return questions.join(answers, ["state", "bedrooms", "city"], "left").withColumn("found", F.coalesce("found", F.lit(False)))


def top_coverage_cities(table: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the ``k`` city and bedroom rows with the highest coverage.

    Ties order by city, bedrooms, then monthly cost. A rank filter over ``row_number`` lets
    Spark keep only the top ``k`` rows per state in each task before the shuffle, so a state
    with many rows costs no more than one with few.
    """
    w = Window.partitionBy("state").orderBy(
        F.col("coverage_pct").desc(), F.col("city").asc(), F.col("bedrooms").asc(),
        F.col("monthly_mortgage").asc())
    ranked = table.where(F.col("coverage_pct").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("state", "rank", "city", "bedrooms", "coverage_pct")


def _affordability_sql(year: int = 2019, nights: int = 1, grid: bool = False, room_type: str | None = None) -> str:
    rows = sql_text.city_tenths_rows(year, snapshots=sql_text.snapshot_tenths(year, room_type=room_type))
    city = (f"SELECT city_n AS city, bedrooms_n AS bedrooms, "
            f"{sql_text.half_up_div('sum(tenths)', '10 * count(*)')} AS a, "
            "first(state ORDER BY source_file, raw_city NULLS FIRST, raw_bedrooms NULLS FIRST) AS state "
            f"FROM ({rows}) AS r GROUP BY city_n, bedrooms_n")
    homes = f"SELECT state, bedrooms, tenths AS h FROM ({sql_text.state_value_tenths(year)}) AS s"
    taxed = (f"SELECT c.state, c.bedrooms, c.city, c.a, v.h, {sql_text.half_up_div('v.h', '600')} AS tt "
             f"FROM ({city}) AS c JOIN ({homes}) AS v ON c.state = v.state AND c.bedrooms = v.bedrooms")
    if grid:
        # Rates 2.0 to 8.0 in steps of 0.5, in tenths of a percent: factor (1000 + r10) / 1000.
        rates = f"SELECT * FROM ({taxed}) AS t, (SELECT unnest(range(20, 85, 5)) AS r10) AS g"
        costed = (f"SELECT *, {sql_text.half_up_div('h * 7 * (1000 + r10) + tt * 3600000', '3600000')} AS mt "
                  f"FROM (SELECT DISTINCT * FROM ({rates}) AS x) AS t")
        return ("SELECT state, bedrooms, city, CAST(r10 AS DOUBLE) / 10 AS rate_pct, "
                "CAST(mt AS DOUBLE) / 10 AS monthly_mortgage, "
                f"CAST(CASE WHEN mt <> 0 THEN {sql_text.half_up_div('10000 * a', 'mt')} END AS DOUBLE) / 10 "
                f"AS coverage_pct FROM ({costed}) AS m")
    costed = f"SELECT *, {sql_text.half_up_div('h * 7231 + tt * 3600000', '3600000')} AS mt FROM ({taxed}) AS t"
    return ("SELECT DISTINCT state, bedrooms, city, CAST(a AS DOUBLE) AS average, "
            "CAST(h AS DOUBLE) / 10 AS house_average, CAST(tt AS DOUBLE) / 10 AS tax, "
            "CAST(mt AS DOUBLE) / 10 AS monthly_mortgage, "
            f"CAST(CASE WHEN mt <> 0 THEN {sql_text.half_up_div(f'{10000 * nights} * a', 'mt')} END AS DOUBLE) / 10 "
            "AS coverage_pct "
            f"FROM ({costed}) AS m")


# Reference SQL (DuckDB, over the input tables as views): the affordability table on scaled
# integers (tenths of a dollar), with the fixed 3.3% rate and 30% down (0.7 × 1.033 = 0.7231).
AFFORDABILITY_SQL = _affordability_sql()
AFFORDABILITY_NIGHTS_SQL = _affordability_sql(nights=30)
AFFORDABILITY_LOOKUP_SQL = (
    "SELECT average, monthly_mortgage, coverage_pct FROM (" + AFFORDABILITY_SQL + ") AS t "
    "WHERE state = 'CA' AND city = 'Lakemont' AND bedrooms = 2")
STATE_OPTIONS_SQL = "SELECT DISTINCT state FROM (" + AFFORDABILITY_SQL + ") AS t"
BEDROOM_OPTIONS_SQL = "SELECT DISTINCT bedrooms FROM (" + AFFORDABILITY_SQL + ") AS t"
CITY_OPTIONS_SQL = "SELECT DISTINCT city FROM (" + AFFORDABILITY_SQL + ") AS t WHERE state = 'CA'"
TOP_COVERAGE_CITIES_SQL = (
    "SELECT state, rank, city, bedrooms, coverage_pct FROM (SELECT state, city, bedrooms, coverage_pct, "
    "CAST(row_number() OVER (PARTITION BY state ORDER BY coverage_pct DESC, city, bedrooms, monthly_mortgage) "
    "AS INTEGER) AS rank FROM (" + AFFORDABILITY_SQL + ") AS t WHERE coverage_pct IS NOT NULL) AS r WHERE rank <= 3")
AFFORDABILITY_BY_YEAR_SQL = " UNION ALL ".join(
    f"SELECT {y} AS year, * FROM ({_affordability_sql(y)}) AS t{y}" for y in (2018, 2019, 2020))
RATE_SENSITIVITY_GRID_SQL = _affordability_sql(grid=True)
AFFORDABILITY_ENTIRE_HOMES_SQL = _affordability_sql(room_type="Entire home/apt")

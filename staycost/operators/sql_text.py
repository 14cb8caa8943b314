"""DuckDB text fragments shared by the reference SQL constants of the operator modules.

The reference SQL states each report's result independently of Spark: means are computed on
scaled integers and rounded half up with integer division, so they match exact decimals.
"""

from __future__ import annotations


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def half_up_div(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero to an integer (den > 0)."""
    return (f"(CASE WHEN ({num}) >= 0 THEN (2*({num}) + ({den})) // (2*({den})) "
            f"ELSE -((2*(-({num})) + ({den})) // (2*({den}))) END)")


def price_value(price: str = "price", strip_commas: bool = False) -> str:
    chars = "[$,]" if strip_commas else r"\$"
    t = trim_ws(f"regexp_replace({price}, '{chars}', '', 'g')")
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def snap_year(name: str = "source_file") -> str:
    return f"TRY_CAST(split_part(split_part({name}, '_', 2), '-', 1) AS INTEGER)"


def snap_month(name: str = "source_file") -> str:
    return f"TRY_CAST(split_part(split_part({name}, '_', 2), '-', 2) AS INTEGER)"


def snap_market(name: str = "source_file") -> str:
    return f"split_part({name}, '_', 1)"


def snap_date(name: str = "source_file") -> str:
    part = f"split_part({name}, '_', 2)"
    return f"(CASE WHEN regexp_full_match({part}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({part} AS DATE) END)"


def initcap(x: str) -> str:
    """Each space-separated word with an upper-case first letter and the rest lower case."""
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"


def kept_city(raw: str = "city") -> str:
    seps = " AND ".join(f"NOT contains({raw}, '{s}')" for s in ["/", ",", "-", "*", "("])
    return f"({raw} IS NOT NULL AND {seps} AND NOT regexp_matches({initcap(f'ltrim({raw}, chr(32))')}, '[^0-9A-Za-z]'))"


def bedrooms_int(raw: str = "bedrooms") -> str:
    return f"CAST(round(TRY_CAST({trim_ws(raw)} AS DECIMAL(24,6)), 0) AS INTEGER)"


def clean_listings(year: int = 2019, room_type: str | None = None) -> str:
    only = f" AND room_type = '{room_type}'" if room_type else ""
    return (f"SELECT source_file, id, neighbourhood, city, state, smart_location, bedrooms, price, "
            f"{snap_year()} AS year, {snap_month()} AS month FROM listing_snapshots "
            f"WHERE {snap_year()} = {year} AND {snap_month()} IS NOT NULL{only}")


def snapshot_tenths(year: int = 2019, strip_commas: bool = False, room_type: str | None = None) -> str:
    """Snapshot groups with the mean price in tenths of a dollar (an integer)."""
    pv = price_value("price", strip_commas)
    cents = f"CAST({pv} * 100 AS HUGEINT)"
    return (f"SELECT source_file, city, bedrooms, month, "
            f"{half_up_div(f'sum({cents})', f'10 * count({pv})')} AS tenths, "
            f"first(state ORDER BY id) AS state "
            f"FROM ({clean_listings(year, room_type)}) AS c GROUP BY source_file, city, bedrooms, month "
            f"HAVING count({pv}) > 0")


def city_spaced(raw: str = "city") -> str:
    return f"regexp_replace(rtrim({initcap(f'ltrim({raw}, chr(32))')}, chr(32)), ' {{2,}}', ' ', 'g')"


def kept_city_spaced(raw: str = "city") -> str:
    seps = " AND ".join(f"NOT contains({raw}, '{s}')" for s in ["/", ",", "-", "*", "("])
    return f"({raw} IS NOT NULL AND {seps} AND NOT regexp_matches({city_spaced(raw)}, '[^0-9A-Za-z ]'))"


def city_tenths_rows(year: int = 2019, allow_spaces: bool = False, snapshots: str | None = None) -> str:
    """Kept snapshot rows with the normalized city and whole bedrooms."""
    city_n = city_spaced() if allow_spaces else initcap("ltrim(city, chr(32))")
    kept = kept_city_spaced() if allow_spaces else kept_city()
    return (f"SELECT {city_n} AS city_n, {bedrooms_int()} AS bedrooms_n, tenths, state, source_file, month, "
            f"city AS raw_city, bedrooms AS raw_bedrooms FROM ({snapshots or snapshot_tenths(year)}) AS s "
            f"WHERE {kept}")


def city_rates(year: int = 2019, allow_spaces: bool = False, drop_numeric: bool = False,
               by_state: bool = False, by_month: bool = False, strip_commas: bool = False) -> str:
    keys = ["city_n", "bedrooms_n"] + (["state"] if by_state else []) + (["month"] if by_month else [])
    where = "WHERE NOT regexp_full_match(city_n, '[0-9]+')" if drop_numeric else ""
    state = "state" if by_state else (
        "first(state ORDER BY source_file, raw_city NULLS FIRST, raw_bedrooms NULLS FIRST) AS state")
    month = "month, " if by_month else ""
    return (f"SELECT city_n AS city, bedrooms_n AS bedrooms, {month}"
            f"CAST({half_up_div('sum(tenths)', '10 * count(*)')} AS DOUBLE) AS average, {state} "
            f"FROM ({city_tenths_rows(year, allow_spaces, snapshot_tenths(year, strip_commas))}) AS r {where} "
            f"GROUP BY {', '.join(keys)}")


def row_mean_tenths(year: int = 2019, skip_nulls: bool = False) -> str:
    """Home-value rows with a metro and their yearly mean in tenths of a dollar."""
    cols = [f"m_{year}_{m:02d}" for m in range(1, 13)]
    values = [f"CAST(TRY_CAST({trim_ws(c)} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)" for c in cols]
    if skip_nulls:
        total = " + ".join(f"coalesce({v}, 0)" for v in values)
        count = " + ".join(f"CAST({v} IS NOT NULL AS INTEGER)" for v in values)
        mean = f"CASE WHEN ({count}) > 0 THEN {half_up_div(f'({total}) * 10', f'({count}) * 1000000')} END"
    else:
        mean = half_up_div(f"({' + '.join(values)}) * 10", str(len(cols) * 1000000))
    return (f"SELECT source_file, RegionID, State AS state, Metro AS city, "
            f"TRY_CAST(split_part(split_part(source_file, '_', 3), '.', 1) AS INTEGER) AS bedrooms, "
            f"{mean} AS tenths FROM home_value_rows WHERE Metro IS NOT NULL")


def state_value_tenths(year: int = 2019, skip_nulls: bool = False) -> str:
    return (f"SELECT source_file, state, bedrooms, "
            f"CASE WHEN count(tenths) > 0 THEN {half_up_div('sum(tenths)', 'count(tenths)')} END AS tenths "
            f"FROM ({row_mean_tenths(year, skip_nulls)}) AS r GROUP BY source_file, state, bedrooms")

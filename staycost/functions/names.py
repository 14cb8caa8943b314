"""Facts encoded in file names and link paths.

Listing snapshot files are named ``<market>_<YYYY-MM-DD>_listings.csv``; home-value files are
named ``City_Value_<bedrooms>.csv``; dataset links end in
``/<country>/<state>/<market>/<YYYY-MM-DD>/data/<file>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycost.functions.numbers import as_column

# Exactly four digits, a dash, two digits, a dash, two digits: the only date text accepted.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def snapshot_part(name: Column | str) -> Column:
    """The second ``_``-separated part of a snapshot file name (the date text); '' if absent."""
    return F.split_part(as_column(name), F.lit("_"), F.lit(2))


def snapshot_market(name: Column | str) -> Column:
    """The first ``_``-separated part of a snapshot file name."""
    return F.split_part(as_column(name), F.lit("_"), F.lit(1))


def snapshot_year(name: Column | str) -> Column:
    """Year of a snapshot file as an integer: first ``-`` field of the date part, NULL if not an integer."""
    return F.split_part(snapshot_part(name), F.lit("-"), F.lit(1)).try_cast("int")


def snapshot_month(name: Column | str) -> Column:
    """Month of a snapshot file as an integer: second ``-`` field of the date part, NULL if not an integer."""
    return F.split_part(snapshot_part(name), F.lit("-"), F.lit(2)).try_cast("int")


def snapshot_date(name: Column | str) -> Column:
    """Date part of a snapshot file name as a DATE; NULL unless it is a valid ``YYYY-MM-DD`` date."""
    part = snapshot_part(name)
    return F.when(part.rlike(DATE_TEXT), F.try_to_date(part, "yyyy-MM-dd"))


def home_value_bedrooms(name: Column | str) -> Column:
    """Bedroom count of a home-value file: third ``_`` part up to its first ``.``, as an integer.

    ``City_Value_3.csv`` gives 3; ``City_Value_All.csv`` gives NULL.
    """
    third = F.split_part(as_column(name), F.lit("_"), F.lit(3))
    return F.split_part(third, F.lit("."), F.lit(1)).try_cast("int")


def path_segment(href: Column | str, position: int) -> Column:
    """Segment of a link split on ``/`` (empty segments count), counted from the end when
    ``position`` is negative; NULL when the segment does not exist."""
    return F.try_element_at(F.split(as_column(href), "/", -1), F.lit(position))


def segment_count(href: Column | str) -> Column:
    return F.size(F.split(as_column(href), "/", -1))


def snapshot_file_name(market: Column | str, date_text: Column | str, file: Column | str) -> Column:
    """Storage name of a downloaded archive: ``market_date_file`` with the file's last three
    characters (``.gz``) cut, e.g. ``lakemont_2019-03-01_listings.csv``."""
    f = as_column(file)
    return F.concat_ws(
        "_", as_column(market), as_column(date_text),
        F.substring(f, F.lit(1), F.greatest(F.length(f) - 3, F.lit(0))),
    )

"""Cleaning of place names and room counts as the hosts typed them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycost.functions.numbers import as_column

# Characters that disqualify a raw city spelling: it names several places or carries a note.
CITY_SEPARATORS = ["/", ",", "-", "*", "("]


def normalize_city(raw: Column | str) -> Column:
    """Leading spaces removed, then each space-separated word capitalized with the rest
    lower case; trailing spaces stay. ``'  mcALLEN'`` gives ``'Mcallen'``."""
    return F.initcap(F.ltrim(as_column(raw)))


def normalize_city_spaced(raw: Column | str) -> Column:
    """As ``normalize_city``, and trailing spaces removed and inner runs of spaces made single."""
    return F.regexp_replace(F.rtrim(normalize_city(raw)), " {2,}", " ")


def raw_city_acceptable(raw: Column | str) -> Column:
    """False for NULL or for a spelling holding any of ``/ , - * (``."""
    c = as_column(raw)
    ok = c.isNotNull()
    for token in CITY_SEPARATORS:
        ok = ok & ~c.contains(token)
    return ok


def city_kept(raw: Column | str) -> Column:
    """Whether the rate jobs keep a raw city: acceptable raw text whose normalized form holds
    only ASCII letters and digits (so multi-word names and accents drop)."""
    return F.coalesce(raw_city_acceptable(raw) & ~normalize_city(raw).rlike("[^0-9A-Za-z]"), F.lit(False))


def city_kept_spaced(raw: Column | str) -> Column:
    """As ``city_kept``, but single spaces between words are accepted."""
    return F.coalesce(
        raw_city_acceptable(raw) & ~normalize_city_spaced(raw).rlike("[^0-9A-Za-z ]"), F.lit(False)
    )


def is_digits(city: Column | str) -> Column:
    """True for names made only of digits, such as postal codes typed as cities."""
    return as_column(city).rlike("^[0-9]+$")


def normalize_bedrooms(raw: Column | str) -> Column:
    """Bedroom text (``'2'`` or ``'2.0'``) to an integer rounded half up; NULL if unreadable."""
    trimmed = F.regexp_replace(as_column(raw), r"^\s+|\s+$", "")
    return F.round(trimmed.try_cast("decimal(24,6)"), 0).try_cast("int")


def bedrooms_unreadable(raw: Column | str) -> Column:
    """True for NULL bedroom text or text that is not a number after trimming."""
    trimmed = F.regexp_replace(as_column(raw), r"^\s+|\s+$", "")
    return trimmed.try_cast("decimal(24,6)").isNull()

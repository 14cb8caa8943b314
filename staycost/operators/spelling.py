"""Rare city spellings and the city they most likely mean."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A spelling this long can be a misspelling of one this many times as frequent.
LEAST_LENGTH, TIMES = 5, 10


def without_marks(text: str) -> str:
    """The text without accents: the combining marks of its canonical decomposition."""
    return "".join(one for one in unicodedata.normalize("NFD", text) if not unicodedata.category(one).startswith("M"))


def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(without_marks)


def spelling_sizes(listings: DataFrame) -> DataFrame:
    """``state, spelling, rows`` of every lower-case city spelling with a letter in it."""
    trimmed = {name: F.regexp_replace(name, r"^\s+|\s+$", "") for name in ("state", "city")}
    rows = listings.select(F.upper(trimmed["state"]).alias("state"), F.lower(trimmed["city"]).alias("spelling"))
    return rows.where(F.col("state").isNotNull() & F.col("spelling").rlike(r"\p{L}")).groupBy("state", "spelling").agg(F.count("*").alias("rows"))


def misspelled_cities(listings: DataFrame) -> DataFrame:
    """``state, spelling, rows, city``: spellings that are close to a far more frequent one of their state.

    Two spellings are close if they are equal without accents or differ by one character inserted, deleted, replaced or swapped with its neighbour.
    ``city`` is the most frequent such spelling that is no misspelling itself, the first by bytes of equal ones, and NULL if all are.

    Spellings meet under what is left of them when one character or none is taken out: close ones always
    share such a text, so not all pairs of a state are compared.
    """
    sizes = spelling_sizes(listings).withColumn("folded", F.pandas_udf(_fold, "string")("spelling"))
    whole = F.array(F.col("folded"))
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length("folded"), F.lit(1))), lambda at: F.concat(
        F.substring("folded", F.lit(1), at - 1), F.substring("folded", at + 1, F.length("folded"))))
    met = sizes.withColumn("key", F.explode(F.array_distinct(F.concat(whole, shorter))))
    rare = met.where(F.char_length("spelling") >= LEAST_LENGTH)
    common = met.select("state", "key", F.col("spelling").alias("city"), F.col("rows").alias("size"), F.col("folded").alias("other"))
    pairs = rare.join(common, ["state", "key"]).where(F.col("size") >= TIMES * F.col("rows")).where(_close("folded", "other"))
    pairs = pairs.select("state", "spelling", "rows", "city", "size").distinct()
    wrong = pairs.select("state", F.col("spelling").alias("city"), F.lit(True).alias("wrong")).distinct()
    best = F.min(F.when(F.col("wrong").isNull(), F.struct((-F.col("size")).alias("order"), "city")))
    return (pairs.join(wrong, ["state", "city"], "left").groupBy("state", "spelling", "rows").agg(best.alias("best"))
            .select("state", "spelling", "rows", "best.city"))


def _close(one: str, other: str):
    """Whether two texts are equal, or one edit or swap of neighbours apart."""
    a, b = F.col(one), F.col(other)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda at: b == F.concat(
        F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)), F.substring(a, at + 2, F.length(a))))
    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & swapped)

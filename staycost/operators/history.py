"""The dated history of each listing, from its monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycost.functions.names import snapshot_date
from staycost.functions.numbers import parse_price
from staycost.functions.places import normalize_bedrooms

TRACKED = ["host_id", "room_type", "bedrooms", "price"]


def listing_history(listings: DataFrame) -> DataFrame:
    """One row per version of a listing: an unbroken run of snapshots with equal tracked values.

    ``valid_from`` is the date of the run's first snapshot and ``valid_to`` that of the next version, NULL for the last,
    so the versions of an id neither overlap nor leave gaps, and the state on a past day is the row with
    ``valid_from <= day < valid_to``. Tracked are the host, the room type, whole bedrooms and the
    price; NULL equals NULL. ``snapshots`` counts the dates on which the run was seen. Of several files of one
    date the one with the greatest name counts. Files without a date are left out.

    Rows are combined per listing and date before they are shuffled, so copies cost little; after
    that a listing has one row per date, and its windows stay small.
    """
    seen = listings.select(
        "id", snapshot_date("source_file").alias("date"),
        F.struct("source_file", "host_id", "room_type", normalize_bedrooms("bedrooms").alias("bedrooms"),
                 parse_price("price", strip_commas=True).alias("price")).alias("state"),
    ).where(F.col("date").isNotNull())
    daily = seen.groupBy("id", "date").agg(F.max("state").alias("state")).select("id", "date", *[f"state.{name}" for name in TRACKED])
    order = Window.partitionBy("id").orderBy("date")
    values = F.struct(*TRACKED)
    changed = ~values.eqNullSafe(F.lag(values).over(order))
    # Only the first snapshot of each version is left; its place among all tells how many the version before had.
    starts = (daily.withColumns({"changed": changed, "at": F.row_number().over(order), "last": F.count("*").over(Window.partitionBy("id"))})
              .where("changed"))
    return starts.select(
        "id", F.col("date").alias("valid_from"), F.lead("date").over(order).alias("valid_to"), *TRACKED,
        (F.coalesce(F.lead("at").over(order), F.col("last") + 1) - F.col("at")).cast("long").alias("snapshots"))

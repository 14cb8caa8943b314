"""The affordability pipeline with its stage tables.

Every stage is written to storage with the save mode of its table and read back by the next
stage: snapshot rates and state home values are appended, city rates replace their table, and
the affordability table is created (the run fails if it exists). Writing each stage also cuts
the plan's lineage, so a lost executor costs at most the stage in flight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.finance import RATE_PCT
from staycost.operators import report
from staycost.operators.affordability import affordability
from staycost.operators.housing import home_value_row_means, state_home_values
from staycost.operators.listings import city_rates, clean_listings, snapshot_rates
from staycost.sources.table_store import TableExists, TableStore

YEAR = 2019


@dataclass(frozen=True)
class Options:
    """Switches of the pipeline. The defaults reproduce the published table; ``corrected``
    turns on every correction: comma prices read, same-named cities kept apart per state,
    partial home-value series used and an amortized loan. ``room_type`` keeps only listings of
    that room type (such as ``Entire home/apt``), whose rates compare with owning a whole home."""
    year: int = YEAR
    rate_pct: object = RATE_PCT
    strip_commas: bool = False
    by_state: bool = False
    skip_nulls: bool = False
    amortized: bool = False
    nights: int = 1
    room_type: str | None = None

    @staticmethod
    def corrected(year: int = YEAR) -> "Options":
        return Options(year=year, strip_commas=True, by_state=True, skip_nulls=True, amortized=True)


def build_affordability(listings: DataFrame, wide_values: DataFrame, store: TableStore,
                        options: Options = Options()) -> DataFrame:
    """Run the stages into ``store`` and return the stored affordability table.

    Raises ``TableExists`` before any work if the store has that table.
    """
    if store.exists("affordability"):
        raise TableExists(f"table affordability exists in {store.root}")
    if options.room_type is not None:
        listings = listings.where(F.col("room_type") == F.lit(options.room_type))
    store.append("snapshot_rates", snapshot_rates(clean_listings(listings, options.year), strip_commas=options.strip_commas))
    store.replace("city_rates", city_rates(store.read("snapshot_rates"), by_state=options.by_state))
    store.append("state_home_values",
                 state_home_values(home_value_row_means(wide_values, options.year, skip_nulls=options.skip_nulls)))
    table = affordability(store.read("city_rates"), store.read("state_home_values"),
                          rate_pct=options.rate_pct, amortized=options.amortized, nights=options.nights)
    store.create("affordability", report(table))
    return store.read("affordability")

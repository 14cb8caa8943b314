"""One year's run of the rate, home-value and affordability jobs over a lasting store.

Every stage reads what the stages before it stored, in this run or an earlier one, and saves its
table by the table's own rule: cleaned listings replace the rows of the files they come from,
snapshot rates, home values and the mean mortgage rate are added, city rates are computed anew
from all stored snapshot rates, and the affordability table is created once and then left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycost.operators import report
from staycost.operators.affordability import affordability
from staycost.operators.housing import home_value_row_means, state_home_values
from staycost.operators.listings import city_rates, clean_listings, snapshot_rates
from staycost.operators.rates import annual_rate
from staycost.sources.table_store import TableExists, TableStore

RUN_LOG = "run_log"


def yearly_run(spark: SparkSession, store: TableStore, run: int, year: int, listings: DataFrame,
               home_values: DataFrame, mortgage_rates: DataFrame) -> None:
    """Bring the six tables of ``store`` up to date with ``year`` and log the run in ``run_log``.

    The log has a row for each table: what was done to it and how many rows it has since. It is
    written last, so a run that stopped in the middle has no rows there and is to be started again;
    tables it had reached then take their rows by their own rules once more.
    """
    log = []

    def saved(name: str, action: str) -> None:
        log.append((run, year, name, action, store.read(name).count()))

    store.replace_groups("clean_listings", clean_listings(listings, year), "source_file", partition_by=("year", "month"))
    saved("clean_listings", "replaced")
    stored = store.read("clean_listings")
    store.append("snapshot_rates", snapshot_rates(clean_listings(stored, year)))
    saved("snapshot_rates", "appended")
    store.replace("city_rates", city_rates(store.read("snapshot_rates")))
    saved("city_rates", "replaced")
    store.append("state_home_values", state_home_values(home_value_row_means(home_values, year)))
    saved("state_home_values", "appended")
    store.append("annual_rate", annual_rate(mortgage_rates, year))
    saved("annual_rate", "appended")
    try:
        store.create("affordability", report(affordability(store.read("city_rates"), store.read("state_home_values"))))
        saved("affordability", "created")
    except TableExists:
        saved("affordability", "refused")
    store.append(RUN_LOG, spark.createDataFrame(log, "run int, year int, table_name string, action string, rows long"))

"""Incremental cleaning, snapshot rates, city rates and affordability over landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staycost.functions.numbers import mean_half_up, parse_price
from staycost.operators import report
from staycost.operators.affordability import affordability
from staycost.operators.listings import city_rates, clean_listings
from staycost.sources.table_store import TableStore

YEAR = 2019
FILES_PER_BATCH = 50


def landed_files(spark: SparkSession, landing_dir: str, schema: StructType,
                 files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream of the Parquet files landing in ``landing_dir``, oldest first; without ``files_per_batch`` all at once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_to_end(writer) -> StreamingQuery:
    """Process everything that has landed, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def clean_listings_stream(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                          checkpoint_dir: str, year: int = YEAR) -> StreamingQuery:
    """Clean every landed file into ``out_dir`` (Parquet, partitioned by snapshot year, month and
    file, as the stored cleaned listings are).

    The file sink commits each batch in its log, so readers of ``out_dir`` see every input row
    exactly once, however late its file landed. Runs until the landed files are processed.
    """
    cleaned = clean_listings(landed_files(spark, landing_dir, schema), year)
    writer = (cleaned.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).partitionBy("year", "month", "source_file"))
    return run_to_end(writer)


# What every batch adds to the groups of snapshot_rates: sums that can be added up in any order.
PARTIAL_SUMS = ("source_file string, city string, bedrooms string, month int, total decimal(28,2), n long, "
                "first struct<id: bigint, state: string>")
_GROUP = ["source_file", "city", "bedrooms", "month"]


def partial_sums(cleaned: DataFrame) -> DataFrame:
    """What cleaned rows add to the groups of ``snapshot_rates``, with the columns of ``PARTIAL_SUMS``."""
    priced = cleaned.withColumn("value", parse_price("price"))
    return priced.groupBy(*_GROUP).agg(F.sum("value").cast("decimal(28,2)").alias("total"), F.count("value").alias("n"),
                                       F.min(F.struct("id", "state")).alias("first"))


def rates_of_sums(sums: DataFrame) -> DataFrame:
    """The rows of ``snapshot_rates`` from the partial sums of all batches.

    A snapshot file may have come in several landed files and batches: its groups are added up here.
    """
    groups = sums.groupBy(*_GROUP).agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.min("first").alias("first"))
    return groups.where("n > 0").select("source_file", "city", "bedrooms", mean_half_up(F.col("total"), F.col("n"), 1).alias("average"),
                                        F.col("first.state").alias("state"), "month")


def read_snapshot_rates(spark: SparkSession, sums_dir: str) -> DataFrame:
    """The snapshot rates of everything that has landed so far."""
    return report(rates_of_sums(_read_sums(spark, sums_dir)))


def _read_sums(spark: SparkSession, sums_dir: str) -> DataFrame:
    return spark.read.schema(PARTIAL_SUMS).option("recursiveFileLookup", "true").parquet(sums_dir)


def snapshot_rates_stream(spark: SparkSession, landing_dir: str, schema: StructType, sums_dir: str,
                          checkpoint_dir: str, year: int = YEAR, on_batch=None) -> StreamingQuery:
    """Keep the partial sums of the snapshot rates of ``year`` in ``sums_dir``, one folder for each batch.

    The folders are the only record of what was counted. A batch that is tried again after a stop
    replaces its own folder, so no file counts twice, and everything else is derived from them.
    ``on_batch()`` runs after each batch; a stop before it ends repeats the batch and then ``on_batch``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sums(clean_listings(batch, year)).write.mode("overwrite").parquet(f"{sums_dir}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch()

    stream = landed_files(spark, landing_dir, schema)
    return run_to_end(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))


def refresh_city_rates(spark: SparkSession, sums_dir: str, store: TableStore) -> None:
    """Bring the stored table ``city_rates`` up to date with the partial sums.

    The new table is published as a whole; until then readers have the one before.
    """
    store.replace("city_rates", city_rates(rates_of_sums(_read_sums(spark, sums_dir))))


def city_rates_upsert_stream(spark: SparkSession, landing_dir: str, schema: StructType, store: TableStore,
                             checkpoint_dir: str, year: int = YEAR) -> StreamingQuery:
    """Keep the table ``city_rates`` of ``store`` current as listing files land.

    Snapshot groups are far fewer than listings, so each batch derives the table from all of them.
    """
    sums_dir = f"{store.root}/snapshot_sums"
    return snapshot_rates_stream(spark, landing_dir, schema, sums_dir, checkpoint_dir, year,
                                 lambda: refresh_city_rates(spark, sums_dir, store))


def affordability_incremental_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                                     state_values: DataFrame, store: TableStore, checkpoint_dir: str,
                                     year: int = YEAR) -> StreamingQuery:
    """Keep the table ``affordability`` of ``store`` current as listing files land.

    ``state_values`` (home values per state and bedroom file) are stored once for all batches.
    """
    store.replace("state_home_values", state_values)
    sums_dir = f"{store.root}/snapshot_sums"

    def refresh() -> None:
        refresh_city_rates(spark, sums_dir, store)
        store.replace("affordability", report(affordability(store.read("city_rates"), store.read("state_home_values"))))

    return snapshot_rates_stream(spark, landing_dir, schema, sums_dir, checkpoint_dir, year, refresh)


def compact_snapshot_rates(spark: SparkSession, sums_dir: str, store: TableStore) -> DataFrame:
    """Store the snapshot rates of everything landed so far as the table ``snapshot_rates`` and return it.

    The stream keeps its own folders; readers of the table need not list those of a long-running stream.
    """
    store.replace("snapshot_rates", read_snapshot_rates(spark, sums_dir))
    return store.read("snapshot_rates")

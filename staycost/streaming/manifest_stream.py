"""Incremental archive manifest over fetched index pages as they land."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staycost.operators.discovery import COUNTRY, FILE, dataset_manifest, extract_links

PAGES_PER_BATCH = 20


def dataset_manifest_stream(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str,
                            checkpoint_dir: str, country: str = COUNTRY, file: str = FILE,
                            files_per_batch: int = PAGES_PER_BATCH) -> StreamingQuery:
    """Append the manifest rows of every landed page file to ``out_dir``.

    Link extraction is per page, so no state is kept and a page that lands late is handled like
    any other; the file sink's commit log gives every anchor exactly one output row.
    """
    pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    manifest = dataset_manifest(extract_links(pages), country, file)
    query = (manifest.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query

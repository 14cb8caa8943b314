"""Input tables and the shared work folder.

Inputs are Parquet tables named after their content (``listing_snapshots``, ``home_value_rows``,
``mortgage_rates``, ``index_pages``, ``fetched_archives``) inside one folder. Readers select only
the columns a job needs so the Parquet scan prunes the rest (listing descriptions run to tens of
thousands of characters and are never read by the rate jobs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_snapshots"
CALENDAR = "listing_calendar"
HOME_VALUES = "home_value_rows"
RATES = "mortgage_rates"
REGIONS = "market_regions"
TAXES = "property_taxes"
INDICATORS = "economic_indicators"
INDEX_PAGES = "index_pages"
ARCHIVES = "fetched_archives"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their stage tables and stream checkpoints below it, so every executor can read
    them and a lost executor loses nothing that was written.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session has no other machines, so a folder of this machine is shared by all tasks.
        root = tempfile.mkdtemp(prefix="staycost-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the work root."""
    return f"{work_root(spark)}/staycost/{job}/run-{uuid.uuid4().hex}"

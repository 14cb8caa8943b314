"""Intermediate tables in the folder that driver and executors share.

A written table cuts the lineage: steps after it do not repeat the steps before it, and a lost
executor loses none of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staycost.sources.tables import new_run_dir


class StoredTable:
    """``rows`` written as Parquet into a fresh folder; ``drop`` removes that folder again."""

    def __init__(self, rows: DataFrame, name: str):
        self._spark = rows.sparkSession
        self.path = new_run_dir(self._spark, name)
        rows.write.option("compression", "zstd").parquet(self.path)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self.path)

    def drop(self) -> None:
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once and return the stored table."""
    return StoredTable(rows, name).read()

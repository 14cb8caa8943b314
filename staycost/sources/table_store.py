"""Named tables that last between runs, each with the save rule of its stage.

A table is a folder. Every write puts its rows into a new folder beside the earlier ones and then
publishes a small version file that lists the folders which make up the table from now on. The
version file appears at once under its final name or not at all, so a run that stops in the
middle leaves the last version as it was, and a reader never sees half a write. Rows that were replaced
stay in storage, unlisted, for readers that began before.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Partition column that tells the writes of a table apart; later writes have greater values.
_WRITE = "stored_by"


class TableExists(RuntimeError):
    """The table was to be created, but is there already."""


class TableStore:
    """The tables below ``root``, a folder that driver and executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self.root = spark, root.rstrip("/")

    def exists(self, name: str) -> bool:
        return self._latest(name)[0] > 0

    def read(self, name: str) -> DataFrame:
        """The table as of its latest version; later writes don't change the returned DataFrame."""
        number, table = self._latest(name)
        if not number:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        schema = StructType.fromJson(table["schema"])
        folders = [f"{self._folder(name)}/{_WRITE}={write}" for write in table["writes"]]
        rows = (self._spark.read.schema(StructType(schema.fields).add(_WRITE, "string"))
                .option("basePath", self._folder(name)).parquet(*folders))
        key = table["key"]
        if key is not None and len(folders) > 1:
            # A key's rows are those of the last write that brought any.
            last = rows.groupBy(F.col(key).alias("_key")).agg(F.max(_WRITE).alias("_last"))
            rows = rows.join(last, F.col(key).eqNullSafe(F.col("_key")) & (F.col(_WRITE) == F.col("_last")), "left_semi")
        return rows.select(*schema.names)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows; a rerun adds them again."""
        number, table = self._latest(name)
        self._write(name, rows, number, table["writes"], None, ())

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the table. ``rows`` may have been read from it."""
        self._write(name, rows, self._latest(name)[0], [], None, ())

    def create(self, name: str, rows: DataFrame) -> None:
        """Create the table; one that exists stays as it is, and ``TableExists`` is raised."""
        if self.exists(name):
            raise TableExists(f"table {name} exists in {self.root}")
        self._write(name, rows, 0, [], None, ())

    def replace_groups(self, name: str, rows: DataFrame, key: str, partition_by: tuple[str, ...] = ()) -> None:
        """Replace the stored rows whose ``key`` occurs in ``rows``; the others stay, and none is written again."""
        number, table = self._latest(name)
        self._write(name, rows, number, table["writes"], key, partition_by)

    def _write(self, name: str, rows: DataFrame, number: int, earlier: list[str], key: str | None,
               partition_by: tuple[str, ...]) -> None:
        # The number makes later writes greater; the rest keeps runs apart that write at the same time.
        write = f"w{number + 1:09d}-{uuid.uuid4().hex[:12]}"
        balanced = rows.hint("rebalance", *partition_by) if partition_by else rows
        balanced.write.partitionBy(*partition_by).parquet(f"{self._folder(name)}/{_WRITE}={write}")
        table = {"writes": [*earlier, write], "key": key, "schema": rows.schema.jsonValue()}
        self._publish(f"{self._folder(name)}/_versions", f"{number + 1:09d}", json.dumps(table))

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _file_system(self, path: str):
        spark = self._spark.sparkContext
        path = spark._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _latest(self, name: str) -> tuple[int, dict]:
        """Number and content of the last version; 0 and an empty table if there is none."""
        folder, files = self._file_system(f"{self._folder(name)}/_versions")
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [int(one) for one in names if one.isdigit()]
        if not numbers:
            return 0, {"writes": [], "key": None}
        jvm = self._spark.sparkContext._jvm
        stream = files.open(jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers):09d}"))
        try:
            return max(numbers), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, folder: str, version: str, text: str) -> None:
        """Write a file under a name of its own and rename it; fails if the version exists by now."""
        jvm = self._spark.sparkContext._jvm
        own, files = self._file_system(f"{folder}/.{version}-{uuid.uuid4().hex}")
        stream = files.create(own, False)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), files.getConf())
        options = self._spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        context.rename(own, jvm.org.apache.hadoop.fs.Path(folder, version), options)

"""Exact deduplication against a lasting index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest. A new batch of documents is
reduced to its distinct digests, compared with the index by a sort-merge anti-join that reads
the index in place, and only digests not yet there are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycost.sources.tables import new_run_dir

_COLUMNS = "digest BINARY, keep_id BIGINT, copies BIGINT"


class DigestIndex:
    """Index in the folder ``path``, which every executor must reach.

    ``buckets`` is fixed when the folder is first used and must be given again to reopen it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self._spark, self._path, self._buckets = spark, path, buckets
        self._table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self._table} ({_COLUMNS}) USING parquet CLUSTERED BY (digest) "
                  f"SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> None:
        """Append the texts of ``documents`` that the index lacks.

        A text that is new is kept by its largest id; a text that an earlier batch brought stays
        with the document that was kept then.
        """
        batch = (digests(documents, id_column, text_column)
                 .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("copies")))
        known = self._spark.table(self._table).select(F.col("digest").alias("known")).hint("merge")
        # The count in the condition keeps the join above the aggregation, which shrinks frequent texts first.
        new = (F.col("digest") == F.col("known")) & (F.col("copies") > 0)
        (batch.join(known, new, "left_anti").select("digest", "keep_id", "copies")
         .repartition(self._buckets, "digest").write.insertInto(self._table))

    def entries(self) -> DataFrame:
        """Every distinct text's digest, the id that is kept and its copies in the batch that brought it.

        Read without its buckets, so that a join can split a digest that very many documents share.
        """
        return self._spark.read.schema(_COLUMNS).parquet(self._path)

    def close(self) -> None:
        """Forget the table's name; its files stay."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")


def digests(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and binary SHA-256 ``digest`` of every text; null is read as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return documents.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def exact_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Which document stays for every document, by way of a fresh index.

    Returns ``id_column``, ``keep_id`` (largest id with the same text), ``group_size``, ``kept``
    and ``text_sha256``, one row per input row. Texts are equal when their bytes are; null equals
    empty. Repeated rows count as copies, and each of them has ``kept`` set. A group whose ids are
    all null has a null ``keep_id`` and is kept. Other columns are ignored.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"), buckets)
    index.add(documents, id_column, text_column)
    index.close()
    return (digests(documents, id_column, text_column).join(index.entries(), "digest")
            .select(F.col("id").alias(id_column), "keep_id", F.col("copies").alias("group_size"),
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))

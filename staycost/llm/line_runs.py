"""Deletion of repeated runs of lines.

A document is the sequence of its lines' ids. As in the building of a suffix array, every line gets
a rank for the run of one line that begins there, then of two lines from two ranks of one, and so
on up to the number of lines that always counts. Suffixes of one rank form an interval with at
least that common prefix. All but the first of each interval are copies, and the union of the
copies' lines is made of the maximal repeated runs; ranks of longer runs would not change it.
Shorter runs count if they have many words or are a whole document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: A word is a run of characters other than ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"


def copied_lines(documents: DataFrame, id_column: str, text_column: str, lines: int, words: int) -> DataFrame:
    """``id`` and the ascending positions ``copied`` of its lines that repeat an earlier run."""
    split = documents.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("at", "line"))
    ranked = split.select("id", "at", F.xxhash64("line").alias("rank1"),
                          F.regexp_count("line", F.lit(_WORD)).alias("words")).distinct()
    place = Window.partitionBy("id").orderBy("at")
    runs = []
    for length in range(1, lines + 1):
        rank, after = F.col(f"rank{length}"), F.lead(f"rank{length}").over(place)
        ranked = ranked.withColumn("after", after)
        if length < lines:
            ranked = ranked.withColumn(f"rank{length + 1}", F.when(F.col("after").isNotNull(), F.xxhash64(rank, "after")))
            long = F.sum("words").over(place.rowsBetween(0, length - 1)) >= words
            whole = (F.col("at") == 0) & F.col("after").isNull()
            ranked = ranked.withColumn(f"counts{length}", long | whole)
        counts = F.col(f"counts{length}") if length < lines else F.lit(True)
        runs.append(F.struct(F.lit(length).alias("length"), rank.alias("rank"), counts.alias("counts")))
    suffixes = ranked.select("id", "at", F.inline(F.array(*runs))).where("rank IS NOT NULL")
    # A whole document may repeat a run that does not count where it stood first.
    intervals = (suffixes.groupBy("rank").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"),
                                              F.max("counts").alias("counts"))
                 .where("n > 1 AND counts").select(F.col("rank").alias("_rank"), "first"))
    later = suffixes.where("counts").join(
        intervals, (F.col("rank") == F.col("_rank")) & (F.struct("id", "at") > F.col("first")))
    return (later.select("id", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at"))
            .groupBy("id").agg(F.sort_array(F.collect_set("at")).alias("copied")))


def delete_repeated_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         lines: int = 3, words: int = 50) -> DataFrame:
    """Delete every line that lies in a run of lines with an earlier copy.

    A run counts if it has ``lines`` lines or ``words`` words, or more, or is its whole document. Earlier is a smaller id, or a smaller position in the same document. All columns stay, with what is left in
    ``text_column``, and ``n_lines`` and ``n_removed`` are added (replaced if there). Rows with a null
    id or text stay as they are and count no lines. Rows repeated with the same id count once and are all
    treated alike. Lines end at line feeds; empty lines are lines. No documents give no rows.
    """
    copied = copied_lines(documents, id_column, text_column, lines, words)
    # The given columns travel in one, so that their names can't clash with those used here.
    rows = documents.drop("n_lines", "n_removed")
    rows = rows.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    text = F.col("row").getField(text_column)
    parts = F.split(text, "\n")
    # What stands between two deleted lines that follow each other stays.
    before, after = F.concat(F.array(F.lit(-1)), "copied"), F.concat("copied", F.array(F.size(parts)))
    kept = F.flatten(F.zip_with(before, after, lambda one, next_one: F.slice(parts, one + 2, next_one - one - 1)))
    counted = F.col("id").isNotNull() & text.isNotNull()
    left = F.when(F.col("copied").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return (rows.join(copied, "id", "left")
            .select(F.col("row").withField(f"`{text_column}`", left).alias("row"), F.when(counted, F.size(parts)).otherwise(0).alias("n_lines"),
                    F.coalesce(F.size("copied"), F.lit(0)).alias("n_removed"))
            .select("row.*", "n_lines", "n_removed"))

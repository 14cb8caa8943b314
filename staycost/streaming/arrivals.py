"""Watch over snapshot files as they land: which markets are overdue for their next one.

Each market is one key of the stream's state: its latest snapshot date and when that landed. The
watermark follows the landing times of all files, whatever market they are of, and a timer per market
reports it once the watermark has passed its time. State, timers and written reports are committed
batch by batch, so a stop loses no report and repeats none.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from staycost.functions.names import snapshot_date, snapshot_market
from staycost.streaming.listing_stream import landed_files, run_to_end

#: A market is overdue when its next snapshot takes longer than this.
PATIENCE_DAYS = 45
_DAY = 86_400_000_000  # in microseconds, as all times of this module
_ARRIVALS = "market string, snapshot_date date, landed_at timestamp, landed long"
_REPORTS = "market string, day int, landed long, updated long"


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different row of a batch once: a file's listings all bring the same news."""
    for batch in batches:
        if len(batch):
            yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def arrivals(listings: DataFrame) -> DataFrame:
    """``market, snapshot_date, landed_at, landed``: the news in listing rows, few for each file.

    Rows of files without a valid date keep a NULL date: they tell nothing of a market, but time goes on with them.
    Rows without a landing time are no news.
    """
    date = snapshot_date("source_file")
    rows = listings.where(F.col("landed_at").isNotNull()).select(
        F.when(date.isNotNull(), snapshot_market("source_file")).alias("market"), date.alias("snapshot_date"),
        "landed_at", F.unix_micros("landed_at").alias("landed"))
    return rows.mapInArrow(_once, _ARRIVALS)


def watch(patience_days: int):
    """The state function of one market; it yields an update when it is overdue, and again with the time of the next one."""
    patience = patience_days * _DAY

    def step(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        latest, since, reported = state.get if state.exists else (None, None, False)
        reports = []
        if state.hasTimedOut:
            reports.append((key[0], latest, since, None))
            state.update((latest, since, True))
        else:
            news: dict[int, int] = {}
            for part in parts:
                for landed, day in zip(part["landed"], part["day"]):
                    news[int(landed)] = max(int(day), news.get(int(landed), int(day)))
            for landed, day in sorted(news.items()):
                if latest is None or day > latest:
                    if since is not None and (reported or landed > since + patience):
                        reports.append((key[0], latest, since, landed))
                    latest, since, reported = day, landed, False
            state.update((latest, since, reported))
            if not reported:
                # Timers run by milliseconds, and the watermark is one behind the last landing.
                state.setTimeoutTimestamp(max((since + patience) // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(reports, columns=["market", "day", "landed", "updated"]).astype({"day": "Int32", "landed": "Int64", "updated": "Int64"})

    return step


def overdue_stream(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint_dir: str,
                   patience_days: int = PATIENCE_DAYS) -> StreamingQuery:
    """Report overdue markets into ``out_dir`` as files land, in the order of ``landed_at``.

    A market is reported as soon as files of any market show that its time has passed, and once more when its next
    snapshot lands. Runs until the landed files are processed; a later run goes on from the checkpoint.
    """
    # All files that have landed make one batch: they need not be listed in the order of their times.
    news = arrivals(landed_files(spark, landing_dir, schema, None)).withWatermark("landed_at", "1 millisecond")
    keyed = news.withColumn("day", F.unix_date("snapshot_date")).groupBy("market")
    reports = keyed.applyInPandasWithState(
        watch(patience_days), _REPORTS, "latest int, since long, reported boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return run_to_end(reports.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir))


def overdue_markets(spark: SparkSession, out_dir: str, patience_days: int = PATIENCE_DAYS) -> DataFrame:
    """One row for each update that a market was, or is, overdue after; ``updated_at`` is NULL while it is."""
    reports = spark.read.schema(_REPORTS).parquet(out_dir).groupBy("market", "landed").agg(
        F.max("day").alias("day"), F.max("updated").alias("updated"))
    return reports.select("market", F.date_from_unix_date("day").alias("snapshot_date"), F.timestamp_micros("landed").alias("landed_at"),
                          F.timestamp_micros(F.col("landed") + patience_days * _DAY).alias("overdue_from"), F.timestamp_micros("updated").alias("updated_at"))

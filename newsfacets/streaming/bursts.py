"""Bursts of news as a stream: stretches in which a topic's news came without a pause.

Spark's own session windows drop rows that come after the watermark, but here every row has to
count.  So each batch of rows is folded into bursts of its own, which join the bursts still open.
Bursts over for longer than ``patience`` leave the running state and are written for good.  A
row later than that starts a piece of its own, and whoever reads the table joins pieces that
touch: a late row can lengthen a burst written long before, or make one of two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfacets.functions.timeparts import minute_number
from newsfacets.operators.common import attach_scalar
from newsfacets.operators.events import plain_topic
from newsfacets.session import committed_numbers

PAUSE_MINUTES = 20
PATIENCE = dt.timedelta(days=2)
PIECE = "topic string, burst_start timestamp_ntz, burst_end timestamp_ntz, n_items bigint, outlets array<string>"


def pieces_of(news: DataFrame, pause: int = PAUSE_MINUTES) -> DataFrame:
    """The rows of ``news`` with a topic and date, folded into one piece per topic and ``pause`` minutes of the clock.

    Rows of the same piece lie closer together than the pause, so they surely belong to one
    burst, and even the busiest topic comes down to a few rows an hour before it is put in order."""
    return (news.where(F.col("Topic").isNotNull() & F.col("PublishDate").isNotNull())
            .groupBy(plain_topic().alias("topic"), F.floor(minute_number(F.col("PublishDate")) / pause).alias("slot"))
            .agg(F.min("PublishDate").alias("burst_start"), F.max("PublishDate").alias("burst_end"),
                 F.count(F.lit(1)).alias("n_items"), F.collect_set("Source").alias("outlets")).drop("slot"))


def joined(pieces: DataFrame, pause: int = PAUSE_MINUTES) -> DataFrame:
    """Pieces of a topic less than ``pause`` minutes apart as one."""
    upto = Window.partitionBy("topic").orderBy("burst_start", "burst_end")
    before = F.max("burst_end").over(upto.rowsBetween(Window.unboundedPreceding, -1))
    new = before.isNull() | (F.col("burst_start") >= before + F.make_dt_interval(mins=F.lit(pause)))
    numbered = (pieces.withColumn("new", new.cast("int"))
                .withColumn("burst", F.sum("new").over(upto.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.select("topic", "burst", "burst_start", "burst_end", "n_items", F.posexplode_outer("outlets").alias("k", "outlet"))
            .groupBy("topic", "burst")
            .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
                 F.sum(F.when(F.coalesce("k", F.lit(0)) == 0, F.col("n_items"))).alias("n_items"),
                 F.collect_set("outlet").alias("outlets")).drop("burst"))


class BurstTable:
    """One folder per batch with the bursts that were then over (``over=1``) and those still open (``over=0``).

    A batch that runs again after a stop writes over its own folder, so each row counts once."""

    def __init__(self, path: str, pause: int = PAUSE_MINUTES, patience: dt.timedelta = PATIENCE):
        self.path, self.pause, self.patience = path.rstrip("/"), pause, patience

    def write_batch(self, news: DataFrame, batch_id: int) -> None:
        """Join the rows of a batch with the open bursts, and write those that are over."""
        spark = news.sparkSession
        pieces = pieces_of(news, self.pause)
        before = [n for n in committed_numbers(spark, self.path, "batch_id") if n < batch_id]
        if before:
            still_open = spark.read.schema(PIECE).parquet(f"{self.path}/batch_id={max(before)}").where("over = 0")
            pieces = pieces.unionByName(still_open.drop("over"))
        bursts = joined(pieces, self.pause)
        newest = pieces.agg(F.max("burst_end").alias("newest"))
        over = F.col("burst_end") + F.make_dt_interval(mins=F.lit(self.pause)) + F.lit(self.patience) <= F.col("newest")
        (attach_scalar(bursts, newest).withColumn("over", over.cast("int")).drop("newest")
         .write.mode("overwrite").partitionBy("over").parquet(f"{self.path}/batch_id={batch_id}"))

    def open_bursts(self, news: DataFrame) -> DataFrame:
        """The running state: the bursts that the next batch will look at."""
        return self._rows(news).where("over = 0 AND batch_id = last")

    def current(self, news: DataFrame) -> DataFrame:
        """All bursts so far: ``topic``, ``burst_start``, ``burst_end``, ``n_items`` and ``n_outlets``."""
        rows = self._rows(news).where("over = 1 OR batch_id = last").select("topic", "burst_start", "burst_end", "n_items", "outlets")
        return joined(rows, self.pause).withColumn("n_outlets", F.size("outlets").cast("long")).drop("outlets")

    def _rows(self, news: DataFrame) -> DataFrame:
        spark = news.sparkSession
        last = max(committed_numbers(spark, self.path, "batch_id"), default=None)
        if last is None:
            return spark.createDataFrame([], f"{PIECE}, over int, batch_id int, last int")
        return spark.read.schema(f"{PIECE}, over int, batch_id int").parquet(self.path).where(F.col("batch_id") <= last).withColumn("last", F.lit(last))


def news_bursts(news: DataFrame, table: str, checkpoint: str, pause: int = PAUSE_MINUTES,
                patience: dt.timedelta = PATIENCE) -> DataFrame:
    """Follow the stream ``news`` over all rows there are and return the bursts so far.

    A burst is a longest run of a topic's rows, each less than ``pause`` minutes after the one
    before; a single row can be one.  Rows without a topic or date are left out, repeats count."""
    bursts = BurstTable(table, pause, patience)
    (news.writeStream.option("checkpointLocation", checkpoint).foreachBatch(bursts.write_batch)
     .trigger(availableNow=True).start().awaitTermination())
    return bursts.current(news)
